"""Histogram-based gradient-boosted regression trees, trained on all rows.

Each feature is binned once into a byte, and the rows are stored in packed blocks. Each tree level
takes one scan of these blocks, with Spark summing counts and residuals by node, feature and bin.
Rows are never cached as objects, and ensembles of different depths share the same scans.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.models.arrays import sum_over_batches
from tickerloom.sources.scratch import materialize, scratch_scope

N_BINS = 32
MIN_LEAF_ROWS = 50

# Mantissa bits kept when computing bin edges, which bounds the number of distinct values.
_COUNTED_BITS = 8

# Blocks per batch: enough for efficient vectorization, but few enough to fit in the CPU cache.
_BLOCKS_PER_BATCH = 6

# Relative tolerance below which a difference between means is treated as rounding error.
_TOLERANCE = 1e-9


@dataclass
class Node:
    """A leaf with a `value`, or a split into left (<= `threshold`) and right `children`."""

    value: float = 0.0
    feature: int = 0
    last_bin: int = 0
    threshold: float = 0.0
    gain: float = 0.0
    children: list["Node"] = field(default_factory=list)

    def leaves(self) -> list["Node"]:
        return [leaf for child in self.children for leaf in child.leaves()] or [self]

    def place(self, bins: Sequence[np.ndarray], kind: np.dtype) -> np.ndarray:
        """Return the index of each row's leaf in `leaves()`."""
        if not self.children:
            return np.zeros(len(bins[0]), kind)
        left, right = (child.place(bins, kind) for child in self.children)
        right += len(self.children[0].leaves())
        return left + (right - left) * (bins[self.feature] > self.last_bin).view(
            np.uint8
        )

    def gain_of(self, feature: int) -> float:
        node_gain = self.gain if self.feature == feature else 0.0
        return node_gain + sum(child.gain_of(feature) for child in self.children)

    def prediction(self, features: Sequence[Column]) -> Column:
        if not self.children:
            return F.lit(self.value)
        left, right = (child.prediction(features) for child in self.children)
        return F.when(features[self.feature] > self.threshold, right).otherwise(left)


class BoostedTrees(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A Spark ML transformer that sums its trees' outputs for `features` into `prediction`."""

    trees = Param(Params._dummy(), "trees", "the trees, as JSON")
    numFeatures = Param(
        Params._dummy(), "numFeatures", "the length of the feature vector"
    )

    @classmethod
    def of(cls, trees: Sequence[Node], n_features: int) -> "BoostedTrees":
        return cls()._set(
            trees=json.dumps(list(map(asdict, trees))), numFeatures=n_features
        )

    def _roots(self) -> list[Node]:
        return json.loads(
            self.getOrDefault(self.trees), object_hook=lambda node: Node(**node)
        )

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's fraction of the total split gain (reduction in squared error)."""
        roots = self._roots()
        features = range(self.getOrDefault(self.numFeatures))
        gains = np.array(
            [sum(root.gain_of(feature) for root in roots) for feature in features]
        )
        return DenseVector(gains / (gains.sum() or 1))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = [
            F.col("_values")[i] for i in range(self.getOrDefault(self.numFeatures))
        ]
        return (
            dataset.withColumn("_values", vector_to_array(F.col("features")))
            .withColumn(
                "prediction", sum(root.prediction(features) for root in self._roots())
            )
            .drop("_values")
        )


def _compute_bin_edges(rows: DataFrame, features: Sequence[str]) -> list[np.ndarray]:
    """Compute the edges of up to `N_BINS` approximately equal-frequency bins per feature."""

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value_counts = [(np.zeros(0), np.zeros(0)) for _ in features]
        for batch in batches:
            for feature_idx, (values, counts) in enumerate(value_counts):
                mantissa, exponent = np.frexp(batch[feature_idx].to_numpy())
                rounded = np.ldexp(
                    np.ceil(mantissa * 2**_COUNTED_BITS), exponent - _COUNTED_BITS
                )
                new_values, new_counts = np.unique(rounded, return_counts=True)
                values, inverse = np.unique(
                    np.append(values, new_values), return_inverse=True
                )
                value_counts[feature_idx] = values, np.bincount(
                    inverse, np.append(counts, new_counts)
                )
        for feature_idx, (values, counts) in enumerate(value_counts):
            feature_ids = np.full(len(values), feature_idx)
            yield pa.record_batch(
                {"feature": feature_ids, "value": values, "n": counts}
            )

    def select_edges(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
        if len(values) <= N_BINS:
            return values[:-1]
        # Cap very frequent values, such as a missing-value sentinel, at one bin's share of rows.
        ranks = np.cumsum(counts.clip(max=counts.sum() / N_BINS))
        edge_indices = np.searchsorted(ranks, ranks[-1] * np.arange(1, N_BINS) / N_BINS)
        return values[np.unique(edge_indices.clip(max=len(values) - 2))]

    partial_counts = rows.select(*features).mapInArrow(
        count_values, "feature long, value double, n double"
    )
    totals = (
        partial_counts.groupBy("feature", "value").sum("n").toArrow().sort_by("value")
    )
    feature_ids, values, counts = (column.to_numpy() for column in totals.columns)
    return [
        select_edges(values[feature_ids == i], counts[feature_ids == i])
        for i in range(len(features))
    ]


def _pack_binned_blocks(
    rows: DataFrame, features: Sequence[str], target: str, edges: list
) -> DataFrame:
    """Materialize rows as blocks, with a binary column for each binned feature and the target."""
    names = [*features, target]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, targets = (column.to_numpy() for column in batch.columns)
            edge_masks = (
                values > feature_edges[:, None]
                for values, feature_edges in zip(columns, edges)
            )
            bins = [
                mask.view(np.uint8).sum(axis=0, dtype=np.uint8) for mask in edge_masks
            ]
            yield pa.record_batch(
                [[array.tobytes()] for array in [*bins, targets]], names
            )

    blocks = rows.select(names).mapInArrow(
        pack_batches, ", ".join(f"{name} binary" for name in names)
    )
    return materialize(blocks, options={"compression": "none"})


def _build_histograms(
    trees: Sequence[Node], bins: list[np.ndarray], targets: np.ndarray
) -> np.ndarray:
    """Count rows and sum the fitted trees' residuals by the last tree's leaf, feature and bin."""
    *fitted_trees, current_tree = trees
    residuals = targets.copy()
    for tree in fitted_trees:
        values = np.array([leaf.value for leaf in tree.leaves()])
        residuals -= values.take(
            tree.place(bins, np.min_scalar_type(len(values))), mode="clip"
        )
    # Build a joint histogram per feature pair and marginalize it, which halves the per-row work.
    n_leaves = len(current_tree.leaves())
    n_cells = n_leaves * N_BINS**2
    leaf_offsets = current_tree.place(bins, np.min_scalar_type(n_cells - 1)) * N_BINS
    histograms = np.empty((n_leaves, 2, len(bins), N_BINS))
    for i in range(0, len(bins), 2):
        j = min(i + 1, len(bins) - 1)
        cell_indices = ((leaf_offsets + bins[i]) * N_BINS + bins[j]).astype(np.intp)
        for stat_idx, weights in enumerate([None, residuals]):
            joint = np.bincount(cell_indices, weights, n_cells).reshape(
                n_leaves, N_BINS, N_BINS
            )
            histograms[:, stat_idx, i], histograms[:, stat_idx, j] = joint.sum(
                axis=2
            ), joint.sum(axis=1)
    return histograms


def _scan(blocks: DataFrame, ensembles: Sequence[list[Node]]) -> Iterator[np.ndarray]:
    """Sum `_build_histograms` over all rows and return per-leaf histograms in ensemble order."""

    def aggregate_chunk(chunk: pa.RecordBatch) -> np.ndarray:
        *packed_bins, targets = (
            b"".join(cell.as_buffer() for cell in column) for column in chunk.columns
        )
        bins, targets = [
            np.frombuffer(buffer, np.uint8) for buffer in packed_bins
        ], np.frombuffer(targets)
        return np.concatenate(
            [_build_histograms(trees, bins, targets).ravel() for trees in ensembles]
        )

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        offsets = range(0, batch.num_rows, _BLOCKS_PER_BATCH)
        return sum(
            aggregate_chunk(batch.slice(offset, _BLOCKS_PER_BATCH))
            for offset in offsets
        )

    totals = sum_over_batches(blocks, aggregate_batch)
    if not totals.size:
        raise ValueError("there are no rows to learn from")
    return iter(totals.reshape(-1, 2, len(blocks.columns) - 1, N_BINS))


def _split_leaf(
    leaf: Node, histogram: np.ndarray, edges: list[np.ndarray], step: float
) -> None:
    """Set the leaf's value and apply the valid split that most reduces squared error, if any."""
    cumulative = histogram.cumsum(axis=2)
    (n_left, sum_left), (n_right, sum_right) = (
        cumulative,
        cumulative[:, :, -1:] - cumulative,
    )
    mean_left = sum_left / n_left.clip(min=1)
    mean_right = sum_right / n_right.clip(min=1)
    leaf.value = step * float(mean_left[0, -1])
    means_differ = abs(mean_right - mean_left) > _TOLERANCE * abs(
        mean_right + mean_left
    )
    is_valid_split = means_differ & (np.minimum(n_left, n_right) >= MIN_LEAF_ROWS)
    gains = np.where(
        is_valid_split,
        (mean_right - mean_left) ** 2 * n_left * n_right / (n_left + n_right),
        0,
    )
    if gains.max() > 0:
        # Break near-ties by taking the first split, so summation order does not affect the result.
        best_split = divmod(
            int(np.argmax(gains >= gains.max() * (1 - _TOLERANCE))), N_BINS
        )
        leaf.feature, leaf.last_bin = best_split
        leaf.threshold, leaf.gain = float(edges[leaf.feature][leaf.last_bin]), float(
            gains[best_split]
        )
        leaf.children = [
            Node(step * float(means[best_split])) for means in (mean_left, mean_right)
        ]


def fit_boosted_trees(
    rows: DataFrame,
    features: Sequence[str],
    target: str,
    depths: Sequence[int],
    n_trees: int,
    learning_rate: float,
) -> list[list[Node]]:
    """Fit one ensemble of `n_trees` trees per depth to predict `target`. Inputs must be non-null.

    As in Spark ML, the first tree fits the target itself, and each later one takes a step of
    `learning_rate` along the negative gradient of the squared error, which is twice the residual.
    """
    if n_trees < 1 or min(depths) < 0:
        raise ValueError(
            f"expected n_trees >= 1 and depths >= 0, got {n_trees} and {depths}"
        )
    ensembles = [[] for _ in depths]
    with scratch_scope(rows.sparkSession):
        edges = _compute_bin_edges(rows, features)
        blocks = _pack_binned_blocks(rows, features, target, edges)
        for tree_idx in range(n_trees):
            for trees in ensembles:
                trees.append(Node())
            for level in range(max(1, *depths)):
                active_ensembles = [
                    trees
                    for trees, max_depth in zip(ensembles, depths)
                    if level < max(1, max_depth)
                ]
                leaves = [
                    leaf for trees in active_ensembles for leaf in trees[-1].leaves()
                ]
                for leaf, histogram in zip(
                    leaves, _scan(blocks, active_ensembles), strict=True
                ):
                    _split_leaf(
                        leaf, histogram, edges, 2 * learning_rate if tree_idx else 1
                    )
            for trees, depth in zip(ensembles, depths):
                if not depth:
                    trees[-1] = Node(trees[-1].value)
    return ensembles
