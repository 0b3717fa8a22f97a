"""Linear classifiers over hashed text features, fitted on a bounded sample."""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.arrays import lengths_to_offsets, value_counts
from tickerloom.llm.words import text_batches
from tickerloom.operators.joins import join_lookup
from tickerloom.sources.scratch import materialize, scratch_scope

FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS

# Bytes of sample text to featurize at a time. Feature extraction uses 100 times as much memory.
_CHUNK_BYTES = 64 << 10

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SampleSize:
    """Row and byte limits for a classifier's training sample."""

    rows: int = 8_000
    text_bytes: int = 16 << 20


def collect_labelled_sample(examples: DataFrame, limits: SampleSize) -> pa.Table:
    """Collect a stratified sample of untruncated (`text`, `label`) rows within both limits.

    Rows are ranked by a hash scaled to their label's count and the lowest are selected, so rare
    labels are included in full. The hash depends only on text and label, and duplicates count once.
    """
    spark = examples.sparkSession
    keyed = examples.select("text", "label", F.xxhash64("text", "label").alias("key"))
    with scratch_scope(spark):
        text_sizes = keyed.select(
            "key", "label", F.octet_length("text").alias("n_bytes")
        )
        text_sizes = materialize(text_sizes.distinct())
        with_counts = join_lookup(
            text_sizes, text_sizes.groupBy("label").count(), ["label"]
        )
        sort_key = F.abs(F.col("key") / 2.0**63) * F.col("count")
        candidates = (
            with_counts.orderBy(sort_key, "key")
            .limit(limits.rows)
            .select("key", "n_bytes")
            .collect()
        )
    keys, remaining_bytes = [], limits.text_bytes
    for key, n_bytes in candidates:
        if n_bytes <= remaining_bytes:
            keys.append(key)
            remaining_bytes -= n_bytes
    sample_keys = F.broadcast(
        spark.createDataFrame(pa.table({"key": pa.array(keys, pa.int64())}))
    )
    sample = keyed.join(sample_keys, "key", "left_semi").dropDuplicates(["key"])
    return sample.orderBy("key").toArrow()


def iter_text_chunks(sample: pa.Table) -> Iterator[pa.Array]:
    """Iterate over the sample's texts in small chunks, preserving order."""
    return (batch["text"] for batch in text_batches(sample.to_batches(), _CHUNK_BYTES))


@dataclass(frozen=True)
class SparseRows:
    """Sparse feature vectors, stored as flat `features` and `values` with per-row `lengths`."""

    features: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def counting(
        cls, row_ids: np.ndarray, features: np.ndarray, n_rows: int
    ) -> "SparseRows":
        """Count the occurrences of each feature in each row."""
        dtype = np.uint32 if n_rows << FEATURE_BITS < 2**32 else np.uint64
        keys, counts = value_counts(
            row_ids.astype(dtype) << dtype(FEATURE_BITS) | features.astype(dtype)
        )
        bounds = np.searchsorted(
            keys, np.arange(n_rows + 1, dtype=dtype) << dtype(FEATURE_BITS)
        )
        features = (keys & dtype(N_FEATURES - 1)).astype(np.int32)
        return cls(features, counts.astype(np.float32), np.diff(bounds))

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Iterate over views of each row's features and values."""
        offsets = lengths_to_offsets(self.lengths)[1:-1]
        return zip(np.split(self.features, offsets), np.split(self.values, offsets))

    def with_values(self, values: np.ndarray) -> "SparseRows":
        """Return rows with the same features and the given values."""
        return SparseRows(
            self.features, values.astype(np.float32, copy=False), self.lengths
        )

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum `terms` by row, given one scalar or vector per stored feature."""
        totals = np.zeros((len(self.lengths), *terms.shape[1:]))
        nonempty = self.lengths > 0
        totals[nonempty] = np.add.reduceat(
            terms, lengths_to_offsets(self.lengths)[:-1][nonempty], dtype=float
        )
        return totals


@dataclass(frozen=True)
class LinearClassifiers:
    """Binary linear classifiers over the same features, with a column of `weights` for each."""

    weights: np.ndarray
    biases: np.ndarray
    converged: bool = True

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Return each classifier's signed decision value for each row."""
        return (
            rows.sums(self.weights.take(rows.features, 0) * rows.values[:, None])
            + self.biases
        )


def fit_hinge(
    batches: Iterable[SparseRows],
    labels: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 200,
) -> LinearClassifiers:
    """Fit a hinge-loss classifier to each column of `labels` (+1 or -1) by dual coordinate descent.

    Follows Hsieh et al., "A dual coordinate descent method for large-scale linear SVM" (2008),
    with the bias as a constant feature. Shrinking skips rows safely beyond the margin until the
    active set converges; final convergence requires a full pass over all rows.
    """
    weights = np.zeros((N_FEATURES, labels.shape[1]), np.float32)
    biases = np.zeros(labels.shape[1])
    duals = np.zeros(labels.shape)
    rows = [row for batch in batches for row in batch]
    squared_norms = [values @ values + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    active = np.ones(len(labels), bool)
    for _ in range(max_epochs):
        is_full_pass, max_violation = active.all(), 0.0
        for row in rng.permutation(np.flatnonzero(active)):
            features, values = rows[row]
            gradient = labels[row] * (values @ weights.take(features, 0) + biases) - 1
            step = (duals[row] - gradient / squared_norms[row]).clip(0, cost) - duals[
                row
            ]
            active[row] = step.any()
            if active[row]:
                max_violation = max(max_violation, np.abs(gradient[step != 0]).max())
                duals[row] += step
                weights[features] += np.outer(
                    values, (step * labels[row]).astype(np.float32)
                )
                biases += step * labels[row]
        if max_violation < tolerance:
            if is_full_pass:
                return LinearClassifiers(weights, biases)
            active[:] = True
    _log.warning(
        "dual coordinate descent stopped after %d epochs without converging", max_epochs
    )
    return LinearClassifiers(weights, biases, converged=False)
