"""Deterministic k-means on a few standardized features.

Spark first aggregates the points into weighted cells on a fixed grid. Cheap restarts on these cells
select the initial centroids, which Lloyd's algorithm refines over all points. Unlike sampling-based
initialization, this is independent of partitioning and does not miss distant outliers.
"""

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions import statistics as stats
from tickerloom.sources.scratch import materialize

# Cells per unit of asinh(z): fine near the mean and coarser in the tails. A z-score is bounded by
# the square root of the row count, so 10^12 rows still give under 500 cells per feature.
_GRID_DENSITY = 16

_RESTARTS = 25
_MAX_ITERATIONS = 100

# Stop iterating when at most this fraction of the points would change cluster.
_CONVERGENCE_FRACTION = 0.001


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def _fit_weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the best centroids over weighted k-means++ runs (Arthur and Vassilvitskii, 2007)."""
    rng = np.random.default_rng(seed)

    def run_kmeans() -> tuple[float, np.ndarray]:
        centroids = np.empty((0, cells.shape[1]))
        sampling_weights = weights
        while len(centroids) < k and sampling_weights.sum() > 0:
            centroids = np.vstack(
                [
                    centroids,
                    cells[
                        rng.choice(
                            len(cells), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
            sampling_weights = weights * _squared_distances(cells, centroids).min(
                axis=1
            )
        labels = None
        for _ in range(_MAX_ITERATIONS):
            labels, prev_labels = (
                _squared_distances(cells, centroids).argmin(axis=1),
                labels,
            )
            if np.array_equal(labels, prev_labels):
                break
            for label in np.unique(labels):
                centroids[label] = np.average(
                    cells[labels == label], 0, weights[labels == label]
                )
        return weights @ _squared_distances(cells, centroids).min(axis=1), centroids

    _, best_centroids = min(
        (run_kmeans() for _ in range(_RESTARTS)), key=lambda result: result[0]
    )
    return best_centroids[np.lexsort(best_centroids.T)]


def _centroid_distances(
    columns: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    def squared_distance(centroid: Sequence[float]) -> Column:
        terms = (
            f"pow({column} - ({x!r}D), 2)"
            for column, x in zip(columns, centroid, strict=True)
        )
        return F.expr(" + ".join(terms))

    return F.array(*map(squared_distance, centroids))


def _nearest_centroid(
    columns: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    distances = _centroid_distances(columns, centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _refine_centroids(
    points: DataFrame, columns: list[str], centroids: list, k: int
) -> list:
    """Run Lloyd's algorithm until assignments converge, reinitializing any empty clusters."""
    prev_centroids = None
    for _ in range(_MAX_ITERATIONS):
        label = _nearest_centroid(columns, centroids)
        is_reassigned = (
            label != _nearest_centroid(columns, prev_centroids)
            if prev_centroids
            else F.lit(True)
        )
        distance_and_point = F.struct(
            F.array_min(_centroid_distances(columns, centroids)),
            F.array(*columns).alias("point"),
        )
        summaries = points.groupBy(label.alias("label")).agg(
            F.count("*").alias("size"),
            F.count_if(is_reassigned).alias("moved"),
            F.array(*map(F.avg, columns)).alias("mean"),
            F.max(distance_and_point).alias("remotest"),
            stats.has_variation(F.struct(*columns)).alias("can_split"),
        )
        clusters = sorted(summaries.collect())
        means = [cluster.mean for cluster in clusters]
        farthest_points = [
            cluster.remotest for cluster in clusters if cluster.can_split
        ]
        if len(clusters) < k and farthest_points:
            prev_centroids, centroids = None, [*means, max(farthest_points).point]
        elif sum(c.moved for c in clusters) <= _CONVERGENCE_FRACTION * sum(
            c.size for c in clusters
        ):
            return prev_centroids
        else:
            prev_centroids, centroids = [
                centroids[cluster.label] for cluster in clusters
            ], means
    logging.getLogger(__name__).warning(
        "no convergence in %d iterations", _MAX_ITERATIONS
    )
    return centroids


def with_clusters(
    df: DataFrame, features: Sequence[str], output_col: str, k: int, seed: int = 0
) -> DataFrame:
    """Add a cluster label from 0 to `k` - 1 as `output_col`.

    There are fewer than `k` clusters only if there are fewer than `k` distinct points.
    """
    if k < 1:
        raise ValueError(f"k must be positive, got {k}")
    df = materialize(df)
    feature_stats = df.agg(
        *(F.array(F.avg(x), stats.stable_stddev(x)) for x in features)
    ).first()
    standardized = {
        f"_z{index}": (F.col(feature) - mean) / stddev if stddev else F.lit(0.0)
        for index, (feature, (mean, stddev)) in enumerate(
            zip(features, feature_stats, strict=True)
        )
    }
    points = df.withColumns(standardized)
    columns = list(standardized)
    grid = [F.rint(F.asinh(column) * _GRID_DENSITY) for column in columns]
    cells = np.array(sorted(points.groupBy(*grid).count().collect()), dtype=float)
    if not len(cells):
        return df.withColumn(output_col, F.lit(0))
    initial_centroids = _fit_weighted_kmeans(
        np.sinh(cells[:, :-1] / _GRID_DENSITY), cells[:, -1], k, seed
    )
    centroids = _refine_centroids(points, columns, initial_centroids.tolist(), k)
    return points.select(
        *df.columns, _nearest_centroid(columns, centroids).alias(output_col)
    )
