"""Similarity search for tickers with correlated recent returns.

Each ticker is represented as a centred unit vector, so a dot product is a Pearson correlation.
Vectors are compared by block matrix multiplication, and each task emits only a reduced result:
the top-k peers, the pairs above a threshold, or a spanning forest. Candidate pairs are never
materialized as rows, and no task holds more than two blocks, regardless of group size.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions import statistics as stats
from tickerloom.functions.dates import date_literal
from tickerloom.operators.calendar import get_latest_dates, prices_since
from tickerloom.operators.joins import join_lookup
from tickerloom.operators.returns import build_daily_panel
from tickerloom.settings import BLOCK_SERIES
from tickerloom.sources.scratch import materialize

# Correlations that agree to this many decimals are tied.
TIE_DECIMALS = 9


def build_return_vectors(
    prices: DataFrame, n_dates: int = stats.TRADING_DAYS
) -> DataFrame:
    """Compute each ticker's `vector` and daily `volatility` over the panel's last `n_dates` dates.

    Only tickers with a row on each of these dates and nonzero volatility are included.
    """
    if n_dates < 2:
        raise ValueError(f"n_dates must be at least 2, got {n_dates}")
    # A panel row needs a date before and after it, so two more calendar dates normally suffice.
    dates = get_latest_dates(prices, n_dates + 2)
    recent_prices = prices_since(prices, dates[0]) if dates else prices
    vectors = _vectorize_complete_series(
        build_daily_panel(recent_prices), len(dates) - 2
    )
    if vectors.isEmpty():
        # A recent date may have no panel rows, in which case the lookback must start earlier.
        panel = materialize(build_daily_panel(prices))
        dates = get_latest_dates(panel, n_dates)
        in_window = F.col("trade_date") >= date_literal(min(dates, default=None))
        vectors = _vectorize_complete_series(panel.filter(in_window), len(dates))
    return vectors.filter(F.col("volatility") > 0)


def _vectorize_complete_series(panel: DataFrame, n_dates: int) -> DataFrame:
    series = panel.groupBy("ticker").agg(
        F.sort_array(F.collect_list(F.struct("trade_date", "ret_1d")))["ret_1d"].alias(
            "returns"
        ),
        F.avg("ret_1d").alias("mean"),
        stats.stable_stddev("ret_1d").alias("volatility"),
    )
    norm = F.col("volatility") * F.sqrt(F.lit(n_dates - 1))
    vector = F.transform("returns", lambda ret: F.try_divide(ret - F.col("mean"), norm))
    complete_series = series.filter(F.size("returns") == n_dates)
    return materialize(
        complete_series.select("ticker", "volatility", vector.alias("vector"))
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a nonempty Arrow column of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


class Tile(NamedTuple):
    """Two blocks of rows, each sorted by ticker, and their pairwise correlations.

    `is_diagonal` is true when a block is compared with itself; self-correlations are then -inf.
    """

    left: pa.Table
    right: pa.Table
    correlations: np.ndarray
    is_diagonal: bool


def map_tiles(
    vectors: DataFrame,
    group_cols: Sequence[str],
    reducer: Callable[[Tile], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `reducer` to tiles that together cover each pair of a group's tickers exactly once."""
    block_size = BLOCK_SERIES.get(vectors.sparkSession)
    block_counts = vectors.groupBy(*group_cols).agg(
        F.ceil(F.count("*") / block_size).alias("n_blocks")
    )
    replicated = (
        join_lookup(vectors, block_counts, group_cols)
        .withColumn("block", F.pmod(F.xxhash64("ticker"), "n_blocks"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .select(
            *vectors.columns,
            F.least("block", "partner").alias("low"),
            F.greatest("block", "partner").alias("high"),
            (F.col("block") <= F.col("partner")).alias("is_left"),
            (F.col("block") >= F.col("partner")).alias("is_right"),
        )
    )

    def process_tile(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("ticker")
        left = rows.filter(rows["is_left"])
        right = rows.filter(rows["is_right"])
        if not len(left) or not len(right):
            return pa.table({})
        correlations = np.clip(
            as_matrix(left["vector"]) @ as_matrix(right["vector"]).T, -1, 1
        )
        is_diagonal = rows["low"][0] == rows["high"][0]
        if is_diagonal:
            np.fill_diagonal(correlations, -np.inf)
        return reducer(Tile(left, right, correlations, is_diagonal))

    return replicated.groupBy(*group_cols, "low", "high").applyInArrow(
        process_tile, schema
    )


def _top_k_per_row(
    queries: pa.Table, candidates: pa.Table, correlations: np.ndarray, k: int
) -> pa.Table:
    tickers = queries["ticker"]
    peers = candidates["ticker"]
    similarity = np.round(correlations, TIE_DECIMALS)
    rows, results = np.arange(len(tickers)), []
    for _ in range(min(k, len(peers))):
        # argmax returns the first maximum, so ties are broken by ticker order.
        best_indices = similarity.argmax(axis=1)
        matches = {
            "ticker": tickers,
            "peer": peers.take(best_indices),
            "closeness": similarity[rows, best_indices],
            "correlation": correlations[rows, best_indices],
        }
        results.append(pa.table(matches).filter(np.isfinite(matches["closeness"])))
        similarity[rows, best_indices] = -np.inf
    return pa.concat_tables(results)


def find_nearest_peers(
    vectors: DataFrame, group_cols: Sequence[str], count: int
) -> DataFrame:
    """Return each ticker's exact `count` most correlated peers in its group, ranked by `peer_no`."""
    if count < 1:
        raise ValueError(f"count must be positive, got {count}")

    def select_top_peers(tile: Tile) -> pa.Table:
        top_peers = [_top_k_per_row(tile.left, tile.right, tile.correlations, count)]
        if not tile.is_diagonal:
            top_peers.append(
                _top_k_per_row(tile.right, tile.left, tile.correlations.T.copy(), count)
            )
        return pa.concat_tables(top_peers)

    schema = "ticker string, peer string, closeness double, correlation double"
    rank_window = Window.partitionBy("ticker").orderBy(F.desc("closeness"), "peer")
    return (
        map_tiles(vectors, group_cols, select_top_peers, schema)
        .withColumn("peer_no", F.row_number().over(rank_window))
        .filter(F.col("peer_no") <= count)
        .select("ticker", "peer_no", "peer", "correlation")
    )


def _component_labels(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node index in its connected component."""
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
        labels_differ = labels[src] != labels[dst]
        src = labels[src[labels_differ]]
        dst = labels[dst[labels_differ]]
    return labels


def find_spanning_edges(
    vectors: DataFrame, group_cols: Sequence[str], threshold: float
) -> DataFrame:
    """Return (node, neighbour) edges that span the graph of pairs at or above `threshold`.

    A tile emits at most one edge per ticker, so near-duplicates do not cause quadratic output.
    """

    def build_spanning_forest(tile: Tile) -> pa.Table:
        blocks = [tile.left] if tile.is_diagonal else [tile.left, tile.right]
        tickers = pa.concat_tables(blocks)["ticker"]
        src, dst = np.nonzero(tile.correlations >= threshold)
        roots = _component_labels(
            len(tickers), src, dst + len(tickers) - len(tile.right)
        )
        edges = pa.table({"node": tickers, "neighbour": tickers.take(roots)})
        return edges.filter(roots != np.arange(len(tickers)))

    return map_tiles(
        vectors, group_cols, build_spanning_forest, "node string, neighbour string"
    )


def choose_lsh_parameters(
    n_blocks: float, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Choose (bands, bits per band) for a false-negative rate of at most `miss_rate` at `threshold`.

    Uses enough bits for the average bucket to fill at most half a block.
    """
    bits = math.ceil(math.log2(max(2 * n_blocks, 1)))
    collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
    bands = (
        1
        if collision_prob == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
    )
    return bands, bits


def find_similar_pairs(
    vectors: DataFrame, threshold: float, miss_rate: float = 1e-3, seed: int = 0
) -> DataFrame:
    """Find pairs correlated at or above `threshold` across all tickers, with exact correlations.

    Uses random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002) to compare only tickers
    that share a bucket in some band. The number of hyperplanes grows with the number of tickers,
    so buckets stay small and the cost grows far more slowly than the number of pairs.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("threshold must be in (0, 1] and miss_rate in (0, 1)")
    n_blocks = vectors.count() / BLOCK_SERIES.get(vectors.sparkSession)
    bands, bits = choose_lsh_parameters(n_blocks, threshold, miss_rate)

    @F.arrow_udf("array<bigint>")
    def compute_signatures(batch: pa.Array) -> pa.Array:
        matrix = as_matrix(batch)
        planes = np.random.default_rng(seed).standard_normal(
            (bands, matrix.shape[1], bits)
        )
        codes = np.stack(
            [(matrix @ band > 0) @ (1 << np.arange(bits)) for band in planes], axis=1
        )
        return pa.ListArray.from_arrays(
            np.arange(0, codes.size + 1, bands), codes.ravel()
        )

    def select_similar_pairs(tile: Tile) -> pa.Table:
        is_similar = tile.correlations >= threshold
        rows, columns = np.nonzero(
            np.triu(is_similar) if tile.is_diagonal else is_similar
        )
        # Deduplicate across bands by emitting a pair only for the first band in which it collides.
        left_codes = as_matrix(tile.left["codes"])
        right_codes = as_matrix(tile.right["codes"])
        for prev_band in range(tile.left["band"][0].as_py()):
            buckets_differ = (
                left_codes[rows, prev_band] != right_codes[columns, prev_band]
            )
            rows = rows[buckets_differ]
            columns = columns[buckets_differ]
        return pa.table(
            {
                "one": tile.left["ticker"].take(rows),
                "other": tile.right["ticker"].take(columns),
                "correlation": tile.correlations[rows, columns],
            }
        )

    hashed = materialize(
        vectors.select("ticker", "vector", compute_signatures("vector").alias("codes"))
    )
    bucketed = hashed.select("*", F.posexplode("codes").alias("band", "bucket"))
    schema = "one string, other string, correlation double"
    return map_tiles(bucketed, ["band", "bucket"], select_similar_pairs, schema).select(
        F.least("one", "other").alias("ticker_a"),
        F.greatest("one", "other").alias("ticker_b"),
        "correlation",
    )
