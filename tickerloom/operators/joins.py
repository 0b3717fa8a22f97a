"""Joins that keep tasks balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.operators import ordered
from tickerloom.operators.partitions import deal_out, estimate_task_count
from tickerloom.settings import BROADCAST_BYTES, GROUP_ROWS, shuffle_partitions

# A key outside the 10,000 most frequent holds under 0.01% of the rows and is not salted.
_MAX_SALTED_KEYS = 10_000

# Order-of-magnitude estimate of the ticker history rows joined to each subscriber.
_ROWS_PER_FOLLOWER = 1_000

# Maximum number of salt buckets for dates. Subscribers are replicated to every bucket.
_MAX_SALT_BUCKETS = 512

# Packed in an array, this many subscribers take about as much space as one row.
_MAX_FANOUT_PER_ROW = 4

# Maximum number of literal values in an IN filter.
_MAX_PUSHDOWN_VALUES = 100


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size fits `BROADCAST_BYTES`. Supports scalars and flat arrays."""
    row_bytes = F.lit(8 * (len(rows.columns) + 1)).cast("long")
    for name, dtype in rows.dtypes:
        if dtype.startswith("array"):
            row_bytes += 8 * F.coalesce(F.array_size(name), F.lit(0))
        if dtype in ("string", "array<string>"):
            row_bytes += F.octet_length(F.concat_ws("", name))
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES.get(
        rows.sparkSession
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    rows_per_bucket: int,
    how: str,
) -> DataFrame:
    """Join by salting the hot keys of `left` and replicating matching `right` rows to each bucket."""
    key = list(key)
    hot_keys = F.broadcast(
        left.groupBy(*key)
        .agg(F.ceil(F.count("*") / rows_per_bucket).alias("_shards"))
        .filter(F.col("_shards") > 1)
        .orderBy(F.desc("_shards"), *key)
        .limit(_MAX_SALTED_KEYS)
    )
    n_salts = F.coalesce("_shards", F.lit(1))
    salted = left.join(hot_keys, key, "left").select(
        *left.columns, F.pmod(F.xxhash64(*left.columns), n_salts).alias("_shard")
    )
    replicated = right.join(hot_keys, key, "left").select(
        *right.columns, F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_shard")
    )
    return salted.join(replicated.hint("merge"), [*key, "_shard"], how).drop("_shard")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join distinct, possibly skewed rows to a lookup table with one row per key.

    Adaptive query execution (AQE) does not split a skewed join whose other side is an aggregate,
    as lookup tables usually are. The lookup is broadcast if it fits; otherwise hot keys are salted.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(key), how)
    return _salted_join(rows, lookup, key, GROUP_ROWS.get(rows.sparkSession), how)


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `rows` to the distinct `keys`, avoiding a shuffle if the keys can be broadcast."""
    return join_lookup(rows, keys, keys.columns, "left_semi").select(*rows.columns)


def filter_by_names(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Filter like `filter_by_keys` on one string column, pushing short lists down to the scan."""
    pushdown_values = [
        name for (name,) in names.limit(_MAX_PUSHDOWN_VALUES + 1).collect()
    ]
    if len(pushdown_values) > _MAX_PUSHDOWN_VALUES:
        return filter_by_keys(rows, names)
    return rows.filter(F.col(*names.columns).isin(pushdown_values))


def _tiled_join(
    series: DataFrame,
    subscribers: DataFrame,
    key: Sequence[str],
    spread_by: str,
    owner: str,
) -> DataFrame:
    """Join with one task per `tile`, a combination of an `owner` bucket and a `spread_by` salt.

    Each key's subscribers are sorted before its series rows, so joined pairs are never shuffled.
    """
    spark = series.sparkSession
    key = list(key)
    n_subscribers = subscribers.count()
    n_owner_buckets = estimate_task_count(spark, n_subscribers // _MAX_FANOUT_PER_ROW)
    n_salts = max(
        shuffle_partitions(spark),
        estimate_task_count(spark, n_subscribers * _ROWS_PER_FOLLOWER),
    )
    n_salts = min(n_salts, _MAX_SALT_BUCKETS)
    packed = (
        subscribers.dropna(subset=key)
        .groupBy(*key, F.pmod(F.hash(owner), n_owner_buckets).alias("_lot"))
        .agg(
            F.collect_list(F.struct(*subscribers.drop(*key).columns)).alias(
                "_followers"
            )
        )
    )
    first_tile = F.col("_lot") * n_salts
    replicated = packed.withColumn(
        "tile", F.explode(F.sequence(first_tile, first_tile + n_salts - 1))
    )
    matched_series = series.join(packed.select(*key, "_lot"), key)
    matched_series = matched_series.withColumn(
        "tile", first_tile + F.pmod(F.hash(spread_by), n_salts)
    )
    is_series_row = F.col("_followers").isNull()
    subscribers_first = ordered.so_far(
        Window.partitionBy("tile", *key).orderBy(is_series_row)
    )
    return (
        matched_series.unionByName(replicated, allowMissingColumns=True)
        .repartitionById(n_owner_buckets * n_salts, "tile")
        .withColumn("_found", F.first("_followers").over(subscribers_first))
        .filter(is_series_row)
        .select(*dict.fromkeys([*key, *series.columns]), F.inline("_found"), "tile")
    )


def fan_out_join(
    series: DataFrame,
    subscribers: DataFrame,
    key: Sequence[str] = ("ticker",),
    spread_by: str | None = None,
    owner: str | None = None,
) -> DataFrame:
    """Join each subscriber (a list entry, request or index member) to the rows of its ticker.

    `series` has a bounded number of rows per key, but one key may have most of the subscribers.
    AQE cannot detect this skew because it only appears in the join output.

    Subscribers are broadcast if they fit, and salted otherwise. When broadcasting, repartitioning
    the matched series by `spread_by` first spreads a hot key across all tasks and lets a later
    aggregation by that column run without another shuffle.

    To aggregate full histories by `spread_by` and a subscriber column, pass that column as `owner`.
    The task count then scales with the number of subscribers, and a `tile` column is added.
    Including `tile` in the grouping avoids another shuffle for any number of subscribers.
    """
    if not fits_broadcast(subscribers):
        if owner is not None:
            return _tiled_join(series, subscribers, key, spread_by, owner)
        rows_per_bucket = max(
            1, GROUP_ROWS.get(series.sparkSession) // _ROWS_PER_FOLLOWER
        )
        columns = dict.fromkeys([*key, *series.columns, *subscribers.columns])
        return _salted_join(subscribers, series, key, rows_per_bucket, "inner").select(
            *columns
        )
    if spread_by is not None:
        matched_series = series.join(F.broadcast(subscribers), list(key), "left_semi")
        n_rows = 0 if owner is None else subscribers.count() * _ROWS_PER_FOLLOWER
        series = deal_out(matched_series, n_rows, spread_by).sortWithinPartitions(
            spread_by
        )
    joined = series.join(F.broadcast(subscribers), list(key))
    return joined if owner is None else joined.withColumn("tile", F.lit(0))


def join_max_as_of(
    probes: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    time_col: str,
    value: str,
    largest: int,
) -> DataFrame:
    """Add to each probe row the maximum `value` among its key's events at or before its `time_col`.

    Both sides are unioned and sorted, so probe-event pairs are never generated. A struct value is
    compared by its leading fields, with the rest as payload. `largest` is an upper bound on the
    combined number of probes and events per key.
    """
    # Events sort before probes with the same timestamp. The hash lets a hot timestamp span tasks.
    tiebreaker = F.shiftrightunsigned(F.xxhash64(*probes.columns), 1)
    timeline = events.select(
        *key, time_col, value, F.lit(-1).alias("_turn")
    ).unionByName(probes.withColumn("_turn", tiebreaker), allowMissingColumns=True)
    aggregates = {value: ordered.running_max(F.col(value))}
    return (
        ordered.scan(timeline, key, [time_col, "_turn"], largest, **aggregates)
        .filter(F.col("_turn") >= 0)
        .select(*probes.columns, value)
    )


def with_sector(rows: DataFrame, listings: DataFrame) -> DataFrame:
    """Add each ticker's sector, or "unknown" if the ticker is unlisted or has no sector."""
    joined = rows.join(listings.select("ticker", "sector"), "ticker", "left")
    return joined.withColumn("sector", F.coalesce("sector", F.lit("unknown")))
