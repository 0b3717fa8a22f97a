"""Tests that skew-aware operators match standard Spark results and spread hot keys across tasks."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    day,
    make_df,
    timestamp_on_day,
    get_physical_plan,
    run_sql,
    collect_sorted,
)
from tickerloom.operators import joins, ordered
from tickerloom.operators.entry_prices import entry_prices
from tickerloom.operators.joins import (
    join_max_as_of,
    fits_broadcast,
    fan_out_join,
    join_lookup,
)
from tickerloom.plans.benchmark import watchlist_benchmarks
from tickerloom.plans.benchmark_sql import WATCHLIST_BENCHMARKS
from tickerloom.settings import BROADCAST_BYTES, TASK_ROWS


def max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    counts = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def test_scan_matches_window_functions(spark, either_plan):
    df = spark.range(600).selectExpr(
        "IF(id % 4 = 0, id % 40, -1) AS key", "id AS turn", "hash(id) % 100 AS x"
    )
    x = F.col("x")
    sparse = F.expr("IF(turn % 97 = 3, x, NULL)")
    actual = ordered.scan(
        df,
        ["key"],
        ["turn"],
        ordered.get_max_group_size(df, "key"),
        position=ordered.position(),
        size=ordered.group_size(),
        total=ordered.running_sum(x),
        peak=ordered.running_max(sparse),
        before=ordered.lag_value(x),
        after=ordered.lead_value(x),
    )
    window = Window.partitionBy("key").orderBy("turn")
    expected = {
        "position": F.count("*").over(window),
        "size": F.count("*").over(Window.partitionBy("key")),
        "total": F.sum(x).over(window),
        "peak": F.max(sparse).over(window),
        "before": F.lag(x).over(window),
        "after": F.lead(x).over(window),
    }
    assert_same_rows(actual, df.withColumns(expected))


def test_fan_out_join_spreads_hot_key_across_partitions(spark, either_plan, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    series = spark.range(400).selectExpr(
        "string(id % 4) AS ticker", "id DIV 4 AS trade_date"
    )
    subscribers = spark.range(300).selectExpr(
        "string(IF(id < 290, 0, id % 6)) AS ticker", "id"
    )
    joined = fan_out_join(series, subscribers, spread_by="trade_date")
    assert_same_rows(joined, series.join(subscribers, "ticker"))
    assert max_partition_share(joined) < 0.3


def test_owner_aggregation_reuses_join_partitioning(
    spark, either_plan, configure, monkeypatch
):
    configure(TASK_ROWS.key, 25)
    monkeypatch.setattr(joins, "_ROWS_PER_FOLLOWER", 1)
    series = spark.range(400).selectExpr(
        "nullif(id % 4, 3) AS ticker", "id DIV 4 AS trade_date"
    )
    subscribers = spark.range(300).selectExpr(
        "nullif(id % 7, 2) AS ticker", "id DIV 3 AS owner"
    )
    joined = fan_out_join(series, subscribers, spread_by="trade_date", owner="owner")
    actual = joined.groupBy("tile", "owner", "trade_date").sum("ticker").drop("tile")
    last_shuffle = re.search(r"Exchange (?!Hashed).*", get_physical_plan(actual))[0]
    assert "owner" not in last_shuffle and "REPARTITION_BY_NUM" in last_shuffle
    reference_join = series.join(subscribers, "ticker")
    assert_same_rows(
        actual, reference_join.groupBy("owner", "trade_date").sum("ticker")
    )


def test_watchlist_date_pairs_are_not_shuffled(spark, awkward_dir, either_plan):
    actual = watchlist_benchmarks(spark, awkward_dir)
    assert not re.search(
        r"Exchange \w+\(.*watchlist_id, trade_date", get_physical_plan(actual)
    )
    assert_same_rows(actual, run_sql(WATCHLIST_BENCHMARKS, awkward_dir))


def test_lookup_join_spreads_hot_key_across_partitions(spark, either_plan, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    key_expr = "CASE WHEN id < 800 THEN 0 WHEN id < 900 THEN id % 7 END AS key"
    skewed_df = spark.range(1000, numPartitions=8).selectExpr(key_expr, "id")
    lookup_df = spark.range(5).selectExpr("id AS key", "id * 10 AS value")
    joined = join_lookup(skewed_df, lookup_df, ["key"], "left")
    assert_same_rows(joined, skewed_df.join(lookup_df, "key", "left"))
    assert max_partition_share(joined) < 0.3


def test_broadcast_check_counts_bytes_not_rows(spark, configure):
    configure(BROADCAST_BYTES.key, 1000)
    assert fits_broadcast(make_df(spark, "ticker string", [("A",), (None,)] * 20))
    assert not fits_broadcast(make_df(spark, "ticker string", [("A" * 2000,)]))


def test_as_of_join_includes_equal_timestamps_and_returns_max(spark, either_plan):
    events = make_df(
        spark, "key string, at int, value int", [("a", 2, 7), ("a", 4, 5), ("a", 6, 9)]
    )
    probes = [
        ("a", 1, 0),
        ("a", 5, 0),
        ("a", 6, 0),
        ("b", 9, 0),
        *(("a", 2, n) for n in range(30)),
    ]
    probes = make_df(spark, "key string, at int, id int", probes)
    actual = join_max_as_of(probes, events, ["key"], "at", "value", largest=40)
    assert [row[-1] for row in collect_sorted(actual)] == [None, *[7] * 30, 7, 9, None]


@pytest.mark.usefixtures("either_plan")
def test_entry_window_excludes_publication_time_and_includes_one_week_cutoff(spark):
    microsecond_in_hours = 1 / 3_600_000_000
    closes = {
        "at publication": (day(2), timestamp_on_day(1, 12)),
        "just after publication": (
            day(2),
            timestamp_on_day(1, 12 + microsecond_in_hours),
        ),
        "just too late": (day(2), timestamp_on_day(8, 12 + microsecond_in_hours)),
        "last instant": (day(2), timestamp_on_day(8, 12)),
        "same day": (day(1), timestamp_on_day(1, 22)),
    }
    quotes = make_df(
        spark,
        "ticker string, trade_date date, fetched_at timestamp_ntz",
        [(ticker, *close) for ticker, close in closes.items()],
    ).selectExpr("*", "5D AS close_price", "1L AS download_id")
    scores = make_df(
        spark,
        "score_id bigint, ticker string, published_at timestamp_ntz",
        [(n, ticker, timestamp_on_day(1, 12)) for n, ticker in enumerate(closes)],
    )
    matched = collect_sorted(entry_prices(scores, quotes), "score_id", "entry_price")
    assert [price for _, price in matched] == [None, 5, None, 5, None]
