"""Tests that partition count scales with input size, bounding task size with identical results."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    arrow_table,
    assert_same_rows,
    day,
    get_physical_plan,
    run_sql,
    get_sql_statements,
)
from tickerloom.catalog import all_jobs
from tickerloom.operators import calendar
from tickerloom.plans.inputs import load_stored_prices
from tickerloom.settings import TASK_ROWS, shuffle_partitions
from tickerloom.sources.store import StoredTable
from tickerloom.sources.tables import read_table, table_path

N_TASKS = 12

PANEL_JOBS = [
    "signal_decay",
    "rolling_risk",
    "signal_premia",
    "rsi_parameter_sweep",
    "research_run",
    "approx_oversold_quartiles",
    "custom_strategy",
    "direction_classifier",
    "oversold_screen",
    "oversold_summary",
    "return_regimes",
    "rsi_panel",
    "rsi_panel_refresh",
    "scatter_sample",
    "signal_study",
    "walk_forward_model_strategy",
    "ticker_return_regressions",
]


@pytest.mark.parametrize("name", PANEL_JOBS)
def test_ticker_partition_count_scales_with_row_count(
    spark, awkward_dir, configure, plans, name
):
    table = read_table(
        spark, awkward_dir, "bars" if name == "research_run" else "price_history"
    )
    configure(TASK_ROWS.key, table.count() // N_TASKS)
    actual = all_jobs()[name](spark, awkward_dir)
    plan = "\n".join([get_physical_plan(actual), *plans])
    partition_counts = re.findall(
        r"hashpartitioning\(ticker, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert max(map(int, partition_counts), default=0) >= N_TASKS
    if name in get_sql_statements():
        assert_same_rows(actual, run_sql(get_sql_statements()[name], awkward_dir))


@pytest.mark.parametrize("name", ["research_run", "universe_prices"])
def test_bars_are_reduced_to_closes_in_bounded_partitions(
    spark, awkward_dir, configure, monkeypatch, name
):
    configure(TASK_ROWS.key, read_table(spark, awkward_dir, "bars").count() // N_TASKS)
    replace = StoredTable.replace
    partition_counts = []
    initial_count = shuffle_partitions(spark)

    def replace_spy(self, df, note=None):
        if self.path.endswith("universe_prices"):
            n_splits = read_table(spark, awkward_dir, "bars").rdd.getNumPartitions()
            partition_counts.extend([n_splits, shuffle_partitions(spark)])
        return replace(self, df, note)

    monkeypatch.setattr(StoredTable, "replace", replace_spy)
    actual = all_jobs()[name](spark, awkward_dir)
    assert (
        min(partition_counts) >= N_TASKS and shuffle_partitions(spark) == initial_count
    )
    assert_same_rows(actual, run_sql(get_sql_statements()[name], awkward_dir))


def test_refresh_sorts_stored_panel_in_bounded_partitions(
    spark, awkward_dir, configure, monkeypatch
):
    n_tasks = 4 * max(N_TASKS, spark.sparkContext.defaultParallelism)
    configure(
        TASK_ROWS.key,
        read_table(spark, awkward_dir, "price_history").count() // n_tasks,
    )
    replace_additions = StoredTable.replace_additions
    avg_partition_sizes = []

    def replace_additions_spy(self, df, note=None):
        avg_partition_sizes.append(
            self.read().count() / self.read().rdd.getNumPartitions()
        )
        return replace_additions(self, df, note)

    monkeypatch.setattr(StoredTable, "replace_additions", replace_additions_spy)
    actual = all_jobs()["rsi_panel_refresh"](spark, awkward_dir)
    assert max(avg_partition_sizes) <= TASK_ROWS.get(spark)
    assert_same_rows(
        actual, run_sql(get_sql_statements()["rsi_panel_refresh"], awkward_dir)
    )


@pytest.fixture
def one_file_dir(configure, tmp_path) -> str:
    """Write synthetic prices for `N_TASKS` tasks to a file Spark would read as one partition."""
    n_dates = 200
    rows = [
        (
            f"T{ticker}",
            day(date),
            50.0 + (date * date + ticker) % 17 + date / (7 + ticker),
        )
        for ticker in range(N_TASKS)
        for date in range(n_dates)
    ]
    path = Path(table_path(str(tmp_path), "price_history")) / "prices.parquet"
    path.parent.mkdir()
    pq.write_table(
        arrow_table("price_history", rows), path, row_group_size=n_dates // 2
    )
    configure(TASK_ROWS.key, n_dates)
    configure("spark.sql.files.minPartitionNum", 1)
    configure("spark.sql.files.openCostInBytes", 1)
    return str(tmp_path)


def test_ticker_shuffle_input_partitions_are_bounded(
    spark, one_file_dir, configure, monkeypatch
):
    job = all_jobs()["ticker_return_regressions"]
    deal_out = calendar.deal_out
    partition_sizes = []

    def repartition_spy(df, *args):
        partition_sizes.extend(
            n for _, n in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return deal_out(df, *args)

    monkeypatch.setattr(calendar, "deal_out", repartition_spy)
    actual = sorted(job(spark, one_file_dir).collect())
    assert max(partition_sizes) <= TASK_ROWS.get(spark)
    assert sum(partition_sizes) == N_TASKS * TASK_ROWS.get(spark)
    configure(TASK_ROWS.key, TASK_ROWS.default)
    assert len(actual) == N_TASKS and actual == sorted(
        job(spark, one_file_dir).collect()
    )


def test_split_scan_respects_session_config_without_modifying_it(
    spark, one_file_dir, configure
):
    # Add a deliberately corrupt file.
    Path(table_path(one_file_dir, "price_history"), "broken.parquet").write_text(
        "not a table"
    )
    configure("spark.sql.files.ignoreCorruptFiles", "true")
    initial_conf = spark.conf.getAll
    prices = load_stored_prices(spark, one_file_dir)
    assert prices.sparkSession is spark and spark.conf.getAll == initial_conf
    expected = read_table(spark, one_file_dir, "price_history")
    assert prices.schema == expected.schema and sorted(prices.collect()) == sorted(
        expected.collect()
    )
