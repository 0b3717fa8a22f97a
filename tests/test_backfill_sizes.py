"""Tests that large backfills use small tasks, match the SQL results and restore session config."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, run_sql, get_sql_statements
from tickerloom.catalog import all_jobs
from tickerloom.settings import SHUFFLE_PARTITIONS, TASK_ROWS
from tickerloom.sources.store import KeyedTable, OutputDirectory
from tickerloom.sources.tables import read_table

N_TASKS = 12

ADVISORY_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SIZE_SETTINGS = [SHUFFLE_PARTITIONS, ADVISORY_SIZE, "spark.sql.files.maxPartitionBytes"]

BACKFILL_JOBS = [
    "stream_rsi_signals",
    "stream_feed_activity",
]


@pytest.mark.parametrize("name", BACKFILL_JOBS)
def test_batch_partitions_are_sized_by_row_count(
    spark, awkward_dir, configure, monkeypatch, name
):
    task_rows = read_table(spark, awkward_dir, "bars").count() // N_TASKS
    configure(TASK_ROWS.key, task_rows)
    original_upsert = KeyedTable.upsert
    observed = []
    original_conf = [spark.conf.get(key) for key in SIZE_SETTINGS]

    def upsert_spy(self, changes):
        session = changes.sparkSession
        n_splits = read_table(session, awkward_dir, "bars").rdd.getNumPartitions()
        observed.append(
            (n_splits, *map(session.conf.get, [SHUFFLE_PARTITIONS, ADVISORY_SIZE]))
        )
        return original_upsert(self, changes)

    monkeypatch.setattr(KeyedTable, "upsert", upsert_spy)
    actual = all_jobs()[name](spark, awkward_dir)
    assert observed and [spark.conf.get(key) for key in SIZE_SETTINGS] == original_conf
    for n_splits, shuffle_partitions, advisory_bytes in observed:
        assert (
            min(n_splits, int(shuffle_partitions)) >= N_TASKS
            and int(advisory_bytes) <= 8 * task_rows
        )
    assert_same_rows(actual, run_sql(get_sql_statements()[name], awkward_dir))


def test_feed_log_partitions_respect_task_row_limit(
    spark, awkward_dir, configure, monkeypatch, tmp_path
):
    task_rows = read_table(spark, awkward_dir, "bars").count() // N_TASKS
    data_dir = str(tmp_path / "in")
    output = OutputDirectory(spark, str(tmp_path / "out"))
    # Each file has a single row group that is several times the per-task row limit.
    read_table(spark, awkward_dir, "bars").repartition(3).write.parquet(
        f"{data_dir}/bars.parquet"
    )
    configure(TASK_ROWS.key, task_rows)
    original_upsert = KeyedTable.upsert
    partition_sizes = []

    def upsert_spy(self, changes):
        partition_counts = (
            output.table("feed_log").read().groupBy(F.spark_partition_id()).count()
        )
        partition_sizes.extend(row["count"] for row in partition_counts.collect())
        return original_upsert(self, changes)

    monkeypatch.setattr(KeyedTable, "upsert", upsert_spy)
    actual = all_jobs()["stream_feed_activity"](spark, data_dir, output.path)
    assert max(partition_sizes) <= task_rows
    assert_same_rows(
        actual, run_sql(get_sql_statements()["stream_feed_activity"], awkward_dir)
    )
