"""Scale scan and shuffle partition counts with data volume to keep task size bounded."""

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickerloom.settings import SHUFFLE_PARTITIONS, TASK_ROWS, shuffle_partitions
from tickerloom.sources.files import size_in_bytes
from tickerloom.sources.tables import read_table, table_path

# Approximate minimum size of a feed row in a compressed shuffle.
_SHUFFLED_ROW_BYTES = 8

# Approximate size of a price row in a compressed file.
_STORED_ROW_BYTES = 4

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks needed to process at most `TASK_ROWS` rows per task."""
    return max(1, math.ceil(n_rows / TASK_ROWS.get(spark)))


def deal_out(rows: DataFrame, n_rows: int, *key: str) -> DataFrame:
    """Repartition by `key` into enough tasks for `n_rows`, as a multiple of the core count.

    Adaptive execution sizes partitions by compressed bytes and never adds any. Prices take about
    twenty times that space once sorted for windows, so the partition count is set explicitly.
    """
    n_tasks = estimate_task_count(rows.sparkSession, n_rows)
    if n_tasks == 1:
        return rows.repartition(*key)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(math.ceil(n_tasks / n_cores) * n_cores, *key)


@contextmanager
def small_tasks(rows: DataFrame, *paths: str) -> Iterator[None]:
    """Limit tasks to about `TASK_ROWS` rows for queries that run entirely within this context.

    `rows` is the data stored at `paths`. Spark splits scans and shuffles by compressed bytes, and a
    bar takes only a few, so a default-sized task would aggregate and sort tens of millions of rows.

    Intermediate files may compress even better, and a scan cannot split a Parquet row group. Files
    written in this context are therefore capped at `TASK_ROWS` rows, and read one per task.
    """
    spark = rows.sparkSession
    n_tasks = estimate_task_count(spark, rows.count())
    split_bytes = sum(size_in_bytes(spark, path) for path in paths) // n_tasks + 1
    shuffled_bytes = TASK_ROWS.get(spark) * _SHUFFLED_ROW_BYTES
    conf_overrides = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": split_bytes,
        "spark.sql.files.maxRecordsPerFile": TASK_ROWS.get(spark),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": shuffled_bytes,
        SHUFFLE_PARTITIONS: max(n_tasks, shuffle_partitions(spark)),
    }
    original_conf = (
        {key: spark.conf.get(key) for key in conf_overrides} if n_tasks > 1 else {}
    )
    for key in original_conf:
        spark.conf.set(key, conf_overrides[key])
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def size_tasks_for_table(
    spark: SparkSession, data_dir: str, table: str
) -> AbstractContextManager[None]:
    """Return a `small_tasks` context for an input table."""
    return small_tasks(read_table(spark, data_dir, table), table_path(data_dir, table))


def read_in_small_tasks(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table in tasks of about `TASK_ROWS` rows, regardless of when its query runs.

    A task that feeds a wide shuffle buffers all its input, and a default-sized split holds tens of
    millions of prices. Split size can only be set per session, so a large table is read in a
    separate session that copies the caller's SQL and file system settings.
    """
    df = read_table(spark, data_dir, table)
    n_bytes = size_in_bytes(spark, table_path(data_dir, table))
    n_tasks = estimate_task_count(spark, n_bytes // _STORED_ROW_BYTES)
    if n_tasks <= int(
        spark.conf.get(_MIN_PARTITIONS_CONF, None)
        or spark.sparkContext.defaultParallelism
    ):
        return df
    read_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            read_session.conf.set(key, value)
    read_session.conf.set(_MIN_PARTITIONS_CONF, n_tasks)
    # A union uses the session of its left side, so all later steps run in the caller's session.
    return df.limit(0).union(read_table(read_session, data_dir, table))
