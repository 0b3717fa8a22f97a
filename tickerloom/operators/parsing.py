"""Query plan helpers for steps that parse large text columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ensure_min_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan of a few highly compressed files before expensive per-row work.

    A scan that already has at least one partition per core is returned unchanged.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(n_cores) if rows.rdd.getNumPartitions() < n_cores else rows


def with_columns_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each exactly once per row.

    Spark inlines an ordinary projection into later filters, and may defer it into the loop of a
    later explode. It does neither with a generator, so a single-row generator emits the columns.
    """
    aliased_cols = (value.alias(name) for name, value in columns.items())
    return rows.select("*", F.inline_outer(F.array(F.struct(*aliased_cols))))
