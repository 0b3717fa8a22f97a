"""Materialize intermediate results to shared storage so they survive executor loss."""

import posixpath
import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from tickerloom.sources.files import create_temp_dir, remove_temp_dir

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_dirs: ContextVar[list[str] | None] = ContextVar(
    "folders_in_scope", default=None
)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory under the cluster's checkpoint directory.

    It is deleted when the enclosing `scratch_scope` exits, or on application exit if unscoped.
    """
    sc = spark.sparkContext
    parent_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not parent_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        parent_dir = tempfile.gettempdir()
    scratch_dir = create_temp_dir(spark, parent_dir)
    if (created_dirs := _scoped_dirs.get()) is not None:
        created_dirs.append(scratch_dir)
    return scratch_dir


def materialize(
    rows: DataFrame, *partition_by: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, truncating its lineage.

    Downstream steps benefit from column pruning, and the optimizer gets accurate size statistics.
    """
    spark = rows.sparkSession
    path = posixpath.join(create_scratch_dir(spark), "rows")
    rows.write.options(**options or {}).partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch directories created in this scope when it exits.

    Yields a variant of `materialize` for results that must outlive the scope.
    """
    outer_context, created_dirs = copy_context(), []
    token = _scoped_dirs.set(created_dirs)
    try:
        yield lambda rows: outer_context.run(materialize, rows)
    finally:
        _scoped_dirs.reset(token)
        for scratch_dir in created_dirs:
            remove_temp_dir(spark, scratch_dir)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection.

    Intended for a chain of materialized steps that never reuse earlier shuffle output.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
