"""Helpers for reading feeds as streams and starting streaming queries."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerloom.settings import SHUFFLE_PARTITIONS, shuffle_partitions
from tickerloom.sources.files import is_directory, size_in_bytes
from tickerloom.sources.scratch import scratch_scope
from tickerloom.sources.store import OutputDirectory, VersionedDirectory
from tickerloom.sources.tables import SCHEMAS, list_files, read_table, table_path

REPLAY_BATCHES = 3

_STATE_PARTITION_BYTES = 16 * 1024 * 1024


def read_feed(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving under `path`, using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _validate_append_only(output: OutputDirectory, data_dir: str, table: str) -> None:
    """Update the table's file manifest, raising if a previous file was removed or modified."""
    manifest = output.table(f"files_of_{table}")
    current_files = list_files(output.spark, data_dir, table)
    if manifest.exists and (
        changed_file := manifest.read().exceptAll(current_files).first()
    ):
        raise ValueError(
            f"the table has changed: {changed_file.path} was removed or rewritten"
        )
    manifest.replace(current_files)


def _split_into_smaller_files(
    df: DataFrame, staging_dir: VersionedDirectory, batches: int
) -> None:
    """Stage a table as about one file per batch per core, and record its source file paths."""
    n_files = batches * df.sparkSession.sparkContext.defaultParallelism
    row_counts = dict(df.groupBy("_metadata.file_path").count().collect())
    path = staging_dir.new_folder()
    df.write.option(
        "maxRecordsPerFile", math.ceil(sum(row_counts.values()) / n_files)
    ).parquet(path)
    staging_dir.commit([path], {"files": sorted(row_counts)})


def replay_table(
    output: OutputDirectory, data_dir: str, table: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table's rows, unchanged, as a stream of about `batches` micro-batches.

    Later runs pick up new files and fail if an earlier file was removed or modified. File streams
    advance by whole files, so if the table initially has fewer than `batches` files, they are
    replayed from a staged copy split into smaller files.
    """
    if batches < 1:
        raise ValueError(f"batches must be positive, got {batches}")
    spark = output.spark
    source_path = table_path(data_dir, table)

    def read_stream(path: str) -> DataFrame:
        n_files = len(spark.read.schema(SCHEMAS[table]).parquet(path).inputFiles())
        return read_feed(spark, path, table, max(1, math.ceil(n_files / batches)))

    _validate_append_only(output, data_dir, table)
    source_df = read_table(spark, data_dir, table)
    is_appendable = is_directory(spark, source_path)
    staging_dir = VersionedDirectory(spark, output.path_of(f"feed_{table}"))
    if not staging_dir.exists:
        if is_appendable and len(source_df.inputFiles()) >= batches:
            staging_dir.commit([])
        else:
            _split_into_smaller_files(source_df, staging_dir, batches)
    if not staging_dir.folders:
        return read_stream(source_path)
    if not is_appendable:
        return read_stream(*staging_dir.folders)
    is_new_file = ~F.col("_metadata.file_path").isin(staging_dir.note["files"])
    return read_stream(*staging_dir.folders).union(
        read_stream(source_path).filter(is_new_file)
    )


@contextmanager
def state_sized_for(spark: SparkSession, data_dir: str, table: str) -> Iterator[None]:
    """Cap state partitions by table size and core count for queries started in this context.

    A stateful query has one state store per shuffle partition, writes to all of them in every
    batch, and does not benefit from adaptive query execution. It copies the session config when
    it starts.
    """
    original_partitions = shuffle_partitions(spark)
    partitions_by_size = (
        size_in_bytes(spark, table_path(data_dir, table)) // _STATE_PARTITION_BYTES
    )
    target_partitions = max(partitions_by_size, spark.sparkContext.defaultParallelism)
    spark.conf.set(SHUFFLE_PARTITIONS, min(original_partitions, target_partitions))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, original_partitions)


def start_update_stream(
    stream_df: DataFrame,
    output: OutputDirectory,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch's new or changed rows.

    With an `interval` such as "1 minute", the query keeps running. Without one, it stops after
    processing all available data. Checkpoints are stored under the output directory, and scratch
    space is released after each batch.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(output.spark):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", output.path_of(f"_checkpoints/{checkpoint_name}"))
        .trigger(**trigger)
        .foreachBatch(process_batch_with_cleanup)
        .start()
    )
