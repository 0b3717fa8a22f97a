"""Read and write wide price CSVs: a `Date,TICKER,...` header, then one line of closes per date.

Spark's CSV reader applies one schema to a whole directory, but each file here has different
tickers, so files are read as text and parsed with column expressions. Cached files use no quoting
or trimming. Exports quote only tickers that contain a comma, a quote or a line break.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerloom.functions.dates import parse_date
from tickerloom.functions.numeric import parse_number
from tickerloom.operators.calendar import align_to_calendar
from tickerloom.operators.joins import join_lookup
from tickerloom.operators.ordered import so_far, unbounded_frame
from tickerloom.operators.parsing import with_columns_once
from tickerloom.settings import shuffle_partitions
from tickerloom.sources.files import find_last_match, rename_part_files
from tickerloom.sources.scratch import materialize

_MIN_SHARDS = 64

EXPORT_FILE_NAME = "prices.csv"

# Matches a comma followed by an optionally quoted header field.
_HEADER_CELL_PATTERN = r',((?:"[^"]*+")++|[^,]*+)'


def split_lines(files_df: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Split each `csv_text` into data lines, with a rejection `reason` that is null if valid.

    `file_keys` lists the columns that identify a file. `line_no` starts at 1 after the header.
    """
    lines = F.split(F.regexp_replace("csv_text", r"\r?\n\z", ""), r"\r?\n")
    header = F.get("lines", 0).alias("header")
    numbered_df = (
        with_columns_once(files_df, lines=lines)
        .select(*file_keys, header, F.posexplode("lines").alias("line_no", "line"))
        .filter(F.col("line_no") > 0)
        .withColumn("trade_date", parse_date(F.substring_index("line", ",", 1)))
    )
    reason = (
        F.when(F.col("line") == "", "blank")
        .when(F.col("trade_date").isNull(), "invalid_date")
        .when(
            F.size(F.split("line", ",")) > F.size(F.split("header", ",")),
            "surplus_cells",
        )
    )
    return numbered_df.withColumn("reason", reason)


def get_invalid_lines(lines: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Return invalid lines with their file keys, line number and rejection reason."""
    return lines.filter(F.col("reason").isNotNull()).select(
        *file_keys, "line_no", "line", "reason"
    )


def parse_price_cells(lines: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Unpivot valid lines into one row per file, ticker and date.

    `close_price` is null for missing or non-numeric cells. Duplicate dates keep the last line, and
    duplicate tickers keep the last column. Lines are repartitioned before being split into cells,
    so a large file is processed in parallel.
    """
    valid_df = lines.filter(F.col("reason").isNull())
    deduped_df = (
        valid_df.groupBy(*file_keys, "trade_date")
        .agg(F.max_by(F.struct("line_no", "line", "header"), "line_no").alias("last"))
        .repartition(shuffle_partitions(lines.sparkSession), *file_keys, "trade_date")
        .select(*file_keys, "trade_date", "last.*")
    )
    names = F.split("header", ",")
    has_duplicates = F.size(F.array_distinct(names)) < F.size(names)
    later_names = F.slice("names", F.col("column_no") + 2, F.size("names"))
    return (
        with_columns_once(
            deduped_df, names=names, repeats=has_duplicates, cells=F.split("line", ",")
        )
        .select("*", F.posexplode("names").alias("column_no", "ticker"))
        .filter(F.col("column_no") > 0)
        .filter(~(F.col("repeats") & F.array_contains(later_names, F.col("ticker"))))
        .select(
            *file_keys,
            "ticker",
            "trade_date",
            parse_number(F.get("cells", "column_no")).alias("close_price"),
            "column_no",
            "line_no",
        )
    )


def write_cached_files(files_df: DataFrame, path: str) -> None:
    """Write each (file_id, csv_text) row to a separate file under `shard=S/file_id=N`.

    Sharding keeps each directory small and lets Spark list the files with one task per shard.
    """
    n_partitions = shuffle_partitions(files_df.sparkSession)
    shard = F.pmod(F.xxhash64("file_id"), F.lit(max(n_partitions, _MIN_SHARDS))).cast(
        "int"
    )
    # Strip the trailing newline, since the text writer appends its own.
    sharded_df = files_df.select(
        shard.alias("shard"), "file_id", F.regexp_replace("csv_text", r"\n\z", "")
    )
    sharded_df.repartitionById(n_partitions, "shard").write.partitionBy(
        "shard", "file_id"
    ).text(path)


def read_cached_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files written by `write_cached_files`, including their `file_id`."""
    return read_text_files(spark, path, "shard int, file_id bigint")


def read_text_files(
    spark: SparkSession, path: str, partition_schema: str | None = None
) -> DataFrame:
    """Read each file under `path` as one row with its `csv_text` and `file_path`.

    `partition_schema` declares the Hive-style partition columns, such as "file_id bigint".
    """
    schema = (
        "value string"
        if partition_schema is None
        else f"value string, {partition_schema}"
    )
    if partition_schema is not None and find_last_match(spark, path, "*=*") is None:
        # With no partition directories, Spark would look for these columns inside the files.
        files_df = spark.createDataFrame([], f"{schema}, file_path string")
    else:
        reader = spark.read.schema(schema).option(
            "recursiveFileLookup", partition_schema is None
        )
        files_df = reader.text(path, wholetext=True).select("*", "_metadata.file_path")
    return files_df.withColumnRenamed("value", "csv_text")


def _quote_csv_field(value: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.rlike(r'[,"\r\n]'), quoted).otherwise(value)


def _unquote_csv_field(cell: Column) -> Column:
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)


def write_sector_files(prices: DataFrame, sectors: DataFrame, path: str) -> None:
    """Write one wide CSV per sector, with sorted tickers and a line for every date in `prices`.

    `sectors` has one (ticker, sector) row per ticker. Each sector is written to a single file,
    `sector=S/prices.csv`, regardless of size. Its lines are built in parallel, then written in
    order by one task.
    """

    def concat_cells(cell: Column) -> Column:
        cells = F.sort_array(F.collect_list(F.struct("ticker", cell.alias("cell"))))
        return F.array_join(cells["cell"], ",", "").alias("cells")

    sectors = materialize(sectors)
    grouped_prices = (
        align_to_calendar(prices)
        .join(sectors, "ticker")
        .groupBy("sector", "trade_date")
    )
    headers = sectors.groupBy("sector").agg(
        concat_cells(_quote_csv_field(F.col("ticker")))
    )
    first_cell = F.coalesce(F.col("trade_date").cast("string"), F.lit("Date"))
    (
        grouped_prices.agg(concat_cells(F.col("close_price").cast("string")))
        .unionByName(headers, allowMissingColumns=True)
        .repartition("sector")
        .sortWithinPartitions("sector", F.asc_nulls_first("trade_date"))
        .select("sector", F.concat_ws(",", first_cell, "cells"))
        .write.partitionBy("sector")
        .option("maxRecordsPerFile", 0)
        .text(path)
    )
    rename_part_files(prices.sparkSession, path, EXPORT_FILE_NAME)


def _read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an export's lines. `line_no` is at most 0 for header lines and starts at 1 for data."""
    if find_last_match(spark, path, "*=*") is None:
        return spark.createDataFrame([], "sector string, line_no int, line string")
    raw_df = spark.read.schema("value string, sector string").text(path, lineSep="\n")
    lines = materialize(
        raw_df.select(
            # Spark reads an empty partition value back as null.
            F.coalesce("sector", F.lit("")).alias("sector"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("line_id"),
            F.col("value").rlike('^Date,|"').alias("is_in_header"),
            F.col("value").alias("line"),
        )
    )
    # Quoted tickers can contain line breaks, so the header extends to the last line with a quote.
    file_window = Window.partitionBy("sector").orderBy("split", "line_id")
    numbered_df = lines.withColumn("number", F.count("*").over(so_far(file_window)))
    header_end = F.max(F.when(F.col("is_in_header"), F.col("number"))).over(
        unbounded_frame(file_window)
    )
    line_no = (F.col("number") - header_end).cast("int").alias("line_no")
    repartitioned_df = lines.repartition(shuffle_partitions(spark), "line_id")
    return repartitioned_df.join(numbered_df.select("line_id", line_no), "line_id")


def read_sector_files(spark: SparkSession, path: str) -> DataFrame:
    """Read an export's cells with `column_no` and `line_no`, parsing large files in parallel."""
    lines = _read_export_lines(spark, path)
    header = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"], "\n"
    )
    tickers = F.transform(
        F.regexp_extract_all(header, F.lit(_HEADER_CELL_PATTERN)), _unquote_csv_field
    )
    headers = lines.filter("line_no <= 0").groupBy("sector").agg(tickers.alias("names"))
    ticker_lookup = materialize(
        headers.select("sector", F.posexplode("names").alias("index", "ticker"))
    )
    cells = (
        with_columns_once(lines.filter("line_no > 0"), cells=F.split("line", ","))
        .select(
            "sector", "line_no", F.get("cells", 0).alias("date"), F.posexplode("cells")
        )
        .withColumn("index", F.col("pos") - 1)
    )
    return join_lookup(cells, ticker_lookup, ["sector", "index"]).select(
        "sector",
        "ticker",
        F.col("date").try_cast("date").alias("trade_date"),
        F.col("pos").alias("column_no"),
        "line_no",
        parse_number(F.col("col")).alias("close_price"),
    )
