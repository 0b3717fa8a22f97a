"""Corpus table schemas and helpers for reading, joining and filtering their rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.operators.joins import fits_broadcast
from tickerloom.sources.scratch import materialize
from tickerloom.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

N_FOLDS = 5

# Names of the columns returned by `row_key`.
ROW_KEY = ["id_hash", "text_hash"]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its `CORPUS_SCHEMAS` columns and any extra columns in its files."""
    return spark.read.parquet(table_path(data_dir, name))


def store_segments(segments: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a DataFrame with multi-megabyte rows, checking the page size after every row.

    By default Parquet checks only every 100 rows, and it needs page-sized off-heap buffers.
    """
    write_options = {
        f"parquet.page.size.row.check.{bound}": "1" for bound in ("min", "max")
    }
    return materialize(segments, *partition_by, options=write_options)


def fold_id() -> Column:
    """Return the fold of `doc_id`: the CRC-32 of its digits modulo 5. Null ids map to fold 0."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % N_FOLDS


def row_key() -> list[Column]:
    """Return non-null hashes of `doc_id` and `text` that form a composite row key."""
    return [
        F.xxhash64(column).alias(name)
        for column, name in zip(["doc_id", "text"], ROW_KEY)
    ]


def join_documents(
    documents: DataFrame, other: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Join on a document-level key, broadcasting `other` if it fits to avoid shuffling the text."""
    return documents.join(
        F.broadcast(other) if fits_broadcast(other) else other, join_keys, how
    )


def drop_rows(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose `row_key` is not in `keys`, preserving all columns."""
    keyed = documents.select(F.struct("*").alias("document"), *row_key())
    return join_documents(keyed, keys.select(ROW_KEY), ROW_KEY, "left_anti").select(
        "document.*"
    )


def select_rows_by_key(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one document for each matching `row_key` in `keys`, preserving all columns."""
    keyed = documents.select(F.struct("*").alias("document"), *row_key())
    matched = join_documents(keyed, keys.select(ROW_KEY), ROW_KEY, "left_semi")
    return matched.dropDuplicates(ROW_KEY).select("document.*")
