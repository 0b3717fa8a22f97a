"""Input tables, each stored as a `NAME.parquet` file or directory under a common data directory."""

import hashlib
import json
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS = {
    "bars": (
        "download_id bigint, ticker string, trade_date date, field string, field_value double, "
        "fetched_at timestamp_ntz"
    ),
    "price_history": "ticker string, trade_date date, close_price double",
    "constituent_pages": (
        "page_id bigint, index_code string, url string, fetched_at timestamp_ntz, "
        "http_status int, html string"
    ),
    "price_files": "file_id bigint, file_name string, written_at timestamp_ntz, csv_text string",
    "price_requests": (
        "request_id bigint, requested_at timestamp_ntz, tickers array<string>, "
        "start_date string, end_date string"
    ),
    "watchlists": "watchlist_id bigint, ticker string",
    "listings": "ticker string, company string, sector string",
    "model_scores": (
        "score_id bigint, model_name string, ticker string, score_date date, score double, "
        "published_at timestamp_ntz"
    ),
    "strategy_rules": (
        "rule_id bigint, indicator_name string, lower_bound double, upper_bound double, "
        "weight double"
    ),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, skipping schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def validate_table_schemas(
    spark: SparkSession, data_dir: str, *table_names: str
) -> None:
    """Raise `SchemaError` on missing columns or type mismatches. Extra columns are allowed."""
    errors = []
    for name in table_names:
        dtypes = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
        for field in StructType.fromDDL(SCHEMAS[name]):
            expected = field.dataType.simpleString()
            actual = dtypes.get(field.name, "missing")
            if actual != expected:
                errors.append(
                    f"{name}.{field.name} should be {expected} but is {actual}"
                )
    if errors:
        raise SchemaError("; ".join(errors))


def list_files(spark: SparkSession, data_dir: str, *table_names: str) -> DataFrame:
    """List the path, size and modification time of each table file without reading its data."""
    paths = [table_path(data_dir, name) for name in table_names]
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files.select("path", "length", "modificationTime")


def fingerprint(spark: SparkSession, data_dir: str, *table_names: str) -> str:
    """Return a hash that changes whenever a table file is added, removed or rewritten."""
    files = list_files(spark, data_dir, *table_names)
    summary = files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns)))
    return hashlib.sha256(json.dumps(summary.first()).encode()).hexdigest()[:16]
