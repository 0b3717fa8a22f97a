"""Test helpers for building small tables and comparing results."""

import datetime as dt
import importlib
import importlib.util
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from numpy.testing import assert_allclose
from pyspark.sql import DataFrame, SparkSession

from tickerloom.catalog import JOB_MODULES, get_module_jobs
from tickerloom.session import build_session
from tickerloom.settings import BLOCK_SERIES, BROADCAST_BYTES, GROUP_ROWS
from tickerloom.sources.tables import SCHEMAS, table_path

NAN = float("nan")
INF = float("inf")

# Low thresholds that force small test tables to use the query plans intended for large inputs.
TINY_LIMITS = {
    GROUP_ROWS.key: "3",
    BROADCAST_BYTES.key: "1",
    BLOCK_SERIES.key: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def start_test_session() -> SparkSession:
    """Start a local session in a time zone with DST. Results must not depend on the time zone."""
    settings = {
        "spark.driver.memory": "6g",
        # Query planning dominates runtime on tiny tables, so the C1 JIT compiler is fastest.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def day(day_number: int) -> dt.date:
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return dt.date(2023, 12, 31) + dt.timedelta(days=day_number)


def timestamp_on_day(day_number: int, hours: float = 0) -> dt.datetime:
    """Return the timestamp `hours` after midnight on `day(day_number)`."""
    return dt.datetime.combine(day(day_number), dt.time()) + dt.timedelta(hours=hours)


def arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples. `schema` is a Spark DDL string or an input table name."""
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(", ")]
    columns = list(zip(*rows)) or [[]] * len(fields)
    return pa.table(
        {
            name: pa.array(values, _ARROW_TYPES[dtype])
            for (name, dtype), values in zip(fields, columns, strict=True)
        }
    )


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Build a DataFrame from tuples. `schema` is a Spark DDL string or an input table name."""
    return spark.createDataFrame(arrow_table(schema, rows), SCHEMAS.get(schema, schema))


def price_rows(**closes_by_ticker) -> list[tuple]:
    """Build price rows from each ticker's closes, starting on day 1. Use `...` to skip a day."""
    return [
        (ticker, day(day_number), close)
        for ticker, closes in closes_by_ticker.items()
        for day_number, close in enumerate(closes, start=1)
        if close is not ...
    ]


def write_tables(data_dir: Path, **tables) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), table_path(str(data_dir), name)
        )
    return str(data_dir)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    selected_cols = columns or df.columns
    return [
        tuple(row)
        for row in df.select(*selected_cols).orderBy(*selected_cols).collect()
    ]


def values(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect one column as a list, ordered by ticker and trade date by default."""
    order_by = order_by or [
        name for name in ("ticker", "trade_date") if name in df.columns
    ]
    return [row[column] for row in df.orderBy(*order_by).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan with expression IDs removed."""
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


def get_sql_statements() -> dict[str, str]:
    """Return the reference DuckDB statement for each job that has one, keyed by job name."""
    statements = {}
    for module in JOB_MODULES:
        if importlib.util.find_spec(f"{module.__name__}_sql"):
            sql = vars(importlib.import_module(f"{module.__name__}_sql"))
            statements |= {
                name: sql[name.upper()]
                for name in get_module_jobs(module)
                if name.upper() in sql
            }
    return statements


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    ordered_fields = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in ordered_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
            continue
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name}"
            actual_col = actual_col.drop_null()
            expected_col = expected_col.drop_null()
            assert_allclose(
                actual_col,
                expected_col,
                rtol=1e-9,
                atol=1e-11,
                equal_nan=False,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
