"""Import, export and consolidate wide-format price CSV files."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators.calendar import TICKER_DATE_KEY
from tickerloom.operators.joins import with_sector
from tickerloom.operators.merging import consolidate_files
from tickerloom.operators.parsing import ensure_min_parallelism
from tickerloom.operators.performance import equal_weight_returns
from tickerloom.operators.returns import build_matrix_panel
from tickerloom.plans.inputs import load_stored_prices
from tickerloom.plans.reports import write_report
from tickerloom.sources import wide_csv
from tickerloom.sources.scratch import materialize
from tickerloom.sources.store import OutputDirectory, resolve_current_path
from tickerloom.sources.tables import fingerprint, read_table

_FILE_KEY = ["file_id"]


def _read_cached_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide_csv.split_lines(
        ensure_min_parallelism(read_table(spark, data_dir, "price_files")), _FILE_KEY
    )


def _parse_price_files(
    raw_files: DataFrame, file_key: list[str], output: OutputDirectory
) -> DataFrame:
    lines = materialize(wide_csv.split_lines(raw_files, file_key))
    output.save("line_quarantine", wide_csv.get_invalid_lines(lines, file_key))
    return wide_csv.parse_price_cells(lines, file_key).select(
        *file_key, *TICKER_DATE_KEY, "close_price"
    )


def import_csv_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import a directory of wide CSV files in long format, with each row's source `file_path`.

    `data_dir` either contains the CSV files directly or is a versioned export such as `sector_csv`,
    in which case only the current version is read. Invalid lines are written to `line_quarantine`.
    """
    raw_files = wide_csv.read_text_files(spark, resolve_current_path(spark, data_dir))
    return _parse_price_files(
        raw_files, ["file_path"], OutputDirectory(spark, output_dir)
    )


def read_price_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cached CSV contents to `csv_files` and import those files in long format.

    Each file is parsed with its own header, and missing cells are kept as nulls. Invalid lines are
    written to `line_quarantine` instead of failing the import.
    """
    output = OutputDirectory(spark, output_dir)
    raw_files = read_table(spark, data_dir, "price_files")
    csv_dir = output.save_files(
        "csv_files", lambda path: wide_csv.write_cached_files(raw_files, path)
    )
    return _parse_price_files(
        wide_csv.read_cached_files(spark, csv_dir), _FILE_KEY, output
    )


def wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the cached CSV files to one row per cell, with its source column and line number."""
    return wide_csv.parse_price_cells(_read_cached_lines(spark, data_dir), _FILE_KEY)


def write_price_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored prices as one wide CSV per sector, then read back and return the export.

    The export becomes the current version of `sector_csv` only after all its files are written, and
    shares no files with earlier exports. Use `store.resolve_current_path` to get its directory.
    """
    prices = load_stored_prices(spark, data_dir)
    listings = read_table(spark, data_dir, "listings")
    sectors = with_sector(prices.select("ticker").distinct(), listings)
    export_dir = OutputDirectory(spark, output_dir).save_files(
        "sector_csv", lambda path: wide_csv.write_sector_files(prices, sectors, path)
    )
    return wide_csv.read_sector_files(spark, export_dir)


def csv_cache_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all cached files into `consolidated_prices`, reporting conflicting prices.

    Each price comes from the latest file with a numeric value for it. The merge is idempotent.
    """
    prices = consolidate_files(wide_to_long(spark, data_dir))
    metadata = {"source": fingerprint(spark, data_dir, "price_files")}
    return OutputDirectory(spark, output_dir).save(
        "consolidated_prices", prices, metadata
    )


def benchmark_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the equal-weighted benchmark for each cached file, using that file's dates.

    Writes `growth_curve`, `calendar_returns` and `metrics` keyed by file, plus `line_quarantine`.
    """
    output = OutputDirectory(spark, output_dir)
    lines = materialize(_read_cached_lines(spark, data_dir))
    output.save("line_quarantine", wide_csv.get_invalid_lines(lines, _FILE_KEY))
    daily_returns = equal_weight_returns(
        build_matrix_panel(wide_csv.parse_price_cells(lines, _FILE_KEY), *_FILE_KEY),
        _FILE_KEY,
    )
    report = write_report(output, daily_returns, _FILE_KEY)
    return report.metrics.select(
        *_FILE_KEY, "n_days", "final_growth", "cagr_pct", "sharpe"
    )
