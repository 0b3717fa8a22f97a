"""Derived input datasets shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators.pages import parse_pages
from tickerloom.operators.parsing import ensure_min_parallelism
from tickerloom.operators.partitions import read_in_small_tasks
from tickerloom.operators.returns import build_daily_panel, build_momentum_panel
from tickerloom.operators.rsi import RSI_WINDOW, with_rsi
from tickerloom.operators.strategy import returns_with_benchmark, with_positions
from tickerloom.sources.tables import read_table


def load_stored_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored closes from `price_history`."""
    return read_in_small_tasks(spark, data_dir, "price_history")


def load_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored prices and compute their daily and next-day returns."""
    return build_daily_panel(load_stored_prices(spark, data_dir))


def load_rsi_panel(
    spark: SparkSession, data_dir: str, window: int = RSI_WINDOW
) -> DataFrame:
    """Load the daily panel and add RSI."""
    return with_rsi(load_daily_panel(spark, data_dir), window)


def build_report_panel(
    spark: SparkSession, data_dir: str, prices: DataFrame | None, periods: Sequence[int]
) -> DataFrame:
    """Build a momentum panel of complete rows from `prices`, or from the stored prices if None.

    The daily return is always included because RSI depends on it.
    """
    prices = load_stored_prices(spark, data_dir) if prices is None else prices
    multi_day_periods = [n for n in periods if n != 1]
    return (
        build_momentum_panel(prices, [1, *multi_day_periods])
        if multi_day_periods
        else build_daily_panel(prices)
    )


def load_standard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily returns for the "benchmark" and "rsi" (buy oversold tickers) series."""
    return returns_with_benchmark(with_positions(load_rsi_panel(spark, data_dir)))


def load_parsed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every fetched constituent page with its parsed symbols and validation status."""
    return parse_pages(
        ensure_min_parallelism(read_table(spark, data_dir, "constituent_pages"))
    )
