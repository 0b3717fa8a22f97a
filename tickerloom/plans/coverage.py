"""Completeness checks and gap filling for stored prices against the trading calendar."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.numeric import finite_or_null
from tickerloom.operators import calendar
from tickerloom.operators.calendar import MIN_OBSERVATIONS
from tickerloom.plans.inputs import load_stored_prices


def observation_counts(
    spark: SparkSession, data_dir: str, *, min_obs: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Count each ticker's prices before gap filling, and flag tickers with at least `min_obs`."""
    return calendar.count_observations(load_stored_prices(spark, data_dir), min_obs)


def dense_tickers(
    spark: SparkSession, data_dir: str, *, min_obs: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Return the stored rows for tickers with at least `min_obs` prices."""
    dense_prices = calendar.filter_dense_tickers(
        load_stored_prices(spark, data_dir), min_obs
    )
    return dense_prices.withColumn("close_price", finite_or_null("close_price"))


def calendar_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ticker and trading date, with null for missing prices."""
    return fill_price_gaps(spark, data_dir).select(
        "ticker", "trade_date", "close_price"
    )


def fill_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each ticker's missing prices and report the staleness of each price."""
    return calendar.align_to_calendar(load_stored_prices(spark, data_dir))


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gaps from missing data, trading halts and delistings as date ranges to backfill."""
    return calendar.gaps(load_stored_prices(spark, data_dir))
