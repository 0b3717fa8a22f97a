"""Approximate statistics with error bounds, using sketches, sampling and bootstrapping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.signals import bucket, is_oversold
from tickerloom.models.bootstrap import RESAMPLES, bootstrap_sharpe_intervals
from tickerloom.operators import distribution
from tickerloom.operators.bars import get_close_quotes
from tickerloom.operators.calendar import TICKER_DATE_KEY
from tickerloom.operators.joins import with_sector
from tickerloom.plans.inputs import (
    load_standard_series,
    load_daily_panel,
    load_rsi_panel,
)
from tickerloom.sources.scratch import materialize
from tickerloom.sources.tables import read_table


def approx_oversold_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the oversold rows in one pass, within a rank error of 0.1%."""
    oversold = load_rsi_panel(spark, data_dir).filter(is_oversold())
    values = distribution.stack_values(oversold, ["fwd_ret_1d", "ret_1d", "rsi"])
    return distribution.estimate_percentiles(
        values, "value", (25, 50, 75), ["column_name"]
    )


def approx_return_tails(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = (1, 5, 95, 99)
) -> DataFrame:
    """Estimate tail percentiles of daily returns by sector and year, for risk limits and cutoffs.

    Subtotal and grand total rows use sector "(all)", year 0, or both.
    """
    panel = with_sector(
        load_daily_panel(spark, data_dir), read_table(spark, data_dir, "listings")
    )
    panel_with_year = panel.withColumn("year", F.year("trade_date"))
    group_cols = ["sector", "year"]
    tails = distribution.estimate_percentiles(
        panel_with_year, "ret_1d", percents, group_cols, totals=True
    )
    return tails.fillna({"sector": "(all)", "year": 0})


def approx_ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of tickers with downloaded closes by day, month, year and overall."""
    quotes = get_close_quotes(read_table(spark, data_dir, "bars"))
    return distribution.estimate_tickers_by_period(quotes)


def scatter_sample(
    spark: SparkSession, data_dir: str, *, size: int = 1_000, seed: int = 0
) -> DataFrame:
    """Draw a small, reproducible, weighted sample for plotting, stratified by RSI bucket."""
    panel = load_rsi_panel(spark, data_dir).dropna()
    points = materialize(
        panel.select(*TICKER_DATE_KEY, bucket().alias("bucket"), "rsi", "fwd_ret_1d")
    )
    return distribution.stratified_sample(points, "bucket", TICKER_DATE_KEY, size, seed)


def sharpe_bootstrap(
    spark: SparkSession, data_dir: str, *, resamples: int = RESAMPLES, seed: int = 0
) -> DataFrame:
    """Bootstrap 95% confidence intervals for the benchmark and oversold strategy Sharpe ratios."""
    return bootstrap_sharpe_intervals(
        load_standard_series(spark, data_dir), resamples=resamples, seed=seed
    )
