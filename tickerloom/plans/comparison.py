"""Compare the oversold strategy with the benchmark, one metric at a time, without persisting results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions import statistics as stats
from tickerloom.operators import performance
from tickerloom.operators.performance import GrowthBase, pivot_with_benchmark
from tickerloom.plans.inputs import load_standard_series


def compare_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily returns and cumulative growth for the strategy and benchmark side by side."""
    growth_df = performance.with_growth(load_standard_series(spark, data_dir))
    pivoted_df = pivot_with_benchmark(
        growth_df, ["trade_date"], n="n_active", ret="ret", growth="growth"
    )
    return pivoted_df.drop("benchmark_n").withColumnRenamed("strategy_n", "n_long")


def compare_calendar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar-year returns for the strategy and benchmark side by side."""
    return pivot_with_benchmark(
        calendar_returns(spark, data_dir), ["year", "n_days"], pct="return_pct"
    )


def strategy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strategy's daily returns and the number of tickers held on each date."""
    return load_standard_series(spark, data_dir).filter(
        F.col("series") != performance.BENCHMARK
    )


def cumulative_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative value of one unit invested for each series and date."""
    growth_df = performance.with_growth(load_standard_series(spark, data_dir))
    return growth_df.select("series", "trade_date", "growth")


def ytd_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-to-date percentage return for each series and date."""
    growth_df = performance.with_growth(load_standard_series(spark, data_dir))
    return growth_df.select("series", "trade_date", "ytd_pct")


def calendar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage return for each series and calendar year."""
    return performance.yearly_returns(load_standard_series(spark, data_dir))


def cagr(
    spark: SparkSession, data_dir: str, *, base: GrowthBase = "second"
) -> DataFrame:
    """Compute each series' compound annual growth rate in percent and the period length in years."""
    metrics_df = performance.metrics(load_standard_series(spark, data_dir), base=base)
    return metrics_df.select("series", "years", "cagr_pct")


def _aggregate_yearly_and_overall(
    spark: SparkSession, data_dir: str, measure: Column
) -> DataFrame:
    period_label = F.explode(F.array(F.year("trade_date").cast("string"), F.lit("all")))
    daily_df = load_standard_series(spark, data_dir).withColumn(
        "period_label", period_label
    )
    return daily_df.groupBy("series", "period_label").agg(
        F.count("*").alias("n_days"), measure
    )


def annualized_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' annualized mean daily return, by calendar year and overall."""
    return _aggregate_yearly_and_overall(
        spark, data_dir, stats.annual_return("ret").alias("ann_return")
    )


def annualized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' annualized volatility, by calendar year and overall."""
    return _aggregate_yearly_and_overall(
        spark, data_dir, stats.annual_volatility("ret").alias("ann_vol")
    )


def sharpe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' Sharpe ratio rounded to two decimal places, by calendar year and overall."""
    return _aggregate_yearly_and_overall(
        spark, data_dir, F.bround(stats.sharpe("ret"), 2).alias("sharpe")
    )
