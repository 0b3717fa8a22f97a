"""The equal-weighted benchmark: a portfolio of all tickers, rebalanced daily.

Forward returns are attributed to the date the position is taken, so a year's last row holds the
return of the next year's first trading day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions import statistics as stats
from tickerloom.operators import pages, performance
from tickerloom.operators.calendar import TICKER_DATE_KEY
from tickerloom.operators.joins import fan_out_join
from tickerloom.operators.ordered import get_max_group_size
from tickerloom.operators.performance import GrowthBase
from tickerloom.operators.requests import get_watchlist_members
from tickerloom.operators.returns import date_window, build_daily_panel
from tickerloom.operators.strategy import with_positions
from tickerloom.plans.inputs import (
    load_parsed_pages,
    build_report_panel,
    load_daily_panel,
    load_rsi_panel,
)
from tickerloom.plans.loaders import universe_prices
from tickerloom.plans.reports import write_report
from tickerloom.sources.scratch import materialize
from tickerloom.sources.store import OutputDirectory
from tickerloom.sources.tables import read_table


def benchmark_performance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    prices: DataFrame | None = None,
    periods: Sequence[int] = (1,),
    base: GrowthBase = "second",
) -> DataFrame:
    """Build the benchmark report from the stored prices and return its metrics.

    Writes `growth_curve`, `calendar_returns` and `metrics`.

    Pass `prices`, such as a loader's result, to override the stored prices. Only rows with a
    return for each of the `periods` are included.
    """
    daily_returns = performance.benchmark_returns(
        build_report_panel(spark, data_dir, prices, periods)
    )
    return write_report(
        OutputDirectory(spark, output_dir), daily_returns, base=base
    ).metrics


def benchmark_from_downloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the benchmark's calendar-year returns from index membership pages and raw bars.

    Writes the loaded prices, which the next run reuses, and the full benchmark report.
    """
    output = OutputDirectory(spark, output_dir)
    panel = build_daily_panel(universe_prices(spark, data_dir, output.path))
    report = write_report(output, performance.benchmark_returns(panel))
    return report.calendar_returns.drop("series")


def benchmark_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the benchmark's daily returns."""
    return performance.benchmark_returns(load_daily_panel(spark, data_dir))


def benchmark_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the benchmark's daily return, cumulative growth and year-to-date return."""
    return performance.with_growth(benchmark_daily(spark, data_dir)).drop("series")


def ticker_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buy-and-hold performance for each ticker, using the same metrics as the benchmark."""
    daily_returns = load_daily_panel(spark, data_dir).withColumnRenamed(
        "fwd_ret_1d", "ret"
    )
    return performance.metrics(daily_returns, ["ticker"]).drop("years")


def watchlist_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the benchmark and the oversold strategy on each watchlist."""
    # Flag each ticker's first row so that members can be counted in the same pass.
    is_first = (F.row_number().over(date_window("ticker")) == 1).alias("is_first")
    panel = with_positions(load_rsi_panel(spark, data_dir)).select(
        *TICKER_DATE_KEY, "fwd_ret_1d", "strategy_ret", is_first
    )
    members = get_watchlist_members(read_table(spark, data_dir, "watchlists"))
    daily_returns = (
        fan_out_join(panel, members, spread_by="trade_date", owner="watchlist_id")
        .groupBy("tile", "watchlist_id", "trade_date")
        .agg(
            F.count_if("is_first").alias("n_new"),
            F.avg("fwd_ret_1d").alias("benchmark_ret"),
            F.avg("strategy_ret").alias("strategy_ret"),
        )
    )
    return daily_returns.groupBy("watchlist_id").agg(
        F.sum("n_new").alias("n_tickers"),
        F.count("*").alias("n_days"),
        stats.compound_growth("benchmark_ret").alias("benchmark_growth"),
        stats.compound_growth("strategy_ret").alias("strategy_growth"),
    )


def point_in_time_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure survivorship bias by comparing yearly index returns under two membership bases.

    The "as_listed" basis uses point-in-time membership from the latest page fetched before each
    date. The "current" basis uses the latest page overall.
    """
    effective_pages = materialize(
        pages.get_effective_pages(
            pages.filter_valid_pages(load_parsed_pages(spark, data_dir))
        )
    )
    intervals = pages.build_membership_intervals(
        effective_pages, get_max_group_size(effective_pages, "index_code")
    )
    as_listed_members = intervals.filter(
        ~pages.is_excluded(F.col("ticker"))
    ).selectExpr(
        "index_code",
        "ticker",
        "'as_listed' AS basis",
        "date(joined_at) AS joined_on",
        "date(left_at) AS left_on",
    )
    current_members = pages.members(pages.get_latest_pages(effective_pages)).selectExpr(
        "index_code", "ticker", "'current' AS basis"
    )
    members = materialize(
        as_listed_members.unionByName(current_members, allowMissingColumns=True)
    )
    panel = load_daily_panel(spark, data_dir)
    holdings = (
        fan_out_join(panel, members, spread_by="trade_date", owner="index_code")
        .filter("joined_on IS NULL OR trade_date > joined_on")
        .filter("left_on IS NULL OR trade_date <= left_on")
    )
    portfolio_key = ["index_code", "basis"]
    return performance.yearly_returns(
        performance.equal_weight_returns(holdings, portfolio_key), portfolio_key
    )
