"""Backtests of long, flat and short rules against the benchmark.

The default rule (series "rsi") holds a ticker for the next day while its RSI is below 30.
Capital is allocated equally across tickers whether or not they are held, and uninvested capital
earns no return. Transaction costs apply only in `strategy_net_of_costs`.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions import statistics as stats
from tickerloom.functions.dates import DateLike
from tickerloom.functions.signals import (
    OVERSOLD_BELOW,
    Rule,
    bucket,
    buy_oversold,
    buy_rising,
    is_oversold,
)
from tickerloom.operators import distribution, strategy
from tickerloom.operators.calendar import TICKER_DATE_KEY
from tickerloom.operators.performance import (
    pivot_with_benchmark,
    portfolio_returns,
    yearly_returns,
)
from tickerloom.operators.requests import RECENT_END, RECENT_START
from tickerloom.operators.returns import (
    validate_periods,
    build_daily_panel,
    build_matrix_panel,
)
from tickerloom.operators.rsi import RSI_WINDOW, with_rsi, with_rsi_columns
from tickerloom.operators.scores import join_scores_as_of, with_scores_as_of
from tickerloom.plans.inputs import build_report_panel, load_daily_panel, load_rsi_panel
from tickerloom.plans.loaders import (
    HISTORY_END,
    HISTORY_START,
    ticker_prices,
    universe_prices,
)
from tickerloom.plans.reports import write_report
from tickerloom.sources.scratch import materialize
from tickerloom.sources.store import OutputDirectory
from tickerloom.sources.tables import validate_table_schemas, read_table

THRESHOLDS = (20, 25, 30, 35, 40)

# Panel columns that user-defined rules may use as indicators.
PANEL_INDICATORS = ["rsi", "ret_1d"]


def _with_indicator(panel: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Return the panel's forward returns with the named indicator as the `indicator` column."""
    builtin_indicators = [
        "rsi",
        *(column for column in panel.columns if column.startswith("ret_")),
    ]
    if name in builtin_indicators:
        panel = with_rsi(panel).withColumnRenamed(name, "indicator")
    else:
        scores = read_table(panel.sparkSession, data_dir, "model_scores")
        if scores.where(F.col("model_name") == name).isEmpty():
            raise ValueError(
                f"{name!r} is neither one of {builtin_indicators} nor a model"
            )
        panel = with_scores_as_of(panel, scores, {"indicator": name})
    return panel.select(*TICKER_DATE_KEY, "fwd_ret_1d", "indicator")


def strategy_performance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    prices: DataFrame | None = None,
    periods: Sequence[int] = (1,),
    rule: Rule = buy_oversold,
    indicator: str = "rsi",
) -> DataFrame:
    """Backtest a rule against the benchmark and return the metrics of both.

    `indicator` is "rsi", a period return such as "ret_21d", or the name of an external model,
    whose scores apply from the date they became available. `rule` maps the indicator column to a
    position; `callbacks.series_rule` builds a rule from a pandas function. Writes `positions`, the
    report for both series, and the pivoted `growth_comparison` and `calendar_comparison` tables.

    `prices`, such as a loader's result, overrides the stored prices. Only rows with a return for
    every period in `periods` are included.
    """
    output = OutputDirectory(spark, output_dir)
    panel = build_report_panel(spark, data_dir, prices, periods)
    positions = strategy.with_positions(
        _with_indicator(panel, data_dir, indicator), rule, "indicator"
    )
    daily_returns = strategy.returns_with_benchmark(
        output.save("positions", positions), indicator
    )
    growth_curve, calendar_returns, metrics = write_report(output, daily_returns)
    comparison_builders = {
        "growth_comparison": lambda: pivot_with_benchmark(
            growth_curve, ["trade_date"], growth="growth"
        ),
        "calendar_comparison": lambda: pivot_with_benchmark(
            calendar_returns, ["year"], pct="return_pct"
        ),
    }
    output.save_all(comparison_builders)
    return metrics.drop("years")


def research_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window: int = RSI_WINDOW,
) -> DataFrame:
    """Run the full pipeline, from pages and bars to a comparison of strategy and benchmark growth.

    The stages are the tables `universe`, `universe_prices`, `rsi_panel`, `growth_curve`,
    `calendar_returns`, `metrics` and `growth_comparison`. A rerun with the same `output_dir` reuses
    stages completed from the same inputs and resumes at the first incomplete or stale one.
    """
    validate_table_schemas(spark, data_dir, "constituent_pages", "bars")
    validate_periods([window])
    output = OutputDirectory(spark, output_dir)
    prices = universe_prices(spark, data_dir, output.path)
    build_params = {"prices": output.table("universe_prices").note, "window": window}
    panel = output.save(
        "rsi_panel", with_rsi(build_daily_panel(prices), window), build_params
    )
    daily_returns = strategy.returns_with_benchmark(strategy.with_positions(panel))
    report = write_report(output, daily_returns, recipe=build_params)
    growth_comparison = pivot_with_benchmark(
        report.growth_curve, ["trade_date"], growth="growth"
    )
    return output.save("growth_comparison", growth_comparison, build_params)


def momentum_strategy_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start_date: DateLike = HISTORY_START,
    end_date: DateLike = HISTORY_END,
    periods: Sequence[int] = (1, 21),
    indicator: str = "ret_21d",
    rule: Rule = buy_rising,
) -> DataFrame:
    """Load the universe, then analyze and backtest an indicator, by default the 21-day return.

    Writes the outputs of `universe_prices` and `strategy_performance`, the `indicator_histogram`,
    and the `correlation_matrix` of the indicator and the next day's return.
    """
    output = OutputDirectory(spark, output_dir)
    prices = universe_prices(
        spark, data_dir, output.path, start_date=start_date, end_date=end_date
    )
    metrics = strategy_performance(
        spark,
        data_dir,
        output.path,
        prices=prices,
        periods=periods,
        rule=rule,
        indicator=indicator,
    )
    positions = output.table("positions").read()
    correlation_cols = ["indicator", "fwd_ret_1d"]
    analysis_builders = {
        "indicator_histogram": lambda: distribution.histogram(positions, "indicator"),
        "correlation_matrix": lambda: distribution.correlations(
            positions, correlation_cols
        ),
    }
    output.save_all(analysis_builders)
    return metrics.select("series", "n_days", "final_growth", "sharpe")


def request_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tickers: Sequence[str] | None = None,
    start_date: DateLike = RECENT_START,
    end_date: DateLike = RECENT_END,
    periods: Sequence[int] = (1,),
) -> DataFrame:
    """Report benchmark, RSI bucket and oversold strategy returns from each request's own prices.

    Requests are selected as in `ticker_prices`. Writes their prices, the per-request report for
    both series, and `bucket_returns`. Returns the final value of one unit invested in each series.
    """
    output = OutputDirectory(spark, output_dir)
    request_cols = ["request_id"]
    prices = ticker_prices(
        spark,
        data_dir,
        output.path,
        tickers=tickers,
        start_date=start_date,
        end_date=end_date,
    )
    panel = build_matrix_panel(prices, *request_cols, sorted({1, *periods}))
    panel = materialize(with_rsi(panel, series=[*request_cols, "ticker"]))
    output.save(
        "bucket_returns", distribution.bucket_means(panel, bucket(), request_cols)
    )
    daily_returns = strategy.returns_with_benchmark(
        strategy.with_positions(panel), by=request_cols
    )
    growth_curve = write_report(
        output, daily_returns, [*request_cols, "series"]
    ).growth_curve
    return growth_curve.groupBy(*request_cols).agg(
        F.expr("count_if(series = 'rsi') AS n_days"),
        F.expr("sum(n_active) FILTER (WHERE series = 'rsi') AS n_long"),
        F.expr(
            "max_by(growth, trade_date) FILTER (WHERE series != 'rsi') AS benchmark_growth"
        ),
        F.expr(
            "max_by(growth, trade_date) FILTER (WHERE series = 'rsi') AS strategy_growth"
        ),
    )


def threshold_signal(
    spark: SparkSession, data_dir: str, *, threshold: float = OVERSOLD_BELOW
) -> DataFrame:
    """Return each panel row's buy signal: 1 if RSI is below the threshold, otherwise 0."""
    position = buy_oversold("rsi", threshold).alias("position")
    return load_rsi_panel(spark, data_dir).select(*TICKER_DATE_KEY, position)


def position_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each panel row's long or flat position and the resulting strategy return."""
    positions = strategy.with_positions(load_rsi_panel(spark, data_dir))
    return positions.select(*TICKER_DATE_KEY, "rsi", "position", "strategy_ret")


def strategy_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily positions into trades, with their holding period and compound growth."""
    return strategy.extract_trades(load_rsi_panel(spark, data_dir), is_oversold())


def strategy_net_of_costs(
    spark: SparkSession, data_dir: str, *, cost_rate: float = strategy.COST_RATE
) -> DataFrame:
    """Compute the strategy's daily turnover and its growth net of transaction costs."""
    return strategy.net_of_costs(
        load_rsi_panel(spark, data_dir), is_oversold(), cost_rate
    )


def rsi_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    windows: Sequence[int] = (5, 10, 14, 21, 28),
    thresholds: Sequence[int] = THRESHOLDS,
) -> DataFrame:
    """Evaluate the strategy for each pair of RSI window and buy threshold, in one pass."""
    panel = with_rsi_columns(
        load_daily_panel(spark, data_dir), {f"rsi_{n}": n for n in windows}
    )
    position_exprs = {
        (window, threshold): buy_oversold(f"rsi_{window}", threshold)
        for window, threshold in itertools.product(windows, thresholds)
    }
    param_cols = ["rsi_window", "threshold"]
    return (
        portfolio_returns(panel, position_exprs, param_cols)
        .groupBy(*param_cols)
        .agg(
            F.sum("n_active").alias("n_long"),
            stats.compound_growth("ret").alias("final_growth"),
            stats.sharpe("ret").alias("sharpe"),
        )
    )


def walk_forward_threshold(
    spark: SparkSession, data_dir: str, *, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Backtest out of sample, trading each year with the prior year's best-performing threshold."""
    position_exprs = {
        threshold: buy_oversold("rsi", threshold) for threshold in thresholds
    }
    daily_returns = portfolio_returns(
        load_rsi_panel(spark, data_dir), position_exprs, ["threshold"]
    )
    return strategy.select_prior_year_best(
        yearly_returns(daily_returns, ["threshold"]), "threshold"
    )


def custom_strategy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate all user-defined band rules on RSI or the daily return.

    Rules that use any other indicator, or have no finite weight, are written to `skipped_rules`.
    """
    indicators = spark.range(1).select(
        F.explode(F.lit(PANEL_INDICATORS)).alias("indicator_name")
    )
    rules = strategy.validate_rules(
        read_table(spark, data_dir, "strategy_rules"), indicators
    )
    OutputDirectory(spark, output_dir).save(
        "skipped_rules", rules.where("reason IS NOT NULL")
    )
    panel = materialize(load_rsi_panel(spark, data_dir))
    indicator_values = panel.unpivot(
        [*TICKER_DATE_KEY, "fwd_ret_1d"],
        PANEL_INDICATORS,
        "indicator_name",
        "indicator",
    )
    return strategy.evaluate_rules(
        panel, indicator_values, rules.where("reason IS NULL")
    )


def model_strategy_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate user-defined band rules on the external model scores available as of each date."""
    scores = read_table(spark, data_dir, "model_scores")
    models = scores.select(F.col("model_name").alias("indicator_name")).distinct()
    rules = strategy.validate_rules(
        read_table(spark, data_dir, "strategy_rules"), models
    )
    panel = materialize(load_daily_panel(spark, data_dir).drop("ret_1d"))
    indicator_values = join_scores_as_of(panel, scores).selectExpr(
        *panel.columns, "model_name AS indicator_name", "score AS indicator"
    )
    return strategy.evaluate_rules(
        panel, indicator_values, rules.where("reason IS NULL")
    )
