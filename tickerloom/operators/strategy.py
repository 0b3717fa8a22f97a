"""Trading rules applied to a panel: positions, trades, costs and out-of-sample selection."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions import statistics as stats
from tickerloom.functions.numeric import is_finite
from tickerloom.functions.signals import Rule, buy_oversold, in_band
from tickerloom.operators.joins import fits_broadcast
from tickerloom.operators.ordered import so_far
from tickerloom.operators.performance import BENCHMARK, growth, portfolio_returns
from tickerloom.operators.returns import date_window
from tickerloom.settings import shuffle_partitions

# Transaction cost as a fraction of the value traded.
COST_RATE = 0.001


def with_positions(
    panel: DataFrame, rule: Rule = buy_oversold, indicator_col: str = "rsi"
) -> DataFrame:
    """Add the rule's `position` (0 where it returns null) and the resulting `strategy_ret`."""
    position = F.coalesce(rule(F.col(indicator_col)).cast("double"), F.lit(0.0))
    # Adding zero normalizes -0.0 (a flat position times a negative return) to 0.0.
    strategy_ret = F.col("position") * F.col("fwd_ret_1d") + 0.0
    return panel.withColumn("position", position).withColumn(
        "strategy_ret", strategy_ret
    )


def returns_with_benchmark(
    positions: DataFrame, name: str = "rsi", by: Sequence[str] = ()
) -> DataFrame:
    """Compute daily returns for the "benchmark" series and a `position`-weighted series `name`."""
    if name == BENCHMARK:
        raise ValueError(f"a strategy cannot be named {BENCHMARK!r}")
    return portfolio_returns(
        positions, {BENCHMARK: F.lit(1.0), name: F.col("position")}, by=by
    )


def validate_rules(rules: DataFrame, indicators: DataFrame) -> DataFrame:
    """Add a rejection `reason` to each band rule, or null if it is valid.

    `indicators` must have one row per available `indicator_name`.
    """
    known_indicators = indicators.select("indicator_name", F.lit(True).alias("_known"))
    reason = (
        F.when(F.col("_known").isNull(), "unknown_indicator")
        .when(is_finite("weight"), None)
        .otherwise("invalid_weight")
    )
    joined = rules.join(known_indicators, "indicator_name", "left")
    return joined.select(*rules.columns, reason.alias("reason"))


def apply_rules(indicator_values: DataFrame, rules: DataFrame) -> DataFrame:
    """Join (ticker, indicator_name, indicator) rows to their indicator's band rules.

    Adds `rule_id` and `position`: the rule's weight inside its band and 0 outside. If the rules
    are too large to broadcast, the join is salted to avoid skew from the low-cardinality join key.
    """
    if fits_broadcast(rules):
        joined = indicator_values.join(F.broadcast(rules), "indicator_name")
    else:
        n_salts = shuffle_partitions(indicator_values.sparkSession)
        replicated_rules = rules.withColumn(
            "_lane", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        )
        salted_values = indicator_values.withColumn(
            "_lane", F.pmod(F.hash("ticker"), F.lit(n_salts))
        )
        joined = salted_values.join(
            replicated_rules.hint("merge"), ["indicator_name", "_lane"]
        )
    is_in_band = in_band(F.col("indicator"), F.col("lower_bound"), F.col("upper_bound"))
    position = F.when(is_in_band, F.col("weight")).otherwise(0.0)
    return joined.select(
        "rule_id", *indicator_values.columns, position.alias("position")
    )


def evaluate_rules(
    panel: DataFrame, indicator_values: DataFrame, rules: DataFrame
) -> DataFrame:
    """Compute `n_active`, `final_growth` and `sharpe` for each band rule over all panel dates.

    `indicator_values` holds panel rows with an `indicator_name` and its `indicator`. Only active
    positions are aggregated. The statistics are then adjusted to count inactive dates as zero
    returns, which avoids a cross join of rules and dates.
    """
    # One row per calendar date, so this is small enough to broadcast below.
    daily_counts = panel.groupBy("trade_date").agg(F.count("*").alias("n_tickers"))
    active_stats = (
        apply_rules(indicator_values, rules)
        .filter(F.col("position") != 0)
        .groupBy("rule_id", "trade_date")
        .agg(
            F.count("*").alias("n_active"),
            F.expr("sum(position * fwd_ret_1d) AS earned"),
        )
        .join(F.broadcast(daily_counts), "trade_date")
        .withColumn("ret", F.col("earned") / F.col("n_tickers"))
        .groupBy("rule_id")
        .agg(
            F.sum("n_active").alias("n_active"),
            stats.compound_growth("ret").alias("final_growth"),
            F.count("*").alias("n_busy"),
            F.avg("ret").alias("busy_mean"),
            F.when(stats.has_variation("ret"), F.var_pop("ret"))
            .otherwise(0.0)
            .alias("busy_variance"),
        )
        .withColumn("n_days", daily_counts.agg(F.count("*")).scalar())
    )
    mean = F.expr("busy_mean * n_busy / n_days")
    sum_sq_deviations = F.expr(
        "n_busy * (busy_variance + pow(busy_mean, 2) * (n_days - n_busy) / n_days)"
    )
    stddev = F.sqrt(F.try_divide(sum_sq_deviations, F.col("n_days") - 1))
    return rules.join(active_stats, "rule_id", "left").select(
        "rule_id",
        F.coalesce("n_active", F.lit(0)).alias("n_active"),
        F.coalesce("final_growth", F.lit(1.0)).alias("final_growth"),
        (math.sqrt(stats.TRADING_DAYS) * F.try_divide(mean, stddev)).alias("sharpe"),
    )


def extract_trades(panel: DataFrame, is_long: Column) -> DataFrame:
    """Group each ticker's consecutive long rows into trades. Open trades have a null `exit_date`."""
    ticker_window = date_window("ticker")
    flagged = panel.withColumn("is_long", is_long).withColumns(
        {
            "trade_no": F.count_if(~F.col("is_long")).over(so_far(ticker_window)),
            "next_date": F.lead("trade_date").over(ticker_window),
        }
    )
    return (
        flagged.filter("is_long")
        .groupBy("ticker", "trade_no")
        .agg(
            F.min("trade_date").alias("entry_date"),
            F.max_by("next_date", "trade_date").alias("exit_date"),
            F.min_by("rsi", "trade_date").alias("entry_rsi"),
            F.count("*").alias("n_days"),
            stats.compound_growth("fwd_ret_1d").alias("growth"),
        )
        .drop("trade_no")
    )


def entries(panel: DataFrame, is_long: Column) -> DataFrame:
    """Return the rows on which a long position is opened in a ticker."""
    was_long = F.lag(is_long, 1, False).over(date_window("ticker"))
    return (
        panel.withColumn("_enters", is_long & ~was_long)
        .filter("_enters")
        .drop("_enters")
    )


def net_of_costs(
    panel: DataFrame, is_long: Column, cost_rate: float = COST_RATE
) -> DataFrame:
    """Compute daily turnover, gross and net return, and net growth for a long-or-flat rule.

    Long positions are equally weighted on each date, so turnover is derived from the number of
    tickers held, bought and sold. This avoids joining weights back to the panel.
    """
    prev_long_date = F.lag(F.when(is_long, F.col("trade_date"))).over(
        date_window("ticker")
    )
    daily_counts = (
        panel.withColumns(
            {"is_long": is_long, "held_since": F.when(is_long, prev_long_date)}
        )
        .groupBy("trade_date", "held_since")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("is_long").alias("n_long"),
            F.expr("sum(IF(is_long, fwd_ret_1d, 0)) AS earned"),
        )
        .groupBy("trade_date")
        .agg(
            F.expr("1 / sum(n_rows) AS weight"),
            F.sum("n_long").alias("n_long"),
            F.expr("sum(earned) / sum(n_rows) AS gross_ret"),
            F.max("held_since").alias("held_since"),
            F.max_by("n_long", "held_since").alias("n_held"),
        )
    )
    calendar_window = date_window()
    # A ticker with no row on the previous date is treated as sold on that date and bought again.
    is_consecutive = F.col("held_since") == F.lag("trade_date").over(calendar_window)
    position_changes = daily_counts.withColumns(
        {
            "n_kept": F.when(is_consecutive, F.col("n_held")).otherwise(0),
            "weight_before": F.lag("weight", 1, 0.0).over(calendar_window),
            "n_long_before": F.lag("n_long", 1, 0).over(calendar_window),
        }
    )
    turnover = """n_kept * abs(weight - weight_before)
                  + (n_long - n_kept) * weight
                  + (n_long_before - n_kept) * weight_before"""
    return (
        position_changes.select(
            "trade_date", F.expr(turnover).alias("turnover"), "gross_ret"
        )
        .withColumn("net_ret", F.col("gross_ret") - cost_rate * F.col("turnover"))
        .withColumn("net_growth", growth("net_ret"))
    )


def select_prior_year_best(yearly_returns: DataFrame, candidate_col: str) -> DataFrame:
    """For each year, select the prior year's best candidate, with its returns in both years.

    `yearly_returns` has one `return_pct` per year for each of a small set of candidates. Ties are
    broken by the lowest `candidate_col` value.
    """
    candidate_window = Window.partitionBy(candidate_col).orderBy("year")
    is_consecutive = F.lag("year").over(candidate_window) == F.col("year") - 1
    rank_window = Window.partitionBy("year").orderBy(
        F.round("prior_pct", 9).desc(), candidate_col
    )
    return (
        yearly_returns.withColumn(
            "prior_pct",
            F.when(is_consecutive, F.lag("return_pct").over(candidate_window)),
        )
        .filter(F.col("prior_pct").isNotNull())
        .withColumn("_place", F.row_number().over(rank_window))
        .filter(F.col("_place") == 1)
        .select("year", candidate_col, "prior_pct", "return_pct")
    )
