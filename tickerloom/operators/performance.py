"""Portfolio returns and performance metrics.

`portfolio_returns` reduces the panel to one row per portfolio and date before any shuffle.
Downstream steps work on these short daily series; `by` names the columns that identify a series.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions import statistics as stats
from tickerloom.functions.numeric import finite_or_null
from tickerloom.operators.ordered import so_far
from tickerloom.operators.returns import date_window

BENCHMARK = "benchmark"

GrowthBase = Literal["second", "unit"]


def portfolio_returns(
    panel: DataFrame,
    positions: Mapping[object, Column],
    labels: Sequence[str] = ("series",),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the daily returns of several portfolios in one pass over the panel.

    Capital is split equally among all of a date's rows, so a flat position earns nothing. The keys
    of `positions` fill the `labels` columns; with several labels they are tuples. The other columns
    are `trade_date`, `n_tickers`, `n_active` (nonzero positions) and `ret`. The `by` columns
    identify separate panels.
    """
    portfolios = []
    for key, position in positions.items():
        values = key if isinstance(key, tuple) else (key,)
        portfolios.append(
            F.struct(
                *(
                    F.lit(value).alias(label)
                    for label, value in zip(labels, values, strict=True)
                ),
                F.count_if(position != 0).alias("n_active"),
                F.avg(position * F.col("fwd_ret_1d")).alias("ret"),
            )
        )
    return (
        panel.groupBy(*by, "trade_date")
        .agg(F.count("*").alias("n_tickers"), F.array(*portfolios).alias("portfolios"))
        .select(*by, "trade_date", "n_tickers", F.inline("portfolios"))
    )


def equal_weight_returns(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n_tickers` and the mean forward return `ret` per date, rebalancing daily."""
    return panel.groupBy(*by, "trade_date").agg(
        F.count("*").alias("n_tickers"), F.avg("fwd_ret_1d").alias("ret")
    )


def benchmark_returns(panel: DataFrame) -> DataFrame:
    """Compute the whole panel's equal-weighted daily returns as the "benchmark" series."""
    return equal_weight_returns(panel).select(F.lit(BENCHMARK).alias("series"), "*")


def growth(return_col: str = "ret", by: Sequence[str] = ()) -> Column:
    """Return the cumulative growth of one unit. The curve starts at 1 + the first return."""
    return stats.compound_growth(return_col).over(so_far(date_window(*by)))


def with_growth(daily_df: DataFrame, by: Sequence[str] = ("series",)) -> DataFrame:
    """Add the `growth` curve and the year-to-date return `ytd_pct`."""
    curves = {
        "growth": growth(by=by),
        "ytd_pct": stats.gain_percent(growth(by=[*by, "_year"])),
    }
    masked_cols = {
        name: F.when(F.col("ret").isNotNull(), curve) for name, curve in curves.items()
    }
    return (
        daily_df.withColumn("_year", F.year("trade_date"))
        .withColumns(masked_cols)
        .drop("_year")
    )


def yearly_returns(daily_df: DataFrame, by: Sequence[str] = ("series",)) -> DataFrame:
    """Compute `n_days` and compounded `return_pct` per calendar year, without annualizing."""
    return daily_df.groupBy(*by, F.year("trade_date").alias("year")).agg(
        F.count("*").alias("n_days"),
        stats.gain_percent(stats.compound_growth("ret")).alias("return_pct"),
    )


def metrics(
    daily_df: DataFrame, by: Sequence[str] = ("series",), base: GrowthBase = "second"
) -> DataFrame:
    """Compute duration, final growth, CAGR, annualized return and volatility, and Sharpe ratio.

    By default `cagr_pct` is measured from the curve's second value while all dates count towards
    its duration. `base="unit"` measures it from the initial unit invested. `cagr_pct` and `sharpe`
    are rounded to two decimal places.
    """
    bases = {
        "second": F.when(
            F.count("*") > 1, stats.compound_growth(F.expr("IF(_day <= 2, ret, 0)"))
        ),
        "unit": F.lit(1.0),
    }
    if base not in bases:
        raise ValueError(f"base must be one of {sorted(bases)}, got {base!r}")
    n_days = F.count("*")
    final_growth = stats.compound_growth("ret")
    cagr = stats.annual_growth_percent(F.try_divide(final_growth, bases[base]), n_days)
    return (
        daily_df.withColumn("_day", F.row_number().over(date_window(*by)))
        .groupBy(*by)
        .agg(
            (n_days / stats.TRADING_DAYS).alias("years"),
            n_days.alias("n_days"),
            finite_or_null(final_growth).alias("final_growth"),
            F.bround(cagr, 2).alias("cagr_pct"),
            stats.annual_return("ret").alias("ann_return"),
            stats.annual_volatility("ret").alias("ann_vol"),
            F.bround(stats.sharpe("ret"), 2).alias("sharpe"),
        )
    )


def pivot_with_benchmark(
    df: DataFrame, index_cols: Sequence[str], **values: str
) -> DataFrame:
    """Pivot the benchmark and one other series into side-by-side columns.

    Each keyword `suffix=column` produces the columns `benchmark_{suffix}` and `strategy_{suffix}`.
    """
    is_benchmark = F.col("series") == BENCHMARK
    pivot_cols = [
        F.max(F.when(condition, F.col(column))).alias(f"{prefix}_{suffix}")
        for suffix, column in values.items()
        for prefix, condition in (
            ("benchmark", is_benchmark),
            ("strategy", ~is_benchmark),
        )
    ]
    return df.groupBy(*index_cols).agg(*pivot_cols).sortWithinPartitions(*index_cols)
