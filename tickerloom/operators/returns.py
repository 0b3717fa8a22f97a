"""Trailing and forward returns. Periods are measured in trading days of the shared calendar."""

from collections.abc import Sequence
from numbers import Integral

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerloom.functions.numeric import is_finite, simple_return
from tickerloom.operators.calendar import (
    align_to_calendar,
    build_price_spans,
    build_trading_calendar,
    with_calendar_date,
)
from tickerloom.operators.ordered import before, so_far


def date_window(*series: str) -> WindowSpec:
    """Return a date-ordered window per series. With daily rows, the calendar bounds its size."""
    return Window.partitionBy(*series).orderBy("trade_date")


def validate_periods(periods: Sequence[int]) -> None:
    """Raise `ValueError` unless the periods are distinct positive integers."""
    if any(
        isinstance(n, bool) or not isinstance(n, Integral) or n < 1 for n in periods
    ):
        raise ValueError(f"periods must be positive whole numbers, got {list(periods)}")
    if len(set(periods)) < len(periods):
        raise ValueError(f"periods must not repeat, got {list(periods)}")


def with_returns(
    aligned_prices: DataFrame,
    periods: Sequence[int] = (1,),
    horizons: Sequence[int] = (1,),
    price: str = "filled_price",
    series: Sequence[str] = ("ticker",),
) -> DataFrame:
    """Add `fwd_ret_{n}d` for each horizon and `ret_{n}d` for each period, in a single pass.

    Each series must have a row on every date of the trading calendar.
    """
    validate_periods(periods)
    validate_periods(horizons)
    window = date_window(*series)
    forward = {
        f"fwd_ret_{n}d": simple_return(F.lead(price, n).over(window), price)
        for n in horizons
    }
    trailing = {
        f"ret_{n}d": simple_return(price, F.lag(price, n).over(window)) for n in periods
    }
    return aligned_prices.withColumns(forward | trailing)


def stack_periods(
    panel: DataFrame,
    prefix: str,
    periods: Sequence[int],
    name: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot `{prefix}_{n}d` columns into rows with n in `name` and a non-null `prefix` value."""
    validate_periods(periods)
    stack_args = ", ".join(f"{n}, {prefix}_{n}d" for n in periods)
    stacked = panel.selectExpr(
        *keep, f"stack({len(periods)}, {stack_args}) AS ({name}, {prefix})"
    )
    return stacked.filter(F.col(prefix).isNotNull())


def build_momentum_panel(
    prices: DataFrame, periods: Sequence[int], fill: bool = True
) -> DataFrame:
    """Compute the one-day forward return and each trailing return, dropping incomplete rows.

    With `fill`, gaps are forward-filled, giving zero returns and then one jump; without it, returns
    that start or end in a gap are null. An empty list of periods drops no rows.
    """
    features = ["fwd_ret_1d", *(f"ret_{n}d" for n in periods)]
    panel = with_returns(
        align_to_calendar(prices),
        periods,
        price="filled_price" if fill else "close_price",
    )
    panel = panel.select("ticker", "trade_date", *features)
    return panel.dropna(subset=features) if periods else panel


def build_daily_panel(
    prices: DataFrame, calendar: DataFrame | None = None, n_rows: int | None = None
) -> DataFrame:
    """Build the standard panel: (ticker, trade_date, fwd_ret_1d, ret_1d) where both returns exist.

    Equivalent to `build_momentum_panel(prices, [1])` but saves a sort: a one-day return depends
    only on adjacent prices, so it is known before gaps are filled. See `align_to_calendar` for
    `n_rows`.
    """
    if calendar is None:
        calendar = build_trading_calendar(prices)
    daily_df = build_price_spans(prices, calendar, n_rows).withColumn(
        "date_no", F.explode(F.sequence("first_no", "last_no"))
    )
    prev_price = F.expr("IF(date_no = first_no, price_before, price)")
    next_price = F.expr("IF(date_no = last_no, price_after, price)")
    panel = with_calendar_date(daily_df, calendar, "date_no", "trade_date").select(
        "ticker",
        "trade_date",
        simple_return(next_price, "price").alias("fwd_ret_1d"),
        simple_return("price", prev_price).alias("ret_1d"),
    )
    return panel.dropna(subset=["fwd_ret_1d", "ret_1d"])


def build_matrix_panel(
    prices: DataFrame, id_col: str, periods: Sequence[int] = (1,)
) -> DataFrame:
    """Build a panel per dense price matrix, each on its own calendar, dropping incomplete rows."""
    series = [id_col, "ticker"]
    filled_price = F.last("close_price", ignorenulls=True).over(
        so_far(date_window(*series))
    )
    panel = with_returns(
        prices.withColumn("filled_price", filled_price), periods, series=series
    )
    features = ["fwd_ret_1d", *(f"ret_{n}d" for n in periods)]
    return panel.select(*series, "trade_date", *features).dropna()


def month_end_returns(prices: DataFrame) -> DataFrame:
    """Compute each ticker's monthly close, return and YTD return, forward-filling empty months."""
    window = Window.partitionBy("ticker").orderBy("month_start")
    monthly_closes = (
        prices.filter(is_finite("close_price"))
        .groupBy("ticker", F.trunc("trade_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_obs"),
            F.max_by("close_price", "trade_date").alias("month_close"),
        )
    )
    last_month = F.coalesce(
        F.add_months(F.lead("month_start").over(window), -1), "month_start"
    )
    month_offsets = F.sequence(
        F.lit(0), F.months_between("last_month", "month_start").cast("int")
    )
    filled_closes = (
        monthly_closes.withColumn("last_month", last_month)
        .withColumn("later", F.explode(month_offsets))
        .select(
            "ticker",
            F.add_months("month_start", F.col("later")).alias("month_start"),
            F.when(F.col("later") == 0, F.col("n_obs")).otherwise(0).alias("n_obs"),
            "month_close",
        )
    )
    december_close = F.when(F.month("month_start") == 12, F.col("month_close"))
    prev_year_close = F.last(december_close, ignorenulls=True).over(before(window))
    return filled_closes.withColumns(
        {
            "ret": simple_return("month_close", F.lag("month_close").over(window)),
            "ytd_ret": simple_return("month_close", prev_year_close),
        }
    )
