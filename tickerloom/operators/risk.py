"""Per-ticker risk metrics: price spikes, drawdowns, and rolling volatility and beta."""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerloom.functions.numeric import is_finite, simple_return
from tickerloom.functions.statistics import TRADING_DAYS
from tickerloom.operators.ordered import so_far
from tickerloom.operators.returns import date_window


def detect_price_spikes(prices: DataFrame, factor: float) -> DataFrame:
    """Return prices more than `factor` times above or below both adjacent prices.

    The adjacent prices must be positive and within `factor` of each other.
    """
    if factor <= 1:
        raise ValueError(f"factor must be above 1, got {factor}")
    ticker_window = date_window("ticker")
    price = F.col("close_price")
    adjacent_prices = {
        "price_before": F.lag(price).over(ticker_window),
        "price_after": F.lead(price).over(ticker_window),
    }
    adjacent_min = F.least(*adjacent_prices)
    adjacent_max = F.greatest(*adjacent_prices)
    return (
        prices.filter(is_finite(price))
        .withColumns(adjacent_prices)
        .filter("price_before > 0 AND price_after > 0")
        .filter((price > factor * adjacent_max) | (factor * price < adjacent_min))
        .filter(adjacent_max <= factor * adjacent_min)
    )


def _filter_below_peak(prices: DataFrame) -> DataFrame:
    ticker_window = date_window("ticker")
    # The struct breaks ties by latest date, so matching the peak ends a drawdown.
    peak = F.max(F.struct("close_price", "trade_date")).over(so_far(ticker_window))
    return (
        prices.filter(is_finite("close_price"))
        .withColumns(
            {"peak": peak, "next_date": F.lead("trade_date").over(ticker_window)}
        )
        .filter("close_price < peak.close_price")
        .groupBy("ticker", F.col("peak.trade_date").alias("peak_date"))
        .agg(
            F.min(F.struct("close_price", "trade_date"))["trade_date"].alias(
                "trough_date"
            ),
            F.max_by("next_date", "trade_date").alias("recovery_date"),
            simple_return(F.min("close_price"), F.max("peak.close_price")).alias(
                "depth"
            ),
            F.count("*").alias("n_obs"),
        )
    )


def compute_drawdowns(prices: DataFrame) -> DataFrame:
    """Return one row per drawdown: a run of a ticker's positive prices below its running peak."""
    return _filter_below_peak(prices.filter(F.col("close_price") > 0))


def compute_growth_drawdowns(curves: DataFrame) -> DataFrame:
    """Return one row per drawdown in each series' growth curve.

    The first peak is the unit invested, dated the day before the curve. A total loss has depth -1.
    """
    prices = curves.selectExpr(
        "series AS ticker", "trade_date", "growth AS close_price"
    )
    prices = prices.withColumn(
        "is_first", F.row_number().over(date_window("ticker")) == 1
    )
    stack_sql = (
        "stack(2, trade_date, close_price, trade_date - 1, IF(is_first, 1D, NULL))"
    )
    with_initial_value = prices.selectExpr(
        "ticker", f"{stack_sql} AS (trade_date, close_price)"
    )
    return _filter_below_peak(with_initial_value).withColumnRenamed("ticker", "series")


def _window_moments(frame: WindowSpec) -> Column:
    return F.struct(
        F.avg("ret_1d").over(frame).alias("own_mean"),
        F.avg("market").over(frame).alias("market_mean"),
        F.var_pop("ret_1d").over(frame).alias("own_variance"),
        F.var_pop("market").over(frame).alias("market_variance"),
        F.covar_pop("ret_1d", "market").over(frame).alias("covariance"),
        F.col("market"),
    )


def rolling_volatility_and_beta(
    panel: DataFrame, window: int = TRADING_DAYS
) -> DataFrame:
    """Compute `ann_vol` and `beta` to the equal-weighted market over a ticker's last `window` rows.

    Spark would recompute a sliding frame for each row, and differences of running totals lose
    precision after an outlier. So each series is split into blocks of `window` rows: every window
    is the tail of one block plus the head of the next, both are running aggregates, and their
    moments are pooled (Chan, Golub and LeVeque, 1979). The cost does not depend on `window`.
    """
    if window < 2:
        raise ValueError(f"window must be at least 2, got {window}")
    # One row per trading date, so it is small enough to broadcast.
    market_returns = panel.groupBy("trade_date").agg(F.avg("ret_1d").alias("market"))
    indexed_returns = (
        panel.select("ticker", "trade_date", "ret_1d")
        .join(F.broadcast(market_returns), "trade_date")
        .withColumn("index", F.row_number().over(date_window("ticker")) - 1)
        .withColumn("block", F.expr(f"index DIV {window}"))
    )
    by_block = Window.partitionBy("ticker", "block")
    by_ticker = Window.partitionBy("ticker").orderBy("block", "index")
    partial_moments = (
        indexed_returns.withColumn(
            "tail", _window_moments(so_far(by_block.orderBy(F.desc("index"))))
        )
        .withColumn("head", _window_moments(so_far(by_block.orderBy("index"))))
        .withColumn("tail", F.lag("tail", window - 1).over(by_ticker))
        .filter(F.col("tail").isNotNull())
    )
    head, tail = F.col("head"), F.col("tail")
    head_weight = (F.col("index") % window + 1) / window

    def pool_moment(moment: str, x_mean: str, y_mean: str) -> Column:
        delta_xy = (head[x_mean] - tail[x_mean]) * (head[y_mean] - tail[y_mean])
        return head_weight * head[moment] + (1 - head_weight) * (
            tail[moment] + head_weight * delta_xy
        )

    has_market_variance = F.expr(
        "head.market_variance > 0 OR tail.market_variance > 0 OR head.market != tail.market"
    )
    beta = F.try_divide(
        pool_moment("covariance", "own_mean", "market_mean"),
        pool_moment("market_variance", "market_mean", "market_mean"),
    )
    scale = math.sqrt(TRADING_DAYS * window / (window - 1))
    return partial_moments.select(
        "ticker",
        "trade_date",
        (scale * F.sqrt(pool_moment("own_variance", "own_mean", "own_mean"))).alias(
            "ann_vol"
        ),
        F.when(has_market_variance, beta).alias("beta"),
    )
