"""The relative strength index (RSI) of a panel's daily returns.

This RSI compares the mean magnitude of a ticker's last `window` gains with that of its last
`window` losses, regardless of their age. The window is not measured in days, zero returns are
ignored, and no smoothing is applied. Because the lookback is unbounded, apply date filters only
after computing the RSI.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.operators.ordered import so_far
from tickerloom.operators.returns import date_window, validate_periods

RSI_WINDOW = 14

GAIN, LOSS = 1, -1

_TICKER_KEY = ("ticker",)


def _with_direction(panel: DataFrame) -> DataFrame:
    """Add `direction`: `GAIN`, `LOSS`, or 0 for an unchanged price."""
    return panel.withColumn("direction", F.signum("ret_1d").cast("int"))


def _rolling_mean(window: int, series: Sequence[str] = _TICKER_KEY) -> Column:
    """Return the mean of the series' last `window` returns in this row's direction; null if fewer.

    Each window is summed independently. Subtracting cumulative sums would let one extreme return
    reduce the precision of all later means. Rows partitioned by ticker need no further shuffle.
    """
    validate_periods([window])
    direction_window = date_window(*series, "direction")
    total = F.sum("ret_1d").over(
        direction_window.rowsBetween(1 - window, Window.currentRow)
    )
    return F.when(F.row_number().over(direction_window) >= window, total / window)


def rolling_moves(
    panel: DataFrame, direction: int, output_col: str, window: int = RSI_WINDOW
) -> DataFrame:
    """Return only the gains or only the losses, with their rolling mean as `output_col`."""
    moves = _with_direction(panel).filter(F.col("direction") == direction)
    return moves.select(
        "ticker", "trade_date", "ret_1d", _rolling_mean(window).alias(output_col)
    )


def _last_in_direction(
    value: Column, direction: int, series: Sequence[str] = _TICKER_KEY
) -> Column:
    masked_value = F.when(F.col("direction") == direction, value)
    return F.last(masked_value, ignorenulls=True).over(so_far(date_window(*series)))


def relative_strength_index(avg_gain: Column, avg_loss: Column) -> Column:
    """Compute the RSI (0 to 100) from a mean gain and a negative mean loss."""
    return 100 * avg_gain / (avg_gain - avg_loss)


def with_gain_loss(panel: DataFrame, window: int = RSI_WINDOW) -> DataFrame:
    """Add the latest `avg_gain` and `avg_loss`, and the date on which each was last updated."""
    moves = _with_direction(panel).withColumn("_move", _rolling_mean(window))
    avg_move = F.col("_move")
    update_date = F.when(avg_move.isNotNull(), F.col("trade_date"))
    return moves.select(
        *panel.columns,
        _last_in_direction(avg_move, GAIN).alias("avg_gain"),
        _last_in_direction(update_date, GAIN).alias("gain_date"),
        _last_in_direction(avg_move, LOSS).alias("avg_loss"),
        _last_in_direction(update_date, LOSS).alias("loss_date"),
    )


def with_rsi_columns(
    panel: DataFrame, windows: Mapping[str, int], series: Sequence[str] = _TICKER_KEY
) -> DataFrame:
    """Add one named RSI column per window. All windows share the same two sorts."""
    means = {name: _rolling_mean(window, series) for name, window in windows.items()}
    latest_means = {
        name: F.array(
            _last_in_direction(F.col(name), GAIN, series),
            _last_in_direction(F.col(name), LOSS, series),
        )
        for name in means
    }
    rsi_columns = {
        name: relative_strength_index(F.col(name)[0], F.col(name)[1]) for name in means
    }
    moves = _with_direction(panel).withColumns(means)
    return moves.withColumns(latest_means).withColumns(rsi_columns).drop("direction")


def with_rsi(
    panel: DataFrame, window: int = RSI_WINDOW, series: Sequence[str] = _TICKER_KEY
) -> DataFrame:
    """Add `rsi`, which is null until the series has had `window` gains and `window` losses."""
    return with_rsi_columns(panel, {"rsi": window}, series)


def get_recent_moves(panel: DataFrame, window: int = RSI_WINDOW) -> DataFrame:
    """Return each ticker's last `window` gains and losses, the only history future RSI needs."""
    validate_periods([window])
    recency_window = Window.partitionBy("ticker", "direction").orderBy(
        F.desc("trade_date")
    )
    return (
        _with_direction(panel.filter(F.col("ret_1d") != 0))
        .withColumn("_age", F.row_number().over(recency_window))
        .filter(F.col("_age") <= window)
        .select(*panel.columns)
    )


def compute_incremental_rsi(
    history: DataFrame, new_rows: DataFrame, window: int = RSI_WINDOW
) -> DataFrame:
    """Return `new_rows` with their RSI, using the preceding panel rows in `history` as warm-up."""
    warm_up = get_recent_moves(history.select("ticker", "trade_date", "ret_1d"), window)
    combined = new_rows.withColumn("_is_later", F.lit(True)).unionByName(
        warm_up, allowMissingColumns=True
    )
    return with_rsi(combined, window).filter("_is_later").drop("_is_later")


def get_latest_rsi(returns: DataFrame, window: int = RSI_WINDOW) -> DataFrame:
    """Return the latest row for each ticker, with its RSI."""
    is_last = F.lead("trade_date").over(date_window("ticker")).isNull()
    flagged = with_rsi(returns, window).withColumn("_is_last", is_last)
    return flagged.filter("_is_last").drop("_is_last")
