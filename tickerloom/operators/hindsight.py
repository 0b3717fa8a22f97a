"""Point-in-time RSI for each fetch date, alongside RSI computed from the corrected closes.

A correction can apply to any past date, and the RSI lookback is unbounded. Joining each date to its
full history would be quadratic, so each ticker's price changes are replayed in order instead. Bars
are first reduced to these changes, so repeated downloads of the same price add no rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.operators.calendar import TICKER_DATE_KEY
from tickerloom.operators.ordered import so_far
from tickerloom.operators.returns import validate_periods
from tickerloom.operators.rsi import RSI_WINDOW

_SCHEMA = (
    "ticker string, known_on date, trade_date date, known_rsi double, final_rsi double"
)


def _last_rsi(closes: np.ndarray, window: int) -> float | None:
    """Compute the latest RSI, skipping NaN closes and extending the lookback only as needed."""
    lookback = 4 * window
    while True:
        recent = closes[-lookback:][~np.isnan(closes[-lookback:])]
        nonzero_mask = recent[:-1] != 0
        returns = recent[1:][nonzero_mask] / recent[:-1][nonzero_mask] - 1
        gains = returns[returns > 0][-window:]
        losses = returns[returns < 0][-window:]
        if len(gains) == len(losses) == window:
            return 100 * gains.mean() / (gains.mean() - losses.mean())
        if lookback >= len(closes):
            return None
        lookback *= 4


def _replay_fetches(fetches: pa.Table, changes: pa.Table, window: int) -> pa.Table:
    fetches = fetches.sort_by("known_on")
    changes = changes.sort_by("known_on")
    dates, date_indices = np.unique(
        changes["trade_date"].to_numpy(), return_inverse=True
    )
    splits = np.searchsorted(
        changes["known_on"].to_numpy(), fetches["known_on"].to_numpy()
    )[1:]
    by_day = list(
        zip(
            np.split(date_indices, splits),
            np.split(changes["close_price"].to_numpy(), splits),
        )
    )

    closes = np.full(len(dates), np.nan)
    latest_indices = []
    known_rsi = []
    for changed_indices, prices in by_day:
        closes[changed_indices] = prices
        latest_indices.append(
            changed_indices.max(initial=latest_indices[-1] if latest_indices else 0)
        )
        known_rsi.append(_last_rsi(closes[: latest_indices[-1] + 1], window))
    final_rsi = [_last_rsi(closes[: index + 1], window) for index in latest_indices]
    return (
        fetches.append_column("trade_date", pa.array(dates[latest_indices]))
        .append_column("known_rsi", pa.array(known_rsi, pa.float64()))
        .append_column("final_rsi", pa.array(final_rsi, pa.float64()))
    )


def compute_known_and_final_rsi(
    quotes: DataFrame, window: int = RSI_WINDOW
) -> DataFrame:
    """Return the latest known `trade_date`, `known_rsi` and `final_rsi` per ticker and fetch date.

    Returns are close-to-close. Each close comes from the highest `download_id`: among downloads
    fetched by that date for `known_rsi`, and among all downloads for `final_rsi`.
    """
    validate_periods([window])
    fetched = quotes.withColumn("known_on", F.col("fetched_at").cast("date"))
    version_window = Window.partitionBy(*TICKER_DATE_KEY).orderBy("known_on")
    changes = (
        fetched.groupBy(*TICKER_DATE_KEY, "known_on")
        .agg(F.max(F.struct("download_id", "close_price")).alias("newest"))
        .withColumn(
            "close_price", F.max("newest").over(so_far(version_window))["close_price"]
        )
        .withColumn("earlier", F.lag("close_price").over(version_window))
        .filter("NOT close_price <=> earlier")
        .select(*TICKER_DATE_KEY, "known_on", "close_price")
    )
    # Re-alias the columns because the two sides of a cogroup must not share column references.
    fetches = fetched.selectExpr("ticker AS ticker", "known_on AS known_on").distinct()
    return (
        fetches.groupBy("ticker")
        .cogroup(changes.groupBy("ticker"))
        .applyInArrow(lambda left, right: _replay_fetches(left, right, window), _SCHEMA)
    )
