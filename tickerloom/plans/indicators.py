"""Relative strength index (RSI) jobs: full build, incremental refresh and intermediate steps."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.dates import date_literal
from tickerloom.operators import rsi as strength
from tickerloom.operators.bars import get_latest_closes
from tickerloom.operators.calendar import (
    TICKER_DATE_KEY,
    get_latest_dates,
    prices_since,
)
from tickerloom.operators.partitions import small_tasks
from tickerloom.operators.performance import benchmark_returns
from tickerloom.operators.returns import build_daily_panel
from tickerloom.operators.rsi import RSI_WINDOW, with_rsi
from tickerloom.plans.inputs import (
    build_report_panel,
    load_daily_panel,
    load_stored_prices,
    load_rsi_panel,
)
from tickerloom.plans.reports import write_report
from tickerloom.sources.scratch import materialize
from tickerloom.sources.store import OutputDirectory
from tickerloom.sources.tables import fingerprint, read_table


def rsi_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    prices: DataFrame | None = None,
    periods: Sequence[int] = (1,),
    window: int = RSI_WINDOW,
) -> DataFrame:
    """Write the strategy inputs: the `rsi_panel` table and the benchmark report.

    Rows in a ticker's warm-up period are kept with a null RSI.

    Pass `prices`, such as a loader's result, to override the stored prices. Only rows with a
    return for every period in `periods` are included.
    """
    output = OutputDirectory(spark, output_dir)
    panel = with_rsi(build_report_panel(spark, data_dir, prices, periods), window)
    panel = output.save("rsi_panel", panel)
    write_report(output, benchmark_returns(panel))
    return panel


def rsi_panel_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window: int = RSI_WINDOW,
) -> DataFrame:
    """Incrementally refresh `rsi_panel` with closes dated after the end of the price history.

    The base panel is built from the price history if missing or stale, and is otherwise never
    rewritten. Returns the rows from the history's last date onward, which are computed from each
    ticker's latest prices, gains and losses and match a full rebuild. They replace the previous
    refresh's rows, so corrected closes are applied without creating duplicates.
    """
    history = load_stored_prices(spark, data_dir)
    table = OutputDirectory(spark, output_dir).table("rsi_panel")
    base_metadata = {
        "source": fingerprint(spark, data_dir, "price_history"),
        "window": window,
    }
    if table.note.get("base") != base_metadata:
        table.replace(load_rsi_panel(spark, data_dir, window), {"base": base_metadata})

    # The history's last date has no forward return yet, so the refresh starts from that date.
    latest_dates = get_latest_dates(history, 2) or [dt.date.min]
    trade_date = F.col("trade_date")
    cutoff = date_literal(latest_dates[-1])
    refresh_metadata = {
        "base": base_metadata,
        "bars": fingerprint(spark, data_dir, "bars"),
    }
    if table.note != refresh_metadata:
        closes = get_latest_closes(
            read_table(spark, data_dir, "bars").filter(trade_date > cutoff)
        )
        recent_prices = materialize(
            prices_since(history, latest_dates[0]).union(
                closes.select(*history.columns)
            )
        )
        base_panel = table.read().filter(trade_date < cutoff)
        new_rows = strength.compute_incremental_rsi(
            base_panel, build_daily_panel(recent_prices), window
        )
        # Keep scan tasks small: each sorts its partition to find the latest gains and losses.
        with small_tasks(table.read(), *table.folders):
            table.replace_additions(new_rows, refresh_metadata)
    return table.read().filter(trade_date >= cutoff)


def rsi(spark: SparkSession, data_dir: str, *, window: int = RSI_WINDOW) -> DataFrame:
    """Return each ticker's RSI series, excluding the warm-up period."""
    return (
        load_rsi_panel(spark, data_dir, window).select(*TICKER_DATE_KEY, "rsi").dropna()
    )


def asof_gain_loss(
    spark: SparkSession, data_dir: str, *, window: int = RSI_WINDOW
) -> DataFrame:
    """Add the two RSI inputs, average gain and average loss, as of each panel row's date."""
    return strength.with_gain_loss(
        load_daily_panel(spark, data_dir).drop("fwd_ret_1d"), window
    )


def gain_loss_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split daily returns into `gain` and `loss` columns. Both are null for a zero return."""
    return load_daily_panel(spark, data_dir).selectExpr(
        *TICKER_DATE_KEY,
        "IF(ret_1d > 0, ret_1d, NULL) AS gain",
        "IF(ret_1d < 0, ret_1d, NULL) AS loss",
    )


def rolling_gain(
    spark: SparkSession, data_dir: str, *, window: int = RSI_WINDOW
) -> DataFrame:
    """Return the rolling mean of a ticker's last `window` gains on each up day."""
    return strength.rolling_moves(
        load_daily_panel(spark, data_dir), strength.GAIN, "avg_gain", window
    )


def rolling_loss(
    spark: SparkSession, data_dir: str, *, window: int = RSI_WINDOW
) -> DataFrame:
    """Return the (negative) rolling mean of a ticker's last `window` losses on each down day."""
    return strength.rolling_moves(
        load_daily_panel(spark, data_dir), strength.LOSS, "avg_loss", window
    )
