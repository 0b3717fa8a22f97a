"""Close prices and RSI signals maintained from the feed of downloaded bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerloom.functions.dates import date_literal
from tickerloom.functions.numeric import simple_return
from tickerloom.functions.signals import buy_oversold
from tickerloom.operators.bars import get_close_quotes, get_latest_closes
from tickerloom.operators.calendar import TICKER_DATE_KEY
from tickerloom.operators.joins import filter_by_names
from tickerloom.operators.returns import date_window
from tickerloom.operators.rsi import get_latest_rsi
from tickerloom.sources.scratch import materialize
from tickerloom.sources.store import KeyedTable, OutputDirectory
from tickerloom.streaming.feeds import start_update_stream

# Nearly every traded ticker has enough gains and losses within this many days to compute an RSI.
TYPICAL_LOOKBACK_DAYS = 180


def closes_table(output: OutputDirectory) -> KeyedTable:
    """Return the closes table, which keeps the highest `download_id` regardless of arrival order.

    Rows are clustered by year and ticker, so both recent dates and a single ticker's history are
    cheap to read.
    """
    return output.keyed_table(
        "closes",
        TICKER_DATE_KEY,
        "download_id",
        order=["year(trade_date)", *TICKER_DATE_KEY],
    )


def signals_table(output: OutputDirectory) -> KeyedTable:
    """Return the table of each ticker's latest close, RSI and position."""
    return output.keyed_table("signals", ["ticker"])


def start_closes_stream(
    bars: DataFrame, output: OutputDirectory, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts incoming closes into `closes_table`."""
    closes = closes_table(output)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        closes.upsert(get_latest_closes(batch_df))

    return start_update_stream(bars, output, "closes", process_batch, interval)


def _compute_latest_signals(closes: DataFrame) -> DataFrame:
    daily_return = simple_return(
        "close_price", F.lag("close_price").over(date_window("ticker"))
    )
    latest_rsi = get_latest_rsi(closes.withColumn("ret_1d", daily_return))
    return latest_rsi.select(
        *TICKER_DATE_KEY, "close_price", "rsi", buy_oversold().alias("position")
    )


def follow_signals(
    bars: DataFrame, output: OutputDirectory, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates `closes_table` and `signals_table`, using close-to-close returns.

    Signals for the tickers in each batch are recomputed from recent closes. Any RSI computed from
    that lookback window is exact, so only the few tickers without one need their full history.
    """
    closes = closes_table(output)
    signals = signals_table(output)

    def recompute_signals(versions: DataFrame, tickers: DataFrame) -> DataFrame:
        return _compute_latest_signals(
            closes.newest(filter_by_names(versions, tickers).repartition("ticker"))
        )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        closes.upsert(get_latest_closes(batch_df))
        affected_df = materialize(
            get_close_quotes(batch_df)
            .groupBy("ticker")
            .agg(F.max("trade_date").alias("latest"))
        )
        lookback_start = (
            date_literal(affected_df.agg(F.max("latest")).first()[0])
            - TYPICAL_LOOKBACK_DAYS
        )
        versions = closes.versions()
        tickers = affected_df.select("ticker")
        recent_signals = recompute_signals(
            versions.filter(F.col("trade_date") >= lookback_start), tickers
        )
        signals_with_rsi = materialize(recent_signals.filter(F.col("rsi").isNotNull()))
        tickers_without_rsi = tickers.join(signals_with_rsi, "ticker", "left_anti")
        signals.upsert(
            signals_with_rsi.union(recompute_signals(versions, tickers_without_rsi))
        )

    return start_update_stream(bars, output, "signals", process_batch, interval)
