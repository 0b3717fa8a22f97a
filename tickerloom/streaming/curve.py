"""The benchmark curve, maintained incrementally from the feed of downloaded bars.

A batch updates the curve in two ways. New dates and finalized prices for recent weeks affect nearly
every ticker, so that date range is recomputed. An older correction affects only its own ticker,
whose returns are retracted from the stored daily totals and replaced with the corrected values.
Neither step scans or shuffles the full history: the curve table also serves as the trading
calendar, and each ticker's latest close is kept in a separate table.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerloom.functions.dates import date_literal
from tickerloom.operators.bars import get_latest_closes
from tickerloom.operators.calendar import TICKER_DATE_KEY, build_trading_calendar
from tickerloom.operators.joins import filter_by_names
from tickerloom.operators.partitions import deal_out
from tickerloom.operators.performance import growth
from tickerloom.operators.returns import build_daily_panel
from tickerloom.sources.scratch import materialize
from tickerloom.sources.store import KeyedTable, OutputDirectory
from tickerloom.streaming.closes import closes_table
from tickerloom.streaming.feeds import start_update_stream

# Number of trailing stored dates to recompute when a batch contains new dates or many tickers.
_RECENT_DATES = 21

# Nearly every traded ticker has a close within this many days before any date.
_TYPICAL_GAP_DAYS = 14

# A full rebuild is cheaper when more than this fraction of tickers has older corrections.
_MAX_CORRECTED_SHARE = 1 / 3

# Retracting a larger return would leave noticeable floating-point error, so it forces a rebuild.
_MAX_RETRACTED_RETURN = 1_000


def read_current_curve(output: OutputDirectory) -> DataFrame:
    """Read the benchmark's `n_tickers`, `ret` and `growth` by date."""
    return output.table("benchmark_curve").read().filter("n_tickers > 0").drop("total")


def _aggregate_daily_totals(panel: DataFrame, sign: int = 1) -> DataFrame:
    return panel.groupBy("trade_date").agg(
        (sign * F.count("*")).alias("n_tickers"),
        (sign * F.sum("fwd_ret_1d")).alias("total"),
        F.max(F.abs("fwd_ret_1d") if sign < 0 else F.lit(0.0)).alias("retracted"),
    )


def _collect_trade_dates(rows: DataFrame) -> set[dt.date]:
    return {row.trade_date for row in build_trading_calendar(rows).collect()}


def _latest_closes_table(output: OutputDirectory) -> KeyedTable:
    """Return the table of each ticker's latest close, ranked by `recency`."""
    return output.keyed_table("latest_closes", ["ticker"], rank="recency")


def _with_recency(closes: DataFrame) -> DataFrame:
    recency = F.struct("trade_date", "download_id").alias("recency")
    return closes.select("ticker", "close_price", recency)


def _get_closes_as_of(
    versions: DataFrame, latest: DataFrame, start: dt.date
) -> DataFrame:
    """Return each ticker's last close as of `start`.

    This is usually within a short lookback window or, for a delisted ticker, in `latest`. Only
    tickers that are new or resuming after a trading halt require a lookup in older history.
    """
    trade_date = F.col("trade_date")
    as_of_date = date_literal(start)
    recent_closes = _with_recency(
        versions.filter(trade_date.between(as_of_date - _TYPICAL_GAP_DAYS, as_of_date))
    )
    candidates = recent_closes.union(
        latest.filter(F.col("recency.trade_date") <= as_of_date)
    )
    missing_tickers = latest.select("ticker").subtract(candidates.select("ticker"))
    all_candidates = candidates.union(
        _with_recency(
            filter_by_names(versions.filter(trade_date <= as_of_date), missing_tickers)
        )
    )
    last_close = F.max_by("close_price", "recency").alias("close_price")
    return all_candidates.groupBy("ticker").agg(
        as_of_date.alias("trade_date"), last_close
    )


def _revise(
    stored: DataFrame, closes: KeyedTable, latest: DataFrame, changes: DataFrame
) -> DataFrame | None:
    """Return rows that sum to the updated daily totals, or None if a full rebuild is needed.

    `changes` must not have been applied to `closes` or `latest` yet.
    """
    old_versions = closes.versions()
    all_versions = old_versions.unionByName(changes)
    trade_date = F.col("trade_date")
    stored_dates = sorted(_collect_trade_dates(stored))
    first_new_date = min(
        _collect_trade_dates(changes).difference(stored_dates), default=dt.date.max
    )
    stable_dates = [
        day for day in stored_dates[:-_RECENT_DATES] if day < first_new_date
    ]
    if len(stable_dates) < 2:
        return None
    max_tickers = _MAX_CORRECTED_SHARE * stored.agg(F.max("n_tickers")).first()[0]
    is_small_correction = (
        first_new_date == dt.date.max
        and changes.select("ticker").distinct().count() <= max_tickers
    )

    # Totals through `totals_cutoff` depend only on closes through `closes_cutoff`.
    totals_cutoff, closes_cutoff = (
        stored_dates[-1:] * 2 if is_small_correction else stable_dates[-2:]
    )
    in_totals_range = trade_date <= date_literal(totals_cutoff)
    in_closes_range = trade_date <= date_literal(closes_cutoff)
    corrected_tickers = changes.filter(in_closes_range).select("ticker").distinct()
    if corrected_tickers.count() > max_tickers:
        return None
    calendar = build_trading_calendar(stored.filter(in_closes_range))
    prior_closes = filter_by_names(old_versions, corrected_tickers)

    def compute_contribution(versions: DataFrame, sign: int) -> DataFrame:
        versions_in_range = versions.filter(in_closes_range).repartition("ticker")
        return _aggregate_daily_totals(
            build_daily_panel(closes.newest(versions_in_range), calendar), sign
        )

    deltas = compute_contribution(prior_closes, -1).union(
        compute_contribution(prior_closes.unionByName(changes), 1)
    )
    if not is_small_correction:
        recent_closes = closes.newest(all_versions.filter(~in_totals_range)).select(
            *TICKER_DATE_KEY, "close_price"
        )
        seed_closes = _get_closes_as_of(
            all_versions, latest.union(_with_recency(changes)), totals_cutoff
        )
        deltas = deltas.union(
            _aggregate_daily_totals(
                build_daily_panel(recent_closes.unionByName(seed_closes))
            )
        )
    deltas = materialize(deltas)
    if not deltas.filter(F.col("retracted") > _MAX_RETRACTED_RETURN).isEmpty():
        return None
    return stored.filter(in_totals_range).unionByName(deltas, allowMissingColumns=True)


def _build_curve(totals: DataFrame, dates: DataFrame) -> DataFrame:
    """Build the curve from daily totals, with `n_tickers` set to 0 for `dates` that have none."""
    return (
        totals.select("trade_date", "n_tickers", "total")
        .union(dates.selectExpr("trade_date", "0L", "0D"))
        .groupBy("trade_date")
        .agg(F.sum("n_tickers").alias("n_tickers"), F.sum("total").alias("total"))
        .withColumn("ret", F.try_divide("total", "n_tickers"))
        .withColumn("growth", growth())
    )


def follow_curve(
    bars: DataFrame, output: OutputDirectory, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates `closes_table` and the curve, including any late corrections."""
    closes = closes_table(output)
    latest = _latest_closes_table(output)
    curve = output.table("benchmark_curve")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = materialize(get_latest_closes(batch_df))
        # The curve depends on the pre-batch closes, so update it first and only once per batch.
        if batch_id > curve.note.get("batch_id", -1):
            totals = None
            versions = changes
            dates = changes.select("trade_date")
            if closes.exists:
                totals = _revise(curve.read(), closes, latest.versions(), changes)
                versions = closes.versions().unionByName(changes)
                dates = dates.union(curve.read().select("trade_date"))
            if totals is None:
                n_rows = versions.count()
                current_closes = closes.newest(deal_out(versions, n_rows, "ticker"))
                totals = _aggregate_daily_totals(
                    build_daily_panel(current_closes, n_rows=n_rows)
                )
            curve.replace(_build_curve(totals, dates), {"batch_id": batch_id})
        latest.upsert(latest.newest(_with_recency(changes)))
        closes.upsert(changes)

    return start_update_stream(bars, output, "curve", process_batch, interval)
