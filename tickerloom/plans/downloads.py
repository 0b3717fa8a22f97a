"""Validate, deduplicate and reconcile raw, overlapping downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.dates import DateLike, traded_between
from tickerloom.operators import bars
from tickerloom.operators.calendar import TICKER_DATE_KEY, build_trading_calendar
from tickerloom.operators.merging import upsert_closes, reconcile_closes
from tickerloom.operators.requests import RECENT_END, RECENT_START
from tickerloom.operators.returns import build_daily_panel
from tickerloom.plans.inputs import load_stored_prices
from tickerloom.sources.scratch import materialize
from tickerloom.sources.store import OutputDirectory
from tickerloom.sources.tables import read_table


def price_history_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: DateLike = RECENT_START,
    end_date: DateLike = RECENT_END,
) -> DataFrame:
    """Return the latest OHLCV values for all watchlist tickers over a date range."""
    bars_in_range = read_table(spark, data_dir, "bars").filter(
        traded_between(start_date, end_date)
    )
    watchlist_tickers = (
        read_table(spark, data_dir, "watchlists").select("ticker").distinct()
    )
    return bars.get_latest_bars(bars_in_range).join(
        watchlist_tickers, "ticker", "left_semi"
    )


def select_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the close for each downloaded ticker and date, or null if no bar has one."""
    return bars.get_latest_bars(read_table(spark, data_dir, "bars")).select(
        *TICKER_DATE_KEY, "close_price"
    )


def latest_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the downloads, keeping the latest non-null close per ticker and date."""
    return bars.get_closes_with_lineage(read_table(spark, data_dir, "bars"))


def bar_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every downloaded bar and return the invalid ones with their rejection reason.

    Each bar is written once, to either `accepted_bars` or `bar_quarantine`.
    """
    output = OutputDirectory(spark, output_dir)
    validated_bars = materialize(
        bars.validate_bars(read_table(spark, data_dir, "bars"))
    )
    output.save("accepted_bars", validated_bars.filter("reason IS NULL").drop("reason"))
    invalid_bars = output.save(
        "bar_quarantine", validated_bars.filter("reason IS NOT NULL")
    )
    return invalid_bars.select("download_id", *TICKER_DATE_KEY, "reason", "close_price")


def close_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of every close revised by a later download."""
    return bars.get_close_versions(read_table(spark, data_dir, "bars"))


def closes_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested ticker's latest close as of the request time, and its final value."""
    requested_tickers = read_table(spark, data_dir, "price_requests").select(
        "request_id",
        "requested_at",
        F.explode(F.array_distinct(F.array_compact("tickers"))).alias("ticker"),
    )
    as_of_closes = bars.with_close_as_of(
        requested_tickers, read_table(spark, data_dir, "bars"), "requested_at"
    )
    return as_of_closes.drop("requested_at")


def ticker_slice(
    spark: SparkSession, data_dir: str, *, ticker: str = "ZUXQA"
) -> DataFrame:
    """Compute one ticker's daily returns from raw downloads, using the calendar of all bars."""
    downloads = read_table(spark, data_dir, "bars")
    closes = bars.get_latest_closes(downloads.filter(F.col("ticker") == ticker))
    return build_daily_panel(
        closes, build_trading_calendar(downloads), downloads.count()
    ).drop("fwd_ret_1d")


def price_history_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected closes into `merged_prices`, recording each row's `outcome`.

    The table is initialized from the price history, which is not modified. An interrupted upsert
    leaves the previous version readable, and rerunning with the same bars leaves prices unchanged.
    """
    target = OutputDirectory(spark, output_dir).table("merged_prices")
    if not target.exists:
        target.replace(
            load_stored_prices(spark, data_dir).withColumn("outcome", F.lit("kept"))
        )
    closes = bars.get_latest_closes(read_table(spark, data_dir, "bars"))
    return target.replace(upsert_closes(target.read(), closes))


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored prices with the latest downloads to find stale and readjusted tickers.

    A readjusted price history has a `median_ratio` that deviates from 1.
    """
    closes = bars.get_latest_closes(read_table(spark, data_dir, "bars"))
    return reconcile_closes(load_stored_prices(spark, data_dir), closes)
