"""Prices for lists of tickers: loader requests, watchlists and whole universes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.dates import DateLike, as_date, date_literal, parse_date
from tickerloom.operators.bars import get_latest_bars, get_latest_closes
from tickerloom.operators.calendar import (
    TICKER_DATE_KEY,
    align_to_calendar,
    filter_dense_tickers,
    build_trading_calendar,
)
from tickerloom.operators.joins import fan_out_join
from tickerloom.sources.scratch import materialize

# The loader's default date range. The end date is exclusive.
RECENT_START = "2025-10-01"
RECENT_END = "2025-10-24"


def normalize_tickers(tickers: Sequence[str]) -> list[str]:
    """Sort and deduplicate a ticker list and drop nulls. At least one ticker is required."""
    normalized = [] if isinstance(tickers, str) else sorted(set(tickers) - {None})
    if not normalized:
        raise ValueError(
            f"tickers must be a list with at least one ticker, got {tickers!r}"
        )
    return normalized


def create_single_request(spark: SparkSession, tickers: Sequence[str]) -> DataFrame:
    """Create a one-row request table for the tickers, with `request_id` 0 and null dates."""
    schema = (
        "request_id bigint, tickers array<string>, start_date string, end_date string"
    )
    return spark.createDataFrame([(0, list(tickers), None, None)], schema)


def validate_requests(
    requests: DataFrame,
    default_start: DateLike = RECENT_START,
    default_end: DateLike = RECENT_END,
) -> DataFrame:
    """Normalize requests and add a rejection `reason`, which is null for valid requests.

    `tickers` is sorted, deduplicated and stripped of nulls, and missing dates get their defaults.
    """
    start = str(as_date(default_start))
    end = str(as_date(default_end))
    normalized = requests.select(
        "request_id",
        F.sort_array(F.array_distinct(F.array_compact("tickers"))).alias("tickers"),
        parse_date(F.coalesce("start_date", F.lit(start))).alias("start_date"),
        parse_date(F.coalesce("end_date", F.lit(end))).alias("end_date"),
    )
    reason_sql = """
        CASE WHEN tickers IS NULL OR size(tickers) = 0 THEN 'no_tickers'
             WHEN start_date IS NULL OR end_date IS NULL THEN 'invalid_date'
             WHEN start_date >= end_date THEN 'empty_range'
        END"""
    return normalized.withColumn("reason", F.expr(reason_sql))


def with_request_key(validated: DataFrame, source: str = "") -> DataFrame:
    """Add `entry_key`, a hash shared by identical validated requests; null if rejected."""
    key_fields = F.struct(
        F.lit(source).alias("source"), "tickers", "start_date", "end_date"
    )
    digest = F.sha2(F.to_json(key_fields), 256)
    return validated.withColumn("entry_key", F.when(F.col("reason").isNull(), digest))


def _month_index(date: Column | str) -> Column:
    return 12 * F.year(date) + F.month(date)


def get_requested_rows(
    daily_df: DataFrame, requests: DataFrame, id_col: str
) -> DataFrame:
    """Return the daily prices that match each request, keyed by the request's `id_col`.

    The join key is ticker and month, so a request never joins to rows outside the months it covers.
    """
    bounds = daily_df.agg(
        F.struct(F.min("trade_date").alias("on"), F.max("trade_date").alias("to"))
    )
    request_range = requests.agg(
        F.min("start_date").alias("first"), F.max("end_date").alias("end")
    )
    overlap = request_range.select(
        F.greatest("first", bounds.scalar()["on"]),
        F.least(F.col("end") - 1, bounds.scalar()["to"]),
    )
    # The overall range is pushed down to the scan and caps the months exploded per request.
    min_date, max_date = map(date_literal, overlap.first())
    start = F.greatest("start_date", min_date)
    end = F.least(F.col("end_date") - 1, max_date)
    request_months = (
        requests.filter(start <= end)
        .select(id_col, F.explode("tickers").alias("ticker"), "start_date", "end_date")
        .withColumn(
            "month_no", F.explode(F.sequence(_month_index(start), _month_index(end)))
        )
    )
    prices = daily_df.filter(F.col("trade_date").between(min_date, max_date))
    prices = prices.select(
        *TICKER_DATE_KEY, "close_price", _month_index("trade_date").alias("month_no")
    )
    return (
        fan_out_join(
            prices, request_months, ["ticker", "month_no"], spread_by="trade_date"
        )
        .filter("trade_date >= start_date AND trade_date < end_date")
        .select(id_col, *TICKER_DATE_KEY, "close_price")
    )


def _build_ticker_slots(
    prices: DataFrame, ticker_lists: DataFrame, id_col: str
) -> DataFrame:
    """Collect (ticker, close_price) `slots` per list and date with data, padding with nulls."""
    present = prices.groupBy(id_col, "trade_date").agg(
        F.collect_list(F.struct("ticker", "close_price")).alias("present")
    )
    missing_slots = F.transform(
        F.array_except("tickers", "present.ticker"),
        lambda ticker: F.struct(
            ticker.alias("ticker"), F.lit(None).cast("double").alias("close_price")
        ),
    )
    return present.join(ticker_lists.select(id_col, "tickers"), id_col).select(
        id_col, "trade_date", F.concat("present", missing_slots).alias("slots")
    )


def serve_requests(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Return closes for all of a request's tickers on every date on which any of them has a bar.

    `requests` must be valid and have an `entry_key`. Duplicate requests are computed once.
    """
    key = ["entry_key"]
    deduped = materialize(
        requests.select(*key, "tickers", "start_date", "end_date").distinct()
    )
    prices = materialize(get_requested_rows(get_latest_bars(bars), deduped, *key))
    requested_tickers = deduped.select(*key, F.explode("tickers").alias("ticker"))
    grid = prices.select(*key, "trade_date").distinct().join(requested_tickers, key)
    results = grid.join(prices, [*key, *TICKER_DATE_KEY], "left")
    request_ids = requests.select(*key, "request_id")
    return fan_out_join(results, request_ids, key).select(
        "request_id", *TICKER_DATE_KEY, "close_price"
    )


def get_watchlist_members(watchlists: DataFrame) -> DataFrame:
    """Return the distinct non-null tickers of each watchlist."""
    return (
        watchlists.filter(F.col("ticker").isNotNull())
        .select("watchlist_id", "ticker")
        .distinct()
    )


def build_watchlist_matrix(watchlists: DataFrame, bars: DataFrame) -> DataFrame:
    """Return sorted `tickers` and their `closes` as parallel arrays per watchlist and date."""
    members = get_watchlist_members(watchlists)
    ticker_lists = members.groupBy("watchlist_id").agg(
        F.collect_list("ticker").alias("tickers")
    )
    prices = fan_out_join(
        get_latest_closes(bars).select(*TICKER_DATE_KEY, "close_price"), members
    )
    return (
        _build_ticker_slots(prices, ticker_lists, "watchlist_id")
        .withColumn("slots", F.sort_array("slots"))
        .select(
            "watchlist_id",
            "trade_date",
            F.col("slots.ticker").alias("tickers"),
            F.col("slots.close_price").alias("closes"),
        )
    )


def get_universe_closes(
    tickers: DataFrame, bars: DataFrame, min_obs: int = 0
) -> DataFrame:
    """Return calendar-aligned closes for the distinct tickers with at least `min_obs` closes.

    The calendar has every date on which any ticker has a bar, even a dropped one. Gaps stay null.
    """
    daily_df = (
        get_latest_bars(bars)
        .select(*TICKER_DATE_KEY, "close_price")
        .join(tickers, "ticker", "left_semi")
    )
    calendar = build_trading_calendar(daily_df)
    if min_obs > 0:
        prices = filter_dense_tickers(daily_df, min_obs)
    else:
        # A ticker with no bars gets one placeholder row, which alignment expands to all dates.
        first_date = calendar.agg(F.min("trade_date")).scalar()
        prices = tickers.join(daily_df, "ticker", "left").withColumn(
            "trade_date", F.coalesce("trade_date", first_date)
        )
    return align_to_calendar(prices, calendar, bars.count()).select(
        *TICKER_DATE_KEY, "close_price"
    )
