"""Find the first close at which a published score could have been traded.

Among closes fetched after publication and within `ENTRY_DAYS`, the entry price is the one with the
earliest trade date after the publication date, taken from its latest download.

A range join would pair every score of a hot ticker with every close of that week. Instead, the window
is split into three parts. The full days in the middle are shared by all scores published on the same
day and are aggregated once. On the last day a score matches closes fetched up to its time of day, and
on the first day those fetched after it. These use one forward and one backward as-of lookup, so
score-close pairs are never generated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.dates import date_literal
from tickerloom.operators.calendar import TICKER_DATE_KEY
from tickerloom.operators.joins import join_max_as_of, filter_by_keys
from tickerloom.operators.ordered import get_max_group_size
from tickerloom.sources.scratch import materialize

ENTRY_DAYS = 7

MESSAGE_COLUMNS = ["score_id", "ticker", "published_at"]

# `day_no` is the publication date in days since the Unix epoch.
_LOOKUP_KEY = ["ticker", "day_no", "backwards"]


def _epoch_day(time_col: str) -> Column:
    return F.unix_date(F.col(time_col).cast("date"))


def _time_of_day(time_col: str) -> Column:
    return F.col(time_col) - F.col(time_col).cast("date").cast("timestamp_ntz")


def filter_tradable_quotes(quotes: DataFrame) -> DataFrame:
    """Keep closes fetched soon enough after their trade date to qualify as an entry price."""
    return quotes.filter(
        _epoch_day("trade_date") > _epoch_day("fetched_at") - ENTRY_DAYS
    )


def filter_in_entry_window(messages: DataFrame, quotes: DataFrame) -> DataFrame:
    """Keep messages published on, or up to `ENTRY_DAYS` days before, a fetch date of their ticker."""
    fetches = materialize(
        quotes.select("ticker", F.col("fetched_at").cast("date")).distinct()
    )
    min_date, max_date = map(
        date_literal, fetches.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    )
    window_days = F.sequence(
        _epoch_day("fetched_at") - ENTRY_DAYS, _epoch_day("fetched_at")
    )
    keys = fetches.select("ticker", F.explode(window_days).alias("day_no")).distinct()
    # The range predicate is pushed down so the scan skips messages outside it.
    bounds = (
        day.cast("timestamp_ntz") for day in (min_date - ENTRY_DAYS, max_date + 1)
    )
    in_range = messages.filter(F.col("published_at").between(*bounds))
    return filter_by_keys(
        in_range.withColumn("day_no", _epoch_day("published_at")), keys
    ).drop("day_no")


def _build_quote_events(quotes: DataFrame) -> DataFrame:
    """Convert closes to as-of join events, effective from `clock` and ranked by the `offer` struct."""

    def to_events(
        df: DataFrame, day_no: Column, backwards: bool, event_time: Column
    ) -> DataFrame:
        candidate = F.struct(
            (-_epoch_day("trade_date")).alias("earliness"), "download_id", "close_price"
        )
        return (
            df.withColumn("day_no", day_no)
            .filter(_epoch_day("trade_date") > F.col("day_no"))
            .withColumns(
                {"backwards": F.lit(backwards), "clock": event_time, "offer": candidate}
            )
            .select(*_LOOKUP_KEY, "clock", "offer")
        )

    fetch_day = _epoch_day("fetched_at")
    fetch_time = _time_of_day("fetched_at")
    daily_latest = quotes.groupBy(*TICKER_DATE_KEY, fetch_day.alias("fetch_day")).agg(
        F.max("download_id").alias("download_id"),
        F.max_by("close_price", "download_id").alias("close_price"),
    )
    days_before = F.explode(
        F.expr(f"sequence(fetch_day - {ENTRY_DAYS} + 1, fetch_day - 1)")
    )
    return (
        to_events(daily_latest, days_before, False, F.make_dt_interval())
        .union(to_events(quotes, fetch_day - ENTRY_DAYS, False, fetch_time))
        .union(
            to_events(
                quotes, fetch_day, True, F.expr("INTERVAL 1 MICROSECOND") - fetch_time
            )
        )
    )


def entry_prices(messages: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add `entry_date`, `download_id` and `entry_price` to (score_id, ticker, published_at) rows.

    All three are null if no close qualifies. Both inputs are read more than once.
    """
    published_on = F.col("published_at").cast("date")
    min_date, max_date = map(
        date_literal, messages.agg(F.min(published_on), F.max(published_on)).first()
    )
    bounds = (
        day.cast("timestamp_ntz") for day in (min_date, max_date + ENTRY_DAYS + 1)
    )
    quotes = quotes.filter(F.col("fetched_at").between(*bounds))

    probes = messages.withColumn("day_no", _epoch_day("published_at"))
    fetches = quotes.select("ticker", _epoch_day("fetched_at").alias("day_no"))
    # Double the bound: a lookup group holds one day's scores and possibly a different day's closes.
    max_rows = 2 * get_max_group_size(
        fetches.union(probes.select(*fetches.columns)), *fetches.columns
    )
    publish_time = _time_of_day("published_at")
    probes = probes.withColumn("backwards", F.explode(F.lit([False, True]))).withColumn(
        "clock", F.when(F.col("backwards"), -publish_time).otherwise(publish_time)
    )
    return (
        join_max_as_of(
            probes, _build_quote_events(quotes), _LOOKUP_KEY, "clock", "offer", max_rows
        )
        .groupBy(*MESSAGE_COLUMNS)
        .agg(F.max("offer").alias("offer"))
        .select(
            *MESSAGE_COLUMNS,
            F.date_from_unix_date(-F.col("offer.earliness")).alias("entry_date"),
            "offer.download_id",
            F.col("offer.close_price").alias("entry_price"),
        )
    )
