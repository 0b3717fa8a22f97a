"""Hourly monitoring metrics for the feed of downloaded bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerloom.functions.dates import hour_start
from tickerloom.functions.numeric import finite_or_null
from tickerloom.operators.calendar import TICKER_DATE_KEY
from tickerloom.operators.joins import filter_by_keys
from tickerloom.sources.scratch import materialize
from tickerloom.sources.store import KeyedTable, OutputDirectory
from tickerloom.streaming.feeds import start_update_stream

# A value fetched more than this many days after its trade date counts as backdated.
BACKDATED_DAYS = 7


def activity_table(output: OutputDirectory) -> KeyedTable:
    """Return the table of feed counts, keyed by hour and field."""
    return output.keyed_table("feed_activity", ["hour_start", "field"])


def _aggregate_activity(events: DataFrame) -> DataFrame:
    age_days = F.date_diff(F.col("hour_start").cast("date"), "trade_date")
    return (
        events.groupBy(*events.columns)
        .count()
        .groupBy("hour_start", "field")
        .agg(
            F.sum("count").alias("n_received"),
            F.count("*").alias("n_values"),
            F.count_if("is_missing").alias("n_missing"),
            F.count_if(age_days > BACKDATED_DAYS).alias("n_backdated"),
        )
    )


def start_activity_stream(
    bars: DataFrame, output: OutputDirectory, interval: str | None = None
) -> StreamingQuery:
    """Stream counts of received, distinct, missing and backdated values into `activity_table`.

    Duplicates can arrive at any time, so events are stored in `feed_log` rather than in memory, and
    the hours affected by each batch are reaggregated. A retried batch is not logged twice.
    """
    feed_log = output.table("feed_log")
    activity = activity_table(output)
    events = bars.select(
        hour_start(F.col("fetched_at")).alias("hour_start"),
        "field",
        "download_id",
        *TICKER_DATE_KEY,
        finite_or_null("field_value").isNull().alias("is_missing"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > feed_log.note.get("batch_id", -1):
            feed_log.append(batch_df, {"batch_id": batch_id})
        affected_hours = materialize(batch_df.select("hour_start").distinct())
        # The range filter lets the scan skip files for other hours.
        min_hour, max_hour = (
            affected_hours.agg(agg_fn("hour_start")).scalar()
            for agg_fn in (F.min, F.max)
        )
        events_in_range = feed_log.read().filter(
            F.col("hour_start").between(min_hour, max_hour)
        )
        activity.upsert(
            _aggregate_activity(filter_by_keys(events_in_range, affected_hours))
        )

    return start_update_stream(events, output, "activity", process_batch, interval)
