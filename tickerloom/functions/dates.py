"""Date and time expressions that do not depend on the session's time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = dt.date | str

_ISO_DATE = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"


def as_date(value: DateLike) -> dt.date:
    """Convert an ISO string to a date; return date objects unchanged."""
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def date_literal(value: DateLike | None) -> Column:
    """Build a date literal, casting from a string because `lit` rejects years before 1000."""
    return F.lit(None if value is None else as_date(value).isoformat()).cast("date")


def parse_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd string, returning null for invalid dates or other formats."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def traded_between(start: DateLike, end: DateLike) -> Column:
    """Build the predicate `start <= trade_date < end`. Raise ValueError if the range is empty."""
    start, end = as_date(start), as_date(end)
    if start >= end:
        raise ValueError(f"the range from {start} until before {end} is empty")
    return (F.col("trade_date") >= date_literal(start)) & (
        F.col("trade_date") < date_literal(end)
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate a `timestamp_ntz` column to the hour.

    `date_trunc` would convert through the session time zone and shift hours in a DST gap.
    """
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))
