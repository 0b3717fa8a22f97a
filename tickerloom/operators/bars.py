"""Deduplicate and validate raw bars from overlapping downloads, stored with one row per field.

Downloads can be heavily skewed toward one ticker, so bars are always aggregated first, with a
map-side combine, before they are joined or sorted by ticker.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numeric import is_finite
from tickerloom.operators import ordered
from tickerloom.operators.calendar import TICKER_DATE_KEY
from tickerloom.operators.joins import join_max_as_of, join_lookup
from tickerloom.sources.scratch import materialize

# Maps raw bar field names to output column names.
FIELD_COLUMNS = {
    "Open": "open_price",
    "High": "high_price",
    "Low": "low_price",
    "Close": "close_price",
    "Volume": "volume",
}


def is_valid_field(field: str) -> Column:
    """Check whether a row matches `field` exactly and has a finite value."""
    return (F.col("field") == field) & is_finite("field_value")


def get_close_quotes(bars: DataFrame) -> DataFrame:
    """Return all valid downloaded closes, including duplicates and superseded values."""
    return bars.filter(is_valid_field("Close")).select(
        *TICKER_DATE_KEY,
        F.col("field_value").alias("close_price"),
        "download_id",
        "fetched_at",
    )


def get_latest_closes(bars: DataFrame) -> DataFrame:
    """Return the latest valid close per ticker and date, with its `download_id`."""
    return (
        get_close_quotes(bars)
        .groupBy(*TICKER_DATE_KEY)
        .agg(
            F.max("download_id").alias("download_id"),
            F.max_by("close_price", "download_id").alias("close_price"),
        )
    )


def get_closes_with_lineage(bars: DataFrame) -> DataFrame:
    """Return each latest close with its fetch time and the number of downloads quoting its date."""
    return (
        get_close_quotes(bars)
        .distinct()
        .groupBy(*TICKER_DATE_KEY)
        .agg(
            F.max_by("close_price", "download_id").alias("close_price"),
            F.max("download_id").alias("download_id"),
            F.max_by("fetched_at", "download_id").alias("fetched_at"),
            F.count("*").alias("n_downloads"),
        )
    )


def get_latest_bars(bars: DataFrame) -> DataFrame:
    """Pivot bars to one row per ticker and date, with the latest valid value of each field."""
    return bars.groupBy(*TICKER_DATE_KEY).agg(
        *(
            F.max_by(
                "field_value", F.when(is_valid_field(field), F.col("download_id"))
            ).alias(name)
            for field, name in FIELD_COLUMNS.items()
        )
    )


def validate_bars(bars: DataFrame) -> DataFrame:
    """Return one row per download, ticker and date; `reason` is the first failed check, or null."""
    pivoted_bars = bars.groupBy("download_id", *TICKER_DATE_KEY).agg(
        *(
            F.max(F.when(is_valid_field(field), F.col("field_value"))).alias(name)
            for field, name in FIELD_COLUMNS.items()
        )
    )
    reason = """
        CASE WHEN close_price IS NULL THEN 'missing_close'
             WHEN least(open_price, high_price, low_price, close_price) <= 0
                 THEN 'non_positive_price'
             WHEN volume < 0 THEN 'negative_volume'
             WHEN high_price < low_price THEN 'high_below_low'
             WHEN close_price > high_price OR close_price < low_price THEN 'close_outside_range'
             WHEN weekday(trade_date) >= 5 THEN 'weekend'
        END"""
    return pivoted_bars.withColumn("reason", F.expr(reason))


def get_close_versions(bars: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history of each close that was revised by a later download."""
    quotes = get_close_quotes(bars)
    revised_keys = materialize(
        quotes.groupBy(*TICKER_DATE_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.expr("min(close_price) < max(close_price) AS changed"),
        )
        .filter("changed")
    )
    max_group_size = revised_keys.agg(F.max("n_rows")).first()[0] or 0
    downloads = ordered.scan(
        quotes.distinct().join(revised_keys, TICKER_DATE_KEY, "left_semi"),
        TICKER_DATE_KEY,
        ["download_id"],
        max_group_size,
        download_no=ordered.position(),
        n_all=ordered.group_size(),
        price_before=ordered.lag_value(F.col("close_price")),
    )
    versions = ordered.scan(
        downloads.filter("close_price IS DISTINCT FROM price_before"),
        TICKER_DATE_KEY,
        ["download_id"],
        max_group_size,
        version_no=ordered.position(),
        successor=ordered.lead_value(F.struct("download_no", "fetched_at")),
    )
    return versions.select(
        *TICKER_DATE_KEY,
        F.col("version_no").cast("int"),
        "close_price",
        F.expr(
            "coalesce(successor.download_no, n_all + 1) - download_no AS n_downloads"
        ),
        F.col("fetched_at").alias("valid_from"),
        F.col("successor.fetched_at").alias("valid_to"),
    )


def with_close_as_of(lookups: DataFrame, bars: DataFrame, time_col: str) -> DataFrame:
    """As-of join each (ticker, `time_col`) row to the latest close fetched by that time.

    `trade_date`, `download_id` and `known_close` describe the match, and `final_close` is its value
    after all revisions. All four are null if no close had been fetched yet.
    """
    quotes = get_close_quotes(bars)
    latest_quote = F.max(
        F.struct("trade_date", "download_id", F.col("close_price").alias("known_close"))
    )
    fetches = quotes.groupBy("ticker", F.col("fetched_at").alias(time_col)).agg(
        latest_quote.alias("known")
    )
    tickers = quotes.select("ticker").union(lookups.select("ticker"))
    max_group_size = ordered.get_max_group_size(tickers, "ticker")
    as_of_closes = join_max_as_of(
        lookups, fetches, ["ticker"], time_col, "known", max_group_size
    )
    as_of_closes = materialize(as_of_closes.select(*lookups.columns, "known.*"))
    final_closes = get_latest_closes(bars).join(
        as_of_closes.select(*TICKER_DATE_KEY).distinct(), TICKER_DATE_KEY, "left_semi"
    )
    final_closes = materialize(
        final_closes.select(*TICKER_DATE_KEY, F.col("close_price").alias("final_close"))
    )
    return join_lookup(as_of_closes, final_closes, TICKER_DATE_KEY, "left").select(
        *as_of_closes.columns, "final_close"
    )
