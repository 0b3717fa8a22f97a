"""Merge and reconcile overlapping price tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numeric import finite_or_null, is_finite
from tickerloom.operators.calendar import TICKER_DATE_KEY


def _select_close_as(prices: DataFrame, alias: str) -> DataFrame:
    return prices.select(*TICKER_DATE_KEY, finite_or_null("close_price").alias(alias))


def upsert_closes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert closes into stored prices and add each row's `outcome`. Nulls never overwrite a price."""
    existing = _select_close_as(stored, "old").withColumn("was_stored", F.lit(True))
    outcome = """
        CASE WHEN was_stored IS NULL THEN 'inserted'
             WHEN new IS NOT NULL AND new IS DISTINCT FROM old THEN 'updated'
             ELSE 'kept'
        END"""
    return existing.join(
        _select_close_as(incoming, "new"), TICKER_DATE_KEY, "full"
    ).select(
        *TICKER_DATE_KEY,
        F.coalesce("new", "old").alias("close_price"),
        F.expr(outcome).alias("outcome")
    )


def reconcile_closes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count equal, different and unmatched closes per ticker, with the median incoming/stored ratio."""
    existing = _select_close_as(stored.filter(is_finite("close_price")), "old")
    # Repartition by ticker so the per-date and per-ticker aggregations share one shuffle.
    paired = (
        existing.unionByName(
            _select_close_as(incoming, "new"), allowMissingColumns=True
        )
        .repartition("ticker")
        .groupBy(*TICKER_DATE_KEY)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
    )
    return paired.groupBy("ticker").agg(
        F.expr("count_if(new IS NULL) AS n_stored_only"),
        F.expr("count_if(old IS NULL) AS n_downloaded_only"),
        F.expr("count_if(new = old) AS n_equal"),
        F.expr("count_if(new != old) AS n_different"),
        F.median(F.try_divide("new", "old")).alias("median_ratio"),
    )


def consolidate_files(file_prices: DataFrame) -> DataFrame:
    """Return the latest file's price and the price range across all files, per ticker and date."""
    return (
        file_prices.filter(F.col("close_price").isNotNull())
        .groupBy(*TICKER_DATE_KEY)
        .agg(
            F.max_by("close_price", "file_id").alias("close_price"),
            F.max("file_id").alias("file_id"),
            F.count("*").alias("n_files"),
            F.min("close_price").alias("min_price"),
            F.max("close_price").alias("max_price"),
        )
    )
