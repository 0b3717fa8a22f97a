"""Convert prices between long format and wide format, which has a column per ticker.

A wide DataFrame has its tickers in its schema, so it only suits a small set. For files of any
width, see `tickerloom.sources.wide_csv`.
"""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numeric import finite_or_null
from tickerloom.operators.calendar import TICKER_DATE_KEY


def to_wide(prices: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """Pivot closes to a column per ticker, with a row per date on which any of them has a row."""
    filtered = prices.filter(F.col("ticker").isin(list(tickers)))
    pivoted = filtered.groupBy("trade_date").pivot(
        "ticker", list(dict.fromkeys(tickers))
    )
    return pivoted.agg(F.max(finite_or_null("close_price")))


def to_long(wide_df: DataFrame, date_column: str = "trade_date") -> DataFrame:
    """Unpivot to one (ticker, trade_date, close_price) row per cell, including nulls."""
    # Select columns by position, since tickers may differ only in case or contain dots.
    indexed_df = wide_df.toDF(*(f"_{index}" for index in range(len(wide_df.columns))))
    cells = [
        F.struct(
            F.lit(name).alias("ticker"),
            F.col(f"_{index}").cast("double").alias("close"),
        )
        for index, name in enumerate(wide_df.columns)
        if name != date_column
    ]
    date = (
        F.col(f"_{wide_df.columns.index(date_column)}").cast("date").alias("trade_date")
    )
    long_df = indexed_df.select(date, F.inline(F.array(*cells)))
    return long_df.select(
        *TICKER_DATE_KEY, finite_or_null("close").alias("close_price")
    )


def join_features(*tables: DataFrame) -> DataFrame:
    """Combine feature tables with a full outer join on ticker and date."""
    return functools.reduce(
        lambda left, right: left.join(right, TICKER_DATE_KEY, "full"), tables
    )
