"""Build the trading calendar shared by all tickers and align prices to it.

Prices have the schema (ticker, trade_date, close_price), with at most one row per ticker and date.
The number of tickers is unbounded, but the number of dates is not. The rest of the library relies on
this bound to broadcast the calendar and to sort a ticker's or portfolio's full history in one task.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.dates import DateLike, date_literal
from tickerloom.functions.numeric import finite_or_null, is_finite
from tickerloom.operators.ordered import so_far
from tickerloom.operators.partitions import deal_out

# Unique key of price and panel tables.
TICKER_DATE_KEY = ["ticker", "trade_date"]

# Number of days in years 1 to 9999. A longer calendar indicates corrupt dates and fails the job.
MAX_CALENDAR_DATES = dt.date.max.toordinal()

# Minimum number of finite prices for a ticker to be considered dense.
MIN_OBSERVATIONS = 100


def build_trading_calendar(df: DataFrame) -> DataFrame:
    """Return each distinct `trade_date` with its 1-based `date_no` and the total `n_dates`."""
    distinct_dates = df.select("trade_date").distinct()
    dates = distinct_dates.agg(
        F.sort_array(F.collect_list("trade_date")).alias("dates")
    )
    validated_dates = F.when(
        F.size("dates") <= MAX_CALENDAR_DATES, F.col("dates")
    ).otherwise(F.raise_error(f"the calendar has more than {MAX_CALENDAR_DATES} dates"))
    indexed_dates = dates.select(
        F.size("dates").alias("n_dates"),
        F.posexplode(validated_dates).alias("index", "trade_date"),
    )
    return indexed_dates.select(
        "trade_date", (F.col("index") + 1).alias("date_no"), "n_dates"
    )


def get_latest_dates(df: DataFrame, count: int) -> list[dt.date]:
    """Return the latest `count` distinct dates in ascending order."""
    latest = (
        df.select("trade_date").distinct().orderBy(F.desc("trade_date")).limit(count)
    )
    return sorted(row.trade_date for row in latest.collect())


def with_calendar_date(
    rows: DataFrame, calendar: DataFrame, number: str, name: str
) -> DataFrame:
    """Add column `name` with the calendar date whose `date_no` matches column `number`."""
    date_lookup = calendar.select(
        F.col("date_no").alias(number), F.col("trade_date").alias(name)
    )
    return rows.join(F.broadcast(date_lookup), number)


def _with_date_number(prices: DataFrame, calendar: DataFrame, n_rows: int) -> DataFrame:
    # Repartition before the join so the shuffle can run while the calendar is being computed.
    by_ticker = deal_out(
        prices.select("ticker", "trade_date", "close_price"), n_rows, "ticker"
    )
    return by_ticker.join(F.broadcast(calendar), "trade_date").drop("trade_date")


def build_price_spans(
    prices: DataFrame, calendar: DataFrame, n_rows: int | None = None
) -> DataFrame:
    """Return each finite `price` with the span of calendar dates on which it is the latest price.

    A span covers `first_no` to `last_no`, inclusive. `price_before` and `price_after` come from the
    ticker's adjacent spans. See `align_to_calendar` for `n_rows`.
    """
    # Count before filtering so a stored table can be counted from its file footers.
    n_rows = prices.count() if n_rows is None else n_rows
    ticker_window = Window.partitionBy("ticker").orderBy("date_no")
    return _with_date_number(
        prices.filter(is_finite("close_price")), calendar, n_rows
    ).select(
        "ticker",
        F.col("date_no").alias("first_no"),
        F.coalesce(F.lead("date_no").over(ticker_window) - 1, "n_dates").alias(
            "last_no"
        ),
        F.col("close_price").alias("price"),
        F.lag("close_price").over(ticker_window).alias("price_before"),
        F.lead("close_price").over(ticker_window).alias("price_after"),
    )


def align_to_calendar(
    prices: DataFrame, calendar: DataFrame | None = None, n_rows: int | None = None
) -> DataFrame:
    """Return one row per ticker and calendar date, using the dates in `prices` by default.

    `close_price` is the finite price or null. `filled_price` is the forward-filled price, and
    `stale_dates` is its age in calendar dates. Each row is exploded over the gap that follows it,
    and a ticker's first row also covers all earlier dates. This needs one shuffle and avoids a
    cross join of tickers and dates.

    The prices are counted to size the shuffle. If counting is costly, pass a bound as `n_rows`.
    """
    if calendar is None:
        calendar = build_trading_calendar(prices)
    ticker_window = Window.partitionBy("ticker").orderBy("date_no")
    date_no = F.col("date_no")
    close = finite_or_null("close_price")
    spans = _with_date_number(
        prices, calendar, prices.count() if n_rows is None else n_rows
    ).select(
        "ticker",
        F.last(close, ignorenulls=True)
        .over(so_far(ticker_window))
        .alias("filled_price"),
        F.max(F.when(close.isNotNull(), date_no))
        .over(so_far(ticker_window))
        .alias("priced_no"),
        F.when(F.row_number().over(ticker_window) == 1, 1)
        .otherwise(date_no)
        .alias("first_no"),
        F.coalesce(F.lead(date_no).over(ticker_window) - 1, "n_dates").alias("last_no"),
    )
    grid = spans.withColumn("date_no", F.explode(F.sequence("first_no", "last_no")))
    staleness = date_no - F.col("priced_no")
    return with_calendar_date(grid, calendar, "date_no", "trade_date").select(
        "ticker",
        "trade_date",
        F.when(staleness == 0, F.col("filled_price")).alias("close_price"),
        F.when(staleness >= 0, F.col("filled_price")).alias("filled_price"),
        F.when(staleness >= 0, staleness).alias("stale_dates"),
    )


def gaps(prices: DataFrame) -> DataFrame:
    """Find ranges of consecutive calendar dates with no price, after each ticker's first price."""
    calendar = build_trading_calendar(prices)
    gap_spans = (
        build_price_spans(prices, calendar)
        .filter(F.col("last_no") > F.col("first_no"))
        .withColumn("start_no", F.col("first_no") + 1)
    )
    gap_spans = with_calendar_date(gap_spans, calendar, "start_no", "gap_start")
    return with_calendar_date(gap_spans, calendar, "last_no", "gap_end").select(
        "ticker",
        "gap_start",
        "gap_end",
        (F.col("last_no") - F.col("first_no")).cast("bigint").alias("n_dates"),
        F.col("price").alias("price_before"),
        "price_after",
    )


def prices_since(prices: DataFrame, start: DateLike) -> DataFrame:
    """Return each ticker's price as of the calendar date `start`, plus all later prices.

    Daily returns after `start` match those computed from the full history, but older rows are
    aggregated before any shuffle.
    """
    date = F.col("trade_date")
    start_date = date_literal(start)
    as_of_prices = (
        prices.filter(date <= start_date)
        .groupBy("ticker")
        .agg(
            F.max_by("close_price", F.when(is_finite("close_price"), date)).alias(
                "close_price"
            )
        )
        .select("ticker", start_date.alias("trade_date"), "close_price")
    )
    return as_of_prices.union(
        prices.filter(date > start_date).select(*as_of_prices.columns)
    )


def count_tickers(prices: DataFrame) -> int:
    """Count distinct tickers, an upper bound on the number of panel rows per date."""
    return prices.select("ticker").distinct().count()


def count_observations(prices: DataFrame, min_obs: int = MIN_OBSERVATIONS) -> DataFrame:
    """Return the count and date range of each ticker's finite prices, with an `is_dense` flag."""
    observed_date = F.when(is_finite("close_price"), F.col("trade_date"))
    return prices.groupBy("ticker").agg(
        F.count(observed_date).alias("n_obs"),
        F.min(observed_date).alias("first_date"),
        F.max(observed_date).alias("last_date"),
        (F.count(observed_date) >= min_obs).alias("is_dense"),
    )


def filter_dense_tickers(
    prices: DataFrame, min_obs: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Keep all rows for tickers that have at least `min_obs` finite prices."""
    if min_obs <= 0:
        return prices
    n_obs = F.count(finite_or_null("close_price")).over(Window.partitionBy("ticker"))
    return (
        prices.withColumn("_n_obs", n_obs)
        .filter(F.col("_n_obs") >= min_obs)
        .drop("_n_obs")
    )
