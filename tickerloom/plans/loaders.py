"""Jobs that load and cache closing prices for a universe, a ticker list or a request table.

A cached table is reused only if it was fully written from the same input files and arguments.
Prices are used as downloaded, without adjustment. A universe applies current membership to all of
history, so survivorship bias inflates past returns; `point_in_time_benchmark` measures this bias.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.dates import DateLike, traded_between
from tickerloom.operators import pages, requests
from tickerloom.operators.bars import get_latest_closes
from tickerloom.operators.calendar import MIN_OBSERVATIONS
from tickerloom.operators.partitions import size_tasks_for_table
from tickerloom.operators.requests import RECENT_END, RECENT_START
from tickerloom.plans.inputs import load_parsed_pages
from tickerloom.sources.request_cache import RequestCache
from tickerloom.sources.scratch import materialize
from tickerloom.sources.store import OutputDirectory
from tickerloom.sources.tables import fingerprint, read_table

# Default date range for a full history load. The end date is exclusive.
HISTORY_START = "2000-01-01"
HISTORY_END = "2025-10-21"


def _get_or_build_universe(output: OutputDirectory, data_dir: str) -> DataFrame:
    def build_universe() -> DataFrame:
        parsed_pages = materialize(
            load_parsed_pages(output.spark, data_dir).drop("cells")
        )
        output.save("page_quarantine", pages.filter_failed_pages(parsed_pages))
        return pages.get_current_universe(parsed_pages)

    source_fingerprint = fingerprint(output.spark, data_dir, "constituent_pages")
    return output.table("universe").reuse_or_build(
        {"source": source_fingerprint}, build_universe
    )


def universe_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start_date: DateLike = HISTORY_START,
    end_date: DateLike = HISTORY_END,
    min_obs: int = MIN_OBSERVATIONS,
) -> DataFrame:
    """Load the closing-price history of all current index members with at least `min_obs` prices.

    Writes `universe_prices`, the members to `universe`, and unusable pages to `page_quarantine`.
    """
    bars = read_table(spark, data_dir, "bars").filter(
        traded_between(start_date, end_date)
    )
    output = OutputDirectory(spark, output_dir)
    source_fingerprint = fingerprint(spark, data_dir, "constituent_pages", "bars")
    with size_tasks_for_table(spark, data_dir, "bars"):
        return output.table("universe_prices").reuse_or_build(
            {
                "source": source_fingerprint,
                "start": start_date,
                "end": end_date,
                "min_obs": min_obs,
            },
            lambda: requests.get_universe_closes(
                _get_or_build_universe(output, data_dir), bars, min_obs
            ),
        )


def recent_universe_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tickers: Sequence[str] | None = None,
    start_date: DateLike = RECENT_START,
    end_date: DateLike = RECENT_END,
) -> DataFrame:
    """Load closing prices over a short date range for `tickers`, by default the whole universe.

    Keeps tickers with few or no prices. Writes `recent_prices`, separate from the full history.
    """
    bars = read_table(spark, data_dir, "bars").filter(
        traded_between(start_date, end_date)
    )
    requested_tickers = None if tickers is None else requests.normalize_tickers(tickers)
    output = OutputDirectory(spark, output_dir)
    source_fingerprint = fingerprint(
        spark, data_dir, "bars", *([] if requested_tickers else ["constituent_pages"])
    )

    def build_prices() -> DataFrame:
        if requested_tickers:
            universe = spark.createDataFrame(
                [(ticker,) for ticker in requested_tickers], "ticker string"
            )
        else:
            universe = _get_or_build_universe(output, data_dir)
        return requests.get_universe_closes(universe, bars)

    build_params = {
        "source": source_fingerprint,
        "tickers": requested_tickers,
        "start": start_date,
        "end": end_date,
    }
    return output.table("recent_prices").reuse_or_build(build_params, build_prices)


def ticker_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tickers: Sequence[str] | None = None,
    start_date: DateLike = RECENT_START,
    end_date: DateLike = RECENT_END,
) -> DataFrame:
    """Load closing prices for each request's tickers and date range, on a per-request calendar.

    If `tickers` is given, a single request with ID 0 replaces the request table. `start_date` and
    `end_date` are defaults for missing dates. Writes `ticker_prices` and `rejected_requests`.
    """
    requested_tickers = None if tickers is None else requests.normalize_tickers(tickers)
    output = OutputDirectory(spark, output_dir)
    source_fingerprint = fingerprint(
        spark, data_dir, "bars", *([] if requested_tickers else ["price_requests"])
    )

    def build_prices() -> DataFrame:
        if requested_tickers:
            price_requests = requests.create_single_request(spark, requested_tickers)
        else:
            price_requests = read_table(spark, data_dir, "price_requests")
        validated_requests = requests.validate_requests(
            price_requests, start_date, end_date
        )
        validated_requests = materialize(requests.with_request_key(validated_requests))
        output.save(
            "rejected_requests", validated_requests.filter("reason IS NOT NULL")
        )
        accepted_requests = validated_requests.filter("reason IS NULL")
        return requests.serve_requests(
            accepted_requests, read_table(spark, data_dir, "bars")
        )

    build_params = {
        "source": source_fingerprint,
        "tickers": requested_tickers,
        "start": start_date,
        "end": end_date,
    }
    return output.table("ticker_prices").reuse_or_build(build_params, build_prices)


def request_cache(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cache closing prices once per distinct request and return every request's cache outcome.

    `outcome` is "built", "reused" or "rejected". A rerun against the same cache builds nothing.
    """
    cache = RequestCache(
        OutputDirectory(spark, output_dir), fingerprint(spark, data_dir, "bars")
    )
    keyed_requests = cache.with_keys(
        requests.validate_requests(read_table(spark, data_dir, "price_requests"))
    )
    keyed_requests = materialize(keyed_requests)
    build_no = cache.fill(
        keyed_requests, get_latest_closes(read_table(spark, data_dir, "bars"))
    )
    is_cache_miss = F.expr("request_id = served_by") & (
        F.col("build_no") == F.lit(build_no)
    )
    served_requests = cache.entries_for(keyed_requests).select(
        "request_id",
        F.when(is_cache_miss, "built").otherwise("reused").alias("outcome"),
        "served_by",
        "n_closes",
    )
    rejected_requests = keyed_requests.filter("reason IS NOT NULL").selectExpr(
        "request_id", "'rejected' AS outcome"
    )
    return served_requests.unionByName(rejected_requests, allowMissingColumns=True)


def materialized_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write or reuse `downloaded_prices`, the latest downloaded close per ticker and date."""
    closes = get_latest_closes(read_table(spark, data_dir, "bars")).drop("download_id")
    build_params = {"source": fingerprint(spark, data_dir, "bars")}
    return OutputDirectory(spark, output_dir).save(
        "downloaded_prices", closes, build_params
    )


def price_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: DateLike = RECENT_START,
    end_date: DateLike = RECENT_END,
) -> DataFrame:
    """Build each watchlist's recent price matrix: a row per date, an array element per ticker."""
    bars = read_table(spark, data_dir, "bars").filter(
        traded_between(start_date, end_date)
    )
    return requests.build_watchlist_matrix(
        read_table(spark, data_dir, "watchlists"), bars
    )
