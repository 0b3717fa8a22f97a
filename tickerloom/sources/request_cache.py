"""Close price cache that serves identical requests from a single entry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.calendar import TICKER_DATE_KEY
from tickerloom.operators.joins import fan_out_join, join_lookup
from tickerloom.operators.requests import get_requested_rows, with_request_key
from tickerloom.sources.scratch import materialize
from tickerloom.sources.store import OutputDirectory


class RequestCache:
    """Cache of close prices keyed by ticker set, date range and source version.

    An entry's prices are written before its metadata. If a build fails between the two writes,
    the orphaned prices have a `build_no` that no entry references, so they are never served.
    """

    def __init__(self, output: OutputDirectory, source: str):
        self._closes = output.table("cache_closes")
        self._entries = output.table("cache_entries")
        self._source = source

    def with_keys(self, validated_requests: DataFrame) -> DataFrame:
        """Add the cache key `entry_key`, shared by identical requests and null if rejected."""
        return with_request_key(validated_requests, self._source)

    def fill(self, keyed_requests: DataFrame, closes: DataFrame) -> int | None:
        """Populate missing cache entries. Return the `build_no`, or None if no build was needed."""
        cache_misses = (
            keyed_requests.filter(F.col("entry_key").isNotNull())
            .groupBy("entry_key", "tickers", "start_date", "end_date")
            .agg(F.min("request_id").alias("served_by"))
        )
        if self._entries.exists:
            cache_misses = cache_misses.join(
                self._entries.read(), "entry_key", "left_anti"
            )
        cache_misses = materialize(cache_misses)
        if self._entries.exists and cache_misses.isEmpty():
            return None

        build_no = self._closes.version + 1
        cached_closes = self._closes.append(
            get_requested_rows(closes, cache_misses, "served_by").withColumn(
                "build_no", F.lit(build_no)
            )
        )
        counts = (
            cached_closes.filter(F.col("build_no") == build_no)
            .groupBy("served_by")
            .count()
        )
        self._entries.append(
            cache_misses.join(counts, "served_by", "left").select(
                *cache_misses.columns,
                F.coalesce("count", F.lit(0)).alias("n_closes"),
                F.lit(build_no).alias("build_no"),
            )
        )
        return build_no

    def entries_for(self, keyed_requests: DataFrame) -> DataFrame:
        """Join requests to committed entries. `served_by` is the request that created the entry."""
        valid_requests = keyed_requests.select("request_id", "entry_key").dropna()
        entries = self._entries.read().select(
            "entry_key", "served_by", "n_closes", "build_no"
        )
        return join_lookup(valid_requests, entries, ["entry_key"])

    def closes_for(self, keyed_requests: DataFrame) -> DataFrame:
        """Return the cached close prices for each request that has a committed entry."""
        join_keys = ["build_no", "served_by"]
        cache_hits = self.entries_for(keyed_requests).select("request_id", *join_keys)
        closes = fan_out_join(
            self._closes.read(), cache_hits, join_keys, spread_by="trade_date"
        )
        return closes.select("request_id", *TICKER_DATE_KEY, "close_price")
