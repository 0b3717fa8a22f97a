"""Run independent Spark actions concurrently, since one small job underutilizes the cluster."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_THREADS = 8


def map_concurrently(spark: SparkSession, action: Callable, items: Sequence) -> list:
    """Return `action(item)` for each item, in order. Errors are raised after all calls finish."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        # Each call gets its own copy of the caller's job group, tags and scratch scope.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
