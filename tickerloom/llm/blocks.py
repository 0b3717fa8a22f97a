"""Helpers for broadcasting models in full and query sets in size-bounded blocks."""

import pickle
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerloom.operators.ordered import so_far
from tickerloom.settings import PositiveIntSetting
from tickerloom.sources.scratch import materialize

# Target number of query or phrase terms per broadcast block.
BLOCK_TERMS = PositiveIntSetting("spark.tickerloom.blockTerms", 1_000_000)

# Queries are hashed into buckets of about this many blocks. Each bucket is split by one task.
_BLOCKS_PER_FETCH = 8


class _PickleByValue:
    """Wrapper that unpickles to the wrapped value, even where this package is not installed."""

    def __init__(self, value):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def broadcast_object(spark: SparkSession, value) -> Broadcast:
    """Broadcast an object of bounded size."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def query_blocks(queries: DataFrame, key: str) -> Iterator[pa.RecordBatch]:
    """Yield all rows of a materialized table with a unique `key` in blocks for broadcasting.

    Each block has at most `BLOCK_TERMS` elements across its `terms` arrays, plus one query's terms.
    """
    max_terms = BLOCK_TERMS.get(queries.sparkSession)
    n_terms = F.size("terms")
    n_buckets = (queries.agg(F.sum(n_terms)).first()[0] or 0) // (
        max_terms * _BLOCKS_PER_FETCH
    ) + 1
    term_offset = (
        F.sum(n_terms).over(so_far(Window.partitionBy("lot").orderBy(key))) - n_terms
    )
    bucketed_df = queries.withColumn("lot", F.pmod(F.xxhash64(key), n_buckets))
    blocks_df = bucketed_df.withColumn(
        "block", F.floor(term_offset / max_terms) * n_buckets + F.col("lot")
    )
    blocks_df = materialize(blocks_df, "block")
    for (block_id,) in sorted(blocks_df.select("block").distinct().collect()):
        block = (
            blocks_df.filter(F.col("block") == block_id)
            .select(queries.columns)
            .toArrow()
        )
        yield block.combine_chunks().to_batches()[0]
