"""Weighted mixing of sources into fixed-length token blocks.

Each source's documents are concatenated and split into blocks. For every output shard, the number
of slots per source is sampled from a multinomial distribution. A source's n-th slot is mapped to a
block index by a pseudorandom permutation that changes each epoch, and blocks are joined to slots
on that index. Texts are tokenized on ASCII whitespace.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerloom.llm.arrays import (
    chain,
    list_column,
    lengths_to_run_ids,
    concat_ranges,
    mix64,
)
from tickerloom.operators.ordered import so_far
from tickerloom.settings import shuffle_partitions
from tickerloom.sources.scratch import materialize

# Weights by source, or a function that returns them given the sorted list of sources.
Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

# Weights are assigned per source, so the list of sources is collected to the driver.
MAX_SOURCES = 100_000

# Slot counts are first sampled for runs of consecutive shards, which tasks then split by shard.
# These cap the number of runs and the size of the run-by-source count matrix.
_MAX_RUNS, _MAX_RUN_COUNTS = 4_096, 2_000_000

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
_FEISTEL_ROUNDS = 4
_SLOT_SCHEMA = (
    "shard long, slot long, number long, epoch long, block long, n_tokens long"
)


@dataclass(frozen=True)
class MixConfig:
    """Source weights, output volume, and block and shard sizes for a mix.

    The token budget is `volume` times the corpus token count, and each source is capped at
    `max_epochs` epochs.
    """

    weights: Weights
    volume: float = 1.0
    max_epochs: float = 1.0
    block_tokens: int = 1_024
    shard_blocks: int = 4_096
    seed: int = 0

    def __post_init__(self):
        if min(self.volume, self.max_epochs, self.block_tokens, self.shard_blocks) <= 0:
            raise ValueError(
                f"volume, max_epochs and the sizes must be positive in {self}"
            )


@dataclass(frozen=True)
class MixResult:
    """The output `blocks`, and a `layout` with each input row's token offset within its source."""

    blocks: DataFrame
    layout: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's doc_id, size, source_size, target, tokens `taken` and source."""
        spans = self.blocks.select("source", F.inline("spans"))
        join_keys = ["source_key", "start"]
        source_key = F.struct("source").alias("source_key")
        token_counts = spans.groupBy(source_key, "start").agg(
            F.sum("n_tokens").alias("taken")
        )
        joined = self.layout.select("*", source_key).join(
            token_counts, join_keys, "left"
        )
        return joined.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "IF(size > 0, coalesce(taken, 0), 0) AS taken",
            "source",
        )


def allocate_by_weight(
    total: float, weights: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Allocate `total` by weight, redistributing any excess over `limits` to uncapped entries."""
    is_capped = np.zeros(len(weights), bool)
    while uncapped_weight := weights[~is_capped].sum():
        shares = np.where(
            is_capped,
            limits,
            (total - limits[is_capped].sum()) * weights / uncapped_weight,
        )
        if not (shares > limits).any():
            return shares
        is_capped |= shares > limits
    return np.where(is_capped, limits, 0.0)


def draw_counts(
    quotas: np.ndarray, batch_size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield multinomial per-source counts in batches of `batch_size` until quotas are exhausted.

    Any excess over a source's remaining quota is resampled among the others, so totals are exact.
    """
    remaining = quotas.copy()
    while remaining.any():
        prev_remaining = remaining.copy()
        n_needed = min(batch_size, remaining.sum())
        while n_needed:
            counts = np.minimum(
                remaining, rng.multinomial(n_needed, remaining / remaining.sum())
            )
            remaining -= counts
            n_needed -= counts.sum()
        yield prev_remaining - remaining


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of range(size) determined by its key.

    Uses a Feistel network over the next power of four, cycle-walking until the value is in range.
    """
    half_bits = ((np.frexp(sizes - 1)[1] + 1) // 2).astype(np.uint64)
    values = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        bits = half_bits[pending]
        round_keys = keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            round_keys = mix64(round_keys)
            left, right = right, left ^ (chain(round_keys, right) & mask)
        values[pending] = left << bits | right
        pending = pending[values[pending].astype(np.int64) >= sizes[pending]]
    return values.astype(np.int64)


def _assign_slots(
    spark: SparkSession, sizes: np.ndarray, targets: np.ndarray, config: MixConfig
) -> DataFrame:
    """Assign a source id (`number`) and a `block` index to every slot of every shard.

    A source's partial block comes last in each epoch, and its final slot is truncated to meet its
    token target exactly.
    """
    block_size = config.block_tokens
    shard_blocks = config.shard_blocks
    seed = config.seed
    n_blocks = -(-sizes // block_size)
    n_epochs, remainder = np.divmod(targets, np.maximum(sizes, 1))
    quotas = n_epochs * n_blocks + -(-remainder // block_size)
    n_runs = min(_MAX_RUNS, _MAX_RUN_COUNTS // max(1, len(sizes)))
    shards_per_run = int(quotas.sum()) // (n_runs * shard_blocks) + 1
    runs = list(
        draw_counts(quotas, shards_per_run * shard_blocks, np.random.default_rng(seed))
    )
    counts = np.array(runs, np.int64).reshape(len(runs), len(sizes))
    plan = {
        "first_shard": np.arange(len(runs)) * shards_per_run,
        "quotas": list_column(counts.ravel(), [len(sizes)] * len(runs)),
        "used": list_column(
            (counts.cumsum(axis=0) - counts).ravel(), [len(sizes)] * len(runs)
        ),
    }

    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (run for batch in batches for run in batch.to_pylist()):
            rng = np.random.default_rng([seed, run["first_shard"], 1])
            shards = draw_counts(np.array(run["quotas"]), shard_blocks, rng)
            slot_offsets = np.array(run["used"])
            for shard, slot_counts in enumerate(shards, run["first_shard"]):
                source_id = lengths_to_run_ids(slot_counts)
                epoch, block = np.divmod(
                    concat_ranges(slot_offsets, slot_counts), n_blocks[source_id]
                )
                slot_offsets += slot_counts
                epoch_tokens = np.minimum(
                    sizes[source_id], targets[source_id] - epoch * sizes[source_id]
                )
                n_tokens = np.minimum(block_size, epoch_tokens - block * block_size)
                n_full = sizes[source_id] // block_size
                keys = chain(chain(mix64(source_id), mix64(epoch)), np.uint64(seed))
                is_full = block < n_full
                block[is_full] = permute(block[is_full], n_full[is_full], keys[is_full])
                position_cols = [
                    np.full(len(source_id), shard),
                    rng.permutation(len(source_id)),
                ]
                names = ["shard", "slot", "number", "epoch", "block", "n_tokens"]
                yield pa.record_batch(
                    [*position_cols, source_id, epoch, block, n_tokens], names
                )

    n_tasks = max(1, min(len(runs), shuffle_partitions(spark)))
    return (
        spark.createDataFrame(pa.table(plan))
        .repartition(n_tasks)
        .mapInArrow(generate_slots, _SLOT_SCHEMA)
    )


def _tokenize(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _WHITESPACE_PATTERN), "")


def _pack_blocks(layout: DataFrame, block_size: int) -> DataFrame:
    """Pack each source's documents into blocks, each with its `text` and document `spans`."""
    start, size = F.col("start"), F.col("size")
    blocks = F.expr(
        f"sequence(start div {block_size}, (start + size - 1) div {block_size})"
    )

    def first_token(block: Column) -> Column:
        return F.greatest(F.lit(0), block * block_size - start)

    def n_tokens(block: Column) -> Column:
        return F.least(size, (block + 1) * block_size - start) - first_token(block)

    def split_by_block(tokens: Column) -> Column:
        def get_span_text(block: Column) -> Column:
            slice_args = (first_token(block) + 1).cast("int"), n_tokens(block).cast(
                "int"
            )
            return F.array_join(F.slice(tokens, *slice_args), " ")

        return F.transform(blocks, get_span_text)

    # Wrap in a single-element array so the text is tokenized once rather than once per block.
    pieces = F.transform(F.array(_tokenize(F.col("text"))), split_by_block)[0]
    block = F.col("block")
    offset = (start + first_token(block) - block * block_size).alias("offset")
    span_cols = first_token(block).alias("first_token"), n_tokens(block).alias(
        "n_tokens"
    )
    texts = F.collect_list(
        F.struct("start", F.col("pieces")[F.col("index")].alias("piece"))
    )
    return (
        layout.filter(size > 0)
        .select("number", "source", "doc_id", "start", "size", pieces.alias("pieces"))
        .select("*", F.posexplode(blocks).alias("index", "block"))
        .groupBy("number", "block")
        .agg(
            F.first("source").alias("source"),
            F.sort_array(
                F.collect_list(F.struct(offset, "doc_id", *span_cols, start))
            ).alias("spans"),
            F.array_join(F.sort_array(texts)["piece"], " ").alias("text"),
        )
    )


def _compute_source_targets(slices: DataFrame, config: MixConfig) -> pa.Table:
    """Return each source's id, size and token target, in code point order of name, null last."""
    rows = slices.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"there are over {MAX_SOURCES} sources; group them before mixing"
        )
    rows.sort(key=lambda row: (row.source is None, row.source))
    names = [row[0] for row in rows]
    sizes = np.array([row[1] for row in rows], np.int64)
    if callable(config.weights):
        weights = np.array(config.weights(names), float)
    else:
        weights = np.array([config.weights.get(name, 0) for name in names], float)
    if (
        weights.shape != sizes.shape
        or not (np.isfinite(weights) & (weights >= 0)).all()
    ):
        raise ValueError("each source needs a finite weight of 0 or more")
    return pa.table(
        {
            "source": pa.array(names, pa.string()),
            "number": np.arange(len(names)),
            "source_size": sizes,
            "target": allocate_by_weight(
                config.volume * sizes.sum(), weights, config.max_epochs * sizes
            ),
        }
    )


def mix_sources(documents: DataFrame, config: MixConfig) -> MixResult:
    """Mix (doc_id, source, text) rows so each source contributes exactly its target token count.

    The blocks are (shard, slot, source, epoch, block, n_tokens, spans, text). Each span covers
    `n_tokens` of a `doc_id` from its `first_token`, placed at `offset` in the block; `start` is the
    document's token offset within its source. Only a source's last block and last slot can be
    partial. Text is included in the Spark shuffle only if the blocks' `text` column is read.

    The result is deterministic given the rows and config. A null or blank text has no tokens, null
    is treated as its own source, and sources without a weight contribute nothing. Duplicate rows
    and rows with a null id are treated as ordinary documents. If every source reaches its epoch
    limit, the mix is smaller than requested.
    """
    spark = documents.sparkSession
    # Sort by hash and partition by hash range so a large source's running total is parallelized.
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "doc_id", "text"), 1)
    slice_bits = (4 * shuffle_partitions(spark)).bit_length()
    with_sizes = documents.select(
        "doc_id",
        "source",
        "text",
        F.size(_tokenize(F.col("text"))).cast("long").alias("size"),
        sort_key.alias("draw"),
        F.shiftrightunsigned(sort_key, 63 - slice_bits).alias("slice"),
    )
    slices = materialize(
        with_sizes.groupBy("source", "slice").agg(F.sum("size").alias("size"))
    )
    sources = _compute_source_targets(slices, config)
    source_lookup = F.broadcast(
        spark.createDataFrame(sources).withColumnRenamed("source", "name")
    )

    def join_sources(df: DataFrame) -> DataFrame:
        return df.join(source_lookup, F.col("source").eqNullSafe(F.col("name")))

    def token_offset(*keys: str, order_by: str) -> Column:
        return F.sum("size").over(
            so_far(Window.partitionBy(*keys).orderBy(order_by))
        ) - F.col("size")

    slice_start = token_offset("number", order_by="slice").alias("slice_start")
    layout = (
        join_sources(with_sizes)
        .withColumn("start", token_offset("number", "slice", order_by="draw"))
        .join(
            join_sources(slices).select("number", "slice", slice_start),
            ["number", "slice"],
        )
        .withColumn("start", F.col("slice_start") + F.col("start"))
        .drop("name", "draw", "slice", "slice_start")
    )

    targets = np.rint(sources["target"].to_numpy()).astype(np.int64)
    # Without the hint, Spark estimates size from the small plan table and broadcasts all slots.
    slots = _assign_slots(
        spark, sources["source_size"].to_numpy(), targets, config
    ).hint("shuffle_hash")
    n_tokens = F.col("n_tokens")

    def truncate_span(span: Column) -> Column:
        return span.withField(
            "n_tokens", F.least(span["n_tokens"], n_tokens - span["offset"])
        )

    spans = F.transform(
        F.filter("spans", lambda span: span["offset"] < n_tokens), truncate_span
    )
    blocks = slots.join(
        _pack_blocks(layout, config.block_tokens), ["number", "block"]
    ).select(
        *["shard", "slot", "source", "epoch", "block", "n_tokens"],
        spans.alias("spans"),
        F.expr("substring_index(text, ' ', CAST(n_tokens AS int)) AS text"),
    )
    return MixResult(blocks, layout)
