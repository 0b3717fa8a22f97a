"""Exact BM25 top-k search over a sharded inverted index.

Shards hold consecutive documents in read order, so building the index needs no shuffle and even the
most frequent term has at most one shard's postings in any task. Every shard is scored with
corpus-wide statistics, so the merged result matches that of a single index.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm.arrays import lengths_to_offsets, cell, single_list, value_counts
from tickerloom.llm.blocks import query_blocks, broadcast_object
from tickerloom.llm.tables import store_segments
from tickerloom.llm.wand import BlockMaxLists, TopK
from tickerloom.llm.words import ALPHANUMERIC_TOKENIZER, map_text_batches
from tickerloom.operators.joins import join_lookup
from tickerloom.settings import PositiveIntSetting
from tickerloom.sources.scratch import materialize, scratch_scope

# Bytes of text per index shard.
SHARD_BYTES = PositiveIntSetting("spark.tickerloom.shardBytes", 24 << 20)

# Shards are searched in waves, each this many times the size of the previous one.
_WAVE_GROWTH = 8

# With dictionary-encoded terms, this many query blocks use about the memory of one raw block.
_BLOCKS_PER_PASS = 4

_SHARD_SCHEMA = """
    doc_ids array<long>, lengths array<long>, n_words long,
    terms array<string>, doc_counts array<int>, docs binary, frequencies binary
"""
_HIT_SCHEMA = "query_id long, doc_id long, score double"


@dataclass(frozen=True)
class SearchIndex:
    """Materialized posting lists, one row per shard, and corpus-wide statistics."""

    shards: DataFrame
    doc_counts: DataFrame
    n_documents: int
    mean_length: float
    waves: list[int]


@dataclass(frozen=True)
class _QueryBlock:
    """Encoded queries. `bounds` holds offsets into `codes`, which index `terms` and `weights`."""

    ids: np.ndarray
    bounds: np.ndarray
    codes: np.ndarray
    terms: pa.Array
    weights: np.ndarray


def _build_inverted_index(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Index a batch as one shard. Documents are sorted by length to keep block-max bounds tight."""
    tokens = ALPHANUMERIC_TOKENIZER.split(batch["text"])
    n_docs = batch.num_rows
    length_order = np.argsort(tokens.lengths, kind="stable")
    keys = np.repeat(np.argsort(length_order), tokens.lengths)
    keys += tokens.codes * np.int64(n_docs)
    keys, frequencies = value_counts(keys)
    return pa.record_batch(
        {
            "doc_ids": single_list(batch["doc_id"].take(length_order)),
            "lengths": single_list(tokens.lengths[length_order]),
            "n_words": [len(tokens.codes)],
            "terms": single_list(tokens.vocabulary),
            "doc_counts": single_list(np.bincount(keys // n_docs).astype(np.int32)),
            "docs": [(keys % n_docs).astype("<i4").tobytes()],
            "frequencies": [frequencies.astype("<i4").tobytes()],
        }
    )


def build_index(documents: DataFrame) -> SearchIndex:
    """Build an inverted index from the lowercased words of each full `text` to its `doc_id`.

    A null or empty text is a zero-length document that matches no query. Rows with duplicate ids
    are separate documents. Rows with a null id are dropped, since a result could not identify them.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text").dropna(
        subset="doc_id"
    )
    shards = map_text_batches(
        texts,
        _build_inverted_index,
        _SHARD_SCHEMA,
        SHARD_BYTES.get(documents.sparkSession),
    )
    uniform_hash = (F.shiftrightunsigned(F.xxhash64("doc_ids"), 11) + 1) / 2.0**53
    wave = F.floor(-F.log(float(_WAVE_GROWTH), uniform_hash))
    shards = store_segments(shards.withColumn("wave", wave), "wave")
    n_documents, n_words, waves = shards.agg(
        F.sum(F.size("doc_ids")), F.sum("n_words"), F.collect_set("wave")
    ).first()
    mean_length = n_words / n_documents if n_words else 1.0
    shard_counts = shards.select(
        F.inline(F.arrays_zip("terms", "doc_counts")).alias("term", "n")
    )
    doc_counts = materialize(shard_counts.groupBy("term").agg(F.sum("n").alias("n")))
    return SearchIndex(
        shards, doc_counts, n_documents or 0, mean_length, sorted(waves, reverse=True)
    )


def _compute_idf_weights(index: SearchIndex, queries: DataFrame) -> DataFrame:
    """Return each query's distinct indexed `terms` and their IDF `weights`."""
    term = F.explode(
        F.array_distinct(ALPHANUMERIC_TOKENIZER.words(F.col("text")))
    ).alias("term")
    query_terms = materialize(
        queries.select(F.col("query_id").cast("long"), term).dropna().distinct()
    )
    idf = F.log1p((index.n_documents - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias(
        "weight"
    )
    return materialize(
        join_lookup(query_terms, index.doc_counts, ["term"])
        .groupBy("query_id")
        .agg(F.collect_list(F.struct("term", idf)).alias("pairs"))
        .selectExpr("query_id", "pairs.term AS terms", "pairs.weight AS weights")
    )


def _iter_query_passes(weighted_queries: DataFrame) -> Iterator[_QueryBlock]:
    """Yield all queries in size-bounded blocks, one per pass over the index."""
    blocks = query_blocks(weighted_queries, "query_id")
    while pass_blocks := list(islice(blocks, _BLOCKS_PER_PASS)):
        table = pa.Table.from_batches(pass_blocks)
        terms = pc.list_flatten(table["terms"]).dictionary_encode().combine_chunks()
        codes = terms.indices.to_numpy()
        weights = np.zeros(len(terms.dictionary))
        weights[codes] = pc.list_flatten(table["weights"]).to_numpy()
        offsets = lengths_to_offsets(pc.list_value_length(table["terms"]).to_numpy())
        yield _QueryBlock(
            table["query_id"].to_numpy(), offsets, codes, terms.dictionary, weights
        )


def _search_shards(
    shards: DataFrame,
    query_broadcast: Broadcast,
    mean_length: float,
    k: int,
    k1: float,
    b: float,
) -> DataFrame:
    """Return each task's top-k hits per query, excluding scores below that query's threshold."""

    def load_posting_lists(batch: pa.RecordBatch, row: int) -> BlockMaxLists:
        docs, frequencies = (
            np.frombuffer(batch[name][row].as_buffer(), "<i4")
            for name in ("docs", "frequencies")
        )
        length_norm = k1 * (1 - b + b * cell(batch, "lengths", row) / mean_length)
        impacts = frequencies * (k1 + 1) / (frequencies + length_norm[docs])
        doc_counts = cell(batch, "doc_counts", row)
        return BlockMaxLists(cell(batch, "doc_ids", row), doc_counts, docs, impacts)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, thresholds = query_broadcast.value
        query_ids = block.ids.tolist()
        collectors = [TopK(k, thresholds.get(query_id, 0.0)) for query_id in query_ids]
        for batch in batches:
            for row in range(batch.num_rows):
                postings = load_posting_lists(batch, row)
                term_ids = pc.index_in(block.terms, batch["terms"][row].values)
                term_ids = term_ids.fill_null(-1).to_numpy()
                weights = np.zeros(len(postings.sizes))
                weights[term_ids[term_ids >= 0]] = block.weights[term_ids >= 0]
                terms = term_ids[block.codes]
                offsets = block.bounds - np.searchsorted(
                    np.flatnonzero(terms < 0), block.bounds
                )
                postings.search_all(terms[terms >= 0], offsets, weights, collectors)
        yield pa.record_batch(
            {
                "query_id": np.repeat(
                    query_ids, [len(collector.ids) for collector in collectors]
                ),
                "doc_id": np.concatenate([collector.ids for collector in collectors]),
                "score": np.concatenate([collector.scores for collector in collectors]),
            }
        )

    return shards.mapInArrow(search_partition, _HIT_SCHEMA)


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    score_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    rank = F.row_number().over(score_window).alias("rank")
    return hits.select("query_id", rank, "doc_id", "score").filter(F.col("rank") <= k)


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return the top `k` documents per query (query_id, text) as (query_id, rank, doc_id, score).

    A query is the set of words in its full text, and a document must contain at least one to match.
    Ties are broken by ascending id. Rows with the same query id are merged into one query. Queries
    with a null id or no indexed words return no results.

    Queries are broadcast in size-bounded blocks. Shards are searched in waves of increasing size,
    each using the k-th best score so far as its initial threshold, so pruning improves with corpus
    size and a shard returns only hits that can still enter the top k.
    """
    if k < 1 or k1 < 0 or not 0 <= b <= 1:
        raise ValueError(
            f"expected k >= 1, k1 >= 0 and 0 <= b <= 1, got {k}, {k1} and {b}"
        )
    spark = queries.sparkSession
    empty_hits = _top_k_hits(spark.createDataFrame([], _HIT_SCHEMA).limit(0), k)
    results = [empty_hits]
    with scratch_scope(spark) as keep:
        for block in _iter_query_passes(_compute_idf_weights(index, queries)):
            top_hits = empty_hits
            for wave in index.waves:
                thresholds = top_hits.filter(F.col("rank") == k).select(
                    "query_id", "score"
                )
                query_broadcast = broadcast_object(
                    spark, (block, dict(thresholds.collect()))
                )
                shards = index.shards.filter(F.col("wave") == wave)
                hits = _search_shards(
                    shards, query_broadcast, index.mean_length, k, k1, b
                )
                top_hits = materialize(
                    _top_k_hits(hits.unionByName(top_hits.drop("rank")), k)
                )
                query_broadcast.destroy()
            results.append(top_hits)
        return keep(reduce(DataFrame.unionByName, results))
