"""Tests for BM25 search against a brute-force reference that scores every document."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    alphanumeric,
    generate_text,
    run_corpus_sql,
    texts,
)
from tests.support import assert_same_rows, make_df
from tickerloom.llm import queries, queries_sql, wand
from tickerloom.llm.arrays import lengths_to_offsets
from tickerloom.llm.blocks import BLOCK_TERMS
from tickerloom.llm.search import SHARD_BYTES, build_index, search
from tickerloom.llm.wand import BLOCK_DOCS, BlockMaxLists, TopK


def as_queries(df):
    return df.withColumnRenamed("doc_id", "query_id")


def brute_force_search(rows, query_rows, k):
    documents = [
        (id_, Counter(alphanumeric(text))) for id_, text in rows if id_ is not None
    ]
    avg_doc_length = sum(counts.total() for _, counts in documents) / len(documents)
    doc_freq = Counter(term for _, counts in documents for term in counts)
    for query_id in {id_ for id_, _ in query_rows} - {None}:
        terms = {
            term
            for id_, text in query_rows
            if id_ == query_id
            for term in alphanumeric(text)
        }
        scored = []
        for doc_id, counts in documents:
            length_norm = 1.2 * (0.25 + 0.75 * counts.total() / avg_doc_length)
            term_scores = [
                math.log1p(
                    (len(documents) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
                )
                * (2.2 * counts[term] / (counts[term] + length_norm))
                for term in terms & counts.keys()
            ]
            scored += [(-math.fsum(term_scores), doc_id)] if term_scores else []
        for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, doc_id, -score


def make_posting_lists(impacts: np.ndarray) -> BlockMaxLists:
    terms, docs = np.nonzero(impacts)
    sizes = np.bincount(terms)
    return BlockMaxLists(
        np.arange(impacts.shape[1])[::-1], sizes, docs, impacts[terms, docs]
    )


@settings(deadline=None)
@given(
    st.integers(0, 10_000), st.integers(1, 600), st.integers(1, 12), st.integers(0, 12)
)
def test_pruning_preserves_top_k(seed, n_docs, k, threshold):
    rng = np.random.default_rng(seed)
    is_present = rng.random((8, n_docs)) < rng.random((8, 1)) ** 3
    impacts = rng.integers(1, 5, (8, n_docs)) / 2 * is_present
    impacts[:, 0] = 0.5
    weights = rng.integers(1, 9, 8) / 2
    top_k = TopK(k, threshold)
    make_posting_lists(impacts).search(np.arange(8), weights, top_k)
    scores = (weights @ impacts)[::-1]
    ranked = sorted(
        (-score, id_)
        for id_, score in enumerate(scores)
        if score >= max(threshold, 0.1)
    )
    assert list(zip(-top_k.scores, top_k.ids)) == ranked[:k]


@settings(deadline=None)
@given(st.integers(0, 10_000), st.sampled_from([1, 10, 100]), st.integers(0, 40))
def test_skipping_low_impact_blocks_preserves_top_k(seed, k, threshold):
    rng = np.random.default_rng(seed)
    n_docs = 6 * BLOCK_DOCS - 7
    block_scale = np.repeat(rng.integers(0, 4, (8, 6)), BLOCK_DOCS, axis=1)[:, :n_docs]
    is_present = rng.random((8, n_docs)) < rng.random((8, 1)) ** 2
    impacts = rng.integers(1, 4, (8, n_docs)) / 2 * block_scale * is_present
    impacts[:, 0] = 0.5
    weights = rng.integers(1, 4, 8) / 2
    scores = (weights @ impacts)[::-1]
    for min_score in (0, threshold):
        top_k = TopK(k, min_score)
        make_posting_lists(impacts).search(np.arange(8), weights, top_k)
        hit_ids = np.flatnonzero(scores >= max(min_score, 0.1))
        assert (
            list(zip(-top_k.scores, top_k.ids))
            == sorted(zip(-scores[hit_ids], hit_ids))[:k]
        )


def test_pruning_skips_most_documents():
    impacts = np.zeros((2, 10_000))
    impacts[0], impacts[1, 500:520] = 1, 1
    assert (
        make_posting_lists(impacts).search(np.arange(2), np.array([0.1, 5.0]), TopK(10))
        <= 128
    )


def test_long_queries_reuse_common_posting_lists(monkeypatch):
    rng, n_docs = np.random.default_rng(3), 3_000
    term_probs = (20 / np.arange(1, 2_001)).clip(max=0.9)[:, None]
    is_present = rng.random((2_000, n_docs)) < term_probs
    impacts = rng.integers(1, 5, is_present.shape) / 2 * is_present
    weights = np.ceil(-np.log2(term_probs.ravel()))
    query_batch = [np.flatnonzero(column) for column in impacts.T[::50]] + [
        np.zeros(0, int)
    ]
    posting_lists = make_posting_lists(impacts)
    results = [TopK(5) for _ in query_batch]
    postings_read = []
    original_gather = wand._PackedPostings.gather

    def gather_spy(self, terms):
        postings_read.append(posting_lists.sizes[terms].sum())
        return original_gather(self, terms)

    monkeypatch.setattr(wand._PackedPostings, "gather", gather_spy)
    terms = np.concatenate(query_batch)
    posting_lists.search_all(
        terms,
        lengths_to_offsets([len(query) for query in query_batch]),
        weights,
        results,
    )
    assert sum(postings_read) < 0.05 * posting_lists.sizes[terms].sum()
    for query, top_k in zip(query_batch, results):
        scores = (weights[query] @ impacts[query])[::-1]
        hit_ids = np.flatnonzero(scores)
        assert (
            list(zip(-top_k.scores, top_k.ids))
            == sorted(zip(-scores[hit_ids], hit_ids))[:5]
        )


def test_sharded_search_matches_brute_force(spark, configure):
    configure(SHARD_BYTES.key, 2_000)
    configure(BLOCK_TERMS.key, 400)
    rows = [(n, generate_text(n, 3 + n % 70)) for n in range(300)]
    rows += [(n, rows[60][1]) for n in range(300, 450)] + EDGE_CASE_ROWS
    query_rows = rows[:300:30] + EDGE_CASE_ROWS + [(1_000, "unheard of")]
    index = build_index(texts(spark, rows, 3))
    assert len(index.waves) > 1
    schema = "query_id bigint, rank int, doc_id bigint, score double"
    assert_same_rows(
        search(index, as_queries(texts(spark, query_rows)), k=4),
        make_df(spark, schema, list(brute_force_search(rows, query_rows, 4))),
    )


@pytest.mark.parametrize(
    "rows, asked",
    [([], [(1, "word")]), ([(1, None), (2, "")], [(1, "word")]), ([(1, "word")], [])],
)
def test_empty_corpus_or_queries_return_no_results(spark, rows, asked):
    assert search(
        build_index(texts(spark, rows)), as_queries(texts(spark, asked))
    ).isEmpty()


def test_job_matches_sql(spark, sample_dir):
    expected = run_corpus_sql(queries_sql.SIMILAR_DOCUMENTS, sample_dir)
    assert_same_rows(queries.similar_documents(spark, sample_dir), expected)
