"""Tests for the interpolated n-gram model, checked against an in-memory reference implementation."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_ROWS, generate_text, spaced, texts
from tests.support import assert_same_rows, make_df
from tickerloom.llm import queries
from tickerloom.llm.language_model import fit_weights, score_corpus
from tickerloom.llm.ngram_counts import COUNTING_BYTES
from tickerloom.llm.tables import read_corpus_table

SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, unigram_score double, score double"
)


def reference_scores(rows, is_training, weights):
    order = len(weights)

    def extract_ngrams(text):
        tokens = ["start of text"] * (order - 1) + spaced(text) + ["end of text"]
        return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]

    train_ngrams = [
        ngram
        for doc_id, text in rows
        if is_training(doc_id)
        for ngram in extract_ngrams(text)
    ]
    ngram_counts = Counter(ngram[n:] for ngram in train_ngrams for n in range(order))
    context_counts = Counter(
        ngram[n:-1] for ngram in train_ngrams for n in range(order)
    )
    vocab_size = len({ngram[-1] for ngram in train_ngrams}) + 1
    for doc_id, text in rows:
        unigram_counts, score = [
            ngram_counts[ngram[-1:]] for ngram in extract_ngrams(text)
        ], 0.0
        for ngram in extract_ngrams(text):
            probability = 1 / vocab_size
            for n, bucket_weights in enumerate(weights, 1):
                if context_count := context_counts[ngram[-n:-1]]:
                    weight = bucket_weights[context_count.bit_length()]
                    probability = (
                        weight * ngram_counts[ngram[-n:]] / context_count
                        + (1 - weight) * probability
                    )
            score += math.log10(probability)
        unigram_score = sum(
            math.log10((count + 0.5) / (len(train_ngrams) + 0.5 * vocab_size))
            for count in unigram_counts
        )
        yield doc_id, len(unigram_counts), np.count_nonzero(
            unigram_counts
        ), unigram_score, score


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference(spark, configure, order):
    configure(COUNTING_BYTES.key, 5_000)
    rows = [(n, generate_text(n % 80, n % 80)) for n in range(120)] + EDGE_CASE_ROWS
    corpus = score_corpus(
        texts(spark, rows), F.col("doc_id") % 3 != 0, order, tolerance=0.01
    )
    expected = reference_scores(
        rows, lambda doc_id: doc_id and doc_id % 3, corpus.weights
    )
    assert_same_rows(
        corpus.scores.drop("is_training"), make_df(spark, SCORE_SCHEMA, list(expected))
    )


def test_fits_maximum_likelihood_weight_per_bucket(spark):
    # Interpolating probability 1 with a uniform 0.1 at weight w gives 0.1 + 0.9 * w.
    events = [
        (1.0, 1, 8_200),
        (0.0, 1, 1_800),
        (1.0, 3, 3_700),
        (0.0, 3, 6_300),
        (0.0, 0, 50),
    ]
    events = make_df(spark, "p0 double, b0 int, count bigint", events)
    weights, converged = fit_weights(events, 1, 0.1, tolerance=1e-8, max_iterations=50)
    assert converged
    assert weights[0, :5] == pytest.approx([0, 0.8, 0.8, 0.3, 0.3], abs=1e-3)
    assert not fit_weights(events, 1, 0.1, tolerance=1e-8, max_iterations=2)[1]


def test_bigram_model_learns_word_order(spark):
    sentences = [generate_text(n, 9) for n in range(12)]
    rows = [(n, f"{sentences[n % 12]} {sentences[n // 12]}") for n in range(144)]
    words = " ".join(sentences).split()
    rows += [(-1, " ".join(words)), (-2, " ".join(reversed(words)))]
    corpus = score_corpus(texts(spark, rows), F.col("doc_id") >= 0, order=2)
    reversed_doc, original_doc = (
        corpus.scores.where("NOT is_training").orderBy("doc_id").collect()
    )
    assert reversed_doc.unigram_score == pytest.approx(original_doc.unigram_score)
    assert (
        original_doc.score > original_doc.unigram_score / 2
        and reversed_doc.score < reversed_doc.unigram_score
    )


@pytest.mark.parametrize("rows", [[], [(1, "two words")]])
def test_handles_empty_training_set(spark, rows):
    scores = score_corpus(texts(spark, rows), F.lit(False), order=2).scores
    assert scores.collect() == [(1, False, 3, 0, 0.0, 0.0)] * len(rows)


def test_job_matches_reference_and_beats_unigram_baseline_on_held_out_text(
    spark, sample_dir
):
    def is_training(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 5 != 1

    rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = make_df(
        spark,
        SCORE_SCHEMA,
        list(reference_scores(rows, is_training, np.zeros((1, 64)))),
    )
    result = queries.language_model_scores(spark, sample_dir)
    unigram_df = result.selectExpr(
        "doc_id", "n_tokens", "n_known", "base_score AS unigram_score"
    )
    assert_same_rows(unigram_df, expected.drop("score"))

    result = result.toPandas()
    assert (result["held_out"] != result["doc_id"].map(is_training)).all()
    totals = result.groupby("held_out").sum()
    assert (result["train_tokens"] == totals["n_tokens"][False]).all()
    assert totals["score"][True] > totals["base_score"][True]
