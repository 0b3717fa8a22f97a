"""Text scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

The order-n model interpolates its maximum-likelihood estimate with the model of order n - 1, down
to a uniform distribution over the vocabulary plus one unknown token. The interpolation weight
depends on the context count, grouped into power-of-two buckets. The weights are fitted by
expectation-maximisation (EM) on a held-out ("deleted") split of the training texts, using counts
from the retained split. The final model uses the counts from both splits.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.arrays import cell, chain, mix64
from tickerloom.llm.ngram_counts import (
    DELETED,
    RETAINED,
    UNSEEN,
    Segment,
    count_ngrams,
    to_segments,
)
from tickerloom.llm.tables import store_segments
from tickerloom.settings import shuffle_partitions
from tickerloom.sources.scratch import materialize, scratch_scope, short_lived_shuffles

# Bucket b holds contexts with counts from 2^(b - 1) to 2^b - 1; bucket 0 holds unseen contexts.
N_BUCKETS = 64

# Target number of corpus tokens per count aggregation task.
_TOKENS_PER_RANGE = 1 << 20

_SCORE_SCHEMA = """
    doc_id long, is_training boolean, n_tokens long, n_known long, unigram_score double,
    score double
"""

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoredCorpus:
    """Per-document `scores` and the interpolation weights by n-gram order (from 1) and bucket."""

    scores: DataFrame
    n_training_tokens: int
    n_distinct_tokens: int
    weights: np.ndarray
    converged: bool


@dataclass(frozen=True)
class _TrainingSubset:
    """One or more training splits, with their total text and token counts."""

    parts: tuple[str, ...]
    n_texts: int
    n_tokens: int

    def estimates(
        self, segment: Segment, answers: pa.Table, order: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield per-token counts, maximum-likelihood estimates and context buckets by order."""
        context_counts = np.full(len(segment.tokens), self.n_tokens)
        for n in range(1, order + 1):
            counts = segment.counts(answers, n, *self.parts)
            yield counts, counts / np.maximum(context_counts, 1), np.frexp(
                context_counts
            )[1]
            # Only the end token has no successor, so an n-gram's count is the next context count.
            context_counts = np.roll(counts, 1)
            context_counts[segment.starts] = self.n_texts


def _held_out_events(
    segment: Segment, answers: pa.Table, known: _TrainingSubset, order: int
) -> pa.Table:
    """Count held-out tokens, grouped by each order's estimate `p` and bucket `b`."""
    is_held_out, events = segment.uses == DELETED, {}
    for n, (_, estimates, buckets) in enumerate(
        known.estimates(segment, answers, order)
    ):
        events |= {f"p{n}": estimates[is_held_out], f"b{n}": buckets[is_held_out]}
    hashes = [mix64(column.astype(float).view(np.uint64)) for column in events.values()]
    _, indexes, counts = np.unique(
        reduce(chain, hashes), return_index=True, return_counts=True
    )
    return pa.table(events).take(indexes).append_column("count", [counts])


def _expected_counts(
    events: DataFrame, weights: np.ndarray, uniform_prob: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Compute how often each order and bucket is expected to be reached and to emit (the E-step).

    Also returns the mean log-likelihood of the events under these weights.
    """
    terms, backoff = [], F.lit(1.0)
    for n in reversed(range(len(weights))):
        weight = F.expr(
            f"array({', '.join(f'{value:.17e}' for value in weights[n])})[b{n}]"
        )
        terms.insert(0, backoff * weight * F.col(f"p{n}"))
        backoff *= 1 - weight
    terms = [
        term.alias(f"s{n}") for n, term in enumerate([backoff * uniform_prob, *terms])
    ]
    buckets = [f"b{n}" for n in range(len(weights))]
    likelihood = " + ".join(f"s{n}" for n in range(len(terms)))
    sums = [f"sum(count * s{n} / ({likelihood}))" for n in range(len(terms))]
    sums += [f"sum(count * ln({likelihood}))", "sum(count)"]
    grouped = (
        events.select(*buckets, "count", *terms)
        .groupBy(buckets)
        .agg(*map(F.expr, sums))
    )
    table = np.array(sorted(grouped.collect()), float).reshape(
        -1, len(buckets) + len(sums)
    )

    reached = np.zeros(weights.shape)
    emitted = np.zeros(weights.shape)
    posteriors = table[:, len(buckets) : -2]
    for n in range(len(weights)):
        bucket = table[:, n].astype(int)
        reached[n] = np.bincount(bucket, posteriors[:, : n + 2].sum(axis=1), N_BUCKETS)
        emitted[n] = np.bincount(bucket, posteriors[:, n + 1], N_BUCKETS)
    return reached, emitted, table[:, -2].sum() / max(table[:, -1].sum(), 1)


def fit_weights(
    events: DataFrame,
    order: int,
    uniform_prob: float,
    tolerance: float,
    max_iterations: int,
) -> tuple[np.ndarray, bool]:
    """Fit interpolation weights to held-out event counts by EM and return (weights, converged).

    Each iteration runs one aggregation over all events. A pseudocount of 0.5 per outcome keeps
    weights between 0 and 1. A bucket with no events inherits the weight of the bucket below it.
    """
    weights = np.full((order, N_BUCKETS), 0.5)
    prev_log_likelihood = -np.inf
    weights[:, 0] = 0
    for _ in range(max_iterations):
        reached, emitted, log_likelihood = _expected_counts(
            events, weights, uniform_prob
        )
        reached[:, 0] = 0
        fill_indexes = np.maximum.accumulate(
            np.arange(N_BUCKETS) * (reached > 0), axis=1
        )
        weights = np.take_along_axis(
            (emitted + 0.5) / (reached + 1), fill_indexes, axis=1
        )
        weights[:, 0] = 0
        if log_likelihood - prev_log_likelihood < tolerance:
            return weights, True
        prev_log_likelihood = log_likelihood
    _log.warning(
        "the mixture weights did not converge in %d iterations", max_iterations
    )
    return weights, False


def _score_segment(
    segment: Segment,
    answers: pa.Table,
    known: _TrainingSubset,
    weights: np.ndarray,
    n_distinct: int,
) -> pa.Table:
    probabilities = 1 / (n_distinct + 1)
    unigram_counts = None
    levels = zip(weights, known.estimates(segment, answers, len(weights)))
    for bucket_weights, (counts, estimates, buckets) in levels:
        probabilities += bucket_weights[buckets] * (estimates - probabilities)
        unigram_counts = counts if unigram_counts is None else unigram_counts
    unigram_probs = (unigram_counts + 0.5) / (known.n_tokens + 0.5 * (n_distinct + 1))
    return pa.table(
        {
            "doc_id": segment.row["doc_ids"][0].values,
            "is_training": cell(segment.row, "uses") != UNSEEN,
            "n_tokens": cell(segment.row, "lengths"),
            "n_known": np.add.reduceat(
                unigram_counts > 0, segment.starts, dtype=np.int64
            ),
            "unigram_score": np.add.reduceat(np.log10(unigram_probs), segment.starts),
            "score": np.add.reduceat(np.log10(probabilities), segment.starts),
        }
    )


def score_corpus(
    documents: DataFrame,
    is_training: Column,
    order: int = 3,
    held_out_fraction: float = 0.1,
    tolerance: float = 1e-4,
    max_iterations: int = 50,
) -> ScoredCorpus:
    """Train on the (doc_id, text) rows where `is_training` is true, then score every text in full.

    Texts are split on ASCII whitespace, with A to Z lower-cased and an end token appended. The
    scores are (doc_id, is_training, n_tokens, n_known, unigram_score, score). `score` is the log10
    probability of the text; `unigram_score` is the same under an add-0.5 smoothed unigram model.

    The `held_out_fraction` is selected by text hash, so duplicates cannot leak across splits.
    Fitting stops when the log-likelihood improves by less than `tolerance` nats per token.

    A null text is treated as empty and has one token. A null `is_training` is treated as false.
    Null and duplicate ids are preserved, and rows are not deduplicated. With no training rows,
    every token is out of vocabulary, so every score is 0.
    """
    if order < 1 or not 0 < held_out_fraction < 1:
        raise ValueError(
            f"expected order >= 1 and a share in (0, 1), got {order}, {held_out_fraction}"
        )
    spark = documents.sparkSession
    is_held_out = F.abs(F.xxhash64("text") / 2.0**63) < held_out_fraction
    split = F.when(
        is_training, F.when(is_held_out, DELETED).otherwise(RETAINED)
    ).otherwise(UNSEEN)
    texts = documents.select(F.col("doc_id").cast("long"), "text", split.alias("use"))

    with scratch_scope(spark) as keep, short_lived_shuffles(spark):
        segments = store_segments(to_segments(texts))
        sizes = np.zeros((3, 2), np.int64)
        by_split = segments.select(F.inline(F.arrays_zip("uses", "lengths"))).groupBy(
            "uses"
        )
        for split_id, *size in by_split.agg(F.count("*"), F.sum("lengths")).collect():
            sizes[split_id] = size
        retained = _TrainingSubset(("retained",), *sizes[RETAINED].tolist())
        training = _TrainingSubset(
            ("retained", "deleted"), *(sizes[RETAINED] + sizes[DELETED]).tolist()
        )

        n_ranges = max(
            shuffle_partitions(spark), int(sizes[:, 1].sum()) // _TOKENS_PER_RANGE
        )
        by_order = [
            materialize(count_ngrams(segments, n, n_ranges))
            for n in range(1, order + 1)
        ]
        n_distinct = by_order[0].agg(F.sum("n_distinct")).first()[0] or 0
        ngram_counts = reduce(DataFrame.unionByName, by_order)

        def map_segments(
            func: Callable[..., pa.Table], schema: str, *known
        ) -> DataFrame:
            return (
                segments.groupBy("segment")
                .cogroup(ngram_counts.groupBy("segment"))
                .applyInArrow(
                    lambda row, counts: func(Segment(row), counts, *known), schema
                )
            )

        event_schema = ", ".join(f"p{n} double, b{n} int" for n in range(order))
        event_schema += ", count long"
        events = materialize(
            map_segments(_held_out_events, event_schema, retained, order)
        )
        uniform_prob = 1 / (n_distinct + 1)
        weights, converged = fit_weights(
            events, order, uniform_prob, tolerance, max_iterations
        )
        scores = keep(
            map_segments(_score_segment, _SCORE_SCHEMA, training, weights, n_distinct)
        )
    return ScoredCorpus(scores, training.n_tokens, n_distinct, weights, converged)
