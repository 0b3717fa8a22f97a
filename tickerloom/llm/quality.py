"""A text quality classifier: a support vector machine with Naive Bayes features (NBSVM).

Each n-gram indicator is scaled by its log-count ratio between good and bad texts, and a hinge-loss
model is fitted on the result (Wang and Manning, "Baselines and bigrams", 2012). Word n-grams
capture the topic, while word-shape n-grams distinguish prose from noise in any language.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm.arrays import (
    lengths_to_offsets,
    chain,
    lengths_to_run_ids,
    run_starts,
    mix64,
)
from tickerloom.llm.blocks import broadcast_object
from tickerloom.llm.linear import (
    N_FEATURES,
    LinearClassifiers,
    SampleSize,
    SparseRows,
    fit_hinge,
    collect_labelled_sample,
    iter_text_chunks,
)
from tickerloom.llm.tables import join_documents
from tickerloom.llm.words import (
    CASED_WHITESPACE_TOKENIZER,
    even_slices,
    from_bytes,
    hash_strings,
    limit_arrow_batch_size,
    to_bytes,
)

QUALITY_THRESHOLD = 0.3

_WORD_ORDER, _SHAPE_ORDER = 2, 4

# Word n-grams are hashed into the lower half of the feature space and shape n-grams into the upper.
_HALF_N_FEATURES = N_FEATURES // 2

# Word shapes map uppercase letters to A, digits to 0, and lowercase or non-ASCII characters to a.
_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)

# Log-odds per unit of margin, chosen so that a text with a margin of +1 scores 0.95.
_STEEPNESS = 3.0


def _word_shapes(vocabulary: pa.Array) -> pa.Array:
    """Map words to character classes, collapsing repeats: `McCoy's!!` becomes `AaAa'a!`."""
    data, offsets = to_bytes(vocabulary)
    char_classes = np.frombuffer(data.translate(_SHAPE_TABLE), np.uint8)
    run_offsets = run_starts(char_classes, lengths_to_run_ids(np.diff(offsets)))
    return from_bytes(char_classes[run_offsets], np.searchsorted(run_offsets, offsets))


def _extract_ngram_features(texts: pa.Array) -> SparseRows:
    """Extract hashed n-gram indicators, L2-normalizing word and shape features separately."""
    words = CASED_WHITESPACE_TOKENIZER.split(texts)
    text_idx = words.owners()
    positions = np.arange(len(text_idx)) - lengths_to_offsets(words.lengths)[text_idx]
    # A word that repeats the previous word gets a distinct shape hash.
    is_repeat = (words.codes == np.roll(words.codes, 1)) & (positions > 0)
    token_streams = [
        (hash_strings(pc.ascii_lower(words.vocabulary))[words.codes], _WORD_ORDER, 0),
        (
            hash_strings(_word_shapes(words.vocabulary))[words.codes] + is_repeat,
            _SHAPE_ORDER,
            _HALF_N_FEATURES,
        ),
    ]
    row_indices, features = [], []
    for tokens, order, feature_offset in token_streams:
        ngram_hashes = mix64(tokens)
        for context_length in range(order):
            if context_length:
                ngram_hashes = chain(np.roll(ngram_hashes, 1), tokens)
            has_context = positions >= context_length
            row_indices.append(text_idx[has_context])
            features.append(
                (ngram_hashes[has_context] & np.uint64(_HALF_N_FEATURES - 1))
                + np.uint64(feature_offset)
            )
    rows = SparseRows.counting(
        np.concatenate(row_indices), np.concatenate(features), len(texts)
    )
    norm_groups = 2 * lengths_to_run_ids(rows.lengths) + (
        rows.features >= _HALF_N_FEATURES
    )
    return rows.with_values(1 / np.sqrt(np.bincount(norm_groups)[norm_groups]))


def _count_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each feature's document frequency in a partition's bad and good texts."""
    counts = np.zeros(2 * N_FEATURES, np.int64)
    for batch in batches:
        for chunk in even_slices(batch["text"]):
            rows = _extract_ngram_features(batch["text"][chunk])
            labels = np.repeat(batch["label"][chunk].to_numpy(), rows.lengths)
            counts += np.bincount(
                labels * N_FEATURES + rows.features, minlength=len(counts)
            )
    bad_counts, good_counts = counts.reshape(2, N_FEATURES)
    observed = np.flatnonzero(bad_counts + good_counts)
    yield pa.record_batch(
        {
            "feature": observed,
            "bad": bad_counts[observed],
            "good": good_counts[observed],
        }
    )


def log_count_ratios(examples: DataFrame, smoothing: float) -> np.ndarray:
    """Compute each feature's log-count ratio over all examples; 0 if it or a class is absent."""
    limit_arrow_batch_size(examples.sparkSession)
    totals = (
        examples.mapInArrow(_count_by_class, "feature long, bad long, good long")
        .groupBy("feature")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .toArrow()
    )
    bad_counts = totals["bad"].to_numpy()
    good_counts = totals["good"].to_numpy()
    ratios = np.zeros(N_FEATURES, np.float32)
    if bad_counts.any() and good_counts.any():
        bad_counts = bad_counts + smoothing
        good_counts = good_counts + smoothing
        ratios[totals["feature"].to_numpy()] = np.log(
            good_counts / good_counts.sum()
        ) - np.log(bad_counts / bad_counts.sum())
    return ratios


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier, with the log-count ratios folded into its fixed-size weight vector."""

    plane: LinearClassifiers

    def score(self, text: Column) -> Column:
        """Score the full text from 0 to 1 (higher is better). Null or blank texts score 0."""
        limit_arrow_batch_size(SparkSession.active())
        broadcast_classifier = broadcast_object(SparkSession.active(), self.plane)

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            for chunk in even_slices(texts):
                rows = _extract_ngram_features(texts[chunk])
                log_odds = _STEEPNESS * broadcast_classifier.value.margins(rows)[:, 0]
                scores[chunk] = (1 + np.tanh(log_odds / 2)) / 2 * (rows.lengths > 0)
            return pa.array(scores)

        return quality(text)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: SampleSize = SampleSize(),
    cost: float = 1.0,
    smoothing: float = 1.0,
) -> QualityModel:
    """Fit a quality model on `documents` (doc_id, text) with 0/1 `labels` (doc_id, quality).

    Log-count ratios are computed over all labelled documents. The hinge-loss model is fitted on a
    class-balanced sample of at most `sample_size`.

    Null IDs, texts and labels are ignored. An ID with multiple labels uses the minimum. Without
    labels every text scores 0.5, and with only one class every text is scored as that class.
    """
    doc_labels = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.min("quality").cast("int").alias("label"))
    texts = documents.select("doc_id", "text").dropna()
    examples = join_documents(texts, doc_labels, ["doc_id"], "inner").select(
        "text", "label"
    )

    sample = collect_labelled_sample(examples, sample_size)
    if not sample.num_rows:
        return QualityModel(
            LinearClassifiers(np.zeros((N_FEATURES, 1), np.float32), np.zeros(1))
        )
    ratios = log_count_ratios(examples, smoothing)
    feature_chunks = map(_extract_ngram_features, iter_text_chunks(sample))
    scaled_chunks = (
        rows.with_values(rows.values * ratios[rows.features]) for rows in feature_chunks
    )
    svm = fit_hinge(scaled_chunks, 2.0 * sample["label"].to_numpy()[:, None] - 1, cost)
    return QualityModel(
        LinearClassifiers(svm.weights * ratios[:, None], svm.biases, svm.converged)
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores at least `threshold`, preserving all columns."""
    return documents.filter(model.score(F.col("text")) >= threshold)
