"""Language identification using error-correcting output codes (ECOC).

Each language has a binary codeword, and one binary classifier over byte n-grams predicts each bit
(Dietterich and Bakiri, 1995). A text is assigned the language whose codeword minimizes the loss,
with each bit weighted by its training accuracy for that language (Escalera, Pujol and Radeva,
"Loss-weighted decoding for error-correcting output coding", 2008).
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm.arrays import lengths_to_offsets, lengths_to_run_ids
from tickerloom.llm.blocks import broadcast_object
from tickerloom.llm.linear import (
    FEATURE_BITS,
    N_FEATURES,
    LinearClassifiers,
    SampleSize,
    SparseRows,
    fit_hinge,
    collect_labelled_sample,
    iter_text_chunks,
)
from tickerloom.llm.words import (
    ALPHANUMERIC_TOKENIZER,
    WordTokenizer,
    even_slices,
    limit_arrow_batch_size,
    to_bytes,
)

UNDETERMINED = "und"

# A score below this threshold means the top two languages are nearly tied.
AMBIGUITY_THRESHOLD = 0.05

_LETTERS_ONLY = WordTokenizer(ALPHANUMERIC_TOKENIZER.separators + string.digits).table
_SPACE = ord(" ")
_MAX_NGRAM_LENGTH = 4

# Knuth's multiplicative hash constant for 32-bit integers.
_HASH_MULTIPLIER = np.uint32(2654435761)

_CODE_TRIALS = 50


def build_codewords(n_languages: int) -> np.ndarray:
    """Build the code matrix, with one row of +1/-1 bits for each of two or more languages.

    With few languages the code is exhaustive, with one bit per binary split. Otherwise it uses
    10 log2(n) balanced splits, choosing the random trial with the largest minimum Hamming distance.
    """
    n_bits = int(np.ceil(10 * np.log2(n_languages)))
    if 2 ** (n_languages - 1) - 1 <= n_bits:
        splits = np.arange(1, 2 ** (n_languages - 1))
        return 2.0 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    balanced_splits = np.tile(np.arange(n_languages)[:, None] % 2 * 2.0 - 1, n_bits)
    rng = np.random.default_rng(0)
    trials = (rng.permuted(balanced_splits, axis=0) for _ in range(_CODE_TRIALS))
    return min(trials, key=lambda code: np.triu(code @ code.T + n_bits, 1).max())


def _extract_ngram_features(texts: pa.Array) -> SparseRows:
    """Hash each text's byte 1- to 4-grams into a unit vector of square-root relative frequencies."""
    data, offsets = to_bytes(texts)
    letters = np.frombuffer(data.translate(_LETTERS_ONLY), np.uint8)
    padded = np.insert(letters, np.repeat(offsets, 2)[1:-1], _SPACE)
    sizes = np.diff(offsets) + 2
    keep_mask = (padded != _SPACE) | (np.roll(padded, 1) != _SPACE)
    keep_mask[lengths_to_offsets(sizes)[:-1]] = True
    letters = padded[keep_mask]
    text_ids = lengths_to_run_ids(sizes).astype(np.uint32)[keep_mask]

    ngrams = np.zeros(len(letters) + 1, np.uint32)
    row_indices = []
    features = []
    for prefix_length in range(_MAX_NGRAM_LENGTH):
        ngrams = ngrams[:-1] << np.uint32(8) | letters[prefix_length:]
        is_same_text = text_ids[prefix_length:] == text_ids[: len(ngrams)]
        row_indices.append(text_ids[prefix_length:][is_same_text])
        features.append(
            ngrams[is_same_text] * _HASH_MULTIPLIER >> np.uint32(32 - FEATURE_BITS)
        )
    rows = SparseRows.counting(
        np.concatenate(row_indices), np.concatenate(features), len(texts)
    )
    return rows.with_values(
        np.sqrt(rows.values / np.repeat(rows.sums(rows.values), rows.lengths))
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


@dataclass(frozen=True)
class LanguageIdentifier:
    """ECOC model with language labels, a `code` matrix, per-bit classifiers and loss weights."""

    languages: list[str]
    code: np.ndarray
    bits: LinearClassifiers
    loss_weights: np.ndarray

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's minimum-loss codeword index and score, 1 - best / second-best loss."""
        losses = np.exp(-margins) @ (self.loss_weights * (self.code > 0)).T
        losses += np.exp(margins) @ (self.loss_weights * (self.code < 0)).T
        if len(self.languages) == 1:
            return np.zeros(len(margins), int), np.ones(len(margins))
        best_loss, second_best_loss = np.sort(losses, axis=1)[:, :2].T
        return losses.argmin(axis=1), 1 - best_loss / second_best_loss

    def identify(
        self, text: Column, ambiguity_threshold: float = AMBIGUITY_THRESHOLD
    ) -> Column:
        """Predict the full text's language as a struct of `lang`, `score` (0 to 1) and `is_ambiguous`.

        Ties resolve to the language that sorts first, with score 0. Text that is null or has no
        letters returns `und` with score 0, as does all text if the model was fit on no languages.
        """
        limit_arrow_batch_size(SparkSession.active())
        broadcast_model = broadcast_object(SparkSession.active(), self)

        @F.arrow_udf("lang string, score double, is_ambiguous boolean")
        def language(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            predictions = np.zeros(len(texts), int)
            scores = np.zeros(len(texts))
            for chunk in even_slices(texts):
                margins = model.bits.margins(_extract_ngram_features(texts[chunk]))
                predictions[chunk], scores[chunk] = model.decode(margins)
            labels = np.array(model.languages, object)[predictions]
            labels[texts.is_null().to_numpy(zero_copy_only=False)] = UNDETERMINED
            scores[labels == UNDETERMINED] = 0
            fields = [
                pa.array(labels, pa.string()),
                scores,
                scores < ambiguity_threshold,
            ]
            return pa.StructArray.from_arrays(fields, ["lang", "score", "is_ambiguous"])

        return language(F.when(_has_letter(text), F.lower(text)))


def fit_languages(
    documents: DataFrame, sample_size: SampleSize = SampleSize(), cost: float = 1.0
) -> LanguageIdentifier:
    """Fit a language identifier on a sample of (text, lang) rows, capped at `sample_size`.

    The sample is balanced across languages and deduplicated by text. Rows with a null language or
    no letters are ignored.
    """
    examples = documents.filter(F.col("lang").isNotNull() & _has_letter(F.col("text")))
    examples = examples.select(
        F.lower("text").alias("text"), F.col("lang").alias("label")
    )
    sample = collect_labelled_sample(examples, sample_size)
    languages, classes = np.unique(sample["label"].to_numpy(), return_inverse=True)
    if len(languages) < 2:
        empty_code = np.zeros((1, 0))
        empty_classifiers = LinearClassifiers(
            np.zeros((N_FEATURES, 0), np.float32), np.zeros(0)
        )
        return LanguageIdentifier(
            languages.tolist() or [UNDETERMINED],
            empty_code,
            empty_classifiers,
            empty_code,
        )

    code = build_codewords(len(languages))
    feature_chunks = [*map(_extract_ngram_features, iter_text_chunks(sample))]
    classifiers = fit_hinge(feature_chunks, code[classes], cost)
    n_correct = np.ones(code.shape)
    np.add.at(
        n_correct,
        classes,
        np.concatenate([*map(classifiers.margins, feature_chunks)]) * code[classes] > 0,
    )
    loss_weights = n_correct / n_correct.sum(axis=1, keepdims=True)
    return LanguageIdentifier(languages.tolist(), code, classifiers, loss_weights)


def filter_by_language(
    documents: DataFrame, model: LanguageIdentifier, languages: list[str] | None = None
) -> DataFrame:
    """Keep rows unambiguously classified as one of `languages`, preserving all columns.

    If `languages` is None, any language known to the model is accepted.
    """
    prediction = model.identify(F.col("text"))
    is_target_language = prediction["lang"].isin(
        model.languages if languages is None else languages
    )
    return documents.filter(is_target_language & ~prediction["is_ambiguous"])
