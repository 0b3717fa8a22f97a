"""Word tokenization, as Spark expressions and on Arrow batches inside a task.

Text is split on ASCII separators and only A to Z are lowercased, so both implementations produce
the same words regardless of their Unicode versions.
"""

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm.arrays import lengths_to_offsets, lengths_to_run_ids

# Bytes of text a task processes per batch, unless an operator needs larger batches.
BATCH_BYTES = 512 << 10

# Per-row overhead added to the text size, so that batches of tiny texts stay bounded too.
_ROW_OVERHEAD_BYTES = 128

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 1 MB, unless a size is already configured.

    Text data would fill Spark's default 64 MB batch, and each task holds several off-heap copies.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "1m")


def _estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    return (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )


def even_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> list[slice]:
    """Split `texts` into slices of similar byte size, each at most `max_bytes` plus one text."""
    offsets = lengths_to_offsets(_estimate_row_bytes(texts))
    split_points = np.linspace(0, offsets[-1], -(-offsets[-1] // max_bytes) + 1)
    return [
        slice(*bounds)
        for bounds in pairwise(
            np.unique(np.searchsorted(offsets, split_points)).tolist()
        )
    ]


def text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch a task's rows by `text` size using `even_slices`, merging small batches first."""

    def rebatch(chunks: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        merged = pa.concat_batches(chunks) if len(chunks) > 1 else chunks[0]
        return [
            merged[row_slice] for row_slice in even_slices(merged["text"], max_bytes)
        ]

    pending, pending_bytes = [], 0
    for batch in batches:
        batch_bytes = _estimate_row_bytes(batch["text"]).sum()
        if pending and pending_bytes + batch_bytes > max_bytes:
            yield from rebatch(pending)
            pending, pending_bytes = [], 0
        pending.append(batch)
        pending_bytes += batch_bytes
    if pending:
        yield from rebatch(pending)
    # The Python worker is reused across tasks and would otherwise retain this task's Arrow memory.
    pa.default_memory_pool().release_unused()


def map_text_batches(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Rebatch each partition with `text_batches` and apply `transform` to every batch."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(
        lambda batches: map(transform, text_batches(batches, max_bytes)), schema
    )


def to_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts as one UTF-8 buffer with their byte offsets. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def from_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from a UTF-8 buffer and byte offsets; the inverse of `to_bytes`."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offset_buffer, pa.py_buffer(data)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened words of a batch of texts, dictionary-encoded as `codes` into `vocabulary`."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    lengths: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return lengths_to_run_ids(self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is stable across batches."""
        return hash_strings(self.vocabulary)[self.codes]


@dataclass(frozen=True)
class WordTokenizer:
    """Tokenizer that splits text into non-empty words on any of the ASCII `separators`."""

    separators: str
    lower_case: bool = True

    @property
    def pattern(self) -> str:
        """A regular expression that matches one word."""
        return "[^" + "".join(f"\\x{ord(char):02X}" for char in self.separators) + "]+"

    @property
    def table(self) -> bytes:
        """A `bytes.translate` table that applies `lower_case` and maps separators to spaces."""
        letters = string.ascii_lowercase if self.lower_case else string.ascii_uppercase
        spaces = " " * len(self.separators)
        return bytes.maketrans(
            (string.ascii_uppercase + self.separators).encode(),
            (letters + spaces).encode(),
        )

    def words(self, text: Column) -> Column:
        """Tokenize a text column into an array of words. Null text yields an empty array."""
        replacements = {
            chr(old): chr(new) for old, new in enumerate(self.table) if old != new
        }
        normalized = F.translate(
            text, "".join(replacements), "".join(replacements.values())
        )
        return F.array_remove(F.split(F.coalesce(normalized, F.lit("")), " "), "")

    def split(self, texts: pa.Array) -> TokenizedTexts:
        """Tokenize a batch of texts. Null text yields no words."""
        data, offsets = to_bytes(texts)
        trimmed = pc.ascii_trim_whitespace(
            from_bytes(data.translate(self.table), offsets)
        )
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        lengths = word_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), lengths)


# Split on ASCII whitespace, leaving punctuation attached to words.
WHITESPACE_TOKENIZER = WordTokenizer(string.whitespace)
CASED_WHITESPACE_TOKENIZER = WordTokenizer(string.whitespace, lower_case=False)

# Words are sequences of ASCII letters, digits and any non-ASCII characters.
ALPHANUMERIC_TOKENIZER = WordTokenizer(
    "".join(char for char in map(chr, range(128)) if not char.isalnum())
)
