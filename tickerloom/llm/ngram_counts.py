"""Distributed computation and lookup of corpus-wide n-gram counts.

Documents are stored as segments of token codes. For each n-gram order, a segment pre-aggregates its
counts and sends the sorted hashes as requests partitioned by hash range. Each range's task sums the
counts across segments and returns the totals in request order. No n-gram is pruned, even the most
frequent one has one entry per segment, and entries are shuffled as packed arrays instead of rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.arrays import (
    lengths_to_offsets,
    cell,
    chain,
    run_starts,
    single_list,
)
from tickerloom.llm.words import WHITESPACE_TOKENIZER, hash_strings, map_text_batches
from tickerloom.settings import PositiveIntSetting

# Bytes of text whose n-gram counts are pre-aggregated before the shuffle.
COUNTING_BYTES = PositiveIntSetting("spark.tickerloom.countingBytes", 8 << 20)

# A document's split: scored only (UNSEEN), or counted in one of the two training splits.
UNSEEN, RETAINED, DELETED = 0, 1, 2

# Hash of the end-of-text token. Also pads the context of a text's first words.
_END_TOKEN = np.uint64(0)

_SEGMENT_SCHEMA = """
    doc_ids array<long>, uses array<int>, lengths array<long>, vocabulary binary, codes binary
"""
_COUNT_REQUEST_SCHEMA = (
    "segment long, range long, grams binary, retained binary, deleted binary"
)
_COUNT_RESPONSE_SCHEMA = (
    "segment long, range long, retained binary, deleted binary, n_distinct long"
)


def _compress_uint64(numbers: np.ndarray) -> bytes:
    """Compress 64-bit integers by byte plane, so leading zeros take almost no space."""
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T
    compressor = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    blocks = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(blocks) + compressor.flush()


def _decompress_uint64(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.stack(planes, axis=1).view("<u8").ravel()


def to_segments(documents: DataFrame) -> DataFrame:
    """Encode (doc_id, text, use) rows as numbered segments of lowercased words plus end tokens."""

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = WHITESPACE_TOKENIZER.split(batch["text"])
        return pa.record_batch(
            {
                "doc_ids": single_list(batch["doc_id"]),
                "uses": single_list(batch["use"]),
                "lengths": single_list(words.lengths + 1),
                "vocabulary": [
                    _compress_uint64(
                        np.append(_END_TOKEN, hash_strings(words.vocabulary))
                    )
                ],
                "codes": [
                    _compress_uint64(
                        np.insert(words.codes + 1, np.cumsum(words.lengths), 0)
                    )
                ],
            }
        )

    segment_bytes = COUNTING_BYTES.get(documents.sparkSession)
    segments = map_text_batches(documents, encode_batch, _SEGMENT_SCHEMA, segment_bytes)
    return segments.withColumn("segment", F.monotonically_increasing_id())


@dataclass(frozen=True)
class Segment:
    """Executor-side view of one stored segment."""

    row: pa.RecordBatch | pa.Table

    @cached_property
    def starts(self) -> np.ndarray:
        """The position of each document's first token."""
        return lengths_to_offsets(cell(self.row, "lengths"))[:-1]

    @cached_property
    def uses(self) -> np.ndarray:
        """The split that each token's document belongs to."""
        return np.repeat(cell(self.row, "uses"), cell(self.row, "lengths"))

    @cached_property
    def tokens(self) -> np.ndarray:
        """The hash of each token."""
        vocabulary, codes = (
            _decompress_uint64(self.row[name][0].as_py())
            for name in ("vocabulary", "codes")
        )
        return vocabulary[codes]

    def grams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and the index of the one ending at each token."""
        hashes = np.zeros(len(self.tokens), np.uint64)
        padding = np.zeros(1, np.uint64)
        for _ in range(order):
            contexts = np.roll(hashes, 1)
            contexts[self.starts] = padding
            hashes = chain(contexts, self.tokens)
            padding = chain(padding, _END_TOKEN)
        return np.unique(hashes, return_inverse=True)

    def counts(self, responses: pa.Table, order: int, *splits: str) -> np.ndarray:
        """Return the corpus count of the n-gram ending at each token, summed over `splits`."""
        responses = responses.filter(responses["order"].to_numpy() == order).sort_by(
            "range"
        )
        totals = sum(
            np.concatenate([*map(_decompress_uint64, responses[split].to_pylist())])
            for split in splits
        )
        return totals.astype(np.int64)[self.grams(order)[1]]


def _build_count_requests(
    row: pa.RecordBatch, order: int, n_ranges: int
) -> pa.RecordBatch:
    """Pack a segment's delta-encoded n-gram hashes and local counts into one row per hash range."""
    segment = Segment(row)
    hashes, inverse = segment.grams(order)
    retained, deleted = (
        np.bincount(inverse[segment.uses == split], minlength=len(hashes))
        for split in (RETAINED, DELETED)
    )
    range_ids = (
        (hashes >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)
    ).astype(np.int64)
    range_starts = run_starts(range_ids)
    deltas = np.diff(hashes, prepend=np.uint64(0))
    deltas[range_starts] = hashes[range_starts]
    packed = {
        name: [_compress_uint64(chunk) for chunk in np.split(values, range_starts[1:])]
        for name, values in [
            ("grams", deltas),
            ("retained", retained),
            ("deleted", deleted),
        ]
    }
    segment_ids = np.full(len(range_starts), row["segment"][0].as_py())
    return pa.record_batch(
        {"segment": segment_ids, "range": range_ids[range_starts], **packed}
    )


def _aggregate_count_requests(questions: pa.Table) -> pa.Table:
    """Sum the counts in one hash range. The first row's `n_distinct` counts the nonzero totals."""
    requested_hashes = [
        np.cumsum(_decompress_uint64(deltas))
        for deltas in questions["grams"].to_pylist()
    ]
    boundaries = lengths_to_offsets(list(map(len, requested_hashes)))[1:-1]
    unique_hashes, inverse = np.unique(
        np.concatenate(requested_hashes), return_inverse=True
    )
    responses = questions.select(["segment", "range"])
    is_nonzero = np.zeros(len(unique_hashes), bool)
    for split in ("retained", "deleted"):
        counts = np.concatenate(
            [*map(_decompress_uint64, questions[split].to_pylist())]
        )
        totals = np.bincount(inverse, counts.astype(float))
        is_nonzero |= totals > 0
        responses = responses.append_column(
            split, [[*map(_compress_uint64, np.split(totals[inverse], boundaries))]]
        )
    return responses.append_column(
        "n_distinct", [(np.arange(len(requested_hashes)) == 0) * is_nonzero.sum()]
    )


def count_ngrams(segments: DataFrame, order: int, n_ranges: int) -> DataFrame:
    """Compute corpus-wide counts of each segment's n-grams, to be read by `Segment.counts`.

    The `n_distinct` column sums to the number of distinct n-grams in the training documents.
    """

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(batch.num_rows):
                yield _build_count_requests(batch.slice(row_idx, 1), order, n_ranges)

    requests = segments.drop("doc_ids").mapInArrow(
        generate_requests, _COUNT_REQUEST_SCHEMA
    )
    responses = requests.groupBy("range").applyInArrow(
        _aggregate_count_requests, _COUNT_RESPONSE_SCHEMA
    )
    return responses.withColumn("order", F.lit(order))
