"""A distributed positional inverted index for exact and proximity phrase search.

The index is partitioned by document into segments. All posting lists for a phrase are therefore
co-located, no postings are shuffled, and a task handles at most one segment's postings at a time,
even for the most frequent term.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.arrays import (
    lengths_to_offsets,
    cell,
    lengths_to_run_ids,
    concat_ranges,
    run_starts,
    single_list,
)
from tickerloom.llm.blocks import query_blocks, broadcast_object
from tickerloom.llm.tables import ROW_KEY, row_key, store_segments
from tickerloom.llm.words import ALPHANUMERIC_TOKENIZER, map_text_batches
from tickerloom.settings import PositiveIntSetting
from tickerloom.sources.scratch import materialize, scratch_scope

# Bytes of text per index segment.
SEGMENT_BYTES = PositiveIntSetting("spark.tickerloom.segmentBytes", 4 << 20)

# Number of candidate positions that a task evaluates at a time.
_MAX_CANDIDATES = 1 << 20

# Postings are encoded as term * _STRIDE + position, so one sorted array holds all posting lists
# in widely separated ranges.
_STRIDE = 1 << 33

_DOCUMENT_COLUMNS = ["row_id", "doc_id", *ROW_KEY]
_SEGMENT_SCHEMA = ", ".join(
    [f"{name} array<long>" for name in [*_DOCUMENT_COLUMNS, "n_words"]]
    + ["terms array<string>", "frequencies array<long>", "positions binary"]
)
_MATCH_SCHEMA = """
    row_id long, doc_id long, phrase_id long, first_word long, last_word long, gaps long
"""


def _build_inverted_index(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Build a segment listing each term's positions in the batch's concatenated documents."""
    words = ALPHANUMERIC_TOKENIZER.split(batch["text"])
    postings = np.sort(words.codes * np.int64(_STRIDE) + np.arange(len(words.codes)))
    return pa.record_batch(
        {
            **{name: single_list(batch[name]) for name in _DOCUMENT_COLUMNS},
            "n_words": single_list(words.lengths),
            "terms": single_list(words.vocabulary),
            "frequencies": single_list(np.bincount(words.codes)),
            "positions": [(postings & (_STRIDE - 1)).astype("<i4").tobytes()],
        }
    )


class _Segment:
    """The posting lists of one segment."""

    def __init__(self, frequencies: np.ndarray, positions: np.ndarray):
        self.frequencies = frequencies
        self.starts = lengths_to_offsets(frequencies)
        self.positions = positions
        postings = lengths_to_run_ids(frequencies) * _STRIDE + positions
        self.postings = np.concatenate(
            [[-_STRIDE], postings, [len(frequencies) * _STRIDE]]
        )

    def _next(self, term_ids: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after its target, or a large sentinel if none."""
        postings = self.postings[
            np.searchsorted(self.postings, term_ids * _STRIDE + targets)
        ]
        return np.minimum(postings - term_ids * _STRIDE, _STRIDE // 2)

    def _previous(self, term_ids: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return each term's last position before its target, or a large negative sentinel if none."""
        postings = self.postings[
            np.searchsorted(self.postings, term_ids * _STRIDE + targets) - 1
        ]
        return np.maximum(postings - term_ids * _STRIDE, -_STRIDE // 2)

    def spans(self, phrases: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (phrase index, first, last) arrays of matches for phrases given as rows of term IDs.

        Candidates come from the posting list of a phrase's rarest term. Each remaining list, checked
        rarest first and shifted by its offset in the phrase, must have a position within `slop`.
        """
        length = phrases.shape[1]
        offsets_by_rarity = np.argsort(self.frequencies[phrases], axis=1, kind="stable")
        rarest_terms = phrases[np.arange(len(phrases)), offsets_by_rarity[:, 0]]
        counts = self.frequencies[rarest_terms]
        chunk_starts = run_starts(lengths_to_offsets(counts)[:-1] // _MAX_CANDIDATES)
        for chunk in np.split(np.arange(len(phrases)), chunk_starts[1:]):
            phrase_idx = np.repeat(chunk, counts[chunk])
            anchor = self.positions[
                concat_ranges(self.starts[rarest_terms[chunk]], counts[chunk])
            ].astype(int)
            for rank in range(1, length):
                offset = offsets_by_rarity[phrase_idx, rank]
                shift = offset - offsets_by_rarity[phrase_idx, 0]
                window_start = anchor + shift - slop * (shift < 0)
                in_window = (
                    self._next(phrases[phrase_idx, offset], window_start)
                    <= window_start + slop
                )
                phrase_idx = phrase_idx[in_window]
                anchor = anchor[in_window]

            first = anchor.copy()
            last = anchor.copy()
            anchor_offset = offsets_by_rarity[phrase_idx, 0]
            for right, left in zip(range(1, length), range(length - 2, -1, -1)):
                extend_right = anchor_offset < right
                extend_left = anchor_offset > left
                last[extend_right] = self._next(
                    phrases[phrase_idx[extend_right], right], last[extend_right] + 1
                )
                first[extend_left] = self._previous(
                    phrases[phrase_idx[extend_left], left], first[extend_left]
                )
            within_slop = last - first < length + slop
            yield _minimal_spans(
                phrase_idx[within_slop], first[within_slop], last[within_slop]
            )


def _minimal_spans(
    phrase_idx: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Deduplicate each phrase's spans and drop any containing another. Both ends must be sorted."""
    unique_idx = run_starts(phrase_idx, first, last)
    phrase_idx = phrase_idx[unique_idx]
    first = first[unique_idx]
    last = last[unique_idx]
    earliest_end_idx = run_starts(phrase_idx, first)
    latest_start_idx = len(phrase_idx) - 1 - run_starts(phrase_idx[::-1], last[::-1])
    minimal_idx = np.intersect1d(earliest_end_idx, latest_start_idx, assume_unique=True)
    return phrase_idx[minimal_idx], first[minimal_idx], last[minimal_idx]


def _match_segment(
    segment_row: pa.RecordBatch, phrases: pa.RecordBatch, slop: int
) -> Iterator[pa.RecordBatch]:
    """Yield the matches for a block of phrases in a single segment."""
    positions = np.frombuffer(segment_row["positions"][0].as_buffer(), "<i4")
    segment = _Segment(cell(segment_row, "frequencies"), positions)
    doc_starts = lengths_to_offsets(cell(segment_row, "n_words"))
    term_ids = pc.index_in(
        phrases["terms"].values, segment_row["terms"][0].values
    ).fill_null(-1)
    term_ids = term_ids.to_numpy().astype(np.int64)
    offsets = phrases["terms"].offsets.to_numpy()
    lengths = np.diff(offsets)
    in_vocabulary = np.diff(lengths_to_offsets(term_ids < 0)[offsets]) == 0
    for length in np.unique(lengths[in_vocabulary]):
        selected_idx = np.flatnonzero(in_vocabulary & (lengths == length))
        for phrase_idx, first, last in segment.spans(
            term_ids[offsets[selected_idx, None] + range(length)], slop
        ):
            doc_idx = np.searchsorted(doc_starts, first, "right") - 1
            matches = {
                "row_id": segment_row["row_id"][0].values.take(doc_idx),
                "doc_id": segment_row["doc_id"][0].values.take(doc_idx),
                "phrase_id": phrases["phrase_id"].take(selected_idx[phrase_idx]),
                "first_word": first - doc_starts[doc_idx],
                "last_word": last - doc_starts[doc_idx],
                "gaps": last - first + 1 - length,
            }
            yield pa.record_batch(matches).filter(last < doc_starts[doc_idx + 1])


def _match_block(segments: DataFrame, phrases: Broadcast, slop: int) -> DataFrame:
    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(batch.num_rows):
                yield from _match_segment(batch.slice(row_idx, 1), phrases.value, slop)

    return segments.drop(*ROW_KEY).mapInArrow(match_partition, _MATCH_SCHEMA)


@dataclass(frozen=True)
class PhraseIndex:
    """A positional inverted index, stored as a table with one row per segment."""

    segments: DataFrame

    @classmethod
    def build(cls, documents: DataFrame) -> "PhraseIndex":
        """Index all lowercased words in each `text`. A null text has no words.

        Each row is assigned a unique `row_id`, so `doc_id` may be null or duplicated.
        """
        segment_bytes = SEGMENT_BYTES.get(documents.sparkSession)
        row_id = F.monotonically_increasing_id().alias("row_id")
        texts = documents.select(
            row_id, F.col("doc_id").cast("long"), *row_key(), "text"
        )
        return cls(
            store_segments(
                map_text_batches(
                    texts, _build_inverted_index, _SEGMENT_SCHEMA, segment_bytes
                )
            )
        )

    def documents(self) -> DataFrame:
        """Return the `row_id`, `doc_id`, row key and `n_words` of every indexed row."""
        return self.segments.select(
            F.inline(F.arrays_zip(*_DOCUMENT_COLUMNS, "n_words"))
        )

    def find(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find every span where a phrase's `terms` occur in order within one document.

        `phrases` has one row per `phrase_id`; null and empty phrases match nothing. At most `slop`
        other words may occur between the terms, and spans that contain a shorter match are
        excluded. Returns (row_id, doc_id, phrase_id, first_word, last_word, gaps). Word positions
        are zero-based, and `gaps` is 0 for an exact match.
        """
        if slop < 0:
            raise ValueError(f"slop must not be negative, got {slop}")
        spark = phrases.sparkSession
        results = [spark.createDataFrame([], _MATCH_SCHEMA).limit(0)]
        with scratch_scope(spark) as persist_result:
            queries = materialize(
                phrases.select("phrase_id", "terms").filter(F.size("terms") > 0)
            )
            for block in query_blocks(queries, "phrase_id"):
                broadcast_block = broadcast_object(spark, block)
                results.append(
                    persist_result(_match_block(self.segments, broadcast_block, slop))
                )
                broadcast_block.destroy()
        return reduce(DataFrame.unionByName, results)
