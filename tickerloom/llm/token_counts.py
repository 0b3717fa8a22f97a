"""Token counts by field or section, computed by encoding each full document once.

Encoding sections separately would change the tokens at their boundaries, so the counts would not
add up to the model's input. Instead, the document is encoded once, each token is mapped to its
character span, and those spans are joined with the section spans. Both lists are sorted and belong
to one document, so the interval join is a merge inside the task and tokens are never shuffled.
"""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.arrays import (
    lengths_to_offsets,
    list_column,
    lengths_to_run_ids,
    concat_ranges,
    run_starts,
)
from tickerloom.llm.blocks import broadcast_object
from tickerloom.llm.words import limit_arrow_batch_size, text_batches, to_bytes

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that GPT-2-style byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Rules for assigning a token that overlaps multiple sections.
ATTRIBUTION_RULES = ("majority", "first", "last")

_SCHEMA = """
    doc_id long, n_chars long, n_tokens long, n_crossing long, n_outside long,
    sections array<struct<name string, start long, end long, n_tokens long>>
"""


@dataclass(frozen=True)
class Vocabulary:
    """The merge ranks and pre-tokenization pattern of a byte-level BPE vocabulary."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a `.tiktoken` file, defaulting to `DEFAULT_RANKS_FILE` in `TOKENIZER_DIR`.

        The file only needs to exist on the driver.
        """
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
        )
        lines = map(bytes.split, file.read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


class _Encoder:
    """BPE encoder that reports the size of each token in bytes."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.encoding = self._encoding(vocabulary.pattern)
        self.sizes = np.zeros(max(vocabulary.ranks.values()) + 1, np.int64)
        self.sizes[list(vocabulary.ranks.values())] = list(map(len, vocabulary.ranks))

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        ranks = self.vocabulary.ranks
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def token_sizes(self, text: str) -> np.ndarray:
        try:
            return self.sizes[
                self.encoding.encode_to_numpy(text, disallowed_special=())
            ]
        except ValueError:
            # A million consecutive spaces overflow tiktoken's regex engine, so split with `regex`.
            no_split = self._encoding("(?s).+")
            matches = regex.finditer(self.vocabulary.pattern, text)
            return self.sizes[
                [id_ for match in matches for id_ in no_split.encode_ordinary(match[0])]
            ]


def _section(name: Column, length: Column) -> Column:
    return F.struct(name.alias("name"), length.alias("length"))


def sections_by_line(text: Column) -> tuple[Column, Column]:
    """Return the text and one section per line, including its trailing newline."""

    def line_section(line: Column, index: Column) -> Column:
        return _section(F.concat(F.lit("line "), index + 1), F.length(line) + 1)

    return text, F.transform(F.split(text, "\n"), line_section)


def sections_by_field(*fields: str, separator: str = "\n") -> tuple[Column, Column]:
    """Return the concatenated fields and one section per field, including its separator."""
    values = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in fields]
    lengths = [F.length(value) + len(separator) for value in values]
    return F.concat_ws(separator, *values), F.array(
        *map(_section, map(F.lit, fields), lengths)
    )


def _assign_tokens_to_intervals(
    starts: np.ndarray, ends: np.ndarray, edges: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Join token spans with the intervals between ascending `edges`.

    Returns each token's assigned interval and the indices of tokens that overlap more than one.
    """
    assigned = np.searchsorted(edges, starts, "right") - 1
    crossing = np.flatnonzero(ends > edges[assigned + 1])
    first = assigned[crossing]
    last = np.searchsorted(edges, ends[crossing]) - 1
    if rule == "last":
        assigned[crossing] = last
    elif rule == "majority":
        tokens = np.repeat(crossing, last - first + 1)
        intervals = concat_ranges(first, last - first + 1)
        overlap = np.minimum(ends[tokens], edges[intervals + 1])
        overlap -= np.maximum(starts[tokens], edges[intervals])
        assigned[crossing] = intervals[np.lexsort((intervals, -overlap, tokens))][
            run_starts(tokens)
        ]
    return assigned, crossing


def _attribute_batch(
    batch: pa.RecordBatch, encoder: _Encoder, rule: str
) -> pa.RecordBatch:
    """Count a batch's tokens per section, using character offsets into its concatenated texts."""
    data, byte_offsets = to_bytes(batch["text"])
    byte_to_char = lengths_to_offsets(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    char_offsets = byte_to_char[byte_offsets]
    n_chars = np.diff(char_offsets)

    sizes = [encoder.token_sizes(text or "") for text in batch["text"].to_pylist()]
    n_tokens = np.array(list(map(len, sizes)))
    token_offsets = lengths_to_offsets(np.concatenate(sizes))
    # A token that contains part of a multi-byte character spans that whole character.
    token_starts = byte_to_char[token_offsets[:-1] + 1] - 1
    token_ends = byte_to_char[token_offsets[1:]]

    sections = batch["sections"].flatten()
    n_sections = batch["sections"].value_lengths().fill_null(0).to_numpy()
    names, lengths = sections.flatten()
    doc_idx = lengths_to_run_ids(n_sections)
    section_offsets = lengths_to_offsets(
        lengths.fill_null(0).to_numpy().clip(0, n_chars[doc_idx])
    )
    doc_base = section_offsets[lengths_to_offsets(n_sections)[doc_idx]]
    starts, ends = (
        np.minimum(pos - doc_base, n_chars[doc_idx])
        for pos in (section_offsets[:-1], section_offsets[1:])
    )

    edges = np.union1d(char_offsets, char_offsets[doc_idx] + ends)
    assigned, crossing = _assign_tokens_to_intervals(
        token_starts, token_ends, edges, rule
    )
    interval_idx = np.searchsorted(edges, char_offsets[doc_idx] + starts)
    counts = np.bincount(assigned, minlength=len(edges))[interval_idx] * (starts < ends)
    section_stats = pa.StructArray.from_arrays(
        [names, starts, ends, counts], ["name", "start", "end", "n_tokens"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_chars": n_chars,
            "n_tokens": n_tokens,
            "n_crossing": np.diff(
                np.searchsorted(crossing, lengths_to_offsets(n_tokens))
            ),
            "n_outside": n_tokens
            - np.diff(lengths_to_offsets(counts)[lengths_to_offsets(n_sections)]),
            "sections": list_column(section_stats, n_sections),
        }
    )


def attribute_tokens(
    documents: DataFrame,
    text: Column,
    sections: Column,
    vocabulary: Vocabulary,
    rule: str = "majority",
) -> DataFrame:
    """Count the tokens in each row's full `text` and in each of its `sections`.

    `sections` is an array of (name, length in code points), contiguous from the start of the text;
    `sections_by_line` and `sections_by_field` build both arguments. A token that crosses a boundary
    is assigned to the `first` or `last` section it overlaps, or by `majority` to the one containing
    most of its characters, with ties going to the earlier section.

    Returns `doc_id`, `n_chars`, `n_tokens`, `n_crossing`, `n_outside` (tokens after the last
    section) and the `sections` as (name, start, end, n_tokens). Each token is counted exactly once.

    Null text is treated as empty. Sections are truncated at the end of the text, and null or
    negative lengths count as 0. Special tokens are encoded as ordinary text. Null and duplicate ids
    pass through unchanged.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}, got {rule!r}")
    limit_arrow_batch_size(documents.sparkSession)
    vocabulary_broadcast = broadcast_object(documents.sparkSession, vocabulary)

    def attribute_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(vocabulary_broadcast.value)
        return (
            _attribute_batch(batch, encoder, rule) for batch in text_batches(batches)
        )

    return documents.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(text).alias("text"),
        sections.cast("array<struct<name string, length long>>").alias("sections"),
    ).mapInArrow(attribute_partition, _SCHEMA)
