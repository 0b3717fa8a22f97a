"""Fuzzy matching of short licence notices, tolerant of typos and OCR errors.

A notice that allows k edits is split into k + 1 seeds. By the pigeonhole principle every match
contains at least one seed unchanged, so a single Aho-Corasick automaton finds all candidates. The
`regex` library's fuzzy matching then verifies a window around each candidate.

Texts and notices are normalized to lower-case words separated by single spaces, so case,
punctuation and line breaks do not count towards the edit distance.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.llm.words import (
    ALPHANUMERIC_TOKENIZER,
    limit_arrow_batch_size,
    text_batches,
)

_SCHEMA = """
    doc_id long, n_words long,
    notices array<struct<
        label string, phrase string, edits int, similarity double,
        first_word long, start long, end long, text string>>
"""

_NORMALIZATION_TABLE = ALPHANUMERIC_TOKENIZER.table
_WORD = regex.compile(ALPHANUMERIC_TOKENIZER.pattern)


def _normalize(text: bytes) -> str:
    return b" ".join(text.translate(_NORMALIZATION_TABLE).split()).decode()


@dataclass(frozen=True)
class Notice:
    """A licence label, its normalized phrase, and the maximum character edits for a match."""

    label: str
    phrase: str
    max_edits: int

    def __post_init__(self):
        if self.phrase != _normalize(self.phrase.encode()):
            raise ValueError(
                f"write {self.phrase!r} as lower-case words with single spaces"
            )
        if not 0 <= self.max_edits < len(self.phrase):
            raise ValueError(f"{self.phrase!r} cannot have {self.max_edits} edits")

    def seeds(self) -> list[tuple[int, str]]:
        """Split the phrase evenly into `max_edits` + 1 seeds, returned as (offset, text) pairs."""
        n_seeds = self.max_edits + 1
        bounds = [len(self.phrase) * i // n_seeds for i in range(n_seeds + 1)]
        return [
            (start, self.phrase[start:end]) for start, end in zip(bounds, bounds[1:])
        ]


# Common notices. Those within a letter or two of another licence require an exact match.
NOTICES = (
    Notice("all-rights-reserved", "all rights reserved", 2),
    Notice("apache-2", "apache license version 2", 2),
    Notice("bsd", "redistribution and use in source and binary forms", 3),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 3),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("cc-by-sa", "creative commons attribution sharealike", 3),
    Notice("gpl", "gnu general public license", 2),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("mit", "under the mit license", 2),
    Notice("mpl", "mozilla public license", 2),
)


class _Match(NamedTuple):
    """A matched span of normalized text, with its edit distance and notice index."""

    edits: int
    start: int
    end: int
    notice: int


class _NoticeScanner:
    """The seed automaton and compiled fuzzy patterns for a set of notices, built once per task."""

    def __init__(self, notices: Sequence[Notice]):
        self.notices = notices
        positions_by_seed = defaultdict(list)
        for notice_index, notice in enumerate(notices):
            for offset, seed in notice.seeds():
                positions_by_seed[seed].append((notice_index, offset + len(seed) - 1))
        self.seeds = ahocorasick.Automaton()
        for seed, positions in positions_by_seed.items():
            self.seeds.add_word(seed, positions)
        self.seeds.make_automaton()
        self.patterns = [
            [
                regex.compile(f"(?:{regex.escape(notice.phrase)}){{e<={edits}}}")
                for edits in range(notice.max_edits + 1)
            ]
            for notice in notices
        ]

    def _verify(
        self, text: str, notice_index: int, candidate_start: int
    ) -> _Match | None:
        """Return the whole-word match near `candidate_start` with the fewest edits, if any."""
        notice = self.notices[notice_index]

        def find_spaces_near(position: int) -> list[int]:
            window = range(
                max(0, position - notice.max_edits), position + notice.max_edits + 1
            )
            return [index for index in window if text.startswith(" ", index)]

        numerals = [word for word in notice.phrase.split() if word.isdigit()]
        spans = [
            (leading_space + 1, end)
            for leading_space in find_spaces_near(candidate_start - 1)
            for end in find_spaces_near(candidate_start + len(notice.phrase))
            if leading_space < end
            and all(numeral in text[leading_space:end] for numeral in numerals)
        ]
        for edits, pattern in enumerate(self.patterns[notice_index]):
            for start, end in spans:
                if pattern.fullmatch(text[start:end]):
                    return _Match(edits, start, end, notice_index)
        return None

    def matches(self, text: str) -> list[_Match]:
        """Find matches in normalized text, dropping fuzzy ones that overlap a better match."""
        candidates = {
            (notice_index, end_index - offset)
            for end_index, positions in self.seeds.iter(text)
            for notice_index, offset in positions
        }
        verified = {self._verify(text, *candidate) for candidate in candidates} - {None}
        accepted, covered = [], set()
        for match in sorted(verified):
            if not match.edits or covered.isdisjoint(range(match.start, match.end)):
                accepted.append(match)
                covered.update(range(match.start, match.end))
        return sorted(accepted, key=lambda match: (match.start, match.notice))

    def scan(self, raw_bytes: bytes) -> dict:
        """Return the word count and matches, with spans mapped back to the original text."""
        normalized = _normalize(raw_bytes)
        padded, results = f" {normalized} ", []
        if matches := self.matches(padded):
            original_text = raw_bytes.decode()
            spans = [word.span() for word in _WORD.finditer(original_text)]
            space_offsets = np.cumsum([0, *(end - start + 1 for start, end in spans)])
            for match in matches:
                notice = self.notices[match.notice]
                first_word, end_word = np.searchsorted(
                    space_offsets, [match.start - 1, match.end]
                )
                start, end = spans[first_word][0], spans[end_word - 1][1]
                metrics = match.edits, 1 - match.edits / len(notice.phrase)
                span_fields = first_word, start, end, original_text[start:end]
                results.append((notice.label, notice.phrase, *metrics, *span_fields))
        return {"n_words": normalized.count(" ") + bool(normalized), "notices": results}


def scan_licenses(
    documents: DataFrame, notices: Sequence[Notice] = NOTICES
) -> DataFrame:
    """Scan each row's full `text` and return its `doc_id`, `n_words` and `notices` in text order.

    Each notice has a `label`, `phrase`, edit distance (`edits`), `similarity` of at most 1,
    `first_word` index and the matched `text` in [`start`, `end`). Word and code point offsets are
    zero-based. Matches cover whole words and must contain the phrase's numbers, since version 1 is
    not a typo for version 2. All exact matches are reported. A fuzzy match is dropped if it
    overlaps one with fewer edits; ties go to the earlier match.

    A null or empty text has no words and no notices. Rows are scanned independently without a
    shuffle, so null and duplicate ids are preserved.
    """
    if not notices:
        raise ValueError("give at least one notice")
    schema = StructType.fromDDL(_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _NoticeScanner(notices)
        for batch in text_batches(batches):
            ids, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            rows = [
                {"doc_id": id_, **scanner.scan(text or b"")}
                for id_, text in zip(ids, texts)
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    limit_arrow_batch_size(documents.sparkSession)
    text = F.make_valid_utf8("text").cast("binary").alias("text")
    return documents.select("doc_id", text).mapInArrow(scan_partition, schema)
