"""Tests for per-section token counts."""

import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_ROWS, sorted_rows, texts
from tests.support import make_df
from tickerloom.llm import queries
from tickerloom.llm.tables import read_corpus_table
from tickerloom.llm.token_counts import (
    Vocabulary,
    attribute_tokens,
    sections_by_field,
    sections_by_line,
)

BYTE_RANKS = {bytes([value]): value for value in range(256)}
TINY_VOCABULARY = Vocabulary({**BYTE_RANKS, b"ab": 256, b"cd": 257, b"abcd": 258})


def reference_line_counts(rows) -> list[tuple]:
    """Count tokens per line using Hugging Face tokenizer offsets and the same vocabulary."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    expected = []
    for doc_id, text in rows:
        lines = [] if text is None else text.split("\n")
        char_to_line = [
            line_idx
            for line_idx, line in enumerate(lines)
            for _ in range(len(line) + 1)
        ]
        offsets = tokenizer.encode(text or "", add_special_tokens=False).offsets
        counts = Counter(
            Counter(char_to_line[start:end]).most_common(1)[0][0]
            for start, end in offsets
        )
        expected.append(
            (doc_id, len(offsets), [counts[line_idx] for line_idx in range(len(lines))])
        )
    return sorted_rows(expected)


def collect_token_counts(df) -> list[tuple]:
    return sorted_rows(df.select("doc_id", "n_tokens", "sections.n_tokens").collect())


@pytest.mark.parametrize(
    "rule, counts, outside",
    [
        ("first", [1, 0, 0, 1], 0),
        ("majority", [0, 0, 1, 1], 0),
        ("last", [0, 0, 0, 1], 1),
    ],
)
def test_attribution_rules_for_tokens_spanning_sections(spark, rule, counts, outside):
    # The tokens are "abcd" and "ab"; the sections are "a", "", "bc" and "da".
    sections = F.expr("transform(array(1, NULL, 2, 2), size -> struct('part', size))")
    documents = texts(spark, [(1, "abcdab")])
    row = attribute_tokens(
        documents, F.col("text"), sections, TINY_VOCABULARY, rule
    ).first()
    assert [(section.start, section.end) for section in row.sections] == [
        (0, 1),
        (1, 1),
        (1, 3),
        (3, 5),
    ]
    assert [section.n_tokens for section in row.sections] == counts
    assert (row.n_tokens, row.n_crossing, row.n_outside) == (2, 2, outside)


def test_fields_are_encoded_together(spark):
    rows = [(1, "a", "bcd"), (2, None, "é")]
    documents = make_df(spark, "doc_id bigint, title string, body string", rows)
    result = attribute_tokens(
        documents, *sections_by_field("title", "body", separator=""), TINY_VOCABULARY
    )
    assert collect_token_counts(result) == [(1, 1, [0, 1]), (2, 2, [0, 2])]
    assert [section.name for section in result.first().sections] == ["title", "body"]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*EDGE_CASE_ROWS, (1, "One.\n\n\n two <|endoftext|>\r\n\n日本語\n")]
    args = *sections_by_line(F.col("text")), Vocabulary.load()
    assert collect_token_counts(
        attribute_tokens(texts(spark, rows), *args)
    ) == reference_line_counts(rows)
    assert attribute_tokens(texts(spark, []), *args).isEmpty()


def test_handles_long_whitespace_run(spark):
    documents = texts(spark, [(1, "ab" + " " * 1_100_000 + "\nabcd")])
    result = attribute_tokens(
        documents, *sections_by_line(F.col("text")), TINY_VOCABULARY
    )
    assert collect_token_counts(result) == [(1, 1_100_003, [1_100_002, 1])]


def test_job_matches_reference_tokenizer(spark, sample_dir):
    rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_token_counts(
        queries.tokens_by_line(spark, sample_dir)
    ) == reference_line_counts(rows)
