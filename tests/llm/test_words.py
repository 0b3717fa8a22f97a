"""Tests for text tokenization and batching."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_ROWS, alphanumeric, spaced, texts
from tickerloom.llm.words import (
    ALPHANUMERIC_TOKENIZER,
    WHITESPACE_TOKENIZER,
    text_batches,
)

text_lists = st.lists(
    st.none() | st.text("aZ9 \t\n\v_.\x00\x1c\x85 É\U0001f600", max_size=12)
)


@given(text_lists)
def test_batch_tokenization_matches_regex_reference(values):
    column = pa.array(["skipped", *values], pa.string())[1:]
    for tokenizer, reference in [
        (WHITESPACE_TOKENIZER, spaced),
        (ALPHANUMERIC_TOKENIZER, alphanumeric),
    ]:
        words = tokenizer.split(column)
        assert words.lengths.tolist() == [len(reference(text)) for text in values]
        assert words.vocabulary.take(words.codes).to_pylist() == sum(
            map(reference, values), []
        )


@given(st.lists(text_lists), st.integers(1, 2_000))
def test_rebatching_preserves_rows_and_limits_batch_size(chunks, max_bytes):
    batches = [
        pa.record_batch({"text": pa.array(chunk, pa.string())}) for chunk in chunks
    ]
    rebatched = [
        batch["text"].to_pylist() for batch in text_batches(batches, max_bytes)
    ]
    assert sum(rebatched, []) == sum(chunks, [])
    assert all(0 < len(batch) <= max_bytes / 128 + 1 for batch in rebatched)


def test_spark_tokenization_matches_regex_reference(spark):
    text = F.col("text")
    df = texts(spark, EDGE_CASE_ROWS).select(
        text, WHITESPACE_TOKENIZER.words(text), ALPHANUMERIC_TOKENIZER.words(text)
    )
    for value, whitespace_tokens, alphanumeric_tokens in df.collect():
        assert (whitespace_tokens, alphanumeric_tokens) == (
            spaced(value),
            alphanumeric(value),
        )
