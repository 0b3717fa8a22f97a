"""Tests for the positional index and contamination report, checked against a brute-force scan."""

import random

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    alphanumeric,
    sorted_rows,
    run_corpus_sql,
    texts,
)
from tests.support import assert_same_rows
from tickerloom.llm import queries, queries_sql
from tickerloom.llm.blocks import BLOCK_TERMS
from tickerloom.llm.decontamination import measure_contamination, drop_contaminated
from tickerloom.llm.phrase_index import SEGMENT_BYTES, PhraseIndex


def items(spark, rows):
    return texts(spark, rows).withColumnRenamed("doc_id", "item_id")


def contains_subsequence(words: list[str], phrase: list[str]) -> bool:
    remaining = iter(words)
    return all(term in remaining for term in phrase)


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_index_matches_brute_force_scan(spark, configure, slop):
    configure(SEGMENT_BYTES.key, 1_500)
    configure(BLOCK_TERMS.key, 100)
    rng = random.Random(slop)
    tokenized_docs = [
        rng.choices("abcde", [9, 5, 3, 1, 0.2], k=rng.randint(0, 25)) for _ in range(60)
    ]
    phrases = [rng.choices("abcde", k=rng.randint(1, 5)) for _ in range(40)]
    phrases += [["a"] * 4, ["a", "unheard"]]
    expected = [
        (doc_id, phrase_id, first, last, last - first + 1 - len(phrase))
        for doc_id, tokens in enumerate(tokenized_docs)
        for phrase_id, phrase in enumerate(phrases)
        for first in range(len(tokens))
        for last in range(first, min(len(tokens), first + len(phrase) + slop))
        if contains_subsequence(tokens[first : last + 1], phrase)
        and not contains_subsequence(tokens[first:last], phrase)
        and not contains_subsequence(tokens[first + 1 : last + 1], phrase)
    ]
    index = PhraseIndex.build(
        texts(spark, list(enumerate(map(" ".join, tokenized_docs))))
    )
    rows = list(enumerate([*phrases, [], None, ["a", None]]))
    matches_df = index.find(
        spark.createDataFrame(rows, "phrase_id long, terms array<string>"), slop
    )
    assert sorted_rows(matches_df.drop("row_id").collect()) == sorted_rows(expected)


def test_detects_known_contamination_among_edge_case_rows(spark):
    benchmark = items(
        spark,
        [
            (10, "One two three four five."),
            (9, "three-four"),
            (9, "three-four"),
            (9, "alone"),
            (None, "no id here"),
            (7, None),
            (8, "..."),
        ],
    )
    cases = [
        ("x ONE, two; three four five x", 5, [9, 10], []),
        ("one two three x two three four", 6, [9, 10], []),
        ("one two x x three alone", 1, [9], [10]),
        ("one two x x x three", 0, [], []),
        ("no id here", 3, [], []),
        (EDGE_CASE_ROWS[3][1] + " alone", 1, [9], []),
    ]
    documents = texts(
        spark, [(n, case[0]) for n, case in enumerate(cases)] + EDGE_CASE_ROWS
    )
    expected = [
        (n, len(alphanumeric(text)), *hits) for n, (text, *hits) in enumerate(cases)
    ]
    expected += [
        (doc_id, len(alphanumeric(text)), 0, [], []) for doc_id, text in EDGE_CASE_ROWS
    ]
    report = measure_contamination(documents, benchmark, width=3).drop(
        "id_hash", "text_hash"
    )
    assert sorted_rows(report.collect()) == sorted_rows(expected)

    clean_df = drop_contaminated(documents, benchmark, width=3)
    assert clean_df.columns == documents.columns
    expected_clean = [(3, cases[3][0]), *EDGE_CASE_ROWS]
    assert sorted_rows(clean_df.select("doc_id", "text").collect()) == sorted_rows(
        expected_clean
    )


def test_handles_empty_tables(spark):
    assert measure_contamination(
        texts(spark, []), items(spark, [(1, "word")])
    ).isEmpty()
    assert drop_contaminated(texts(spark, [(1, "word")]), items(spark, [])).count() == 1


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(queries_sql.EXACT_BENCHMARK_OVERLAP, sample_dir)
    assert any(expected["contaminated"].to_pylist())
    result = queries.benchmark_overlap(spark, sample_dir)
    assert_same_rows(result.select(expected.column_names), expected)
