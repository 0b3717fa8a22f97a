"""Tests for fuzzy matching of license notices. The misspelled notices are synthetic test data."""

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
from tickerloom.llm.licenses import Notice, scan_licenses


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def test_reports_match_spans_and_edit_distances(spark):
    cases = {
        "É\U0001f600: Under  the\nMIT-License.": [
            ("mit", 0, 1, "Under  the\nMIT-License")
        ],
        "undr the MIT licénse": [("mit", 2, 0, "undr the MIT licénse")],
        "undr teh MIT licénse": [],
        "CC BY-NC cc by nc; acc by nc, cc by nd": [
            ("cc-by-nc", 0, 0, "CC BY-NC"),
            ("cc-by-nc", 0, 3, "cc by nc"),
        ],
        "Apache Licence, Version 2.0": [
            ("apache-2", 1, 0, "Apache Licence, Version 2")
        ],
        "Apache License, Version 1.1": [],
        EDGE_CASE_ROWS[3][1]
        + " All rights reserved": [
            ("all-rights-reserved", 0, 60_000, "All rights reserved")
        ],
    }
    result = (
        scan_licenses(texts(spark, list(enumerate(cases)))).orderBy("doc_id").collect()
    )
    for (text, expected), row in zip(cases.items(), result, strict=True):
        assert [
            (n.label, n.edits, n.first_word, n.text) for n in row.notices
        ] == expected
        assert all(text[n.start : n.end] == n.text for n in row.notices)


def test_seed_based_search_matches_brute_force(spark):
    rng = random.Random(1)
    notice = Notice("mit", "under the mit license", 3)

    def generate_corrupted_notice() -> str:
        chars = list(notice.phrase)
        for _ in range(rng.randint(0, 5)):
            position = rng.randrange(len(chars) + 1)
            chars[position : position + rng.randint(0, 1)] = rng.choice(
                ["", " ", *"ensux"]
            )
        return f"{rng.choice(['', 'a ', 'under '])}{''.join(chars)}{rng.choice(['', ' e'])}"

    rows = [(n, generate_corrupted_notice()) for n in range(1_000)]
    notices_by_id = {
        r.doc_id: r.notices
        for r in scan_licenses(texts(spark, rows), [notice]).collect()
    }
    for n, text in rows:
        words = alphanumeric(text)
        spans = [" ".join(words[i:j]) for j in range(len(words) + 1) for i in range(j)]
        min_edits = min(edit_distance(span, notice.phrase) for span in spans)
        assert [match.edits for match in notices_by_id[n]] == (
            [min_edits] if min_edits <= 3 else []
        ), text


def test_handles_edge_case_rows_and_empty_input(spark):
    expected = [
        (doc_id, len(alphanumeric(text)), []) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted_rows(
        scan_licenses(texts(spark, EDGE_CASE_ROWS)).collect()
    ) == sorted_rows(expected)
    assert scan_licenses(texts(spark, [])).isEmpty()


@pytest.mark.parametrize("phrase, edits", [("Upper case", 0), ("", 0), ("mit", 3)])
def test_rejects_invalid_notices(phrase, edits):
    with pytest.raises(ValueError):
        Notice("any", phrase, edits)


def test_license_notices_match_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(queries_sql.EXACT_LICENSE_NOTICES, sample_dir)
    assert any(expected["n_base"].to_pylist())
    result = queries.license_notices(spark, sample_dir)
    assert_same_rows(result.select(expected.column_names), expected)
