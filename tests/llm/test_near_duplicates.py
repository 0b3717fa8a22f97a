"""Tests for HyperMinHash and near-duplicate grouping against a brute-force pairwise reference."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    sorted_rows,
    generate_text,
    run_corpus_sql,
    spaced,
    texts,
)
from tests.support import assert_same_rows
from tickerloom.llm import queries, queries_sql
from tickerloom.llm.arrays import mix64
from tickerloom.llm.hyperminhash import (
    ShingleSets,
    band_width,
    bands,
    estimate_jaccard,
    leading_zero_probabilities,
)
from tickerloom.llm.near_duplicates import (
    TILE_SHINGLES,
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_groups,
)
from tickerloom.settings import BROADCAST_BYTES, GROUP_ROWS


def make_range_sketches(starts, size: int) -> np.ndarray:
    """Build a sketch of `size` consecutive integers for each start value."""
    values = np.add.outer(starts, np.arange(size))
    return ShingleSets(mix64(values.ravel()), np.full(len(starts), size)).registers()


def brute_force_groups(rows, width: int, threshold_pct: int) -> list[tuple]:
    words = [spaced(text) for _, text in rows]
    shingle_sets = [
        {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))}
        for w in words
    ]
    shingle_sets = [shingles - {()} for shingles in shingle_sets]
    labels = list(range(len(rows)))
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            overlap = len(left & right)
            if overlap and 100 * overlap >= threshold_pct * (
                len(left) + len(right) - overlap
            ):
                labels = [
                    labels[j] if label == labels[i] else label for label in labels
                ]
    members = [
        [rows[j][0] for j, other in enumerate(labels) if other == label]
        for label in labels
    ]
    return sorted_rows(
        (doc_id, len(shingles), min(set(ids) - {None}, default=None), len(ids))
        for (doc_id, _), shingles, ids in zip(rows, shingle_sets, members)
    )


def make_corpus() -> list[tuple]:
    """Build rows with a near-threshold cluster, a long chain, exact duplicates and edge cases."""
    rng = random.Random(3)
    base_words = generate_text(1, 100).split()
    cluster = [
        " ".join(f"x{n}" if rng.random() < 0.025 else word for word in base_words)
        for n in range(90)
    ]
    words = [f"w{n}" for n in range(400)]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 60, 6)]
    boundary_texts = [" ".join(words[300 : 302 + size]) for size in (20, 17)]
    boundary_texts += [" ".join(words[350 : 352 + size]) for size in (20, 16)]
    short_texts = [
        "Two words",
        "two\tWORDS",
        "words two",
        "two",
        "two two two two",
        "two two two",
    ]
    values = (
        cluster
        + chain
        + boundary_texts
        + short_texts
        + [generate_text(2, 30)] * 60
        + [EDGE_CASE_ROWS[3][1] + " more"]
    )
    rng.shuffle(values)
    return list(enumerate(values)) + EDGE_CASE_ROWS


@pytest.mark.parametrize("size", [30, 600, 60_000])
def test_jaccard_estimates_are_within_tolerance(size):
    shifts = np.array([0, size // 10, size // 3, size])
    registers = make_range_sketches(shifts, size)
    probs = leading_zero_probabilities(np.full(4, size))
    estimates, _ = estimate_jaccard(registers[0], registers, probs[0], probs)
    assert estimates == pytest.approx((size - shifts) / (size + shifts), abs=0.1)


def test_jaccard_estimates_correct_for_random_collisions():
    registers = make_range_sketches(np.arange(600) * 3_000, 3_000)
    probs = leading_zero_probabilities(np.full(600, 3_000))
    left, right = registers[:100], registers[100:]
    collision_rate = np.mean([(sketch == right).mean() for sketch in left])
    corrected = [
        estimate_jaccard(sketch, right, probs[0], probs[100:])[0] for sketch in left
    ]
    assert collision_rate > 1e-4 and abs(np.mean(corrected)) < collision_rate / 10


@pytest.mark.parametrize("size", [9, 90, 900])
def test_pairs_at_threshold_share_lsh_band(size):
    starts = np.arange(500) * 10_000
    left, right = (
        bands(make_range_sketches(starts + n, size), band_width(0.8))
        for n in (0, size // 9)
    )
    assert (left == right).any(axis=1).all()
    assert not (left[1:] == right[:-1]).any()


@pytest.mark.parametrize("is_split", [False, True])
def test_duplicate_groups_match_brute_force(spark, configure, is_split):
    if is_split:
        configure(TILE_SHINGLES.key, 4_000)
        configure(BROADCAST_BYTES.key, 1_000)
        configure(GROUP_ROWS.key, 20)
    result = find_duplicate_groups(
        texts(spark, make_corpus()), SimilarityConfig(3, 0.85)
    )
    columns = "doc_id", "n_shingles", "component_id", "component_size"
    assert sorted_rows(result.select(*columns).collect()) == brute_force_groups(
        make_corpus(), 3, 85
    )


def test_deduplication_keeps_one_row_per_group(spark):
    documents = texts(spark, make_corpus())
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    expected = Counter()
    for _, _, component_id, size in brute_force_groups(make_corpus(), 5, 80):
        expected[component_id] += 1 / size
    assert Counter(row.doc_id for row in deduplicated.collect()) == pytest.approx(
        expected
    )


def test_empty_input_produces_no_groups(spark):
    assert find_duplicate_groups(texts(spark, [])).isEmpty()


def test_job_matches_sql(spark, sample_dir):
    expected = run_corpus_sql(queries_sql.NEAR_DUPLICATE_GROUPS, sample_dir)
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)
