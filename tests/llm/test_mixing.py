"""Tests for mixing weighted sources into token blocks."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    sorted_rows,
    generate_text,
    spaced,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan
from tickerloom.llm import queries
from tickerloom.llm.mixing import (
    MixConfig,
    draw_counts,
    mix_sources,
    permute,
    allocate_by_weight,
)

SCHEMA = "doc_id bigint, text string, source string"
RECIPE = replace(queries.DEFAULT_MIX_CONFIG, block_tokens=16, shard_blocks=10)

# Sources B, a, é and null have weights 3, 1, 2 and 3, and contain 100, 900, 500 and 1,500 words.
SOURCES = ["B"] * 2 + ["a"] * 18 + ["é"] * 10 + [None] * 30
ROWS = [
    (n, generate_text(n, 93 if n % 2 else 7), source)
    for n, source in enumerate(SOURCES)
]


def test_allocation_redistributes_excess_within_limits():
    limits = np.array([10.0, 100, 50, 7])
    assert allocate_by_weight(100, np.array([3.0, 1, 2, 0]), limits).tolist() == [
        10,
        40,
        50,
        0,
    ]
    assert allocate_by_weight(999, np.array([3.0, 1, 2, 0]), limits).tolist() == [
        10,
        100,
        50,
        0,
    ]


@given(st.integers(1, 3_000), st.integers(0, 2**64 - 1))
def test_permutations_are_one_to_one(size, key):
    indexes = np.arange(size)
    permuted = permute(indexes, np.full(size, size), np.full(size, key, np.uint64))
    assert sorted(permuted) == list(indexes)
    assert (permuted == indexes).sum() <= 20 + size / 10


def test_draw_counts_exhaust_quotas_with_multinomial_variance():
    quotas = np.array([60_000, 0, 39_990, 17])
    counts = np.array(list(draw_counts(quotas, 100, np.random.default_rng(0))))
    assert counts.sum(axis=0).tolist() == quotas.tolist()
    assert counts.sum(axis=1).tolist() == [100] * 1_000 + [7]
    assert counts[:-1, 0].var() == pytest.approx(100 * 0.6 * 0.4, rel=0.15)


def test_blocks_match_spans_and_meet_source_targets(spark, configure):
    documents = with_conflicting_columns(make_df(spark, SCHEMA, ROWS))
    mix = mix_sources(documents, RECIPE)
    blocks = mix.blocks.orderBy("shard", "slot").collect()
    assert [(row.shard, row.slot) for row in blocks] == [
        divmod(n, 10) for n in range(len(blocks))
    ]
    assert sum(block.n_tokens < 16 for block in blocks) <= 2 * 4

    token_usage = Counter()
    tokens_by_source = Counter()
    for block in blocks:
        positions = [
            (s.doc_id, s.first_token + n)
            for s in block.spans
            for n in range(s.n_tokens)
        ]
        assert block.text.split(" ") == [
            ROWS[doc_id][1].split()[n] for doc_id, n in positions
        ]
        assert {ROWS[doc_id][2] for doc_id, _ in positions} == {block.source}
        token_usage.update((*position, block.epoch) for position in positions)
        tokens_by_source[block.source] += block.n_tokens
    assert tokens_by_source == {"B": 200, "a": 825, "é": 1_000, None: 2_475}
    assert set(token_usage.values()) == {1} and {
        epoch for *_, epoch in token_usage
    } == {0, 1}
    tokens_by_doc = Counter(doc_id for doc_id, *_ in token_usage)
    assert all(row.taken == tokens_by_doc[row.doc_id] for row in mix.usage().collect())

    configure("spark.sql.shuffle.partitions", 3)
    assert (
        sorted(mix_sources(documents.repartition(5), RECIPE).blocks.collect()) == blocks
    )
    assert (
        sorted(mix_sources(documents, replace(RECIPE, seed=1)).blocks.collect())
        != blocks
    )


def test_handles_edge_case_rows(spark):
    rows = [(*row, "odd") for row in EDGE_CASE_ROWS] + [
        (1, "", "blank"),
        (2, "left out", "unweighted"),
    ]
    config = MixConfig({"odd": 1, "blank": 5}, volume=3, max_epochs=2)
    mix = mix_sources(with_conflicting_columns(make_df(spark, SCHEMA, rows)), config)
    sizes = [(doc_id, len(spaced(text)), source) for doc_id, text, source in rows]
    expected = [
        (doc_id, size, 2 * size * (source == "odd")) for doc_id, size, source in sizes
    ]
    usage = mix.usage().select("doc_id", "size", "taken")
    assert sorted_rows(usage.collect()) == sorted_rows(expected)
    word_counts = Counter(
        word for block in mix.blocks.collect() for word in spaced(block.text)
    )
    assert word_counts == Counter(
        word for _, text in EDGE_CASE_ROWS * 2 for word in spaced(text)
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_empty_or_null_input_produces_no_blocks(spark, rows):
    mix = mix_sources(make_df(spark, SCHEMA, rows), RECIPE)
    assert mix.blocks.isEmpty()
    assert mix.usage().collect() == [(1, 0, 0, 0.0, 0, None)] * len(rows)


def test_job_meets_all_source_targets(spark, sample_dir):
    usage = queries.source_mix_usage(spark, sample_dir).toPandas()
    sources = usage.groupby("source").agg(
        {"size": "sum", "target": "max", "taken": "sum"}
    )
    assert (usage["source_size"] == usage["source"].map(sources["size"])).all()
    assert sources["target"].sum() == pytest.approx(1.5 * usage["size"].sum())
    assert ((sources["taken"] - sources["target"]).abs() <= 0.5).all()
    assert (usage["taken"] <= 2 * usage["size"]).all()


def test_slots_use_shuffled_hash_join_instead_of_broadcast(spark):
    documents = make_df(
        spark, "doc_id bigint, source string, text string", [(1, "web", "a b c")]
    )
    plan = get_physical_plan(
        mix_sources(documents, MixConfig({"web": 1})).blocks
    ).splitlines()
    (join,) = [line for line in plan if "Join [number, block]" in line]
    assert "ShuffledHashJoin" in join and "BuildLeft" in join
