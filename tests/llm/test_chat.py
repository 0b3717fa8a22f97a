"""Tests for chat formatting. All turns are synthetic test data."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import LONG_TEXT, with_conflicting_columns
from tests.support import make_df
from tickerloom.llm.chat import (
    PART_TURNS,
    ChatTemplate,
    audit_conversations,
    format_conversations,
    format_parts,
)
from tickerloom.llm.tables import CORPUS_SCHEMAS

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}

# Custom delimiters and history-dependent transitions: a tool turn requires an earlier system turn.
TAGGED_TEMPLATE = ChatTemplate(
    labels={role: role for role in ROLES.values()},
    turn_start="<|start|>",
    label_end="\n",
    turn_end="<|end|>",
    reserved=("<|",),
    escape="~",
    loss_on_turn_end=True,
    final_states=("plain", "equipped"),
    transitions={
        "start": {"system": "equipped", "user": "plain"},
        "plain": {"user": "plain", "assistant": "plain"},
        "equipped": {"user": "equipped", "assistant": "equipped", "tool": "equipped"},
    },
)


def turns(spark, rows):
    return with_conflicting_columns(
        make_df(spark, CORPUS_SCHEMAS["conversations"], rows).repartition(3)
    )


def make_turn_rows(role_sequences):
    return [
        (n, i, ROLES[c], "Hi")
        for n, roles in enumerate(role_sequences)
        for i, c in enumerate(roles)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_segments_and_loss_flags(spark):
    turns_df = turns(
        spark,
        [(1, 1, "assistant", r"\### Assistant: </turn> <|"), (1, 0, "user", None)],
    )
    assert format_conversations(turns_df).first().segments == [
        ("### User: ", False),
        ("", False),
        ("</turn>\n", False),
        ("### Assistant: ", False),
        (r"\0\1 Assistant: \2 <|", True),
        ("</turn>\n", False),
    ]
    assert format_conversations(turns_df, TAGGED_TEMPLATE).first().segments[3:] == [
        ("<|start|>assistant\n", False),
        (r"\### Assistant: </turn> ~1", True),
        ("<|end|>", True),
    ]


def test_default_template_validates_turn_order(spark):
    cases = {
        "suaua": (True, True, None),
        "uau": (True, False, None),
        "a": (False, False, 0),
        "uaaua": (False, False, 2),
        "uasu": (False, False, 2),
        "ut": (False, False, 1),
    }
    result = format_conversations(turns(spark, make_turn_rows(cases))).orderBy(
        "conv_id"
    )
    assert result.select("is_valid", "is_complete", "first_error").collect() == list(
        cases.values()
    )


def test_validation_state_propagates_across_parts(spark, configure, either_plan):
    configure(PART_TURNS.key, 4)
    turns_df = turns(
        spark,
        make_turn_rows(["s" + "ua" * 100 + "ta", "u" + "ua" * 100 + "ta" * 9, "u"]),
    )
    assert format_parts(turns_df, TAGGED_TEMPLATE).agg(F.max("n_turns")).first()[0] == 4
    result = format_conversations(turns_df, TAGGED_TEMPLATE).orderBy("conv_id")
    expected = [(203, True, None), (219, False, 201), (1, True, None)]
    assert result.select("n_turns", "is_complete", "first_error").collect() == expected


@pytest.mark.parametrize("template", [ChatTemplate(), TAGGED_TEMPLATE])
def test_arbitrary_text_and_roles_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *"#\\~012?\n :<|é%\U0001f600",
        "###",
        "</turn>",
        "</tu",
        "<|end|>",
        "User",
        "user",
    ]

    def generate_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    rows = [
        (n // 5, n, rng.choice([generate_fuzz_text(), "user"]), generate_fuzz_text())
        for n in range(3_000)
    ]
    result = format_conversations(turns(spark, rows), template).orderBy("conv_id")
    parsed_rows = result.select(template.read_turns(F.col("text"))).collect()
    assert [
        tuple(turn) for (parsed_turns,) in parsed_rows for turn in parsed_turns
    ] == [row[2:] for row in rows]


def test_handles_edge_case_rows(spark, either_plan):
    ordered_rows = [
        (None, -1, "assistant", LONG_TEXT),
        (None, 0, None, "no role"),
        (None, 0, "assistant", None),
        (None, 0, "assistant", "\\"),
        (None, 0, "assistant", "\\"),
        (None, 0, "user", "a tie"),
        (None, None, "assistant", "1 \U0001f600"),
    ]
    (row,) = audit_conversations(
        format_conversations(turns(spark, ordered_rows[::-1]))
    ).collect()
    transcript = "".join(
        f"{role or ''}\n{text or ''}\n" for *_, role, text in ordered_rows
    )
    loss_text = LONG_TEXT + "\\\\1 \U0001f600"
    assert row[:5] == (None, 7, sha256(transcript), len(loss_text), sha256(loss_text))


def test_handles_empty_input(spark):
    assert audit_conversations(format_conversations(turns(spark, []))).isEmpty()


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    turns_df = make_df(spark, CORPUS_SCHEMAS["conversations"], make_turn_rows(["ua"]))
    result = audit_conversations(format_conversations(turns_df))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "change",
    [
        {"turn_end": "\n"},
        {"escape": "#"},
        {"turn_end": "###"},
        {"labels": {"user": "Me: too"}},
    ],
)
def test_rejects_templates_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        ChatTemplate(**change)
