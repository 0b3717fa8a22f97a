"""Format conversations for training using only built-in DataFrame functions.

A template defines the turn markers, the roles that contribute to the loss, and a finite-state
machine over roles. The state machine validates turn order, and each turn is rendered as text
segments, each with a loss flag.

Conversations are split into parts of bounded length. The turns in a part reduce to a single
state-to-state mapping, and a prefix scan over these mappings gives each part's initial state. This
handles skew: even a conversation that dominates the table is validated and formatted in parallel.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.operators import ordered
from tickerloom.operators.parsing import with_columns_once
from tickerloom.settings import PositiveIntSetting

# Maximum number of turns per conversation part.
PART_TURNS = PositiveIntSetting("spark.tickerloom.partTurns", 256)

_REJECTED_STATE = "rejected"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `turn_start`, role label, `label_end`, text and `turn_end`.

    `transitions` maps each state to its allowed roles and the next state for each. A conversation
    begins in `start` and is complete if it ends in one of `final_states`.

    To prevent marker injection, the `escape` character and `reserved` strings in the text are
    encoded as the escape character plus a digit. A role without a label is rendered as the escape
    character, a question mark and the escaped role name.
    """

    labels: Mapping[str, str] = field(
        default_factory=lambda: {
            "system": "System",
            "user": "User",
            "assistant": "Assistant",
        }
    )
    turn_start: str = "### "
    label_end: str = ": "
    turn_end: str = "</turn>\n"
    reserved: tuple[str, ...] = ("###", "</turn>")
    escape: str = "\\"
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_turn_end: bool = False
    start: str = "start"
    final_states: tuple[str, ...] = ("answered",)
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: {
            "start": {"system": "instructed", "user": "asked"},
            "instructed": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked"},
        }
    )

    def __post_init__(self):
        """Validate that the template's output can be parsed unambiguously."""
        controls = [*self.reserved, self.label_end]
        if len(self.escape) != 1 or self.escape.isalnum() or len(controls) > 9:
            raise ValueError(
                "escape must be one symbol, for at most 8 reserved strings"
            )
        if any(
            not text or text[0].isdigit() or self.escape in text for text in controls
        ):
            raise ValueError(
                "control strings must not be empty, start with a digit or hold escape"
            )
        if not all(
            any(word in marker for word in self.reserved) for marker in self._markers
        ):
            raise ValueError("turn_start and turn_end must each hold a reserved string")
        for delimiter in (self.label_end, self.turn_end):
            if any(
                delimiter.endswith(delimiter[:size])
                for size in range(1, len(delimiter))
            ):
                raise ValueError(f"{delimiter!r} must not end as it begins")
        labels = list(self.labels.values())
        conflicts = [
            text
            for text in (*controls, self.escape)
            for label in labels
            if text in label
        ]
        if conflicts or len(set(labels)) < len(labels):
            raise ValueError("labels must differ and hold no control string")

    @property
    def _markers(self) -> tuple[str, str]:
        return self.turn_start, self.turn_end

    @property
    def states(self) -> list[str]:
        """State names in index order: 0 is the absorbing rejected state and 1 is the start state."""
        target_states = [
            state for targets in self.transitions.values() for state in targets.values()
        ]
        return list(
            dict.fromkeys(
                [_REJECTED_STATE, self.start, *self.transitions, *target_states]
            )
        )

    def _codes(self, in_label: bool) -> list[tuple[Column, Column]]:
        controls = [self.escape, *self.reserved, *[self.label_end] * in_label]
        return [
            (F.lit(text), F.lit(f"{self.escape}{n}")) for n, text in enumerate(controls)
        ]

    def escaped(self, text: Column, in_label: bool = False) -> Column:
        """Replace reserved strings in `text` with escape sequences."""
        return reduce(
            lambda text, pair: F.replace(text, *pair), self._codes(in_label), text
        )

    def unescaped(self, text: Column, in_label: bool = False) -> Column:
        """Decode the escape sequences produced by `escaped`."""
        pairs = reversed(self._codes(in_label))
        return reduce(lambda text, pair: F.replace(text, *reversed(pair)), pairs, text)

    def moves(self, role: Column) -> Column:
        """Return the role's transitions as an array of next states, indexed by current state."""
        states = self.states
        state_transitions = [self.transitions.get(state, {}) for state in states]
        transition_table = {
            name: [
                states.index(targets.get(name, _REJECTED_STATE))
                for targets in state_transitions
            ]
            for name in sorted(
                {name for targets in state_transitions for name in targets}
            )
        }
        return _map_lookup(role, transition_table, F.lit([0] * len(states)))

    def segments(self, turn: Column) -> Column:
        """Render a (role, text) turn as an array of (text, loss): header, body and end marker."""
        role = turn["role"]
        is_loss_role = turn["role"].isin(*self.loss_roles)
        fallback_label = F.concat(
            F.lit(f"{self.escape}?"), self.escaped(role, in_label=True)
        )
        label = _map_lookup(role, self.labels, fallback_label)
        segments = [
            (
                F.concat(F.lit(self.turn_start), label, F.lit(self.label_end)),
                F.lit(False),
            ),
            (self.escaped(turn["text"]), is_loss_role),
            (F.lit(self.turn_end), is_loss_role & F.lit(self.loss_on_turn_end)),
        ]
        return F.array(
            *(
                F.struct(text.alias("text"), loss.alias("loss"))
                for text, loss in segments
            )
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of (role, text) turns."""
        role_by_label = {label: role for role, label in self.labels.items()}

        def parse_turn(raw_turn: Column) -> Column:
            content = F.substr(raw_turn, F.lit(len(self.turn_start) + 1))
            label = F.substring_index(content, self.label_end, 1)
            text = F.substr(content, F.length(label) + len(self.label_end) + 1)
            role = _map_lookup(
                label,
                role_by_label,
                self.unescaped(F.substr(label, F.lit(3)), in_label=True),
            )
            return F.struct(role.alias("role"), self.unescaped(text).alias("text"))

        turn_end_pattern = "".join(f"\\x{{{ord(char):X}}}" for char in self.turn_end)
        return F.transform(
            F.array_remove(F.split(formatted, turn_end_pattern), ""), parse_turn
        )

    def read_loss_text(self, segments: Column) -> Column:
        """Concatenate and unescape the text of all segments that contribute to the loss."""
        loss_segments = F.filter(segments, lambda segment: segment["loss"])
        return self.unescaped(F.array_join(loss_segments["text"], ""))


def _map_lookup(key: Column, mapping: Mapping, default: Column) -> Column:
    return F.coalesce(
        *(F.when(key == k, F.lit(value)) for k, value in mapping.items()), default
    )


def _compose_transitions(mappings: Column, n_states: int) -> Column:
    """Compose an array of state mappings, from left to right, into a single mapping."""
    return F.aggregate(
        mappings,
        F.sequence(F.lit(0), F.lit(n_states - 1)),
        lambda acc, mapping: F.transform(acc, lambda state: mapping[state]),
    )


def _prefix_transition_scan(mapping: Column, n_states: int) -> ordered.WindowScan:
    """Build an exclusive prefix scan that composes the state mappings of all preceding rows."""

    def compose_preceding(value: Column, window) -> Column:
        return _compose_transitions(
            F.collect_list(value).over(ordered.before(window)), n_states
        )

    def compose_sorted(sort_key: Column) -> Column:
        pairs = F.sort_array(
            F.collect_list(F.struct(sort_key, mapping.alias("mapping")))
        )
        return _compose_transitions(pairs["mapping"], n_states)

    return ordered.WindowScan(
        over_rows=lambda window: compose_preceding(mapping, window),
        summarize=compose_sorted,
        over_slices=compose_preceding,
        combine=lambda local, prefix: _compose_transitions(
            F.array_compact(F.array(prefix, local)), n_states
        ),
    )


def _run_state_machine(transitions: Column, state: Column, position: Column) -> Column:
    """Apply each turn's transition in order and return a struct of the final `state` and `position`.

    The position stops advancing at the first rejected turn.
    """

    def apply_transition(acc: Column, transition: Column) -> Column:
        next_state = transition[acc["state"]]
        next_position = acc["position"] + (next_state != 0).cast("long")
        return F.struct(next_state.alias("state"), next_position.alias("position"))

    return F.aggregate(
        transitions,
        F.struct(state.alias("state"), position.alias("position")),
        apply_transition,
    )


def _build_keyed_parts(conversations: DataFrame, template: ChatTemplate) -> DataFrame:
    """Build the formatted parts, with `conv_id` wrapped in a non-null `key` struct."""
    turns_per_part = PART_TURNS.get(conversations.sparkSession)
    states = template.states
    turns = conversations.select(
        F.struct("conv_id").alias("key"),
        F.isnull("turn").alias("is_unnumbered"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    max_group_size = ordered.get_max_group_size(turns, "key")
    sort_columns = ["is_unnumbered", "turn", "role", "text"]
    parts = (
        ordered.scan(
            turns, ["key"], sort_columns, max_group_size, position=ordered.position()
        )
        .groupBy("key", F.expr(f"(position - 1) div {turns_per_part}").alias("part"))
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "role", "text"))).alias(
                "turns"
            )
        )
        .withColumn("moves", F.transform("turns.role", template.moves))
        .withColumn("mapping", _compose_transitions(F.col("moves"), len(states)))
    )
    prefix_scan = _prefix_transition_scan(F.col("mapping"), len(states))
    parts = ordered.scan(parts, ["key"], ["part"], max_group_size, lead_in=prefix_scan)
    initial_state = F.col("lead_in")[states.index(template.start)]
    parts = with_columns_once(
        parts,
        end=_run_state_machine(
            F.col("moves"), initial_state, F.col("part") * turns_per_part
        ),
    )
    has_first_error = (initial_state != 0) & (F.col("end.state") == 0)
    return parts.select(
        "key",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.flatten(F.transform("turns", template.segments)).alias("segments"),
        F.lit(states)[F.col("end.state")].alias("state"),
        F.when(has_first_error, F.col("end.position")).alias("first_error"),
    )


def format_parts(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Validate and format rows of (conv_id, turn, role, text), in parts of bounded length.

    Returns (conv_id, part, n_turns, segments, state, first_error). `segments` is an array of
    (text, loss), and `state` is the state at the end of the part. `first_error` is the zero-based
    position of the conversation's first out-of-order turn, if it falls in this part. Invalid
    conversations are still formatted.

    Null texts and roles become empty strings. Turns are sorted by `turn`, nulls last, with ties
    broken by role and text. Duplicates are kept, and rows with a null `conv_id` form one conversation.
    """
    return (
        _build_keyed_parts(conversations, template)
        .select("key.conv_id", "*")
        .drop("key")
    )


def format_conversations(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format like `format_parts`, but merge the parts into one training example per conversation.

    Returns (conv_id, n_turns, text, segments, is_valid, is_complete, first_error). A conversation
    is valid if no turn is out of order, and complete if it also ends in a final state. Each
    conversation must fit in a single row.
    """
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "segments")))
    return (
        _build_keyed_parts(conversations, template)
        .groupBy("key")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            F.flatten(sorted_parts["segments"]).alias("segments"),
            F.max_by("state", "part").alias("state"),
            F.min("first_error").alias("first_error"),
        )
        .select(
            "key.conv_id",
            "n_turns",
            F.array_join("segments.text", "").alias("text"),
            "segments",
            F.isnull("first_error").alias("is_valid"),
            F.col("state").isin(*template.final_states).alias("is_complete"),
            "first_error",
        )
    )


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute SHA-256 checksums of their turns and loss text.

    A mismatch with the source rows' checksums means formatting dropped or added content. Each turn
    is hashed as its role and text, each followed by a newline.
    """
    parsed_df = with_columns_once(
        formatted_df.select(
            "conv_id", "text", "segments", "is_valid", "is_complete", "first_error"
        ),
        turns=template.read_turns(F.col("text")),
        learned=template.read_loss_text(F.col("segments")),
    )
    serialized_turns = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "is_valid",
        "is_complete",
        "first_error",
    )
