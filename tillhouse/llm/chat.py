"""Render conversations for training after a minimum-cost repair of their role sequences.

A conversation is normally aggregated into one row. Longer conversations are split into parts.
Each part computes a matrix of repair costs from every entry state to every exit state. The optimal
boundary states are chosen from these small matrices alone, and the parts are then repaired and
rendered independently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.llm.role_repair import START, TurnEdit, TurnGrammar
from tillhouse.llm.shipping import ship_library
from tillhouse.operators.joins import lookup
from tillhouse.operators.running import accumulate, running_count
from tillhouse.sources.scratch import materialize, materialized

TURNS_PER_PART = 4096
ROLE_ALIASES = {
    "human": "user",
    "bot": "assistant",
    "gpt": "assistant",
    "function": "tool",
}

_RENDER_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "roles": pa.list_(pa.string()),
        "target_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "n_turns": pa.int64(),
        "n_merged": pa.int64(),
        "n_relabelled": pa.int64(),
        "n_inserted": pa.int64(),
        "cost": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Message format, ChatML by default. `target_role` is the role the model is trained on."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    between_merged: str = "\n\n"
    control_tokens: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")
    target_role: str = "assistant"

    def defused(self, text: str) -> str:
        """Escape control tokens with a zero-width space to prevent message injection."""
        for token in self.control_tokens:
            text = text.replace(token, f"{token[0]}\N{ZERO WIDTH SPACE}{token[1:]}")
        return text


def format_conversations(
    turns: DataFrame,
    grammar: TurnGrammar = TurnGrammar(),
    template: ChatTemplate = ChatTemplate(),
    aliases: Mapping[str, str] = ROLE_ALIASES,
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair and render turns (`conv_id`, `turn`, `role`, `text`); other columns are ignored.

    Returns one row per `part_turns` turns of a conversation (usually a single row): `conv_id`,
    `part` (zero-based), the rendered `text`, the `roles` of the messages that start in the part,
    `target_spans` (character offsets, excluding inserted messages), `n_turns`, `n_merged`,
    `n_relabelled`, `n_inserted` and the repair `cost`. Concatenating a conversation's parts gives
    its minimum-cost repair.

    Turns are neither truncated nor deduplicated. They are ordered by `turn`, nulls last, with ties
    broken by role and text hash. Roles are trimmed, lower-cased and looked up in `aliases`; null
    or unknown roles are relabelled. Null text is treated as empty. Rows with a null `conv_id` form
    one conversation, and empty input returns no rows.
    """
    ship_library(turns.sparkSession)
    role = F.lower(F.trim(F.make_valid_utf8("role")))
    alias_map = F.create_map(
        *(F.lit(name) for pair in aliases.items() for name in pair)
    )
    turns = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        (F.coalesce(alias_map[role], role) if aliases else role).alias("role"),
        F.xxhash64("text").alias("digest"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
    )
    turn_counts = turns.groupBy("conversation").count()
    long_conv_keys = materialize(
        turn_counts.where(F.col("count") > part_turns).select("conversation")
    )
    short_conv_turns = lookup(
        turns, long_conv_keys, "conversation", "left_anti"
    ).withColumn("part", F.lit(0))
    default_boundaries = {"entry": F.lit(START), "exit": F.lit(None).cast("string")}
    parts = _gathered(short_conv_turns).withColumns(default_boundaries)
    if long_conv_keys.count():
        long_conv_turns = lookup(turns, long_conv_keys, "conversation", "left_semi")
        parts = parts.unionByName(
            _split_into_parts(long_conv_turns, grammar, part_turns)
        )

    @F.arrow_udf(from_arrow_type(_RENDER_RESULT_TYPE))
    def render_parts(
        roles: pa.Array, texts: pa.Array, entries: pa.Array, exits: pa.Array
    ) -> pa.Array:
        repair, rows = lru_cache(grammar.repair), []
        columns = (column.to_pylist() for column in (roles, texts, entries, exits))
        for input_roles, turn_texts, entry_state, exit_state in zip(*columns):
            edits = repair(tuple(input_roles), entry_state, exit_state)
            closing_roles = (
                grammar.closing(edits[-1].role) if exit_state is None else None
            )
            rendered = _render(turn_texts, edits, entry_state, closing_roles, template)
            rows.append(
                (
                    *rendered,
                    *_count_edits(input_roles, edits, closing_roles or (), grammar),
                )
            )
        return pa.array(rows, _RENDER_RESULT_TYPE)

    result = render_parts("turns.role", "turns.text", "entry", "exit")
    return parts.select("conversation.conv_id", "part", F.inline(F.array(result)))


def _turn_sort_columns() -> list[Column]:
    return [F.col(name) for name in ("unnumbered", "turn", "role", "digest")]


def _gathered(turns: DataFrame) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_turn_sort_columns(), "text")))
    return turns.groupBy("conversation", "part").agg(sorted_turns.alias("turns"))


def _split_into_parts(
    turns: DataFrame, grammar: TurnGrammar, part_turns: int
) -> DataFrame:
    """Split conversations into parts with optimal entry and exit states; the last `exit` is null."""
    with materialized(turns) as turns:
        numbered = accumulate(
            turns, ["conversation"], _turn_sort_columns(), {"number": running_count()}
        )
        part = F.floor((F.col("number") - 1) / part_turns).cast("int")
        parts = materialize(_gathered(numbered.withColumn("part", part)))
    states = grammar.states

    @F.arrow_udf("array<double>")
    def compute_transition_costs(roles: pa.Array) -> pa.Array:
        costs = (
            [grammar.costs(part, entry) for entry in states]
            for part in roles.to_pylist()
        )
        return pa.array([np.array(matrix, float).ravel() for matrix in costs])

    def select_boundary_states(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        matrices = table["costs"].combine_chunks().flatten().to_numpy()
        costs = np.where(np.array(states) == START, 0, np.inf)
        backpointers = []
        for matrix in matrices.reshape(-1, len(states), len(states)):
            path_costs = costs[:, None] + matrix
            costs = path_costs.min(axis=0)
            backpointers.append(path_costs.argmin(axis=0))
        state = np.argmin(costs + list(map(grammar.closing_cost, states)))
        entries = []
        for best_entry in reversed(backpointers):
            state = best_entry[state]
            entries.append(states[state])
        boundaries = pa.array([*reversed(entries), None], pa.string())
        keys = table.drop_columns("costs")
        return keys.append_column("entry", boundaries[:-1]).append_column(
            "exit", boundaries[1:]
        )

    key_type = parts.schema["conversation"].dataType.simpleString()
    boundary_states = (
        parts.select(
            "conversation",
            "part",
            compute_transition_costs("turns.role").alias("costs"),
        )
        .groupBy("conversation")
        .applyInArrow(
            select_boundary_states,
            f"conversation {key_type}, part int, entry string, exit string",
        )
    )
    return parts.join(boundary_states, ["conversation", "part"])


def _render(
    texts: Sequence[str],
    edits: Sequence[TurnEdit],
    entry_state: str,
    closing_roles: Sequence[str] | None,
    template: ChatTemplate,
) -> tuple[str, list[str], list[tuple[int, int]]]:
    """Render one part and return its text, message roles and target spans.

    A message stays open until the next one starts or the conversation ends, because the next part
    may still merge turns into it.
    """
    fragments, roles, spans, length = [], [], [], 0

    def write(fragment: str) -> None:
        nonlocal length
        fragments.append(fragment)
        length += len(fragment)

    def open_messages(*new_roles: str) -> None:
        for role in new_roles:
            write(template.closing if roles or entry_state != START else "")
            write(template.opening.format(role=role))
            roles.append(role)

    for text, edit in zip(map(template.defused, texts), edits):
        if edit.merged:
            write(template.between_merged)
        else:
            open_messages(*edit.inserted, edit.role)
        if edit.role == template.target_role and text:
            spans.append((length, length + len(text)))
        write(text)
    if closing_roles is not None:
        open_messages(*closing_roles)
        write(template.closing)
    return "".join(fragments), roles, spans


def _count_edits(
    input_roles: list[str | None],
    edits: Sequence[TurnEdit],
    closing_roles: Sequence[str],
    grammar: TurnGrammar,
) -> tuple[int, ...]:
    return (
        len(edits),
        sum(edit.merged for edit in edits),
        sum(edit.role != role for edit, role in zip(edits, input_roles)),
        sum(len(edit.inserted) for edit in edits) + len(closing_roles),
        sum(edit.cost for edit in edits) + grammar.insert_cost * len(closing_roles),
    )
