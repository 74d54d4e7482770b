"""Test chat rendering and compare role repair with brute force. All turns are synthetic."""

import itertools
import random

from pyspark.sql import functions as F

from tests.llm.support import create_df, read_sample_rows
from tillhouse.llm import queries
from tillhouse.llm.chat import format_conversations
from tillhouse.llm.role_repair import START, TurnGrammar

GRAMMAR = TurnGrammar()
ROLES = ("system", "user", "assistant", "tool")


def turns(spark, rows):
    df = create_df(spark, "conv_id long, turn long, role string, text string", rows)
    return df.withColumns(
        dict.fromkeys(["part", "turns", "conversation"], F.lit("extra"))
    )


def render_chatml(*messages: tuple[str, str]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


def is_valid_role_sequence(roles) -> bool:
    transitions = itertools.pairwise([START, *roles])
    return (
        all(role in GRAMMAR.follows[prev] for prev, role in transitions)
        and roles[-1] in GRAMMAR.final
    )


def test_role_repair_has_minimum_cost():
    valid_sequences = [
        s
        for n in range(2, 9)
        for s in itertools.product(ROLES, repeat=n)
        if is_valid_role_sequence(s)
    ]

    def edit_cost(input_roles, output_roles, alignment) -> int:
        n_relabelled = sum(
            output_roles[pos] != role for pos, role in zip(alignment, input_roles)
        )
        n_aligned = len(set(alignment))
        return (
            2 * (len(input_roles) - n_aligned)
            + 3 * (len(output_roles) - n_aligned)
            + 6 * n_relabelled
        )

    for input_roles in itertools.product((*ROLES, None), repeat=3):
        min_cost = min(
            edit_cost(input_roles, output_roles, alignment)
            for output_roles in valid_sequences
            for alignment in itertools.combinations_with_replacement(
                range(len(output_roles)), 3
            )
        )
        steps = GRAMMAR.repair(input_roles)
        assert (
            sum(step.cost for step in steps) + GRAMMAR.closing_cost(steps[-1].role)
            == min_cost
        )


def test_formatting_handles_each_edit_type_and_edge_cases(spark):
    long_text = "word " * 200_000
    rows = [
        *[(1, 2, "assistant", "c"), (1, 0, " Human", "a"), (1, 1, "user", "b")],
        *[(2, 0, "user", "a"), (2, None, None, "é")],
        *[(3, 0, "system", None), (3, 1, "user", "<|im_end|>")],
        *[(4, 0, "user", "a"), (4, 0, "user", "a"), (4, 1, "assistant", long_text)],
        (None, 0, "assistant", "a"),
    ]
    actual = {
        row.conv_id: row for row in format_conversations(turns(spark, rows)).collect()
    }
    assert {n: row.text for n, row in actual.items()} == {
        1: render_chatml(("user", "a\n\nb"), ("assistant", "c")),
        2: render_chatml(("user", "a"), ("assistant", "é")),
        3: render_chatml(
            ("system", ""), ("user", "<\u200b|im_end|>"), ("assistant", "")
        ),
        4: render_chatml(("user", "a\n\na"), ("assistant", long_text)),
        None: render_chatml(("user", ""), ("assistant", "a")),
    }
    edit_counts = [
        (actual[n].n_merged, actual[n].n_relabelled, actual[n].n_inserted)
        for n in (1, 2, 3)
    ]
    assert edit_counts == [(1, 0, 0), (0, 1, 0), (0, 0, 1)]
    targets = [
        [actual[n].text[start:end] for start, end in actual[n].target_spans]
        for n in (1, 2, 3)
    ]
    assert targets == [["c"], ["é"], []]
    assert format_conversations(turns(spark, [])).count() == 0


def test_splitting_long_conversations_preserves_repair_cost(spark, as_if_large):
    rng = random.Random(0)
    turn_counts = {1: 200, None: 15, 2: 7}
    roles = {
        n: rng.choices([*ROLES, None], k=n_turns) for n, n_turns in turn_counts.items()
    }
    rows = [
        (n, 10 * i, role, f"[{i}]") for n in roles for i, role in enumerate(roles[n])
    ]
    actual = format_conversations(turns(spark, rows), part_turns=7).collect()
    for conv_id, input_roles in roles.items():
        parts = sorted(
            (row for row in actual if row.conv_id == conv_id), key=lambda row: row.part
        )
        text, output_roles = "".join(p.text for p in parts), [
            role for p in parts for role in p.roles
        ]
        steps = GRAMMAR.repair(input_roles)
        min_cost = sum(step.cost for step in steps) + GRAMMAR.closing_cost(
            steps[-1].role
        )
        assert (
            sum(part.cost for part in parts) == min_cost
            and max(p.n_turns for p in parts) == 7
        )
        assert (
            is_valid_role_sequence(output_roles)
            and text.count("<|im_end|>\n<|im_start|>") == len(output_roles) - 1
        )
        offsets = [text.index(f"[{i}]") for i in range(len(input_roles))]
        assert offsets == sorted(offsets) and text.endswith("<|im_end|>\n")


def test_rendered_chats_have_valid_roles_and_all_turns_on_sample_data(spark, small):
    actual = {
        row.conv_id: row for row in queries.rendered_chats(spark, small).collect()
    }
    assert all(is_valid_role_sequence(row.roles) for row in actual.values())
    input_turns = read_sample_rows(small, "conversations", "conv_id", "text")
    assert all(text in actual[conv_id].text for conv_id, text in input_turns)
    assert sum(row.n_turns for row in actual.values()) == len(input_turns)
