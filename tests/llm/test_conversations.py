"""Tests for conversation repair. All chat turns are synthetic."""

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import product
from random import Random

import pytest

from settlebook.llm.conversations import repair_conversations
from settlebook.llm.role_edits import EditCosts, EditPlanner
from tests.comparing import rows
from tests.llm.corpora import executed_plan, table, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
EMPTY_DIGEST = sha256().hexdigest()


def enumerate_edits(
    symbols: str, costs: EditCosts, roles: str = "", insertions: int = 0
) -> Iterator[tuple[int, str]]:
    """Yield every (cost, edit script) that produces a valid role sequence, with up to three consecutive insertions."""
    if not re.fullmatch("s?(ua)*u?", roles):
        return
    if not symbols and re.fullmatch("(s?(ua)+)?", roles):
        yield 0, ""
    options = [("I", role, costs.insert) for role in "ua" if insertions < 3]
    if symbols:
        options.append(("D", "", costs.delete))
    if symbols and symbols[0] != "x":
        penalty = costs.truncated * symbols[0].isupper()
        options += [
            ("K", symbols[0].lower(), penalty),
            *[("R", role, costs.rerole + penalty) for role in "ua"],
        ]
    for edit, role, edit_cost in options:
        completions = enumerate_edits(
            symbols[edit != "I" :],
            costs,
            roles + role,
            (insertions + 1) * (edit == "I"),
        )
        yield from ((edit_cost + cost, edit + script) for cost, script in completions)


def reference_conversation_report(turns: list[tuple]) -> tuple:
    """Compute the report for one conversation's (turn, role, text) rows by dynamic programming over the last role."""
    turns = sorted(
        ((t, role or "", text or "") for t, role, text in turns),
        key=lambda r: (r[0] is not None, r),
    )
    transitions = {"": "su", "s": "u", "u": "a", "a": "u"}
    best_paths = {"": (0, "", "")}
    faults = []
    seen = set()

    def extend_paths(paths: dict, options: list[tuple], next_paths: dict) -> dict:
        for (last_role, (cost, script, lines)), (
            edit,
            role,
            text,
            edit_cost,
        ) in product(paths.items(), options):
            if edit == "D" or role[:1] in list(transitions[last_role]):
                state, line = (
                    (last_role, "") if edit == "D" else (role[0], f"\n{role}:{text}")
                )
                candidate = cost + edit_cost, script + edit, lines + line
                next_paths[state] = min(next_paths.get(state, candidate), candidate)
        return next_paths

    for _, role, text in [*turns, (None, None, None)]:
        for _ in range(3):
            best_paths = extend_paths(
                best_paths,
                [("I", "user", "", 3), ("I", "assistant", "", 3)],
                dict(best_paths),
            )
        if role is not None:
            ending = text.rstrip(" \t\n\v\f\r")[-1:]
            faults.append(
                "b"
                if not ending
                else (
                    "d" if (role, text) in seen else "t" if ending not in ".!?" else "-"
                )
            )
            seen.add((role, text))
            edits = (
                [("K", role, 0), ("R", "user", 3), ("R", "assistant", 3)]
                if faults[-1] in "t-"
                else []
            )
            options = [
                (edit, new_role, text, edit_cost + 3 * (faults[-1] == "t"))
                for edit, new_role, edit_cost in edits
            ]
            best_paths = extend_paths(best_paths, [("D", "", "", 4), *options], {})
    cost, script, lines = min(best_paths[""], best_paths["a"])
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
        for prev, curr in zip(turns, turns[1:])
    )
    return (
        gaps,
        *map(faults.count, "bdt"),
        invalid_transitions,
        cost,
        script,
        sha256(lines[1:].encode()).hexdigest(),
    )


def random_turns(rng: Random, min_turns: int) -> list[tuple]:
    turns = []
    while len(turns) < min_turns:
        role = rng.choice(
            [
                "user",
                "user",
                "assistant",
                "assistant",
                "system",
                "admin",
                "tool",
                "",
                None,
            ]
        )
        ending = rng.choice([".", ".", "! ", "?\n", "", "…"])
        for _ in range(rng.choice([1, 1, 1, 2, 7])):
            text = rng.choice(
                [None, " \t", "Again.", *[f"Line {rng.random()}{ending}"] * 9]
            )
            turns.append(
                (rng.choice([None, len(turns) // 2, *[len(turns)] * 12]), role, text)
            )
    return turns


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=9, delete=7, insert=1, truncated=0)]
)
def test_planner_minimises_cost_and_breaks_ties_lexicographically(costs):
    planner, rng = EditPlanner(costs), Random(0)
    short_sequences = [
        "".join(symbols)
        for size in range(3)
        for symbols in product("suaoSUAOx", repeat=size)
    ]
    for symbols in short_sequences + [
        "".join(rng.choices("suuaaoSUAx", k=3)) for _ in range(60)
    ]:
        steps = planner.steps(symbols)
        result = sum(step.cost for step in steps), "".join(step.edit for step in steps)
        assert result == min(enumerate_edits(symbols, costs))


def test_long_same_role_run_computes_few_matrix_powers():
    planner = EditPlanner(EditCosts())
    assert "".join(step.edit for step in planner.steps("u" * 100_000)) == "KR" * 50_000
    assert (
        planner._power.cache_info().currsize <= 17
        and planner._unroll.cache_info().currsize < 200
    )


@pytest.mark.parametrize(
    "block_turns, block_bytes", [(1024, 1 << 20), (5, 1 << 20), (5, 100)]
)
def test_reports_match_reference_across_block_sizes(spark, block_turns, block_bytes):
    rng = Random(1)
    conversations = {
        conv_id: random_turns(rng, rng.choice([1, 2, 4, 9, 30]))
        for conv_id in range(150)
    }
    conversations = {
        None: random_turns(rng, 12),
        **conversations,
        150: random_turns(rng, 900) * 2,
    }
    input_rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    rng.shuffle(input_rows)
    turns = with_conflicting_columns(
        table(spark, input_rows, TURNS_SCHEMA), "block", "fault", "cost", "copy"
    ).repartition(3)
    report = repair_conversations(
        turns, block_turns=block_turns, block_bytes=block_bytes
    ).report()
    assert rows(report) == [
        (conv_id, *reference_conversation_report(turns))
        for conv_id, turns in conversations.items()
    ]


def test_returns_repaired_turns_and_edit_reasons(spark):
    long_text = "word " * 500_000 + "end."
    input_rows = [
        (7, 0, "system", "Be brief."),
        (7, 1, "user", "Hello?"),
        (7, 1, "user", "Hello?"),
        (7, 2, "user", long_text),
        (7, 5, "user", "Thanks!"),
        (7, 6, "assistant", None),
    ]
    repair = repair_conversations(table(spark, input_rows, TURNS_SCHEMA))
    edits = rows(repair.edits(), "block", "step", "edit", "fault", "gaps", "cost")
    assert [(i, *edit[2:]) for i, edit in enumerate(edits)] == [
        (0, "K", None, 0, 0),
        (1, "K", None, 0, 0),
        (2, "D", "duplicate", 0, 4),
        (3, "I", None, None, 3),
        (4, "K", None, 0, 0),
        (5, "R", None, 2, 3),
        (6, "D", "blank", 0, 4),
    ]
    assert [
        row[2:] for row in rows(repair.turns(), "block", "step", "turn", "role", "text")
    ] == [
        *[row[1:] for row in input_rows[:2]],
        (None, "assistant", ""),
        (2, "user", long_text),
        (5, "assistant", "Thanks!"),
    ]


def test_large_turns_use_small_blocks_and_break_ties_on_full_text(spark):
    turns = [(i // 4, "user", "word " * 40_000 + f"{i * 7 % 23}.") for i in range(40)]
    repair = repair_conversations(
        table(spark, [(1, *turn) for turn in turns], TURNS_SCHEMA)
    )
    assert rows(repair.report()) == [(1, *reference_conversation_report(turns))]
    turns_per_block = repair.edits().filter("turn IS NOT NULL").groupBy("block").count()
    assert max(rows(turns_per_block, "count")) == (6,)


def test_short_conversations_are_shuffled_once(spark):
    report = repair_conversations(
        table(spark, [(1, 0, "user", "Hi.")], TURNS_SCHEMA)
    ).report()
    assert executed_plan(report).count("Exchange hashpartitioning") == 1


def test_empty_input_reports_only_expected_conversations(spark):
    repair = repair_conversations(table(spark, [], TURNS_SCHEMA))
    assert repair.turns().isEmpty() and repair.report().isEmpty()
    report = repair.report(expected=table(spark, [(None,), (1,), (1,)], TURNS_SCHEMA))
    assert rows(report) == [
        (conv_id, 0, 0, 0, 0, 0, 0, "", EMPTY_DIGEST) for conv_id in (None, 1)
    ]


def test_rejects_zero_insertion_cost():
    with pytest.raises(ValueError, match="insertion"):
        EditCosts(insert=0)
