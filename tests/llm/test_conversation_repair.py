"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest

from meterhouse.llm import conversation_repair
from meterhouse.llm.conversation_repair import repair_conversations
from meterhouse.llm.turn_alignment import (
    EditCosts,
    SegmentPath,
    align_stretch,
    merge_segment_paths,
)
from meterhouse.operators import skew
from tests.llm.samples import collect_by_id, table, with_conflicting_columns
from tests.llm.test_preferences import TURN_SCHEMA

ROLE_NAMES = {"u": "user", "a": "assistant"}
ROLE_TRANSITIONS = {"": "su", "s": "u", "u": "a", "a": "u"}
EDIT_COST_CASES = [
    EditCosts(),
    EditCosts(rerole=4, delete=3, insert=1, truncated=1),
    EditCosts(1, 1, 1, 0),
]


def edits(role_code, fault, costs):
    """Yield the candidate edits for one turn as (cost, edit, resulting role code)."""
    yield costs.delete, "D", ""
    if fault in ".t":
        penalty = costs.truncated * (fault == "t")
        yield penalty, "K", role_code
        yield from ((penalty + costs.rerole, "R", role) for role in "ua")


def solve_by_brute_force(role_codes, faults, costs):
    insertions = [
        (len(roles) * costs.insert, "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua")
    ]
    steps = [
        choice
        for turn in zip(role_codes, faults)
        for choice in (insertions, list(edits(*turn, costs)))
    ]
    scripts = (tuple(zip(*script)) for script in product(*steps, insertions))
    candidates = (
        (sum(edit_costs), "".join(audit), "".join(roles))
        for edit_costs, audit, roles in scripts
    )
    return min(script for script in candidates if re.fullmatch("(s?(ua)+)?", script[2]))


def solve_by_dynamic_programming(role_codes, faults, costs):
    def extend_scripts(best, choices, initial=()):
        next_best = dict(initial)
        for (last_role, (cost, audit, roles)), (edit_cost, edit, role) in product(
            best.items(), choices
        ):
            if role in ROLE_TRANSITIONS[last_role]:
                script = cost + edit_cost, audit + edit, roles + role
                next_best[role or last_role] = min(
                    next_best.get(role or last_role, script), script
                )
        return next_best

    best = {"": (0, "", "")}
    for turn in [None, *zip(role_codes, faults)]:
        best = extend_scripts(best, list(edits(*turn, costs))) if turn else best
        for _ in range(2):
            best = extend_scripts(
                best, [(costs.insert, "I", role) for role in "ua"], initial=best
            )
    return min(best[""], best["a"])


def reference_repair(rows, costs=EditCosts()):
    """Return the expected report and repaired (role, text) pairs for one conversation's (turn, role, text) rows."""
    rows = sorted(rows, key=lambda row: [(value is not None, value) for value in row])
    role_codes, faults, seen = (
        "".join((role or "?")[0] for _, role, _ in rows),
        "",
        set(),
    )
    for _, role, text in rows:
        last_char = (text or "").rstrip(" \t\n\v\f\r")[-1:]
        faults += (
            "b"
            if not last_char
            else "d" if (role, text) in seen else "." if last_char in ".!?" else "t"
        )
        seen.add((role, text))
    cost, audit, roles = solve_by_dynamic_programming(role_codes, faults, costs)
    source_rows = iter(rows)
    target_roles = iter(roles)
    repaired = []
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(source_rows)
        if edit != "D":
            role_code = next(target_roles)
            repaired.append((role if edit == "K" else ROLE_NAMES[role_code], text))
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    report = {
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{name: faults.count(name[0]) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(
            previous + current not in ("su", "ua", "au")
            for previous, current in pairwise(role_codes)
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256(
            "\n".join(map(":".join, repaired)).encode()
        ).hexdigest(),
    }
    return report, repaired


def random_roles_and_faults(rng, max_turns):
    num_turns = rng.randint(1, max_turns)
    return "".join(rng.choices("suuaa?", k=num_turns)), "".join(
        rng.choices("......bdtt", k=num_turns)
    )


def make_dirty_conversation(seed, max_turns):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "User", "agent", "", None]
    endings = [".", ".", ".", "!", "? \x0b\n", "", ".\xa0", "。"]
    return [
        (
            rng.choice([turn] * 8 + [None, turn + 3, -turn]),
            rng.choice(roles),
            rng.choice(
                [f"né 😀 {turn}{rng.choice(endings)}"] * 8
                + ["Again.", "Again.", " \t\x0c", "", None]
            ),
        )
        for turn in range(rng.randint(1, max_turns))
    ]


def assert_repaired(spark, conversations, costs=EditCosts(), **options):
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ] + [(None, 0, "user", "Lost.")]
    input_df = with_conflicting_columns(
        table(spark, rows[::-1], TURN_SCHEMA),
        "block",
        "turns",
        "seen",
        "cost",
        "is_long",
        "copy",
    )
    repair = repair_conversations(input_df, costs, **options)
    expected = {
        conv_id: reference_repair(turns, costs)
        for conv_id, turns in conversations.items()
    }
    assert collect_by_id(repair.report(), "conv_id") == {
        conv_id: {"conv_id": conv_id, **report}
        for conv_id, (report, _) in expected.items()
    }
    actual = defaultdict(dict)
    for row in repair.turns().collect():
        actual[row.conv_id][row.turn] = row.role, row.text
    assert actual == {
        conv_id: dict(enumerate(turns))
        for conv_id, (_, turns) in expected.items()
        if turns
    }


@pytest.mark.parametrize("costs", EDIT_COST_CASES)
def test_alignment_finds_minimum_cost_edit_script(costs):
    rng = random.Random(1)
    for turns in (random_roles_and_faults(rng, 3) for _ in range(60)):
        (alignment,) = align_stretch(*turns, True, True, costs)
        assert (
            alignment[:3]
            == solve_by_brute_force(*turns, costs)
            == solve_by_dynamic_programming(*turns, costs)
        )


def choose_paths_by_level(segments, fan_in):
    """Return the index of each segment's optimal path, merging at most ``fan_in`` segments at a time."""
    parents = [
        merge_segment_paths(segments[start : start + fan_in])
        for start in range(0, len(segments), fan_in)
    ]
    parent_choices = (
        choose_paths_by_level(parents, fan_in)
        if len(parents) > 1
        else [parents[0].index(min(parents[0]))]
    )
    return [
        choice
        for paths, index in zip(parents, parent_choices)
        for choice in paths[index].choices
    ]


@pytest.mark.parametrize("costs", EDIT_COST_CASES)
@pytest.mark.parametrize(
    ("block", "at_once"), [(1, 24), (1, 2), (3, 24), (3, 3), (40, 2)]
)
def test_banded_hierarchical_alignment_is_optimal(costs, block, at_once):
    def to_segment_path(alignment):
        return SegmentPath(
            alignment.cost,
            (),
            (),
            alignment.after,
            (alignment.after + alignment.target)[-1],
            len(alignment.target),
        )

    rng = random.Random(2)
    for role_codes, faults in (random_roles_and_faults(rng, 24) for _ in range(300)):
        bounds = pairwise([*range(0, len(faults), block), len(faults)])
        blocks = [
            align_stretch(
                role_codes[start:stop],
                faults[start:stop],
                start == 0,
                stop == len(faults),
                costs,
            )
            for start, stop in bounds
        ]
        choices = choose_paths_by_level(
            [list(map(to_segment_path, alignments)) for alignments in blocks], at_once
        )
        block_costs, audits, targets, *_ = zip(
            *(alignments[index] for alignments, index in zip(blocks, choices))
        )
        assert (
            sum(block_costs),
            "".join(audits),
            "".join(targets),
        ) == solve_by_dynamic_programming(role_codes, faults, costs)


@pytest.mark.parametrize(
    ("costs", "block_turns"),
    [(EDIT_COST_CASES[0], 32), (EDIT_COST_CASES[0], 4), (EDIT_COST_CASES[1], 5)],
)
def test_repair_matches_reference_with_nulls_ties_and_duplicates(
    spark, small_batches, costs, block_turns
):
    conversations = {
        conv_id: make_dirty_conversation(conv_id, 14) for conv_id in range(200)
    }
    conversations[-1] = [
        (0, "user", "long " * 300_000 + "?"),
        (1, "assistant", "Yes."),
    ] * 2
    conversations[-2] = [(None, "user", "Same.")] * 9
    assert_repaired(spark, conversations, costs, block_turns=block_turns)


def test_skewed_conversation_produces_one_report_row(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    user_only_turns = [(turn, "user", f"Line {turn}.") for turn in range(3000)]
    assert_repaired(
        spark,
        {
            1: make_dirty_conversation(0, 10_000),
            2: user_only_turns,
            3: make_dirty_conversation(3, 8),
        },
    )


def test_repairs_conversations_with_different_merge_depths(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "STRETCHES_PER_JOIN", 3)
    assert_repaired(
        spark,
        {conv_id: make_dirty_conversation(conv_id, 50) for conv_id in range(60)},
        EDIT_COST_CASES[2],
        block_turns=2,
    )


def test_empty_input_returns_empty_output(spark):
    repair = repair_conversations(table(spark, [], TURN_SCHEMA))
    assert repair.report().isEmpty() and repair.turns().isEmpty()


def test_rejects_zero_edit_cost():
    with pytest.raises(ValueError, match="at least 1"):
        EditCosts(insert=0)
