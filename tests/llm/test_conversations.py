"""Tests for conversation repair. All turns are synthetic, and many are deliberately malformed."""

import hashlib
import random
import re
from collections import defaultdict
from functools import cache
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ginigrid.llm import edit_search
from ginigrid.llm.conversations import repair_conversations
from tests.llm.corpus import max_partition_share, table, with_conflicting_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")
ROLES = {"u": "user", "a": "assistant"}


def brute_force_repair(turn_codes):
    """Return the minimum (cost, audit) over all edit scripts with up to two insertions per position."""
    insertions = [
        (3 * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    choices = [insertions]
    for code in turn_codes:
        retain_options = (
            [(0, "K", code.lower()), (3, "R", "u"), (3, "R", "a")]
            if code != "-"
            else []
        )
        choices += [
            [
                (4, "D", ""),
                *((cost + 3 * code.isupper(), *rest) for cost, *rest in retain_options),
            ],
            insertions,
        ]
    scripts = (list(zip(*script)) for script in product(*choices))
    return min(
        (sum(costs), "".join(edits))
        for costs, edits, roles in scripts
        if VALID_ROLE_PATTERN.fullmatch("".join(roles))
    )


def reference_repair(rows):
    """Return each conversation's report and repaired (role, text) turns using backward dynamic programming."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    return {
        conv_id: _reference_repair_conversation(sorted(turns))
        for conv_id, turns in conversations.items()
    }


def _reference_repair_conversation(turns):
    messages = [turn[2:] for turn in turns]
    turn_numbers = {number for has_number, number, *_ in turns if has_number}
    defects = []
    for index, (_, text) in enumerate(messages):
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        defects.append(
            "b"
            if not last_char
            else (
                "d"
                if messages[index] in messages[:index]
                else "t" if last_char not in ".!?" else ""
            )
        )

    @cache
    def repair_suffix(index, prev_role):
        next_role = "a" if prev_role == "u" else "u"
        if index == len(messages):
            closing_roles = {"": "", "a": "", "u": "a", "s": "ua"}[prev_role]
            return (
                3 * len(closing_roles),
                "I" * len(closing_roles),
                tuple((ROLES[role], "") for role in closing_roles),
            )
        (role, text), candidates = messages[index], []
        for inserted_turns, state in (
            ((), prev_role),
            (((ROLES[next_role], ""),), next_role),
        ):
            expected_role = "a" if state == "u" else "u"
            edits = [(4, "D", (), state)]
            if defects[index] in ("", "t"):
                truncation_cost = 3 * len(defects[index])
                edits.append(
                    (
                        3 + truncation_cost,
                        "R",
                        ((ROLES[expected_role], text),),
                        expected_role,
                    )
                )
                if role[:1] == expected_role or (role[:1], state) == ("s", ""):
                    edits.append((truncation_cost, "K", ((role, text),), role[0]))
            for cost, edit, retained_turns, next_state in edits:
                suffix = repair_suffix(index + 1, next_state)
                candidates.append(
                    (
                        3 * len(inserted_turns) + cost + suffix[0],
                        "I" * len(inserted_turns) + edit + suffix[1],
                        inserted_turns + retained_turns + suffix[2],
                    )
                )
        return min(candidates)

    for index, prev_role in product(
        reversed(range(len(messages))), ("", "s", "u", "a")
    ):
        repair_suffix(index, prev_role)
    cost, audit, repaired = repair_suffix(0, "")
    n_missing_turns = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        from_role[:1] + to_role[:1] not in ("su", "ua", "au")
        for (from_role, _), (to_role, _) in pairwise(messages)
    )
    return (
        n_missing_turns,
        *map(defects.count, "bdt"),
        n_invalid_transitions,
        cost,
        audit,
    ), list(repaired)


def compute_digest(turns):
    return hashlib.sha256(
        "\n".join(f"{role}:{text}" for role, text in turns).encode()
    ).hexdigest()


def make_random_turns(seed, lengths):
    rng, rows = random.Random(seed), []
    for conv_id, length in lengths.items():
        for turn in range(length):
            role = rng.choice(
                [["user", "assistant"][turn % 2]] * 9
                + ["user", "system", "tool", "admin", "", None]
            )
            text = rng.choice(
                [f"Say {turn}."] * 7
                + [f"é {turn}? \n", f"cut {turn}", "Again!", " \x0b", None]
            )
            rows += [
                (conv_id, rng.choice([turn] * 12 + [3 * turn, None]), role, text)
            ] * rng.choice([1] * 9 + [2])
    return rows


def assert_matches_reference_repair(repaired, rows):
    expected = reference_repair(rows)
    assert {row[0]: row[1:] for row in repaired.report().collect()} == {
        i: repair[0] for i, repair in expected.items()
    }
    turns = {conv_id: [] for conv_id in expected}
    for row in sorted(repaired.turns().collect(), key=lambda row: row.position):
        turns[row.conv_id].append((row.role, row.text))
    assert turns == {conv_id: repair[1] for conv_id, repair in expected.items()}
    assert dict(repaired.digests().collect()) == {
        conv_id: compute_digest(conv_turns) for conv_id, conv_turns in turns.items()
    }


def test_edit_search_matches_brute_force():
    for turn_codes in [
        "".join(letters) for n in range(3) for letters in product("suaxSUA-", repeat=n)
    ] + ["uUu", "s-a", "Aas"]:
        assert edit_search.cheapest_edits(turn_codes + "$")[:2] == brute_force_repair(
            turn_codes
        ), turn_codes


@settings(max_examples=300)
@given(st.text("suaxSUAX-", max_size=40), st.integers(1, 9))
def test_segmented_search_matches_full_search_cost_and_states(turn_codes, segment_size):
    steps = edit_search.build_steps(turn_codes + "$")
    full_path = edit_search.cheapest_edits(turn_codes + "$")
    segments = [
        edit_search.merge_steps(steps[start : start + segment_size])
        for start in range(0, len(steps), segment_size)
    ]
    segmented_path = edit_search.find_min_cost_path(
        segments, edit_search.START, edit_search.DONE
    )
    assert (segmented_path.cost, segmented_path.states[:-1]) == (
        full_path.cost,
        full_path.states[:-1:segment_size],
    )


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello"),
        (1, 1, "user", "Hello"),
        (1, 4, "user", "Why?"),
        (1, 5, "assistant", " \n"),
        (2, 7, "assistant", "Alone."),
    ]
    repaired = repair_conversations(table(spark, TURN_SCHEMA, rows))
    assert sorted(repaired.report().collect()) == [
        (1, 2, 1, 1, 1, 2, 14, "KKDRD"),
        (2, 0, 0, 0, 0, 0, 3, "IK"),
    ]
    assert sorted(repaired.turns().collect()) == [
        (1, 0, 0, "system", "Be brief.", "K"),
        (1, 1, 1, "user", "Hello", "K"),
        (1, 2, 4, "assistant", "Why?", "R"),
        (2, 0, None, "user", "", "I"),
        (2, 1, 7, "assistant", "Alone.", "K"),
    ]


@pytest.mark.parametrize(
    ("session", "segment_turns"), [("spark", 1000), ("spark_at_scale", 5)]
)
def test_repair_matches_reference_with_and_without_segmentation(
    request, session, segment_turns
):
    rows = make_random_turns(
        1, {None: 30, -1: 400, **{conv_id: conv_id % 13 + 1 for conv_id in range(120)}}
    )
    turns_df = with_conflicting_columns(
        table(request.getfixturevalue(session), TURN_SCHEMA, rows)
    )
    assert_matches_reference_repair(repair_conversations(turns_df, segment_turns), rows)


def test_skewed_conversation_is_spread_across_partitions(many_tasks):
    rows = make_random_turns(2, {0: 1500, **dict.fromkeys(range(1, 600), 5)})
    repaired = repair_conversations(
        table(many_tasks, TURN_SCHEMA, rows), segment_turns=16
    )
    assert max_partition_share(repaired.segments.filter("conv_id = 0")) < 0.3
    assert_matches_reference_repair(repaired, rows)


def test_repair_handles_nulls_and_extreme_values(spark):
    rows = [(1, None, None, None)] * 9 + [
        (2, -(2**62), "user", "x" * 3_000_000 + "."),
        (2, 2**61, "assistant", "\xa0"),
    ]
    assert_matches_reference_repair(
        repair_conversations(table(spark, TURN_SCHEMA, rows), segment_turns=4), rows
    )


def test_repair_handles_empty_input_and_rejects_invalid_segment_size(spark):
    assert_matches_reference_repair(
        repair_conversations(table(spark, TURN_SCHEMA, [])), []
    )
    with pytest.raises(ValueError, match="two turns"):
        repair_conversations(table(spark, TURN_SCHEMA, []), segment_turns=1)
