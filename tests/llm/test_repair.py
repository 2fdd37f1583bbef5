"""Tests that conversation repair has minimum cost and breaks ties independently of block size."""

import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.chats import (
    VALID_ROLE_PATTERN,
    group_by_conversation,
    reference_min_cost_repair,
    conversations,
    make_ids_df,
    generate_messy_conversation,
    reference_repair_report,
    sha256,
)
from tests.llm.corpus import sort_rows
from tests.made_up import collect_sorted
from visitweave.llm.dialogue import END, EditCosts, EditPlanner
from visitweave.llm.repair import plan_repairs, build_repair_report, apply_repairs


def brute_force_repair(kinds, costs):
    """Return the minimum (cost, audit) over valid edit scripts with up to two consecutive inserts."""
    inserted_roles = ("", "u", "a", "ua", "au")
    insertions = [
        (len(roles) * costs.insert, "I" * len(roles), roles) for roles in inserted_roles
    ]
    choices = [insertions]
    for kind in kinds:
        truncation_cost = costs.truncated * kind.isupper()
        keep_options = [
            (truncation_cost, "K", kind.lower()),
            *((truncation_cost + costs.rerole, "R", role) for role in "ua"),
        ]
        choices += [
            [(costs.delete, "D", ""), *keep_options * (kind != "-")],
            insertions,
        ]
    scripts = (tuple(zip(*steps)) for steps in product(*choices))
    return min(
        (sum(step_costs), "".join(audit))
        for step_costs, audit, roles in scripts
        if VALID_ROLE_PATTERN.fullmatch("".join(roles))
    )


@given(
    st.text("suaoSUAO-", max_size=3),
    st.builds(EditCosts, *(st.integers(min_cost, 5) for min_cost in (0, 0, 1, 0))),
)
@settings(database=None, deadline=None, max_examples=150)
def test_edit_script_matches_brute_force_for_any_costs(kinds, costs):
    edits = [edit for _, edit in EditPlanner(costs).script(kinds + END)]
    actual = sum(edit.cost for edit in edits), "".join(edit.edit for edit in edits)
    assert actual == brute_force_repair(kinds, costs)


def test_repair_report_matches_hand_computed_examples(spark):
    rows = [
        *[
            (1, 0, "system", "Be brief."),
            (1, 1, "user", "Hi!"),
            (1, 2, "assistant", "Hello."),
        ],
        *[(2, 0, "user", "Why?"), (2, 4, "user", "Because.")],
        *[
            (3, 0, "user", "Why?"),
            (3, 0, "user", "Why?"),
            (3, None, "assistant", " \t"),
        ],
        *[(4, 0, "user", "Why"), (4, 1, "assistant", "x" * 50_000 + ".\n")],
    ]
    plan_df = plan_repairs(conversations(spark, rows))
    assert collect_sorted(
        build_repair_report(plan_df, make_ids_df(spark, [4, 5, 5]))
    ) == [
        (
            1,
            0,
            0,
            0,
            0,
            0,
            0,
            "KKK",
            sha256("system:Be brief.\nuser:Hi!\nassistant:Hello."),
        ),
        (2, 3, 0, 0, 0, 1, 1, "KR", sha256("user:Why?\nassistant:Because.")),
        (3, 0, 1, 1, 0, 1, 6, "DDD", sha256("")),
        (4, 0, 0, 0, 1, 0, 4, "DD", sha256("")),
        (5, 0, 0, 0, 0, 0, 0, "", sha256("")),
    ]


def test_inserts_missing_turn_when_insert_cost_is_low(spark):
    plan_df = plan_repairs(
        conversations(spark, [(1, 7, "user", "Hi!")]), EditCosts(insert=1)
    )
    assert collect_sorted(apply_repairs(plan_df)) == [
        (1, 0, "user", "Hi!"),
        (1, 1, "assistant", ""),
    ]


@pytest.mark.parametrize("block_turns", [1024, 7])
def test_repairs_match_dynamic_programming_reference(spark, block_turns):
    rng = random.Random(1)
    lengths = {conv_id: rng.randrange(1, 12) for conv_id in range(-5, 250)} | {
        None: 30,
        999: 420,
    }
    rows = [
        row
        for entry in lengths.items()
        for row in generate_messy_conversation(rng, *entry)
    ]
    rows += [(1000, 1, "user", "Again.")] * 200 + [(1001, None, None, None)] * 20
    grouped = group_by_conversation(rows)

    plan_df = plan_repairs(conversations(spark, rows), block_turns=block_turns)
    expected_reports = (reference_repair_report(*entry) for entry in grouped.items())
    assert collect_sorted(build_repair_report(plan_df)) == sort_rows(expected_reports)
    assert collect_sorted(apply_repairs(plan_df)) == sort_rows(
        (conv_id, turn_index, *turn)
        for conv_id, turns in grouped.items()
        for turn_index, turn in enumerate(reference_min_cost_repair(turns)[2])
    )
    assert (
        plan_df.selectExpr("max(size(filter(edits, e -> e.edit != 'I')))").first()[0]
        <= block_turns
    )


def test_empty_input_returns_no_rows(spark):
    plan_df = plan_repairs(conversations(spark, []))
    assert build_repair_report(plan_df).count() == apply_repairs(plan_df).count() == 0


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError, match="insertion"):
        EditCosts(insert=0)
