"""Test encounter grouping against hand-computed cases and a brute-force reference implementation."""

import random
from itertools import accumulate, groupby

import pytest

from tests.made_up import (
    COMPLETED,
    TRANSFERRED,
    at,
    episodes,
    generate_timeline,
    collect_sorted,
    override_conf,
    visit,
)
from visitweave import EncounterRules, TransferRule, Visits
from visitweave.functions.clinical import TRANSFER_SEPARATIONS
from visitweave.schema import FACILITY, SEPARATION

# Each case lists visits as "hour facility [T]" (T marks a transfer), followed by the expected
# encounter numbers under the AS_CODED, DOCUMENTED and OFF transfer rules.
CASES = [
    ("0 A", "1", "1", "1"),
    ("0 A; 12 A", "11", "11", "11"),
    ("0 A; 12.0003 A", "12", "12", "12"),
    ("0 A; 10 A; 20 A; 30 A", "1111", "1111", "1111"),
    ("0 A; 1 A; 2 A; 40 A", "1112", "1112", "1112"),
    ("0 A T; 18 B", "12", "11", "12"),
    ("0 A T; 100 B; 118 B", "122", "123", "123"),
    ("0 A T; 18 B; 36 B", "122", "112", "123"),
    ("0 A T; 24 B T; 48 C", "123", "123", "123"),
    ("0 A T; 18 A2 T; 36 A", "123", "123", "123"),
    ("0 A T; 18 Z T; 36 B", "123", "123", "123"),
    ("0 A T; 100 B; 118 B; 119 B", "1222", "1233", "1233"),
    ("0 A T; 100 B; 118 B; 119 B; 120 B", "12333", "12333", "12333"),
    ("0 A T; 18 B T; 36 C T; 54 A; 72 A", "12222", "11112", "12345"),
]


def parse_timeline(ppn, text):
    visit_specs = (spec.split() for spec in text.split("; "))
    return [
        visit(ppn, float(hours), facility, TRANSFERRED if transfer_flag else COMPLETED)
        for hours, facility, *transfer_flag in visit_specs
    ]


def reference_encounter_numbers(rows, rules):
    """Compute one patient's encounter numbers with a direct implementation of the rules."""
    times = [(row.arrival_dtg - at(0)).total_seconds() for row in rows]
    episode_seconds = rules.episode_seconds
    transfer_seconds = rules.transfer_seconds

    def is_transfer_in(i):
        facilities = {rows[i - 1][FACILITY], rows[i][FACILITY]}
        prev_transferred = i > 0 and rows[i - 1][SEPARATION] in TRANSFER_SEPARATIONS
        return prev_transferred and len(facilities - {None}) == 2

    def is_linked_to_next(i):
        return is_transfer_in(i) and times[i + 1] - times[i] < transfer_seconds

    chains = []
    for i, time in enumerate(times):
        if i == 0 or time - times[i - 1] > episode_seconds:
            chains.append([])
        chains[-1].append(i)

    def continues_encounter(chain):
        first = chain[0]
        if first == 0 or rules.transfer_rule is TransferRule.OFF:
            return False
        if rules.transfer_rule is TransferRule.DOCUMENTED:
            return (
                is_transfer_in(first)
                and times[first] - times[first - 1] < transfer_seconds
            )
        return is_linked_to_next(first - 1) and all(
            is_linked_to_next(i)
            or sum(0 < time - times[i] <= episode_seconds for time in times) == 1
            for i in chain[:-1]
        )

    encounter_numbers = accumulate(
        int(not continues_encounter(chain)) for chain in chains
    )
    return [number for number, chain in zip(encounter_numbers, chains) for _ in chain]


@pytest.mark.parametrize("rule", TransferRule)
def test_matches_hand_computed_cases(spark, lookups, either_route, rule):
    raw_df = episodes(
        spark,
        [row for ppn, case in enumerate(CASES) for row in parse_timeline(ppn, case[0])],
    )
    with override_conf(spark, "spark.sql.shuffle.partitions", 16):
        grouped = Visits(
            raw_df, lookups, EncounterRules(transfer_rule=rule)
        ).encounters()
    rows = collect_sorted(grouped.select("ppn", "arrival_dtg", "enctr"))
    actual = [
        "".join(str(row[2]) for row in patient_rows)
        for _, patient_rows in groupby(rows, lambda row: row[0])
    ]
    assert actual == [case[1 + list(TransferRule).index(rule)] for case in CASES]


@pytest.mark.parametrize(
    "rules",
    [
        EncounterRules(),
        EncounterRules(6, 48),
        EncounterRules(24, 6),
        EncounterRules(0.25, 18),
        EncounterRules(6, 48, TransferRule.DOCUMENTED),
        EncounterRules(48, 24, TransferRule.OFF),
    ],
    ids=lambda rules: f"{rules.episode_hours}-{rules.transfer_hours}-{rules.transfer_rule}",
)
def test_random_timelines_match_reference(spark, lookups, hot_keys, rules):
    rng = random.Random(3)
    lengths = [900, 500, *(rng.randrange(1, 30) for _ in range(100))]
    raw_visits = [
        row
        for ppn, n in enumerate(lengths)
        for row in generate_timeline(rng, ppn, n, -475000)
    ]
    grouped = Visits(episodes(spark, raw_visits), lookups, rules).encounters(
        SEPARATION, FACILITY
    )
    assert grouped.long is not None

    rows = sorted(
        grouped.to_frame().collect(), key=lambda row: (row.ppn, row.arrival_dtg)
    )
    assert len(rows) == len(
        {(row["ppn"], row["arrival_date"], row["arrival_time"]) for row in raw_visits}
    )
    for _, group in groupby(rows, lambda row: row.ppn):
        group = list(group)
        assert [row.enctr for row in group] == reference_encounter_numbers(group, rules)
    for _, group in groupby(rows, lambda row: (row.ppn, row.enctr)):
        group = list(group)
        assert [row.enctr_episode for row in group] == list(range(1, len(group) + 1))
        assert [row.opens_encounter for row in group] == [True] + [False] * (
            len(group) - 1
        )
        assert {
            (row.enctr_start_date, row.enctr_disch_date, row.max_episodes)
            for row in group
        } == {(group[0].arrival_dtg, group[-1].episode_pd_end, len(group))}


@pytest.mark.parametrize("rule", [TransferRule.AS_CODED, TransferRule.DOCUMENTED])
def test_invalid_episodes_get_nulls_and_do_not_affect_grouping(
    spark, lookups, either_route, rule
):
    invalid_visits = [
        visit(1, None, "C"),
        visit(None, 0),
        visit(None, 1),
        visit(None, None),
    ]
    raw_df = episodes(spark, parse_timeline(1, "0 A T; 1 B T") + invalid_visits)
    grouped = Visits(raw_df, lookups, EncounterRules(transfer_rule=rule)).encounters(
        keep_invalid=True
    )
    assert collect_sorted(
        grouped.select("source_row", "enctr", "max_episodes", "episode_pd_end")
    ) == [
        (1, 1, 2, at(12)),
        (2, 1, 2, at(13)),
        *((source_row, None, None, None) for source_row in range(3, 7)),
    ]


@pytest.mark.parametrize("settings", [(0, 24), (12, -1), (12, 24, "sometimes")])
def test_rejects_invalid_rules(settings):
    with pytest.raises(ValueError):
        EncounterRules(*settings)
