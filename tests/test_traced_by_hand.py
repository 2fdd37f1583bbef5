"""Test operators and reports on small synthetic datasets with hand-computed expected results."""

from math import sqrt

import pytest
from pyspark.sql.functions import col

from tests.made_up import TRANSFERRED, at, episodes, make_df, collect_sorted, visit
from visitweave import Visits
from visitweave.functions.clinical import separation_class
from visitweave.operators import overlaps
from visitweave.operators.encounters import group_recorded_stays
from visitweave.reports import performance, quality, rule_checks
from visitweave.schema import PLACEHOLDER_PPN, REQUIRED_COLUMNS, SEPARATION
from visitweave.sources.extracts import validate_files

ADMITTED, DID_NOT_WAIT = "3", "8"
ONE_SECOND = 1 / 3600
CHAINED_VISITS = [
    visit(1, 0),
    visit(1, 12),
    visit(1, 20),
    visit(1, 32 + ONE_SECOND),
    visit(2, 12),
]


@pytest.fixture
def visits_of(spark, lookups):
    return lambda *rows: Visits(episodes(spark, rows), lookups)


def make_stay(ppn, start, end):
    departure = {
        "departure_date": f"{at(end):%d/%m/%Y}",
        "departure_time": f"{at(end):%H:%M:%S}",
    }
    return visit(ppn, start, **departure)


def test_overlap_is_inclusive_and_not_transitive(visits_of):
    timelines = visits_of(*CHAINED_VISITS).timelines()
    pairs = collect_sorted(
        overlaps.find_overlap_pairs(timelines),
        "source_row",
        "other_row",
        "overlap_seconds",
    )
    non_self_pairs = [(1, 2, 0), (2, 1, 0), (2, 3, 4 * 3600), (3, 2, 4 * 3600)]
    assert pairs == sorted(
        [*non_self_pairs, *((row, row, 12 * 3600) for row in range(1, 6))]
    )
    flags_df = overlaps.with_overlap_flags(timelines).select(
        "source_row", "has_overlap"
    )
    assert collect_sorted(flags_df) == [
        (1, True),
        (2, True),
        (3, True),
        (4, False),
        (5, False),
    ]


def test_separations_are_classified_by_exact_label(visits_of):
    expected = {str(code): "terminal" for code in range(1, 11)}
    expected |= dict.fromkeys(["11", "12", "13", " 21"], "transfer")
    expected |= dict.fromkeys(["22", "011", "NA", None], "other")
    records_df = visits_of(*(visit(1, 0, "A", code) for code in expected)).records(
        SEPARATION
    )
    classes = collect_sorted(
        records_df.select("source_row", separation_class(col(SEPARATION)))
    )
    assert classes == list(enumerate(expected.values(), 1))


def test_long_recorded_stay_groups_later_visits_into_one_encounter(
    visits_of, either_route
):
    rows = [
        make_stay(1, 0, 100),
        make_stay(1, 50, 51),
        make_stay(1, 124, 123),
        make_stay(1, 160 + ONE_SECOND, 161),
    ]
    grouped_df = group_recorded_stays(
        visits_of(*rows).timelines("departure_date", "departure_time")
    )
    assert collect_sorted(
        grouped_df.select("enctr", "enctr_episode", "end_assumed", "enctr_disch_date")
    ) == [
        (1, 1, False, at(136)),
        (1, 2, False, at(136)),
        (1, 3, True, at(136)),
        (2, 1, False, at(161)),
    ]


def test_validate_files_returns_one_row_per_file(spark):
    header = ",".join(REQUIRED_COLUMNS)
    row_suffix = ",8:00:00" + "," * 10
    files = {
        "good.csv": [
            f"{header},Bed Bay",
            f"1,1,2/1/2024{row_suffix}",
            f"2,1,1/1/2024{row_suffix}",
            f"3,x,9/9/2024{row_suffix}",
            "4,1",
            " ",
        ],
        "lacking.csv": [header.removeprefix("project_recnum,ppn,"), "anything"],
        "only header.csv": [header],
    }
    lines = ((name, line) for name, file_lines in files.items() for line in file_lines)
    lines_df = make_df(
        spark, "extract_lines", [(n, *line) for n, line in enumerate(lines)]
    )
    assert collect_sorted(validate_files(lines_df)) == [
        ("good.csv", 14, "", "bed_bay", 2, 0, 1, 1, at(8), at(32)),
        ("lacking.csv", 11, "ppn,project_recnum", "", 0, 1, 0, 0, None, None),
        ("only header.csv", 13, "", "", 0, 0, 0, 0, None, None),
    ]


def test_crosswalk_flags_split_and_merged_encounters(visits_of):
    shared_rows = [visit(ppn, hours) for ppn in (1, 2) for hours in (0, 20)]
    old = visits_of(*shared_rows, visit(1, 10))
    new = visits_of(*shared_rows, visit(2, 10))
    assert collect_sorted(rule_checks.encounter_crosswalk(old, new)) == [
        (1, 1, 1, 1, True, False),
        (1, 1, 2, 1, True, False),
        (1, 1, None, 1, True, False),
        (2, 1, 1, 1, False, True),
        (2, 2, 1, 1, False, True),
        (2, None, 1, 1, False, True),
    ]


def test_length_of_stay_is_compared_with_target_and_assumed_length(visits_of):
    rows = [make_stay(ppn, 0, hours) for ppn, hours in enumerate([1, 4, 13, -1])]
    assert collect_sorted(performance.length_of_stay(visits_of(*rows))) == [
        ("Alder", 2024, 4, 3, 2, 1, 240, pytest.approx(240 + 0.8 * 540))
    ]


def test_placeholder_ppn_visits_do_not_count_as_returns(visits_of):
    returns = {1: (48, ADMITTED), 2: (5, TRANSFERRED), 3: (49, ADMITTED), 4: (1, "10")}
    returns[PLACEHOLDER_PPN] = (1, ADMITTED)
    rows = [visit(ppn, 0, "A", DID_NOT_WAIT) for ppn in returns]
    rows += [
        visit(ppn, hours, "B", separation)
        for ppn, (hours, separation) in returns.items()
    ]
    report_df = performance.walk_out_returns(visits_of(*rows)).where(
        "facility = 'Alder'"
    )
    columns = ("walk_outs", "unidentified", "returned", "admitted_on_return")
    assert collect_sorted(report_df, *columns) == [(5, 1, 3, 2)]


def test_expected_admissions_are_adjusted_for_case_mix(visits_of):
    cases = [("A", "1", ADMITTED)] * 3 + [("C", "1", "10"), ("C", "5", "10")]
    rows = [
        visit(ppn, 0, facility, separation, triage_category=triage)
        for ppn, (facility, triage, separation) in enumerate(cases)
    ]
    assert collect_sorted(performance.standardised_admissions(visits_of(*rows))) == [
        ("Alder", 3, 3, 2.25, pytest.approx(4 / 3), pytest.approx(1)),
        ("Cèdre", 2, 0, 0.75, 0, pytest.approx(-sqrt(3))),
    ]


def test_duplicate_rows_do_not_count_as_reused_record_numbers(visits_of):
    cases = [
        (7, 1, 0),
        (7, 1, 0),
        (8, 1, 5),
        (8, 1, 5),
        (8, 1, 9),
        (9, 1, 30),
        (9, 2, 30),
    ]
    rows = [visit(ppn, hours, project_recnum=recnum) for recnum, ppn, hours in cases]
    reused_df = quality.reused_record_numbers(visits_of(*rows))
    assert collect_sorted(reused_df) == [(8, 3, 2, False, 3), (9, 2, 2, True, 6)]


def test_age_conflicts_allow_one_year_difference(visits_of):
    ages = [(1, 30), (1, 31), (1, 999), (2, 30), (2, 32)]
    rows = [visit(ppn, 100 * n, age_recode=age) for n, (ppn, age) in enumerate(ages)]
    assert collect_sorted(quality.age_conflicts(visits_of(*rows))) == [
        (2, 2, 1992, 1994)
    ]
