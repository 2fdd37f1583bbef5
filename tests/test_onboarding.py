"""Tests for inferring source settings from data. Patients, code lists and labels are synthetic."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from tests import made_up
from tests.made_up import (
    COMPLETED,
    TRANSFERRED,
    at,
    episodes,
    make_df,
    collect_sorted,
    visit,
)
from visitweave import CodedColumn, EncounterRules, Lookups, Visits
from visitweave.functions.clinical import TERMINAL_SEPARATIONS, TRANSFER_SEPARATIONS
from visitweave.onboarding.domains import match_code_domains
from visitweave.onboarding.formats import detect_formats
from visitweave.onboarding.settings import onboard_source
from visitweave.onboarding.transfer_modes import suggest_transfer_modes
from visitweave.operators.prepare import parse_arrival
from visitweave.schema import CODED_COLUMNS, PLACEHOLDER_PPN, SEPARATION
from visitweave.sources.tables import read_table, read_visits

# The generated dictionary includes this variant, which the default rules don't treat as a transfer.
LOWER_CASE_TRANSFER = TRANSFER_SEPARATIONS[0].lower()


def arrivals(spark, date_time_pairs):
    return episodes(
        spark,
        [{"arrival_date": day, "arrival_time": time} for day, time in date_time_pairs],
    )


def chosen(report, column):
    rows = [row for row in report if row.column_name == column and row.choice]
    return sorted(rows, key=lambda row: row.choice)


@pytest.mark.parametrize(
    ("dates", "times"),
    [
        (
            {"%m/%d/%Y": "M/D/Y", "%Y%m%d": "YYYYMMDD", "%d%b%y": "DMonY"},
            {"%H%M": "HHMM"},
        ),
        (
            {"%d %B %Y": "D Month Y", "%d%m%Y": "DDMMYYYY"},
            {"%H:%M": "H:M", "%H.%M.%S": "H.M.S"},
        ),
        ({"%Y-%m-%d": "YYYY-M-D", "%b %d, %Y": "Mon D, Y"}, {"%H%M%S": "HHMMSS"}),
    ],
)
def test_detected_formats_round_trip_timestamps(spark, dates, times):
    rng = random.Random(3)
    timestamps = [at(rng.randrange(500_000) / 60) for _ in range(400)]
    pattern_pairs = [
        (rng.choice(list(dates)), rng.choice(list(times))) for _ in timestamps
    ]
    raw_df = arrivals(
        spark,
        [
            map(timestamp.strftime, pair)
            for timestamp, pair in zip(timestamps, pattern_pairs)
        ],
    )
    report = detect_formats(raw_df).collect()
    date_formats = chosen(report, "arrival_date")
    time_formats = chosen(report, "arrival_time")

    expected_counts = {
        name: sum(pattern in pair for pair in pattern_pairs)
        for pattern, name in (dates | times).items()
    }
    assert {
        row.format: row.added for row in date_formats + time_formats
    } == expected_counts
    assert not any(row.rival for row in report)
    rules = EncounterRules(
        date_formats=[row.format for row in date_formats],
        time_formats=[row.format for row in time_formats],
    )
    parsed = collect_sorted(parse_arrival(raw_df, rules), "source_row", "arrival_dtg")
    assert parsed == list(enumerate(timestamps, 1))


def test_redundant_rare_and_absent_formats_are_not_selected(spark):
    dates = [
        *["25/01/2024", " 25/01/2024\t"] * 5,
        "01/25/2024",
        "2024-01-25",
        "x",
        "NA",
        "",
        None,
    ]
    report = detect_formats(
        arrivals(spark, [(day, None) for day in dates]), min_share=0.1
    )
    assert collect_sorted(report) == [
        ("arrival_date", "D/M/Y", 11, 10, 10, 1, None),
        ("arrival_date", "M/D/Y", 11, 1, 0, None, None),
        ("arrival_date", "YYYY-M-D", 1, 1, 1, None, None),
    ]


def test_configured_format_is_preferred_for_ambiguous_dates(spark):
    raw_df = arrivals(spark, [("05/01/2024", None), ("12/11/2024", None)])
    for configured, alternative in (("D/M/Y", "M/D/Y"), ("M/D/Y", "D/M/Y")):
        report = detect_formats(
            raw_df, EncounterRules(date_formats=[configured])
        ).dropna(subset="choice")
        assert collect_sorted(report, "format", "rival") == [(configured, alternative)]


def test_fully_covered_domain_ranks_above_superset_domain(spark):
    domains = {"Urgency": "123", "Shift": "123", "Ward": "123456789"}
    entries = [
        (0, name, code, None) for name, codes in domains.items() for code in codes
    ]
    lookups = Lookups(
        make_df(spark, "code_dictionary", entries), make_df(spark, "facility_list", [])
    )
    rows = [
        ("01", 1, "a long note"),
        ("2.000", 2, "NA"),
        (" 3", 3, "9"),
        ("X", None, None),
    ]
    raw_df = spark.createDataFrame(
        rows, "`urgency.code` string, value int, note string"
    )
    best_matches_df = match_code_domains(raw_df, lookups).where("place = 1")
    assert collect_sorted(
        best_matches_df,
        "column_name",
        "lookup_name",
        "filled",
        "listed",
        "listed_exactly",
    ) == [
        ("note", "Ward", 2, 1, 1),
        ("urgency.code", "Urgency", 4, 3, 1),
        ("value", "Shift", 3, 3, 3),
    ]


def test_transfer_labels_change_only_with_strong_evidence(spark, lookups):
    # Patient counts per separation code: (moved to another facility, did not move).
    counts_by_code = {
        "1": (20, 5),
        "2": (1, 1),
        TRANSFERRED: (0, 40),
        "12": (0, 2),
        "13": (9, 1),
    }
    outcomes = [
        (code, n < num_moved)
        for code, (num_moved, num_stayed) in counts_by_code.items()
        for n in range(num_moved + num_stayed)
    ]
    rows = [visit(ppn, 0, "A", code) for ppn, (code, _) in enumerate(outcomes)]
    rows += [
        visit(ppn, 23 if moved else 24, "C", None)
        for ppn, (_, moved) in enumerate(outcomes)
    ]
    rows += [
        visit(PLACEHOLDER_PPN, hour, "AC"[hour % 2], COMPLETED) for hour in range(40)
    ]
    report = suggest_transfer_modes(Visits(episodes(spark, rows), lookups))
    assert dict(collect_sorted(report, SEPARATION, "suggested")) == {
        TERMINAL_SEPARATIONS[0]: True,
        TERMINAL_SEPARATIONS[1]: False,
        **dict(zip(TRANSFER_SEPARATIONS, [False, True, True])),
    }


def test_standard_source_matches_defaults_plus_one_transfer_label(
    spark, data_dir, tmp_path
):
    settings = onboard_source(read_visits(spark, data_dir), str(tmp_path))
    assert (settings.mappings, settings.numeric_codes) == (list(CODED_COLUMNS), [])
    assert settings.doubts == []
    assert list(map(set, settings.rules.formats)) == list(
        map(set, EncounterRules().formats)
    )
    assert set(settings.rules.transfer_modes) == {
        *TRANSFER_SEPARATIONS,
        LOWER_CASE_TRANSFER,
    }


def test_keeps_defaults_and_warns_when_settings_cannot_be_inferred(
    spark, lookups, tmp_path
):
    raw_df = episodes(spark, []).drop("mode_of_separation")
    settings = onboard_source(Visits(raw_df, lookups), str(tmp_path))
    assert (settings.rules, settings.mappings) == (
        EncounterRules(),
        list(CODED_COLUMNS),
    )
    assert {
        "No known format reads arrival_date.",
        "No code list explains triage_category.",
        "No column stands for mode_of_separation; name one with --map.",
        "Transfers can't be judged without separation and facility.",
    } <= set(settings.doubts)


def test_most_populated_facility_column_is_mapped_as_visit_facility(
    spark, lookups, tmp_path
):
    raw_df = episodes(spark, [visit(ppn, 0) for ppn in range(9)])
    raw_df = raw_df.withColumnRenamed("facility_identifier", "site")
    raw_df = raw_df.withColumn(
        "sent_from", when(col("ppn") < 6, made_up.FACILITIES[2][0])
    )
    settings = onboard_source(Visits(raw_df, lookups), str(tmp_path))
    assert (
        CodedColumn("site", "Facility", "facility_identifier_chr") in settings.mappings
    )
    assert settings.rules.transfer_modes == EncounterRules().transfer_modes
