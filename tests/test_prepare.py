"""Tests for code lookups and deduplication during episode preparation."""

import pytest
from pyspark.sql.functions import desc, lit

from tests.made_up import (
    episodes,
    make_df,
    generate_edge_case_visits,
    collect_sorted,
    visit,
)
from visitweave import Lookups
from visitweave.operators.prepare import prepare_episodes
from visitweave.schema import FACILITY, LABEL_COLUMNS, SEPARATION, MissingColumnsError
from visitweave.sources.tables import read_table


def test_lookup_uses_first_entry_and_matches_null_codes(spark, lookups):
    raw_df = episodes(
        spark,
        [
            visit(1, 0, " A\t", mode_of_arrival="9", triage_category="03"),
            visit(
                2,
                0,
                "Z",
                mode_of_arrival="1",
                triage_category="9",
                ed_source_of_referral="1",
            ),
        ],
    )
    label_columns = (
        "referral_source_chr",
        "mode_of_arrival_chr",
        "triage_chr",
        FACILITY,
        SEPARATION,
    )
    assert collect_sorted(prepare_episodes(raw_df, lookups), "ppn", *label_columns) == [
        (1, "Not recorded", None, None, "Alder", "Departed: Treatment completed"),
        (2, "Own decision", "On foot", None, None, "Departed: Treatment completed"),
    ]


def test_domain_codes_are_deduplicated(lookups):
    assert collect_sorted(lookups.domain("Mode of Arrival")) == [
        ("1", "On foot"),
        ("9", None),
    ]


def test_conflicting_lookup_entries_are_flagged(lookups):
    assert collect_sorted(
        lookups.entries().where("conflicting"), "lookup_name", "code", "entries"
    ) == [
        ("Facility", "A", 2),
        ("Mode of Arrival", "9", 2),
        ("Mode of Separation (ED)", "10", 2),
    ]


def test_join_fallback_matches_broadcast_lookup(spark, lookups, empty_dir, hot_keys):
    lookup_dfs = (
        read_table(spark, empty_dir, name)
        for name in ("code_dictionary", "facility_list")
    )
    raw_df = episodes(spark, generate_edge_case_visits())
    joined_df = prepare_episodes(raw_df, Lookups(*lookup_dfs, max_broadcast_codes=3))
    broadcast_df = prepare_episodes(raw_df, lookups)
    assert joined_df.columns == broadcast_df.columns
    columns = ("source_row", *LABEL_COLUMNS)
    assert collect_sorted(joined_df, *columns) == collect_sorted(broadcast_df, *columns)


def test_numeric_code_columns_match_by_numeric_value(spark, empty_dir):
    triage_entries = [
        (1, "Triage Category", "03", "Pressing"),
        (2, "Triage Category", "3", "Too late"),
    ]
    dictionary_df = make_df(
        spark,
        "code_dictionary",
        [*triage_entries, (3, "Mode of Arrival", "3", "On foot")],
    )
    facilities_df = read_table(spark, empty_dir, "facility_list")
    codes = ["3", "3.0", "003", "30", "3.5"]
    rows = [
        visit(n, 0, triage_category=code, mode_of_arrival=code)
        for n, code in enumerate(codes)
    ]
    numeric_lookups = Lookups(
        dictionary_df, facilities_df, numeric_codes=["triage_category"]
    )
    prepared_df = prepare_episodes(episodes(spark, rows), numeric_lookups)
    assert collect_sorted(
        prepared_df, "triage_category", "triage_chr", "mode_of_arrival_chr"
    ) == [
        ("003", "Pressing", None),
        ("3", "Pressing", "On foot"),
        ("3.0", "Pressing", None),
        ("3.5", None, None),
        ("30", None, None),
    ]


def test_deduplication_keeps_first_record_and_treats_nulls_as_equal(spark, lookups):
    reformatted_duplicate = visit(1, 0, "B") | {
        "arrival_date": "1JAN24",
        "arrival_time": "0:00:00",
    }
    rows = [
        visit(1, 0),
        reformatted_duplicate,
        *[visit(1, None)] * 2,
        *[visit(None, 0)] * 2,
    ]
    deduplicated_df = prepare_episodes(
        episodes(spark, rows).orderBy(desc("source_row")), lookups
    )
    assert collect_sorted(deduplicated_df, "source_row") == [(1,), (3,), (5,)]


def test_extra_columns_pass_through_and_numeric_codes_are_cast_to_string(
    spark, lookups
):
    raw_df = episodes(spark, [visit(1, 0)]).withColumns(
        {"ed_diagnosis_code_sct": lit(900000000000000017), "bed.bay": lit(" 7 ")}
    )
    row = prepare_episodes(raw_df, lookups).first()
    assert (row.ed_diagnosis_code_sct, row["bed.bay"]) == ("900000000000000017", "7")


def test_error_lists_missing_required_columns(spark, lookups):
    raw_df = episodes(spark, [visit(1, 0)]).drop(
        "arrival_time", "facility_type", "text_dx"
    )
    with pytest.raises(MissingColumnsError, match=": arrival_time, facility_type\\."):
        prepare_episodes(raw_df, lookups)
