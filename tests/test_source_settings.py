"""Tests that custom labels, columns, domains, formats and CSV dialects give the same encounters."""

import csv
import io
import random
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from tests import made_up
from tests.made_up import at, episodes, make_df, collect_sorted, override_conf, visit
from visitweave import CodedColumn, EncounterRules, Lookups, Visits
from visitweave.functions.clinical import TERMINAL_SEPARATIONS, TRANSFER_SEPARATIONS
from visitweave.operators.link_steps import with_transfer_links
from visitweave.operators.prepare import prepare_episodes
from visitweave.schema import SEPARATION, MissingColumnsError

MAPPINGS = [
    CodedColumn("outcome", "Own Mode of Separation (ED)", SEPARATION),
    CodedColumn("acuity", "Own Triage Category", "triage_chr"),
    CodedColumn("sent_from", "Facility", "sent_from_chr"),
]
CUSTOM_RULES = EncounterRules(
    transfer_modes=[f"Own {label}" for label in TRANSFER_SEPARATIONS],
    terminal_modes=[f"Own {label}" for label in TERMINAL_SEPARATIONS],
)


@pytest.fixture(scope="module")
def standard(spark, lookups):
    return Visits(episodes(spark, made_up.generate_edge_case_visits()), lookups)


@pytest.fixture(scope="module")
def reworded(spark, standard):
    """Return the standard visits with source-specific column names, domains and labels."""
    entries = [
        (n, domain and f"Own {domain}", code, label and f"Own {label}")
        for n, (domain, code, label) in enumerate(made_up.DICTIONARY)
    ]
    facilities = [(n, *entry) for n, entry in enumerate(made_up.FACILITIES)]
    lookup_dfs = make_df(spark, "code_dictionary", entries), make_df(
        spark, "facility_list", facilities
    )
    column_renames = {"mode_of_separation": "outcome", "triage_category": "acuity"}
    raw_df = standard.raw.withColumnsRenamed(column_renames).withColumn(
        "sent_from", lit(" C")
    )
    return Visits(raw_df, Lookups(*lookup_dfs, mappings=MAPPINGS), CUSTOM_RULES)


def test_custom_mappings_preserve_source_column_names_and_add_labels(reworded):
    prepared_df = prepare_episodes(reworded.raw, reworded.lookups).where("acuity = '1'")
    assert (
        "outcome" in prepared_df.columns
        and "mode_of_separation" not in prepared_df.columns
    )
    assert set(collect_sorted(prepared_df, "triage_chr", "sent_from_chr")) == {
        ("Own Triage 1", "Cèdre")
    }
    with pytest.raises(MissingColumnsError, match=": outcome, sent_from"):
        prepare_episodes(reworded.raw.drop("outcome", "sent_from"), reworded.lookups)


def test_only_configured_date_and_time_formats_are_parsed(spark, lookups):
    rules = EncounterRules(
        date_formats=["D Month Y", "DDMMYYYY", "YYYY-MM-DD", "Mon. D, (YY)"],
        time_formats=["H:M:S", "HHMM", "HhMM"],
    )
    cases = {
        ("5 January 2024", "8:30:07"): datetime(2024, 1, 5, 8, 30, 7),
        ("\t05 MAY 69 ", "0830"): datetime(1969, 5, 5, 8, 30),
        ("29022024", "23h59"): datetime(2024, 2, 29, 23, 59),
        ("2024-10-06", "0230"): datetime(2024, 10, 6, 2, 30),
        ("sep. 3, (68)", "0000"): datetime(2068, 9, 3),
        ("5 Janvier 2024", "0830"): None,
        ("29022023", "0830"): None,
        ("5012024", "0830"): None,
        ("05/01/2024", "0830"): None,
        ("sepx 3, (68)", "0830"): None,
        ("05012024", "2400"): None,
        ("05012024", "8:30"): None,
        (None, "0830"): None,
    }
    rows = (
        visit(n, 0, arrival_date=date, arrival_time=time)
        for n, (date, time) in enumerate(cases)
    )
    prepared_df = prepare_episodes(episodes(spark, rows), lookups, rules)
    assert collect_sorted(prepared_df, "ppn", "arrival_dtg") == list(
        enumerate(cases.values())
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"date_formats": ["D/M"]},
        {"date_formats": ["D M Mon Y"]},
        {"date_formats": []},
        {"time_formats": ["H"]},
        {"transfer_modes": "Transferred"},
    ],
)
def test_invalid_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        EncounterRules(**settings)
