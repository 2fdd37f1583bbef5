"""Tests for the output files written by the publishing jobs."""

import csv
from pathlib import Path

import pyarrow.parquet as pq

from tests.made_up import episodes, collect_sorted, visit
from visitweave.plans.quarantine import quarantine_episodes
from visitweave.sources.tables import read_table


def list_subdirectories(path):
    return sorted(entry.name for entry in path.iterdir() if entry.is_dir())


def test_quarantine_writes_unmodified_rows_partitioned_by_reason(spark, tmp_path):
    rows = [visit(1, 0), visit(1, 0, " B "), visit(None, 0), visit(1, None)]
    raw_df = episodes(spark, [*rows, visit(1, 0, arrival_time=" NA")])
    quarantined_df = quarantine_episodes(raw_df, str(tmp_path))
    reasons = ["bad_arrival", "duplicate", "missing_arrival", "no_patient"]
    assert list_subdirectories(tmp_path) == [f"reason={reason}" for reason in reasons]
    assert collect_sorted(quarantined_df, *raw_df.columns) == collect_sorted(raw_df)[1:]
