"""Tests for data skipping: a single-patient batch reads only that patient's files in each table."""

from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.made_up import (
    TRANSFERRED,
    at,
    episodes,
    make_df,
    assign_row_ids,
    collect_sorted,
    update,
    visit,
)
from tests.test_streaming import deliver, folder
from visitweave import Lookups, Visits
from visitweave.plans import refresh
from visitweave.sources import versioned
from visitweave.sources.tables import read_table
from visitweave.streaming.alerts import OverdueTransfers
from visitweave.streaming.episodes import Encounters, OverlapEncounters

__all__ = ["deliver", "folder"]

# Patient n has record numbers 99 + 2n and 100 + 2n.
STORED_VISITS = assign_row_ids(
    visit(ppn, hours) for ppn in range(1, 101) for hours in (0, 20)
)


@contextmanager
def unreadable_unless(tables, column, value):
    """Temporarily corrupt every Parquet file whose `column` does not contain `value`."""
    files = [file for table in tables for file in Path(table).rglob("*.parquet")]
    values_by_file = {
        file: pq.ParquetFile(file).read()[column].to_pylist() for file in files
    }
    unmatched_files = [file for file in files if value not in values_by_file[file]]
    assert len(unmatched_files) >= 0.9 * len(files) > 0
    original_contents = {file: file.read_bytes() for file in unmatched_files}
    for file in unmatched_files:
        file.write_bytes(bytes(len(original_contents[file])))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


@pytest.mark.parametrize("kind", [Encounters, OverlapEncounters])
def test_stream_skips_files_of_unaffected_patients(
    spark, folder, lookups, deliver, kind
):
    job = (
        Encounters(spark, folder, lookups)
        if kind is Encounters
        else kind(spark, folder)
    )
    deliver(job, STORED_VISITS)
    with unreadable_unless([f"{folder}/outlines", f"{folder}/encounters"], "ppn", 7):
        deliver(job, [visit(7, 10, source_row=999)])
    encounter_sizes = collect_sorted(job.current(), "ppn", "max_episodes")
    assert encounter_sizes == sorted(
        [(7, 3), *((ppn, 1) for ppn in [*range(1, 101)] * 2 if ppn != 7)]
    )


def test_refresh_skips_files_of_unaffected_patients_and_records(
    spark, lookups, tmp_path
):
    refresh.initialize_refresh(
        Visits(episodes(spark, STORED_VISITS), lookups), str(tmp_path)
    )
    updates_df = make_df(
        spark, "episode_updates", [update(1, "upsert", 114, visit(7, 10))]
    )
    with (
        unreadable_unless([tmp_path / "reports"], "ppn", 7),
        unreadable_unless([tmp_path / "originals"], "project_recnum", 114),
        unreadable_unless([tmp_path / "data"], "ppn", None),
    ):
        result_df = refresh.apply_delivery(updates_df, str(tmp_path), lookups)
    assert result_df.count() == len(STORED_VISITS)
    regrouped = collect_sorted(result_df.where("regrouped"), "arrival_dtg", "enctr_id")
    assert regrouped == [(at(0), "721"), (at(10), "721")]


def test_large_batch_falls_back_to_join(
    spark, lookups, tmp_path, monkeypatch, hot_keys
):
    monkeypatch.setattr(versioned, "MAX_LISTED_VALUES", 1)
    monkeypatch.setattr(refresh, "MAX_BROADCAST_CHANGES", 1)
    updates = [update(1, "upsert", 102, visit(1, 10)), update(2, "delete", 103)]
    visits = Visits(episodes(spark, STORED_VISITS[:6]), lookups)
    updates_df = make_df(spark, "episode_updates", updates)
    result_df = refresh.refresh_encounters(visits, updates_df, str(tmp_path))
    assert [enctr_id for (enctr_id,) in collect_sorted(result_df, "enctr_id")] == [
        "121",
        "121",
        "211",
        "311",
        "312",
    ]


def test_cluster_key_filter_is_pushed_down_to_scan(spark, tmp_path, capsys):
    table = versioned.VersionedTable(spark, str(tmp_path), cluster_by="ppn")
    table.write(0, episodes(spark, [*STORED_VISITS, visit(None, 0)]))
    filtered_df = table.read(near=episodes(spark, [visit(7, 0), visit(None, 0)]))
    assert collect_sorted(filtered_df, "ppn") == [(7,), (7,), (None,)]
    filtered_df.explain("formatted")
    pushed_filters = (
        capsys.readouterr().out.partition("PushedFilters:")[2].splitlines()[0]
    )
    assert "Or(EqualTo(ppn,7),IsNull(ppn))" in pushed_filters


def test_restart_with_different_lookups_is_rejected(
    spark, folder, lookups, empty_dir, deliver
):
    deliver(Encounters(spark, folder, lookups), STORED_VISITS[:2])
    relabelled_df = read_table(spark, empty_dir, "facility_list").withColumn(
        "facility_label", lit("X")
    )
    changed_lookups = Lookups(
        read_table(spark, empty_dir, "code_dictionary"), relabelled_df
    )
    with pytest.raises(ValueError, match="other code_lists"):
        deliver(Encounters(spark, folder, changed_lookups), STORED_VISITS[2:4])


def test_alerts_are_raised_on_event_time_and_withdrawn_by_late_data(
    spark, folder, lookups, deliver
):
    job = OverdueTransfers(spark, folder, lookups)
    rows = assign_row_ids(
        [
            *(
                visit(ppn, hours, "A", TRANSFERRED)
                for ppn, hours in enumerate([0, 0, 5, 5], 1)
            ),
            *(visit(9, 24), visit(4, 6, "B")),
            *(visit(1, 23, "B"), visit(2, 3, "A"), visit(9, 29)),
        ]
    )
    assert deliver(job, rows[:4]).isEmpty()
    assert collect_sorted(deliver(job, rows[4:6], stop="before"), "ppn") == [(1,), (2,)]
    open_alerts_df = deliver(job, rows[6:], stop="after")
    assert collect_sorted(open_alerts_df, "ppn", "due_at") == [(2, at(24)), (3, at(29))]
    assert collect_sorted(job.notices(), "delivery", "ppn", "notice") == [
        (1, 1, "raised"),
        (1, 2, "raised"),
        (2, 1, "withdrawn"),
        (2, 3, "raised"),
    ]
