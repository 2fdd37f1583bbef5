"""Tests for update merging, incremental encounter refresh and the versioned table."""

import random
from dataclasses import replace

import pytest

from tests.made_up import at, episodes, make_df, collect_sorted, update, visit
from visitweave import EncounterRules, Visits
from visitweave.operators.updates import get_latest_updates
from visitweave.plans import refresh
from visitweave.plans.refresh import read_merged, refresh_encounters, run_merge
from visitweave.sources import versioned
from visitweave.sources.versioned import VersionedTable
from visitweave.storage import create_local_df

# Records 101 to 106. Record 104 duplicates the arrival of record 102, which links 101 and 103.
STORED_VISITS = [
    visit(1, 0),
    visit(1, 10),
    visit(1, 20),
    visit(1, 10),
    visit(2, 0),
    visit(3, 0),
]


def feed(spark, *updates):
    return make_df(spark, "episode_updates", updates)


def make_key_value_df(spark, **values):
    return create_local_df(
        spark, "key string, value int", key=[*values], value=[*values.values()]
    )


def test_interrupted_merge_can_be_retried(spark, tmp_path, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    merge_args = (
        episodes(spark, STORED_VISITS[:2]),
        feed(spark, update(1, "delete", 101)),
        str(tmp_path),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh.feed, "merge_updates", raise_interrupted)
        run_merge(*merge_args)
    assert read_merged(spark, str(tmp_path)) is None
    run_merge(*merge_args)
    assert collect_sorted(read_merged(spark, str(tmp_path)).rows, "project_recnum") == [
        (102,)
    ]


@pytest.mark.parametrize("order", [1, -1])
def test_late_updates_do_not_override_newer_upserts_or_deletes(spark, tmp_path, order):
    newer_df = feed(
        spark, update(9, "upsert", 101, visit(9, 0)), update(8, "delete", 102)
    )
    older_df = feed(spark, update(3, "upsert", 101), update(2, "upsert", 102))
    first_batch, second_batch = [newer_df, older_df][::order]
    run_merge(episodes(spark, STORED_VISITS[:3]), first_batch, str(tmp_path / "once"))
    first_merge = read_merged(spark, str(tmp_path / "once"))
    second_merge = run_merge(first_merge, second_batch, str(tmp_path / "twice"))
    assert collect_sorted(second_merge.rows, "project_recnum", "origin_row") == [
        (101, 9),
        (103, 3),
    ]
    assert collect_sorted(second_merge.decisions) == [(101, 9), (102, 8)]
    with pytest.raises(ValueError, match="which records were deleted"):
        run_merge(first_merge.rows, second_batch, str(tmp_path / "blind"))


def test_refresh_applies_successive_batches_and_is_idempotent(spark, lookups, tmp_path):
    visits = Visits(episodes(spark, STORED_VISITS), lookups)
    path = str(tmp_path / "encounters")
    columns = ("ppn", "arrival_dtg", "project_recnum", "enctr", "regrouped")

    first_batch = feed(
        spark, update(1, "delete", 102), update(2, "upsert", 105, visit(4, 0))
    )
    expected = [
        (1, at(0), 101, 1, True),
        (1, at(10), 104, 1, True),
        (1, at(20), 103, 1, True),
        (3, at(0), 106, 1, False),
        (4, at(0), 105, 1, True),
    ]
    for _ in range(2):
        assert (
            collect_sorted(refresh_encounters(visits, first_batch, path), *columns)
            == expected
        )

    second_batch = feed(spark, update(3, "delete", 104), update(4, "delete", 106))
    assert collect_sorted(refresh_encounters(visits, second_batch, path), *columns) == [
        (1, at(0), 101, 1, True),
        (1, at(20), 103, 2, True),
        (4, at(0), 105, 1, False),
    ]
    with pytest.raises(ValueError, match="other episodes"):
        refresh_encounters(
            replace(visits, raw=episodes(spark, STORED_VISITS[::-1])),
            second_batch,
            path,
        )
    with pytest.raises(ValueError, match="other episode_hours"):
        refresh_encounters(
            replace(visits, rules=EncounterRules(episode_hours=6)), second_batch, path
        )


@pytest.mark.parametrize("compact_every", [2, 20])
def test_versioned_table_supports_upserts_deletes_and_time_travel(
    spark, tmp_path, compact_every
):
    table = VersionedTable(spark, str(tmp_path), ["key"], compact_every)
    assert table.read() is None
    table.write(0, make_key_value_df(spark, a=0, b=0, c=0))
    table.write(
        1, make_key_value_df(spark, a=1), removed=make_key_value_df(spark, a=0, b=0)
    )
    table.write(1, make_key_value_df(spark, a=99))
    table.write(2, make_key_value_df(spark, d=2))
    table.write(3, make_key_value_df(spark, b=3), removed=make_key_value_df(spark, d=0))
    assert collect_sorted(table.read()) == [("a", 1, 1), ("b", 3, 3), ("c", 0, 0)]
    assert collect_sorted(table.read(before=2)) == [("a", 1, 1), ("c", 0, 0)]
    assert collect_sorted(table.written_by(2)) == [("d", 2)]


def test_appended_versions_are_compacted(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), compact_every=2, partition_by=["key"])
    for version in range(6):
        table.write(version, make_key_value_df(spark, a=version))
    table.write(6, make_key_value_df(spark, a=6).limit(0))
    assert collect_sorted(table.read(), "value") == [(version,) for version in range(6)]
    assert len(table.read().inputFiles()) == 2


def test_read_shuffles_only_changed_rows(spark, tmp_path, capsys):
    table = VersionedTable(spark, str(tmp_path), ["key"])
    table.write(0, make_key_value_df(spark, a=0, b=0))
    table.write(1, make_key_value_df(spark, a=1))
    table.read().explain()
    base_plan, _, delta_plan = capsys.readouterr().out.partition("Window")
    assert "BroadcastHashJoin" in base_plan and " Exchange " not in base_plan
    assert delta_plan.count("FileScan") == 1


def test_uncommitted_version_is_ignored(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.setattr(versioned, "write_note", lambda *_: None)
        table.write(0, make_key_value_df(spark, lost=0))
    table.write(0, make_key_value_df(spark, kept=0))
    assert collect_sorted(table.read(), "key") == [("kept",)]
