"""Tests for assigning patients to batches, resuming runs and merging sessions."""

import random
from collections import Counter, defaultdict

import pytest

from tests.made_up import episodes, collect_sorted, visit
from visitweave import EncounterRules, Visits
from visitweave.operators.batches import (
    assign_balanced_batches,
    assign_consecutive_batches,
    hashed_batch,
)
from visitweave.plans.batch_runs import (
    BatchRunError,
    combine_sessions,
    read_batches,
    run_batches,
)


@pytest.fixture
def visits(spark, lookups):
    raw_visits = [visit(ppn, hours) for hours in (0, 5, 50) for ppn in range(10, 0, -1)]
    return Visits(episodes(spark, raw_visits), lookups)


def test_consecutive_batches_follow_first_appearance(visits):
    batches = collect_sorted(
        assign_consecutive_batches(visits.raw, 3), "patient_no", "ppn", "batch_id"
    )
    assert [row[1:] for row in batches] == list(
        zip(range(10, 0, -1), [1] * 4 + [2] * 3 + [3] * 3)
    )


def test_single_record_is_assigned_to_first_batch(spark):
    assert collect_sorted(
        assign_consecutive_batches(episodes(spark, [visit(None, 0)]))
    ) == [(1, None, 1, 1)]


@pytest.mark.parametrize("batch_count", [1, 7, 500])
def test_balanced_batches_respect_size_bound_and_ignore_row_order(spark, batch_count):
    rng = random.Random(5)
    record_counts = {ppn: int(rng.paretovariate(1.2)) for ppn in range(300)} | {
        300: 900,
        None: 40,
    }
    raw_visits = [
        visit(ppn, 0) for ppn, count in record_counts.items() for _ in range(count)
    ]
    assignments = collect_sorted(
        assign_balanced_batches(episodes(spark, raw_visits), batch_count)
    )
    assert assignments == collect_sorted(
        assign_balanced_batches(episodes(spark, raw_visits[::-1]), batch_count)
    )

    del record_counts[None]
    assert {ppn: count for ppn, count, _ in assignments} == record_counts
    batches = defaultdict(list)
    for _, count, batch_id in assignments:
        batches[batch_id].append(count)
    assert set(batches) <= set(range(1, batch_count + 1))
    assert (
        max(sum(b) - max(b) for b in batches.values())
        <= sum(record_counts.values()) / batch_count
    )


def test_hashed_batches_are_roughly_uniform(spark):
    assignment_df = spark.range(4000).toDF("ppn").select(hashed_batch(4))
    batch_sizes = Counter(row[0] for row in assignment_df.collect())
    assert sorted(batch_sizes) == [1, 2, 3, 4]
    assert min(batch_sizes.values()) > 900


def test_resume_rejects_changed_settings_or_input(visits, tmp_path):
    run_batches(visits, str(tmp_path), 4, [1])
    with_changed_rules = Visits(
        visits.raw, visits.lookups, EncounterRules(episode_hours=6)
    )
    with_changed_input = Visits(visits.raw.where("ppn > 1"), visits.lookups)
    for resumed_visits, batch_count in [
        (visits, 5),
        (with_changed_rules, 4),
        (with_changed_input, 4),
    ]:
        with pytest.raises(BatchRunError, match="can't be mixed"):
            run_batches(resumed_visits, str(tmp_path), batch_count)


def test_resume_reuses_original_batch_assignment(spark, lookups, tmp_path):
    def make_visits(*ppns):
        return Visits(episodes(spark, [visit(ppn, 0) for ppn in ppns]), lookups)

    run_dir = str(tmp_path)
    visits = make_visits(1, 2, 3, 4)
    parity_assignment_df = visits.raw.selectExpr("ppn", "ppn % 2 + 1 AS batch_id")
    run_batches(visits, run_dir, 2, [1], assignment=parity_assignment_df)
    with pytest.raises(BatchRunError, match="differ in episodes"):
        run_batches(make_visits(4, 3, 2, 1), run_dir, 2)
    with pytest.raises(BatchRunError, match="differ in assignment"):
        run_batches(
            visits, run_dir, 2, assignment=assign_consecutive_batches(visits.raw, 2)
        )
    run_batches(visits, run_dir, 2)
    saved_df = read_batches(spark, run_dir)
    assert collect_sorted(saved_df, "ppn", "batch_id") == [
        (1, 2),
        (2, 1),
        (3, 2),
        (4, 1),
    ]


def test_combine_sessions_requires_all_batches_including_empty(spark, visits, tmp_path):
    session_dirs = [str(tmp_path / "a"), str(tmp_path / "b")]
    output_dir = str(tmp_path / "merged")
    run_batches(visits, session_dirs[0], 20, [1, *range(3, 13)])
    run_batches(visits, session_dirs[1], 20, range(8, 21))
    with pytest.raises(BatchRunError, match=r"batches \[2\]"):
        combine_sessions(spark, session_dirs, output_dir)

    run_batches(visits, session_dirs[0], 20, [2])
    row_counts = Counter(
        collect_sorted(
            combine_sessions(spark, session_dirs, output_dir), "ppn", "session_no"
        )
    )
    assert row_counts == {(ppn, 1 if ppn > 6 else 2): 3 for ppn in range(1, 11)}
