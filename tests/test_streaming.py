"""Tests that streaming jobs match batch results across micro-batch boundaries and restarts."""

import random
import re
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.made_up import (
    TRANSFERRED,
    at,
    episodes,
    assign_row_ids,
    generate_edge_case_visits,
    collect_sorted,
    table,
    update,
    visit,
)
from visitweave import EncounterRules, TransferRule, Visits, cli
from visitweave.functions.clinical import TRANSFER_SEPARATIONS
from visitweave.operators.encounters import summarise_timeline_encounters
from visitweave.operators.prepare import is_valid, prepare_episodes
from visitweave.schema import FACILITY, PLACEHOLDER_PPN, REQUIRED_COLUMNS, SEPARATION
from visitweave.sources import versioned
from visitweave.streaming import episodes as jobs
from visitweave.streaming.deliveries import (
    EPISODE_SCHEMA,
    UPDATE_SCHEMA,
    read_parquet_stream,
)
from visitweave.streaming.extract_files import ExtractFiles
from visitweave.streaming.outlines import (
    build_encounters_from_outlines,
    build_outline,
    outline_time_bucket,
)
from visitweave.streaming.update_feed import LatestRecords, ReportingDelay

VISITS = generate_edge_case_visits()
SCHEMAS = {"ed_episodes": EPISODE_SCHEMA, "episode_updates": UPDATE_SCHEMA}


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that writes rows to the landing directory and runs a job on them.

    Pass `stop` to inject a failure "before" or "after" the output commit, then restart the job.
    """
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    original_commit = versioned.write_note

    def run(job, rows, name="ed_episodes", stop=None):
        def failing_commit(session, path, text):
            is_output = path.startswith(job.output.path)
            if stop == "after" or not is_output:
                original_commit(session, path, text)
            if is_output:
                raise OSError("stopped")

        pq.write_table(
            table(name, rows),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )
        stream_df = read_parquet_stream(spark, str(landing_dir), SCHEMAS[name])
        if stop:
            expect_failure = pytest.raises(StreamingQueryException, match="stopped")
            with monkeypatch.context() as patch, expect_failure:
                patch.setattr(versioned, "write_note", failing_commit)
                job.catch_up(stream_df)
        job.catch_up(stream_df)
        return job.current()

    return run


@pytest.fixture
def deliver_all(deliver):
    def run(job):
        deliver(job, VISITS[:500])
        deliver(job, VISITS[500:900], stop="before")
        return deliver(job, VISITS[900:], stop="after")

    return run


@pytest.fixture
def valid(spark, lookups):
    prepared_df = prepare_episodes(episodes(spark, VISITS), lookups)
    return prepared_df.where(is_valid()).orderBy("arrival_dtg").collect()


@pytest.mark.parametrize("max_broadcast_keys", [0, 10_000])
def test_prepared_episodes(spark, folder, lookups, deliver_all, max_broadcast_keys):
    job = jobs.PreparedEpisodes(spark, folder, lookups)
    job.max_broadcast_keys = max_broadcast_keys
    assert collect_sorted(deliver_all(job)) == collect_sorted(
        prepare_episodes(episodes(spark, VISITS), lookups)
    )


def test_overlap_encounters(spark, folder, lookups, deliver_all):
    rules = EncounterRules(transfer_rule=TransferRule.OFF)
    visits = Visits(episodes(spark, VISITS), lookups, rules)
    expected_df = summarise_timeline_encounters(visits.encounters()).drop("enctr")
    assert collect_sorted(
        deliver_all(jobs.OverlapEncounters(spark, folder))
    ) == collect_sorted(expected_df)


def test_encounters_match_batch_result_after_each_micro_batch(
    spark, folder, lookups, deliver, either_route
):
    job = jobs.Encounters(spark, folder, lookups)
    for start, end, stop in [(0, 700, None), (700, 1200, "before"), (1200, 1203, None)]:
        output_df = deliver(job, VISITS[start:end], stop=stop)
        expected_df = summarise_timeline_encounters(
            Visits(episodes(spark, VISITS[:end]), lookups).encounters()
        )
        assert collect_sorted(output_df, *expected_df.columns) == collect_sorted(
            expected_df
        )


@pytest.mark.parametrize(
    "limits", [(12, 24), (48, 60), (48, 17), (6, 48, "documented")]
)
def test_outlines_produce_same_encounters_as_full_visits(spark, lookups, limits):
    rng = random.Random(1)
    rules = EncounterRules(*limits)
    burst_visits = [
        visit(500 + ppn, hours, "AB"[n % 2], rng.choice([TRANSFERRED] * 9 + ["10"]))
        for ppn in range(60)
        for n, hours in enumerate(
            [-900, -55 if ppn % 2 else -18, *range(1, rng.randrange(2, 12))]
        )
    ]
    rows = [row | {"source_row": n} for n, row in enumerate([*VISITS, *burst_visits])]
    visits = Visits(episodes(spark, rows), lookups, rules)
    labelled_df = visits.episodes(SEPARATION, FACILITY)
    outline_df = build_outline(
        labelled_df.withColumn("slot", outline_time_bucket(rules)), rules
    )
    expected_df = summarise_timeline_encounters(visits.encounters())
    assert collect_sorted(
        build_encounters_from_outlines(outline_df, rules), *expected_df.columns
    ) == collect_sorted(expected_df)
    assert max(Counter(collect_sorted(outline_df, "ppn", "slot")).values()) == 5


def test_small_batch_prunes_month_partitions_and_rebuilds_only_its_time_bucket(
    spark, folder, lookups, deliver, monkeypatch, capsys
):
    job = jobs.Encounters(spark, folder, lookups)
    deliver(job, assign_row_ids(visit(PLACEHOLDER_PPN, hour) for hour in range(3000)))
    original_write = versioned.VersionedTable.write

    def explain_and_write(self, version, rows):
        rows.explain("formatted")
        original_write(self, version, rows)

    monkeypatch.setattr(versioned.VersionedTable, "write", explain_and_write)
    output_df = deliver(job, [visit(PLACEHOLDER_PPN, 1000.5, source_row=9999)])
    plans = capsys.readouterr().out
    february_partition = 12 * 2024 + 1
    partition_filters = re.findall(r"/episodes/data/0+-.*\n(.*)", plans)
    assert partition_filters
    assert all(
        re.match(rf"PartitionFilters: .* = {february_partition}\)", line)
        for line in partition_filters
    )
    assert job.table("outlines").written_by(1).count() == 5
    assert collect_sorted(output_df, "max_episodes", "first_row", "last_row") == [
        (3001, 1, 3000)
    ]


def test_restart_with_different_rules_is_rejected(spark, folder, deliver):
    deliver(jobs.OverlapEncounters(spark, folder), VISITS[:2])
    with pytest.raises(ValueError, match="other episode_hours"):
        deliver(
            jobs.OverlapEncounters(spark, folder, EncounterRules(episode_hours=6)),
            VISITS[2:4],
        )


def test_transfer_matches(spark, folder, lookups, deliver_all, valid):
    def find_match(transfer):
        for candidate in valid:
            hours = (
                candidate.arrival_dtg - transfer.arrival_dtg
            ).total_seconds() / 3600
            is_different_facility = (
                len({transfer[FACILITY], candidate[FACILITY]} - {None}) == 2
            )
            if (
                candidate.ppn == transfer.ppn
                and is_different_facility
                and 0 < hours < 24
            ):
                return candidate.source_row, candidate[FACILITY], hours
        return None, None, None

    transfers = [row for row in valid if row[SEPARATION] in TRANSFER_SEPARATIONS]
    assert collect_sorted(
        deliver_all(jobs.TransferMatches(spark, folder, lookups))
    ) == sorted(
        (row.source_row, row.ppn, row.arrival_dtg, row[FACILITY], *find_match(row))
        for row in transfers
    )


def test_facility_load(spark, folder, lookups, deliver_all, valid):
    arrival_counts = Counter()
    urgent_counts = Counter()
    transfer_counts = Counter()
    for row in valid:
        latest_start = row.arrival_dtg.replace(
            hour=row.arrival_dtg.hour // 6 * 6, minute=0, second=0
        )
        for start in (latest_start, latest_start - timedelta(hours=6)):
            window = (row[FACILITY], start, start + timedelta(hours=12))
            arrival_counts[window] += 1
            urgent_counts[window] += row.triage_category in ("1", "2")
            transfer_counts[window] += row[SEPARATION] in TRANSFER_SEPARATIONS
    assert collect_sorted(
        deliver_all(jobs.FacilityLoad(spark, folder, lookups))
    ) == sorted(
        (*window, count, urgent_counts[window], transfer_counts[window])
        for window, count in arrival_counts.items()
        if window[0] is not None
    )


def test_stale_and_duplicate_updates_do_not_overwrite_latest_record(
    spark, folder, deliver
):
    invalid_updates = [update(6, "merge", 1), update(7, "upsert", None)]
    undated_visit = visit(8, None, " B", None)
    newer_updates = [
        update(3, "delete", 1, visit(9, 0)),
        update(5, "upsert", 2, undated_visit),
    ]
    stale_updates = [
        update(1, "upsert", 1, visit(9, 0)),
        update(4, "upsert", 2, visit(7, 0)),
    ]
    job = LatestRecords(spark, folder)
    deliver(job, newer_updates + invalid_updates, "episode_updates", stop="after")
    deliver(job, stale_updates + newer_updates, "episode_updates", stop="before")
    output_df = deliver(
        job,
        [update(8, "upsert", 3, visit(6, 2)), *invalid_updates] * 2,
        "episode_updates",
    )

    assert collect_sorted(output_df) == [
        (1, 3, 2, True, None, None, None, None),
        (2, 5, 2, False, 8, None, None, " B"),
        (3, 8, 1, False, 6, at(2), "10", "A"),
    ]
    assert collect_sorted(
        spark.read.parquet(f"{folder}/quarantine"), "update_seq", "reason"
    ) == [
        (6, "unknown_change_type"),
        (7, "no_record_number"),
    ]


def test_reporting_delays_are_bucketed_correctly_at_boundaries(
    spark, folder, lookups, deliver
):
    def make_update(seq, arrival_hours, facility="A", microseconds=0, change="upsert"):
        received_at = at(200) + timedelta(microseconds=microseconds)
        return update(
            seq,
            change,
            None,
            visit(1, arrival_hours, facility, received_at=received_at),
        )

    first = [
        make_update(1, 201),
        make_update(2, 200),
        make_update(3, 176),
        make_update(4, 176, "A2", 1),
    ]
    second = [
        make_update(5, 32),
        make_update(6, 32, "A", 900_000),
        make_update(7, None, "Z"),
    ]
    job = ReportingDelay(spark, folder, lookups)
    deliver(
        job,
        [*second, make_update(8, 0, change="delete")],
        "episode_updates",
        stop="after",
    )
    assert collect_sorted(deliver(job, first + second, "episode_updates")) == [
        (at(200).date(), "Alder", 6, 0, 1, 2, 2, 1, pytest.approx(168.00025)),
        (at(200).date(), None, 1, 1, 0, 0, 0, 0, None),
    ]


def test_job_with_output_but_no_checkpoint_fails_to_start(spark, folder, deliver):
    job = jobs.OverlapEncounters(spark, folder)
    job.output.write(0, spark.range(1).toDF("ppn"))
    with pytest.raises(ValueError, match="lost the record"):
        deliver(job, VISITS)


def test_landed_files_are_ingested_exactly_once(spark, folder, tmp_path):
    def write_extract(file_name, *ppns):
        records = [f"1,{ppn},1/1/2024,8:00:00" + "," * 9 for ppn in ppns]
        (tmp_path / "in" / file_name).write_text(
            "\n".join([",".join(REQUIRED_COLUMNS), *records])
        )

    def run_ingestion():
        cli.main(
            [
                "stream",
                "extract-files",
                "--landing",
                str(tmp_path / "in"),
                "--output",
                folder,
            ]
        )

    (tmp_path / "in").mkdir()
    write_extract("b.csv", 1, 2, "")
    write_extract("a.csv", 1, 1, "x")
    write_extract("c.csv")
    run_ingestion()
    write_extract("d.csv", 2, 3, "NA")
    run_ingestion()
    run_ingestion()

    job = ExtractFiles(spark, folder)
    assert collect_sorted(job.current()) == [
        ("a.csv", 1, 1, 1),
        ("b.csv", 2, 1, 0),
        ("d.csv", 1, 2, 0),
    ]
    ingested_rows = collect_sorted(job.table("episodes").read(), "source_row", "ppn")
    assert [ppn for _, ppn in ingested_rows] == [1, 2, None, 3]
    quarantined_df = job.table("quarantine").read()
    assert collect_sorted(quarantined_df, "file_name", "reason") == [
        ("a.csv", "bad_number")
    ]
