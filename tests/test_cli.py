"""Each CLI subcommand runs its job and writes output to the path it reports."""

from pathlib import Path

import pytest

from tests.made_up import collect_sorted
from visitweave import cli
from visitweave.plans.refresh import read_merged

LOOKUP_ARGS = "--dictionary {data}/code_dictionary.parquet --facilities {data}/facility_list.parquet"
EPISODE_ARGS = "--format parquet --episodes {data}/ed_episodes.parquet"
UPDATE_ARGS = "--updates {data}/episode_updates.parquet"


def run(command, **paths):
    cli.main([arg.format(**paths) for arg in command.split()])


@pytest.mark.parametrize(
    ("line", "files"),
    [
        (f"merge {EPISODE_ARGS} {UPDATE_ARGS}", "episodes/*.parquet"),
        (f"refresh {EPISODE_ARGS} {LOOKUP_ARGS} {UPDATE_ARGS}", "commits/*1-changes-*"),
        (f"quarantine {EPISODE_ARGS}", "reason=duplicate/*.parquet"),
        (f"publish {EPISODE_ARGS} {LOOKUP_ARGS}", "start_year=2024/*.parquet"),
        (
            f"export {EPISODE_ARGS} {LOOKUP_ARGS} --cohort {{data}}/study_cohort.parquet",
            "extract=*/*.csv",
        ),
    ],
    ids=lambda value: value.split()[0],
)
def test_subcommand_writes_output_to_reported_path(
    spark, odd_dir, tmp_path, capsys, line, files
):
    run(line + " --output {out}", data=odd_dir, out=tmp_path)
    reported_path = Path(capsys.readouterr().out.split()[-1])
    assert reported_path.is_relative_to(tmp_path) and list(reported_path.glob(files))


def test_combines_two_sessions(spark, odd_dir, tmp_path):
    for session_args in ("--last 1 --output {out}/a", "--first 2 --output {out}/b"):
        run(
            f"batches {EPISODE_ARGS} {LOOKUP_ARGS} --batch-count 3 {session_args}",
            data=odd_dir,
            out=tmp_path,
        )
    run("combine {out}/a {out}/b --output {out}/all", out=tmp_path)
    merged_df = spark.read.parquet(str(tmp_path / "all")).select(
        "batch_id", "session_no"
    )
    assert sorted(merged_df.distinct().collect()) == [(1, 1), (2, 2), (3, 2)]


def test_repeated_merge_matches_history_snapshot(spark, odd_dir, tmp_path):
    commands = [
        f"merge {EPISODE_ARGS} {UPDATE_ARGS} --output {{out}}/once",
        f"merge --episodes {{out}}/once {UPDATE_ARGS} --output {{out}}/twice",
        f"history {EPISODE_ARGS} {UPDATE_ARGS} --output {{out}}/history",
        "rewind --history {out}/history --to 2030-01-01 --output {out}/rewound",
    ]
    for command in commands:
        run(command, data=odd_dir, out=tmp_path)
    merged_df = read_merged(spark, f"{tmp_path}/twice").rows
    snapshot_df = spark.read.parquet(f"{tmp_path}/rewound")
    assert collect_sorted(merged_df) == collect_sorted(snapshot_df, *merged_df.columns)


def test_release_reads_secret_from_environment(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setenv("VISITWEAVE_RELEASE_SECRET", "a secret made up for the test")
    output_args = "--output {out}/rows --key {out}/key"
    run(
        f"release {EPISODE_ARGS} {LOOKUP_ARGS} {output_args}",
        data=odd_dir,
        out=tmp_path,
    )
    assert list(tmp_path.glob("rows/*.parquet")) and list(
        tmp_path.glob("key/*.parquet")
    )
