"""Tests for reading extract files. Contents are synthetic, and some are deliberately corrupted."""

import gzip

import pytest

from tests.made_up import collect_sorted
from visitweave import cli
from visitweave.schema import REQUIRED_COLUMNS, SEPARATION
from visitweave.sources.extracts import parse_lines, read_lines
from visitweave.sources.tables import read_table
from visitweave.streaming.extract_files import ExtractFiles

HEADER = ",".join(REQUIRED_COLUMNS)
RECORD = "7,0012,1/1/2024,8:00:00,,,,,A,,,078.90,900000000000000017"


def test_lines_are_numbered_by_file_name_and_position(spark, tmp_path):
    input_dir = tmp_path / "in box"
    (input_dir / "b+c").mkdir(parents=True)
    (input_dir / "b+c" / "50% done.csv").write_bytes(b"three\r\nfour")
    (input_dir / "a.csv.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    assert collect_sorted(read_lines(spark, str(input_dir))) == [
        (1, "a.csv.gz", "one"),
        (2, "a.csv.gz", "two"),
        (3, "b+c/50% done.csv", "three"),
        (4, "b+c/50% done.csv", "four"),
    ]


def test_parse_lines_gives_same_result_without_broadcast(spark, odd_dir, hot_keys):
    lines_df = read_table(spark, odd_dir, "extract_lines")
    assert collect_sorted(
        parse_lines(lines_df, max_broadcast_files=0)
    ) == collect_sorted(parse_lines(lines_df))


@pytest.fixture
def own_columns(tmp_path):
    """Return an input directory with a renamed and an extra coded column, and its CLI options."""
    header = "second_triage," + HEADER.replace("mode_of_separation", "Outcome")
    lines = [
        header,
        "2,1,5,1/1/2024,8:00:00,,,11,,A,,,,",
        "1,2,5,2/1/2024,2:00:00,,,10,,B",
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "own.csv").write_text("\n".join(lines))
    (tmp_path / "in" / "standard.csv").write_text(f"{HEADER}\n{RECORD}")
    options = ["--output", str(tmp_path / "out")]
    options += ["--map", "outcome", "Mode of Separation (ED)", SEPARATION]
    options += ["--map", "second_triage", "Triage Category", "second_triage_chr"]
    return str(tmp_path / "in"), options


def test_stream_reads_custom_columns_and_rejects_restart_with_different_options(
    spark, tmp_path, own_columns, capsys
):
    landing_dir, options = own_columns
    command = ["stream", "extract-files", "--landing", landing_dir, *options]
    cli.main([*command, "--pad-short-rows"])
    saved_df = ExtractFiles(spark, str(tmp_path / "out")).episodes.read()
    assert collect_sorted(saved_df, "outcome", "second_triage") == [
        ("10", "1"),
        ("11", "2"),
    ]

    with pytest.raises(SystemExit):
        cli.main(command)
    assert "built with other reading" in capsys.readouterr().err
