"""End-to-end tests of the main job on file input, via the library API and the CLI."""

import csv
import random

import pytest

from tests import made_up
from tests.made_up import at, override_conf, visit
from visitweave import cli
from visitweave.schema import (
    EPISODE_COLUMNS,
)


def write_csv(path, header, rows, encoding="utf-8", line_terminator="\r\n"):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_terminator).writerows([header, *rows])
    return str(path)


def write_visits(path, visits, columns=EPISODE_COLUMNS, line_terminator="\r\n"):
    header = [name.replace("_", " ").title() for name in columns]
    rows = ([row.get(name) for name in columns] for row in visits)
    return write_csv(path, header, rows, "utf-8-sig", line_terminator)


@pytest.fixture
def lists(tmp_path):
    header = ["DomainItemName", "DomainValueCode", "DomainValueDescriptiveTerm"]
    return (
        write_csv(tmp_path / "dictionary.csv", header, made_up.DICTIONARY),
        write_csv(tmp_path / "facilities.csv", ["start", "label"], made_up.FACILITIES),
    )


def test_cli_writes_query_result(spark, odd_dir, tmp_path):
    cli.main(["query", "parse_arrival", "--data", odd_dir, "--output", str(tmp_path)])
    assert spark.read.parquet(str(tmp_path)).count() == len(
        made_up.generate_edge_case_visits()
    )


def test_cli_reports_missing_required_columns(spark, lists, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(
            ["quarantine", "--episodes", lists[1], "--output", str(tmp_path / "out")]
        )
    assert "Required columns missing" in capsys.readouterr().err
