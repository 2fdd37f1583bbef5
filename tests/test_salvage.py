"""Tests for repairing malformed CSV lines. All data is synthetic and deliberately corrupted."""

import csv
import io
import random
from tests.made_up import at, make_df, collect_sorted, write_tables
from visitweave.queries import sql
from visitweave.schema import EPISODE_COLUMNS
from visitweave.sources.salvage import salvage_lines

NOTE_INDEX = EPISODE_COLUMNS.index("text_dx")


def record(record_number, ppn=5, hours=0, note="fell, cut knee"):
    arrival, departure = (
        at(h).strftime("%d/%m/%Y %H:%M:%S").split() for h in (hours, hours + 3)
    )
    codes = [
        "1",
        "1",
        "11",
        "3",
        "AB"[record_number % 2],
        "N",
        "1",
        "S41.7",
        "",
        "40",
        "ICD10",
        "01",
    ]
    return [str(record_number), str(ppn), *arrival, *codes, "S41.7", note, *departure]


def format_csv_line(fields, separator=","):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator, lineterminator="").writerow(fields)
    return buffer.getvalue()


def assign_line_ids(files):
    lines = [(name, text) for name, texts in files.items() for text in texts]
    return [(line_id, *line) for line_id, line in enumerate(lines, 1)]


def test_each_corruption_type_has_expected_repair_outcome(spark):
    fields = record(1)
    header = format_csv_line(EPISODE_COLUMNS)
    valid_line = format_csv_line(fields)
    fields_with_quote = record(1, note='5" cut')
    cases = {
        format_csv_line(fields, ";"): ("mended", "separator", valid_line),
        format_csv_line(fields, "|"): ("mended", "separator", valid_line),
        valid_line.replace(",5,", ',"5,'): ("mended", "stray_quote", valid_line),
        ",".join(fields_with_quote): (
            "mended",
            "stray_quote",
            format_csv_line(fields_with_quote),
        ),
        "4.1E+10" + valid_line[1:]: ("mended", "record_number", valid_line[1:]),
        ",".join(fields): ("mended", "unquoted_note", valid_line),
        valid_line + ",,more": ("mended", "surplus_fields", valid_line),
        format_csv_line([*fields[:11], "S4"]): (
            "mended",
            "cut_short",
            format_csv_line(fields[:11]) + "," * 9,
        ),
        # The facility is the last field here, so it may itself be truncated.
        format_csv_line(fields[:9]): ("no_repair", None, None),
        format_csv_line(record(1, ppn="#REF!")): ("no_repair", None, None),
        format_csv_line([*fields[:2], "", *fields[2:]]): ("unconfirmed", None, None),
        format_csv_line([*fields[: NOTE_INDEX + 1], "", "", *fields[-2:]]): (
            "ambiguous",
            None,
            None,
        ),
        header: ("repeated_header", None, None),
    }
    quoted_header = f'\ufeff"{header}'
    short_header = format_csv_line(EPISODE_COLUMNS[1:])
    files = {
        "a": [header, valid_line, None, " ", *cases],
        "b": [quoted_header, valid_line],
        "c": [short_header, valid_line + ",never judged"],
    }
    cases[quoted_header] = "mended", "stray_quote", header
    cases[short_header] = "no_repair", None, None
    lines_df, log_df = salvage_lines(
        make_df(spark, "extract_lines", assign_line_ids(files))
    )

    actual = collect_sorted(log_df, "line_text", "outcome", "repair", "mended_text")
    assert actual == [(text, *cases[text]) for text in sorted(cases)]
    repairs = {text: repaired for text, (_, _, repaired) in cases.items() if repaired}
    assert collect_sorted(lines_df) == [
        (n, name, repairs.get(text, text)) for n, name, text in assign_line_ids(files)
    ]
