"""Tests for text cleaning, timestamp parsing and timestamp arithmetic."""

import csv
import random
from datetime import datetime

from pyspark.sql.functions import col
from visitweave.functions.text import clean_text
from visitweave.functions.times import (
    parse_day_first,
    add_seconds,
    seconds_between,
    timestamp_ntz_literal,
)
from visitweave.storage import create_local_df


def parse_timestamps(spark, pairs):
    dates, times = zip(*pairs)
    df = create_local_df(spark, "day string, time string", day=dates, time=times)
    result = parse_day_first(df, "day", "time", "moment").collect()
    return {(row.day, row.time): row.moment for row in result}


def applied(spark, func, texts):
    df = create_local_df(spark, "text string", text=texts)
    return [row[0] for row in df.select(func(col("text"))).collect()]


def test_supported_formats_parse_to_same_timestamp(spark):
    dates = ["05/01/2024", "5/1/2024", "5/01/24"]
    dates += ["5-Jan-2024", "05-jan-24", "05JAN2024", "\t5jAn24 "]
    times = ["08:03:09", "8:3:9", " 8:03:09\t"]
    timestamps = parse_timestamps(
        spark, [(day, time) for day in dates for time in times]
    )
    assert set(timestamps.values()) == {datetime(2024, 1, 5, 8, 3, 9)}


def test_parses_edge_case_years_leap_days_and_dst_transitions(spark):
    expected = {
        ("31/12/68", "23:59:59"): datetime(2068, 12, 31, 23, 59, 59),
        ("1/1/69", "0:0:0"): datetime(1969, 1, 1),
        ("29FEB00", "0:0:0"): datetime(2000, 2, 29),
        ("1/1/0024", "0:0:0"): datetime(24, 1, 1),
        ("10/10/1582", "0:0:0"): datetime(1582, 10, 10),
        ("6/10/2024", "2:30:00"): datetime(2024, 10, 6, 2, 30),
    }
    assert parse_timestamps(spark, list(expected)) == expected


def test_invalid_timestamps_parse_to_null(spark):
    dates = [
        None,
        "",
        "NA",
        "31/4/2024",
        "29/2/1900",
        "0/1/2024",
        "1/13/2024",
        "2024-01-05",
    ]
    dates += [
        "5/1/202",
        "5/1/20245",
        "5-1-2024",
        "5/Jan/2024",
        "5-Jan2024",
        "5-Foo-2024",
        "5anf24",
    ]
    dates += ["5 Jan 2024", "5/1/2024\n", "٥/١/٢٠٢٤", "5/1/2024\u00a0", "5January2024"]
    times = [None, "8:30", "24:00:00", "8:60:00", "8:30:60", "23:59:60"]
    times += ["8:30:00.5", "8:30:00Z", "::"]
    pairs = [(day, "8:30:00") for day in dates] + [("5/1/2024", time) for time in times]
    assert {
        pair for pair, timestamp in parse_timestamps(spark, pairs).items() if timestamp
    } == set()


def test_timestamp_arithmetic_ignores_dst(spark):
    start = timestamp_ntz_literal("2024-10-05 14:30:00")
    end = timestamp_ntz_literal("2024-10-06 14:30:00")
    row = (
        spark.range(1)
        .select(seconds_between(start, end), add_seconds(start, 43200))
        .first()
    )
    assert tuple(row) == (86400, datetime(2024, 10, 6, 2, 30))


def test_clean_text_only_trims_padding_and_nulls_missing_values(spark):
    texts = [" \t03 \t ", "a  b", " NA\t", "na", "\t", None, "\u00a0x\n"]
    df = create_local_df(spark, "`odd.name` string", **{"odd.name": texts})
    cleaned = [row[0] for row in clean_text(df).collect()]
    assert cleaned == ["03", "a  b", None, "na", None, None, "\u00a0x\n"]
