"""Tests that approximate queries and samples stay within their error bounds."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql.functions import col, concat, floor, lit, sqrt, when

from tests.duck import run_sql
from tests.made_up import episodes, collect_sorted, visit
from visitweave import Visits
from visitweave.queries import estimates, sql
from visitweave.queries.patients import sample_patients
from visitweave.reports import patients as patient_reports
from visitweave.sketches import patients, profile

RECORDS_SQL = sql.complete(
    "-- uses: decode_codes\nFROM cleaned_visits JOIN decode_codes USING (source_row)\n"
)


@pytest.fixture
def crowd(spark, lookups):
    """200,000 patients at one facility in January and at another in March; 50,000 are at both."""
    is_second_facility = col("id") >= 200_000
    raw_df = spark.range(400_000).select(
        col("id").alias("source_row"),
        when(is_second_facility, col("id") - 50_000).otherwise(col("id")).alias("ppn"),
        when(is_second_facility, "1/3/2024")
        .otherwise("1/1/2024")
        .alias("arrival_date"),
        lit("8:00:00").alias("arrival_time"),
        when(is_second_facility, "C").otherwise("A").alias("facility_identifier"),
        lit("N").alias("area_identifier"),
    )
    return Visits(raw_df, lookups)


def test_approx_distinct_patients(spark, any_dir):
    ppns_by_group = defaultdict(list)
    for row in run_sql(RECORDS_SQL, any_dir).to_pylist():
        area = row["area_identifier_chr"]
        arrival = row["arrival_dtg"]
        if None not in (area, arrival, row["ppn"]):
            month = arrival.date().replace(day=1)
            periods = [("month", area, month), ("year", area, month.replace(month=1))]
            for group in [*periods, ("area", area, None), ("total", None, None)]:
                ppns_by_group[group].append(row["ppn"])
    rows = estimates.approx_distinct_patients(spark, any_dir).collect()
    result = {row[:3]: row[3:] for row in rows}
    assert result == {
        group: (len(ppns), pytest.approx(len(set(ppns)), rel=0.05, abs=2))
        for group, ppns in ppns_by_group.items()
    }


def test_saved_sketches_support_any_month_range(crowd, tmp_path):
    sketches = patients.save_monthly_sketches(crowd, str(tmp_path))
    for last_month, record_count, distinct_count in [
        (2, 200_000, 200_000),
        (3, 400_000, 350_000),
    ]:
        result = patients.estimate_patients_between(
            sketches, date(2024, 1, 1), date(2024, last_month, 1)
        )
        assert collect_sorted(result) == [
            ("North", record_count, pytest.approx(distinct_count, rel=0.05))
        ]


def test_approx_shared_patients(spark, any_dir):
    facility_ppns = defaultdict(set)
    for row in run_sql(RECORDS_SQL, any_dir).to_pylist():
        if None not in (row["ppn"], row["facility_identifier_chr"]):
            facility_ppns[row["facility_identifier_chr"]].add(row["ppn"])
    assert collect_sorted(estimates.approx_shared_patients(spark, any_dir)) == [
        (
            a,
            b,
            len(facility_ppns[a] & facility_ppns[b]),
            len(facility_ppns[a] | facility_ppns[b]),
        )
        for a, b in combinations(sorted(facility_ppns), 2)
    ]


def test_shared_patients_above_sketch_capacity(crowd):
    assert collect_sorted(patients.estimate_shared_patients(crowd)) == [
        (
            "Alder",
            "Cèdre",
            pytest.approx(50_000, rel=0.1),
            pytest.approx(350_000, rel=0.05),
        )
    ]


def assert_frequent_values(result, table):
    approx_counts = {
        (row.column_name, row.value_text): row.approx_rows for row in result.collect()
    }
    exact_counts = Counter(
        (name, str(value))
        for name, values in table.to_pydict().items()
        for value in values
        if value is not None
    )
    assert {
        value for value, n in exact_counts.items() if n >= len(table) / 1000
    } <= set(approx_counts)
    for value, estimate in approx_counts.items():
        assert (
            abs(estimate - exact_counts[value])
            <= len(table) / 2000
            <= exact_counts[value]
        )


def test_approx_frequent_values(spark, any_dir):
    table = run_sql("FROM ed_episodes", any_dir).select(estimates.MONITORED_COLUMNS)
    assert_frequent_values(estimates.approx_frequent_values(spark, any_dir), table)


def test_frequent_values_in_high_cardinality_column(spark):
    row_id = col("id")
    frequent_value = concat(lit("é\u0301 𝔘"), floor(sqrt(row_id)).cast("string"))
    df = (
        spark.range(300_000)
        .select(
            when(row_id < 90_000, frequent_value)
            .otherwise(row_id.cast("string"))
            .alias("text"),
            when(row_id < 300, "").alias("blank"),
        )
        .repartition(3, "text")
    )
    assert_frequent_values(profile.find_frequent_values(df, df.columns), df.toArrow())


def test_approx_column_profile(spark, any_dir):
    table = run_sql("FROM ed_episodes", any_dir)
    expected = {}
    for field in table.schema:
        values = table[field.name].drop_null().to_pylist()
        string_stats = (None, None, None)
        if field.type == "string":
            padded_count = sum(value != value.strip(" \t") for value in values)
            blank_count = sum(value.strip(" \t") in ("", "NA") for value in values)
            string_stats = (
                padded_count,
                blank_count,
                max(map(len, values), default=None),
            )
        distinct_count = pytest.approx(len(set(values)), rel=0.05, abs=2)
        expected[field.name] = (
            len(table),
            len(table) - len(values),
            *string_stats,
            distinct_count,
        )
    result = estimates.approx_column_profile(spark, any_dir).collect()
    assert {row[0]: row[1:] for row in result} == expected


def test_patient_sample_is_stable_when_rows_are_added(spark, lookups):
    def get_sampled_ppns(ppns):
        visits = Visits(episodes(spark, [visit(ppn, 0) for ppn in ppns]), lookups)
        return {
            row.ppn for row in patient_reports.sample_patients(visits).raw.collect()
        }

    assert (
        get_sampled_ppns(range(400))
        == get_sampled_ppns(range(900, -1, -1)) & set(range(400))
        != set()
    )
