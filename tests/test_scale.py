"""Scalability tests on large, skewed data: query plans, hot keys and global row numbering."""

import re

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from tests.made_up import collect_sorted, override_conf
from visitweave import EncounterRules, TransferRule
from visitweave.functions.times import add_seconds, timestamp_ntz_literal
from visitweave.operators.encounters import build_encounters
from visitweave.operators.prepare import prepare_episodes
from visitweave.operators.ranking import number_sorted
from visitweave.operators.skew import find_hot_keys, null_safe_join, salted_join
from visitweave.operators.timelines import Timelines
from visitweave.queries.catalogue import all_queries
from visitweave.sources.extracts import parse_lines
from visitweave.sources.tables import read_table


def get_query_plan(df, capsys):
    with override_conf(df.sparkSession, "spark.sql.maxMetadataStringLength", 10_000):
        df.explain()
    return capsys.readouterr().out


def largest_task_share(df):
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def many_partitions(spark):
    with (
        override_conf(spark, "spark.sql.shuffle.partitions", 24),
        override_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
        override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        yield


@pytest.fixture
def lopsided(spark):
    """Return 300,000 skewed visits: one patient has every third visit, 90 seconds apart."""
    row_id = col("id")
    return spark.range(300_000).select(
        row_id.alias("source_row"),
        when(row_id % 3 == 0, -1).otherwise(row_id % 50_021).alias("ppn"),
        add_seconds(timestamp_ntz_literal("2024-01-01"), row_id * 30).alias(
            "arrival_dtg"
        ),
    )


@pytest.mark.parametrize(
    "name",
    [
        "build_encounters",
        "merge_overlap_chains",
        "patient_summary",
        "frequent_attenders",
    ],
)
def test_patient_queries_shuffle_once_and_prune_columns(spark, data_dir, capsys, name):
    plan = get_query_plan(all_queries()[name](spark, data_dir), capsys)
    assert re.findall(r" Exchange (\w+\(?[a-z_]*)", plan) == ["hashpartitioning(ppn"]
    assert plan.count("FileScan") == 1
    assert not re.search("text_dx|Python|Cartesian|NestedLoop", plan)


def test_hot_key_split_scans_once_per_branch_and_pushes_down_filters(
    spark, data_dir, hot_keys, capsys
):
    plan = get_query_plan(all_queries()["arrival_gaps"](spark, data_dir), capsys)
    assert [plan.count("FileScan"), plan.count(" Exchange ")] == [2, 4]
    assert len(re.findall(r"PushedFilters: [^\n]*EqualTo\(ppn,9999999999\)", plan)) == 2


def test_partial_deduplication_runs_before_shuffle(spark, data_dir, capsys):
    plan = get_query_plan(all_queries()["prepare_episodes"](spark, data_dir), capsys)
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_build_encounters_spreads_hot_patient_across_partitions(
    lopsided, many_partitions
):
    rules = EncounterRules(transfer_rule=TransferRule.OFF)
    encounters_df = (
        build_encounters(Timelines.of(lopsided), rules).to_frame().checkpoint()
    )
    assert largest_task_share(encounters_df) < 0.05
    hot_patient_df = encounters_df.where("ppn = -1")
    assert collect_sorted(
        hot_patient_df.select("enctr", "max_episodes").distinct()
    ) == [(1, 100_000)]
    assert hot_patient_df.where("enctr_episode = source_row / 3 + 1").count() == 100_000


def test_salted_join_spreads_hot_key_across_partitions(
    spark, lopsided, many_partitions
):
    patients_df = spark.range(-1, 50_021).select(col("id").alias("ppn"))
    assert largest_task_share(salted_join(lopsided, patients_df, ["ppn"])) < 0.1


def test_find_hot_keys_returns_only_skewed_keys(lopsided):
    detected_keys = find_hot_keys(lopsided, ["ppn"])
    assert collect_sorted(
        lopsided.where(detected_keys.matches()).select("ppn").distinct()
    ) == [(-1,)]
    assert not find_hot_keys(lopsided, ["source_row"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_unsalted_join(spark, hot_keys, how, nulls_match):
    row_id = col("id")
    join_key = when(row_id % 3 == 0, 1).when(row_id % 3 == 1, row_id % 40)
    left_df = spark.range(300).select(join_key.alias("key"), row_id.alias("source_row"))
    right_df = spark.range(30).select(
        when(row_id < 28, row_id % 20).cast("int").alias("key"), row_id
    )
    expected_df = (
        null_safe_join(left_df, right_df, ["key"], how)
        if nulls_match
        else left_df.join(right_df, "key", how)
    )
    assert collect_sorted(
        salted_join(left_df, right_df, ["key"], how, nulls_match=nulls_match)
    ) == collect_sorted(expected_df)


def test_global_row_numbering_avoids_single_partition(spark, many_partitions):
    numbered_df, row_count = number_sorted(spark.range(5000), "place", desc("id"))
    assert row_count == numbered_df.where("place = 5000 - id").count() == 5000
    assert largest_task_share(numbered_df) < 0.1
