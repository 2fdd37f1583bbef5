"""Scalability tests: bounded task sizes and few, narrow shuffles. All data is synthetic."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, median, spark_partition_id, when

from tests import made_up
from tests.made_up import collect_sorted, override_conf
from visitweave.functions.clinical import is_death
from visitweave.functions.text import PackedText, clean_text
from visitweave.models import hazards
from visitweave.operators.identity import remap_patient_ids
from visitweave.operators.periods import summarise_periods
from visitweave.operators.prepare import prepare_episodes
from visitweave.operators.screening import filter_possible_matches
from visitweave.operators.skew import TASK_ROWS_SETTING, get_shuffle_partitions
from visitweave.operators.timelines import EPOCH_SECOND_COLUMN, AggregateSpec, Timelines
from visitweave.plans import refresh
from visitweave.queries.catalogue import all_queries
from visitweave.schema import FACILITY, SEPARATION
from visitweave.sketches import patients
from visitweave.sources import versioned
from visitweave.sources.tables import read_visits
from visitweave.streaming import alerts, episodes
from visitweave.streaming.deliveries import MicroBatch


def get_query_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_operator_inputs(operator, *plans):
    """Return the set of input column names for each occurrence of the operator in the plans."""
    matches = re.findall(rf"\) {operator}\nInput \[\d+\]: (.*)", "\n".join(plans))
    return [set(re.findall(r"(\w+)#", columns)) for columns in matches]


@pytest.mark.parametrize("per_block", [2, 24])
def test_sketches_are_paired_without_broadcast(spark, odd_dir, monkeypatch, per_block):
    monkeypatch.setattr(patients, "_FACILITIES_PER_BLOCK", per_block)
    visits = read_visits(spark, odd_dir)
    facility_ppns = {}
    for facility, ppn in collect_sorted(
        visits.records(FACILITY).select(FACILITY, "ppn").dropna()
    ):
        facility_ppns.setdefault(facility, set()).add(ppn)
    pairs = sorted((a, b) for a in facility_ppns for b in facility_ppns if a < b)
    with override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "7g"):
        shared_df = patients.estimate_shared_patients(visits)
        assert "sketch" not in str(
            get_operator_inputs("BroadcastExchange", get_query_plan(shared_df))
        )
        assert collect_sorted(shared_df) == [
            (
                a,
                b,
                len(facility_ppns[a] & facility_ppns[b]),
                len(facility_ppns[a] | facility_ppns[b]),
            )
            for a, b in pairs
        ]


@pytest.mark.parametrize(
    "name",
    [
        "activity_rollup",
        "encounter_table",
        "visits_after_death",
        "transfer_rule_differences",
        "patient_summary",
        "return_hazards",
        "relinked_encounters",
    ],
)
def test_partition_count_scales_with_input_without_changing_result(
    spark, odd_dir, hot_keys, monkeypatch, name
):
    expected = collect_sorted(all_queries()[name](spark, odd_dir))
    original_of = Timelines.of
    max_partition_shares = []

    def spy_of(*args, **kwargs):
        timelines = original_of(*args, **kwargs)
        partition_sizes = timelines.short.groupBy(spark_partition_id()).count()
        max_partition_shares.append(
            partition_sizes.agg(F.max("count") / F.sum("count")).first()[0]
        )
        return timelines

    monkeypatch.setattr(Timelines, "of", spy_of)
    with override_conf(
        spark, TASK_ROWS_SETTING, read_visits(spark, odd_dir).raw.count() // 32
    ):
        actual = collect_sorted(all_queries()[name](spark, odd_dir))
    assert max(max_partition_shares) < 1 / get_shuffle_partitions(spark)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert row == tuple(
            pytest.approx(v) if isinstance(v, float) else v for v in expected_row
        )


def test_sparse_events_are_shuffled_once(spark):
    row_id = col("id")
    events_df = spark.range(400).select(
        (row_id % 7).alias("clue"), (row_id * 3).alias(EPOCH_SECOND_COLUMN), row_id
    )
    probes_df = spark.range(90).select(
        row_id.alias("source_row"),
        (row_id % 9).alias("clue"),
        (row_id * 13).alias("period_start"),
    )
    with override_conf(spark, TASK_ROWS_SETTING, 50):
        result = summarise_periods(
            probes_df, events_df, 60, {"last": AggregateSpec(F.max, row_id)}, 400
        )
    assert (
        sum(
            EPOCH_SECOND_COLUMN in columns
            for columns in get_operator_inputs("Exchange", get_query_plan(result))
        )
        == 1
    )
    last_event_by_probe = {
        probe: event
        for probe in range(90)
        for event in range(400)
        if event % 7 == probe % 9 and 0 <= event * 3 - probe * 13 < 60
    }
    assert collect_sorted(result, "source_row", "last") == sorted(
        last_event_by_probe.items()
    )


@pytest.fixture
def written(spark, monkeypatch):
    """Capture the query plan of each Parquet write by path, with auto-broadcast joins disabled."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, **kwargs):
        plans[path] = get_query_plan(writer._df)
        original_parquet(writer, path, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    with override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield plans


@pytest.mark.parametrize("clean", [False, True])
def test_packed_text_round_trips_byte_for_byte(spark, clean):
    # Synthetic edge cases: the delimiters themselves, and invalid UTF-8.
    edge_cases = [b"\x1f", b"\x1e", b"a\xff"]
    values = [
        None,
        b"",
        b"NA",
        b" NA",
        b"a ",
        b"\tb",
        b"a b",
        b"a\n",
        "é".encode(),
        *edge_cases,
    ]
    binary_df = spark.createDataFrame(
        [(a, b) for a in values for b in values], "a binary, b binary"
    )
    string_df = binary_df.selectExpr("string(a) AS a", "string(b) AS b")
    packed = PackedText(string_df, clean=clean)
    actual, expected = (
        collect_sorted(df.select(F.hex("a"), F.hex("b")))
        for df in (
            packed.unpack(packed.rows),
            clean_text(string_df) if clean else string_df,
        )
    )
    assert actual == expected
    assert (
        packed.rows.where("_texts IS NULL").count()
        == (len(values) - len(edge_cases)) ** 2
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    row_id = col("id")
    df = spark.range(20_000).select(when(row_id > 0, row_id).alias("key"))
    keys_df = df.where("key IS NULL OR key % 50 = 0")
    filtered_df = filter_possible_matches(df, keys_df, ["key"])
    assert keys_df.exceptAll(filtered_df).isEmpty() and filtered_df.count() < 410
    int_keys_df = keys_df.select(col("key").cast("int"))
    assert keys_df.exceptAll(
        filter_possible_matches(df, int_keys_df, ["key"])
    ).isEmpty()


def test_quarantine_shuffles_only_candidate_rows(spark, odd_dir, written):
    all_queries()["quarantine_episodes"](spark, odd_dir)
    assert {"_word", "_bits"} in get_operator_inputs(
        "BroadcastExchange", *written.values()
    )


def test_records_without_updates_skip_history_shuffle(spark, odd_dir, written):
    result = all_queries()["encounters_as_of"](spark, odd_dir)
    (history_plan,) = (plan for path, plan in written.items() if "/history-" in path)
    assert {"_word", "_bits"} in get_operator_inputs("BroadcastExchange", history_plan)
    assert not get_operator_inputs("SortAggregate", get_query_plan(result))


def run_delivery(job_class, visits, output_dir, max_broadcast_keys):
    job = job_class(visits.raw.sparkSession, str(output_dir), visits.lookups)
    is_first_half = col("source_row") <= visits.raw.agg(median("source_row")).first()[0]
    for batch_id, condition in enumerate((is_first_half, ~is_first_half)):
        batch_df = job.prepare(visits.raw.where(condition))
        job.apply(MicroBatch(batch_df, batch_id, batch_df.count(), max_broadcast_keys))
    return collect_sorted(job.current())


def get_last_write_plan(plans_by_path, table):
    return [plan for path, plan in plans_by_path.items() if f"/{table}/data/" in path][
        -1
    ]


def test_large_batch_deduplicates_without_join(spark, odd_dir, tmp_path, written):
    visits = read_visits(spark, odd_dir)
    actual = run_delivery(alerts.OverdueTransfers, visits, tmp_path / "large", 0)
    assert (
        len(get_operator_inputs("Exchange", get_last_write_plan(written, "episodes")))
        == 2
    )
    assert actual == run_delivery(
        alerts.OverdueTransfers, visits, tmp_path / "small", 10**6
    )


def test_slots_without_transfers_are_prefiltered(spark, odd_dir, tmp_path, written):
    visits = read_visits(spark, odd_dir)
    actual = run_delivery(episodes.TransferMatches, visits, tmp_path / "large", 0)
    assert {"_word", "_bits"} in get_operator_inputs(
        "BroadcastExchange", get_last_write_plan(written, "matches")
    )
    assert actual == run_delivery(
        episodes.TransferMatches, visits, tmp_path / "small", 10**6
    )


def test_streamed_episodes_add_wide_columns_after_last_shuffle(
    spark, odd_dir, tmp_path, written
):
    visits = read_visits(spark, odd_dir)
    actual = run_delivery(episodes.PreparedEpisodes, visits, tmp_path, 0)
    shuffle_inputs = get_operator_inputs("Exchange", *written.values())
    assert shuffle_inputs and not any(
        {"text_dx", FACILITY} & columns for columns in shuffle_inputs
    )
    assert actual == collect_sorted(prepare_episodes(visits.raw, visits.lookups))


def test_large_batch_shuffles_outlines_once(
    spark, odd_dir, tmp_path, written, monkeypatch
):
    visits = read_visits(spark, odd_dir)
    expected = run_delivery(episodes.Encounters, visits, tmp_path / "small", 10**6)
    monkeypatch.setattr(versioned, "MAX_BROADCAST_CHANGES", 0)
    assert run_delivery(episodes.Encounters, visits, tmp_path / "large", 0) == expected
    for table in ("outlines", "encounters"):
        # The second shuffle repartitions the result by bucket.
        assert (
            len(get_operator_inputs("Exchange", get_last_write_plan(written, table)))
            == 2
        )


def test_visits_of_unlinked_patients_skip_join(spark):
    visits_df = made_up.episodes(
        spark, [made_up.visit(ppn, 0) for ppn in (1, 2, 3, None)]
    )
    id_mapping_df = spark.createDataFrame(
        [(1, 1), (2, 1)], "ppn bigint, person_ppn bigint"
    )
    remapped_df = remap_patient_ids(visits_df, id_mapping_df)
    assert {"_word", "_bits"} in get_operator_inputs(
        "BroadcastExchange", get_query_plan(remapped_df)
    )
    assert collect_sorted(remapped_df, "source_ppn", "ppn") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (None, None),
    ]


def test_large_refresh_prefilters_saved_rows(spark, odd_dir, monkeypatch):
    expected = collect_sorted(all_queries()["refresh_encounters"](spark, odd_dir))
    original_join = refresh.salted_join
    unmatched_counts = []

    def spy_join(left_df, right_df, key, *args, **kwargs):
        unmatched_counts.append(left_df.join(right_df, key, "left_anti").count())
        return original_join(left_df, right_df, key, *args, **kwargs)

    monkeypatch.setattr(refresh, "MAX_BROADCAST_CHANGES", 0)
    monkeypatch.setattr(refresh, "salted_join", spy_join)
    assert (
        collect_sorted(all_queries()["refresh_encounters"](spark, odd_dir)) == expected
    )
    assert max(unmatched_counts) < 3


def test_large_batch_is_matched_in_one_narrow_shuffle(
    spark, odd_dir, tmp_path, written
):
    visits = read_visits(spark, odd_dir)
    with override_conf(spark, TASK_ROWS_SETTING, visits.raw.count() // 12):
        actual = run_delivery(episodes.TransferMatches, visits, tmp_path / "large", 0)
    shuffle_inputs = get_operator_inputs(
        "Exchange", get_last_write_plan(written, "matches")
    )
    (slot_shuffle_columns,) = (
        columns for columns in shuffle_inputs if "slot" in columns
    )
    assert not {"second", "own_slot", FACILITY} & slot_shuffle_columns
    assert actual == run_delivery(
        episodes.TransferMatches, visits, tmp_path / "small", 10**6
    )


def test_only_patients_with_recorded_death_are_grouped(spark, odd_dir, monkeypatch):
    original_of, grouped_ppns = Timelines.of, set()

    def spy_of(*args, **kwargs):
        timelines = original_of(*args, **kwargs)
        grouped_ppns.update(collect_sorted(timelines.select("ppn")))
        return timelines

    monkeypatch.setattr(Timelines, "of", spy_of)
    result_ppns = set(
        collect_sorted(all_queries()["visits_after_death"](spark, odd_dir), "ppn")
    )
    deaths_df = (
        read_visits(spark, odd_dir).records(SEPARATION).where(is_death(col(SEPARATION)))
    )
    assert result_ppns and result_ppns <= grouped_ppns <= set(
        collect_sorted(deaths_df, "ppn")
    )


def test_transfer_rules_are_compared_in_one_sort(spark, odd_dir):
    differences_df = all_queries()["transfer_rule_differences"](spark, odd_dir)
    assert len(get_operator_inputs("Sort", get_query_plan(differences_df))) == 1


def test_patient_summary_does_not_sort_separation_labels(spark, odd_dir):
    sort_inputs = get_operator_inputs(
        "Sort", get_query_plan(all_queries()["patient_summary"](spark, odd_dir))
    )
    assert sort_inputs and not any(SEPARATION in columns for columns in sort_inputs)


def test_encounter_covariates_are_aggregated_as_one_value(spark, odd_dir, monkeypatch):
    plans = []

    def stub_fit_cox(cases_df, *columns):
        plans.append(get_query_plan(cases_df))
        return hazards.CoxFit(0, 0, None, None)

    monkeypatch.setattr(hazards, "fit_cox", stub_fit_cox)
    all_queries()["return_hazards"](spark, odd_dir)
    (plan,) = plans
    assert plan.count("partial_max_by") == 1
    assert not any(
        SEPARATION in columns for columns in get_operator_inputs("Sort", plan)
    )
