"""Courses of care that span multiple encounters: injury events and diagnosis sequences.

Both reports collect each patient's encounters into an array. A patient's encounters never overlap,
so the date range of the data bounds the array size.
"""

from math import ceil

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    array_union,
    arrays_overlap,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    dense_rank,
    explode,
    flatten,
    inline,
    lag,
    left,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from visitweave.functions.clinical import holds, is_injury
from visitweave.functions.times import seconds_between
from visitweave.operators.encounters import final_diagnosis, summarise_encounters
from visitweave.operators.skew import salted_join
from visitweave.operators.timelines import cumulative_window, whole
from visitweave.rules import SECONDS_PER_HOUR
from visitweave.schema import DIAGNOSIS
from visitweave.storage import checkpoint
from visitweave.visits import Visits, is_identified_patient

# Length of the diagnosis code prefix that identifies an injury, ignoring its subcategories.
_INJURY_PREFIX_LENGTH = 3


def injury_events(visits: Visits, within_hours: float = 720) -> DataFrame:
    """Group injury encounters into events so that return visits aren't counted as new injuries.

    Two encounters of a patient are linked if they share an injury and the later one starts at most
    `within_hours` after the earlier one's discharge. Each event is a connected component of these
    links, so events may overlap in time. Encounters with the placeholder PPN are never linked.

    Returns:
        Each injury encounter's `ppn` and `enctr`, the per-patient `event_no`, its position in the
        event as `event_encounter`, and the `event_size`, `event_start` and `event_end`.
    """
    injury_prefix = when(
        is_injury(col(DIAGNOSIS)), left(DIAGNOSIS, lit(_INJURY_PREFIX_LENGTH))
    )
    # Checking the previous encounter with the same injury is enough: a link to any earlier one
    # implies a link to that one.
    injury_window = Window.partitionBy("ppn", "injury").orderBy("enctr")
    gap_seconds = seconds_between(
        lag("enctr_disch_date").over(injury_window), col("enctr_start_date")
    )
    is_continuation = is_identified_patient() & holds(
        gap_seconds <= within_hours * SECONDS_PER_HOUR
    )
    encounter_cols = ("enctr", "enctr_start_date", "enctr_disch_date")
    matching_components = F.filter(
        "groups", lambda component: arrays_overlap(component, "runs")
    )
    event_first_encounter = array_min(concat("runs", flatten(matching_components)))
    event_window = Window.partitionBy("ppn", "first").orderBy("enctr")
    patient_window = Window.partitionBy("ppn").orderBy("first")

    def assign_events(episodes: DataFrame) -> DataFrame:
        return (
            summarise_encounters(episodes, injuries=collect_set(injury_prefix))
            .select("ppn", *encounter_cols, explode("injuries").alias("injury"))
            .withColumn("opener", when(~is_continuation, col("enctr")))
            .withColumn("run", F.max("opener").over(cumulative_window(injury_window)))
            .groupBy("ppn", *encounter_cols)
            .agg(collect_set("run").alias("runs"))
            .groupBy("ppn")
            .agg(
                collect_list(struct(*encounter_cols, "runs")).alias("encounters"),
                _merge_connected_runs(
                    collect_set(when(size("runs") > 1, col("runs")))
                ).alias("groups"),
            )
            .select("ppn", "groups", inline("encounters"))
            .select("ppn", *encounter_cols, event_first_encounter.alias("first"))
            .select(
                "ppn",
                "enctr",
                dense_rank().over(patient_window).cast("bigint").alias("event_no"),
                row_number().over(event_window).cast("bigint").alias("event_encounter"),
                count("*").over(whole(event_window)).alias("event_size"),
                F.min("enctr_start_date")
                .over(whole(event_window))
                .alias("event_start"),
                F.max("enctr_disch_date").over(whole(event_window)).alias("event_end"),
            )
        )

    return visits.encounters(DIAGNOSIS).per_patient(assign_events)


def _merge_connected_runs(run_sets: Column) -> Column:
    """Merge the run ID sets of multi-injury encounters into connected components."""

    def merge_run_set(components: Column, run_set: Column) -> Column:
        overlapping = F.filter(
            components, lambda component: arrays_overlap(component, run_set)
        )
        disjoint = F.filter(
            components, lambda component: ~arrays_overlap(component, run_set)
        )
        return array_append(disjoint, array_union(flatten(overlapping), run_set))

    return aggregate(run_sets, array().cast("array<array<bigint>>"), merge_run_set)


def diagnosis_sequences(
    visits: Visits, min_patients: int = 10, one_in: int = 1000
) -> DataFrame:
    """Mine frequent sequences of two or more final diagnoses with PrefixSpan.

    A patient matches a sequence if its codes are the final diagnoses of separate encounters in that
    order, not necessarily consecutive. A sequence of any length is reported if it matches at least
    `min_patients` patients and at least one in `one_in` of all patients with a diagnosis. The
    placeholder PPN is excluded.

    Returns:
        The `diagnoses` joined by ` > `, the number of `codes`, the number of matching `patients`,
        their share of all diagnosed patients as `support`, and their share of the patients who
        match the prefix (all but the last code) as `confidence`.
    """

    def build_histories(episodes: DataFrame) -> DataFrame:
        diagnosed = summarise_encounters(episodes, code=final_diagnosis()).dropna(
            subset="code"
        )
        itemsets = sort_array(
            collect_list(struct("enctr", array("code").alias("codes")))
        )
        return (
            diagnosed.groupBy("ppn").agg(itemsets.codes.alias("sequence")).drop("ppn")
        )

    episodes = visits.where(is_identified_patient()).encounters(DIAGNOSIS)
    histories = checkpoint(episodes.per_patient(build_histories))
    patient_count, max_length = histories.agg(
        count("*"), F.max(size("sequence"))
    ).first()
    min_count = max(min_patients, ceil(patient_count / one_in))
    # PrefixSpan rounds minSupport up to a count, so subtract 0.5 to guard against float error.
    min_support = (min_count - 0.5) / max(patient_count, min_count)
    prefix_span = PrefixSpan(minSupport=min_support, maxPatternLength=max_length or 1)
    patterns = prefix_span.findFrequentSequentialPatterns(
        histories.where(lit(patient_count >= min_count))
    )
    patterns = checkpoint(
        patterns.select(flatten("sequence"), "freq").toDF("sequence", "patients")
    )

    num_codes = size("sequence")
    multi_code_patterns = patterns.where(num_codes > 1).withColumn(
        "beginning", F.slice("sequence", 1, num_codes - 1)
    )
    prefix_counts = patterns.toDF("beginning", "began")
    return salted_join(
        multi_code_patterns, prefix_counts, ["beginning"], spread_by="sequence"
    ).select(
        array_join("sequence", " > ").alias("diagnoses"),
        num_codes.alias("codes"),
        "patients",
        (col("patients") / patient_count).alias("support"),
        (col("patients") / col("began")).alias("confidence"),
    )
