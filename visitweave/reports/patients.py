"""Patient-level reports on emergency care utilisation over time.

These reports first aggregate episodes into encounters. A patient's encounters never overlap, so
even the placeholder patient has only about two a day, and per-patient window partitions stay small.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    product,
    struct,
    when,
    xxhash64,
    year,
)

from visitweave.functions.clinical import facilities_differ, holds
from visitweave.functions.times import (
    epoch_seconds,
    seconds_between,
    timestamp_ntz_literal,
)
from visitweave.operators.encounters import (
    first_episode_value,
    last_episode_value,
    summarise_timeline_encounters,
    summarise_encounters,
)
from visitweave.operators.identity import remap_patient_ids
from visitweave.operators.timelines import cumulative_window
from visitweave.rules import SECONDS_PER_DAY
from visitweave.schema import FACILITY, SEPARATION
from visitweave.storage import checkpoint
from visitweave.visits import Visits

_SAMPLE_BUCKETS = 1_000_000


def patient_summary(visits: Visits) -> DataFrame:
    """Return one summary row per patient.

    The usual facility is the most visited one, with ties broken by the latest visit.
    """

    def summarise_patients(episodes: DataFrame) -> DataFrame:
        by_facility = episodes.groupBy("ppn", FACILITY).agg(
            count("*").alias("visits"),
            F.max("enctr").alias("enctr"),
            F.max("max_episodes").alias("largest"),
            count_if("transferred").alias("sent_on"),
            F.min("arrival_dtg").alias("first"),
            F.max("arrival_dtg").alias("last"),
        )
        has_facility = col(FACILITY).isNotNull()
        return by_facility.groupBy("ppn").agg(
            F.sum("visits").alias("episodes"),
            F.max("enctr").alias("encounters"),
            F.max("largest").alias("largest_encounter"),
            F.sum("sent_on").alias("transfers"),
            F.min("first").alias("first_arrival"),
            F.max("last").alias("last_arrival"),
            count(FACILITY).alias("facilities"),
            max_by(FACILITY, when(has_facility, struct("visits", "last"))).alias(
                "usual_facility"
            ),
            (F.max(when(has_facility, col("visits"))) / F.sum("visits")).alias(
                "usual_share"
            ),
        )

    flag_columns = {"transferred": visits.rules.is_transfer()}
    return visits.encounters(SEPARATION, FACILITY, marks=flag_columns).per_patient(
        summarise_patients
    )


def _next_encounter_value(column_name: str) -> Column:
    return lead(column_name).over(Window.partitionBy("ppn").orderBy("enctr"))


def return_visit_rates(visits: Visits) -> DataFrame:
    """Compute 72-hour and 30-day return counts and the 30-day rate per discharge facility and year."""

    def compute_return_gaps(episodes: DataFrame) -> DataFrame:
        encounters = summarise_encounters(
            episodes,
            entered=first_episode_value(FACILITY),
            facility=last_episode_value(FACILITY),
        )
        discharge = col("enctr_disch_date")
        return encounters.select(
            "facility",
            year(discharge).alias("disch_year"),
            seconds_between(discharge, _next_encounter_value("enctr_start_date")).alias(
                "wait"
            ),
            facilities_differ(col("facility"), _next_encounter_value("entered")).alias(
                "elsewhere"
            ),
        )

    within_30_days = col("wait") <= 30 * SECONDS_PER_DAY
    return (
        visits.encounters(FACILITY)
        .per_patient(compute_return_gaps)
        .groupBy("facility", "disch_year")
        .agg(
            count("*").alias("encounters"),
            count_if(col("wait") <= 3 * SECONDS_PER_DAY).alias("returns_72h"),
            count_if(within_30_days).alias("returns_30d"),
            count_if(within_30_days & col("elsewhere")).alias("elsewhere_30d"),
        )
        .withColumn("rate_30d", col("returns_30d") / col("encounters"))
    )


def rolling_encounter_count(days: int) -> Column:
    """Count the patient's encounters that started less than `days` before the current one.

    The count includes the current encounter.
    """
    start_window = Window.partitionBy("ppn").orderBy(
        epoch_seconds(col("enctr_start_date"))
    )
    return count("*").over(start_window.rangeBetween(1 - days * SECONDS_PER_DAY, 0))


def frequent_attenders(
    visits: Visits, min_encounters: int = 4, days: int = 365
) -> DataFrame:
    """Return patients with at least `min_encounters` encounters in any rolling window of `days`."""
    start = col("enctr_start_date")
    rolling_count = col("recent")

    def compute_peak_counts(episodes: DataFrame) -> DataFrame:
        return (
            episodes.where(col("opens_encounter"))
            .select("ppn", col("arrival_dtg").alias("enctr_start_date"))
            .withColumn("recent", rolling_encounter_count(days))
            .groupBy("ppn")
            .agg(
                F.min(when(rolling_count >= min_encounters, start)).alias(
                    "first_qualified_at"
                ),
                F.max(rolling_count).alias("peak_encounters"),
                min_by(start, struct(-rolling_count, start)).alias("peak_at"),
                count("*").alias("encounters"),
            )
        )

    return (
        visits.encounters()
        .per_patient(compute_peak_counts)
        .dropna(subset="first_qualified_at")
    )


def build_follow_up_encounters(
    episodes: DataFrame, follow_up_end: date, **measures: Column
) -> DataFrame:
    """Aggregate grouped episodes into encounters that ended before `follow_up_end`, with `measures`.

    `came_back` is true if the patient's next encounter also started before `follow_up_end`.
    `day_no` is the number of whole days from discharge to that start, or otherwise to the end of
    follow-up.
    """
    end = timestamp_ntz_literal(follow_up_end)
    discharge = col("enctr_disch_date")
    follow_up_seconds = seconds_between(discharge, least("next_start", end))
    return (
        summarise_encounters(episodes, **measures)
        .withColumn("next_start", _next_encounter_value("enctr_start_date"))
        .where(discharge < end)
        .select(
            *measures,
            floor(follow_up_seconds / SECONDS_PER_DAY).cast("int").alias("day_no"),
            holds(col("next_start") < end).alias("came_back"),
        )
    )


def time_to_return(visits: Visits, follow_up_end: date) -> DataFrame:
    """Compute Kaplan-Meier curves of the days until a patient returns, by separation class.

    Encounters with no return before the start of `follow_up_end` are censored at that point.
    """

    def compute_outcomes(episodes: DataFrame) -> DataFrame:
        last_separation_class = last_episode_value(visits.rules.separation_class())
        return build_follow_up_encounters(
            episodes, follow_up_end, separation_class=last_separation_class
        )

    class_window = Window.partitionBy("separation_class")
    at_risk = F.sum("encounters").over(
        cumulative_window(class_window.orderBy(desc("day_no")))
    )
    daily_survival = 1 - col("returned") / col("at_risk")
    return (
        visits.encounters(SEPARATION)
        .per_patient(compute_outcomes)
        .groupBy("separation_class", "day_no")
        .agg(count("*").alias("encounters"), count_if("came_back").alias("returned"))
        .withColumn("at_risk", at_risk)
        .select(
            "separation_class",
            "day_no",
            "at_risk",
            "returned",
            (col("encounters") - col("returned")).alias("censored"),
            product(daily_survival)
            .over(cumulative_window(class_window.orderBy("day_no")))
            .alias("survival"),
        )
    )


def sample_patients(visits: Visits, fraction: float = 0.05, seed: int = 0) -> Visits:
    """Sample a `fraction` of patients, keeping all their visits so that encounters stay complete.

    Sampling hashes only the patient number and the seed, so it is deterministic across reruns and
    new deliveries. The filter is applied at the scan, before any shuffle.
    """
    bucket = pmod(xxhash64(lit(seed), "ppn"), lit(_SAMPLE_BUCKETS))
    is_sampled = col("ppn").isNotNull() & (bucket < fraction * _SAMPLE_BUCKETS)
    return replace(visits, raw=visits.raw.where(is_sampled))


def relinked_encounters(visits: Visits, patient_mapping: DataFrame) -> DataFrame:
    """Return one row per encounter after merging patient numbers as in `resolve_patient_links`.

    `source_numbers` counts the distinct original patient numbers among the encounter's visits.
    """
    remapped = checkpoint(
        remap_patient_ids(
            visits.raw.select("source_row", *visits.grouping_columns), patient_mapping
        )
    )
    encounters = Visits(remapped, visits.lookups, visits.rules).encounters("source_ppn")
    summary = summarise_timeline_encounters(
        encounters, source_numbers=count_distinct("source_ppn")
    )
    return summary.withColumnRenamed("ppn", "person_ppn")
