"""Facility performance reports: length of stay, walk-outs and admissions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    percentile,
    sqrt,
    try_divide,
    when,
    year,
)

from visitweave.functions.clinical import (
    age_band,
    diagnosis_group,
    is_admission,
    is_walk_out,
    triage_level,
)
from visitweave.functions.times import seconds_between
from visitweave.operators.encounters import (
    first_episode_value,
    summarise_timeline_encounters,
    with_recorded_ends,
)
from visitweave.rules import SECONDS_PER_HOUR
from visitweave.schema import DIAGNOSIS, FACILITY, PLACEHOLDER_PPN, SEPARATION
from visitweave.visits import Visits


def length_of_stay(visits: Visits, target_hours: float = 4) -> DataFrame:
    """Compute length-of-stay statistics per facility and year from recorded departure times.

    `over_assumed` counts stays longer than the episode duration that grouping assumes. It shows
    where that assumption may split visits that actually overlapped.
    """
    episodes = visits.episodes(FACILITY, "departure_date", "departure_time")
    episodes = with_recorded_ends(episodes, visits.rules)
    duration_seconds = seconds_between(col("arrival_dtg"), col("episode_pd_end"))
    recorded_seconds = when(~col("end_assumed"), duration_seconds)
    counts = {
        "episodes": F.count("*"),
        "timed": F.count(recorded_seconds),
        "within_target": count_if(recorded_seconds <= target_hours * SECONDS_PER_HOUR),
        "over_assumed": count_if(recorded_seconds > visits.rules.episode_seconds),
    }
    by_minute = episodes.groupBy(
        col(FACILITY).alias("facility"),
        year("arrival_dtg").alias("arrival_year"),
        floor(recorded_seconds / 60).alias("minutes"),
    ).agg(*(count.alias(name) for name, count in counts.items()))
    quantiles = percentile("minutes", [0.5, 0.9], col("timed"))
    return by_minute.groupBy("facility", "arrival_year").agg(
        *(F.sum(name).alias(name) for name in counts),
        quantiles[0].alias("median_minutes"),
        quantiles[1].alias("p90_minutes"),
    )


def walk_out_returns(visits: Visits, hours: float = 48) -> DataFrame:
    """Count walk-outs (patients who left untreated) and their outcomes per facility and triage level.

    A walk-out counts as `returned` if the patient's next visit, at any facility, is at most `hours`
    later. Walk-outs under the placeholder patient number can't be tracked, and are counted as
    `unidentified` instead.
    """
    timelines = visits.timelines(
        FACILITY, SEPARATION, "triage_category"
    ).with_neighbours(
        lambda neighbours: {
            "gap": neighbours.seconds_until(),
            "next_admitted": neighbours.after(is_admission(col(SEPARATION))),
        }
    )
    walked_out = is_walk_out(col(SEPARATION))
    is_unidentified = col("ppn") == PLACEHOLDER_PPN
    has_returned = (
        walked_out & ~is_unidentified & (col("gap") <= hours * SECONDS_PER_HOUR)
    )
    triage = triage_level(col("triage_category"))
    return (
        timelines.to_frame()
        .groupBy(col(FACILITY).alias("facility"), triage.alias("triage"))
        .agg(
            F.count("*").alias("episodes"),
            count_if(walked_out).alias("walk_outs"),
            count_if(walked_out & is_unidentified).alias("unidentified"),
            count_if(has_returned).alias("returned"),
            count_if(has_returned & col("next_admitted")).alias("admitted_on_return"),
        )
        .withColumn("walk_out_rate", col("walk_outs") / col("episodes"))
    )


def standardised_admissions(visits: Visits) -> DataFrame:
    """Compare observed admissions with case-mix-adjusted expected admissions per first facility.

    Expected admissions use the overall rate among encounters with the same age band, triage level
    and diagnosis group at their first visit. `z_score` is the excess in binomial standard
    deviations, as shown in a funnel plot.
    """
    case_mix = {
        "age_band": age_band(col("age_recode")),
        "triage": triage_level(col("triage_category")),
        "diagnosis_group": diagnosis_group(col(DIAGNOSIS)),
    }
    encounters = summarise_timeline_encounters(
        visits.encounters(
            FACILITY, SEPARATION, DIAGNOSIS, "age_recode", "triage_category"
        ),
        facility=first_episode_value(FACILITY),
        admitted=F.max(is_admission(col(SEPARATION))),
        **{name: first_episode_value(value) for name, value in case_mix.items()},
    )
    stratum_window = Window.partitionBy(*case_mix)
    cases, rate = col("cases"), col("rate")
    observed = F.sum("admitted")
    expected = F.sum(cases * rate)
    stddev = sqrt(F.sum(cases * rate * (1 - rate)))
    return (
        encounters.groupBy("facility", *case_mix)
        .agg(F.count("*").alias("cases"), count_if("admitted").alias("admitted"))
        .withColumn(
            "rate",
            F.sum("admitted").over(stratum_window) / F.sum(cases).over(stratum_window),
        )
        .groupBy("facility")
        .agg(
            F.sum(cases).alias("encounters"),
            observed.alias("admissions"),
            expected.alias("expected_admissions"),
            try_divide(observed, expected).alias("admission_ratio"),
            try_divide(observed - expected, stddev).alias("z_score"),
        )
    )
