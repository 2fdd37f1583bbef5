"""Reports on patient transfers between hospitals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    max_by,
    min_by,
    percentile,
    when,
)

from visitweave.functions.clinical import facilities_differ, triage_level
from visitweave.functions.times import seconds_to_hours
from visitweave.operators.encounters import (
    first_episode_value,
    summarise_timeline_encounters,
)
from visitweave.operators.timelines import EPOCH_SECOND_COLUMN, Neighbours, Timelines
from visitweave.schema import FACILITY, SEPARATION
from visitweave.visits import Visits


def with_next_visit(visits: Visits) -> Timelines:
    """Add a `transfer` flag and the next visit's `next_row`, `next_facility` and `gap` to episodes.

    `moved` is true if the next visit is at another facility and within the transfer limit.
    """
    timelines = visits.timelines(SEPARATION, FACILITY).with_neighbours(
        lambda neighbours: {
            "next_row": neighbours.after("source_row"),
            "next_facility": neighbours.after(FACILITY),
            "gap": neighbours.seconds_until(),
        }
    )
    facility_changed = facilities_differ(col(FACILITY), col("next_facility"))
    return timelines.with_columns(
        {
            "transfer": visits.rules.is_transfer(),
            "moved": facility_changed & (col("gap") < visits.rules.transfer_seconds),
        }
    )


def transfer_flows(visits: Visits) -> DataFrame:
    """Compute moves, patients, recorded transfers and the median gap per ordered facility pair.

    Moves are pre-aggregated by patient and by gap, so even the busiest route reduces to a histogram
    with at most one bin per second of the transfer limit.
    """
    route_columns = ["from_facility", "to_facility"]
    moves = (
        with_next_visit(visits)
        .where(col("moved"))
        .select(FACILITY, "next_facility", "ppn", "gap", "transfer")
        .toDF(*route_columns, "ppn", "gap", "transfer")
    )
    counts = moves.groupingSets(
        [[*route_columns, "ppn"], [*route_columns, "gap"]], *route_columns, "ppn", "gap"
    ).agg(count("*").alias("moves"), count_if("transfer").alias("transfers"))
    is_gap_group = col("gap").isNotNull()
    return counts.groupBy(*route_columns).agg(
        F.sum(when(is_gap_group, col("moves"))).alias("moves"),
        count("ppn").alias("patients"),
        F.sum(when(is_gap_group, col("transfers"))).alias("recorded_transfers"),
        seconds_to_hours(percentile("gap", 0.5, col("moves"))).alias("median_hours"),
    )


def unmatched_transfers(visits: Visits) -> DataFrame:
    """Return recorded transfers with no matching arrival, and the reason for each.

    A transfer is matched if the next visit is at another facility and within the transfer limit.
    """
    facility = col(FACILITY)
    reason = (
        when(col("gap").isNull(), "no_later_visit")
        .when(col("gap") >= visits.rules.transfer_seconds, "too_late")
        .when(facility == col("next_facility"), "same_facility")
        .otherwise("unknown_facility")
    )
    return (
        with_next_visit(visits)
        .where(col("transfer") & ~col("moved"))
        .select(
            "source_row",
            "ppn",
            "arrival_dtg",
            facility.alias("facility"),
            reason.alias("reason"),
            "next_row",
            "next_facility",
            seconds_to_hours(col("gap")).alias("gap_hours"),
        )
    )


def encounter_pathways(visits: Visits) -> DataFrame:
    """Summarise multi-hospital pathways, with the mean time from the first to the final facility.

    A stop is a run of consecutive visits at one facility within an encounter. Visits at an unknown
    facility are ignored.
    """

    def detect_facility_change(neighbours: Neighbours) -> dict[str, Column]:
        previous_facility = neighbours.before(FACILITY)
        changed = (neighbours.before("enctr") == col("enctr")) & (
            previous_facility != col(FACILITY)
        )
        return {
            "left_facility": previous_facility,
            "changed_at": when(changed, col(EPOCH_SECOND_COLUMN)),
        }

    known_facility_visits = visits.encounters(FACILITY).where(col(FACILITY).isNotNull())
    pathways = summarise_timeline_encounters(
        known_facility_visits.with_neighbours(detect_facility_change),
        first_facility=min_by("left_facility", "changed_at"),
        second_facility=min_by(FACILITY, "changed_at"),
        final_facility=max_by(FACILITY, "changed_at"),
        stops=count("changed_at") + 1,
        to_final=F.max("changed_at") - F.min(EPOCH_SECOND_COLUMN),
    )
    return (
        pathways.where(col("stops") > 1)
        .groupBy("first_facility", "second_facility", "final_facility", "stops")
        .agg(
            count("*").alias("encounters"),
            seconds_to_hours(avg("to_final")).alias("mean_hours_to_final"),
        )
    )


def triage_changes(visits: Visits) -> DataFrame:
    """Count encounters whose most urgent later triage was more, equally or less urgent than the first."""
    triage = triage_level(col("triage_category"))
    encounters = summarise_timeline_encounters(
        visits.encounters(FACILITY, "triage_category"),
        first_facility=first_episode_value(FACILITY),
        first_triage=first_episode_value(triage),
        later_triage=F.min(when(~col("opens_encounter"), triage)),
    )
    first_triage = col("first_triage")
    later_triage = col("later_triage")
    return (
        encounters.dropna(subset=["first_triage", "later_triage"])
        .groupBy("first_facility", "first_triage")
        .agg(
            count("*").alias("encounters"),
            count_if(later_triage < first_triage).alias("escalated"),
            count_if(later_triage == first_triage).alias("unchanged"),
            count_if(later_triage > first_triage).alias("eased"),
        )
    )
