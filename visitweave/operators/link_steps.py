"""Step-by-step implementation of the as-coded transfer rule.

`build_encounters` produces the same encounter numbers in fewer passes. These steps keep their
intermediate columns, so that an analyst can see why two visits were or weren't linked.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, last, when

from visitweave.functions.clinical import facilities_differ, holds
from visitweave.operators.overlaps import with_overlap_counts
from visitweave.operators.timelines import (
    Neighbours,
    AggregateSpec,
    Timelines,
    latest_first_window,
    cumulative_window,
)
from visitweave.rules import DEFAULT_RULES, EncounterRules
from visitweave.schema import FACILITY


def with_transfer_links(
    timelines: Timelines, rules: EncounterRules = DEFAULT_RULES
) -> Timelines:
    """Add `transfer_link` and its three conditions.

    `after_transfer` and `facility_changed` use the previous visit, and `next_within_limit` uses the
    next one. A missing neighbour or label makes a condition false.
    """

    def build_conditions(neighbours: Neighbours) -> dict[str, Column]:
        return {
            "after_transfer": holds(neighbours.before(rules.is_transfer())),
            "facility_changed": facilities_differ(
                neighbours.before(FACILITY), col(FACILITY)
            ),
            "next_within_limit": holds(
                neighbours.seconds_until() < rules.transfer_seconds
            ),
        }

    is_linked = (
        col("after_transfer") & col("facility_changed") & col("next_within_limit")
    )
    return timelines.with_neighbours(build_conditions).with_columns(
        {"transfer_link": is_linked}
    )


def with_provisional_numbers(
    timelines: Timelines, rules: EncounterRules = DEFAULT_RULES
) -> Timelines:
    """Add `provisional_enctr`, an encounter number based on direct links only.

    A visit is `same_as_next` if it overlaps exactly one later visit or has a transfer link. Any
    other visit has an `enctr_step` of 1, which increments the number for the next visit.
    """
    same_as_next = (col("lag_dist") == 1) | col("transfer_link")
    step = col("enctr_step")
    return (
        with_overlap_counts(with_transfer_links(timelines, rules), rules)
        .with_columns(
            {"same_as_next": same_as_next, "enctr_step": (~same_as_next).cast("int")}
        )
        .with_running_total("_steps", step)
        .with_columns({"provisional_enctr": col("_steps") - step + 1})
        .drop("_steps")
    )


def with_merged_chains(
    timelines: Timelines, rules: EncounterRules = DEFAULT_RULES
) -> Timelines:
    """Assign every visit in an overlap chain the provisional number of the chain's last visit.

    That visit, `root_row`, is the root of the anchor chain: the first visit at or after the current
    one that overlaps no later visit. A single backward fill finds it for chains of any length.
    `merged_enctr` is its provisional number, and `enctr` is the dense rank of `merged_enctr`.
    """
    ends_chain = col("lag_dist") == 0
    aggregates = {
        "_end_row": AggregateSpec(F.max, when(ends_chain, col("source_row"))),
        "_end_number": AggregateSpec(F.max, when(ends_chain, col("provisional_enctr"))),
    }
    backfill_window = cumulative_window(latest_first_window())
    root_columns = {
        "root_row": last("_end_row", ignorenulls=True).over(backfill_window),
        "merged_enctr": last("_end_number", ignorenulls=True).over(backfill_window),
    }
    encounter_number = dense_rank().over(
        Window.partitionBy("ppn").orderBy("merged_enctr")
    )

    def merge_chains(stretches: DataFrame) -> DataFrame:
        return stretches.withColumns(root_columns).withColumn(
            "enctr", encounter_number.cast("bigint")
        )

    return (
        with_provisional_numbers(timelines, rules)
        .with_stretches(rules.episode_seconds, aggregates, merge_chains)
        .with_columns({"relabelled": col("merged_enctr") != col("provisional_enctr")})
    )
