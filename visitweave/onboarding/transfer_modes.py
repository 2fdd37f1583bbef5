"""Infer which separation labels indicate a transfer from each patient's next visit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, sqrt, when

from visitweave.functions.clinical import facilities_differ, holds
from visitweave.operators.timelines import Neighbours
from visitweave.schema import FACILITY, SEPARATION
from visitweave.visits import Visits, is_identified_patient

MIN_MOVE_RATE = 0.25
# Standard normal quantile for a two-sided 95% confidence interval.
_Z_SCORE = 1.96


def suggest_transfer_modes(
    visits: Visits, min_rate: float = MIN_MOVE_RATE
) -> DataFrame:
    """Classify each separation label by how often the next visit is at another facility.

    An episode counts as `moved` if the next visit is at another known facility and within the
    transfer limit. The placeholder patient number is excluded, since its next visit belongs to a
    different person. Episodes without a label are also excluded. Suggestions differ from the
    configured modes only on clear evidence: a label is added if the lower bound of its rate's 95%
    Wilson interval is at least `min_rate`, and removed if the upper bound is below `min_rate`.

    Returns:
        One row per observed label, with the `episodes` and `moved` counts, the interval bounds
        `rate_low` and `rate_high`, and whether it is `configured` and `suggested` as a transfer.
    """
    transfer_seconds = visits.rules.transfer_seconds

    def build_moved_flag(neighbours: Neighbours) -> dict[str, Column]:
        facility_changed = facilities_differ(neighbours.after(FACILITY), col(FACILITY))
        return {
            "moved": facility_changed
            & holds(neighbours.seconds_until() < transfer_seconds)
        }

    timelines = (
        visits.where(is_identified_patient())
        .timelines(SEPARATION, FACILITY)
        .with_neighbours(build_moved_flag)
    )
    lower, upper = _wilson_interval(col("moved"), col("episodes"))
    decision_bound = when(col("configured"), col("rate_high")).otherwise(
        col("rate_low")
    )
    return (
        timelines.select(SEPARATION, "moved")
        .dropna(subset=SEPARATION)
        .groupBy(SEPARATION)
        .agg(count("*").alias("episodes"), count_if("moved").alias("moved"))
        .withColumns(
            {
                "rate_low": lower,
                "rate_high": upper,
                "configured": visits.rules.is_transfer(),
            }
        )
        .withColumn("suggested", decision_bound >= min_rate)
    )


def _wilson_interval(successes: Column, trials: Column) -> tuple[Column, Column]:
    centre = successes + _Z_SCORE**2 / 2
    margin = _Z_SCORE * sqrt(successes * (1 - successes / trials) + _Z_SCORE**2 / 4)
    return (centre - margin) / (trials + _Z_SCORE**2), (centre + margin) / (
        trials + _Z_SCORE**2
    )
