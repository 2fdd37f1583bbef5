"""Arrival gaps, recency ranks and overlaps between a patient's visits.

All visits are assumed to have the same duration, with inclusive bounds. Two visits therefore
overlap if and only if their arrivals are at most that duration apart.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc_nulls_last,
    explode,
    floor,
    last,
    least,
    lit,
    row_number,
    sequence,
)

from visitweave.functions.clinical import holds
from visitweave.functions.times import seconds_to_hours
from visitweave.operators.encounters import assumed_end
from visitweave.operators.skew import PAIRING_ROWS, find_hot_keys, salted_join
from visitweave.operators.timelines import (
    EPOCH_SECOND_COLUMN,
    Neighbours,
    AggregateSpec,
    Timelines,
    cumulative_window,
)
from visitweave.rules import DEFAULT_RULES, SECONDS_PER_DAY, EncounterRules
from visitweave.storage import checkpoint


def with_arrival_gaps(timelines: Timelines) -> Timelines:
    """Add `hours_to_next` and `hours_since_previous`, which are null if there is no such visit."""
    return timelines.with_neighbours(
        lambda neighbours: {
            "hours_to_next": seconds_to_hours(neighbours.seconds_until()),
            "hours_since_previous": seconds_to_hours(neighbours.seconds_since()),
        }
    )


def with_overlap_flags(
    timelines: Timelines, rules: EncounterRules = DEFAULT_RULES
) -> Timelines:
    """Add `episode_pd_end` and `has_overlap`. Checking adjacent visits is enough to find overlap."""

    def build_overlap_flag(neighbours: Neighbours) -> dict[str, Column]:
        min_gap = least(neighbours.seconds_since(), neighbours.seconds_until())
        return {"has_overlap": holds(min_gap <= rules.episode_seconds)}

    return timelines.with_neighbours(build_overlap_flag).with_columns(
        {"episode_pd_end": assumed_end(rules)}
    )


def with_recency_ranks(timelines: Timelines) -> Timelines:
    """Add `item_no`, ranking a patient's visits from the latest (1). Null arrivals rank last."""
    recency_window = Window.partitionBy("ppn").orderBy(
        desc_nulls_last(EPOCH_SECOND_COLUMN)
    )
    with_counts = timelines.with_stretches(
        SECONDS_PER_DAY,
        {"_size": AggregateSpec(F.sum, lit(1))},
        lambda segments_df: segments_df.withColumn(
            "_from_here", F.sum("_size").over(cumulative_window(recency_window))
        ),
        running={"_place": lit(1)},
    )
    item_no = col("_from_here") - col("_place") + 1
    return with_counts.with_columns({"item_no": item_no}).drop("_from_here", "_place")


def with_overlap_counts(
    timelines: Timelines, rules: EncounterRules = DEFAULT_RULES
) -> Timelines:
    """Add `lag_dist`, `anchor_row` and `overlap_count` to each visit.

    `lag_dist` is the number of later overlapping visits, and `anchor_row` is the latest of them, or
    the visit itself if there are none. `overlap_count` counts all overlapping visits, including the
    visit itself.
    """
    duration = rules.episode_seconds

    # Spark recomputes a sliding frame for every row, which is quadratic on a dense timeline.
    # Expanding frames are updated incrementally, so use differences of cumulative counts instead.
    def build_overlap_columns(window: WindowSpec) -> dict[str, Column]:
        def expanding_frame(offset: int) -> WindowSpec:
            return window.rangeBetween(Window.unboundedPreceding, offset)

        cumulative_count = count("*").over(expanding_frame(duration))
        return {
            "lag_dist": cumulative_count - row_number().over(window),
            "overlap_count": cumulative_count
            - count("*").over(expanding_frame(-duration - 1)),
            "anchor_row": last("source_row").over(expanding_frame(duration)),
        }

    return timelines.with_surroundings(duration, build_overlap_columns)


def with_overlap_ranges(
    timelines: Timelines, rules: EncounterRules = DEFAULT_RULES
) -> Timelines:
    """Add the rank range of each visit's overlapping visits, `overlaps_with` to `overlaps_to`.

    The ranks are contiguous, so the two bounds can represent a list of any length.
    """
    ranked = with_recency_ranks(with_overlap_counts(timelines, rules))
    anchor_rank = col("item_no") - col("lag_dist")
    return ranked.with_columns(
        {
            "overlaps_with": anchor_rank,
            "overlaps_to": anchor_rank + col("overlap_count") - 1,
        }
    )


def overlap_list() -> Column:
    """Return the ranks of all overlapping visits as an array. Requires `with_overlap_ranges`."""
    return sequence("overlaps_with", "overlaps_to")


def find_overlap_pairs(
    timelines: Timelines, rules: EncounterRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per ordered pair of a patient's overlapping visits, including self-pairs.

    Each visit is joined only to the two time buckets that can contain an overlap, so the cost
    scales with the number of overlaps rather than quadratically with a patient's visits.
    """
    duration = rules.episode_seconds
    bucket_seconds = 2 * duration
    visits_df = checkpoint(timelines.select("source_row", "ppn", EPOCH_SECOND_COLUMN))
    first_bucket = floor((col(EPOCH_SECOND_COLUMN) - duration) / bucket_seconds)
    left_df = visits_df.withColumn(
        "slot", explode(array(first_bucket, first_bucket + 1))
    )
    right_df = visits_df.select(
        "ppn",
        floor(col(EPOCH_SECOND_COLUMN) / bucket_seconds).alias("slot"),
        col("source_row").alias("other_row"),
        col(EPOCH_SECOND_COLUMN).alias("other_second"),
    )
    join_keys = ["ppn", "slot"]
    overlap_seconds = duration - F.abs(col(EPOCH_SECOND_COLUMN) - col("other_second"))
    return (
        salted_join(
            left_df,
            right_df,
            join_keys,
            hot=find_hot_keys(left_df, join_keys, PAIRING_ROWS),
        )
        .where(overlap_seconds >= 0)
        .select(
            "source_row", "other_row", "ppn", overlap_seconds.alias("overlap_seconds")
        )
    )
