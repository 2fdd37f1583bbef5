"""Outlines: compacted timelines that group into the same encounters as the full timelines.

Visits in the same episode-length time bucket (`slot`) always share an encounter, and the grouping
rules look at most two visits back or ahead. A bucket therefore needs only its first two and last
two visits, plus one aggregate row for those in between. A micro-batch rebuilds only the buckets it
affects, and the placeholder patient's timeline stays at ten rows a day regardless of visit count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, least, row_number, when

from visitweave.functions.times import epoch_seconds
from visitweave.operators.encounters import (
    group_linked_episodes,
    first_episode_value,
    last_episode_value,
    summarise_timeline_encounters,
    is_transfer_in,
    with_link_features,
)
from visitweave.operators.skew import NO_HOT_KEYS
from visitweave.operators.timelines import (
    MAX_NEIGHBOUR_OFFSET,
    EPOCH_SECOND_COLUMN,
    Neighbours,
    Timelines,
    latest_first_window,
    whole,
)
from visitweave.rules import EncounterRules
from visitweave.schema import FACILITY, SEPARATION


def outline_time_bucket(rules: EncounterRules) -> Column:
    """Return the index of the episode-length time bucket that contains a visit's arrival."""
    return floor(epoch_seconds(col("arrival_dtg")) / rules.episode_seconds)


def build_outline(episodes_df: DataFrame, rules: EncounterRules) -> DataFrame:
    """Compact episodes into an outline.

    `episodes_df` must contain all valid, labelled episodes of each time bucket it covers, with the
    bucket index in `slot`. Each output row stores what can't be derived from its neighbours in the
    outline: whether all its visits were transferred in, and the longest gap from any of them to
    the next visit.
    """
    neighbours = Neighbours("slot")
    window = latest_first_window("slot")
    position = row_number().over(window)
    is_boundary = (
        least(position, count("*").over(whole(window)) + 1 - position)
        <= MAX_NEIGHBOUR_OFFSET
    )
    outline_columns = {
        "part": when(is_boundary, position),
        "known_in": when(
            neighbours.seconds_since().isNotNull(), is_transfer_in(neighbours, rules)
        ),
        "known_until": neighbours.seconds_until(),
    }
    return (
        episodes_df.withColumn(EPOCH_SECOND_COLUMN, epoch_seconds(col("arrival_dtg")))
        .withColumns(outline_columns)
        .groupBy("ppn", "slot", "part")
        .agg(
            *(
                first_episode_value(name).alias(name)
                for name in ("source_row", SEPARATION, FACILITY)
            ),
            F.min("arrival_dtg").alias("arrival_dtg"),
            count("*").alias("visits"),
            F.min("known_in").alias("known_in"),
            F.max("known_until").alias("known_until"),
        )
        .drop("part")
    )


def build_encounters_from_outlines(
    outlines_df: DataFrame, rules: EncounterRules
) -> DataFrame:
    """Return one row per encounter. `outlines_df` must contain each patient's complete outline."""
    timestamped_df = outlines_df.withColumn(
        EPOCH_SECOND_COLUMN, epoch_seconds(col("arrival_dtg"))
    )
    linked_timelines = with_link_features(
        Timelines(timestamped_df, None, NO_HOT_KEYS), rules
    ).with_columns(
        {
            "_transferred_in": coalesce("known_in", "_transferred_in"),
            "_until_next": coalesce("known_until", "_until_next"),
        }
    )
    encounters_df = summarise_timeline_encounters(
        group_linked_episodes(linked_timelines, rules),
        visits=F.sum("visits"),
        first_row=first_episode_value("source_row"),
        last_row=last_episode_value("source_row"),
    )
    return encounters_df.withColumn("max_episodes", col("visits")).drop("visits")
