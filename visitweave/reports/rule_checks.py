"""Reports on the sensitivity of encounters to the grouping rules and to data changes."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from visitweave.functions.clinical import facilities_differ, holds
from visitweave.functions.times import seconds_to_hours
from visitweave.operators.encounters import (
    build_encounter_boundaries,
    build_encounters,
    with_link_features,
)
from visitweave.operators.prepare import VISIT_KEY
from visitweave.operators.timelines import (
    Neighbours,
    AggregateSpec,
    latest_first_window,
    cumulative_window,
)
from visitweave.rules import EncounterRules, TransferRule
from visitweave.schema import FACILITY, SEPARATION
from visitweave.visits import Visits


def transfer_rule_differences(visits: Visits) -> DataFrame:
    """Return consecutive visits that only one of the two transfer rules links into an encounter."""
    rules = replace(visits.rules, transfer_rule=TransferRule.AS_CODED)
    pairs = visits.timelines(SEPARATION, FACILITY).with_neighbours(
        lambda neighbours: {
            "previous_row": neighbours.before("source_row"),
            "previous_separation": neighbours.before(SEPARATION),
            "previous_facility": neighbours.before(FACILITY),
            "gap": neighbours.seconds_since(),
        }
    )
    gap = col("gap")
    linked_as_coded = ~col("opens_encounter")
    linked_as_documented = (gap <= rules.episode_seconds) | (
        (gap < rules.transfer_seconds)
        & rules.is_transfer("previous_separation")
        & facilities_differ(col("previous_facility"), col(FACILITY))
    )
    return (
        build_encounters(pairs, rules)
        .where(linked_as_coded != linked_as_documented)
        .select(
            "source_row",
            "previous_row",
            "ppn",
            when(linked_as_coded, "as_coded")
            .otherwise("documented")
            .alias("joined_by"),
            seconds_to_hours(gap).alias("gap_hours"),
            "previous_separation",
            "previous_facility",
            col(FACILITY).alias("facility"),
        )
    )


def threshold_sensitivity(
    visits: Visits,
    episode_hours: Sequence[int] = (6, 12, 24),
    transfer_hours: Sequence[int] = (24, 48),
    transfer_rules: Sequence[TransferRule] = (
        TransferRule.AS_CODED,
        TransferRule.DOCUMENTED,
    ),
) -> DataFrame:
    """Count encounters for every combination of the given thresholds and transfer rules.

    All combinations are computed as columns over the same windows, so they share one shuffle and
    one sort.
    """
    rule_grid = [
        EncounterRules(*params)
        for params in product(episode_hours, transfer_hours, transfer_rules)
    ]
    boundaries = {
        f"size_{i}": build_encounter_boundaries(rules, tag=str(i))
        for i, rules in enumerate(rule_grid)
    }
    aggregates = {"episodes": AggregateSpec(F.sum, lit(1))}
    for boundary in boundaries.values():
        aggregates |= boundary.summaries

    # With a running episode count in descending time order, an encounter's size is the count at
    # its start minus the count at the start of the next encounter.
    later_window = latest_first_window().rowsBetween(Window.unboundedPreceding, -1)
    running_count = F.sum("episodes").over(cumulative_window(latest_first_window()))
    start_counts = {
        name: when(boundary.opens, running_count)
        for name, boundary in boundaries.items()
    }
    sizes = {
        name: col(name) - coalesce(F.max(name).over(later_window), lit(0))
        for name in boundaries
    }
    as_coded_rules = replace(visits.rules, transfer_rule=TransferRule.AS_CODED)
    encounter_sizes = (
        with_link_features(visits.timelines(SEPARATION, FACILITY), as_coded_rules)
        .stretches(min(rules.episode_seconds for rules in rule_grid), aggregates)
        .per_patient(
            lambda df: df.withColumns(start_counts)
            .withColumns(sizes)
            .select(*boundaries)
        )
    )

    def build_metrics(rules: EncounterRules, size: Column) -> Column:
        return struct(
            lit(rules.episode_hours).alias("episode_hours"),
            lit(rules.transfer_hours).alias("transfer_hours"),
            lit(rules.transfer_rule.value).alias("transfer_rule"),
            coalesce(F.sum(size), lit(0)).alias("episodes"),
            count(size).alias("encounters"),
            count_if(size > 1).alias("multi_episode"),
            coalesce(F.max(size), lit(0)).alias("largest_encounter"),
        )

    metrics = array(
        *(build_metrics(rules, col(name)) for rules, name in zip(rule_grid, boundaries))
    )
    return encounter_sizes.agg(metrics.alias("outcomes")).select(inline("outcomes"))


def separation_reliability(visits: Visits) -> DataFrame:
    """Measure how well each mode of separation predicts a move to another hospital."""
    transfer_seconds = visits.rules.transfer_seconds

    def flag_moves(neighbours: Neighbours) -> dict[str, Column]:
        facility_changed = facilities_differ(neighbours.after(FACILITY), col(FACILITY))
        return {
            "moved": facility_changed
            & holds(neighbours.seconds_until() < transfer_seconds)
        }

    group_columns = (SEPARATION, "facility_type_chr")
    timelines = visits.timelines(*group_columns, FACILITY).with_neighbours(flag_moves)
    has_next_episode = col("enctr_episode") < col("max_episodes")
    return (
        build_encounters(timelines, visits.rules)
        .to_frame()
        .groupBy(*group_columns)
        .agg(
            count("*").alias("episodes"),
            count_if("moved").alias("moved"),
            count_if(has_next_episode).alias("continued"),
            count_if(col("moved") & ~has_next_episode).alias("moved_not_continued"),
        )
        .withColumn("move_rate", col("moved") / col("episodes"))
    )


def encounter_crosswalk(old_visits: Visits, new_visits: Visits) -> DataFrame:
    """Map old encounters to new ones by their shared visits, and flag splits and merges.

    `old_enctr` is null for added visits, and `new_enctr` is null for removed visits.
    """
    old_df = old_visits.encounters().select(*VISIT_KEY, col("enctr").alias("old_enctr"))
    new_df = new_visits.encounters().select(*VISIT_KEY, col("enctr").alias("new_enctr"))

    def is_one_to_many(source_column: str, target_column: str) -> Column:
        match_count = count(target_column).over(
            Window.partitionBy("ppn", source_column)
        )
        return col(source_column).isNotNull() & (match_count > 1)

    return (
        old_df.join(new_df, list(VISIT_KEY), "full")
        .groupBy("ppn", "old_enctr", "new_enctr")
        .agg(count("*").alias("episodes"))
        .repartition("ppn")
        .withColumn("is_split", is_one_to_many("old_enctr", "new_enctr"))
        .withColumn("is_merged", is_one_to_many("new_enctr", "old_enctr"))
    )
