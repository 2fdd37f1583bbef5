"""Group each patient's episodes into numbered encounters.

A *chain* is a run of episodes in which each overlaps the previous one. A chain is never split; the
transfer rule only decides whether it continues the previous chain's encounter. Grouping is
therefore sessionization: flag each episode that starts an encounter, then take a running count.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from visitweave.functions.clinical import facilities_differ, holds
from visitweave.functions.times import parse_day_first, add_seconds
from visitweave.operators.prepare import is_valid
from visitweave.operators.timelines import (
    Neighbours,
    AggregateSpec,
    Timelines,
    latest_first_window,
    oldest_first_window,
    cumulative_window,
    whole,
)
from visitweave.rules import (
    DEFAULT_RULES,
    SECONDS_PER_HOUR,
    EncounterRules,
    TransferRule,
)
from visitweave.schema import DIAGNOSIS, ENCOUNTER_COLUMNS, FACILITY

_LINK_FEATURE_COLUMNS = (
    "_since_previous",
    "_until_next",
    "_until_second_next",
    "_transferred_in",
    "_previous_transferred_in",
)


class EncounterBoundaries(NamedTuple):
    """Per-stretch aggregates and the predicate on them that marks the start of an encounter."""

    summaries: dict[str, AggregateSpec]
    opens: Column


def is_transfer_in(neighbours: Neighbours, rules: EncounterRules) -> Column:
    """Return whether the previous visit was at another facility and ended in a transfer."""
    facility_changed = facilities_differ(neighbours.before(FACILITY), col(FACILITY))
    return facility_changed & neighbours.before(rules.is_transfer())


def with_link_features(timelines: Timelines, rules: EncounterRules) -> Timelines:
    """Add the lag/lead features used by the linking rules, independent of their time limits."""

    def build_features(neighbours: Neighbours) -> dict[str, Column]:
        columns = {
            "_since_previous": neighbours.seconds_since(),
            "_until_next": neighbours.seconds_until(),
            "_until_second_next": neighbours.seconds_until(2),
        }
        if rules.uses_transfers:
            is_transfer_out = rules.is_transfer()
            previous_facility_changed = facilities_differ(
                neighbours.before(FACILITY, 2), neighbours.before(FACILITY)
            )
            columns["_transferred_in"] = is_transfer_in(neighbours, rules)
            columns["_previous_transferred_in"] = (
                previous_facility_changed & neighbours.before(is_transfer_out, 2)
            )
        return columns

    return timelines.with_neighbours(build_features)


def build_encounter_boundaries(
    rules: EncounterRules, tag: str = ""
) -> EncounterBoundaries:
    """Build the encounter boundaries under `rules` for the output of `with_link_features`.

    `tag` is a suffix that prevents temporary column name collisions between rule sets.
    """
    since_previous = col("_since_previous")
    until_next = col("_until_next")
    episode_seconds = rules.episode_seconds
    transfer_seconds = rules.transfer_seconds
    starts_chain = ~holds(since_previous <= episode_seconds)
    if rules.transfer_rule is TransferRule.OFF:
        linked_to_previous = lit(False)
    elif rules.transfer_rule is TransferRule.DOCUMENTED:
        linked_to_previous = col("_transferred_in") & holds(
            since_previous < transfer_seconds
        )
    else:
        linked_to_previous = col("_previous_transferred_in") & holds(
            since_previous < transfer_seconds
        )

    boundary_col = f"_cut{tag}"
    chain_start_col = f"_chain{tag}"
    link_valid_col = f"_sound{tag}"
    aggregates = {
        boundary_col: AggregateSpec(F.max, starts_chain & ~linked_to_previous)
    }
    if rules.transfer_rule is not TransferRule.AS_CODED:
        return EncounterBoundaries(aggregates, col(boundary_col))

    # A transfer link into a chain is invalid if one of the chain's episodes overlaps two or more
    # later ones without having its own transfer link to the next. Scanning forward from the start
    # of the chain, whichever comes first decides: such an episode, or the end of the chain.
    linked_to_next = col("_transferred_in") & (until_next < transfer_seconds)
    invalidates_link = (col("_until_second_next") <= episode_seconds) & ~linked_to_next
    ends_chain = ~holds(until_next <= episode_seconds)
    aggregates[chain_start_col] = AggregateSpec(F.max, starts_chain)
    aggregates[link_valid_col] = AggregateSpec(
        F.min, when(invalidates_link, False).when(ends_chain, True)
    )
    is_link_valid = last(link_valid_col, ignorenulls=True).over(
        cumulative_window(latest_first_window())
    )
    return EncounterBoundaries(
        aggregates, col(boundary_col) | (col(chain_start_col) & ~is_link_valid)
    )


def _number_encounters(
    timelines: Timelines,
    min_gap_seconds: int,
    boundaries: EncounterBoundaries,
    totals: Mapping[str, AggregateSpec],
) -> Timelines:
    """Add the encounter columns, assuming arrivals under `min_gap_seconds` apart are never split."""
    totals = {
        "enctr_start_date": AggregateSpec(F.min, col("arrival_dtg")),
        "enctr_disch_date": AggregateSpec(F.max, col("episode_pd_end")),
        "max_episodes": AggregateSpec(F.sum, lit(1)),
        **totals,
    }
    encounter_window = oldest_first_window("enctr")
    stretch_size = col("_of_max_episodes")
    encounter_columns = {
        name: spec.combine(col(f"_of_{name}")).over(whole(encounter_window))
        for name, spec in totals.items()
    }
    encounter_columns["_earlier"] = (
        F.sum(stretch_size).over(cumulative_window(encounter_window)) - stretch_size
    )

    def assign_encounter_numbers(stretches: DataFrame) -> DataFrame:
        return (
            stretches.withColumn("_opens", boundaries.opens)
            .withColumn(
                "enctr",
                count_if("_opens").over(cumulative_window(oldest_first_window())),
            )
            .withColumns(encounter_columns)
        )

    aggregates = boundaries.summaries | {
        f"_of_{name}": spec for name, spec in totals.items()
    }
    position = col("_place")
    episode_columns = {
        "enctr_episode": col("_earlier") + position,
        "opens_encounter": col("_opens") & (position == 1),
    }
    return (
        timelines.with_stretches(
            min_gap_seconds,
            aggregates,
            assign_encounter_numbers,
            running={"_place": lit(1)},
        )
        .with_columns(episode_columns)
        .drop("_opens", "_earlier", "_place")
    )


def assumed_end(rules: EncounterRules) -> Column:
    """Return the arrival time plus the assumed episode duration."""
    return add_seconds(col("arrival_dtg"), rules.episode_seconds)


def build_encounters(
    timelines: Timelines,
    rules: EncounterRules = DEFAULT_RULES,
    totals: Mapping[str, AggregateSpec] | None = None,
    drop_columns: Sequence[str] = (),
) -> Timelines:
    """Group episodes by overlap and transfer.

    Adds `episode_pd_end`, `enctr` (from 1 per patient), `enctr_episode` (from 1 per encounter),
    `max_episodes`, `enctr_start_date`, `enctr_disch_date` and `opens_encounter`. Spark prunes the
    unused ones, and selecting only `opens_encounter` needs no sort beyond the timeline sort.

    Args:
        timelines: Must include the separation and facility labels unless transfers are off.
        rules: The time limits and the transfer rule.
        totals: Additional encounter-level aggregates to add to each episode.
        drop_columns: Columns needed only for linking. They are dropped before the episodes are
            sorted again and before long timelines are materialized, where Spark can't prune them.
    """
    return group_linked_episodes(
        with_link_features(timelines, rules).drop(*drop_columns), rules, totals
    )


def group_linked_episodes(
    timelines: Timelines,
    rules: EncounterRules,
    totals: Mapping[str, AggregateSpec] | None = None,
) -> Timelines:
    """Like `build_encounters`, for timelines that already have `with_link_features` applied."""
    with_ends = timelines.with_columns({"episode_pd_end": assumed_end(rules)})
    numbered = _number_encounters(
        with_ends,
        rules.episode_seconds,
        build_encounter_boundaries(rules),
        totals or {},
    )
    return numbered.drop(*_LINK_FEATURE_COLUMNS)


def nullify_invalid_encounters(encounters: Timelines) -> Timelines:
    """Set the encounter columns to null for episodes missing a patient number or arrival.

    These episodes can safely be grouped with the rest. They sort last and link to nothing, so they
    don't affect valid episodes' encounters, and no second table scan is needed to add them back.
    """
    is_valid_episode = is_valid()
    columns = ("episode_pd_end", "opens_encounter", *ENCOUNTER_COLUMNS)
    return encounters.with_columns(
        {name: when(is_valid_episode, col(name)) for name in columns}
    )


def with_recorded_ends(
    episodes: DataFrame, rules: EncounterRules = DEFAULT_RULES
) -> DataFrame:
    """Add `episode_pd_end` from the recorded departure.

    If it is unparseable or before the arrival, fall back to the assumed end and set `end_assumed`.
    """
    departure = col("_departure")
    is_valid_departure = holds(departure >= col("arrival_dtg"))
    end = when(is_valid_departure, departure).otherwise(assumed_end(rules))
    departure_columns = ("departure_date", "departure_time")
    return (
        parse_day_first(episodes, *departure_columns, "_departure", *rules.formats)
        .withColumns({"episode_pd_end": end, "end_assumed": ~is_valid_departure})
        .drop("_departure")
    )


def group_recorded_stays(
    timelines: Timelines, rules: EncounterRules = DEFAULT_RULES, gap_hours: float = 24
) -> Timelines:
    """Group episodes by their recorded stays, allowing up to `gap_hours` between stays.

    The gap is measured from the latest end of all earlier stays, so visits nested within a long
    stay belong to the same encounter. Transfers are ignored.
    """
    if gap_hours < 0:
        raise ValueError(f"gap_hours must not be negative, not {gap_hours}")
    gap_seconds = round(gap_hours * SECONDS_PER_HOUR)
    preceding_window = oldest_first_window().rowsBetween(Window.unboundedPreceding, -1)
    continues_encounter = col("_start") <= add_seconds(
        F.max("_end").over(preceding_window), gap_seconds
    )
    aggregates = {
        "_start": AggregateSpec(F.min, col("arrival_dtg")),
        "_end": AggregateSpec(F.max, col("episode_pd_end")),
    }
    with_ends = timelines.transform(lambda df: with_recorded_ends(df, rules))
    return _number_encounters(
        with_ends,
        gap_seconds + 1,
        EncounterBoundaries(aggregates, ~holds(continues_encounter)),
        {},
    )


def encounter_id(separator: str = "") -> Column:
    """Concatenate patient number, episode count and encounter number. Unique only with a separator."""
    parts = (col(name).cast("string") for name in ("ppn", "max_episodes", "enctr"))
    return when(col("enctr").isNotNull(), concat_ws(separator, *parts))


def encounter_key() -> Column:
    """Return a unique encounter ID."""
    return encounter_id("_")


def period(start: str, end: str) -> Column:
    """Return an inclusive interval of wall-clock times as a struct, or null if `end` is null."""
    interval = struct(col(start).alias("start"), col(end).alias("end"))
    return when(col(end).isNotNull(), interval)


def first_episode_value(value: Column | str) -> Column:
    """Aggregate: return `value` from the group's earliest episode, even if it is null."""
    return min_by(value, "arrival_dtg")


def last_episode_value(value: Column | str) -> Column:
    """Aggregate: return `value` from the group's latest episode, even if it is null."""
    return max_by(value, "arrival_dtg")


def final_diagnosis() -> Column:
    """Aggregate: return the group's latest non-null diagnosis."""
    return max_by(DIAGNOSIS, when(col(DIAGNOSIS).isNotNull(), col("arrival_dtg")))


def summarise_encounters(episodes: DataFrame, **measures: Column) -> DataFrame:
    """Aggregate grouped episodes to one row per encounter, with its period, size and `measures`.

    Period and size are recomputed here, which lets Spark prune the sort and window that would
    otherwise add them to every episode first.
    """
    return episodes.groupBy("ppn", "enctr").agg(
        F.min("arrival_dtg").alias("enctr_start_date"),
        F.max("episode_pd_end").alias("enctr_disch_date"),
        count("*").alias("max_episodes"),
        *(measure.alias(name) for name, measure in measures.items()),
    )


def summarise_timeline_encounters(
    encounters: Timelines, **measures: Column
) -> DataFrame:
    """Apply `summarise_encounters` to each patient's full timeline."""
    return encounters.per_patient(
        lambda episodes: summarise_encounters(episodes, **measures)
    )
