"""Group visits of unidentified patients into encounters by age, diagnosis and location.

Two visits with the same age and diagnosis are linked if they overlap in the same area, or if the
earlier was a transfer and the later is an arrival at another facility within the transfer limit.
Matching pairs are never enumerated: each visit gets only the few links needed to produce the same
connected components.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lag,
    last,
    lit,
    min_by,
    struct,
    when,
)

from visitweave.functions.clinical import plausible_age
from visitweave.functions.times import epoch_seconds
from visitweave.operators.encounters import assumed_end
from visitweave.operators.identity import resolve_patient_links
from visitweave.operators.prepare import first_per_key, filter_valid_arrivals
from visitweave.operators.ranking import number_sorted, number_within_groups
from visitweave.operators.skew import salted_join
from visitweave.operators.timelines import EPOCH_SECOND_COLUMN, cumulative_window
from visitweave.rules import EncounterRules
from visitweave.schema import AREA, DIAGNOSIS, FACILITY, PLACEHOLDER_PPN, SEPARATION
from visitweave.storage import checkpoint
from visitweave.visits import Visits

MATCH_COLUMNS = ("age_recode", DIAGNOSIS, FACILITY, AREA, SEPARATION)
_PROFILE_COLUMNS = ("age_recode", DIAGNOSIS)


def _slot(seconds: int) -> Column:
    return floor(col(EPOCH_SECOND_COLUMN) / max(seconds, 1))


def _explode_time_buckets(visits: DataFrame, seconds: int) -> DataFrame:
    """Emit each visit in its own and the previous time bucket, to cover all its predecessors."""
    return visits.withColumn("slot", explode(array(_slot(seconds), _slot(seconds) - 1)))


def _overlap_links(visits: DataFrame, seconds: int) -> DataFrame:
    window = Window.partitionBy(*_PROFILE_COLUMNS, AREA, "slot").orderBy(
        EPOCH_SECOND_COLUMN, "source_row"
    )
    overlaps_previous = (
        col(EPOCH_SECOND_COLUMN) - lag(EPOCH_SECOND_COLUMN).over(window) <= seconds
    )
    bucketed = _explode_time_buckets(visits.dropna(subset=AREA), seconds)
    return bucketed.select(
        "source_row", when(overlaps_previous, lag("source_row").over(window))
    )


def _transfer_links(visits: DataFrame, rules: EncounterRules) -> DataFrame:
    """Link transfers to arrivals at other facilities, using one timeline per sending facility.

    Each transfer is linked to the next arrival. Each arrival is linked to the last transfer before
    the previous arrival, which is connected to all earlier transfers still within the time limit.
    """
    partition_cols = [*_PROFILE_COLUMNS, "slot", "sender"]
    seconds = rules.transfer_seconds
    facility_visits = visits.dropna(subset=FACILITY).withColumn(
        "visit", struct(EPOCH_SECOND_COLUMN, "source_row")
    )
    transfers = facility_visits.where(rules.is_transfer()).withColumns(
        {"slot": _slot(seconds), "sender": col(FACILITY)}
    )
    senders = transfers.select(partition_cols).distinct()
    arrivals = salted_join(
        _explode_time_buckets(facility_visits, seconds), senders, partition_cols[:-1]
    )
    events = transfers.select(
        *partition_cols, "visit", lit(True).alias("leaves")
    ).union(
        arrivals.where(col(FACILITY) != col("sender")).select(
            *partition_cols, "visit", lit(False)
        )
    )

    visit = col("visit")
    is_transfer = col("leaves")
    sort_cols = (visit[EPOCH_SECOND_COLUMN], is_transfer, visit.source_row)
    ascending_window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
    preceding_window = ascending_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = cumulative_window(
        Window.partitionBy(*partition_cols).orderBy(*map(desc, sort_cols))
    )
    next_arrival = last(when(~is_transfer, visit), ignorenulls=True).over(
        following_window
    )
    previous_arrival_transfer = last(
        when(~is_transfer, col("last_transfer")), ignorenulls=True
    ).over(preceding_window)
    return (
        events.withColumn(
            "last_transfer", last(when(is_transfer, visit), True).over(preceding_window)
        )
        .withColumn(
            "partner",
            when(is_transfer, next_arrival).otherwise(previous_arrival_transfer),
        )
        .where(
            F.abs(col("partner")[EPOCH_SECOND_COLUMN] - visit[EPOCH_SECOND_COLUMN])
            < seconds
        )
        .select("visit.source_row", "partner.source_row")
    )


def group_unidentified(visits: DataFrame, rules: EncounterRules) -> DataFrame:
    """Map each linked visit's `source_row` to `group_row`, the lowest `source_row` in its group.

    `visits` must have `source_row`, `arrival_dtg` and the `MATCH_COLUMNS`. Nulls never match.
    """
    linkable = visits.where(plausible_age(col("age_recode")).isNotNull())
    linkable = linkable.dropna(subset=[DIAGNOSIS, "arrival_dtg"])
    timestamped = linkable.withColumn(
        EPOCH_SECOND_COLUMN, epoch_seconds(col("arrival_dtg"))
    )
    links = _overlap_links(timestamped, rules.episode_seconds)
    if rules.uses_transfers:
        links = links.union(_transfer_links(timestamped, rules))
    groups = resolve_patient_links(checkpoint(links.toDF("ppn_a", "ppn_b").dropna()))
    return groups.toDF("source_row", "group_row", "group_size")


def split_placeholder_encounters(
    visits: Visits, placeholder: int = PLACEHOLDER_PPN
) -> DataFrame:
    """Add encounter fields to the placeholder's visits, treating each group as a separate patient.

    Visits with the same arrival time are duplicates only if age, area and diagnosis also match.
    `enctr` numbers the encounters across all groups, oldest first.
    """
    placeholder_visits = visits.where(col("ppn") == placeholder)
    dedupe_key = ["arrival_dtg", AREA, *_PROFILE_COLUMNS]
    deduped = checkpoint(
        first_per_key(
            filter_valid_arrivals(placeholder_visits.records(*MATCH_COLUMNS)),
            dedupe_key,
            "source_row",
        )
    )
    sort_cols = ("arrival_dtg", "source_row")
    grouped = deduped.join(
        group_unidentified(deduped, visits.rules), "source_row", "left"
    ).select(*sort_cols, coalesce("group_row", "source_row").alias("group_row"))
    episodes = checkpoint(
        number_within_groups(grouped, "enctr_episode", ["group_row"], *sort_cols)
    )
    encounters = episodes.groupBy("group_row").agg(
        F.min("arrival_dtg").alias("enctr_start_date"),
        min_by("source_row", "enctr_episode").alias("first_row"),
        F.max(assumed_end(visits.rules)).alias("enctr_disch_date"),
        count("*").alias("max_episodes"),
    )
    encounters = number_sorted(
        encounters, "enctr", "enctr_start_date", "first_row"
    ).rows
    return salted_join(episodes, encounters, ["group_row"]).drop(
        "group_row", "first_row"
    )
