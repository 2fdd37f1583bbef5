"""Incremental merge and refresh of saved episodes and encounters from a change feed.

Both jobs track the latest update for each record, including deletes, and apply only newer ones.
A feed can therefore be split into any number of deliveries, arrive out of order, or be replayed.
"""

from dataclasses import asdict, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from visitweave.operators import updates as feed
from visitweave.operators.lookups import Lookups
from visitweave.operators.output import encounter_fields
from visitweave.operators.prepare import VISIT_KEY, is_valid, parse_arrival
from visitweave.operators.screening import filter_possible_matches
from visitweave.operators.skew import find_hot_keys, salted_join
from visitweave.rules import DEFAULT_RULES, EncounterRules
from visitweave.schema import GROUPING_COLUMNS, resolve_source_columns
from visitweave.sources.editions import current_edition, new_edition
from visitweave.sources.versioned import (
    MAX_BROADCAST_CHANGES,
    VERSION_COLUMN,
    VersionedTable,
)
from visitweave.storage import (
    checkpoint,
    list_names,
    require_same_settings,
    save_new_table,
)
from visitweave.visits import Visits


class MergedEpisodes(NamedTuple):
    """The merged rows and the latest `update_seq` for each updated `project_recnum`."""

    rows: DataFrame
    decisions: DataFrame


def read_merged(spark: SparkSession, folder: str) -> MergedEpisodes | None:
    """Read the output of a completed merge from `folder`, or return None if there is none."""
    folder = current_edition(spark, folder)
    if "decisions" not in list_names(spark, folder):
        return None
    return MergedEpisodes(
        *(spark.read.parquet(f"{folder}/{n}") for n in ("episodes", "decisions"))
    )


def run_merge(
    base: DataFrame | MergedEpisodes, updates: DataFrame, folder: str
) -> MergedEpisodes:
    """Write merged `episodes`, `decisions` and a `quarantine` of rejected updates to `folder`.

    `base` is the original episode table or the result of the previous merge. It is never modified,
    and the three tables are published as one edition, so an interrupted merge is safe to rerun.
    """
    latest_updates = feed.get_latest_updates(updates)
    decisions = latest_updates.select(*feed.DECISION_COLUMNS)
    if isinstance(base, MergedEpisodes):
        base, previous_decisions = base
        latest_updates = feed.filter_newer_updates(latest_updates, previous_decisions)
        max_seq = F.max("update_seq").alias("update_seq")
        decisions = (
            decisions.unionByName(previous_decisions)
            .groupBy("project_recnum")
            .agg(max_seq)
        )
    else:
        _require_unmerged_episodes(base)
    with new_edition(updates.sparkSession, folder) as edition:
        save_new_table(feed.get_rejected_updates(updates), f"{edition}/quarantine")
        merged_df = save_new_table(
            feed.merge_updates(base, latest_updates), f"{edition}/episodes"
        )
        return MergedEpisodes(
            merged_df, save_new_table(decisions, f"{edition}/decisions")
        )


def _require_unmerged_episodes(episodes: DataFrame) -> None:
    if "origin_row" in episodes.columns:
        raise ValueError(
            "Merged rows alone don't tell which records were deleted. Give a merge the whole "
            "result of the one before, and a refresh the original episodes."
        )


def apply_updates(visits: Visits, latest_updates: DataFrame) -> Visits:
    """Apply the output of `get_latest_updates` to `visits`.

    Existing rows take precedence over updates during deduplication.
    """
    merged_df = feed.with_merged_source_row(
        feed.merge_updates(visits.raw, latest_updates)
    )
    # Detect hot keys on the two inputs to avoid evaluating the merge just to measure skew.
    patient_keys = visits.raw.select("ppn").union(latest_updates.select("ppn")).dropna()
    return replace(
        visits, raw=merged_df, hot_patients=find_hot_keys(patient_keys, ["ppn"])
    )


class _RefreshStore(NamedTuple):
    """State tables for incremental refresh, each laid out for its lookup pattern.

    Attributes:
        encounters: Valid episodes with their encounter fields.
        originals: Original rows that an update could replace, clustered by record number.
        applied: The latest update for each record, clustered by record number.
        reports: Current rows for all patients, including duplicates, clustered by patient.
    """

    encounters: VersionedTable
    originals: VersionedTable
    applied: VersionedTable
    reports: VersionedTable


def open_encounter_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the versioned table of valid episodes and their encounter fields."""
    return VersionedTable(spark, path, VISIT_KEY)


def _open_refresh_store(spark: SparkSession, path: str) -> _RefreshStore:
    return _RefreshStore(
        open_encounter_table(spark, path),
        VersionedTable(spark, f"{path}/originals", cluster_by="project_recnum"),
        VersionedTable(
            spark, f"{path}/updates", ["project_recnum"], cluster_by="project_recnum"
        ),
        VersionedTable(
            spark, f"{path}/reports", ["ppn", "origin", "origin_row"], cluster_by="ppn"
        ),
    )


def _build_encounter_rows(visits: Visits) -> DataFrame:
    return encounter_fields(visits.encounters("project_recnum"), visits.rules).drop(
        "source_row"
    )


def initialize_refresh(visits: Visits, path: str) -> None:
    """Write the initial encounters and the state tables needed by later deliveries.

    If already initialized, only verify that the episodes, code lists and rules are unchanged.
    """
    spark = visits.raw.sparkSession
    _require_unmerged_episodes(visits.raw)
    require_same_settings(spark, path, visits.fingerprint)
    store = _open_refresh_store(spark, path)
    if not store.encounters.versions():
        episodes = visits.raw.select("source_row", *visits.grouping_columns).dropna(
            subset="ppn"
        )
        store.reports.write(0, feed.with_origin(episodes))
        store.originals.write(
            0, feed.with_origin(episodes.dropna(subset="project_recnum"))
        )
        store.encounters.write(0, _build_encounter_rows(visits))


def apply_delivery(
    updates: DataFrame,
    path: str,
    lookups: Lookups | None,
    rules: EncounterRules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally update the encounters at `path`, regrouping only the affected patients.

    A patient is affected by an upsert with their patient number or any update to one of their rows.
    The original episodes aren't required. A small delivery reads only the parts of the state tables
    that contain its records and patients, and unaffected patients are never shuffled or rewritten.
    New updates are persisted first, so the next refresh completes an interrupted one regardless of
    its own input. The code lists and rules must match those used by `initialize_refresh`.

    Returns:
        The current table, where `regrouped` flags the rows of patients affected by the most recent
        delivery that contained new updates.
    """
    spark = updates.sparkSession
    store = _open_refresh_store(spark, path)
    if not store.encounters.versions():
        raise ValueError(
            f"{path} holds no encounters yet; start with the original episodes."
        )
    settings = {"code_lists": lookups and lookups.fingerprint, **asdict(rules)}
    require_same_settings(spark, path, settings)

    columns = resolve_source_columns(
        GROUPING_COLUMNS, lookups.mappings if lookups else ()
    )
    new_updates = checkpoint(
        feed.get_latest_updates(updates).select("update_seq", "change_type", *columns)
    )
    if store.applied.versions():
        new_updates = checkpoint(
            feed.filter_newer_updates(
                new_updates, _lookup_rows(store.applied, new_updates)
            )
        )
    if not new_updates.isEmpty():
        store.applied.write(len(store.applied.versions()) + 1, new_updates)
    for version in sorted(
        set(store.applied.versions()) - set(store.encounters.versions())
    ):
        _regroup_affected_patients(store, version, lookups, rules)

    latest_version = max(store.encounters.versions()[-1], 1)
    return (
        store.encounters.read()
        .withColumn("regrouped", col(VERSION_COLUMN) == latest_version)
        .drop(VERSION_COLUMN)
    )


def refresh_encounters(visits: Visits, updates: DataFrame, path: str) -> DataFrame:
    """Run `initialize_refresh`, then `apply_delivery`. Later deliveries need only the latter."""
    initialize_refresh(visits, path)
    return apply_delivery(updates, path, visits.lookups, visits.rules)


def _lookup_rows(
    table: VersionedTable, keys_df: DataFrame, before: int | None = None
) -> DataFrame:
    """Return rows whose clustering key (record or patient number) appears in `keys_df`."""
    join_key = [table.cluster_by]
    distinct_keys = keys_df.select(join_key).distinct()
    can_broadcast = keys_df.count() <= MAX_BROADCAST_CHANGES

    def filter_by_keys(df: DataFrame) -> DataFrame:
        if can_broadcast:
            return df.join(broadcast(distinct_keys), join_key, "left_semi")
        df = filter_possible_matches(df, keys_df, join_key)
        return salted_join(
            df, distinct_keys, join_key, "left_semi", spread_by=struct(*df.columns)
        )

    return checkpoint(
        table.read(before, filter_by_keys, near=keys_df).drop(VERSION_COLUMN)
    )


def _regroup_affected_patients(
    store: _RefreshStore, version: int, lookups: Lookups | None, rules: EncounterRules
) -> None:
    new_updates = store.applied.written_by(version)
    replaced_df = _lookup_rows(store.originals, new_updates)
    if version > 1:
        replaced_df = checkpoint(
            feed.merge_updates(
                replaced_df, _lookup_rows(store.applied, new_updates, version)
            )
        )
    upserted_df = feed.get_upserted_rows(new_updates).dropna(subset="ppn")
    store.reports.write(
        version, upserted_df.to(replaced_df.schema), removed=replaced_df
    )

    affected_patients = replaced_df.select("ppn").union(upserted_df.select("ppn"))
    current_df = feed.with_merged_source_row(
        _lookup_rows(store.reports, affected_patients, version + 1)
    )
    removed_df = parse_arrival(replaced_df, rules).where(is_valid())
    store.encounters.write(
        version, _build_encounter_rows(Visits(current_df, lookups, rules)), removed_df
    )
