"""Queries that apply the `episode_updates` table."""

from pyspark.sql import DataFrame, SparkSession

from visitweave.operators.prepare import is_valid
from visitweave.operators.updates import get_latest_updates
from visitweave.plans import as_of, encounter_job, history, refresh
from visitweave.queries.period import LAST_PUBLICATION
from visitweave.reports import rule_checks
from visitweave.schema import DIAGNOSIS, ENCOUNTER_COLUMNS, GROUPING_COLUMNS
from visitweave.sources.tables import read_lookups, read_table, read_visits
from visitweave.storage import checkpoint, new_work_folder
from visitweave.visits import Visits


def merge_episode_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all valid updates into the stored episodes and return each row with its origin."""
    stored = read_table(spark, data_dir, "ed_episodes")
    updates = read_table(spark, data_dir, "episode_updates")
    merged = refresh.run_merge(stored, updates, new_work_folder(spark, "merge"))
    return merged.rows.select("origin", "origin_row", *GROUPING_COLUMNS, DIAGNOSIS)


def merged_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main encounter job on the merge output and return the valid episodes it writes."""
    stored = read_table(spark, data_dir, "ed_episodes")
    merge_dir = new_work_folder(spark, "merge")
    refresh.run_merge(stored, read_table(spark, data_dir, "episode_updates"), merge_dir)
    merged = encounter_job.open_episodes(spark, merge_dir, "parquet")
    episodes = encounter_job.episodes_to_encounters(
        Visits(merged, read_lookups(spark, data_dir))
    )
    saved = encounter_job.write_encounters(
        episodes, new_work_folder(spark, "encounters")
    )
    return saved.where(is_valid()).select(
        "ppn", "arrival_dtg", "project_recnum", *ENCOUNTER_COLUMNS, "enctr_id"
    )


def episode_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each record with its validity period (SCD Type 2)."""
    stored = read_table(spark, data_dir, "ed_episodes")
    updates = read_table(spark, data_dir, "episode_updates")
    record_key, *value_cols = GROUPING_COLUMNS
    history_df = history.save_episode_history(
        stored, updates, new_work_folder(spark, "history")
    )
    version_cols = ("origin", "origin_row", record_key, *history.VERSION_COLUMNS)
    return history_df.select(*version_cols, *value_cols, DIAGNOSIS)


def encounters_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encounters as of the last publication, with the changes to each since then."""
    stored = read_table(spark, data_dir, "ed_episodes")
    updates = read_table(spark, data_dir, "episode_updates")
    history_df = history.save_episode_history(
        stored, updates, new_work_folder(spark, "history")
    )
    path = new_work_folder(spark, "as-of")
    return as_of.encounters_as_of(
        history_df, LAST_PUBLICATION, read_lookups(spark, data_dir), path
    )


def refresh_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the encounters, then refresh them incrementally by regrouping the affected patients."""
    updates = read_table(spark, data_dir, "episode_updates")
    path = new_work_folder(spark, "refresh")
    return refresh.refresh_encounters(
        read_visits(spark, data_dir), updates, path
    ).select(
        "ppn",
        "arrival_dtg",
        "project_recnum",
        *ENCOUNTER_COLUMNS,
        "enctr_id",
        "regrouped"
    )


def encounter_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map encounters before the updates to the corresponding encounters after them."""
    visits = read_visits(spark, data_dir)
    latest_updates = checkpoint(
        get_latest_updates(read_table(spark, data_dir, "episode_updates"))
    )
    return rule_checks.encounter_crosswalk(
        visits, refresh.apply_updates(visits, latest_updates)
    )
