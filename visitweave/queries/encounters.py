"""Queries that group episodes into encounters and compare grouping rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from visitweave.operators import output, unidentified
from visitweave.operators.encounters import group_recorded_stays
from visitweave.plans import encounter_job, publish
from visitweave.reports import rule_checks
from visitweave.rules import EncounterRules, TransferRule
from visitweave.schema import ENCOUNTER_COLUMNS
from visitweave.sources.tables import read_unlabelled_visits, read_visits
from visitweave.storage import checkpoint, new_work_folder

_EPISODE_KEY_COLUMNS = ("source_row", "ppn", "arrival_dtg")


def build_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid episodes with their encounter fields, using the as-coded transfer rule."""
    return output.encounter_fields(
        read_visits(spark, data_dir).encounters("project_recnum")
    )


def write_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job on the stored tables and return its output with period structs flattened."""
    episodes = encounter_job.episodes_to_encounters(read_visits(spark, data_dir))
    saved_df = encounter_job.write_encounters(
        episodes, new_work_folder(spark, "encounters")
    )
    period_columns = ("episode_pd", "enctr_pd")
    suffix_to_field = {"from": "start", "to": "end"}
    flat_columns = {
        f"{name}_{suffix}": col(name)[field]
        for name in period_columns
        for suffix, field in suffix_to_field.items()
    }
    return saved_df.withColumns(flat_columns).drop(*period_columns)


def encounters_documented_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build encounters using the documented rule, which links a transfer to the next visit."""
    visits = read_visits(
        spark, data_dir, EncounterRules(transfer_rule=TransferRule.DOCUMENTED)
    )
    return visits.encounters().select(*_EPISODE_KEY_COLUMNS, *ENCOUNTER_COLUMNS)


def encounters_overlap_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build encounters from time overlap only."""
    visits = read_unlabelled_visits(spark, data_dir)
    return visits.encounters().select(*_EPISODE_KEY_COLUMNS, *ENCOUNTER_COLUMNS)


def encounters_recorded_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build encounters from recorded departures, allowing a 24-hour gap between stays."""
    visits = read_unlabelled_visits(spark, data_dir)
    stays = group_recorded_stays(visits.timelines("departure_date", "departure_time"))
    return stays.select(
        *_EPISODE_KEY_COLUMNS, "episode_pd_end", "end_assumed", *ENCOUNTER_COLUMNS
    )


def split_placeholder_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split placeholder-patient visits into plausible encounters by age, location and complaint."""
    split_df = unidentified.split_placeholder_encounters(read_visits(spark, data_dir))
    return split_df.select("source_row", "arrival_dtg", *ENCOUNTER_COLUMNS)


def attach_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join encounter fields on record number, showing the fan-out caused by duplicate join keys."""
    grouped = read_visits(spark, data_dir).encounters(
        "project_recnum", keep_invalid=True
    )
    encounters_df = checkpoint(output.encounter_fields(grouped))
    episodes = encounters_df.select(*_EPISODE_KEY_COLUMNS, "project_recnum")
    return output.attach_encounters(
        episodes, encounters_df.dropna(subset="enctr")
    ).select(
        "source_row",
        "matched_row",
        "ppn",
        "project_recnum",
        "arrival_dtg",
        "match_count",
        *ENCOUNTER_COLUMNS,
        "enctr_id",
    )


def encounter_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a table with one row per encounter."""
    path = new_work_folder(spark, "encounter-table")
    return publish.publish_encounter_table(read_visits(spark, data_dir), path)


def transfer_rule_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consecutive visits that the two transfer rules group differently."""
    return rule_checks.transfer_rule_differences(read_visits(spark, data_dir))


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters for twelve combinations of thresholds and transfer rule."""
    return rule_checks.threshold_sensitivity(read_visits(spark, data_dir))


def separation_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each mode of separation is followed by a move to another hospital."""
    return rule_checks.separation_reliability(read_visits(spark, data_dir))
