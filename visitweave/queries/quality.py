"""Data quality queries on the source data."""

from pyspark.sql import DataFrame, SparkSession

from visitweave.plans import quarantine, reconcile
from visitweave.reports import code_repairs, quality
from visitweave.sources.tables import read_table, read_unlabelled_visits, read_visits
from visitweave.storage import new_work_folder


def quarantine_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw visits excluded from encounters, with the reason and any row retained instead."""
    raw_df = read_table(spark, data_dir, "ed_episodes")
    return quarantine.quarantine_episodes(
        raw_df, new_work_folder(spark, "quarantine")
    ).select(
        "source_row",
        "ppn",
        "arrival_date",
        "arrival_time",
        "reason",
        "kept_row",
        "dropped",
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where deduplication discards conflicting values."""
    return quality.duplicate_conflicts(read_visits(spark, data_dir))


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes in the data that don't map to a label."""
    return quality.unknown_codes(read_visits(spark, data_dir))


def facility_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each facility's records by type of data quality issue."""
    return quality.facility_data_quality(read_visits(spark, data_dir))


def facility_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of a week or more in which a facility reported no visits."""
    return quality.facility_reporting_gaps(read_visits(spark, data_dir))


def visits_after_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patient numbers with visits after a recorded death."""
    return quality.visits_after_death(read_visits(spark, data_dir))


def encounter_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct encounters that share an ID."""
    return quality.encounter_id_collisions(read_visits(spark, data_dir))


def reused_record_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find record numbers used by more than one visit."""
    return quality.reused_record_numbers(read_unlabelled_visits(spark, data_dir))


def age_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patient numbers whose recorded ages are inconsistent with a single person."""
    return quality.age_conflicts(read_unlabelled_visits(spark, data_dir))


def suggest_code_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely valid code for each unknown code."""
    return code_repairs.suggest_code_repairs(read_visits(spark, data_dir))


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job and return the control totals collected during the write."""
    return reconcile.run_reconciled(
        read_visits(spark, data_dir), new_work_folder(spark, "run")
    )
