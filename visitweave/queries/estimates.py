"""Approximate queries backed by data sketches."""

from pyspark.sql import DataFrame, SparkSession

from visitweave.sketches import patients, profile
from visitweave.sources.tables import read_table, read_visits
from visitweave.storage import new_work_folder

# Columns that often contain placeholder or default values.
MONITORED_COLUMNS = (
    "ppn",
    "project_recnum",
    "arrival_time",
    "ed_diagnosis_code",
    "ed_diagnosis_code_sct",
    "text_dx",
)


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per area and period from saved monthly sketches."""
    path = new_work_folder(spark, "sketches")
    sketches = patients.save_monthly_sketches(read_visits(spark, data_dir), path)
    return patients.estimate_patients_by_period(sketches)


def approx_shared_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of patients shared by each pair of facilities."""
    return patients.estimate_shared_patients(read_visits(spark, data_dir))


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the time to the next visit, by mode of separation."""
    return patients.estimate_gap_quantiles(read_visits(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw values with a frequency of at least 0.1% in their column."""
    return profile.find_frequent_values(
        read_table(spark, data_dir, "ed_episodes"), MONITORED_COLUMNS
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, padding, length and cardinality for each raw column."""
    return profile.profile_columns(read_table(spark, data_dir, "ed_episodes"))
