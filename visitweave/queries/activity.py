"""Queries on emergency care volumes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from visitweave.queries.period import FIRST_DAY, LAST_DAY
from visitweave.reports import activity, disclosure
from visitweave.sources.tables import read_visits

BASELINE_WEEKS = 8


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly visits, encounters, patients and admissions by facility and area."""
    return activity.activity_rollup(read_visits(spark, data_dir))


def encounter_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly distribution of encounter visit counts and durations."""
    return activity.encounter_size_distribution(read_visits(spark, data_dir))


def daily_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent visits per facility and day."""
    return activity.daily_peak_load(read_visits(spark, data_dir))


def daily_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each area's daily encounters to its baseline, once a full baseline is available."""
    first_day = FIRST_DAY + timedelta(weeks=BASELINE_WEEKS)
    return activity.daily_surges(
        read_visits(spark, data_dir), first_day, LAST_DAY, BASELINE_WEEKS
    )


def top_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent final diagnoses per area and year."""
    return activity.top_diagnoses(read_visits(spark, data_dir))


def injury_encounter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count injury encounters and visits by year and age."""
    return activity.injury_encounter_counts(read_visits(spark, data_dir))


def safe_release_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters by facility, month and age, with totals, suppressing counts under five."""
    return disclosure.safe_release_counts(read_visits(spark, data_dir))
