"""Queries for statistical analysis of encounters."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from visitweave.models import bootstrap, change_points, hazards
from visitweave.queries.period import LAST_DAY
from visitweave.reports import courses
from visitweave.sources.tables import read_visits


def injury_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each injury encounter to an event, grouping injury returns within 30 days."""
    return courses.injury_events(read_visits(spark, data_dir))


def diagnosis_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent diagnosis sequences with a minimum support of ten patients and 0.1%."""
    return courses.diagnosis_sequences(read_visits(spark, data_dir))


def overcount_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visits per encounter by area and year, with 95% bootstrap confidence intervals."""
    return bootstrap.bootstrap_overcount_intervals(read_visits(spark, data_dir))


def return_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate return visit hazard ratios for eight encounter covariates."""
    return hazards.return_hazards(
        read_visits(spark, data_dir), LAST_DAY + timedelta(days=1)
    )


def coding_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each facility's history into periods with a stable recorded transfer rate."""
    return change_points.detect_coding_change_points(read_visits(spark, data_dir))
