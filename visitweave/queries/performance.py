"""Queries that compare facility performance."""

from pyspark.sql import DataFrame, SparkSession

from visitweave.reports import performance
from visitweave.sources.tables import read_visits


def length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recorded stays per facility and year to the 4-hour target and assumed 12 hours."""
    return performance.length_of_stay(read_visits(spark, data_dir))


def walk_out_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients who left untreated, their 48-hour returns and the resulting admissions."""
    return performance.walk_out_returns(read_visits(spark, data_dir))


def standardised_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each facility's observed admissions to those expected for its case mix."""
    return performance.standardised_admissions(read_visits(spark, data_dir))
