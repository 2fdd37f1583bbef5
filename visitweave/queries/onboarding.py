"""Queries that infer configuration settings from the source data."""

from pyspark.sql import DataFrame, SparkSession

from visitweave.onboarding import domains, formats, transfer_modes
from visitweave.sources.tables import read_table, read_visits


def detect_arrival_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the arrival date and time formats in use and the patterns needed to parse them."""
    return formats.detect_formats(read_table(spark, data_dir, "ed_episodes"))


def match_code_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidate code lists for each column, best match first."""
    visits = read_visits(spark, data_dir)
    return domains.match_code_domains(visits.raw, visits.lookups)


def suggest_transfer_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare separation labels that behave like transfers with the configured transfer labels."""
    return transfer_modes.suggest_transfer_modes(read_visits(spark, data_dir))
