"""Queries on patient care utilisation and identity resolution."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from visitweave.operators import identity
from visitweave.queries.period import LAST_DAY
from visitweave.reports import patients
from visitweave.schema import ENCOUNTER_COLUMNS
from visitweave.sources.tables import read_table, read_visits


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise emergency care utilisation with one row per patient."""
    return patients.patient_summary(read_visits(spark, data_dir))


def return_visit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 72-hour and 30-day return visit rates per facility and year."""
    return patients.return_visit_rates(read_visits(spark, data_dir))


def frequent_attenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients with four or more encounters in any rolling one-year window."""
    return patients.frequent_attenders(read_visits(spark, data_dir))


def time_to_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival curve: the fraction of patients yet to return, by days elapsed."""
    return patients.time_to_return(
        read_visits(spark, data_dir), LAST_DAY + timedelta(days=1)
    )


def sample_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full timelines and encounters of a deterministic 5% sample of patients."""
    sampled_visits = patients.sample_patients(read_visits(spark, data_dir))
    return sampled_visits.encounters().select(
        "source_row", "ppn", "arrival_dtg", *ENCOUNTER_COLUMNS
    )


def resolve_patient_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each patient number in the record linkage table to its canonical number."""
    return identity.resolve_patient_links(read_table(spark, data_dir, "patient_links"))


def relinked_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build encounters per person after merging linked patient numbers."""
    resolved_links = resolve_patient_links(spark, data_dir)
    return patients.relinked_encounters(read_visits(spark, data_dir), resolved_links)
