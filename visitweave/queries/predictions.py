"""Queries that train and apply models."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from visitweave.models import (
    diagnosis_text,
    forecast,
    link_suggestions,
    linkage,
    mixture,
    risks,
    segments,
)
from visitweave.operators.identity import resolve_patient_links
from visitweave.queries import period
from visitweave.schema import PLACEHOLDER_PPN
from visitweave.sources.tables import read_table, read_unlabelled_visits, read_visits
from visitweave.storage import new_work_folder


def predict_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict transfer probability at arrival for each visit in the last year."""
    path = new_work_folder(spark, "transfer-model")
    return risks.predict_transfer(
        read_visits(spark, data_dir), period.LAST_YEAR_START, path
    )


def predict_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict admission probability at the start of each encounter in the last year."""
    return risks.predict_admission(read_visits(spark, data_dir), period.LAST_YEAR_START)


def predict_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict return probability for each discharge in the last year with complete follow-up."""
    visits = read_visits(spark, data_dir)
    return risks.predict_return(visits, period.LAST_YEAR_START, period.LAST_MONTH_START)


def code_diagnosis_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a diagnosis group for each note in the last year and each uncoded note."""
    visits = read_unlabelled_visits(spark, data_dir)
    return diagnosis_text.classify_diagnosis_text(visits, period.LAST_YEAR_START)


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into six segments."""
    return segments.cluster_patients(read_visits(spark, data_dir))


def gap_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-component mixture model to the gaps between each patient's visits."""
    return mixture.fit_gap_mixture(read_unlabelled_visits(spark, data_dir))


def forecast_area_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each area's daily encounters for the last quarter from earlier data."""
    last_training_day = period.LAST_QUARTER_START - timedelta(days=1)
    return forecast.forecast_area_encounters(
        read_visits(spark, data_dir),
        period.FIRST_DAY,
        last_training_day,
        period.LAST_DAY,
    )


def link_unidentified_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each visit without a usable patient number to its most likely encounter."""
    return linkage.link_unidentified_episodes(read_visits(spark, data_dir))


def suggest_patient_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely arrival for each unmatched transfer in the last year."""
    has_no_placeholder = (col("ppn_a") != PLACEHOLDER_PPN) & (
        col("ppn_b") != PLACEHOLDER_PPN
    )
    resolved_links = resolve_patient_links(
        read_table(spark, data_dir, "patient_links").where(has_no_placeholder)
    )
    visits = read_visits(spark, data_dir)
    return link_suggestions.suggest_patient_links(
        visits, resolved_links, period.LAST_YEAR_START
    )
