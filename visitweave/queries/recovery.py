"""Queries that recover visits otherwise excluded by malformed lines or missing arrival times."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from visitweave.operators import arrivals
from visitweave.plans.encounter_job import read_salvage_log, run_extract_job
from visitweave.schema import ENCOUNTER_COLUMNS
from visitweave.sources.salvage import salvage_lines
from visitweave.sources.tables import (
    read_lookups,
    read_table,
    read_unlabelled_visits,
    read_visits,
)
from visitweave.storage import new_work_folder, materialize_to_parquet


def salvage_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines and headers in the extracts, repaired where it is safe."""
    return salvage_lines(read_table(spark, data_dir, "extract_lines")).log


def salvaged_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job on valid and repaired lines, adding the `repair` applied to each line."""
    lines = read_table(spark, data_dir, "extract_lines")
    folder = new_work_folder(spark, "salvage")
    saved_df = run_extract_job(
        lines, read_lookups(spark, data_dir), folder, salvage=True
    )
    episodes = saved_df.withColumnRenamed("source_row", "line_id").select(
        "line_id",
        "file_name",
        "project_recnum",
        "ppn",
        "arrival_dtg",
        *ENCOUNTER_COLUMNS
    )
    repairs = read_salvage_log(spark, folder).select("line_id", "repair")
    return episodes.join(repairs, "line_id", "left")


def recover_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits with a missing arrival time and the value imputed from their departure."""
    return arrivals.recover_arrivals(read_unlabelled_visits(spark, data_dir))


def arrival_recovery_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate imputation accuracy per facility by masking the date or time of known arrivals."""
    return arrivals.evaluate_recovery_accuracy(read_unlabelled_visits(spark, data_dir))


def recovered_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build encounters, including visits with an imputed arrival time."""
    visits = read_visits(spark, data_dir)
    columns = ("source_row", *visits.grouping_columns, "recovered_by")
    recovered_df = materialize_to_parquet(
        arrivals.with_recovered_arrivals(visits).select(*columns), "recovered"
    )
    grouped = replace(visits, raw=recovered_df).encounters("recovered_by")
    return grouped.select(
        "source_row", "ppn", "arrival_dtg", *ENCOUNTER_COLUMNS, "recovered_by"
    )
