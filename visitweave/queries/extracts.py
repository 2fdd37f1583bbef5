"""Queries on the CSV extracts stored in the `extract_lines` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from visitweave.plans.encounter_job import ingest_extracts, run_extract_job
from visitweave.schema import ENCOUNTER_COLUMNS, FACILITY, REQUIRED_COLUMNS, SEPARATION
from visitweave.sources import extracts
from visitweave.sources.tables import read_lookups, read_table
from visitweave.storage import new_work_folder


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's header fields with their unique snake_case names."""
    return extracts.explode_header_fields(read_table(spark, data_dir, "extract_lines"))


def read_episode_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's status and, if accepted, its fields. Rejected lines are quarantined."""
    lines = read_table(spark, data_dir, "extract_lines")
    ingested_df = ingest_extracts(lines, new_work_folder(spark, "extracts"))
    return ingested_df.select(
        "line_id", "file_name", "status", *REQUIRED_COLUMNS, "text_dx"
    )


def validate_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's schema validity, accepted line count and date range."""
    return extracts.validate_files(read_table(spark, data_dir, "extract_lines"))


def extracts_to_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job on the accepted lines of all files."""
    lines = read_table(spark, data_dir, "extract_lines")
    folder = new_work_folder(spark, "extracts")
    return run_extract_job(lines, read_lookups(spark, data_dir), folder).select(
        col("source_row").alias("line_id"),
        "file_name",
        "project_recnum",
        "ppn",
        "arrival_dtg",
        SEPARATION,
        "triage_chr",
        FACILITY,
        "ed_diagnosis_code_sct",
        *ENCOUNTER_COLUMNS,
        "enctr_id",
    )
