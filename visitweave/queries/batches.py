"""Queries on patient batch assignment and staged batch runs."""

from pyspark.sql import DataFrame, SparkSession

from visitweave.operators.batches import (
    assign_balanced_batches,
    assign_consecutive_batches,
)
from visitweave.plans import batch_runs
from visitweave.schema import ENCOUNTER_COLUMNS
from visitweave.sources.tables import read_table, read_visits
from visitweave.storage import new_work_folder

FIRST_RUN_BATCHES = range(1, 101)
SESSION_BATCHES = (range(1, 201), range(151, 401), range(401, 501))


def patient_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign patients to 500 batches in order of first appearance."""
    return assign_consecutive_batches(read_table(spark, data_dir, "ed_episodes"))


def balanced_patient_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign patients to 500 batches with roughly equal record counts."""
    return assign_balanced_batches(read_table(spark, data_dir, "ed_episodes"))


def batched_encounter_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first 100 batches, resume with the rest, and return output counts per batch."""
    visits = read_visits(spark, data_dir)
    assignment = assign_consecutive_batches(visits.raw)
    folder = new_work_folder(spark, "batches")
    batch_runs.run_batches(
        visits, folder, batches=FIRST_RUN_BATCHES, assignment=assignment
    )
    batch_runs.run_batches(visits, folder, assignment=assignment)
    return batch_runs.summarise_batches(batch_runs.read_batches(spark, folder))


def combine_batch_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three sessions with overlapping batch ranges and merge their output."""
    visits = read_visits(spark, data_dir)
    assignment = assign_consecutive_batches(visits.raw)
    root = new_work_folder(spark, "sessions")
    folders = [
        f"{root}/session-{session_no}"
        for session_no in range(1, len(SESSION_BATCHES) + 1)
    ]
    for folder, batches in zip(folders, SESSION_BATCHES):
        batch_runs.run_batches(visits, folder, batches=batches, assignment=assignment)
    merged_df = batch_runs.combine_sessions(spark, folders, f"{root}/merged")
    return merged_df.select(
        "source_row", "ppn", "batch_id", "session_no", *ENCOUNTER_COLUMNS, "enctr_id"
    )
