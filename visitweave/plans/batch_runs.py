"""Build encounters in resumable runs of patient batches, and merge separate sessions.

A run writes its rows to a new folder, partitioned by batch, and then writes a manifest under
`finished` listing the batches it completed. Rows without a manifest are never read, so an
interrupted run can simply be retried. The manifest also holds fingerprints of the input and of the
patient-to-batch assignment, so runs that would assign patients differently are never mixed.
"""

import json
import math
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, pmod
from pyspark.sql.types import StructType

from visitweave.operators.batches import DEFAULT_BATCH_COUNT, assign_consecutive_batches
from visitweave.operators.encounters import build_encounters
from visitweave.operators.output import encounter_fields
from visitweave.operators.skew import HotKeys, get_shuffle_partitions
from visitweave.schema import FACILITY, SEPARATION
from visitweave.storage import (
    find_changed_settings,
    content_fingerprint,
    list_names,
    read_metadata_file,
    require_separate_output,
    save_new_table,
    write_note,
)
from visitweave.visits import Visits


class BatchRunError(ValueError):
    """Raised when batch runs are incompatible or batches are missing."""


@dataclass(frozen=True)
class FinishedRun:
    """Manifest of the batches that a run saved completely, including empty ones."""

    run_no: int
    batches: list[int]
    subfolder: str
    settings: dict
    schema: dict
    assignment_folder: str


def list_finished_runs(spark: SparkSession, folder: str) -> list[FinishedRun]:
    """Return the finished runs in `folder`, oldest first."""
    return [
        FinishedRun(
            **json.loads(read_metadata_file(spark, f"{folder}/finished/{name}"))
        )
        for name in list_names(spark, f"{folder}/finished")
    ]


def _require_same_settings(runs: Iterable[FinishedRun], settings: dict) -> None:
    for run in runs:
        if changed := find_changed_settings(run.settings, settings):
            raise BatchRunError(
                f"Runs that differ in {', '.join(changed)} can't be mixed."
            )


def _get_or_create_assignment(
    visits: Visits,
    folder: str,
    batch_count: int,
    assignment: DataFrame | None,
    previous_runs: Sequence[FinishedRun],
) -> tuple[str, str]:
    """Return the assignment's subfolder and fingerprint. The first run saves it for later runs."""
    if assignment is not None:
        assignment = assignment.select("ppn", col("batch_id").cast("int"))
    if previous_runs:
        if assignment is not None:
            _require_same_settings(
                previous_runs, {"assignment": content_fingerprint(assignment)}
            )
        return (
            previous_runs[0].assignment_folder,
            previous_runs[0].settings["assignment"],
        )
    if assignment is None:
        assignment = assign_consecutive_batches(visits.raw, batch_count).select(
            "ppn", "batch_id"
        )
    subfolder = f"assignment-{uuid.uuid4().hex}"
    return subfolder, content_fingerprint(
        save_new_table(assignment, f"{folder}/{subfolder}")
    )


def _repartition_by_batch(df: DataFrame, batches: int, hot_keys: HotKeys) -> DataFrame:
    """Repartition into the fewest files per batch that keep all tasks busy, splitting hot keys."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    files_per_batch = lit(math.ceil(num_partitions / batches))
    file_no = pmod(F.hash("source_row"), greatest(files_per_batch, hot_keys.parts()))
    return df.repartition(num_partitions, "batch_id", file_no)


def run_batches(
    visits: Visits,
    folder: str,
    batch_count: int = DEFAULT_BATCH_COUNT,
    batches: Iterable[int] | None = None,
    *,
    batches_per_run: int | None = None,
    assignment: DataFrame | None = None,
) -> list[int]:
    """Build and save the encounters of the unfinished `batches`, and return those batch ids.

    Args:
        batch_count: The number of batches that `assign_consecutive_batches` splits patients into.
        batches: The batches to process. Defaults to all.
        batches_per_run: Record progress after this many batches, at the cost of rereading the input.
        assignment: A precomputed mapping from `ppn` to `batch_id`. A resumed run reuses the saved
            assignment and rejects a different one.
    """
    spark = visits.raw.sparkSession
    all_batches = set(range(1, batch_count + 1))
    requested = all_batches if batches is None else set(batches)
    if not requested <= all_batches:
        raise BatchRunError(f"Batches are numbered from 1 to {batch_count}.")
    settings = visits.fingerprint | {"batch_count": batch_count}
    previous_runs = list_finished_runs(spark, folder)
    _require_same_settings(previous_runs, settings)
    assignment_folder, settings["assignment"] = _get_or_create_assignment(
        visits, folder, batch_count, assignment, previous_runs
    )
    pending = sorted(requested.difference(*(run.batches for run in previous_runs)))
    if not pending:
        return []

    assignment = spark.read.parquet(f"{folder}/{assignment_folder}")
    timelines = visits.timelines("project_recnum", SEPARATION, FACILITY)
    chunks = batched(pending, batches_per_run or len(pending))
    for run_no, chunk in enumerate(chunks, start=len(previous_runs) + 1):
        patients = assignment.where(_batch_filter_sql(chunk)).select("ppn", "batch_id")
        encounters = build_encounters(timelines.join(patients), visits.rules)
        output_df = encounter_fields(encounters, visits.rules, keep=["batch_id"])
        subfolder = f"rows/run-{run_no}-{uuid.uuid4().hex}"
        repartitioned = _repartition_by_batch(output_df, len(chunk), timelines.hot)
        repartitioned.write.partitionBy("batch_id").parquet(f"{folder}/{subfolder}")
        schema = output_df.schema.jsonValue()
        run = FinishedRun(
            run_no, list(chunk), subfolder, settings, schema, assignment_folder
        )
        write_note(
            spark, f"{folder}/finished/{run_no:06d}.json", json.dumps(asdict(run))
        )
    return pending


def _batch_filter_sql(batches: Iterable[int]) -> str:
    return f"batch_id IN ({', '.join(map(str, batches))})"


def _read_runs(
    spark: SparkSession, folder: str, runs: Sequence[FinishedRun], batches: set[int]
) -> DataFrame:
    run_dfs = [
        spark.read.schema(StructType.fromJson(run.schema))
        .parquet(f"{folder}/{run.subfolder}")
        .where(_batch_filter_sql(batches.intersection(run.batches)))
        .withColumn("run_no", lit(run.run_no))
        for run in runs
        if not batches.isdisjoint(run.batches)
    ]
    return reduce(DataFrame.unionByName, run_dfs)


def read_batches(
    spark: SparkSession, folder: str, batches: Iterable[int] | None = None
) -> DataFrame:
    """Read the rows of some or all finished batches, with the `run_no` that saved them."""
    runs = list_finished_runs(spark, folder)
    finished = {batch for run in runs for batch in run.batches}
    requested = finished if batches is None else set(batches)
    if not requested:
        raise BatchRunError(f"There are no batches to read in {folder}.")
    if not requested <= finished:
        raise BatchRunError(
            f"Batches {sorted(requested - finished)} aren't finished in {folder}."
        )
    return _read_runs(spark, folder, runs, requested)


def summarise_batches(df: DataFrame) -> DataFrame:
    """Count the patients, episodes and encounters of each saved batch."""
    is_first_episode = col("enctr_episode") == 1
    return df.groupBy("batch_id", "run_no").agg(
        count_if(is_first_episode & (col("enctr") == 1)).alias("patients"),
        count("*").alias("episodes"),
        count_if(is_first_episode).alias("encounters"),
        F.max("max_episodes").alias("largest_encounter"),
    )


def combine_sessions(
    spark: SparkSession, folders: Sequence[str], output_path: str
) -> DataFrame:
    """Merge the folders of separate sessions into one complete table, save it and return it.

    If several sessions ran a batch, all its rows come from the last of them, identified by the
    1-based `session_no`. This is resolved from the manifests alone, so there is no shuffle and
    superseded batches aren't read.
    """
    require_separate_output(spark, output_path, *folders)
    sessions = [list_finished_runs(spark, folder) for folder in folders]
    all_runs = [run for runs in sessions for run in runs]
    if not all_runs:
        raise BatchRunError("No session has finished any batch.")
    settings = all_runs[0].settings
    _require_same_settings(all_runs, settings)

    session_dfs = []
    remaining = set(range(1, settings["batch_count"] + 1))
    for session_no in range(len(folders), 0, -1):
        folder, runs = folders[session_no - 1], sessions[session_no - 1]
        selected = remaining & {batch for run in runs for batch in run.batches}
        if selected:
            df = _read_runs(spark, folder, runs, selected).drop("run_no")
            session_dfs.append(df.withColumn("session_no", lit(session_no)))
        remaining -= selected
    if remaining:
        raise BatchRunError(f"No session ran the batches {sorted(remaining)}.")
    return save_new_table(reduce(DataFrame.unionByName, session_dfs), output_path)
