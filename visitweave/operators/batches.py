"""Three strategies for batching patients in staged runs. None splits a patient across batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)

from visitweave.operators.ranking import number_sorted

DEFAULT_BATCH_COUNT = 500


def _validate_batch_count(batch_count: int) -> None:
    if batch_count < 1:
        raise ValueError(f"There must be at least one batch, not {batch_count}.")


def distinct_patients(episodes: DataFrame) -> DataFrame:
    """Return each distinct patient number, including null, with the `first_row` it appears on."""
    return episodes.groupBy("ppn").agg(F.min("source_row").alias("first_row"))


def assign_consecutive_batches(
    episodes: DataFrame, batch_count: int = DEFAULT_BATCH_COUNT
) -> DataFrame:
    """Number patients in order of first appearance and split them into near-equal batches.

    Patient i of n goes to batch ceil((i - 1) * batch_count / (n - 1)), with a minimum of 1. With
    fewer patients than batches, some batches stay empty.
    """
    _validate_batch_count(batch_count)
    patients, patient_count = number_sorted(
        distinct_patients(episodes), "patient_no", "first_row"
    )
    divisor = max(patient_count - 1, 1)
    ceiling = expr(f"((patient_no - 1) * {batch_count} + {divisor - 1}) DIV {divisor}")
    batch_id = greatest(ceiling, lit(1)).cast("int")
    return patients.select("patient_no", "ppn", "first_row", batch_id.alias("batch_id"))


def assign_balanced_batches(
    episodes: DataFrame, batch_count: int = DEFAULT_BATCH_COUNT
) -> DataFrame:
    """Assign patients to batches with roughly equal record counts.

    A patient with more records than the mean batch size gets a dedicated batch. The rest are
    assigned round-robin to the remaining batches, largest first. Each is then no larger than the
    mean of the previous round, so a batch exceeds the mean size by at most its largest patient.
    """
    _validate_batch_count(batch_count)
    record_counts = (
        episodes.dropna(subset="ppn").groupBy("ppn").agg(count("*").alias("records"))
    )
    patients = number_sorted(record_counts, "size_rank", desc("records"), "ppn").rows
    total_records = patients.agg(F.sum("records")).first()[0] or 0
    oversized_count = patients.where(
        col("records") * batch_count > total_records
    ).count()
    rank = col("size_rank")
    round_robin_batch = (
        oversized_count
        + 1
        + (rank - oversized_count - 1) % (batch_count - oversized_count)
    )
    batch_id = (
        when(rank <= oversized_count, rank).otherwise(round_robin_batch).cast("int")
    )
    return patients.select("ppn", "records", batch_id.alias("batch_id"))


def hashed_batch(batch_count: int = DEFAULT_BATCH_COUNT) -> Column:
    """Hash the patient number to a batch ID. Needs no shuffle and is stable across deliveries."""
    _validate_batch_count(batch_count)
    return (pmod(xxhash64("ppn"), lit(batch_count)) + 1).cast("int")
