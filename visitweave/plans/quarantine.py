"""Quarantine raw visits that are excluded from encounters, and reconcile the row counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from visitweave.functions.text import cleaned
from visitweave.operators.prepare import (
    VISIT_KEY,
    is_valid,
    parse_arrival,
    with_source_row,
)
from visitweave.operators.screening import filter_possible_matches
from visitweave.operators.skew import salted_join
from visitweave.rules import DEFAULT_RULES, EncounterRules
from visitweave.storage import checkpoint, save_new_table


class ReconciliationError(RuntimeError):
    """Raised when the valid and quarantined row counts don't add up to the input row count."""


def quarantine_episodes(
    raw: DataFrame, path: str, rules: EncounterRules = DEFAULT_RULES
) -> DataFrame:
    """Save the invalid and duplicate raw rows, partitioned by `reason`, and return them.

    `reason` is the first that applies of `no_patient`, `missing_arrival`, `bad_arrival` and
    `duplicate`. `kept_row` is the first row with the same patient and arrival, and `dropped` is
    true if that is a different row. The saved row count is reconciled against the input.
    """
    parsed = parse_arrival(with_source_row(raw), rules)
    key_stats = checkpoint(
        parsed.groupBy(*VISIT_KEY).agg(
            F.min("source_row").alias("kept_row"), count("*").alias("copies")
        )
    )
    flagged_keys = checkpoint(
        key_stats.where((col("copies") > 1) | ~is_valid()).drop("copies")
    )
    candidates = filter_possible_matches(parsed, flagged_keys, VISIT_KEY)

    is_duplicate = col("source_row") != col("kept_row")
    is_arrival_missing = (
        cleaned("arrival_date").isNull() | cleaned("arrival_time").isNull()
    )
    reason = (
        when(col("ppn").isNull(), "no_patient")
        .when(is_arrival_missing, "missing_arrival")
        .when(col("arrival_dtg").isNull(), "bad_arrival")
        .otherwise("duplicate")
    )
    quarantined = (
        salted_join(candidates, flagged_keys, VISIT_KEY, nulls_match=True)
        .where(is_duplicate | ~is_valid())
        .withColumns({"dropped": is_duplicate, "reason": reason})
        .drop("arrival_dtg")
    )
    saved = save_new_table(quarantined, path, partition_by=["reason"])

    input_count = raw.count()
    valid_count = key_stats.where(is_valid()).count()
    quarantined_count = saved.count()
    if input_count != valid_count + quarantined_count:
        raise ReconciliationError(
            f"{input_count} rows came in, but {valid_count} are valid and {quarantined_count} quarantined."
        )
    return saved
