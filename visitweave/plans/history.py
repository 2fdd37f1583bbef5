"""Keep every version of each record (SCD Type 2) to support point-in-time episode queries."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lead,
    lit,
    min_by,
    row_number,
    when,
)

from visitweave.functions.clinical import holds
from visitweave.functions.text import quoted
from visitweave.functions.times import timestamp_ntz_literal
from visitweave.operators.screening import sparse_left_join
from visitweave.operators.timelines import cumulative_window
from visitweave.operators.updates import (
    DELETE,
    FEED_COLUMNS,
    filter_valid_updates,
    with_origin,
)
from visitweave.storage import save_new_table, materialize_to_parquet

# Updates are processed in buckets of this many sequence numbers, which bounds the window size
# however many updates a record has.
UPDATES_PER_RUN = 1_000_000

_RECORD_KEY = "project_recnum"
VERSION_COLUMNS = ("version_no", "valid_from", "valid_to", "is_deleted")


def save_episode_history(
    stored: DataFrame, updates: DataFrame, path: str, bucket_size: int = UPDATES_PER_RUN
) -> DataFrame:
    """Save the stored rows as version 0 and each record's valid updates as versions 1 and up.

    A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive), and null means
    unbounded. An update takes effect only once all lower-numbered updates of its record have been
    received, so one that is already superseded by then has an empty validity interval. A delete is
    a tombstone with `is_deleted` set and no values but its record number. The folder must be new.
    """
    bucket = expr(f"update_seq DIV {bucket_size}")
    valid_updates = (
        filter_valid_updates(updates)
        .dropDuplicates(["update_seq"])
        .withColumn("_run", bucket)
    )
    valid_updates = materialize_to_parquet(valid_updates, "feed")
    end_times = valid_updates.groupBy(_RECORD_KEY).agg(
        min_by("received_at", "update_seq").alias("valid_to")
    )
    initial_versions = sparse_left_join(
        with_origin(stored), end_times, [_RECORD_KEY], spread_by="origin_row"
    )
    initial_versions = initial_versions.withColumns(
        {"version_no": lit(0), "is_deleted": lit(False)}
    )
    return save_new_table(
        initial_versions.unionByName(
            _build_update_versions(valid_updates), allowMissingColumns=True
        ),
        path,
    )


def episodes_as_of(history: DataFrame, as_of: datetime | str) -> DataFrame:
    """Return the episode snapshot at the wall-clock time `as_of`, in the merged table's schema."""
    as_of_ts = timestamp_ntz_literal(as_of)
    is_effective = ~holds(col("valid_from") > as_of_ts) & ~holds(
        col("valid_to") <= as_of_ts
    )
    return history.where(is_effective & ~col("is_deleted")).drop(*VERSION_COLUMNS)


def current_episodes(history: DataFrame) -> DataFrame:
    """Return the current episode snapshot, equivalent to merging all updates."""
    return history.where(col("valid_to").isNull() & ~col("is_deleted")).drop(
        *VERSION_COLUMNS
    )


def _build_update_versions(valid_updates: DataFrame) -> DataFrame:
    record_window = Window.partitionBy(_RECORD_KEY).orderBy("_run")
    preceding_window = record_window.rowsBetween(Window.unboundedPreceding, -1)
    bucket_stats = valid_updates.groupBy(_RECORD_KEY, "_run").agg(
        F.sum(count("*")).over(preceding_window).alias("_earlier"),
        F.max(F.max("received_at")).over(preceding_window).alias("_received_before"),
        lead(min_by("received_at", "update_seq"))
        .over(record_window)
        .alias("_received_after"),
    )
    bucket_window = Window.partitionBy(_RECORD_KEY, "_run").orderBy("update_seq")
    valid_from = greatest(
        "_received_before", F.max("received_at").over(cumulative_window(bucket_window))
    )
    next_received_at = coalesce(
        lead("received_at").over(bucket_window), "_received_after"
    )
    is_deleted = col("change_type") == DELETE
    value_cols = valid_updates.drop(*FEED_COLUMNS, _RECORD_KEY, "_run").columns
    return valid_updates.join(bucket_stats, [_RECORD_KEY, "_run"]).select(
        lit("update").alias("origin"),
        col("update_seq").alias("origin_row"),
        _RECORD_KEY,
        (coalesce("_earlier", lit(0)) + row_number().over(bucket_window)).alias(
            "version_no"
        ),
        valid_from.alias("valid_from"),
        when(
            next_received_at.isNotNull(), greatest(valid_from, next_received_at)
        ).alias("valid_to"),
        is_deleted.alias("is_deleted"),
        *(when(~is_deleted, col(quoted(name))).alias(name) for name in value_cols),
    )
