"""Apply a change feed of upserts and deletes to stored episodes, keyed by record number."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, struct, when

from visitweave.functions.clinical import holds
from visitweave.operators.prepare import first_per_key
from visitweave.operators.skew import salted_join
from visitweave.schema import require_columns

UPSERT = "upsert"
DELETE = "delete"
FEED_COLUMNS = ("update_seq", "received_at", "change_type")
DECISION_COLUMNS = ("project_recnum", "update_seq")


def _rejection_reason() -> Column:
    return when(col("project_recnum").isNull(), "no_record_number").when(
        ~holds(col("change_type").isin(UPSERT, DELETE)), "unknown_change_type"
    )


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Keep updates that have a record number and a change type of exactly `upsert` or `delete`."""
    return updates.dropna(subset="project_recnum").where(
        col("change_type").isin(UPSERT, DELETE)
    )


def get_rejected_updates(updates: DataFrame) -> DataFrame:
    """Return the invalid updates with a `reason`, deduplicated by `update_seq`."""
    rejected = updates.withColumn("reason", _rejection_reason()).where(
        col("reason").isNotNull()
    )
    return rejected.dropDuplicates(["update_seq"])


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid update for each record, regardless of delivery order."""
    require_columns(
        updates, ("update_seq", "change_type", "project_recnum"), "the updates"
    )
    return first_per_key(
        filter_valid_updates(updates), ["project_recnum"], desc("update_seq")
    )


def filter_newer_updates(
    latest_updates: DataFrame, applied_updates: DataFrame
) -> DataFrame:
    """Keep the `latest_updates` that are newer than their record's last applied update, if any."""
    applied_seqs = applied_updates.select(*DECISION_COLUMNS).toDF(
        "project_recnum", "_decided"
    )
    joined = latest_updates.join(applied_seqs, "project_recnum", "left")
    return joined.where(~holds(col("update_seq") <= col("_decided"))).drop("_decided")


def with_origin(stored: DataFrame) -> DataFrame:
    """Replace `source_row` with `origin` and `origin_row`, unless an earlier merge already did."""
    if "origin_row" in stored.columns:
        return stored
    return stored.select(lit("stored").alias("origin"), "*").withColumnRenamed(
        "source_row", "origin_row"
    )


def _join_on_record_number(
    stored: DataFrame, latest_updates: DataFrame, how: str
) -> DataFrame:
    join_key = ["project_recnum"]
    return salted_join(
        with_origin(stored),
        latest_updates.select(join_key),
        join_key,
        how,
        spread_by="origin_row",
    )


def get_replaced_rows(stored: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Return the stored rows that `latest_updates` delete or replace."""
    return _join_on_record_number(stored, latest_updates, "left_semi")


def get_upserted_rows(latest_updates: DataFrame) -> DataFrame:
    """Return the upserts in `latest_updates`, in the merged table's schema."""
    upserts = latest_updates.where(col("change_type") == UPSERT)
    origin_cols = lit("update").alias("origin"), col("update_seq").alias("origin_row")
    return upserts.select(*origin_cols, "*").drop(*FEED_COLUMNS)


def merge_updates(stored: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Union the stored rows that have no update with the upserts in `latest_updates`.

    Values stay as reported. `origin` is `stored` or `update`, and `origin_row` is the row's
    position in that source. Before merging another delivery into the result, pass it through
    `filter_newer_updates`.
    """
    unchanged = _join_on_record_number(stored, latest_updates, "left_anti")
    return unchanged.unionByName(
        get_upserted_rows(latest_updates), allowMissingColumns=True
    )


def with_merged_source_row(merged: DataFrame) -> DataFrame:
    """Add the `source_row` that grouping needs, with stored rows sorting before updates."""
    sort_key = struct((col("origin") == "update").alias("is_update"), "origin_row")
    return merged.withColumn("source_row", sort_key)
