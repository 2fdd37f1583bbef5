"""Assign global row numbers without moving all rows into a single partition."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
)

from visitweave.operators.skew import salted_join
from visitweave.storage import checkpoint, create_local_df

MAX_BROADCAST_BLOCKS = 1_000_000


class NumberedRows(NamedTuple):
    """A DataFrame with 1-based row numbers, and its total row count."""

    rows: DataFrame
    total: int


def _sort_with_partition_offsets(
    df: DataFrame, size: Column, order_by: Sequence[Column | str]
) -> NumberedRows:
    """Sort globally and add each row's partition ID, index in the partition and partition offset.

    These are `_part`, `_place` and `_before`, the sum of `size` over all preceding partitions.
    Only one total per shuffle partition is collected to the driver. The checkpoint fixes each row's
    position, so that task retries can't change the numbering.
    """
    partition_id = spark_partition_id().cast("bigint")
    row_index = monotonically_increasing_id() - shiftleft(partition_id, 33)
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns({"_part": partition_id, "_place": row_index})
    )
    partition_sizes = dict(
        sorted(sorted_df.groupBy("_part").agg(F.sum(size)).collect())
    )
    *offsets, total = accumulate(partition_sizes.values(), initial=0)
    schema = "_part bigint, _before bigint"
    offsets_df = create_local_df(
        df.sparkSession, schema, _part=list(partition_sizes), _before=offsets
    )
    return NumberedRows(sorted_df.join(broadcast(offsets_df), "_part"), total)


def number_sorted(
    df: DataFrame, output_column: str, *order_by: Column | str
) -> NumberedRows:
    """Assign row numbers using a distributed sort. The ordering must have no ties."""
    sorted_df, total = _sort_with_partition_offsets(df, lit(1), order_by)
    numbered_df = sorted_df.withColumn(
        output_column, col("_before") + col("_place") + 1
    )
    return NumberedRows(numbered_df.drop("_part", "_place", "_before"), total)


def number_within_groups(
    df: DataFrame,
    output_column: str,
    group_keys: Sequence[str],
    *order_by: Column | str,
) -> DataFrame:
    """Number each group's rows from 1. Unlike a window, this spreads a large group across tasks."""
    numbered_df = number_sorted(df, output_column, *group_keys, *order_by).rows
    group_starts_df = numbered_df.groupBy(*group_keys).agg(
        F.min(output_column).alias("_first")
    )
    joined_df = salted_join(
        numbered_df,
        group_starts_df,
        group_keys,
        spread_by=output_column,
        nulls_match=True,
    )
    return joined_df.withColumn(
        output_column, col(output_column) - col("_first") + 1
    ).drop("_first")


def file_position() -> dict[str, Column]:
    """Return the file path and split offset columns that `number_in_file_order` requires."""
    return {
        "_file": col("_metadata.file_path"),
        "_split": col("_metadata.file_block_start"),
    }


def with_split_offsets(splits_df: DataFrame, size: Column) -> DataFrame:
    """Add the `_rows_before` offset to a table with one row per file split, to join to the scan."""
    sorted_df = _sort_with_partition_offsets(
        splits_df, size, list(file_position())
    ).rows
    running_window = Window.partitionBy("_part").orderBy("_place")
    rows_before = col("_before") + F.sum(size).over(running_window) - size
    offsets_df = sorted_df.withColumn("_rows_before", rows_before).drop(
        "_part", "_place", "_before"
    )
    return (
        broadcast(offsets_df)
        if sorted_df.count() <= MAX_BROADCAST_BLOCKS
        else offsets_df
    )


def number_in_file_order(df: DataFrame, output_column: str) -> DataFrame:
    """Number rows in file order, sorting files by path. Requires the `file_position` columns."""
    split_keys = list(file_position())
    indexed_df = checkpoint(df.withColumn("_serial", monotonically_increasing_id()))
    split_sizes_df = indexed_df.groupBy(*split_keys).agg(
        count("*").alias("_size"), F.min("_serial").alias("_first")
    )
    row_number = col("_rows_before") + col("_serial") - col("_first") + 1
    numbered_df = indexed_df.join(
        with_split_offsets(split_sizes_df, col("_size")), split_keys
    ).withColumn(output_column, row_number)
    return numbered_df.drop(*split_keys, "_serial", "_size", "_first", "_rows_before")
