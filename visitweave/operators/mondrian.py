"""Mondrian partitioning: split pools of rows into equivalence classes of at least k patients.

Each partition is split recursively along its widest dimension, as close to the median as possible
while leaving k patients on each side (LeFevre, DeWitt and Ramakrishnan, 2006). Rows that are equal
in every dimension form a *cell*, which is never split. Any k patients are enough to represent a
cell, so only that many *points* are kept per cell and the cost depends on the number of cells, not
rows. Large partitions are split with Spark aggregations, one level at a time. Small ones are then
split within a single task using the same rule.
"""

import sys
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    expr,
    get,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    struct,
)

from visitweave.storage import checkpoint

MAX_POINTS_PER_TASK = 100_000

# Pickle this module's functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def mondrian_classes(
    df: DataFrame,
    scales: Mapping[str, float],
    k: int,
    max_points_per_task: int = MAX_POINTS_PER_TASK,
) -> DataFrame:
    """Return each cell with its class ID, `part`. Pools with fewer than `k` patients are dropped.

    Args:
        df: Rows with `ppn`, a string `pool` and an integer column per dimension, all non-null.
        scales: The weight applied to each dimension's range when comparing widths.
        max_points_per_task: The largest partition to split within a single task. Does not affect
            the resulting classes.
    """
    cell_keys = ["pool", *scales]
    row_number = F.row_number().over(Window.partitionBy(*cell_keys).orderBy("ppn"))
    ranked_df = df.select(*cell_keys, "ppn").distinct().withColumn("place", row_number)
    representatives_df = ranked_df.where(col("place") <= k).drop("place")
    points_df = checkpoint(representatives_df.withColumn("part", col("pool")))

    def join_points(partitions_df: DataFrame, how: str) -> DataFrame:
        # Safe to broadcast: it lists only large partitions, at most one per `max_points_per_task`.
        return points_df.join(broadcast(partitions_df), "part", how)

    unsplittable_df = points_df.limit(0)
    while True:
        sizes_df = points_df.groupBy("part").agg(count("*").alias("size"))
        large_partitions_df = checkpoint(
            sizes_df.where(col("size") > max_points_per_task)
        )
        if large_partitions_df.isEmpty():
            break
        points_to_split_df = join_points(large_partitions_df, "left_semi")
        cuts_df = checkpoint(_find_cuts(points_to_split_df, scales, k))
        if cuts_df.isEmpty():
            patient_counts_df = points_to_split_df.groupBy("part").agg(
                count_distinct("ppn").alias("patients")
            )
            unsplittable_df = join_points(
                patient_counts_df.where(col("patients") >= k), "left_semi"
            )
            points_df = join_points(large_partitions_df, "left_anti")
            break
        is_above = get(array(*scales), "dimension") > col("threshold")
        child_id = concat_ws("/", "part", is_above.cast("int"))
        points_df = checkpoint(
            join_points(cuts_df, "left").select(
                *cell_keys, "ppn", child_id.alias("part")
            )
        )

    dimensions = list(scales)
    scale_factors = list(scales.values())

    def assign_classes(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in dimensions])
        values = np.stack([table[name].to_numpy() for name in dimensions])
        patient_ids = (
            table["ppn"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        return table.append_column(
            "piece", pa.array(split_partition(values, patient_ids, scale_factors, k))
        )

    schema = points_df.withColumn("piece", lit(None).cast("bigint")).schema.toNullable()
    assigned_df = (
        points_df.groupBy("part")
        .applyInArrow(assign_classes, schema)
        .dropna(subset="piece")
    )
    classes_df = assigned_df.select(
        *cell_keys, concat_ws("#", "part", "piece").alias("part")
    )
    return classes_df.unionByName(unsplittable_df.drop("ppn")).distinct()


def split_partition(
    values: np.ndarray, patient_ids: np.ndarray, scales: Sequence[float], k: int
) -> np.ma.MaskedArray:
    """Return a class ID for each point, all masked if there are fewer than `k` distinct patients.

    `values` has one row per dimension.
    """
    class_ids = np.ma.masked_all(len(patient_ids), np.int64)
    stack = [np.arange(len(patient_ids))] if len(np.unique(patient_ids)) >= k else []
    while stack:
        indices = stack.pop()
        is_above = _cut(values[:, indices], patient_ids[indices], scales, k)
        if is_above is None:
            class_ids[indices] = indices[0]
        else:
            stack += [indices[is_above], indices[~is_above]]
    return class_ids


def _cut(
    values: np.ndarray, patient_ids: np.ndarray, scales: Sequence[float], k: int
) -> np.ndarray | None:
    """Return a boolean mask of the points above the best valid cut, or None if there is none."""

    def get_kth_patient_value(dim_values: np.ndarray) -> int:
        order = np.argsort(dim_values)
        _, first_indices = np.unique(patient_ids[order], return_index=True)
        return dim_values[order[np.sort(first_indices)[k - 1]]]

    if len(patient_ids) < 2 * k:
        return None
    for dim_values in values[
        np.argsort(-np.ptp(values, axis=1) * scales, kind="stable")
    ]:
        low = get_kth_patient_value(dim_values)
        high = -get_kth_patient_value(-dim_values)
        if low < high:
            return dim_values > min(
                max(np.sort(dim_values)[(len(dim_values) - 1) // 2], low), high - 1
            )
    return None


def _find_cuts(points_df: DataFrame, scales: Mapping[str, float], k: int) -> DataFrame:
    """Return the `dimension` and `threshold` of each splittable partition (distributed `_cut`)."""
    group_keys = ["part", "dimension"]
    exploded_dimensions = posexplode(array(*scales)).alias("dimension", "value")
    values_df = points_df.select("part", "ppn", exploded_dimensions)
    patient_ranges_df = values_df.groupBy(*group_keys, "ppn").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )

    def get_kth_patient(order_by: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_keys).orderBy(order_by)
        )
        return patient_ranges_df.withColumn("place", row_number).where(
            col("place") == k
        )

    scale = get(lit(list(map(float, scales.values()))), "dimension")
    dimension_stats_df = values_df.groupBy(*group_keys).agg(
        ((F.max("value") - F.min("value")) * scale).alias("width"),
        expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY value)")
        .cast("bigint")
        .alias("median"),
    )
    threshold = least(greatest("median", "low"), col("high") - 1).alias("threshold")
    best_cut = min_by(
        struct("dimension", threshold), struct(-col("width"), "dimension")
    )
    return (
        dimension_stats_df.join(
            get_kth_patient(asc("low")).select(*group_keys, "low"), group_keys
        )
        .join(get_kth_patient(desc("high")).select(*group_keys, "high"), group_keys)
        .where(col("low") < col("high"))
        .groupBy("part")
        .agg(best_cut.alias("cut"))
        .select("part", "cut.*")
    )
