"""Statistical disclosure control: counts for public release with small cells suppressed.

Suppressing only the small cells isn't enough, because they can be derived from the totals. The
hypercube method adds secondary suppression so that each small cell is a corner of a hypercube of
suppressed cells. Adding one to some corners and subtracting one from the others leaves every
published figure unchanged, so no suppressed value can be derived by differencing or by any longer
chain of inference.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product
from operator import and_, mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lag,
    lead,
    lit,
    substring,
    when,
)

from visitweave.functions.clinical import plausible_age
from visitweave.operators.prepare import first_per_key
from visitweave.operators.ranking import NumberedRows, number_sorted
from visitweave.operators.skew import get_shuffle_partitions
from visitweave.schema import FACILITY
from visitweave.storage import checkpoint, materialize_to_parquet
from visitweave.visits import Visits

MIN_PUBLISHED_COUNT = 5
UNKNOWN = "Unknown"

# Published age group labels, keyed by minimum age.
AGE_GROUPS = {0: "0-14", 15: "15-24", 25: "25-44", 45: "45-64", 65: "65+"}

# Index of a dimension's total during hypercube selection. Members are indexed from 1 by count.
_TOTAL_INDEX = 0


def _index_dimension_members(
    cube: DataFrame, dimensions: Sequence[str], dimension: str
) -> NumberedRows:
    """Return one dimension's members as `_member`, indexed by marginal count as `_number`."""
    non_null_count = sum(col(dim).isNotNull().cast("int") for dim in dimensions)
    marginals = cube.where((non_null_count == 1) & col(dimension).isNotNull())
    indexed, member_count = number_sorted(marginals, "_number", "count", dimension)
    return NumberedRows(
        indexed.select(col(dimension).alias("_member"), "_number"), member_count
    )


def _map_dimension_members(
    cells: DataFrame, members: Mapping[str, NumberedRows], from_col: str, to_col: str
) -> DataFrame:
    """Map each dimension's members to their indices, or the indices back to members."""
    for dim, (lookup, _) in members.items():
        cells = cells.join(lookup, col(dim) == col(from_col), "left")
        cells = cells.withColumn(dim, col(to_col)).drop(from_col, to_col)
    return cells


def _candidate_hypercubes(
    cells: DataFrame, dim_sizes: Mapping[str, int], min_count: int
) -> DataFrame:
    """Generate candidate hypercubes for each small inner cell, as `<dimension>_partner` columns.

    Along each dimension, the partners are the total and the two neighbouring non-empty cells in
    count order. A missing neighbour falls back to the adjacent member by marginal count.
    """
    inner_cells = cells.where(
        reduce(and_, (col(dim) != _TOTAL_INDEX for dim in dim_sizes))
    )
    for dim, size in dim_sizes.items():
        member = col(dim)
        other_dims = [other for other in dim_sizes if other != dim]
        window = Window.partitionBy(*other_dims).orderBy("count", dim)
        prev_member = coalesce(lag(member).over(window), member - 1)
        next_member = coalesce(lead(member).over(window), (member + 1) % (size + 1))
        partners = array_distinct(array(prev_member, next_member, lit(_TOTAL_INDEX)))
        inner_cells = inner_cells.withColumn(f"{dim}_partner", partners)

    # Repartition first, because each of these few cells explodes into about 200 corner rows.
    num_partitions = get_shuffle_partitions(cells.sparkSession)
    hypercubes = (
        inner_cells.where(col("count") < min_count)
        .drop("count")
        .repartition(num_partitions, *dim_sizes)
    )
    for dim in dim_sizes:
        hypercubes = hypercubes.withColumn(f"{dim}_partner", explode(f"{dim}_partner"))
    return hypercubes


def _explode_corners(hypercubes: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return one row per hypercube corner; `sign` is its change when the small cell rises by 1."""
    for dim in dimensions:
        hypercubes = hypercubes.withColumn(
            f"{dim}_corner", explode(array(dim, f"{dim}_partner"))
        )

    def dimension_sign(dim: str) -> Column:
        return when(col(f"{dim}_corner").isin(col(dim), _TOTAL_INDEX), 1).otherwise(-1)

    return hypercubes.withColumn("sign", reduce(mul, map(dimension_sign, dimensions)))


def _select_cells_to_suppress(
    cells: DataFrame, dim_sizes: Mapping[str, int], min_count: int
) -> DataFrame:
    """Return the corners of the feasible hypercube with the lowest loss for each small cell.

    A hypercube is feasible if it can be perturbed without making any count negative. A small total
    uses a hypercube of one of its inner cells. A feasible hypercube always exists, because the one
    that extends to the total in every dimension has only positive signs.
    """
    dimensions = list(dim_sizes)
    partner_cols = [f"{dim}_partner" for dim in dimensions]
    corner_cols = [f"{dim}_corner" for dim in dimensions]
    count = coalesce("count", lit(0))
    is_small = count.between(1, min_count - 1)
    # Empty corners can't decrease, so a hypercube is feasible only if they all have the same sign.
    empty_corner_sign = when(count == 0, col("sign"))

    def key_if_small_corner(cell_key: tuple[Column, ...]) -> Column:
        is_corner = reduce(
            and_, (col(name) == member for name, member in zip(corner_cols, cell_key))
        )
        return when(F.max(is_small & is_corner), array(*cell_key))

    cell_and_total_keys = product(
        *((col(dim), lit(_TOTAL_INDEX)) for dim in dimensions)
    )
    feasible_hypercubes = (
        _explode_corners(_candidate_hypercubes(cells, dim_sizes, min_count), dimensions)
        .join(cells.toDF(*corner_cols, "count"), corner_cols, "left")
        .groupBy(*dimensions, *partner_cols)
        .agg(
            F.sum(when(is_small, 0).otherwise(count + 1)).alias("loss"),
            F.min(empty_corner_sign)
            .eqNullSafe(F.max(empty_corner_sign))
            .alias("movable"),
            array(*map(key_if_small_corner, cell_and_total_keys)).alias("covered"),
        )
        .where("movable")
        .withColumn("covered", explode("covered"))
        .dropna(subset="covered")
    )
    best_hypercubes = first_per_key(
        feasible_hypercubes, ["covered"], "loss", *dimensions, *partner_cols
    )
    return (
        _explode_corners(best_hypercubes, dimensions)
        .select(*corner_cols)
        .distinct()
        .toDF(*dimensions)
    )


def count_with_suppression(
    df: DataFrame, dimensions: Sequence[str], min_count: int = MIN_PUBLISHED_COUNT
) -> DataFrame:
    """Count rows by non-null string `dimensions`, with all totals, and apply cell suppression.

    In the output, a null dimension denotes the total over that dimension, and `count` is null where
    `suppressed` is true. Omitted cells are zero, and suppressed cells may also be zero. Primary and
    secondary suppressions are indistinguishable.
    """
    inner_counts = df.groupBy(*dimensions).count()
    cube = checkpoint(inner_counts.cube(*dimensions).agg(F.sum("count").alias("count")))
    members = {
        dim: _index_dimension_members(cube, dimensions, dim) for dim in dimensions
    }
    indexed = _map_dimension_members(cube, members, "_member", "_number").fillna(
        _TOTAL_INDEX, list(dimensions)
    )
    # Materializing the cells gives Spark the size statistics to decide whether to broadcast them.
    cells = materialize_to_parquet(indexed, "cells")
    suppressed = _select_cells_to_suppress(
        cells, {dim: members[dim].total for dim in dimensions}, min_count
    )
    flagged = cells.join(
        suppressed.withColumn("suppressed", lit(True)), list(dimensions), "full"
    )
    return _map_dimension_members(
        flagged.fillna({"suppressed": False}), members, "_number", "_member"
    ).select(
        *dimensions, when(~col("suppressed"), col("count")).alias("count"), "suppressed"
    )


def safe_release_counts(
    visits: Visits, min_count: int = MIN_PUBLISHED_COUNT
) -> DataFrame:
    """Count encounters by the first visit's facility, month and age group, with suppression."""
    age = plausible_age(col("age_recode"))
    age_group_cases = (
        when(age >= min_age, label) for min_age, label in reversed(AGE_GROUPS.items())
    )
    first_visits = (
        visits.encounters(FACILITY, "age_recode")
        .where(col("opens_encounter"))
        .select(
            coalesce(FACILITY, lit(UNKNOWN)).alias("facility"),
            substring(col("arrival_dtg").cast("string"), 1, 7).alias("month"),
            coalesce(*age_group_cases, lit(UNKNOWN)).alias("age_group"),
        )
    )
    counts = count_with_suppression(first_visits, first_visits.columns, min_count)
    return counts.withColumnRenamed("count", "encounters")
