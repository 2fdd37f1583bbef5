"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
Adjacency lists are never collected: each step aggregates a minimum and joins it back, so a node
may have any number of neighbours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    posexplode,
    when,
)

from visitweave.llm.frames import aggregate_by_key, with_group_aggregates
from visitweave.storage import materialize_to_parquet


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with the smallest node in its `component`.

    That smallest node itself gets no row. Duplicate edges, self-loops and nulls are ignored.
    """
    left, right = col("left"), col("right")
    oriented_columns = greatest(left, right).alias("node"), least(left, right).alias(
        "parent"
    )
    edges = links.toDF("left", "right").where(left != right).select(*oriented_columns)
    while True:
        edges = materialize_to_parquet(small_star(large_star(edges)), "stars")
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "component")


def large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_parents = aggregate_by_key(
        edges, "node", lowest=F.min("parent")
    ).withColumnRenamed("node", "parent")
    joined = edges.join(min_parents, "parent", "left")
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges = with_group_aggregates(edges, "node", lowest=F.min("parent"))
    node = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return edges.select(node.alias("node"), col("lowest").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: no node has two parents, or both a parent and a child."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    role_counts = endpoints.groupBy("end").agg(
        (F.sum("is_child") + 1 - F.min("is_child")).alias("roles")
    )
    return role_counts.where("roles > 1").count() == 0
