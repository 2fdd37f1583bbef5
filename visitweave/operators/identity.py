"""Resolve linked patient numbers to one identity per person using connected components.

In each iteration, every task computes the components of its local edges. A node seen by several
tasks connects the components they assigned it to, and those edges form the next, much smaller,
graph. Most components converge in the first iteration, and a long chain shrinks by a constant
factor in each one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, explode

from visitweave.operators.screening import sparse_left_join
from visitweave.operators.skew import salted_join
from visitweave.storage import checkpoint

MAX_LINKS_PER_CHUNK = 2_000_000

# Multiplying by an odd constant permutes the 64-bit integers, so the hash has no collisions.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def _find_local_components(
    edges: DataFrame, iteration: int, max_links_per_chunk: int
) -> DataFrame:
    """Return each node in `edges` with its component root (`leader`), once per chunk it is in."""
    # Roots are chosen in a different hash order in every iteration. In natural order, a chain of
    # consecutive numbers would shrink by only one edge per iteration.
    multiplier = np.uint64(_HASH_MULTIPLIER * (2 * iteration + 1) % 2**64)

    # Nested so they are serialized with the task and executors don't need this package installed.
    def union_find(buffered_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [
                column.to_numpy()
                for column in pa.Table.from_batches(buffered_batches).columns
            ]
        )
        _, first_index, inverse_index = np.unique(
            endpoints.view(np.uint64) * multiplier,
            return_index=True,
            return_inverse=True,
        )
        src, dst = np.split(inverse_index, 2)
        parent = np.arange(len(first_index))
        while len(src):
            np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
            roots_differ = parent[src] != parent[dst]
            src = parent[src[roots_differ]]
            dst = parent[dst[roots_differ]]
        nodes = endpoints[first_index]
        return pa.record_batch({"number": nodes, "leader": nodes[parent]})

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered_batches, row_count = [], 0
        for batch in batches:
            buffered_batches.append(batch)
            row_count += batch.num_rows
            if row_count >= max_links_per_chunk:
                yield union_find(buffered_batches)
                buffered_batches, row_count = [], 0
        if row_count:
            yield union_find(buffered_batches)

    # Sorting keeps a node's edges together and makes the components deterministic on task retry.
    symmetric_edges = edges.union(edges.select("other", "one"))
    sorted_edges = symmetric_edges.hint("rebalance", "one").sortWithinPartitions(
        "one", "other"
    )
    return sorted_edges.mapInArrow(process_partition, "number bigint, leader bigint")


def resolve_patient_links(
    links: DataFrame, max_links_per_chunk: int = MAX_LINKS_PER_CHUNK
) -> DataFrame:
    """Map every linked patient number to the smallest number in its connected component.

    Args:
        links: Pairs `ppn_a`, `ppn_b` in any order. Pairs with a null are ignored.
        max_links_per_chunk: How many links a task buffers in memory; the rest go in later chunks.

    Returns:
        `ppn`, `person_ppn`, and `person_numbers`, the count of that person's patient numbers.
    """
    edges = links.select(
        col("ppn_a").cast("bigint").alias("one"),
        col("ppn_b").cast("bigint").alias("other"),
    ).dropna()
    root_mappings = []
    while not root_mappings or not edges.isEmpty():
        # A node has one root per chunk it appears in, regardless of its degree.
        roots_by_node = _find_local_components(
            edges, len(root_mappings), max_links_per_chunk
        ).groupBy("number")
        merged = checkpoint(
            roots_by_node.agg(
                F.min("leader").alias("leader"), collect_set("leader").alias("leaders")
            )
        )
        root_mappings.append(merged.select("number", "leader"))
        edges = merged.select(
            col("leader").alias("one"), explode("leaders").alias("other")
        )
        edges = edges.where(col("one") != col("other"))

    components = root_mappings.pop()
    for mapping in reversed(root_mappings):
        final_roots = components.toDF("leader", "final_leader")
        components = salted_join(
            mapping, final_roots, ["leader"], "left", spread_by="number"
        )
        components = checkpoint(
            components.select(
                "number", coalesce("final_leader", "leader").alias("leader")
            )
        )
    component_stats = components.groupBy("leader").agg(
        F.min("number").alias("person_ppn"), count("*").alias("person_numbers")
    )
    return salted_join(
        components, component_stats, ["leader"], spread_by="number"
    ).select(col("number").alias("ppn"), "person_ppn", "person_numbers")


def remap_patient_ids(episodes: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Replace each `ppn` with its canonical number, keeping the original as `source_ppn`."""
    joined_df = sparse_left_join(
        episodes, checkpoint(id_mapping.select("ppn", "person_ppn")), ["ppn"]
    )
    id_columns = {"source_ppn": col("ppn"), "ppn": coalesce("person_ppn", "ppn")}
    return joined_df.withColumns(id_columns).drop("person_ppn")
