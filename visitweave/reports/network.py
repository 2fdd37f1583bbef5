"""Graph analysis of patient transfers between hospitals.

Visits are aggregated to one edge per pair of facilities, so the graph size scales with the number
of facilities rather than the number of visits.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
)

from visitweave.reports.transfers import with_next_visit
from visitweave.schema import FACILITY
from visitweave.storage import checkpoint, materialize_to_parquet
from visitweave.visits import Visits

EDGES_PER_BLOCK = 250_000


def build_facility_graph(visits: Visits) -> tuple[DataFrame, DataFrame]:
    """Return facility nodes with `episodes` counts and edges weighted by distinct `patients`."""

    def aggregate_subset(episodes: DataFrame) -> DataFrame:
        destination = when(col("moved"), col("next_facility")).alias("destination")
        return episodes.groupBy(col(FACILITY).alias("facility"), destination).agg(
            count("*").alias("episodes"), count_distinct("ppn").alias("patients")
        )

    counts = checkpoint(
        with_next_visit(visits)
        .where(col(FACILITY).isNotNull())
        .per_patient(aggregate_subset)
        .groupBy("facility", "destination")
        .agg(F.sum("episodes").alias("episodes"), F.sum("patients").alias("patients"))
    )
    facilities = counts.groupBy("facility").agg(F.sum("episodes").alias("episodes"))
    return facilities, counts.dropna(subset="destination").drop("episodes")


def _converge_block_scores(scored_edges: DataFrame, num_blocks: int) -> DataFrame:
    """Iterate each block of facilities to convergence, holding other blocks' scores fixed."""

    # Nested so that it is pickled by value and executors don't need this package installed.
    def converge_block(block: pa.Table) -> pa.Table:
        node_ids = pc.unique(block["destination"])
        src_idx, dst_idx = (
            pc.index_in(block[endpoint], node_ids).fill_null(-1).to_numpy()
            for endpoint in ("facility", "destination")
        )
        weights = block["share"].to_numpy()
        fixed_scores = block["score"].to_numpy()
        scores = np.zeros(len(node_ids))
        new_scores = np.ones(len(node_ids))
        while (new_scores > scores).any():
            scores = new_scores
            new_scores = 1 + np.bincount(
                dst_idx, weights * np.where(src_idx < 0, fixed_scores, scores[src_idx])
            )
        return pa.table({"facility": node_ids, "score": scores})

    bucketed_edges = scored_edges.withColumn(
        "block", pmod(F.hash("destination"), lit(num_blocks))
    )
    return bucketed_edges.groupBy("block").applyInArrow(
        converge_block, "facility string, score double"
    )


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-13,
    edges_per_block: int = EDGES_PER_BLOCK,
) -> DataFrame:
    """Compute weighted PageRank on edges (`facility`, `destination`, `patients`) by block iteration.

    Teleport and dangling-node mass is distributed uniformly, which scales all ranks equally. Each
    facility's score is therefore 1 plus its incoming contributions, normalized at the end. Scores
    increase monotonically, and iteration stops once the relative increase in their total is within
    `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"The damping must be at least 0 and under 1, not {damping}.")
    out_weights = edges.select(
        "facility", lit(0).alias("inward"), col("patients").alias("outward")
    )
    nodes = checkpoint(
        out_weights.union(edges.select("destination", "patients", lit(0)))
        .groupBy("facility")
        .agg(F.sum("inward").alias("weight_in"), F.sum("outward").alias("weight_out"))
    )
    transition_weight = (damping * col("patients") / col("weight_out")).alias("share")
    transitions = edges.join(nodes, "facility").select(
        "facility", "destination", transition_weight
    )
    # Add zero-weight self-loops so that facilities with no incoming edges still appear in a block.
    transitions = checkpoint(
        transitions.union(nodes.select("facility", "facility", lit(0.0)))
    )
    num_blocks = 1 + transitions.count() // edges_per_block

    scores = nodes.select("facility", lit(1.0).alias("score"))
    total_score, delta = 0.0, math.inf
    while delta > tolerance * total_score:
        scores = materialize_to_parquet(
            _converge_block_scores(transitions.join(scores, "facility"), num_blocks),
            "ranks",
        )
        delta = (scores.agg(F.sum("score")).first()[0] or 0.0) - total_score
        total_score += delta
    ranks = scores.select("facility", (col("score") / total_score).alias("hub_rank"))
    return nodes.join(ranks, "facility")


def transfer_hub_rank(visits: Visits) -> DataFrame:
    """Rank facilities by direct and indirect inbound transfers, using weighted PageRank."""
    _, edges = build_facility_graph(visits)
    return page_rank(edges)


def _find_ancestors(parents: DataFrame) -> DataFrame:
    """Return all (`facility`, `ancestor`) pairs with their distance in `steps`, by path doubling."""
    paths = parents.select(
        "facility", col("parent_facility").alias("ancestor"), lit(1).alias("steps")
    ).dropna()
    depth = 1
    while not (frontier := paths.where(col("steps") == depth)).isEmpty():
        ancestor_paths = paths.toDF("ancestor", "further", "more_steps")
        extended_paths = frontier.join(ancestor_paths, "ancestor").select(
            "facility", "further", col("steps") + col("more_steps")
        )
        paths = checkpoint(paths.union(extended_paths).hint("rebalance"))
        depth *= 2
    return paths.union(parents.select("facility", "facility", lit(0)))


def referral_hierarchy(visits: Visits) -> DataFrame:
    """Return each facility's parent, root, tier and catchment size in the referral hierarchy.

    A facility's parent is the larger hospital to which it transfers the most patients. A parent
    always has more episodes than its child, so there are no cycles.
    """
    facilities, edges = build_facility_graph(visits)
    route_sort_key = struct(-col("patients"), "destination")
    parent_edges = (
        edges.join(facilities, "facility")
        .join(facilities.toDF("destination", "destination_episodes"), "destination")
        .where(col("destination_episodes") > col("episodes"))
        .groupBy("facility")
        .agg(min_by("destination", route_sort_key).alias("parent_facility"))
    )
    parents = checkpoint(facilities.join(parent_edges, "facility", "left"))
    paths = _find_ancestors(parents)
    roots = paths.groupBy("facility").agg(
        max_by("ancestor", "steps").alias("root_facility"), F.max("steps").alias("tier")
    )
    catchments = (
        paths.join(parents, "facility")
        .groupBy(col("ancestor").alias("facility"))
        .agg(
            count("*").alias("catchment_facilities"),
            F.sum("episodes").alias("catchment_episodes"),
        )
    )
    return parents.join(roots, "facility").join(catchments, "facility")
