"""Exact similarity join for dense buckets, without replicating texts or comparing all pairs.

Pages assembled from boilerplate fill large buckets but produce few links. Two techniques keep the
cost linear in the number of pages.

*Atoms.* Shingles that occur in exactly the same documents are merged into one atom, whose `size` is
their count. Atoms preserve all intersection sizes exactly, and a page has only a few of them.

*Prefix filter.* Atoms are ordered from rare to common. Near duplicates can differ in only a limited
number of shingles, so their first shared atom comes early in both. A group is therefore split by
that atom, then by the second shared one, and so on while that lowers its tiling cost. Each row
tracks the number of shingles `matched` with its whole group, and the `rest` that could still match.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    bit_xor,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from visitweave.llm.arrays import expand_ranges, split_text_batches
from visitweave.llm.cells import (
    cell_links,
    assign_tiles,
    estimate_tiling_costs,
    total_tiling_cost,
    total_weight,
    weight,
)
from visitweave.llm.frames import aggregate_by_key, with_group_aggregates
from visitweave.llm.minhash import SimilarityConfig, compute_shingle_sets
from visitweave.storage import materialize_to_parquet

# A split must leave at most this fraction of a group's cost, which bounds the number of splits.
_MAX_REMAINING_COST_RATIO = 0.9
_MEMBER_COLUMNS = ("member", "node", "component", "n_shingles")
_GROUP_ROW_COLUMNS = ("group", "is_guest", *_MEMBER_COLUMNS, "matched", "rest")


def find_dense_group_links(
    groups: DataFrame, contents: DataFrame, config: SimilarityConfig, cell_weight: int
) -> DataFrame:
    """Return pairs of components that connect all near duplicates within each group.

    Args:
        groups: One row per `node` per group, with its `component`, its `compared_in`, and `trips`,
            the average replication factor of the group's nodes if all groups were tiled.
        contents: Each node's `signature` and `text`.
    """
    nodes = (
        groups.select("node", "component", "compared_in")
        .distinct()
        .join(contents, "node")
    )
    members = materialize_to_parquet(_build_members(nodes, config), "crowd")
    atoms = materialize_to_parquet(_find_shared_atoms(members), "atoms")
    members = materialize_to_parquet(
        _with_atoms(members, atoms, config.percent), "crowd"
    )

    candidates = groups.select("group", "is_guest", "trips", "node").join(
        members, "node"
    )
    candidates = _pool_guest_groups(
        candidates.withColumn("matched", lit(0).cast("long"))
    )
    candidates, guaranteed_links = _refine_groups(
        candidates, atoms, config.percent, cell_weight, total_weight(members)
    )
    cells = (
        assign_tiles(candidates, cell_weight)
        .select("cell", "member")
        .join(members, "member")
    )
    return reduce(
        DataFrame.union,
        guaranteed_links,
        cell_links(cells, _build_surrogate_sets, config),
    )


def _build_members(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text of each node, with a unique `member` ID and `shingles`."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingle_sets = [
                hashes.view("i8")
                for hashes in compute_shingle_sets(batch["text"], config.shingle_words)
            ]
            shingles = pa.array(shingle_sets, pa.list_(pa.int64()))
            yield batch.drop_columns("text").append_column("shingles", shingles)

    schema = f"{nodes.drop('text').schema.toNullable().toDDL()}, shingles array<long>"
    shingled = nodes.distinct().mapInArrow(shingle_batches, schema)
    return shingled.withColumns(
        {
            "member": monotonically_increasing_id(),
            "n_shingles": size("shingles").cast("long"),
        }
    )


def _find_shared_atoms(members: DataFrame) -> DataFrame:
    """Return each member's atoms that also occur in another component.

    `onward` counts the member's shingles in that atom and all later ones, in rare-to-common order.
    """
    member_shingles = members.select(
        "member", "component", explode("shingles").alias("shingle")
    )
    shingle_stats = aggregate_by_key(
        member_shingles,
        "shingle",
        holders=count("*"),
        atom=bit_xor(xxhash64("member")),
        is_mixed=_has_multiple_components(),
    )
    shared_shingles = member_shingles.drop("component").join(
        shingle_stats.where("is_mixed"), "shingle"
    )
    atoms = shared_shingles.groupBy("member", "holders", "atom").agg(
        count("*").alias("size")
    )
    frequency_window = Window.partitionBy("member").orderBy(desc("holders"), "atom")
    return atoms.select(
        "member", "atom", "size", F.sum("size").over(frequency_window).alias("onward")
    )


def _with_atoms(
    members: DataFrame, atoms: DataFrame, threshold_percent: int
) -> DataFrame:
    """Replace `shingles` with `atoms` and add `prefix`, the prefix filter length in atoms.

    The last atom represents all unshared shingles. Members that share nothing with another
    component are dropped.
    """
    shared_atoms = atoms.groupBy("member").agg(
        collect_list(struct("atom", "size")).alias("atoms"),
        collect_list("onward").alias("onward"),
    )
    shared_size = array_max("onward")
    unshared_atom = struct(
        xxhash64("member").alias("atom"), (_size() - shared_size).alias("size")
    )
    prefix = F.filter(
        "onward", lambda suffix_size: 100 * suffix_size >= threshold_percent * _size()
    )
    new_columns = {
        "rest": shared_size,
        "prefix": size(prefix),
        "atoms": array_append("atoms", unshared_atom),
    }
    return (
        members.drop("shingles")
        .join(shared_atoms, "member")
        .withColumns(new_columns)
        .drop("onward")
    )


def _pool_guest_groups(groups: DataFrame) -> DataFrame:
    """Merge the mostly-guest groups whose prefix lengths do not exceed their replication factor.

    A page may be in one group per LSH band, but has only one row in the merged group.
    """
    should_pool = (2 * count_if("is_guest") >= count("*")) & (
        F.sum(weight() * col("prefix")) <= F.sum(weight() * col("trips"))
    )
    pooled_columns = {
        "group": xxhash64(when(~col("is_loose"), col("group"))),
        "is_guest": col("is_guest") | col("is_loose"),
    }
    flagged = with_group_aggregates(groups, "group", is_loose=should_pool)
    return flagged.withColumns(pooled_columns).select(*_GROUP_ROW_COLUMNS).distinct()


def _refine_groups(
    groups: DataFrame,
    atoms: DataFrame,
    threshold_percent: int,
    cell_weight: int,
    cost_budget: int,
) -> tuple[DataFrame, list[DataFrame]]:
    """Split groups iteratively, returning those left to tile and the guaranteed links found."""
    groups = materialize_to_parquet(
        _filter_viable_candidates(groups, threshold_percent), "groups"
    )
    unsplit_groups, guaranteed_links = [], []
    while total_tiling_cost(groups, cell_weight) > cost_budget:
        subgroups = materialize_to_parquet(
            _filter_viable_candidates(
                _split_by_next_atom(groups, atoms, threshold_percent), threshold_percent
            ),
            "groups",
        )
        guaranteed_links.append(_find_guaranteed_links(subgroups, threshold_percent))
        subgroups = subgroups.where("rest > 0")
        split_costs = (
            estimate_tiling_costs(subgroups, cell_weight, "parent")
            .groupBy("parent")
            .sum("cost")
        )
        costs = estimate_tiling_costs(groups, cell_weight).join(
            split_costs.toDF("group", "after"), "group"
        )
        unsplit_ids = costs.where(
            col("after") > _MAX_REMAINING_COST_RATIO * col("cost")
        ).select("group")
        unsplit_ids = materialize_to_parquet(unsplit_ids, "unsplit-groups")
        unsplit_groups.append(groups.join(unsplit_ids, "group", "semi"))
        groups = subgroups.join(unsplit_ids.toDF("parent"), "parent", "anti")
    return (
        reduce(
            DataFrame.union,
            (df.select(*_GROUP_ROW_COLUMNS) for df in [groups, *unsplit_groups]),
        ),
        guaranteed_links,
    )


def _split_by_next_atom(
    groups: DataFrame, atoms: DataFrame, threshold_percent: int
) -> DataFrame:
    """Replicate each row into one subgroup per atom that could be its next shared atom."""
    matched = col("matched")
    suffix_size = col("onward")
    in_prefix = (suffix_size <= col("rest")) & (
        100 * (matched + suffix_size) >= threshold_percent * _size()
    )
    subgroup_columns = {
        "parent": col("group"),
        "group": xxhash64("group", "atom"),
        "matched": matched + col("size"),
        "rest": suffix_size - col("size"),
    }
    joined = groups.select(*_GROUP_ROW_COLUMNS).join(atoms, "member").where(in_prefix)
    return joined.withColumns(subgroup_columns).select("parent", *_GROUP_ROW_COLUMNS)


def _filter_viable_candidates(groups: DataFrame, threshold_percent: int) -> DataFrame:
    """Keep the rows that could still link within their group, and add its `smallest` member.

    The similarity upper bound assumes that a row matches all its remaining shingles, and that its
    partner is the member with the fewest mismatches so far.
    """
    max_overlap = col("matched") + col("rest")
    with_stats = with_group_aggregates(
        groups,
        "group",
        is_mixed=_has_multiple_components(),
        least_missed=F.min(_size() - max_overlap),
        smallest=F.min(struct("n_shingles", "component")),
    )
    could_link = 100 * max_overlap >= threshold_percent * (
        _size() + col("least_missed")
    )
    return with_stats.where(col("is_mixed") & could_link).drop(
        "is_mixed", "least_missed"
    )


def _find_guaranteed_links(groups: DataFrame, threshold_percent: int) -> DataFrame:
    """Link members to their group's smallest member where `matched` alone meets the threshold.

    If that overlap is enough to link any two members, it also links both to the smallest one.
    """
    union_size = _size() + col("smallest.n_shingles") - col("matched")
    linked = groups.where(100 * col("matched") >= threshold_percent * union_size)
    return linked.select("component", col("smallest.component").alias("partner"))


def _build_surrogate_sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Expand each atom to an integer range, preserving set sizes and intersection sizes."""
    for atoms in batch["atoms"]:
        yield expand_ranges(*(field.to_numpy() for field in atoms.values.flatten()))


def _size() -> Column:
    return col("n_shingles")


def _has_multiple_components() -> Column:
    return F.min("component") != F.max("component")
