"""Pairwise document comparison in *cells*: sets of bounded weight, each processed by one task.

A *group* is a set of documents of any size in which every unresolved pair involves a *guest*. The
other documents (*hosts*) already belong to a single component. Group DataFrames have the columns
`group`, `is_guest` and `n_shingles`.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from visitweave.llm.frames import with_group_aggregates
from visitweave.llm.minhash import SimilarityConfig, Member, find_spanning_links
from visitweave.operators.skew import get_shuffle_partitions

CELL_WEIGHT = 500_000
# Fixed overhead added to each document's shingle count, so documents per cell are bounded too.
DOCUMENT_WEIGHT = 500
_CELLS_PER_TASK = 4
_MIN_CELL_WEIGHT = 30_000


def weight() -> Column:
    """Return a document's weight: its shingle count plus a fixed overhead."""
    return col("n_shingles") + DOCUMENT_WEIGHT


def total_weight(documents: DataFrame) -> int:
    """Sum the document weights, which is the cost of shuffling each document to one cell."""
    return documents.agg(F.sum(weight())).first()[0] or 0


def balanced_cell_weight(total: int, num_partitions: int, max_weight: int) -> int:
    """Choose a cell weight, up to `max_weight`, small enough to give each task several cells."""
    return min(
        max_weight, max(total // (_CELLS_PER_TASK * num_partitions), _MIN_CELL_WEIGHT)
    )


def count_blocks(condition: Column, cell_weight: int) -> Column:
    """Aggregate: count the cell-sized blocks needed for the documents matching `condition`."""
    return ceil(F.sum(when(condition, weight()).otherwise(0)) / cell_weight)


def trips(cell_weight: int) -> Column:
    """Aggregate: estimate a group's replication factor (cells per document) in `assign_tiles`."""
    return count_blocks(col("is_guest"), cell_weight)


def estimate_tiling_costs(
    groups: DataFrame, cell_weight: int, *extra_keys: str
) -> DataFrame:
    """Estimate the `cost` of each `group` as the total weight that `assign_tiles` emits for it."""
    cost = F.sum(weight()).cast("double") * trips(cell_weight)
    return groups.groupBy("group", *extra_keys).agg(cost.alias("cost"))


def total_tiling_cost(groups: DataFrame, cell_weight: int) -> float:
    """Sum `estimate_tiling_costs` over all groups."""
    return (
        estimate_tiling_costs(groups, cell_weight).agg(F.sum("cost")).first()[0] or 0.0
    )


def assign_tiles(groups: DataFrame, cell_weight: int) -> DataFrame:
    """Split each group into blocks and assign a `cell` to each (guest block, other block) pair."""
    is_guest = col("is_guest")
    guest_blocks = col("guests")
    host_blocks = col("hosts")
    with_block_counts = with_group_aggregates(
        groups,
        "group",
        guests=count_blocks(is_guest, cell_weight),
        hosts=greatest(count_blocks(~is_guest, cell_weight), lit(1)),
    ).where(guest_blocks > 0)
    node_hash = xxhash64("node")
    own_block = when(is_guest, pmod(node_hash, guest_blocks)).otherwise(
        guest_blocks + pmod(node_hash, host_blocks)
    )
    other_blocks = sequence(
        lit(0), when(is_guest, guest_blocks + host_blocks).otherwise(guest_blocks) - 1
    )
    block_pairs = with_block_counts.select(
        *groups.columns, own_block.alias("own"), explode(other_blocks).alias("other")
    )
    cell = xxhash64("group", least("own", "other"), greatest("own", "other"))
    return block_pairs.where("own != other").select(*groups.columns, cell.alias("cell"))


def cell_links(
    cells: DataFrame,
    build_sets: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    config: SimilarityConfig,
) -> DataFrame:
    """Return the pairs of components that are linked within each `cell`.

    Rows must have every `Member` field except the shingle set, which `build_sets` derives from
    other columns.
    """

    def iter_members(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Member]]:
        for batch in batches:
            fields = (
                batch.select(["component", "compared_in", "signature"])
                .to_pydict()
                .values()
            )
            yield from zip(
                batch["cell"].to_pylist(), map(Member, *fields, build_sets(batch))
            )

    def find_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        links = (
            pair
            for _, cell in groupby(iter_members(batches), key=itemgetter(0))
            for pair in find_spanning_links([member for _, member in cell], config)
        )
        for pairs in batched(links, 10_000):
            yield pa.record_batch(list(map(list, zip(*pairs))), names=["left", "right"])

    partitioned = cells.repartition(get_shuffle_partitions(cells.sparkSession), "cell")
    return partitioned.sortWithinPartitions("cell", "component").mapInArrow(
        find_partition_links, "left long, right long"
    )
