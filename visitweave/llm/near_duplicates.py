"""Group near-duplicate documents with MinHash and locality-sensitive hashing (LSH).

Documents with identical shingle sets are first collapsed into one *node*. Nodes whose signatures
match on an entire band share a *bucket* and are candidate pairs, all of which must be resolved.
Pairs are never enumerated, since one bucket may hold much of the corpus. Instead, nodes are
partitioned into *cells* of bounded size, where a task compares signatures, verifies matches on the
full shingle sets and emits only a spanning forest.

1. Each node is assigned to the cell of the bucket leader it shares the most buckets with. For a
   duplicate cluster of any size, this shuffles each node once and connects nearly all of them.
2. Buckets that still span several components are resolved exactly, using tiles that compare every
   node outside the bucket's largest component with that component and with each other.
3. Where tiling would replicate texts to more than a few cells, the `crowds` module is used instead.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    min_by,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from visitweave.llm.arrays import split_text_batches
from visitweave.llm.cells import (
    CELL_WEIGHT,
    cell_links,
    balanced_cell_weight,
    assign_tiles,
    total_tiling_cost,
    total_weight,
    trips,
    weight,
)
from visitweave.llm.components import connected_components
from visitweave.llm.crowds import find_dense_group_links
from visitweave.llm.frames import (
    aggregate_by_key,
    select_id_and_text,
    with_group_aggregates,
    exclude_ids,
)
from visitweave.llm.minhash import (
    BYTES_PER_MINHASH,
    SimilarityConfig,
    compute_shingle_sets,
    compute_signatures,
)
from visitweave.operators.skew import get_shuffle_partitions
from visitweave.storage import materialize_to_parquet

_REPRESENTATIVES_PER_CELL = 8
_CHILD_CELLS = 8
# Reducing a text to atoms (see `crowds`) costs about as much as replicating it to this many cells.
_MAX_TEXT_REPLICATION = 4
# Skip dense region detection if tiling everything costs at most this many shuffles of the corpus.
_MAX_CORPUS_REPLICATION = 2
_SKETCH_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_shingles", pa.int64()),
        ("fingerprint", pa.binary()),
        ("signature", pa.binary()),
    ]
)


def near_duplicate_groups(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    cell_weight: int = CELL_WEIGHT,
) -> DataFrame:
    """Label each document with the smallest `doc_id` in its connected component of near duplicates.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. Every link is verified on
    the full shingle sets, so there are no false positives; the false negative rate at the exact
    threshold is about one in a million. `cell_weight` bounds per-task memory and does not affect
    the result.

    Returns `doc_id`, `n_shingles`, `component_id` and `kept` (true for the group's smallest ID) for
    every input row. A text shorter than a shingle counts as one shingle, and long texts are not
    truncated. Null texts and texts without words are never linked. Neither are rows with a null ID,
    which are kept and have a null component. Duplicate rows get the same result, and different
    texts sharing an ID are linked as one document. Empty input returns no rows. Other columns are
    ignored.
    """
    texts = select_id_and_text(docs)
    sketches = materialize_to_parquet(_compute_sketches(texts, likeness), "sketches")
    is_linkable = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    distinct_sets = (
        sketches.where(is_linkable)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    distinct_sets = materialize_to_parquet(distinct_sets, "equal-sets")
    nodes = sketches.withColumnRenamed("doc_id", "node").join(
        distinct_sets, ["node", "fingerprint"]
    )
    corpus_weight = total_weight(sketches)
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    cell_weight = balanced_cell_weight(corpus_weight, num_partitions, cell_weight)
    components = _find_components(nodes, texts, likeness, cell_weight, corpus_weight)

    set_components = distinct_sets.join(components, "node", "left")
    set_components = set_components.select(
        "fingerprint", coalesce("component", "node").alias("component")
    )
    component_id = when(is_linkable, col("component")).otherwise(col("doc_id"))
    return sketches.join(set_components, "fingerprint", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group from `near_duplicate_groups`, preserving all columns.

    Rows sharing an ID are deduplicated, with a hash of the text as the tiebreaker. All rows with a
    null ID are kept.
    """
    duplicate_ids = (
        near_duplicate_groups(docs, likeness).where("NOT kept").select("doc_id")
    )
    has_id = col("doc_id").isNotNull()
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64("text"))
    )
    ranked = docs.where(has_id).select(
        struct("*").alias("row"), "doc_id", row_number.alias("place")
    )
    deduplicated = exclude_ids(
        ranked.where("place = 1"),
        materialize_to_parquet(duplicate_ids, "near-duplicates"),
    )
    return deduplicated.select("row.*").union(docs.where(~has_id))


def _find_components(
    nodes: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
    cell_weight: int,
    corpus_weight: int,
) -> DataFrame:
    members = materialize_to_parquet(_find_shared_buckets(nodes, likeness), "buckets")
    home_cells = _assign_home_cells(members, cell_weight).join(
        nodes.select("node", "signature"), "node"
    )
    candidates = materialize_to_parquet(
        home_cells.join(texts.toDF("node", "text"), "node"), "suspects"
    )

    initial_cells = candidates.select(
        explode(array_distinct(array("home", "courier_to"))).alias("cell"),
        col("node").alias("component"),
        lit(None).cast("long").alias("compared_in"),
        "signature",
        "text",
    )
    components = connected_components(
        materialize_to_parquet(_find_cell_links(initial_cells, likeness), "links")
    )

    labeled = candidates.withColumnRenamed("home", "compared_in").join(
        components, "node", "left"
    )
    labeled = labeled.withColumn("component", coalesce("component", "node"))
    regions = materialize_to_parquet(
        _find_unresolved_regions(members.join(labeled, "node")), "regions"
    )
    contents = candidates.select("node", "signature", "text")
    is_tiling_cheap = (
        total_tiling_cost(regions, cell_weight)
        <= _MAX_CORPUS_REPLICATION * corpus_weight
    )
    find_links = _find_tiled_links if is_tiling_cheap else _find_region_links
    links = materialize_to_parquet(
        find_links(regions, contents, likeness, cell_weight), "links"
    )
    return (
        connected_components(components.union(links)) if links.count() else components
    )


def _compute_sketches(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingle_sets = compute_shingle_sets(batch["text"], likeness.shingle_words)
            columns = [
                batch["doc_id"],
                [len(shingles) for shingles in shingle_sets],
                [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
                [
                    signature.tobytes()
                    for signature in compute_signatures(shingle_sets, likeness)
                ],
            ]
            yield pa.record_batch(columns, schema=_SKETCH_SCHEMA)

    return texts.mapInArrow(sketch_partition, from_arrow_schema(_SKETCH_SCHEMA))


def _find_shared_buckets(nodes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return one row per member of each multi-node bucket, with the smallest node as `leader`."""
    band_bytes = likeness.band_rows * BYTES_PER_MINHASH
    buckets = [
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(likeness.bands)
    ]
    members = nodes.select(
        "node", "n_shingles", explode(array(*buckets)).alias("bucket")
    )
    members = with_group_aggregates(
        members, "bucket", leader=F.min("node"), size=count("*")
    )
    return members.where("size > 1").drop("size")


def _assign_home_cells(members: DataFrame, cell_weight: int) -> DataFrame:
    """Assign each node an initial cell, `home`, keyed by its most frequent bucket leader.

    Large groups are salted across several cells, arranged as a tree. A few representatives of each
    cell are also replicated to its parent (`courier_to`), so near duplicates connect across cells.
    """
    leader_counts = members.groupBy("node", "leader").agg(
        count("*").alias("votes"), F.max("n_shingles").alias("n_shingles")
    )
    assignments = leader_counts.groupBy("node").agg(
        min_by("leader", struct(-col("votes"), "leader")).alias("leader"),
        F.max("n_shingles").alias("n_shingles"),
    )
    assignments = with_group_aggregates(
        assignments,
        "leader",
        cells=ceil(F.sum(weight()) / cell_weight),
        size=count("*"),
    )
    salt = pmod(xxhash64("node"), col("cells"))
    is_representative = pmod(
        F.hash("node"), col("size")
    ) < _REPRESENTATIVES_PER_CELL * col("cells")
    replica_salt = when(is_representative, floor(salt / _CHILD_CELLS)).otherwise(salt)
    return assignments.select(
        "node",
        xxhash64("leader", salt).alias("home"),
        xxhash64("leader", replica_salt).alias("courier_to"),
    )


def _find_unresolved_regions(members: DataFrame) -> DataFrame:
    """Return the nodes of buckets that still contain an unresolved candidate pair.

    `group` is the bucket's largest component, and `is_guest` flags the nodes outside it. Buckets
    with the same `group` form one *region*, so a large duplicate cluster is shuffled once rather
    than once per band.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        count("*").alias("size"),
        F.min("compared_in").alias("low"),
        F.max("compared_in").alias("high"),
    )
    bucket_stats = aggregate_by_key(
        component_stats,
        "bucket",
        group=min_by("component", struct(-col("size"), "component")),
        is_open=(count("*") > 1) & (F.min("low") != F.max("high")),
    )
    regions = members.join(bucket_stats.where("is_open"), "bucket")
    regions = regions.select(
        "group", "node", "n_shingles", "component", "compared_in"
    ).distinct()
    return regions.withColumn("is_guest", col("component") != col("group"))


def _find_tiled_links(
    regions: DataFrame,
    contents: DataFrame,
    likeness: SimilarityConfig,
    cell_weight: int,
) -> DataFrame:
    return _find_cell_links(
        assign_tiles(regions, cell_weight).join(contents, "node"), likeness
    )


def _find_region_links(
    regions: DataFrame,
    contents: DataFrame,
    likeness: SimilarityConfig,
    cell_weight: int,
) -> DataFrame:
    dense_groups = materialize_to_parquet(
        _find_dense_regions(regions, cell_weight), "crowded"
    )
    sparse_regions, dense_regions = (
        regions.join(dense_groups, "group", how) for how in ("anti", "inner")
    )
    links = find_dense_group_links(dense_regions, contents, likeness, cell_weight)
    return links.union(
        _find_tiled_links(sparse_regions, contents, likeness, cell_weight)
    )


def _find_dense_regions(regions: DataFrame, cell_weight: int) -> DataFrame:
    """Return the regions whose weighted mean replication factor (`trips`) is too high for tiling.

    Each node's replication factor is summed over all the regions it belongs to.
    """
    region_replication = with_group_aggregates(
        regions, "group", trips=trips(cell_weight)
    )
    node_replication = region_replication.withColumn(
        "trips", F.sum("trips").over(Window.partitionBy("node"))
    )
    mean_replication = F.sum(weight() * col("trips").cast("double")) / F.sum(weight())
    region_means = node_replication.groupBy("group").agg(
        mean_replication.alias("trips")
    )
    return region_means.where(col("trips") > _MAX_TEXT_REPLICATION)


def _find_cell_links(cells: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Compare the full texts within each cell and return the pairs of components they link."""

    def iter_shingle_sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for chunk in split_text_batches([batch]):
            yield from compute_shingle_sets(chunk["text"], likeness.shingle_words)

    return cell_links(cells, iter_shingle_sets, likeness)
