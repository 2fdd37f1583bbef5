"""Build a prefix trie over conversations and compute the savings from deduplicating shared prefixes.

Turns are reduced to 128-bit hashes at scan time, so no text is shuffled. Conversations are then
sorted by those hashes, which makes the members of every node contiguous, and each is assigned its
longest common prefix (LCP): the number of leading turns it shares with the previous conversation.
A node's members form an interval within which no LCP is less than the node's depth.

Two levels of partitioning bound the task size. The sorted order is split into *pages*, each with
its own sparse table. Each conversation is also split into *segments* of turns, which are sorted
first by their *stem* (a hash of all earlier turns) and then like conversations. The few nodes that
span a boundary are merged from their partial results by an aggregation.
"""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_position,
    asc_nulls_last,
    bit_xor,
    coalesce,
    col,
    collect_list,
    desc,
    equal_null,
    explode,
    expr,
    greatest,
    lag,
    lead,
    lit,
    min_by,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from visitweave.llm.digests import EMPTY_SHA256, joined_sha256
from visitweave.llm.trie_pages import PAGE_NODES_SCHEMA, compute_page_nodes
from visitweave.llm.turns import distinct_conv_ids, number_turns, normalize_turns
from visitweave.operators.ranking import number_sorted
from visitweave.operators.skew import null_safe_join
from visitweave.storage import materialize_to_parquet

SEGMENT_TURNS = 512
PAGE_SEGMENTS = 2048

_HASH_FIELDS = ("high", "low")
_MIN_COLUMNS = ("parent", "conv_id", "parent_conv_id", "first_rank")
_COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


class PrefixTrie(NamedTuple):
    """A prefix trie represented as DataFrames.

    Attributes:
        nodes: One row per distinct prefix, with the keys `node` and `parent`, its `depth` in turns,
            its minimum member `conv_id`, the parent's minimum as `parent_conv_id`, and `n_children`.
            Its members are the `n_convs` entries of the sorted order starting at `first_rank`.
            `n_leaves` and `saved_tokens` cover its subtree, including the node itself. Each node
            saves the UTF-8 byte length of its last turn's text times (member count - 1).
        ends: The `conv_ids` that end at a `node`, in ascending order, with one row per `page`.
            `is_whole` indicates that the node has no other row.
        order: The `conv_id` at each `rank` of the sorted order, with one row per segment.
    """

    nodes: DataFrame
    ends: DataFrame
    order: DataFrame


def build_prefix_trie(
    conversations: DataFrame,
    conv_ids: DataFrame | None = None,
    segment_turns: int = SEGMENT_TURNS,
    page_segments: int = PAGE_SEGMENTS,
) -> PrefixTrie:
    """Build a trie with one node per distinct conversation prefix.

    Turns are equal if their role and text match. A null role or text is treated as empty, and long
    texts are compared in full. Turns are ordered by `turn` (nulls first), then by role, then by the
    SHA-256 of the text. Duplicate rows count as separate turns. Rows with a null `conv_id` form one
    conversation, whose id sorts last. The root has depth 0 and no parent. Empty input produces no
    nodes, not even the root. Other columns are ignored.

    Args:
        conv_ids: Additional conversations, which are members of the root even if they have no turns.
        segment_turns: Bounds task memory, together with `page_segments`. Neither affects the counts.
    """
    if min(segment_turns, page_segments) < 1:
        raise ValueError("Segments and pages must have room for something.")
    segments = _build_segments(conversations, conv_ids, segment_turns)
    sort_keys = ("stem", "path", "continues", asc_nulls_last("conv_id"))
    ranked = number_sorted(
        materialize_to_parquet(segments, "segments"), "rank", *sort_keys
    ).rows

    def process_page(page: pa.Table) -> pa.Table:
        return compute_page_nodes(page, segment_turns)

    pages = _with_subtree_weights(_with_lcps(ranked, page_segments)).groupBy("page")
    page_nodes = materialize_to_parquet(
        pages.applyInArrow(process_page, from_arrow_schema(PAGE_NODES_SCHEMA)),
        "trie-parts",
    )
    ends = page_nodes.where(F.size("ends") > 0).select(
        "node",
        "page",
        (~col("is_open")).alias("is_whole"),
        col("ends").alias("conv_ids"),
    )
    return PrefixTrie(
        _merge_partial_nodes(page_nodes.drop("ends")),
        ends,
        ranked.select("rank", "conv_id"),
    )


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """Report each node by its minimum `conv_id` and depth, with a digest of the ids that end there."""
    id_strings = col("conv_ids").cast("array<string>")
    serialized_ends = trie.ends.withColumn("piece", array_join(id_strings, ","))
    whole_digests = serialized_ends.where("is_whole").select(
        "node", sha2("piece", 256).alias("sha256")
    )
    split_digests = joined_sha256(
        serialized_ends.where("NOT is_whole AND piece != ''"), "node", "page", ","
    )
    digest = coalesce("sha256", lit(EMPTY_SHA256)).alias("ends_sha256")
    nodes = trie.nodes.join(whole_digests.union(split_digests), "node", "left")
    return nodes.select("conv_id", "depth", "parent_conv_id", *_COUNT_COLUMNS, digest)


def with_last_turns(nodes: DataFrame, conversations: DataFrame) -> DataFrame:
    """Add the `role` and `text` of each node's last turn, so that every prefix is stored once."""
    turns = normalize_turns(conversations).withColumn("digest", _text_digest())
    turns = number_turns(turns, SEGMENT_TURNS, "role", "digest").together()
    turns_by_depth = turns.select(
        "conv_id", (col("position") + 1).alias("depth"), "role", "text"
    )
    return null_safe_join(nodes, turns_by_depth, ["conv_id", "depth"], "left")


def _text_digest() -> Column:
    return unhex(sha2("text", 256))


def _build_segments(
    conversations: DataFrame, conv_ids: DataFrame | None, segment_turns: int
) -> DataFrame:
    """Split conversations into segments, each with its `stem`, `path`, `sizes` and `continues` flag.

    `path` and `sizes` hold the turn hashes and byte lengths; `continues` is true if another segment
    follows. A turn's hash includes its position, so the XOR of a prefix's hashes can serve as its key.
    """
    text_columns = {"digest": _text_digest(), "size": octet_length("text")}
    turns = normalize_turns(conversations).withColumns(text_columns).drop("text")
    turns = number_turns(turns, segment_turns, "role", "digest").together()
    hash_columns = (
        xxhash64(lit(field), "position", "role", "digest").alias(field)
        for field in _HASH_FIELDS
    )
    hashed_turns = turns.select(
        "conv_id",
        expr(f"position DIV {segment_turns}").alias("segment"),
        struct("position", struct(*hash_columns).alias("hash"), "size").alias("step"),
    )
    if conv_ids is not None:
        placeholder_rows = distinct_conv_ids(conv_ids).withColumn("segment", lit(0))
        hashed_turns = hashed_turns.unionByName(
            placeholder_rows, allowMissingColumns=True
        )
    segments = hashed_turns.groupBy("conv_id", "segment").agg(
        sort_array(collect_list("step")).alias("steps"),
        *(bit_xor(f"step.hash.{field}").alias(field) for field in _HASH_FIELDS),
    )
    conv_window = Window.partitionBy("conv_id").orderBy("segment")
    prefix_window = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_hash = (
        coalesce(bit_xor(field).over(prefix_window), lit(0)).alias(field)
        for field in _HASH_FIELDS
    )
    return segments.select(
        "conv_id",
        "segment",
        struct(*prefix_hash).alias("stem"),
        col("steps.hash").alias("path"),
        col("steps.size").alias("sizes"),
        lead("segment").over(conv_window).isNotNull().alias("continues"),
    )


def _with_lcps(ranked: DataFrame, page_segments: int) -> DataFrame:
    """Add `page` and the LCPs with the previous and next segments, or -1 where the stems differ.

    The first and last segments of each page are replicated to the adjacent page for comparison.
    """
    page_window = Window.partitionBy("page").orderBy("rank")

    def page_at_offset(offset: int) -> Column:
        return expr(f"(rank + {offset}) DIV {page_segments}")

    matches = zip_with(
        "path", "before.path", lambda current, previous: equal_null(current, previous)
    )
    prefix_length = array_position(array_append(matches, False), False) - 1
    lcp = when(col("stem") == col("before.stem"), prefix_length).otherwise(-1)
    return (
        ranked.withColumn(
            "page", explode(sequence(page_at_offset(-1), page_at_offset(1)))
        )
        .withColumn("before", lag(struct("stem", "path")).over(page_window))
        .withColumn("lcp", lcp)
        .drop("before")
        .withColumn("lcp_next", lead("lcp", default=-1).over(page_window))
        .where(col("page") == page_at_offset(0))
    )


def _with_subtree_weights(segments: DataFrame) -> DataFrame:
    """Add each conversation's contribution to the subtree totals of the nodes on its segments.

    Among conversations that end at the same leaf, only the last in sort order has `is_leaf` set.
    """
    suffix_window = Window.partitionBy("conv_id").orderBy(desc("segment"))
    shared_sizes = F.slice("sizes", 1, greatest("lcp", lit(0)).cast("int"))
    shared_bytes = aggregate(
        shared_sizes, lit(0).cast("long"), lambda acc, size: acc + size
    )
    is_last_at_leaf = ~col("continues") & (col("lcp_next") < F.size("sizes"))
    return segments.withColumn("shared_bytes", shared_bytes).withColumns(
        {
            "is_leaf": F.max(is_last_at_leaf).over(suffix_window),
            "saved_later": F.sum("shared_bytes").over(suffix_window)
            - col("shared_bytes"),
        }
    )


def _merge_partial_nodes(page_nodes: DataFrame) -> DataFrame:
    """Merge per-page results into complete nodes. An open node has at most two rows per page."""
    partial_nodes = page_nodes.where("is_open")
    merged_nodes = partial_nodes.groupBy("node", "depth").agg(
        min_by("page", "first_rank").alias("page"),
        *(F.min(name).alias(name) for name in _MIN_COLUMNS),
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
    )
    # A page sees only its own members of an open parent, so look up the global minimum conv_id.
    # Including page in the join key avoids skew from the root or a common system prompt, which
    # have many children.
    min_conv_ids = (
        partial_nodes.select("page", "node")
        .distinct()
        .join(merged_nodes.drop("page"), "node")
    )
    min_conv_ids = min_conv_ids.select("page", "node", "conv_id").toDF(
        "page", "parent", "least"
    )
    nodes = page_nodes.where("NOT is_open").drop("is_open").unionByName(merged_nodes)
    return nodes.join(min_conv_ids, ["page", "parent"], "left").select(
        "node",
        "parent",
        "depth",
        "conv_id",
        coalesce("least", "parent_conv_id").alias("parent_conv_id"),
        "first_rank",
        *_COUNT_COLUMNS,
    )
