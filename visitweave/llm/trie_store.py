"""Write and read conversations as a prefix trie, storing each shared prefix only once.

A store is a directory with two tables. `turns` holds each node's last turn and the rank range of
its members in the trie's sort order, and `members` holds that order in pages. On read, each turn
is joined to the pages that its range overlaps, and only then exploded to one row per member. A
system prompt that starts a third of all conversations is therefore shuffled once per page, and no
node-by-node traversal is needed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from visitweave.llm.prefix_trie import PAGE_SEGMENTS, PrefixTrie, with_last_turns
from visitweave.storage import save_new_table


def save_trie(
    trie: PrefixTrie,
    conversations: DataFrame,
    path: str,
    page_size: int = PAGE_SEGMENTS,
) -> None:
    """Write the `conversations` that `trie` was built from to the new directory `path`.

    `page_size` limits the number of ids per stored row and does not affect what is read back.
    """
    if page_size < 1:
        raise ValueError("A page must have room for a member.")
    sorted_members = sort_array(collect_list(struct("rank", "conv_id")))
    pages = trie.order.groupBy(expr(f"rank DIV {page_size}").alias("page")).agg(
        F.min("rank").alias("page_rank"), sorted_members.conv_id.alias("conv_ids")
    )
    turns = with_last_turns(trie.nodes.where("depth > 0"), conversations).selectExpr(
        "depth - 1 AS turn",
        "role",
        "text",
        "first_rank",
        "n_convs",
        f"first_rank DIV {page_size} AS first_page",
        f"(first_rank + n_convs - 1) DIV {page_size} AS last_page",
    )
    save_new_table(pages, f"{path}/members")
    save_new_table(turns, f"{path}/turns")


def read_conversations(spark: SparkSession, path: str) -> DataFrame:
    """Read the `conv_id`, `turn`, `role` and `text` of every turn written by `save_trie`.

    Turns are numbered from 0 in the order used by `build_prefix_trie`, and a null role or text is
    returned as an empty string. Long texts, duplicate rows and the conversation with a null id
    are all preserved. A conversation without turns, or an empty store, returns no rows.
    """
    turns, pages = (
        spark.read.parquet(f"{path}/{name}") for name in ("turns", "members")
    )
    turns_by_page = turns.withColumn(
        "page", explode(sequence("first_page", "last_page"))
    )
    offset = col("first_rank") - col("page_rank")
    start = greatest(offset, lit(0)).cast("int")
    end = least(offset + col("n_convs"), size("conv_ids")).cast("int")
    members = explode(F.slice("conv_ids", start + 1, end - start))
    return turns_by_page.join(pages, "page").select(
        members.alias("conv_id"), "turn", "role", "text"
    )
