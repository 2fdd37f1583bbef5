"""Partition a corpus into shards of nearly equal byte size, co-locating identical texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    get,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from visitweave.llm.frames import select_id_and_text, text_or_empty
from visitweave.llm.minimax import KEY_BITS, Cuts, long_array, find_minimax_cuts
from visitweave.operators.ranking import number_sorted
from visitweave.storage import save_new_table, materialize_to_parquet

# Storage overhead per record, excluding its text.
RECORD_BYTES = 8


def assign_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Assign each document a zero-based `shard` and a contiguous zero-based `slot` within it.

    Identical texts form a group that is never split. Groups are ordered by text hash, which also
    pseudo-randomizes the corpus order, and are range-partitioned to minimize the size of the
    largest shard for that order. Slots follow the same order, with ties broken by `doc_id`, and
    are computed with a distributed sort, so no task holds a whole shard or group.

    Returns `doc_id`, `size` (UTF-8 bytes plus `RECORD_BYTES`), `text_crc32`, `shard` and `slot`
    for every input row. A null text is treated as empty. A text or group larger than the target
    shard size gets its own shard. Duplicate rows and rows with a null id get slots like any other.
    Shards are empty only if there are fewer groups than shards. Empty input returns no rows.
    Other columns are ignored.
    """
    records = select_id_and_text(docs).select(
        "doc_id",
        _size().alias("size"),
        crc32("text").alias("text_crc32"),
        _text_hash_key().alias("key"),
    )
    records = materialize_to_parquet(records, "record-sizes")
    boundaries = _plan_shard_boundaries(records, num_shards)
    numbered = number_sorted(records, "place", "key", "doc_id").rows
    sharded = numbered.withColumn("shard", boundaries.run_of(col("key")))
    slot = col("place") - 1 - get(long_array(boundaries.rows_before), col("shard"))
    return sharded.select("doc_id", "size", "text_crc32", "shard", slot.alias("slot"))


def write_shards(docs: DataFrame, path: str, num_shards: int) -> DataFrame:
    """Write the documents to `path/shard=N`, sharded and ordered as in `assign_shards`.

    The output directory must be new. Large shards are written by multiple tasks. An input column
    named `shard` is overwritten.
    """
    boundaries = _plan_shard_boundaries(
        docs.select(_text_hash_key().alias("key"), _size().alias("size")), num_shards
    )
    sharded = docs.withColumn("shard", boundaries.run_of(_text_hash_key()))
    return save_new_table(
        sharded.orderBy("shard", _text_hash_key(), "doc_id"), path, ["shard"]
    )


def _plan_shard_boundaries(records: DataFrame, num_shards: int) -> Cuts:
    groups = records.groupBy("key").agg(
        F.sum("size").alias("size"), count("*").alias("rows")
    )
    return find_minimax_cuts(materialize_to_parquet(groups, "group-sizes"), num_shards)


def _size() -> Column:
    return octet_length(text_or_empty()).cast("long") + RECORD_BYTES


def _text_hash_key() -> Column:
    return shiftrightunsigned(xxhash64(text_or_empty()), 64 - KEY_BITS)
