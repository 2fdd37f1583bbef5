"""Bloom filter pre-filtering, which keeps non-matching rows out of a join's shuffle.

The join keys of the smaller side are hashed into a fixed-size Bloom filter, which can be broadcast
regardless of the key count. It has no false negatives, so the subsequent join is still exact.
The false positive rate is about 1% at four million keys and 10% at thirteen million.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

from visitweave.operators.skew import salted_join

_BLOOM_FILTER_WORDS = 2**20
_BITS_PER_KEY = 3


def _with_bloom_filter_flag(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a non-null `_may_match` flag by probing a Bloom filter of the keys in `right_df`."""
    if any(
        left_df.schema[key].dataType != right_df.schema[key].dataType for key in keys
    ):
        # Skip the filter: equal values of different types can have different hashes.
        return left_df.withColumn("_may_match", lit(True))
    key_hash = xxhash64(*keys)
    one = lit(1).cast("bigint")
    word_index = shiftright(key_hash, 6 * _BITS_PER_KEY).bitwiseAND(
        _BLOOM_FILTER_WORDS - 1
    )
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bitmask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (_shift_left(one, position) for position in bit_positions),
    )
    bloom_filter_df = right_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    return (
        left_df.join(broadcast(bloom_filter_df), word_index == col("_word"), "left")
        .withColumn("_may_match", col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask))
        .drop("_word", "_bits")
    )


def _shift_left(value: Column, num_bits: Column) -> Column:
    return call_function("shiftleft", value, num_bits)


def filter_possible_matches(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose `keys` occur in `right_df` (null-safe), plus some false positives."""
    return (
        _with_bloom_filter_flag(left_df, right_df, keys)
        .where("_may_match")
        .drop("_may_match")
    )


def sparse_left_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str = "source_row",
) -> DataFrame:
    """Run a left `salted_join`, shuffling only possible matches. Use when few rows match."""
    flagged_df = _with_bloom_filter_flag(left_df, right_df, keys)
    joined_df = salted_join(
        flagged_df.where("_may_match"), right_df, keys, "left", spread_by=spread_by
    )
    unmatched_df = flagged_df.where("NOT _may_match")
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True).drop(
        "_may_match"
    )
