"""A Bloom filter of bounded size over 64-bit hashes, built by Spark and probed with NumPy."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    explode,
    expr,
    shiftright,
    shiftrightunsigned,
)

BITS_PER_KEY = 64
MAX_BITS = 1 << 28
# Each probe derives its bit index by right-shifting the key by one of these amounts.
_PROBE_SHIFTS = (36, 18, 0)


def build_filter(keys: DataFrame) -> np.ndarray:
    """Build a Bloom filter on `key`, capped at 32 MB. More keys only add false positives."""
    num_bits = min(MAX_BITS, 1 << max(16, (BITS_PER_KEY * keys.count()).bit_length()))
    probes = [
        shiftrightunsigned("key", shift).bitwiseAND(num_bits - 1)
        for shift in _PROBE_SHIFTS
    ]
    nonzero_words = (
        keys.select(explode(array(*probes)).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("word"))
        .agg(bit_or(expr("shiftleft(1L, int(bit & 63))")).alias("bits"))
        .toArrow()
    )
    words = np.zeros(num_bits // 64, "<i8")
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint8)


def might_contain(bloom: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that may be in the filter. There are no false negatives."""
    candidates = np.arange(len(keys))
    for shift in _PROBE_SHIFTS:
        bit = (keys[candidates] >> np.uint64(shift)).view(np.int64) & (
            8 * len(bloom) - 1
        )
        candidates = candidates[bloom[bit >> 3] >> (bit & 7) & 1 == 1]
    return candidates
