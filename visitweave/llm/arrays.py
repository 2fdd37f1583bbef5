"""Splitting and hashing a batch of texts inside a task, without a Python loop over words."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 2 << 20
_ROW_BYTES = 64

# Odd multipliers with well-spread bits: the golden ratio and those of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches by the size of their column `text`. A longer text stays whole."""
    for batch in batches:
        if batch.num_rows:
            sizes = (
                pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
            )
            cuts = find_run_starts(np.cumsum(sizes) // max_bytes)
            for first, end in pairwise([*cuts, batch.num_rows]):
                yield batch.slice(first, end - first)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which any of the columns changes its value, the first included."""
    changes = np.zeros(len(columns[0]), bool)
    changes[:1] = True
    for column in columns:
        changes[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def covered(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Which of `length` positions lie in at least one of the ranges."""
    depth = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(depth[:length]) > 0


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where parts of these lengths begin when laid end to end, followed by the total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each part of `values`; zero for an empty part."""
    kind = np.int64 if values.dtype.kind in "biu" else values.dtype
    sums = np.zeros(len(bounds) - 1, kind)
    filled = np.diff(bounds) > 0
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=kind)
    return sums


def combine(left: np.ndarray, right: np.ndarray | np.uint64) -> np.ndarray:
    """A 64-bit hash of each ordered pair of 64-bit hashes."""
    mixed = left * _GOLDEN_GAMMA
    mixed += right
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIER_2
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of the `width` values from each position on, built by doubling the width."""
    reached = 1
    while reached < width:
        step = min(reached, width - reached)
        hashes = combine(hashes[:-step], hashes[step:])
        reached += step
    return hashes


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every task."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, end to end, and the bounds of each text in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def strings_from_utf8(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of `utf8_bytes`."""
    offsets = pa.py_buffer(bounds.astype(np.int64, copy=False))
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, offsets, pa.py_buffer(data)
    )


class WordSpans(NamedTuple):
    """The words of a batch as byte ranges. Text `t` has the words `bounds[t]:bounds[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """The different words, and each word's position among them."""
        edges = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words = strings_from_utf8(self.data, edges).take(
            np.arange(0, len(edges) - 1, 2)
        )
        encoded = words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        vocabulary, codes = self.distinct()
        return hash_strings(vocabulary)[codes]

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The text that each of these words belongs to."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def window_starts(self, width: int) -> np.ndarray:
        """The words that begin a window of `width` words inside one text."""
        return expand_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - width + 1, 0)
        )


def words_from_mask(
    data: np.ndarray,
    bounds: np.ndarray,
    in_word: np.ndarray,
    cuts: np.ndarray | None = None,
) -> WordSpans:
    """The runs of bytes marked `in_word`, also broken between texts and before each cut."""
    joined = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=joined[1:-1])
    joined[bounds] = False
    if cuts is not None:
        joined[cuts] = False
    starts = np.flatnonzero(in_word & ~joined[:-1])
    ends = np.flatnonzero(in_word & ~joined[1:]) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, bounds))


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Which bytes lie in the range from `first` to `last`."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def split_words(texts: pa.Array, lower_ascii: bool = False) -> WordSpans:
    """Split at ASCII whitespace; `lower_ascii` turns A to Z, and nothing else, to lower case."""
    data, bounds = utf8_bytes(texts)
    if lower_ascii:
        data = data + between(data, "A", "Z") * np.uint8(32)
    return words_from_mask(
        data, bounds, ~(between(data, "\t", "\r") | (data == ord(" ")))
    )
