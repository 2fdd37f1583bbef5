"""Shingling, MinHash signatures, and near-duplicate detection in a bounded group of documents."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from visitweave.llm.arrays import (
    lengths_to_offsets,
    segment_sums,
    expand_ranges,
    find_run_starts,
    split_words,
    window_hashes,
)

BYTES_PER_MINHASH = 2
_SHINGLES_IN_CACHE = 1 << 16
_SIGNATURE_SLACK = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two documents are near duplicates if the Jaccard similarity of their `shingle_words`-word
    shingle sets is at least `percent` percent.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 50
    band_rows: int = 5
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "Sizes must be positive, and the percentage between 1 and 100."
            )

    @property
    def minima(self) -> int:
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> float:
        """Required MinHash matches: five standard deviations below the mean at the threshold."""
        threshold = self.percent / 100
        return self.minima * threshold - _SIGNATURE_SLACK * sqrt(
            self.minima * threshold * (1 - threshold)
        )

    @property
    def miss_chance(self) -> float:
        """The probability that a pair exactly at the threshold shares no LSH band."""
        return (1 - (self.percent / 100) ** self.band_rows) ** self.bands


class Member(NamedTuple):
    """A document in a cell. Members sharing a non-null `compared_in` were already compared."""

    component: int
    compared_in: int | None
    signature: bytes
    shingles: np.ndarray


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes; a short text is one shingle."""
    words = split_words(texts, lower_ascii=True)
    word_hashes = words.hashes()
    shingles = window_hashes(word_hashes, shingle_words)
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= shingle_words:
            doc_shingles = np.sort(shingles[start : end - shingle_words + 1])
            shingle_sets.append(doc_shingles[find_run_starts(doc_shingles)])
        else:
            full_text_hash = (
                [xxhash.xxh3_64_intdigest(word_hashes[start:end])]
                if end > start
                else []
            )
            shingle_sets.append(np.array(full_text_hash, np.uint64))
    return shingle_sets


def compute_signatures(
    shingle_sets: Sequence[np.ndarray], config: SimilarityConfig
) -> np.ndarray:
    """Return each set's minimum under each hash `a * x + b` modulo 2^32, XOR-folded to 16 bits."""
    coefficients = (
        np.random.PCG64(config.seed).random_raw((2, config.minima)).astype(np.uint32)
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
    non_empty = np.flatnonzero(sizes)
    minhashes = np.zeros((config.minima, len(shingle_sets)), np.uint32)
    batch_starts = find_run_starts(np.cumsum(sizes[non_empty]) // _SHINGLES_IN_CACHE)
    for start, end in pairwise([*batch_starts, len(non_empty)]):
        rows = non_empty[start:end]
        values = (
            np.concatenate([shingle_sets[row] for row in rows]) >> np.uint64(32)
        ).astype(np.uint32)
        set_starts = lengths_to_offsets(sizes[rows])[:-1]
        hashed = np.empty_like(values)
        for minhash, a, b in zip(
            minhashes, coefficients[0] | np.uint32(1), coefficients[1]
        ):
            np.multiply(values, a, out=hashed)
            hashed += b
            minhash[rows] = np.minimum.reduceat(hashed, set_starts)
    return np.ascontiguousarray((minhashes ^ minhashes >> np.uint32(16)).T, "<u2")


def find_spanning_links(
    members: Sequence[Member], config: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of edges between components that connects all near-duplicate members.

    Each member is compared with the later members that are not yet in its component. Candidates are
    filtered by signature first, then verified against their full shingle sets.
    """
    components = np.array([member.component for member in members])
    compared_in = np.array([member.compared_in or 0 for member in members])
    signatures = np.stack(
        [np.frombuffer(member.signature, "<u2") for member in members]
    )
    shared_shingles = None
    for index, member in enumerate(members[:-1]):
        candidates = (
            index + 1 + np.flatnonzero(components[index + 1 :] != components[index])
        )
        if member.compared_in is not None:
            candidates = candidates[compared_in[candidates] != member.compared_in]
        match_counts = np.count_nonzero(
            signatures[candidates] == signatures[index], axis=1
        )
        candidates = candidates[match_counts >= config.least_agreement]
        if len(candidates):
            shared_shingles = shared_shingles or _SharedShingles(
                [member.shingles for member in members]
            )
            linked = np.unique(
                components[shared_shingles.alike(index, candidates, config.percent)]
            )
            yield from ((int(components[index]), other) for other in linked.tolist())
            components[np.isin(components, linked)] = components[index]


class _SharedShingles:
    """The shingles that occur in more than one set, dictionary-encoded for fast intersection."""

    def __init__(self, shingle_sets: Sequence[np.ndarray]):
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        all_shingles = np.concatenate(shingle_sets)
        _, shingle_ids, counts = np.unique(
            all_shingles, return_inverse=True, return_counts=True
        )
        is_shared = counts[shingle_ids] > 1
        self._numbers = shingle_ids[is_shared]
        self._lengths = segment_sums(is_shared, lengths_to_offsets(self._sizes))
        self._bounds = lengths_to_offsets(self._lengths)
        self._in_probe = np.zeros(len(counts), bool)

    def alike(self, probe: int, candidates: np.ndarray, percent: int) -> np.ndarray:
        """Return the `candidates` whose Jaccard similarity with `probe` is at least `percent`."""

        def filter_by_jaccard(
            candidates: np.ndarray, intersection: np.ndarray
        ) -> np.ndarray:
            union = self._sizes[probe] + self._sizes[candidates] - intersection
            return candidates[100 * intersection >= percent * union]

        candidates = filter_by_jaccard(
            candidates, np.minimum(self._lengths[candidates], self._lengths[probe])
        )
        probe_shingles = self._numbers[self._bounds[probe] : self._bounds[probe + 1]]
        lengths = self._lengths[candidates]
        self._in_probe[probe_shingles] = True
        hits = self._in_probe[
            self._numbers[expand_ranges(self._bounds[candidates], lengths)]
        ]
        self._in_probe[probe_shingles] = False
        return filter_by_jaccard(
            candidates, segment_sums(hits, lengths_to_offsets(lengths))
        )
