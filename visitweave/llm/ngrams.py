"""Sparse vectors of hashed character n-grams, and clustering by cosine similarity."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from visitweave.llm.arrays import lengths_to_offsets, segment_sums, find_run_starts

FEATURE_BITS = 16
FEATURES = 1 << FEATURE_BITS
LONGEST_NGRAM = 3
_SPACE = ord(" ")
# Multiplicative hashing constant: an odd number close to 2^32 divided by the golden ratio.
_MULTIPLIER = np.uint32(0x9E3779B1)


class Vectors(NamedTuple):
    """A sparse matrix in CSR format: row `r` holds the entries `bounds[r]:bounds[r + 1]`."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def tf_idf(self, idf: np.ndarray) -> "Vectors":
        """Convert counts to L2-normalized TF-IDF weights, using sublinear term frequency."""
        values = (1 + np.log(self.values, dtype=np.float32)) * idf[self.features]
        norms = np.sqrt(segment_sums(values * values, self.bounds))
        return self._replace(values=values / np.repeat(norms, np.diff(self.bounds)))

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with each centroid."""
        features = self.features.astype(np.intp)
        dot_products = [
            segment_sums(centroid[features] * self.values, self.bounds)
            for centroid in centroids
        ]
        return np.column_stack(dot_products)

    def direction(self, row_mask: np.ndarray) -> np.ndarray:
        """Return the L2-normalized sum of the rows selected by `row_mask`."""
        entry_mask = np.repeat(row_mask, np.diff(self.bounds))
        total = np.bincount(
            self.features[entry_mask], self.values[entry_mask], FEATURES
        )
        return (total / np.sqrt(np.sum(total * total))).astype(np.float32)


def count_ngrams(texts: pa.Array) -> Vectors:
    """Count the hashed n-grams in each text. Requires fewer than 65,536 texts.

    Letters are lowercased, and each run of non-letters is collapsed to a single space. A text
    without letters produces an empty row.
    """
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    row_ids = np.repeat(
        np.arange(len(padded), dtype=np.uint32), [len(text) for text in padded]
    )
    chars = _build_case_fold_table(code_points)[code_points]
    is_letter = chars != _SPACE
    keep_mask = np.ones(len(chars), bool)
    keep_mask[1:] = is_letter[1:] | is_letter[:-1] | (row_ids[1:] != row_ids[:-1])
    chars = chars[keep_mask]
    row_ids = row_ids[keep_mask] << np.uint32(FEATURE_BITS)

    keys = []
    hashes = np.zeros(len(chars) + 1, np.uint32)
    for offset in range(LONGEST_NGRAM):
        hashes = (hashes[:-1] + chars[offset:]) * _MULTIPLIER
        ngram_row_ids = row_ids[: len(hashes)]
        is_valid = ngram_row_ids == row_ids[offset:] if offset else chars != _SPACE
        keys.append((ngram_row_ids | hashes >> np.uint32(32 - FEATURE_BITS))[is_valid])
    sorted_keys = np.sort(np.concatenate(keys))
    run_starts = find_run_starts(sorted_keys)
    unique_keys = sorted_keys[run_starts]
    lengths = np.bincount(unique_keys >> np.uint32(FEATURE_BITS), minlength=len(padded))
    features = (unique_keys & np.uint32(FEATURES - 1)).astype(np.int32)
    return Vectors(
        features,
        np.diff(run_starts, append=len(sorted_keys)),
        lengths_to_offsets(lengths),
    )


def _build_case_fold_table(code_points: np.ndarray) -> np.ndarray:
    """Build a lookup table for `code_points`: letters map to lowercase, all others to a space."""
    is_present = np.zeros(int(code_points.max(initial=0)) + 1, bool)
    is_present[code_points] = True
    table = np.full(len(is_present), _SPACE, np.uint32)
    for char in filter(str.isalpha, map(chr, np.flatnonzero(is_present))):
        table[ord(char)] = ord(char.lower()[0])
    return table


def spherical_k_means(
    vectors: Vectors, n_clusters: int, max_iterations: int = 10
) -> np.ndarray:
    """Fit up to `n_clusters` unit-length centroids, initialized from evenly spaced rows."""
    row_ids = np.arange(len(vectors.bounds) - 1)
    seeds = np.unique(np.linspace(0, row_ids[-1], n_clusters).astype(int))
    centroids = np.stack([vectors.direction(row_ids == seed) for seed in seeds])
    previous_labels = None
    for _ in range(max_iterations):
        labels = vectors.cosines(centroids).argmax(axis=1)
        if np.array_equal(labels, previous_labels):
            break
        previous_labels = labels
        centroids = np.stack(
            [vectors.direction(labels == label) for label in np.unique(labels)]
        )
    return centroids
