"""Sparse table for vectorized range minimum queries and threshold searches."""

import numpy as np


class SparseTable:
    """Level `k` stores the minimum of the `2 ** k` values starting at each position."""

    def __init__(self, values: np.ndarray) -> None:
        self._levels = [values]
        while (width := 1 << len(self._levels) - 1) < len(self._levels[-1]):
            self._levels.append(
                np.minimum(self._levels[-1][:-width], self._levels[-1][width:])
            )

    def minimum(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the minimum of each inclusive range `[left, right]`."""
        minima = np.empty(len(left), self._levels[0].dtype)
        query_levels = np.frexp(right - left + 1)[1] - 1
        for k, level in enumerate(self._levels):
            indices = np.flatnonzero(query_levels == k)
            minima[indices] = np.minimum(
                level[left[indices]], level[right[indices] + 1 - (1 << k)]
            )
        return minima

    def run_start(self, ends: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """For each end, return the smallest start with no value in `start:end` below its threshold."""
        starts = ends.copy()
        for k, level in reversed(list(enumerate(self._levels))):
            in_bounds = np.flatnonzero(starts >= 1 << k)
            starts[
                in_bounds[level[starts[in_bounds] - (1 << k)] >= thresholds[in_bounds]]
            ] -= (1 << k)
        return starts

    def run_end(self, starts: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """For each start, return the largest end with no value in `start:end` below its threshold."""
        ends = starts.copy()
        for k, level in reversed(list(enumerate(self._levels))):
            in_bounds = np.flatnonzero(ends < len(level))
            ends[in_bounds[level[ends[in_bounds]] >= thresholds[in_bounds]]] += 1 << k
        return ends
