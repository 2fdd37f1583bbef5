"""Recompression of symbol sequences, used to compute anchors and signatures for word windows.

Each *phase* first replaces every run of equal symbols with one symbol, then does the same for every
adjacent pair of a "left" and a "right" symbol. A new symbol's id is a hash of what it replaces, and
one bit of that id determines its side, so ids and sides are consistent across the corpus.

Identical passages are parsed identically except near their boundaries, where the parse depends on
the surrounding text. The range of words that determines a symbol is its *context*. A symbol whose
context lies inside a passage is *interior*, and appears in every occurrence of that passage. Two
keys are derived from a window's interior symbols:

- an *anchor*, from the highest-ranked one, which equal windows share and others rarely do, and
- a *signature*, from those that tile the window, which equal windows share and others never do.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, count
from typing import NamedTuple

import numpy as np

from visitweave.llm.arrays import combine

STEPS_PER_PHASE = 2

_RANK_BITS = 8
# Each phase widens every context by at least two words for run compression and one for pairs.
_CONTEXT_PER_PHASE = 3
# Word sequences of roughly this length rarely match by chance.
_ANCHOR_CONTEXT = 9
_INFINITE_DISTANCE = 1 << 40


class CompressionStep(NamedTuple):
    """A single compression step, in which `new[i]` replaces `old[bounds[i]:bounds[i + 1]]`.

    `looks_left` and `looks_right` flag the old symbols whose grouping depends on that neighbour.
    """

    old: np.ndarray
    new: np.ndarray
    bounds: np.ndarray
    looks_left: np.ndarray
    looks_right: np.ndarray


def compress_runs(symbols: np.ndarray, boundary_mask: np.ndarray) -> CompressionStep:
    """Replace each maximal run of equal symbols with a single symbol."""
    is_group_start = boundary_mask.copy()
    is_group_start[1:-1] |= symbols[1:] != symbols[:-1]
    bounds = np.flatnonzero(is_group_start)
    new_symbols = symbols[bounds[:-1]]
    run_lengths = np.diff(bounds)
    run_indices = np.flatnonzero(run_lengths > 1)
    new_symbols[run_indices] = combine(
        new_symbols[run_indices], run_lengths[run_indices].astype(np.uint64)
    )
    all_true = np.ones(len(symbols), bool)
    return CompressionStep(symbols, new_symbols, bounds, all_true, all_true)


def compress_pairs(
    symbols: np.ndarray, boundary_mask: np.ndarray, phase: int
) -> CompressionStep:
    """Merge each adjacent left-right pair into one symbol. Sides are reassigned in every phase."""
    is_right = (symbols << np.uint64(phase % 64)).view(np.int64) < 0
    is_left = ~is_right
    is_group_start = boundary_mask.copy()
    is_group_start[1:-1] |= is_right[:-1] | is_left[1:]
    bounds = np.flatnonzero(is_group_start)
    new_symbols = symbols[bounds[:-1]]
    pair_indices = np.flatnonzero(np.diff(bounds) > 1)
    new_symbols[pair_indices] = combine(
        new_symbols[pair_indices], symbols[bounds[pair_indices] + 1]
    )
    return CompressionStep(symbols, new_symbols, bounds, is_right, is_left)


def steps(
    symbols: np.ndarray, starts: Sequence[int], first_phase: int = 0
) -> Iterator[CompressionStep]:
    """Yield compression steps indefinitely for concatenated sequences that begin at `starts`."""
    boundary_mask = np.zeros(len(symbols) + 1, bool)
    boundary_mask[starts] = boundary_mask[[0, -1]] = True
    for phase in count(first_phase):
        run_step = compress_runs(symbols, boundary_mask)
        boundary_mask = boundary_mask[run_step.bounds]
        pair_step = compress_pairs(run_step.new, boundary_mask, phase)
        symbols = pair_step.new
        boundary_mask = boundary_mask[pair_step.bounds]
        yield from (run_step, pair_step)


def compute_window_anchors(
    parse_steps: Sequence[CompressionStep], width: int
) -> np.ndarray:
    """Return the key of the highest-ranked interior symbol in each sliding window of `width` words.

    Adjacent windows usually get the same key. Context length is capped at enough words to be
    distinctive, or at a third of a wide window, so that one symbol can anchor many windows. Within
    a level, symbols with a shorter context rank first, and ties are broken by hash.
    """
    max_length = min(width, max(_ANCHOR_CONTEXT, width // 3))
    candidates_by_length: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for level, contexts in enumerate(_iter_level_contexts(parse_steps)):
        lengths = contexts.end - contexts.start
        min_length = int(lengths.min(initial=_INFINITE_DISTANCE))
        for length in range(min_length, max_length + 1):
            indices = np.flatnonzero(lengths == length)
            rank = min(level, 15) << 4 | 15 - 15 * length // max_length
            keys = contexts.key[indices] >> np.uint64(_RANK_BITS)
            keys |= np.uint64(rank << 64 - _RANK_BITS)
            candidates_by_length.setdefault(length, []).append(
                (contexts.start[indices], keys)
            )
        if min_length + _CONTEXT_PER_PHASE > max_length:
            break
    anchors = np.zeros(len(parse_steps[0].old) + 1, np.uint64)
    for length in range(1, width + 1):
        anchors = np.maximum(anchors[:-1], anchors[1:])
        for starts, keys in candidates_by_length.get(length, ()):
            np.maximum.at(anchors, starts, keys)
    return anchors


def compute_window_signatures(
    parse_steps: Iterable[CompressionStep], starts: np.ndarray, width: int
) -> np.ndarray:
    """Hash the symbols that tile each window of `width` words beginning at `starts`.

    Each step trims and hashes the boundary symbols whose grouping depends on a neighbour outside the
    window. The remaining core becomes interior symbols of the next level, until the window is empty.
    """
    signatures = np.zeros(len(starts), np.uint64)
    active_windows = np.arange(len(starts))
    first = starts
    end = starts + width
    for step in parse_steps:
        if not len(active_windows):
            return signatures
        last = end - 1
        new_first = np.searchsorted(step.bounds, first + step.looks_left[first])
        new_end = (
            np.searchsorted(step.bounds, end - step.looks_right[last], side="right") - 1
        )
        n_trimmed_left = np.minimum(step.bounds[new_first], end) - first
        n_trimmed_right = end - np.maximum(step.bounds[new_end], first)
        left_hash = combine(step.old[first], n_trimmed_left.astype(np.uint64))
        right_hash = combine(step.old[last], n_trimmed_right.astype(np.uint64))
        signatures[active_windows] = combine(
            combine(signatures[active_windows], left_hash), right_hash
        )
        has_core = new_first < new_end
        active_windows = active_windows[has_core]
        first = new_first[has_core]
        end = new_end[has_core]
    raise ValueError("The parse ended before all windows were spelled.")


class _Contexts(NamedTuple):
    """The word range that determines each symbol of a level, and a hash of those words."""

    start: np.ndarray
    end: np.ndarray
    key: np.ndarray

    def after(self, step: CompressionStep) -> "_Contexts":
        firsts = step.bounds[:-1]
        lasts = step.bounds[1:] - 1
        leftmost = firsts - step.looks_left[firsts]
        rightmost = lasts + step.looks_right[lasts]
        # An index past either end reads the appended sentinel, so that context fits in no window.
        padded_keys = np.append(self.key, np.uint64(0))
        return _Contexts(
            np.append(self.start, -_INFINITE_DISTANCE)[leftmost],
            np.append(self.end, _INFINITE_DISTANCE)[rightmost],
            combine(combine(padded_keys[leftmost], step.new), padded_keys[rightmost]),
        )


def _iter_level_contexts(parse_steps: Sequence[CompressionStep]) -> Iterator[_Contexts]:
    positions = np.arange(len(parse_steps[0].old))
    contexts = _Contexts(positions, positions + 1, parse_steps[0].old)
    yield contexts
    for run_step, pair_step in batched(parse_steps, STEPS_PER_PHASE):
        contexts = contexts.after(run_step).after(pair_step)
        yield contexts
