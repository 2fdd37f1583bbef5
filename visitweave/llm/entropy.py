"""Sliding-window Shannon entropy of a string."""

from collections import Counter
from collections.abc import Iterator
from math import log2


def window_entropies(text: str, width: int) -> Iterator[float]:
    """Yield the entropy, in bits per character, of each `width`-character window, left to right.

    The entropy is `log2(width) - sum(c * log2(c)) / width` over the character counts `c`. Each step
    changes only two counts, so the sum is updated incrementally and the scan takes linear time.
    """
    deltas = [0.0, *((c + 1) * log2(c + 1) - c * log2(c) for c in range(1, width))]
    counts: Counter[str] = Counter()
    max_entropy, total = log2(width), 0.0
    for position, incoming_char in enumerate(text):
        if position >= width:
            outgoing_char = text[position - width]
            counts[outgoing_char] -= 1
            total -= deltas[counts[outgoing_char]]
        total += deltas[counts[incoming_char]]
        counts[incoming_char] += 1
        if position >= width - 1:
            yield max_entropy - total / width
