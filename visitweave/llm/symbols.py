"""Recompression symbols for a batch of texts, as NumPy arrays in a task or as a Spark column."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from visitweave.llm.arrays import WordSpans, covered, find_run_starts
from visitweave.llm.recompression import CompressionStep

# A `span` packs a word range into one int64: start in the high 32 bits, end in the low 32 bits.
SYMBOLS_TYPE = pa.list_(
    pa.struct({"span": pa.int64(), "name": pa.int64(), "checksum": pa.int32()})
)
ANCHORS_TYPE = pa.list_(pa.struct({"span": pa.int64(), "name": pa.int64()}))
_SPAN_OFFSET_BITS = 32


class Symbols(NamedTuple):
    """Symbols in text order, each covering the word range `[start, end)` of its text.

    Text `t` has the symbols `bounds[t]:bounds[t + 1]`. A symbol's `checksum` is the sum of its word
    checksums. Together with the `name` hash it forms a 96-bit fingerprint, so collisions are
    negligible for any corpus.
    """

    name: np.ndarray
    checksum: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_words(cls, words: WordSpans, indices: np.ndarray | None = None) -> "Symbols":
        """Build the base level: one symbol per word, optionally only for the words at `indices`."""
        start = np.arange(len(words.starts)) - np.repeat(
            words.bounds[:-1], np.diff(words.bounds)
        )
        if indices is not None:
            start = start[indices]
            bounds = np.searchsorted(indices, words.bounds)
            words = WordSpans(
                words.data, words.starts[indices], words.ends[indices], bounds
            )
        hashes = words.hashes()
        return cls(hashes, hashes.astype(np.uint32), start, start + 1, words.bounds)

    @classmethod
    def of_column(cls, list_array: pa.ListArray) -> "Symbols":
        """Decode symbols from an Arrow list array. This is the inverse of `column`."""
        span, name, checksum = (
            field.to_numpy() for field in list_array.flatten().flatten()
        )
        offsets = list_array.offsets.to_numpy()
        return cls(
            name.view("u8"),
            checksum.view("u4"),
            *_unpack_spans(span),
            offsets - offsets[0]
        )

    def column(self, list_type: pa.ListType = SYMBOLS_TYPE) -> pa.ListArray:
        """Encode the symbols as an Arrow list array with one list per text."""
        arrays = {
            "name": self.name.view(np.int64),
            "checksum": self.checksum.view(np.int32),
            "span": self.start << _SPAN_OFFSET_BITS | self.end,
        }
        fields = list(list_type.value_type)
        values = pa.StructArray.from_arrays(
            [arrays[field.name] for field in fields], fields=fields
        )
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), values)

    def stretch_starts(self) -> np.ndarray:
        """Return the indices of symbols that start a text or follow a gap in it."""
        return np.append(
            self.bounds, 1 + np.flatnonzero(self.start[1:] != self.end[:-1])
        )

    def joined(
        self, names: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> "Symbols":
        """Merge each range into a new symbol. Ranges must ascend and may overlap within a text."""
        prefix_sums = np.append(np.uint32(0), np.cumsum(self.checksum, dtype=np.uint32))
        checksum = prefix_sums[ends] - prefix_sums[starts]
        bounds = np.searchsorted(starts, self.bounds)
        return Symbols(names, checksum, self.start[starts], self.end[ends - 1], bounds)

    def after(self, compression_steps: Iterable[CompressionStep]) -> "Symbols":
        """Return the symbols that result from applying `compression_steps`."""
        names = self.name
        offsets = np.arange(len(self.name) + 1)
        for step in compression_steps:
            names, offsets = step.new, offsets[step.bounds]
        return self.joined(names, offsets[:-1], offsets[1:])

    def anchored(
        self, anchors: np.ndarray, starts: np.ndarray, window: int
    ) -> "Symbols":
        """Return one symbol per run of consecutive windows (at `starts`) that share an anchor."""
        run_starts = find_run_starts(anchors, starts - np.arange(len(starts)))
        run_lengths = np.diff(run_starts, append=len(starts))
        return self.joined(
            anchors[run_starts],
            starts[run_starts],
            starts[run_starts] + run_lengths + window - 1,
        )


def mask_windows_in_spans(
    spans: pa.ListArray, words: WordSpans, window: int
) -> np.ndarray:
    """Return a mask of the words that start a window fully contained in one of their text's spans."""
    start, end = _unpack_spans(spans.flatten().to_numpy())
    word_offsets = np.repeat(
        words.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    fits_window = end - start >= window
    range_starts = (word_offsets + start)[fits_window]
    range_ends = (word_offsets + end - window + 1)[fits_window]
    return covered(range_starts, range_ends, len(words.starts))


def _unpack_spans(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return spans >> _SPAN_OFFSET_BITS, spans & (1 << _SPAN_OFFSET_BITS) - 1
