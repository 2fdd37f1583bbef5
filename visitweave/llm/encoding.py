"""Batch tokenization with a cache, so that each distinct word is encoded only once."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from visitweave.llm.arrays import (
    between,
    lengths_to_offsets,
    expand_ranges,
    strings_from_utf8,
    utf8_bytes,
)
from visitweave.llm.ranks import RankBpeEncoder

MAX_REMEMBERED_IDS = 4_000_000
_CHUNKS_PER_CALL = 64


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each token id, or None if the tokenizer isn't plain byte-level."""
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer["use_regex"]
    )
    has_match_flags = any(
        t["lstrip"] or t["rstrip"] or t["single_word"] for t in config["added_tokens"]
    )
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or has_match_flags
    ):
        return None
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.array(
        [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)], np.int32
    )


class CachingEncoder:
    """Produces the same ids as the tokenizer, several times faster, by caching chunks of text.

    Texts are split only at guaranteed token boundaries of a byte-level tokenizer, and only uncached
    chunks are encoded. The cache is cleared whenever it exceeds its size limit. Without
    `token_sizes`, every text is tokenized whole. With both `token_sizes` and `merge_ranks`,
    uncached chunks use the faster `RankBpeEncoder` where it supports them.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        token_sizes: np.ndarray | None,
        merge_ranks: dict[bytes, int] | None = None,
    ):
        self._tokenizer = tokenizer
        self._token_sizes = token_sizes
        self._markers = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        use_rank_bpe = merge_ranks is not None and token_sizes is not None
        self._merger = (
            RankBpeEncoder(merge_ranks, self._markers) if use_rank_bpe else None
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offsets into them."""
        if self._token_sizes is None:
            return self._tokenize(texts)
        data, offsets = utf8_bytes(texts)
        is_boundary = _find_token_boundaries(data, offsets)
        for added_token in self._markers:
            for row in pc.indices_nonzero(
                pc.match_substring(texts, added_token)
            ).to_pylist():
                is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = strings_from_utf8(data, chunk_offsets).dictionary_encode()
        cache_indices = self._entries(chunks.dictionary)[chunks.indices.to_numpy()]
        starts = self._bounds[cache_indices]
        lengths = self._bounds[cache_indices + 1] - starts
        ids = self._ids[expand_ranges(starts, lengths)]
        return ids, lengths_to_offsets(lengths)[np.searchsorted(chunk_offsets, offsets)]

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        rank_bpe_mask = (
            self._merger.suits(texts) if self._merger else np.zeros(len(texts), bool)
        )
        ids_per_text = [
            self._merger.encode(text) if use_rank_bpe else self._own_ids(text)
            for text, use_rank_bpe in zip(
                texts.to_numpy(zero_copy_only=False), rank_bpe_mask
            )
        ]
        return np.concatenate([np.empty(0, "<u4"), *ids_per_text]), lengths_to_offsets(
            [len(ids) for ids in ids_per_text]
        )

    def _own_ids(self, text: str) -> np.ndarray:
        """Encode a single text. A larger batch would spawn threads beyond the task's one core."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")

    def _entries(self, chunks: pa.Array) -> np.ndarray:
        """Return each chunk's cache index, adding any missing chunks to the cache."""
        if len(self._ids) > MAX_REMEMBERED_IDS:
            self._forget()
        batch_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
        self._remember(chunks.take(misses))
        return cache_indices

    def _remember(self, chunks: pa.Array) -> None:
        """Cache chunks, encoding space-separated ones together and splitting ids by byte length."""
        data, offsets = utf8_bytes(chunks)
        joinable = _find_spaces_before_words(data, offsets)[offsets]
        joinable[::_CHUNKS_PER_CALL] = False
        ids, _ = self._tokenize(strings_from_utf8(data, offsets[~joinable]))
        ends = np.searchsorted(lengths_to_offsets(self._token_sizes[ids]), offsets[1:])
        self._chunks = pa.concat_arrays([self._chunks, chunks])
        self._bounds = np.append(self._bounds, len(self._ids) + ends)
        self._ids = np.append(self._ids, ids)

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.large_string())
        self._ids = np.empty(0, "<u4")
        self._bounds = np.zeros(1, np.int64)


def _find_spaces_before_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces followed by a non-whitespace character in the same text."""
    # All non-ASCII Unicode whitespace starts with one of the bytes C2, E1, E2 and E3.
    non_whitespace = (data > 32) & (data != 0xC2) & ~between(data, "\xe1", "\xe3")
    non_whitespace[offsets[offsets < len(data)]] = False
    space_mask = np.zeros(len(data) + 1, bool)
    space_mask[:-2] = (data[:-1] == 32) & non_whitespace[1:]
    return space_mask


def _find_token_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed token starts: at a word's leading space or after a letter run."""
    is_letter = between(data | np.uint8(32), "a", "z")
    is_boundary = _find_spaces_before_words(data, offsets)
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
    return is_boundary
