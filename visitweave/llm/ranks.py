"""Fast path for byte-level BPE encoding, limited to texts where it yields identical token ids."""

import json
import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization regex that byte-level tokenizers apply before merging.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Code points with long-stable Unicode categories, so regex engines classify them identically: Latin,
# Greek and Cyrillic; general punctuation; kana; the original CJK ideographs; Hangul syllables.
STABLE_UNICODE_RANGES = (
    (0x0000, 0x04FF),
    (0x2000, 0x206F),
    (0x3000, 0x30FF),
    (0x4E00, 0x9FA5),
    (0xAC00, 0xD7A3),
)
# Rank-based merging is quadratic in word length.
MAX_TEXT_BYTES = 4096
_MODEL_OPTIONS = (
    "dropout",
    "ignore_merges",
    "continuing_subword_prefix",
    "end_of_word_suffix",
)


def extract_merge_ranks(tokenizer: Tokenizer) -> dict[bytes, int] | None:
    """Map each token's bytes to its id, if the model is equivalent to merging by lowest id.

    This holds if ids increase with merge order and each token encodes to itself: any two parts that
    concatenate to a token are then exactly its merge pair. Returns None for other models.
    """
    model = json.loads(tokenizer.to_str())["model"]
    if model["type"] != "BPE" or any(model.get(option) for option in _MODEL_OPTIONS):
        return None
    vocab = model["vocab"]
    byte_decoder = _build_byte_decoder()
    merged_tokens = [left + right for left, right in model["merges"]]
    if (
        not set("".join(merged_tokens)) <= byte_decoder.keys() <= vocab.keys()
        or any(
            vocab[earlier] >= vocab[later] for earlier, later in pairwise(merged_tokens)
        )
        or any(len(tokenizer.model.tokenize(token)) != 1 for token in merged_tokens)
    ):
        return None
    return {
        bytes(map(byte_decoder.get, token)): vocab[token]
        for token in [*byte_decoder, *merged_tokens]
    }


class RankBpeEncoder:
    """BPE encoder using ranks from `extract_merge_ranks`. The tokenizer's `added_tokens` are unsupported."""

    def __init__(self, ranks: dict[bytes, int], added_tokens: Sequence[str]):
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        stable_ranges = "".join(
            rf"\x{{{first:x}}}-\x{{{last:x}}}" for first, last in STABLE_UNICODE_RANGES
        )
        self._unsuited = "|".join(
            [f"[^{stable_ranges}]", *map(re.escape, added_tokens)]
        )

    def suits(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of texts within the size limit that have no added tokens or unstable code points."""
        is_unsupported = pc.match_substring_regex(texts, self._unsuited).to_numpy(
            zero_copy_only=False
        )
        return ~is_unsupported & (pc.binary_length(texts).to_numpy() <= MAX_TEXT_BYTES)

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids for `text`, which must pass the `suits` check."""
        return self._encoding.encode_to_numpy(text, disallowed_special=())


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 maps to itself; other bytes start at U+0100."""
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped_bytes = sorted(set(range(256)) - set(visible_bytes))
    return {
        chr(code_point): byte
        for code_point, byte in [
            *zip(visible_bytes, visible_bytes),
            *enumerate(remapped_bytes, 256),
        ]
    }
