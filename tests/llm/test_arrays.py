"""Tests that vectorized word splitting and hashing match their reference definitions."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import tokenize_words
from visitweave.llm.arrays import split_words, split_text_batches, window_hashes

TEXTS = st.lists(st.text("aAbZé😀\x00\x1c\x85 \t\n\r", max_size=12), max_size=6)


@given(TEXTS)
@settings(database=None, deadline=None)
def test_split_words_matches_regex_tokenizer(texts):
    words = split_words(
        pa.array(["skipped", *texts], pa.string())[1:], lower_ascii=True
    )
    vocabulary, codes = words.distinct()
    tokens = vocabulary.take(codes).to_pylist()
    assert [
        tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == [tokenize_words(text.encode().lower().decode()) for text in texts]


@given(st.lists(st.sampled_from("ab"), max_size=60), st.integers(1, 14))
@settings(database=None, deadline=None)
def test_window_hashes_are_equal_iff_windows_are_equal(words, width):
    hashes = window_hashes(
        split_words(pa.array([" ".join(words)])).hashes(), width
    ).tolist()
    windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
    assert len(hashes) == len(windows)
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


def test_batches_are_split_by_size_without_losing_rows():
    texts = ["a" * size for size in (0, 5000, 10, 10, 900, 900, 0)]
    batches = list(
        split_text_batches([pa.record_batch({"text": texts})], max_bytes=1000)
    )
    assert (
        np.concatenate([batch["text"].to_pylist() for batch in batches]).tolist()
        == texts
    )
    assert len(batches) > 2
