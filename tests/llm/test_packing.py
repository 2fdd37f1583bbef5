"""Tests that packing preserves every token ID exactly once and keeps sequence padding low."""

import json
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_generated_texts,
    assign_doc_ids,
    generate_text,
)
from visitweave.llm import encoding, queries
from visitweave.llm.encoding import (
    CachingEncoder,
    get_token_byte_lengths,
    get_tokenizer_path,
)
from visitweave.llm.packing import (
    BestFitPacker,
    PackingConfig,
    Piece,
    assemble_sequences,
    pack_documents,
)
from visitweave.llm.ranks import (
    MAX_TEXT_BYTES,
    STABLE_UNICODE_RANGES,
    RankBpeEncoder,
    extract_merge_ranks,
)

FRAGMENTS = [
    *"asdZ09'.<|é漢😀 \t\n\u00a0\u2003\u3000\x85\x1c",
    "'ll",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(str(path))


@pytest.fixture(scope="module")
def sizes(tokenizer):
    return get_token_byte_lengths(tokenizer)


@pytest.fixture(scope="module")
def ranks(tokenizer):
    return extract_merge_ranks(tokenizer)


@pytest.fixture(scope="module")
def ranked_encoder(tokenizer, sizes, ranks):
    return CachingEncoder(tokenizer, sizes, ranks)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def piece(doc_id, length):
    return Piece(doc_id, 0, length, bytes(4 * length))


def get_window_contents(windows):
    return [
        [(part.doc_id, part.length) for part in window.pieces] for window in windows
    ]


def get_sequence_lengths(pieces):
    """Return the sorted sequence lengths, asserting that each sequence's pieces are contiguous."""
    lengths = defaultdict(int)
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id] and row.length > 0
        lengths[row.sequence_id] += row.length
    return sorted(lengths.values())


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=5)
)
@settings(database=None, deadline=None, max_examples=400)
def test_caching_encoder_matches_tokenizer(tokenizer, sizes, texts):
    assert encode_texts(CachingEncoder(tokenizer, sizes), texts) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
)
@settings(database=None, deadline=None, max_examples=400)
def test_rank_encoder_matches_tokenizer(tokenizer, ranked_encoder, texts):
    assert encode_texts(ranked_encoder, texts) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_rank_encoder_matches_tokenizer_on_all_stable_code_points(tokenizer, ranks):
    encoder = RankBpeEncoder(ranks, [])
    for first, last in STABLE_UNICODE_RANGES:
        chars = map(chr, range(first, last + 1))
        text = "".join(
            f"a{char}'s 1{char}0 .{char}.  {char}\n\n{char}" for char in chars
        )
        assert encoder.encode(text).tolist() == reference_token_ids(tokenizer, text)


def test_rank_encoder_rejects_long_texts_special_tokens_and_new_code_points(ranks):
    texts = [
        "Straße 漢字",
        "",
        "x" * (MAX_TEXT_BYTES + 1),
        "a<|endoftext|>",
        "\U00031350",
    ]
    is_supported = RankBpeEncoder(ranks, ["<|endoftext|>"]).suits(pa.array(texts))
    assert is_supported.tolist() == [True, True, False, False, False]


def test_extract_merge_ranks_returns_none_for_incompatible_models(tokenizer):
    spec = json.loads(tokenizer.to_str())
    merges = spec["model"]["merges"]
    merges[0], merges[1] = merges[1], merges[0]
    assert extract_merge_ranks(Tokenizer.from_str(json.dumps(spec))) is None
    assert (
        extract_merge_ranks(
            Tokenizer.from_file(str(get_tokenizer_path("word_bpe_49k.json")))
        )
        is None
    )


def test_cache_eviction_does_not_change_token_ids(tokenizer, sizes, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_REMEMBERED_IDS", 100)
    encoder = CachingEncoder(tokenizer, sizes)
    rng = random.Random(1)
    for text in (generate_text(rng, 20, 60) for _ in range(20)):
        assert encode_texts(encoder, [text]) == [reference_token_ids(tokenizer, text)]


def test_unsupported_tokenizer_falls_back_to_whole_text_encoding(tokenizer):
    word_bpe = Tokenizer.from_file(str(get_tokenizer_path("word_bpe_49k.json")))
    assert get_token_byte_lengths(word_bpe) is None
    assert encode_texts(CachingEncoder(word_bpe, None), ["It's  Here.", ""]) == [
        reference_token_ids(word_bpe, "It's  Here."),
        [],
    ]


def test_packer_selects_best_fit_and_evicts_fullest_window():
    packer = BestFitPacker(
        PackingConfig(sequence_length=10, open_windows=2, max_padding=10)
    )
    closed = [
        get_window_contents(packer.place(piece(*pair)))
        for pair in enumerate([5, 7, 2, 6, 4])
    ]
    assert closed == [[], [], [], [[(1, 7), (2, 2)]], [[(3, 6), (4, 4)]]]
    assert get_window_contents(packer.windows) == [[(0, 5)]]


def test_packer_splits_pieces_to_limit_padding_and_merges_windows_on_drain():
    packer = BestFitPacker(
        PackingConfig(sequence_length=10, open_windows=2, max_padding=0)
    )
    closed = [
        get_window_contents(packer.place(piece(*pair))) for pair in enumerate([6, 7, 9])
    ]
    assert closed == [[], [], [[(1, 7), (2, 3)]]]
    assert get_window_contents(packer.drain()) == [[(0, 6), (2, 4)], [(2, 2)]]


@pytest.mark.parametrize("rules", [PackingConfig(), PackingConfig(16, 3, 0, end_id=7)])
def test_edge_case_documents_round_trip_through_packing(spark, path, tokenizer, rules):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randrange(200)) for _ in range(60)),
    ]
    texts.append(" a" * (rules.sequence_length - 1))
    rows = [*assign_doc_ids(texts), (None, "without an id")]
    pieces = pack_documents(documents(spark, rows), path, rules).collect()

    ids_by_doc = defaultdict(list)
    for row in sorted(pieces, key=lambda row: row.start):
        assert row.start == len(ids_by_doc[row.doc_id])
        ids_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert ids_by_doc == {
        doc_id: [*reference_token_ids(tokenizer, text), rules.end_id]
        for doc_id, text in rows
    }
    assert all(row.doc_tokens == len(ids_by_doc[row.doc_id]) for row in pieces)
    _, second_shortest, *_, longest = get_sequence_lengths(pieces)
    assert rules.sequence_length - rules.max_padding <= second_shortest
    assert longest <= rules.sequence_length


def test_duplicate_rows_are_packed_and_sequences_are_padded(spark, path, tokenizer):
    config = PackingConfig(sequence_length=8, max_padding=0)
    pieces_df = pack_documents(documents(spark, [(1, "hello world")] * 2), path, config)
    (sequence,) = assemble_sequences(pieces_df, config, pad_id=9).collect()
    token_ids = [*reference_token_ids(tokenizer, "hello world"), 0]
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [*token_ids, *token_ids, 9, 9]
    assert (sequence.n_tokens, sequence.offsets) == (6, [0, 3])


def test_power_of_two_length_sequence_is_not_padded(spark, path, tokenizer):
    pieces_df = pack_documents(documents(spark, [(1, "hello big world")]), path)
    (sequence,) = assemble_sequences(pieces_df, pad_id=9).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *reference_token_ids(tokenizer, "hello big world"),
        0,
    ]
    assert sequence.n_tokens == 4


def reference_packing(lengths, sequence_length, max_open_windows, max_padding):
    """Pack by linear scan and return the closed and open windows as lists of per-token doc IDs."""
    closed_windows, open_windows = [], []
    for doc_id, length in enumerate(lengths):
        closed_windows += [
            [doc_id] * sequence_length for _ in range(length // sequence_length)
        ]
        remaining = length % sequence_length
        while remaining:
            candidates = [
                window
                for window in open_windows
                if len(window) + remaining <= sequence_length
            ]
            if candidates or len(open_windows) == max_open_windows:
                window = max(candidates or open_windows, key=len)
                open_windows.remove(window)
            else:
                window = []
            free_space = sequence_length - len(window)
            n_placed = (
                remaining
                if remaining <= free_space
                else free_space * (free_space > max_padding)
            )
            (open_windows if remaining < free_space else closed_windows).append(
                window + [doc_id] * n_placed
            )
            remaining -= n_placed
    return closed_windows, open_windows


@given(st.lists(st.integers(1, 40), max_size=60), st.integers(1, 5), st.integers(0, 6))
@settings(database=None, deadline=None, max_examples=300)
def test_packer_matches_linear_scan_reference(lengths, open_windows, max_padding):
    def get_token_doc_ids(window):
        return [piece.doc_id for piece in window.pieces for _ in range(piece.length)]

    packer = BestFitPacker(PackingConfig(16, open_windows, max_padding))
    pieces = (
        Piece(doc_id, 0, length, bytes(4 * length))
        for doc_id, length in enumerate(lengths)
    )
    emitted = [
        get_token_doc_ids(window) for piece in pieces for window in packer.place(piece)
    ]
    expected_closed, expected_open = reference_packing(
        lengths, 16, open_windows, max_padding
    )
    assert emitted == expected_closed
    assert sorted(map(get_token_doc_ids, packer.windows)) == sorted(expected_open)


def test_empty_input_returns_no_pieces(spark, path):
    assert pack_documents(documents(spark, []), path).count() == 0


def test_generated_corpus_checksums_match_reference(spark, data_dir, tokenizer):
    ids_by_doc = {
        doc_id: [*reference_token_ids(tokenizer, text), 0]
        for doc_id, text in read_generated_texts(data_dir)
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    token_counts = Counter()
    for row in pieces:
        token_ids = ids_by_doc[row.doc_id][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(np.array(token_ids, "<u4"))
        token_counts[row.doc_id] += row.length
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert np.mean(get_sequence_lengths(pieces)) > 0.99 * 1024
