"""Token counts match brute-force segmentation and an independent unigram tokenizer."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_generated_texts,
    sort_rows,
    assign_doc_ids,
    tokenize_words,
)
from tests.made_up import collect_sorted
from visitweave.llm import queries
from visitweave.llm.encoding import get_tokenizer_path
from visitweave.llm.token_counts import count_tokens
from visitweave.llm.unigram import (
    WORD_START,
    ViterbiTrie,
    UnigramVocabulary,
    read_vocabulary,
)

SCORES = {
    "a": -2.0,
    "b": -3.1,
    "ab": -4.3,
    "ba": -5.7,
    "aab": -6.02,
    "bab": -9.9,
    "abba": -7.13,
}


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(get_tokenizer_path(queries.COUNTING_VOCABULARY))


@pytest.fixture(scope="module")
def count_independently(vocabulary):
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    model = Unigram([("<unk>", 0.0), *byte_pieces, *vocabulary.scores.items()], 0, True)

    def count_words_and_tokens(doc_id, text):
        words = tokenize_words(text)
        return (
            doc_id,
            len(words),
            sum(len(model.tokenize(WORD_START + word)) for word in words),
        )

    return count_words_and_tokens


def enumerate_segmentations(word):
    if not word:
        yield 0.0, 0
    for piece, score in SCORES.items():
        if word.startswith(piece):
            yield from (
                (score + suffix_score, n + 1)
                for suffix_score, n in enumerate_segmentations(word[len(piece) :])
            )


@given(st.lists(st.text("ab", max_size=10), max_size=12), st.sampled_from([3, 1000]))
@settings(database=None, deadline=None)
def test_trie_finds_optimal_segmentation(words, max_nodes):
    trie = ViterbiTrie(UnigramVocabulary(SCORES), max_nodes)
    for word in words:
        score, n_tokens = max(enumerate_segmentations(word))
        assert trie.insert(word) == (n_tokens, pytest.approx(score))


def test_shared_prefix_is_scored_once():
    trie = ViterbiTrie(UnigramVocabulary(SCORES), 1000)
    for word in ("abba", "abb", "abab", "abba"):
        trie.insert(word)
    assert len(trie) == len({"", "a", "ab", "abb", "abba", "aba", "abab"})


def test_unknown_characters_and_ties():
    assert ViterbiTrie(UnigramVocabulary(SCORES), 99).insert("a😀ab")[0] == 3
    assert (
        ViterbiTrie(UnigramVocabulary(SCORES, byte_fallback=True), 99).insert("a😀ab")[
            0
        ]
        == 6
    )
    assert ViterbiTrie(UnigramVocabulary({"a": -1.0, "aa": -2.0}), 99).insert("aa") == (
        1,
        -2.0,
    )


def test_edge_case_rows_with_small_trie(spark, vocabulary, count_independently):
    rows = [*assign_doc_ids(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    result = collect_sorted(
        count_tokens(documents(spark, rows), vocabulary, max_trie_nodes=20)
    )
    assert [row[:3] for row in result] == sort_rows(
        count_independently(*row) for row in rows
    )
    assert all((log_prob < 0) == (n_tokens > 0) for _, _, n_tokens, log_prob in result)
    assert count_tokens(documents(spark, []), vocabulary).count() == 0


def test_generated_documents_match_reference_tokenizers(
    spark, data_dir, count_independently
):
    rows = read_generated_texts(data_dir)
    result = collect_sorted(
        queries.token_counts(spark, data_dir), "doc_id", "n_pre_tokens", "n_tokens"
    )
    assert result == sort_rows(count_independently(*row) for row in rows)

    bpe_tokenizer = SentencePieceProcessor(
        model_file=str(get_tokenizer_path(queries.COUNTING_VOCABULARY))
    )
    bpe_token_count = sum(
        len(bpe_tokenizer.encode(" ".join(tokenize_words(text)))) for _, text in rows
    )
    assert sum(row[2] for row in result) == pytest.approx(bpe_token_count, rel=0.05)
