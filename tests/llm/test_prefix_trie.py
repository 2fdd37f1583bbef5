"""Tests that the trie matches a dictionary of all prefixes, regardless of page and segment size."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.chats import (
    group_by_conversation,
    conversations,
    make_ids_df,
    reference_trie_report,
    sha256,
)
from tests.llm.corpus import sort_rows
from tests.made_up import collect_sorted
from visitweave.llm.prefix_trie import (
    build_prefix_trie,
    build_trie_report,
    with_last_turns,
)
from visitweave.llm.sparse_table import SparseTable
from visitweave.llm.trie_store import read_conversations, save_trie

SAMPLE_MESSAGES = [
    ("user", "a"),
    ("user", "é😀"),
    ("assistant", "a"),
    (None, None),
    ("", ""),
    ("usera", ""),
]


def make_branching_conversations():
    """Return rows and IDs for conversations that branch at all depths, one heavily duplicated."""
    rng, paths = random.Random(2), [[("system", "x" * 40_000)]]
    for _ in range(150):
        parent = rng.choice(paths)
        suffix = rng.choices(SAMPLE_MESSAGES, k=rng.choice([0, 1, 1, 2, 3, 9]))
        paths.append(
            parent[: rng.choice([len(parent), rng.randrange(len(parent) + 1)])] + suffix
        )
    paths += [paths[40]] * 60
    conv_ids = [None, *rng.sample(range(-50, 10**12), len(paths) - 1)]
    rows = [
        (conv_id, 2 * i, *message)
        for conv_id, path in zip(conv_ids, paths)
        for i, message in enumerate(path)
    ]
    rows += [(5, None, "user", "b"), (5, None, "user", "c"), *[(5, 3, "user", "a")] * 2]
    return rows, conv_ids


def get_conversation_paths(rows, conv_ids=()):
    grouped = group_by_conversation(rows, text_order=sha256)
    return {
        conv_id: [turn[1:] for turn in grouped[conv_id]]
        for conv_id in {*grouped, *conv_ids}
    }


@given(st.lists(st.integers(-1, 4), max_size=40), st.integers(0, 4))
@settings(database=None, deadline=None)
def test_sparse_table_matches_linear_scan(values, threshold):
    table = SparseTable(np.array(values, int))
    positions = np.arange(len(values) + 1)
    thresholds = np.full(len(positions), threshold)

    def meets_threshold(start, end):
        return all(value >= threshold for value in values[start:end])

    expected_starts = [
        min(start for start in range(i + 1) if meets_threshold(start, i))
        for i in positions
    ]
    expected_ends = [
        max(end for end in positions[i:] if meets_threshold(i, end)) for i in positions
    ]
    assert table.run_start(positions, thresholds).tolist() == expected_starts
    assert table.run_end(positions, thresholds).tolist() == expected_ends
    lefts, rights = np.triu_indices(len(values))
    expected_minima = [
        min(values[left : right + 1]) for left, right in zip(lefts, rights)
    ]
    assert table.minimum(lefts, rights).tolist() == expected_minima


def test_trie_report_matches_hand_computed_example(spark):
    texts_by_conv = {
        10: ["hello", "one"],
        9: ["hello", "two"],
        11: ["hello"],
        100: ["hello", "one"],
    }
    rows = [
        (conv_id, i, "user", text)
        for conv_id, texts in texts_by_conv.items()
        for i, text in enumerate(texts)
    ]
    trie = build_prefix_trie(conversations(spark, rows), make_ids_df(spark, [3, 9]))
    assert collect_sorted(build_trie_report(trie)) == [
        (3, 0, None, 5, 1, 2, 18, sha256("3")),
        (9, 1, 3, 4, 2, 2, 18, sha256("11")),
        (9, 2, 9, 1, 0, 1, 0, sha256("9")),
        (10, 2, 9, 2, 0, 1, 3, sha256("10,100")),
    ]


@pytest.mark.parametrize(
    ("segment_turns", "page_segments"), [(512, 2048), (3, 16), (1, 1)]
)
def test_trie_nodes_match_reference(spark, segment_turns, page_segments):
    rows, conv_ids = make_branching_conversations()
    turns_df = conversations(spark, rows)
    ids_df = make_ids_df(spark, conv_ids)
    trie = build_prefix_trie(turns_df, ids_df, segment_turns, page_segments)
    assert collect_sorted(build_trie_report(trie)) == sort_rows(
        reference_trie_report(get_conversation_paths(rows, conv_ids))
    )
    assert trie.ends.selectExpr("max(size(conv_ids))").first()[0] <= page_segments


def test_conversations_can_be_reconstructed_from_trie(spark):
    rows, _ = make_branching_conversations()
    turns_df = conversations(spark, rows)
    trie = build_prefix_trie(turns_df, page_segments=20)
    nodes = {
        bytes(row.node): row for row in with_last_turns(trie.nodes, turns_df).collect()
    }

    def get_path(node_key):
        node = nodes[bytes(node_key)]
        return [*get_path(node.parent), (node.role, node.text)] if node.depth else []

    reconstructed = {
        conv_id: get_path(row.node)
        for row in trie.ends.collect()
        for conv_id in row.conv_ids
    }
    assert reconstructed == get_conversation_paths(rows)
    for node in (node for node in nodes.values() if node.depth):
        parent = nodes[bytes(node.parent)]
        assert 0 <= node.first_rank - parent.first_rank <= parent.n_convs - node.n_convs


@pytest.mark.parametrize(("segment_turns", "page_members"), [(512, 2048), (3, 7)])
def test_trie_store_deduplicates_prefixes_and_preserves_all_turns(
    spark, tmp_path, segment_turns, page_members
):
    rows, conv_ids = make_branching_conversations()
    turns_df = conversations(spark, rows)
    paths = get_conversation_paths(rows)
    trie = build_prefix_trie(
        turns_df, make_ids_df(spark, conv_ids), segment_turns, page_segments=16
    )
    save_trie(trie, turns_df, str(tmp_path), page_members)

    expected = [
        (conv_id, i, *message)
        for conv_id, path in paths.items()
        for i, message in enumerate(path)
    ]
    assert collect_sorted(read_conversations(spark, str(tmp_path))) == sort_rows(
        expected
    )
    prefixes = {tuple(paths[conv_id][: i + 1]) for conv_id, i, *_ in expected}
    assert spark.read.parquet(str(tmp_path / "turns")).count() == len(prefixes)


def test_handles_empty_turns_table(spark, tmp_path):
    empty_df = conversations(spark, [])
    assert build_trie_report(build_prefix_trie(empty_df)).count() == 0
    root_only_trie = build_prefix_trie(empty_df, make_ids_df(spark, [2, 1]))
    assert collect_sorted(build_trie_report(root_only_trie)) == [
        (1, 0, None, 2, 0, 1, 0, sha256("1,2"))
    ]
    save_trie(root_only_trie, empty_df, str(tmp_path))
    assert read_conversations(spark, str(tmp_path)).count() == 0
