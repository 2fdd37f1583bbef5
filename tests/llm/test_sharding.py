"""Tests that shards are optimally balanced for their group order and co-locate identical texts."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_generated_texts,
    sort_rows,
    assign_doc_ids,
    generate_text,
)
from tests.made_up import collect_sorted
from visitweave.llm import minimax, queries
from visitweave.llm.minimax import find_minimax_cuts
from visitweave.llm.sharding import assign_shards, write_shards


def brute_force_min_max_load(sizes, n_partitions):
    @cache
    def min_max_load(start, n_remaining):
        if n_remaining == 1 or start == len(sizes):
            return sum(sizes[start:])
        ends = range(start + 1, len(sizes) + 1)
        return min(
            max(sum(sizes[start:end]), min_max_load(end, n_remaining - 1))
            for end in ends
        )

    return min_max_load(0, n_partitions)


def get_shard_sizes(assignments):
    """Return each shard's size in bytes, asserting that its slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


@pytest.mark.parametrize(
    ("groups", "runs", "fan_out", "largest"),
    [
        (90, 7, 3, 1000),
        (90, 7, 1024, 10**12),
        (25, 24, 4, 1),
        (5, 9, 2, 50),
        (30, 1, 8, 9),
    ],
)
def test_cuts_minimize_max_partition_size(spark, groups, runs, fan_out, largest):
    rng = random.Random(fan_out)
    keys = [0, *sorted(rng.sample(range(1, 2**62 - 1), groups - 2)), 2**62 - 1]
    sizes = [rng.randint(1, largest) for _ in keys]
    groups_df = spark.createDataFrame(
        pa.table({"key": keys, "size": sizes, "rows": [2] * groups})
    )
    cuts = find_minimax_cuts(groups_df, runs, fan_out)

    boundaries = [0, *map(keys.index, cuts.keys), groups]
    max_load = max(sum(sizes[start:end]) for start, end in pairwise(boundaries))
    assert max_load == brute_force_min_max_load(sizes, runs)
    assert boundaries == sorted(set(boundaries)) and len(boundaries) - 1 == min(
        groups, runs
    )
    assert cuts.rows_before == [2 * boundary for boundary in boundaries[:-1]]


def test_spare_capacity_is_spread_across_partitions(spark):
    sizes = [10, *[1] * 13]
    groups = pa.table(
        {"key": [n << 55 for n in range(14)], "size": sizes, "rows": sizes}
    )
    starts = find_minimax_cuts(spark.createDataFrame(groups), 5).rows_before
    assert sorted(end - start for start, end in pairwise([*starts, 23])) == [
        3,
        3,
        3,
        4,
        10,
    ]


def test_cut_search_collects_few_summaries_for_many_groups(spark, monkeypatch):
    collected = []
    original_summarise = minimax._summarise

    def spy_summarise(*args):
        collected.extend(summaries := original_summarise(*args))
        return summaries

    monkeypatch.setattr(minimax, "_summarise", spy_summarise)
    groups_df = spark.range(400_000).selectExpr(
        "xxhash64(id) >>> 2 AS key", "1 AS size", "1 AS rows"
    )
    assert find_minimax_cuts(groups_df, 4).rows_before == [0, 100_000, 200_000, 300_000]
    assert len(collected) < 4000


def test_handles_edge_case_rows_and_skewed_group(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS[:-3] * 2,
        *(generate_text(rng, 20) for _ in range(600)),
        *["copy " * 40] * 400,
    ]
    rows = [*assign_doc_ids(texts), (0, None), (None, "no id")]
    docs_df = documents(spark, rows)
    assignments = assign_shards(docs_df, 6).collect()

    encoded = ((doc_id, (text or "").encode()) for doc_id, text in rows)
    expected = ((doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded)
    assert sort_rows(tuple(row[:3]) for row in assignments) == sort_rows(expected)
    distinct_texts = {text or "" for _, text in rows}
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(
        distinct_texts
    )
    *other_sizes, max_size = sorted(get_shard_sizes(assignments).values())
    assert (
        max_size == 400 * 208
        and len(other_sizes) == 5
        and max(other_sizes) < sum(other_sizes) / 3
    )

    written_df = write_shards(docs_df, str(tmp_path / "shards"), 6)
    expected_shards = sort_rows((row.doc_id, row.shard) for row in assignments)
    assert collect_sorted(written_df, "doc_id", "shard") == expected_shards


@pytest.mark.parametrize("rows", [[], [(1, "only")]])
def test_fewer_documents_than_shards(spark, rows):
    assignments_df = assign_shards(documents(spark, rows), 4)
    assert collect_sorted(assignments_df, "shard", "slot") == [(0, 0)] * len(rows)


def test_generated_corpus_is_balanced_across_all_shards(spark, data_dir):
    group_sizes = Counter()
    for _, text in read_generated_texts(data_dir):
        group_sizes[text] += len(text.encode()) + 8
    shard_sizes = get_shard_sizes(queries.shard_manifest(spark, data_dir).collect())
    assert (
        sorted(shard_sizes) == list(range(24))
        and shard_sizes.total() == group_sizes.total()
    )
    assert all(
        abs(size - group_sizes.total() / 24) <= max(group_sizes.values())
        for size in shard_sizes.values()
    )
