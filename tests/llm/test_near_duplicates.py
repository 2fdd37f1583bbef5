"""Tests that near-duplicate groups match a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    read_generated_texts,
    generate_text,
    tokenize_words,
)
from tests.made_up import collect_sorted
from visitweave.llm import crowds, near_duplicates, queries
from visitweave.llm.cells import CELL_WEIGHT, cell_links
from visitweave.llm.components import connected_components
from visitweave.llm.minhash import (
    SimilarityConfig,
    compute_shingle_sets,
    compute_signatures,
)
from visitweave.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def get_shingles(text):
    words = tokenize_words((text or "").encode().lower().decode())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_groups(rows):
    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in rows}
    inverted_index, edges = defaultdict(list), []
    for doc_id, shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            d for shingle in shingles for d in inverted_index[shingle]
        ).items():
            if 100 * overlap >= 75 * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                edges.append((doc_id, other_id))
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    component_ids = reference_components(shingle_sets, edges)
    return sorted(
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in shingle_sets
    )


def make_adversarial_corpus():
    """Build near-threshold duplicates, a chain of successive edits and pages sharing boilerplate."""
    rng = random.Random(3)
    original = generate_text(rng, 150)
    boilerplate = generate_text(rng, 60)
    chain = [generate_text(rng, 120)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    threshold_words = generate_text(rng, 44).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *chain,
        *(replace_random_words(rng, original, rng.randrange(1, 8)) for _ in range(150)),
        *(
            f"{boilerplate} {generate_text(rng, rng.randrange(7, 60))}"
            for _ in range(200)
        ),
        *(" ".join(threshold_words[:length]) for length in (44, 34, 26)),
        *[original.upper().replace(" ", "\n ")] * 40,
        "ÉCOLE",
        "école",
    ]
    return list(zip(rng.sample(range(-1000, 2**40), len(texts)), texts))


def make_boilerplate_pages(num_pages, num_paragraphs):
    """Build pages from a shared header and four boilerplate paragraphs.

    These pages fill the LSH buckets but are rarely near duplicates of each other.
    """
    rng = random.Random(7)
    header = generate_text(rng, 100)
    paragraphs = [
        generate_text(rng, rng.randrange(8, 45)) for _ in range(num_paragraphs)
    ]
    return [
        (n, " ".join([header, *rng.sample(paragraphs, 4)])) for n in range(num_pages)
    ]


@pytest.fixture
def cells(monkeypatch):
    """Count the rows shuffled to each cell, separately for `text` and `atoms` inputs."""
    row_counts = {"text": Counter(), "atoms": Counter()}

    def cell_links_spy(df, *args):
        (kind,) = row_counts.keys() & df.columns
        row_counts[kind].update(row.cell for row in df.select("cell").collect())
        return cell_links(df, *args)

    for module in (near_duplicates, crowds):
        monkeypatch.setattr(module, "cell_links", cell_links_spy)
    return row_counts


@pytest.mark.parametrize("cell_weight", [CELL_WEIGHT, 8000])
def test_groups_match_brute_force(spark, cell_weight):
    rows = make_adversarial_corpus()
    result = near_duplicate_groups(documents(spark, rows), cell_weight=cell_weight)
    assert collect_sorted(result) == brute_force_duplicate_groups(rows)


def test_groups_match_brute_force_on_generated_documents(spark, data_dir):
    expected = brute_force_duplicate_groups(read_generated_texts(data_dir))
    assert collect_sorted(queries.near_duplicates(spark, data_dir)) == expected


def test_large_groups_have_bounded_cell_size_and_shuffle_volume(spark, cells):
    rng = random.Random(4)
    original = generate_text(rng, 100)
    boilerplate = generate_text(rng, 70)
    texts = [replace_random_words(rng, original, 1) for _ in range(1000)]
    texts += [f"{boilerplate} {generate_text(rng, 20)}" for _ in range(1000)]
    result = near_duplicate_groups(
        documents(spark, enumerate(texts)), cell_weight=30_000
    )
    assert collect_sorted(result, "component_id") == [(0,)] * 1000 + [
        (n,) for n in range(1000, 2000)
    ]
    rows_per_cell = cells["text"] + cells["atoms"]
    assert max(rows_per_cell.values()) < 150 and rows_per_cell.total() < 3 * len(texts)


def test_boilerplate_pages_match_brute_force_with_bounded_shuffle_volume(spark, cells):
    rows = make_boilerplate_pages(800, 40)
    expected = brute_force_duplicate_groups(rows)
    assert 50 < sum(not is_kept for *_, is_kept in expected) < 750
    assert (
        collect_sorted(
            near_duplicate_groups(documents(spark, rows), cell_weight=10_000)
        )
        == expected
    )
    assert cells["text"].total() < 2 * len(rows) and cells["atoms"].total() < 20 * len(
        rows
    )


def test_pages_linked_only_via_boilerplate_document_avoid_pairwise_comparison(
    spark, cells
):
    rng = random.Random(8)
    boilerplate = generate_text(rng, 70)
    texts = [
        *(f"{boilerplate} {generate_text(rng, 20)}" for _ in range(1000)),
        boilerplate,
    ]
    result = near_duplicate_groups(
        documents(spark, enumerate(texts)), cell_weight=30_000
    )
    assert collect_sorted(result, "component_id") == [(0,)] * len(texts)
    assert (cells["text"] + cells["atoms"]).total() < 3 * len(texts)


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        *[(2, "a b"), (None, "a b")] * 2,
        (1, "c"),
        (1, "d"),
        (3, "A  b"),
        (4, None),
    ]
    docs = documents(spark, rows)
    assert collect_sorted(near_duplicate_groups(docs)) == [
        *[(1, 1, 1, True)] * 2,
        *[(2, 1, 2, True)] * 2,
        (3, 1, 2, False),
        (4, 0, 4, True),
        *[(None, 1, None, True)] * 2,
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df, "doc_id") == [
        (1,),
        (2,),
        (4,),
        (None,),
        (None,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_minhash_agreement_matches_theoretical_mean_and_std():
    rng, config = random.Random(5), SimilarityConfig()
    full_texts = [generate_text(rng, 84) for _ in range(1000)]
    prefixes = [" ".join(text.split()[:64]) for text in full_texts]
    full_signatures, prefix_signatures = (
        compute_signatures(compute_shingle_sets(pa.array(texts), 5), config)
        for texts in (full_texts, prefixes)
    )
    agreement = (full_signatures == prefix_signatures).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.75, abs=0.005)
    assert agreement.std() == pytest.approx(
        (0.75 * 0.25 / config.minima) ** 0.5, rel=0.1
    )
    assert config.miss_chance < 2e-6


def test_connected_components_handles_chains_hubs_and_cycles(spark):
    rng = random.Random(6)
    path = rng.sample(range(100, 200), 60)
    edges = [*zip(path, path[1:]), *((999, n) for n in range(300, 600))]
    edges += [(1, 2), (2, 3), (3, 1), (5, 5)]
    edges_df = spark.createDataFrame([*edges, *edges[:9], (None, 1)], "a long, b long")
    component_ids = reference_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = sorted(
        (node, root) for node, root in component_ids.items() if node != root
    )
    assert collect_sorted(connected_components(edges_df)) == expected
