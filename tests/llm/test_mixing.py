"""Tests that data mixing gives each source its share of the budget, up to the upsampling cap."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle
from math import floor, sqrt

import pytest
from pyspark.sql.functions import col, get, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    tokenize_words,
)
from tests.made_up import collect_sorted
from visitweave.llm import mixing
from visitweave.llm.mixing import (
    MixRules,
    apply_mix,
    build_mix_report,
    plan_mix,
    assign_cyclic_weights,
)

SOURCES = ["web"] * 12 + ["books"] * 5 + ["Web", "", "é", "😀", "￮", None, None]


def make_corpus_df(spark, rows):
    """Build a documents DataFrame from `(doc_id, text, source)` tuples."""
    docs = documents(spark, [(n, text) for n, (_, text, _) in enumerate(rows)])
    row_index = col("doc_id").cast("int")
    ids, sources = (lit([row[n] for row in rows]) for n in (0, 2))
    ids = ids.cast("array<long>")
    sources = sources.cast("array<string>")
    return docs.withColumns(
        {"doc_id": get(ids, row_index), "source": get(sources, row_index)}
    )


def make_weights_df(spark, weights):
    return spark.createDataFrame(list(weights), "source string, weight double")


def reference_targets(sizes, weights, budget, max_rate):
    """Compute per-source targets with exact fractions, capping one source at a time at `max_rate`."""
    targets, remaining = {}, Fraction(budget) * sum(sizes.values())
    uncapped = [source for source in sizes if weights.get(source, 0) > 0]
    while uncapped:
        shares = {
            s: remaining * weights[s] / sum(weights[s] for s in uncapped)
            for s in uncapped
        }
        over_cap = [
            source for source in uncapped if shares[source] > max_rate * sizes[source]
        ]
        if not over_cap:
            targets |= shares
            break
        targets[over_cap[0]] = Fraction(max_rate) * sizes[over_cap[0]]
        remaining -= targets[over_cap[0]]
        uncapped.remove(over_cap[0])
    return {source: float(targets.get(source, 0)) for source in sizes}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randrange(1, 60)) for _ in range(900)),
    ]
    return [(n, text, rng.choice(SOURCES)) for n, text in enumerate(texts)] + [
        (-1, None, "mute")
    ]


@pytest.mark.parametrize(
    ("budget", "max_rate"), [(1.5, 2), (0.25, 1), (2.5, 4.5), (3, 2)]
)
def test_targets_are_redistributed_and_met(spark, rows, budget, max_rate):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(tokenize_words(text))
    weights = dict(zip((name for (name,) in sort_rows(zip(sizes))), cycle((3, 1, 2))))
    targets = reference_targets(sizes, weights, budget, max_rate)

    docs = make_corpus_df(spark, rows)
    mix = plan_mix(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), MixRules(budget, max_rate)
    )
    assert dict(collect_sorted(mix.sources, "source", "weight")) == weights
    assert dict(collect_sorted(mix.sources, "source", "target")) == pytest.approx(
        targets
    )
    planned = {row.doc_id: row for row in mix.documents.collect()}
    sampled_sizes = Counter()
    variance = defaultdict(float)
    for doc_id, text, source in rows:
        row = planned.pop(doc_id)
        assert (row.size, row.source_size) == (len(tokenize_words(text)), sizes[source])
        assert 0 <= row.copies - floor(row.rate) <= (row.rate % 1 > 0)
        sampled_sizes[source] += row.size * row.copies
        variance[source] += row.size**2 * (row.rate % 1) * (1 - row.rate % 1)
    assert not planned
    assert all(
        abs(sampled_sizes[s] - targets[s]) <= 4 * sqrt(variance[s]) + 1e-6
        for s in sizes
    )


def test_sampling_depends_on_seed_but_not_on_execution_plan(
    spark, rows, monkeypatch, hot_keys
):
    docs = make_corpus_df(spark, rows)
    weights = make_weights_df(spark, [("web", 1.0), (None, 0.1)])

    def collect_copy_counts(docs, seed):
        mix = plan_mix(docs, weights, MixRules(budget=0.8, seed=seed))
        return collect_sorted(mix.documents, "doc_id", "copies")

    baseline = collect_copy_counts(docs, 0)
    assert collect_copy_counts(docs, 1) != baseline
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", 0)
    assert collect_copy_counts(docs.repartition(5), 0) == baseline


def test_apply_mix_emits_planned_copies_and_preserves_columns(spark, rows):
    edge_case_rows = [
        *rows[:200],
        *rows[20:23],
        (None, "no id here", "web"),
        (20, "an id twice", "web"),
    ]
    docs = make_corpus_df(spark, edge_case_rows).withColumn("copy_no", lit("extra"))
    weight_rows = [
        ("web", 2.0),
        ("web", 1.0),
        (None, 1.0),
        ("books", -1.0),
        ("é", None),
        ("gone", 9.0),
    ]
    mix = plan_mix(docs, make_weights_df(spark, weight_rows), MixRules(1.5, 3.5))
    assert dict(
        collect_sorted(mix.sources.where("target > 0"), "source", "weight")
    ) == {"web": 3, None: 1}

    mixed_df = apply_mix(docs, mix)
    assert mixed_df.columns == docs.columns
    planned = mix.documents.collect()
    expected = ((row.doc_id, row.size, n) for row in planned for n in range(row.copies))
    actual = (
        (row.doc_id, len(tokenize_words(row.text)), row.copy_no)
        for row in mixed_df.collect()
    )
    assert sort_rows(actual) == sort_rows(expected)


def test_report_aggregates_plan_and_treats_duplicates_as_one_random_draw(spark, rows):
    input_rows = [*rows[:200], *rows[20:60] * 2]
    docs = make_corpus_df(spark, input_rows)
    mix = plan_mix(docs, assign_cyclic_weights(docs, (3, 1, 2)), MixRules(budget=1))
    copies = dict(collect_sorted(mix.documents, "doc_id", "copies"))
    report = build_mix_report(mix).collect()
    assert Counter(row.source for row in report) == Counter(
        {source for *_, source in input_rows}
    )
    for row in report:
        source_docs = [
            (n, len(tokenize_words(text)))
            for n, text, source in input_rows
            if source == row.source
        ]
        copy_counts = [copies[n] for n, _ in source_docs]
        assert (row.documents, row.left_out) == (len(source_docs), copy_counts.count(0))
        assert (row.repeated, row.taken) == (
            copy_counts.count(2),
            sum(copies[n] * k for n, k in source_docs),
        )
        sum_of_squares = sum(
            (size * count) ** 2 for (_, size), count in Counter(source_docs).items()
        )
        assert row.spread == pytest.approx(
            sqrt(sum_of_squares * (row.rate % 1) * (1 - row.rate % 1))
        )


def test_empty_input_returns_no_rows(spark):
    docs = make_corpus_df(spark, [])
    mix = plan_mix(docs, assign_cyclic_weights(docs, (3, 1, 2)))
    assert (
        mix.documents.count()
        == apply_mix(docs, mix).count()
        == build_mix_report(mix).count()
        == 0
    )


def test_rejects_infinite_max_rate():
    with pytest.raises(ValueError, match="finite"):
        MixRules(max_rate=float("inf"))


@pytest.mark.parametrize(
    ("exponent", "weights"), [(0.5, {"web": 1.0, "books": 2.0}), (1, None)]
)
def test_mixes_by_token_count_with_temperature_scaled_weights(spark, exponent, weights):
    rng = random.Random(2)
    token_counts = [None, -4, *(rng.randrange(200) for _ in range(600))]
    rows = [
        (n, "one", rng.choice(SOURCES), count) for n, count in enumerate(token_counts)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, source string, n_tokens int"
    )
    sizes = Counter()
    for _, _, source, count in rows:
        sizes[source] += max(count or 0, 0)
    base_weights = weights or dict.fromkeys(sizes, 1)
    scaled_weights = {
        source: Fraction(base_weights[source] * sizes[source] ** exponent)
        for source in base_weights
    }

    rules = MixRules(budget=1, max_rate=3, size_exponent=exponent)
    mix = plan_mix(
        docs,
        weights and make_weights_df(spark, weights.items()),
        rules,
        col("n_tokens"),
    )
    report = build_mix_report(mix).collect()
    targets = {row.source: row.target for row in report}
    assert targets == pytest.approx(
        reference_targets(sizes, scaled_weights, rules.budget, rules.max_rate)
    )
    assert all(abs(row.taken - row.target) <= 4 * row.spread + 1e-6 for row in report)
