"""Tests for quality metrics (against a Python reference), filter policies and rule ablations."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_generated_rows,
    sort_rows,
    assign_doc_ids,
    generate_text,
    tokenize_words,
)
from tests.made_up import collect_sorted
from visitweave.llm import quality, queries
from visitweave.llm.quality import (
    POLICIES,
    QUALITY_RULES,
    QualityPolicy,
    apply_policy,
    build_quality_metrics,
    rule_mask,
)

GOOD_TEXT = generate_text(random.Random(1), 60)
WORDS = GOOD_TEXT.split()

# Deliberately corrupted variants of one synthetic text, each violating exactly one rule.
BROKEN = {
    "too_short": " ".join(WORDS[:19]),
    "repeated_passages": " ".join(WORDS + WORDS[:11]),
    "repeated_lines": f"{GOOD_TEXT}\nhome\nback\nhome\nback",
    "repeated_words": " ".join(f"{word} {word}" for word in WORDS),
    "odd_word_length": " ".join(word * 5 for word in WORDS),
    "symbols": GOOD_TEXT.replace(" ", "# "),
    "few_letters": GOOD_TEXT.replace(" ", " 1234567 "),
    "shouting": GOOD_TEXT.upper(),
    "exclamations": GOOD_TEXT.replace(" ", "! "),
    "broken_encoding": GOOD_TEXT.replace(" ", "\ufffd ", 5),
    "insults": f"Idiot, {GOOD_TEXT} moron.",
}


def reference_quality_metrics(text):
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark):
    texts = [*BROKEN.values(), GOOD_TEXT, " ".join(WORDS[:20]), "SHORT AND LOUD", None]
    return build_quality_metrics(documents(spark, assign_doc_ids(texts)))


def test_quality_metrics_match_reference(spark):
    rng = random.Random(2)
    fragments = ["a ", "a ", "a\n", "b ", "a ", "\n", "<&> ", "a\r\n"]
    texts = [
        "".join(rng.choices(fragments[: rng.randrange(3, 9)], k=n % 70))
        for n in range(300)
    ]
    rows = assign_doc_ids([*EDGE_CASE_TEXTS, *texts, generate_text(rng, 100_000, 6)])
    rows += [rows[-2], (None, "no id")]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    expected = sort_rows(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )
    assert (
        collect_sorted(build_quality_metrics(documents(spark, rows)), *columns)
        == expected
    )


def test_each_rule_sets_its_own_failure_bit(ledger):
    assert list(BROKEN) == list(QUALITY_RULES)
    assert [bits for _, bits in collect_sorted(ledger, "doc_id", "failure_bits")] == [
        *(1 << bit for bit in range(len(QUALITY_RULES))),
        0,
        0,
        rule_mask("too_short", "shouting"),
        rule_mask("too_short"),
    ]


def test_apply_policy_needs_only_failure_bits_and_rejects_unknown_rules(ledger):
    bits_df = ledger.select("failure_bits")
    assert [
        apply_policy(bits_df, policy).where("kept").count() for policy in POLICIES
    ] == [11, 3, 2]
    with pytest.raises(ValueError, match="Unknown quality rules: typo"):
        apply_policy(bits_df, QualityPolicy(9, ("typo",)))


def test_ablations_report_effect_of_toggling_each_rule(ledger):
    rows = collect_sorted(ledger, "failure_bits", "n_words")

    def get_passing_word_counts(rules):
        return [n_words for bits, n_words in rows if not bits & rule_mask(*rules)]

    def compute_ablation(policy, rule):
        baseline = get_passing_word_counts(policy.rules)
        toggled = get_passing_word_counts({rule} ^ {*policy.rules})
        deltas = abs(len(baseline) - len(toggled)), abs(sum(baseline) - sum(toggled))
        return (
            policy.version,
            rule,
            rule in policy.rules,
            len(rows) - len(get_passing_word_counts([rule])),
            *deltas,
        )

    expected = [
        compute_ablation(policy, rule) for policy in POLICIES for rule in QUALITY_RULES
    ]
    assert collect_sorted(quality.compute_rule_ablations(ledger)) == sorted(expected)


def test_filter_computes_metrics_once_without_python_udfs_or_shuffle(
    spark, data_dir, capsys
):
    quality.filter_by_quality(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("array_remove") == 1
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_filter_preserves_columns_and_ablations_handle_empty_input(spark):
    docs_df = documents(
        spark,
        [
            (1, GOOD_TEXT),
            (1, GOOD_TEXT),
            (None, GOOD_TEXT),
            (2, None),
            (3, GOOD_TEXT.upper()),
        ],
    )
    filtered_df = quality.filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted(filtered_df, "doc_id", "kept") == [
        (1, "extra"),
        (1, "extra"),
        (None, "extra"),
    ]
    assert (
        quality.compute_rule_ablations(
            build_quality_metrics(documents(spark, []))
        ).count()
        == 0
    )


def test_saved_metrics_can_be_filtered_by_any_policy(spark, tmp_path):
    docs_df = documents(spark, [(1, GOOD_TEXT), (None, GOOD_TEXT.upper()), (2, None)])
    quality.build_documents_with_metrics(docs_df, str(tmp_path))
    metrics_df = spark.read.parquet(str(tmp_path))
    for policy, expected in [
        (quality.MINIMAL_POLICY, [(1,), (None,)]),
        (quality.HEURISTIC_POLICY, [(1,)]),
    ]:
        result_df = quality.select_passing_documents(metrics_df, policy)
        assert (
            result_df.columns == docs_df.columns
            and collect_sorted(result_df, "doc_id") == expected
        )


def test_corpus_ablations_are_consistent_with_verdicts(spark, data_dir):
    failure_bits = [
        row.failure_bits for row in queries.quality_verdicts(spark, data_dir).collect()
    ]
    policy_masks = {
        policy.version: quality.rule_mask(*policy.rules) for policy in quality.POLICIES
    }
    ablations = queries.quality_ablations(spark, data_dir).collect()
    assert len(ablations) == len(policy_masks) * len(quality.QUALITY_RULES)
    for row in ablations:
        policy_mask, rule_bit = policy_masks[row.policy_version], quality.rule_mask(
            row.rule
        )
        pass_counts = [
            sum(not bits & mask for bits in failure_bits)
            for mask in (policy_mask & ~rule_bit, policy_mask | rule_bit)
        ]
        assert row.n_decided == pass_counts[0] - pass_counts[1]


def test_verdicts_agree_with_labels(spark, data_dir):
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, data_dir).collect()
    }

    def compute_pass_rate(quality_label, toxic):
        labels = (
            row
            for row in read_generated_rows(data_dir, "labels")
            if row["quality"] == quality_label
        )
        matching_verdicts = [
            verdicts[row["doc_id"]] for row in labels if row["toxic"] == toxic
        ]
        return sum(row.kept for row in matching_verdicts) / sum(
            not row.base_failed for row in matching_verdicts
        )

    assert compute_pass_rate(1, 0) >= 0.99
    assert compute_pass_rate(0, 0) <= 0.05
    assert compute_pass_rate(1, 1) <= 0.5


def test_custom_insult_list_supports_other_languages(spark):
    # The insults are synthetic test data.
    body = generate_text(random.Random(4), 60)
    docs_df = documents(
        spark, {1: body, 2: f"{body} Grümp! grümp", 3: f"{body} idiot, moron"}
    )
    for insults, expected_ids in [
        (["GRÜMP"], [1, 3]),
        ([*quality.TOXIC_WORDS, "grümp"], [1]),
        ([], [1, 2, 3]),
    ]:
        filtered_df = quality.filter_by_quality(docs_df, insults=insults)
        assert collect_sorted(filtered_df, "doc_id") == [
            (doc_id,) for doc_id in expected_ids
        ]
    metrics_df = quality.build_quality_metrics(docs_df, insults=["grümp"])
    assert collect_sorted(metrics_df, "doc_id", "n_insults") == [(1, 0), (2, 2), (3, 0)]
