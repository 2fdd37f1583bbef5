"""Tests for language identification, including held-out accuracy and unknown-language rejection."""

import random
import re
import zlib
from collections import Counter
from math import log, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, format_string, get, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_generated_rows,
    assign_doc_ids,
)
from tests.made_up import collect_sorted
from visitweave.llm import language, queries
from visitweave.llm.language import identify_languages, train_language_model
from visitweave.llm.ngrams import count_ngrams

# Syllables for each synthetic language. The first language is written in two scripts.
LANGUAGE_STYLES = [
    ("aa", "ka lo mi su"),
    ("aa", "ка ло ми су"),
    ("bb", "thr eng wh ight"),
]


def generate_styled_text(style, num_words, seed=0):
    rng = random.Random(seed)
    syllables = LANGUAGE_STYLES[style][1].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = assign_doc_ids(
        [*(generate_styled_text(n % 3, 30, n) for n in range(300)), None, "123"]
    )
    lang = get(
        lit([name for name, _ in LANGUAGE_STYLES]), (col("doc_id") % 3).cast("int")
    )
    labelled_df = documents(spark, [*rows, (None, "unlabelled")]).withColumn(
        "lang", lang
    )
    return train_language_model(labelled_df, sample_per_language=40)


def test_ngrams_are_counted_per_text_on_case_folded_letters():
    counts = count_ngrams(pa.array(["AB, 12 ab!", "?!", "é"]))
    expected = Counter(" ab ab "[i : i + n] for n in (1, 2, 3) for i in range(8 - n))
    del expected[" "]
    assert sorted(counts.values[: counts.bounds[1]]) == sorted(expected.values())
    assert np.diff(counts.bounds).tolist() == [len(expected), 0, 4]


def test_each_script_of_a_language_gets_separate_centroids(spark, model):
    docs = documents(
        spark,
        assign_doc_ids(generate_styled_text(style, 30, 999) for style in range(3)),
    )
    result = collect_sorted(
        identify_languages(docs, model), "doc_id", "language", "score"
    )
    assert [row[1] for row in result] == ["aa", "aa", "bb"]
    assert min(row[2] for row in result) > 0.9
    (centroid_batch,) = model.panels()
    assert np.linalg.norm(centroid_batch.centroids, axis=1) == pytest.approx(
        1, abs=1e-4
    )


def reference_ngram_counts(text):
    """Count hashed character n-grams in pure Python."""
    normalized = re.sub(
        " +", " ", "".join(c.lower() if c.isalpha() else " " for c in f" {text} ")
    )
    counts = Counter()
    for ngram in (
        normalized[i : i + n] for n in (1, 2, 3) for i in range(len(normalized) - n + 1)
    ):
        hash_value = 0
        for char in ngram:
            hash_value = (hash_value + ord(char)) * 0x9E3779B1 % 2**32
        counts[hash_value >> 16] += ngram != " "
    return +counts


def test_predictions_match_reference_implementation(spark):
    examples = {
        name: [generate_styled_text(i, 12, n) for n in range(15)]
        for i, name in enumerate("abc")
    }
    texts = [text for lang_texts in examples.values() for text in lang_texts]
    doc_freq = Counter(
        feature for text in texts for feature in reference_ngram_counts(text)
    )

    def l2_normalize(vector):
        norm = sqrt(sum(value * value for value in vector.values()))
        return Counter({feature: value / norm for feature, value in vector.items()})

    def tf_idf(text):
        counts = reference_ngram_counts(text).items()
        idf = {f: 1 + log((1 + len(texts)) / (1 + doc_freq[f])) for f, _ in counts}
        return l2_normalize(
            {feature: (1 + log(count)) * idf[feature] for feature, count in counts}
        )

    def cosine(text, name):
        return sum(
            value * centroids[name][feature] for feature, value in tf_idf(text).items()
        )

    centroids = {
        name: l2_normalize(sum(map(tf_idf, lang_texts), Counter()))
        for name, lang_texts in examples.items()
    }
    test_texts = [
        f"{generate_styled_text(n % 3, 1 + n % 7, 99 + n)} {generate_styled_text(2, n % 4)}"
        for n in range(30)
    ]
    test_texts += ["Quiz, ka!", "γνῶθι σεαυτόν ми", "THR 42 thr"]
    lang = get(lit(list(examples)), (col("doc_id") / 15).cast("int"))
    labelled_df = documents(spark, assign_doc_ids(texts)).withColumn("lang", lang)
    model = train_language_model(labelled_df, clusters=1)
    result = collect_sorted(
        identify_languages(documents(spark, assign_doc_ids(test_texts)), model, 2)
    )
    for text, (_, nearest, score, rejected, _) in zip(test_texts, result, strict=True):
        assert nearest == max(examples, key=lambda name: cosine(text, name))
        assert score == pytest.approx(cosine(text, nearest), abs=1e-5)
        baseline_score = np.quantile(
            [cosine(example, nearest) for example in examples[nearest]], 0.01
        )
        assert rejected == (score < 0.75 * baseline_score)
    assert {row[3] for row in result} == {False, True}


def test_supports_hundreds_of_languages_and_breaks_ties_by_name(spark):
    # Each synthetic language has three unique ideographs, except the last, which reuses the second's.
    texts = [
        "".join(chr(0x4E00 + 3 * n + k) for k in range(3)) for n in [*range(299), 1]
    ]
    docs = documents(spark, assign_doc_ids(texts))
    model = train_language_model(
        docs.withColumn("lang", format_string("l%03d", "doc_id"))
    )
    for centroids_per_batch in (language.CENTROIDS_PER_BATCH, 300):
        predicted = collect_sorted(
            identify_languages(docs, model, centroids_per_batch), "doc_id", "language"
        )
        assert [name for _, name in predicted] == [
            f"l{n:03d}" for n in [*range(299), 1]
        ]


def test_rejects_dissimilar_texts_and_scores_long_texts_in_full(spark, model):
    mostly_bb_text = f"{generate_styled_text(0, 40)} {generate_styled_text(2, 50_000)}"
    docs = documents(spark, {1: "γνῶθι σεαυτόν ka", 2: mostly_bb_text})
    result = identify_languages(docs, model)
    assert collect_sorted(result, "doc_id", "nearest", "rejected", "language") == [
        (1, "aa", True, "und"),
        (2, "bb", False, "bb"),
    ]


def test_handles_edge_case_rows(spark, model):
    rows = [*assign_doc_ids(EDGE_CASE_TEXTS), (99, "ka"), (99, "ka"), (None, "ka")]
    predicted = identify_languages(documents(spark, rows), model)
    result = collect_sorted(predicted, "doc_id", "nearest", "score")
    has_letters = [any(map(str.isalpha, text or "")) for _, text in rows]
    assert [nearest != "und" for _, nearest, _ in result] == has_letters
    assert all(0 <= score <= (nearest != "und") for _, nearest, score in result)
    assert identify_languages(documents(spark, []), model).count() == 0


def test_training_sample_is_deduplicated(spark, monkeypatch):
    sample_sizes = []
    original_centroids = language._centroids

    def centroids_spy(sample, *args):
        sample_sizes.append(sample.count())
        return original_centroids(sample, *args)

    monkeypatch.setattr(language, "_centroids", centroids_spy)
    rows = [*[(1, generate_styled_text(0, 30))] * 50, (2, generate_styled_text(1, 30))]
    model = train_language_model(documents(spark, rows).withColumn("lang", lit("aa")))
    assert sample_sizes == [2]
    predicted = identify_languages(documents(spark, rows[-2:]), model)
    assert collect_sorted(predicted, "language") == [("aa",), ("aa",)]


def test_empty_training_set_predicts_undetermined(spark):
    model = train_language_model(documents(spark, []).withColumn("lang", lit("aa")))
    result = identify_languages(documents(spark, {1: "ka"}), model)
    assert collect_sorted(result) == [(1, "und", 0, True, "und")]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_dir, tmp_path
):
    docs = read_generated_rows(data_dir)
    true_labels = {row["doc_id"]: row["lang"] for row in docs}
    held_out = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    result = collect_sorted(queries.predicted_languages(spark, data_dir))
    assert {row[0] for row in result if row[1]} == held_out
    assert np.mean([row[2] == true_labels[row[0]] for row in result if row[1]]) >= 0.98

    masked = [
        row | {"lang": "xx"} if row["doc_id"] in held_out else row for row in docs
    ]
    pq.write_table(pa.Table.from_pylist(masked[::-1]), tmp_path / "documents.parquet")
    assert collect_sorted(queries.predicted_languages(spark, str(tmp_path))) == result
