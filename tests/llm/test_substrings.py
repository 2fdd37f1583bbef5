"""Substring deduplication matches a brute-force comparison of all windows."""

import random
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    sort_rows,
    generate_text,
    tokenize_words,
)
from tests.made_up import collect_sorted
from visitweave.llm import substrings
from visitweave.llm.arrays import find_run_starts, split_words
from visitweave.llm.recompression import (
    steps,
    compute_window_anchors,
    compute_window_signatures,
)
from visitweave.llm.substrings import ROUND_LEVELS, remove_repeated_passages

WORDS = st.lists(st.sampled_from("aabcde"), max_size=40)


def get_parse_steps(text):
    return list(islice(steps(split_words(pa.array([text])).hashes(), [0]), 60))


def run_substring_dedup(docs, *options):
    result = remove_repeated_passages(docs, *options).collect()
    return sort_rows(
        (row.doc_id, row.n_words, row.n_removed, tokenize_words(row.text))
        for row in result
    )


def brute_force_substring_dedup(rows, width):
    def sliding_windows(words):
        return [
            tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in reversed(sort_rows(rows)):
        first_doc_ids |= dict.fromkeys(sliding_windows(tokenize_words(text)), doc_id)
    for doc_id, text in rows:
        words = tokenize_words(text)
        doc_windows = enumerate(sliding_windows(words) if doc_id is not None else [])
        removed = {
            pos + n
            for pos, window in doc_windows
            if first_doc_ids[window] < doc_id
            for n in range(width)
        }
        yield doc_id, len(words), len(removed), [
            w for pos, w in enumerate(words) if pos not in removed
        ]


@given(WORDS, WORDS, WORDS, st.integers(1, 30))
@settings(database=None, deadline=None, max_examples=400)
def test_anchors_are_independent_of_context(prefix, passage, suffix, width):
    standalone = compute_window_anchors(get_parse_steps(" ".join(passage)), width)
    in_context = compute_window_anchors(
        get_parse_steps(" ".join(prefix + passage + suffix)), width
    )
    assert len(standalone) == max(0, len(passage) - width + 1)
    assert in_context[len(prefix) :][: len(standalone)].tolist() == standalone.tolist()


@given(WORDS, WORDS, WORDS, st.integers(1, 30))
@settings(database=None, deadline=None, max_examples=400)
def test_signatures_match_iff_windows_are_equal(prefix, passage, filler, width):
    words = prefix + passage + filler + passage
    starts = np.arange(max(0, len(words) - width + 1))
    signatures = compute_window_signatures(
        get_parse_steps(" ".join(words)), starts, width
    ).tolist()
    windows = [tuple(words[start : start + width]) for start in starts]
    assert (
        len(set(zip(windows, signatures))) == len(set(windows)) == len(set(signatures))
    )


def test_phases_compress_text_and_anchors_are_sparse_and_selective():
    parse_steps = get_parse_steps(generate_text(random.Random(1), 50_000, 300))
    sizes = [len(step.old) for step in parse_steps[::2]]
    assert all(size < 0.8 * prev_size for prev_size, size in zip(sizes, sizes[1:8]))
    for width, max_density in [(13, 0.33), (50, 0.1)]:
        anchors = compute_window_anchors(parse_steps, width)
        run_anchors = anchors[find_run_starts(anchors)]
        assert len(run_anchors) < max_density * len(anchors)
        assert len(np.unique(run_anchors)) > 0.99 * len(run_anchors)


@pytest.mark.parametrize(
    ("width", "levels"),
    [(13, ROUND_LEVELS), (13, [1, 4, 9]), (2, [3]), (50, ROUND_LEVELS)],
)
def test_dedup_matches_brute_force(spark, width, levels):
    rng = random.Random(width)
    source = generate_text(rng, 400)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "again " * 20,
        source,
        *(replace_random_words(rng, source, 20) for _ in range(10)),
    ]
    texts += [
        generate_text(rng, rng.randrange(200), rng.choice([2, 3])) for _ in range(60)
    ]
    for length in [width - 1, width, width + 1, 60] * 25:
        passage = " ".join(source.split()[rng.randrange(300) :][:length])
        texts.append(
            f"{generate_text(rng, rng.randrange(4))} {passage}\n{generate_text(rng, 2)} {passage}"
        )
    rows = list(zip(rng.sample(range(-(2**62), 2**62 - 1), len(texts)), texts))
    rows += [*rows[::9], (None, source), (rows[-1][0], source)]

    assert run_substring_dedup(documents(spark, rows), width, levels) == sort_rows(
        brute_force_substring_dedup(rows, width)
    )


def test_preserves_whitespace_in_remaining_text(spark):
    docs = documents(
        spark, {1: " a b c\na b c ", 2: "x\n\na  b\tc y\tz\n", 3: "b c y", 4: "c y"}
    )
    assert collect_sorted(remove_repeated_passages(docs, window=3)) == [
        (1, 6, 0, " a b c\na b c "),
        (2, 6, 3, "x\n\ny\tz\n"),
        (3, 3, 3, ""),
        (4, 2, 0, "c y"),
    ]


def test_removes_exact_duplicates_and_most_of_long_passage_without_anchors(
    spark, monkeypatch
):
    rng = random.Random(2)
    duplicate_text = generate_text(rng, 5000)
    passage = generate_text(rng, 5000)
    padded_texts = [
        f"{generate_text(rng, 50)} {passage} {generate_text(rng, 50)}" for _ in range(2)
    ]
    docs = documents(spark, enumerate([duplicate_text, duplicate_text, *padded_texts]))
    original_shared = substrings._shared

    def shared_without_anchors(parsed_df, column):
        return original_shared(
            parsed_df.limit(0) if column == "anchors" else parsed_df, column
        )

    monkeypatch.setattr(substrings, "_shared", shared_without_anchors)
    n_removed = dict(
        collect_sorted(remove_repeated_passages(docs), "doc_id", "n_removed")
    )
    assert (n_removed[0], n_removed[1], n_removed[2]) == (
        0,
        5000,
        0,
    ) and 4900 < n_removed[3] <= 5000


def test_preserves_heavily_duplicated_rows(spark):
    rng = random.Random(4)
    boilerplate = generate_text(rng, 20)
    rows = [
        (n, f"{generate_text(rng, 15)} {boilerplate * (n % 2)}") for n in range(1500)
    ]
    rows += [(7, boilerplate), (None, boilerplate)] * 1500
    assert run_substring_dedup(documents(spark, rows)) == sort_rows(
        brute_force_substring_dedup(rows, 13)
    )


@pytest.mark.parametrize("options", [(0,), (13, []), (13, [0]), (13, [8, 8])])
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        remove_repeated_passages(documents(spark, []), *options)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
