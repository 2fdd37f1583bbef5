"""Tests for PII and secret detection. All addresses, numbers and credentials here are fake."""

import hashlib
import random
import re
import string
import time
from collections import Counter
from math import log2

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_generated_texts,
    sort_rows,
    assign_doc_ids,
    table,
)
from tests.made_up import collect_sorted
from visitweave.llm import pii, queries, secret_scan
from visitweave.llm.entropy import window_entropies
from visitweave.llm.pii import personal_data_in
from visitweave.llm.secret_scan import AllowList, SecretRules

CARD = "4111 1111 1111 1111"
RANDOM_KEY = "q7Zp2LwX9vKd4RtB8mYc1HsN6f"
HEX_KEY = "9f2c4e7a1b8d3f605c9e2a7b4d1f8036"


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_luhn_valid(digits):
    total = sum(
        sum(extract_digits(str(digit * (1 + i % 2))))
        for i, digit in enumerate(reversed(digits))
    )
    return total % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 13 <= len(extract_digits(m[0])) <= 19
        and is_luhn_valid(extract_digits(m[0])),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match[0])) <= 15,
    ),
}
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PII_FRAGMENTS = [*"a@.-+ (_😀", "b.c", "@d.e", "0", "1.2", ".255", ".0256"]
PII_FRAGMENTS += ["+44 20", "7946 0", CARD]
SECRET_FRAGMENTS = [
    *"=: '\"😀g",
    "ToKen",
    "toKen",
    "api_key",
    "abc",
    "AKIA",
    "ZZZZ9999",
    HEX_KEY[:12],
]


def reference_spans(patterns, text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]


def plain_secrets(text):
    return sorted(reference_spans(SECRET_PATTERNS, text), key=lambda span: span[1])


def found(detector, text):
    return [(span.kind, text[span.start : span.end]) for span in detector(text)]


@given(st.lists(st.sampled_from(PII_FRAGMENTS), min_size=5, max_size=25).map("".join))
@settings(database=None, deadline=None, max_examples=600)
def test_linear_time_pii_patterns_match_reference(text):
    spans = [span[:3] for span in personal_data_in(text) if span.kind in PII_PATTERNS]
    assert spans == reference_spans(PII_PATTERNS, text)


@given(
    st.lists(st.sampled_from(SECRET_FRAGMENTS), min_size=5, max_size=25).map("".join)
)
@settings(database=None, deadline=None, max_examples=600)
def test_scanner_detects_all_known_secret_formats(text):
    findings = SecretRules().scanner().findings(pa.array([text]))
    spans = [
        span[:3]
        for _, _, spans in findings
        for span in spans
        if span.kind in SECRET_PATTERNS
    ]
    assert spans == plain_secrets(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f"pay {CARD}.", [("card", CARD)]),
        ("pay 4111 1111 1111 1112.", []),
        (
            "to GB82 WEST 1234 5698 7654 32 NOW",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("to BE68 5390 0754 7034 BANK", [("iban", "BE68 5390 0754 7034")]),
        ("to GB82 WEST 1234 5698 7654 33", []),
        ("at 10.0.0.256 or 10.0.0.0255", [("ip", "10.0.0.0255")]),
        (
            "via 2001:db8::8a2e:370 at 12:30:45 in std::map",
            [("ipv6", "2001:db8::8a2e:370")],
        ),
        ("it is 219-09-9999 not 666-09-9999", [("ssn", "219-09-9999")]),
        ("part 219-09-9999", []),
        ("call (202) 555-0143", [("local_phone", "(202) 555-0143")]),
        ("sold (202) 555-0143", []),
        ("routing 123456780 or 123456781", [("routing", "123456780")]),
        ("counted 123456780", []),
        ("patient 999 999 9999 or 999 999 9998", [("health", "999 999 9999")]),
    ],
)
def test_pii_detection_applies_validators_and_context(text, expected):
    assert found(personal_data_in, text) == expected


def test_context_adjusts_score_but_never_drops_valid_card():
    texts = (f"invoice {CARD}", CARD, f"visa {'x' * 60} {CARD}", f"{CARD} is my Visa")
    assert [personal_data_in(text)[0].score for text in texts] == [0.35, 0.6, 0.6, 0.95]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f"use {RANDOM_KEY}.", [("entropy_base64", RANDOM_KEY)]),
        (f"use {HEX_KEY.upper()}", [("entropy_hex", HEX_KEY.upper())]),
        ("seed JBSW2Y3DPE6HK7XQ4MZN", [("entropy_base32", "JBSW2Y3DPE6HK7XQ4MZN")]),
        (f"token={RANDOM_KEY}", [("assign", f"token={RANDOM_KEY}")]),
        (f"commit {HEX_KEY}", [("hex", HEX_KEY)]),
        (f"commit {HEX_KEY.upper()}", []),
        (f"sha384-{RANDOM_KEY}", []),
        (f"{RANDOM_KEY}EXAMPLE", []),
        ("3f2b8c1e-9d4a-4e7b-a6c5-0f1e2d3c4b5a", []),
        ("org/quickly/jumping-zebra_v2/2024/Box", []),
        ("AbstractQuickJumpProxyFactoryBean Donaudampfschifffahrtsgesellschaft", []),
        ("A1A1A1A1A1A1A1A1A1A1A1A1A1A1", []),
    ],
)
def test_secret_detection_applies_entropy_and_allow_list(text, expected):
    assert found(SecretRules().secrets_in, text) == expected


def test_allow_listed_value_is_not_flagged():
    rules = SecretRules(allow_list=AllowList(values=frozenset([RANDOM_KEY])))
    assert rules.secrets_in(f"use {RANDOM_KEY}") == []


def test_detects_random_keys_with_high_recall():
    rng = random.Random(1)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(500)
    ]
    assert sum(bool(SecretRules().secrets_in(key)) for key in keys) >= 490


@given(st.text("abcdef", max_size=40), st.integers(1, 12))
@settings(database=None, deadline=None)
def test_sliding_window_entropy_matches_reference(text, width):
    window_counts = (Counter(text[i : i + width]) for i in range(len(text) - width + 1))
    expected = [
        -sum(n / width * log2(n / width) for n in counts.values())
        for counts in window_counts
    ]
    assert list(window_entropies(text, width)) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "unit", ["a", "7", "1.", "a@", "+1 ", "aB", "A1-", "token ", "AB12 ", ":"]
)
def test_adversarial_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    for detector in (personal_data_in, SecretRules().secrets_in):
        detector(unit * (100_000 // len(unit)) + "Z9z")
    assert time.process_time() - start_time < 3


@pytest.mark.parametrize(
    ("query", "kinds", "plain"),
    [
        (
            queries.personal_data,
            PII_PATTERNS,
            lambda text: reference_spans(PII_PATTERNS, text),
        ),
        (queries.secrets, SECRET_PATTERNS, plain_secrets),
    ],
)
def test_reports_count_and_hash_base_spans(
    spark, data_dir, tmp_path, query, kinds, plain
):
    mixed_text = f"😀 {HEX_KEY} +1 202 555 0143 x 1.2.3.4 a@b.org "
    mixed_text += f"secret: {HEX_KEY} AKIA{'Q' * 16} {RANDOM_KEY}"
    rows = assign_doc_ids(
        [
            mixed_text,
            *EDGE_CASE_TEXTS[:-3],
            *(text for _, text in read_generated_texts(data_dir)),
        ]
    )
    rows += [rows[0], (None, mixed_text)]
    pq.write_table(table(rows), tmp_path / "documents.parquet")

    def build_expected_row(doc_id, text):
        spans = plain(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in kinds)
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    def filter_base_spans(serialized_spans):
        return ",".join(
            span
            for span in serialized_spans.split(",")
            if span.partition(":")[0] in kinds
        )

    result = collect_sorted(query(spark, str(tmp_path)))
    assert [(*row[:-1], filter_base_spans(row[-1])) for row in result] == sort_rows(
        build_expected_row(*r) for r in rows
    )
    assert all(row[-1] == filter_base_spans(row[-1]) for row in result if row[0])


def test_redaction_replaces_only_detected_spans(spark):
    docs_df = documents(
        spark, [(1, f"é a@b.org token = '{HEX_KEY}' end"), (2, None), (None, "plain")]
    )
    redacted_df = pii.redact_personal_data(secret_scan.redact_secrets(docs_df))
    assert redacted_df.columns == docs_df.columns
    assert collect_sorted(redacted_df, "doc_id", "text") == [
        (1, "é [EMAIL] [ASSIGN]' end"),
        (2, None),
        (None, "plain"),
    ]


@pytest.mark.parametrize(
    ("find", "finding"),
    [(pii.find_personal_data, CARD), (secret_scan.find_secrets, RANDOM_KEY)],
)
def test_scans_long_texts_fully_and_handles_empty_input(spark, find, finding):
    (row,) = find(documents(spark, {1: "word " * 200_000 + finding})).collect()
    assert [span.start for span in row.spans] == [1_000_000]
    assert find(documents(spark, [])).collect() == []
