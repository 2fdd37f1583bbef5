"""Detect and redact PII using pattern matching, validation and context-based scoring."""

import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from visitweave.llm import checksums
from visitweave.llm.spans import (
    SpanScanner,
    Span,
    find_spans,
    drop_contained_spans,
    redact_spans,
)

CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.25
MIN_SCORE = 0.5

_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_IBAN_PATTERN = re.compile(
    r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
)

# Context words suggesting that a nearby number is not PII.
_NON_PII_CONTEXT_WORDS = (
    "build invoice isbn order part ref release serial sku ticket tracking version"
)
# Context words for phone numbers, in English, French, German and Spanish.
_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telephone appeler téléphone handy telefon teléfono"
)

CandidateFinder = Callable[[str], Iterator[tuple[int, int]]]


@dataclass(frozen=True)
class Recognizer:
    """A detector for one kind of PII.

    A validated span starts at the base `score`, which is boosted by a nearby `supporting` word and
    penalized by a nearby `opposing` word. If `always_reported` is set, spans are reported
    regardless of their score.
    """

    kind: str
    propose: CandidateFinder
    confirm: Callable[[str], bool]
    score: float
    supporting: str
    opposing: str = _NON_PII_CONTEXT_WORDS
    always_reported: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        for start, end in self.propose(text):
            if self.confirm(text[start:end]):
                yield Span(self.kind, start, end, self._score_at(text, start, end))

    def _score_at(self, text: str, start: int, end: int) -> float:
        context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
        context_words = set(_WORD_PATTERN.findall(context.lower()))
        boost = CONTEXT_BOOST * (not context_words.isdisjoint(self.supporting.split()))
        penalty = CONTEXT_PENALTY * (
            not context_words.isdisjoint(self.opposing.split())
        )
        return round(min(1.0, max(0.0, self.score + boost - penalty)), 2)


def make_regex_finder(pattern: str) -> CandidateFinder:
    """Build a finder that yields the spans of the leftmost non-overlapping matches of `pattern`."""
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _find_email_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Scan backward from each `@`, since scanning forward is quadratic on very long words."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield start, domain.end()


def _find_iban_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield each space-delimited prefix of a match, since an uppercase word may follow the IBAN."""
    for match in _IBAN_PATTERN.finditer(text):
        for group in re.finditer(r"\S+", match.group()):
            yield match.start(), match.start() + group.end()


RECOGNIZERS = (
    Recognizer(
        kind="email",
        propose=_find_email_candidates,
        confirm=bool,
        score=0.8,
        supporting="contact email mail write courriel kontakt correo",
        opposing="git npm scp ssh",
        always_reported=True,
    ),
    Recognizer(
        kind="ip",
        propose=make_regex_finder(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        confirm=checksums.is_ipv4,
        score=0.6,
        supporting="address client host ip login server",
        always_reported=True,
    ),
    Recognizer(
        kind="card",
        propose=make_regex_finder(r"[0-9](?:[ -]?[0-9])++"),
        confirm=checksums.is_card_number,
        score=0.6,
        supporting="amex card credit cvv debit mastercard visa carte karte kreditkarte tarjeta",
        always_reported=True,
    ),
    Recognizer(
        kind="phone",
        propose=make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        confirm=checksums.is_phone_number,
        score=0.6,
        supporting=_PHONE_CONTEXT_WORDS,
        always_reported=True,
    ),
    Recognizer(
        kind="iban",
        propose=_find_iban_candidates,
        confirm=checksums.is_iban,
        score=0.8,
        supporting="account bank iban transfer compte konto cuenta",
    ),
    Recognizer(
        kind="ipv6",
        propose=make_regex_finder(
            r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
        ),
        confirm=checksums.is_ipv6,
        score=0.6,
        supporting="address client host ip login server",
    ),
    Recognizer(
        kind="ssn",
        propose=make_regex_finder(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        confirm=checksums.is_social_security_number,
        score=0.5,
        supporting="security social ssn taxpayer",
    ),
    Recognizer(
        kind="local_phone",
        propose=make_regex_finder(
            r"(?<![\w+.-])\(?[0-9]{2,5}\)?(?:[ .-][0-9]{2,8}){1,4}(?![\w-])"
        ),
        confirm=checksums.is_phone_number,
        score=0.3,
        supporting=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="routing",
        propose=make_regex_finder(r"\b[0-9]{9}\b"),
        confirm=checksums.is_routing_number,
        score=0.3,
        supporting="aba bank routing wire",
    ),
    Recognizer(
        kind="health",
        propose=make_regex_finder(r"\b[0-9]{3}[ -]?[0-9]{3}[ -]?[0-9]{4}\b"),
        confirm=checksums.is_health_number,
        score=0.3,
        supporting="health hospital nhs patient",
    ),
)


def personal_data_in(
    text: str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> list[Span]:
    """Return the PII spans in `text`, sorted by kind (in `recognizers` order), then by start."""
    unconditional_spans, thresholded_spans = [], []
    for recognizer in recognizers:
        if recognizer.always_reported:
            unconditional_spans += recognizer.spans(text)
        else:
            thresholded_spans += (
                span for span in recognizer.spans(text) if span.score >= min_score
            )
    kinds = [recognizer.kind for recognizer in recognizers]
    spans = [
        *unconditional_spans,
        *drop_contained_spans(thresholded_spans, unconditional_spans),
    ]
    return sorted(spans, key=lambda span: (kinds.index(span.kind), span.start))


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return `doc_id` and the PII `spans` (`kind`, `start`, `end`, `score`) for every input row.

    Validated email addresses, IPv4 addresses, card numbers and international phone numbers are
    always reported, even when they overlap. Other spans are reported if they score at least
    `min_score` and are not contained in a longer span.

    Null or empty texts have no spans, and long texts are scanned in full, in linear time. Rows are
    processed independently, so null and duplicate IDs pass through. Empty input returns no rows.
    Other columns are ignored.
    """
    return find_spans(docs, _build_pii_scanner(recognizers, min_score))


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace the spans detected by `find_personal_data` with placeholders such as `[EMAIL]`."""
    return redact_spans(docs, _build_pii_scanner(recognizers, min_score))


def _build_pii_scanner(
    recognizers: Sequence[Recognizer], min_score: float
) -> SpanScanner:
    # Every built-in kind contains a digit, "@" or ":". Custom kinds may not, so skip the prefilter.
    prefilter_pattern = "[0-9@:]" if set(recognizers) <= set(RECOGNIZERS) else ""
    return SpanScanner(
        partial(personal_data_in, recognizers=recognizers, min_score=min_score),
        prefilter_pattern,
    )
