"""Detect credentials using known patterns and entropy thresholds."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import log2

from pyspark.sql import DataFrame

from visitweave.llm.entropy import window_entropies
from visitweave.llm.spans import (
    SpanScanner,
    Span,
    find_spans,
    drop_contained_spans,
    redact_spans,
)

# Patterns that are reported regardless of context, each with the minimum length of its capture group.
_KNOWN_SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
KNOWN_SECRET_KINDS = tuple(_KNOWN_SECRET_PATTERNS)
_CANDIDATE_CHARS = "A-Za-z0-9+/_-"
_LABEL_CHARS = 24


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet of `size` characters and the entropy (bits per character) that flags a window."""

    name: str
    signs: str
    size: int
    window: int
    min_bits: float


# Each threshold is below the entropy of nearly all random windows of its class.
CHARACTER_CLASSES = (
    CharacterClass("hex", "0-9A-Fa-f", size=16, window=24, min_bits=3.0),
    CharacterClass("base32", "A-Z2-7", size=32, window=20, min_bits=3.4),
    CharacterClass("base64", _CANDIDATE_CHARS, size=64, window=20, min_bits=3.7),
)


@dataclass(frozen=True)
class AllowList:
    """Rules for high-entropy strings that are not secrets.

    A candidate is allowed if it is in `values`, fully matches a regex in `shapes`, contains one of
    `fragments` (case-insensitive), or directly follows one of `labels`.
    """

    values: frozenset[str] = frozenset()
    shapes: tuple[str, ...] = (
        # Numbers and dates; UUIDs; identifiers and paths made of words; camelCase identifiers.
        r"[0-9+/_-]+",
        r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
        r"[+/_-]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9])[0-9]{0,7}+(?:[+/_-]++|$))++",
        r"[+/_-]*+(?:[A-Z]{0,5}+[a-z]{2,}+[0-9]{0,2}+[+/_-]*+)++[A-Z]{0,4}",
    )
    fragments: tuple[str, ...] = (
        "example",
        "placeholder",
        "xxxxxx",
        "abcdefgh",
        "0123456789",
    )
    labels: tuple[str, ...] = (
        "base64",
        "checksum",
        "commit",
        "digest",
        "etag",
        "md5",
        "sha[0-9]*",
    )

    def allows(self, candidate: re.Match[str]) -> bool:
        value = candidate.group()
        preceding_text = candidate.string[
            max(0, candidate.start() - _LABEL_CHARS) : candidate.start()
        ]
        return (
            value in self.values
            or any(re.fullmatch(pattern, value) for pattern in self.shapes)
            or any(fragment in value.lower() for fragment in self.fragments)
            or any(
                re.search(rf"(?i)\b{label}\W{{1,4}}$", preceding_text)
                for label in self.labels
            )
            or any(re.match(rf"(?i){label}-", value) for label in self.labels)
        )


@dataclass(frozen=True)
class SecretRules:
    """Entropy thresholds and allow-list for secret detection."""

    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: AllowList = AllowList()

    def secrets_in(self, text: str) -> list[Span]:
        """Return the secret spans in `text` sorted by start, with known patterns first on ties."""
        pattern_spans = [
            Span(kind, *match.span(), 1.0)
            for kind, (pattern, min_length) in _KNOWN_SECRET_PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match.group(1)) >= min_length
        ]
        entropy_spans = (
            span
            for candidate in re.finditer(self._candidate(), text)
            if not self.allow_list.allows(candidate)
            for span in self._random_runs(candidate)
        )
        return sorted(
            [*pattern_spans, *drop_contained_spans(entropy_spans, pattern_spans)],
            key=lambda span: span.start,
        )

    def scanner(self) -> SpanScanner:
        patterns = (pattern for pattern, _ in _KNOWN_SECRET_PATTERNS.values())
        return SpanScanner(self.secrets_in, "|".join([*patterns, self._candidate()]))

    def _candidate(self) -> str:
        min_window = min((char_class.window for char_class in self.classes), default=20)
        return f"[{_CANDIDATE_CHARS}]{{{min_window},}}"

    def _random_runs(self, candidate: re.Match[str]) -> Iterator[Span]:
        """Yield each character-class run with a high-entropy window, scored by its peak entropy."""
        offset = candidate.start()
        for char_class in self.classes:
            for run in re.finditer(
                f"[{char_class.signs}]{{{char_class.window},}}", candidate.group()
            ):
                max_entropy = max(window_entropies(run.group(), char_class.window))
                if max_entropy >= char_class.min_bits:
                    score = round(
                        min(
                            1.0,
                            max_entropy / log2(min(char_class.size, char_class.window)),
                        ),
                        3,
                    )
                    kind = f"entropy_{char_class.name}"
                    yield Span(kind, offset + run.start(), offset + run.end(), score)


def find_secrets(docs: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Return `doc_id` and the secret `spans` (`kind`, `start`, `end`, `score`) for every input row.

    Assignments to names like `password`, cloud access key ids and long lowercase hex strings are
    always reported. Any other long token is reported if it contains a window with high entropy for
    one of the character classes, unless it is allow-listed.

    Null or empty texts have no spans, and long texts are scanned in full, in linear time. Rows are
    processed independently, so null and duplicate ids pass through. Empty input returns no rows.
    Other columns are ignored.
    """
    return find_spans(docs, rules.scanner())


def redact_secrets(docs: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Replace the spans detected by `find_secrets` with placeholders such as `[HEX]`."""
    return redact_spans(docs, rules.scanner())
