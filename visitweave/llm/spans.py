"""Detect and redact text spans across a corpus."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from visitweave.llm.frames import select_id_and_text

_SPANS_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("score", pa.float64()),
        ]
    )
)


class Span(NamedTuple):
    """A match over the code point range `[start, end)`, with a score from 0 to 1."""

    kind: str
    start: int
    end: int
    score: float


class SpanScanner(NamedTuple):
    """A span detector and an RE2 prefilter (`clue`) that must match every text containing a span.

    The prefilter runs over whole batches in linear time, so most texts are never converted to
    Python strings.
    """

    find: Callable[[str], list[Span]]
    clue: str

    def findings(self, texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
        """Yield the row index, text and spans for each text with at least one span."""
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, self.clue)
        ).to_pylist():
            text = texts[row].as_py()
            if spans := self.find(text):
                yield row, text, spans


def find_spans(docs: DataFrame, scanner: SpanScanner) -> DataFrame:
    """Return `doc_id` and a `spans` array for every input row, in one pass without a shuffle."""

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def scan_texts(texts: pa.Array) -> pa.Array:
        spans_by_row = {row: spans for row, _, spans in scanner.findings(texts)}
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], _SPANS_TYPE
        )

    return select_id_and_text(docs).select("doc_id", scan_texts("text").alias("spans"))


def redact_spans(docs: DataFrame, scanner: SpanScanner) -> DataFrame:
    """Replace each span in the `text` column with its kind in brackets. Null texts stay null."""

    @arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        redacted_by_row = {
            row: redact(text, spans) for row, text, spans in scanner.findings(texts)
        }
        replacements = pa.array(
            [redacted_by_row.get(row) for row in range(len(texts))], texts.type
        )
        return pc.coalesce(replacements, texts)

    return docs.withColumn("text", redact_texts(col("text").cast("string")))


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with its kind, e.g. `[EMAIL]`. Overlapping spans merge into the first."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def drop_contained_spans(
    spans: Iterable[Span], existing_spans: Iterable[Span]
) -> Iterator[Span]:
    """Yield `spans` in start order, skipping any contained in another span from either input."""
    tagged_spans = [
        *((span, False) for span in existing_spans),
        *((span, True) for span in spans),
    ]
    max_end = 0
    for span, is_new in sorted(
        tagged_spans, key=lambda entry: (entry[0].start, -entry[0].end)
    ):
        if is_new and span.end > max_end:
            yield span
        max_end = max(max_end, span.end)
