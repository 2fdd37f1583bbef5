"""Detect the date and time formats used by a source.

Each distinct value is tested once against every candidate format. A value *matches* a format if it
fits its pattern, and *parses* if it is also a valid date or time. Values are aggregated by the
formats they match and parse with, so formats are selected from a summary whose size depends only on
the candidates.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from visitweave.functions.spellings import (
    EXTRA_DATE_FORMATS,
    STANDARD_DATE_FORMATS,
    STANDARD_TIME_FORMATS,
    date_spelling,
    time_spelling,
)
from visitweave.functions.text import cleaned
from visitweave.functions.times import parse_day_first, normalize_format
from visitweave.rules import DEFAULT_RULES, EncounterRules
from visitweave.schema import require_columns
from visitweave.storage import create_local_df

# Common formats: day-first, then year-first, then month-first. Earlier entries win ties.
CANDIDATE_DATE_FORMATS = (
    *STANDARD_DATE_FORMATS,
    *EXTRA_DATE_FORMATS,
    *("D Month Y", "D Mon Y", "DDMMYYYY"),
    *("YYYY-M-D", "YYYY/M/D", "YYYYMMDD"),
    *("M/D/Y", "M-D-Y", "Month D, Y", "Mon D, Y", "MMDDYYYY"),
)
CANDIDATE_TIME_FORMATS = (
    *STANDARD_TIME_FORMATS,
    "H:M",
    "HHMMSS",
    "HHMM",
    "H.M.S",
    "H.M",
)
MIN_SHARE = 0.001

_FORMAT_BUILDERS = {"arrival_date": date_spelling, "arrival_time": time_spelling}
_PLACEHOLDER_ARRIVAL = {"arrival_date": "1/1/2000", "arrival_time": "0:00:00"}
_REPORT_SCHEMA = (
    "column_name string, format string, shaped bigint, readable bigint, added bigint, "
    "choice int, rival string"
)


class _FormatMatchCount(NamedTuple):
    """The count of `rows` that match exactly the formats in `shapes` and parse with exactly `readers`."""

    shapes: list[str]
    readers: list[str]
    rows: int


class _FormatResult(NamedTuple):
    column_name: str
    format: str
    shaped: int
    readable: int
    added: int
    choice: int | None
    rival: str | None


def detect_formats(
    raw: DataFrame, rules: EncounterRules = DEFAULT_RULES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Greedily select formats for `arrival_date` and `arrival_time` by the additional rows they parse.

    The parser uses the first format whose pattern a value matches. `M/D/Y` therefore adds nothing
    after `D/M/Y`, and the two are never both selected. Missing values are excluded, and rows are
    not deduplicated.

    Args:
        rules: Their configured formats are also candidates, and win ties with the common formats.
        min_share: The minimum share of a column's values a format must add. Rarer ones are likely typos.

    Returns:
        One row per `column_name` and matched `format`, with the number of rows that match
        (`shaped`) and parse (`readable`), its position in the list (`choice`, null if not
        selected), and the rows it adds at that position or would add at the end (`added`). A
        `rival` is another format that also parses all those rows, making the choice ambiguous, for
        example when no day is above 12.
    """
    require_columns(raw, _FORMAT_BUILDERS, "the episodes")
    results = []
    for column, configured, common in zip(
        _FORMAT_BUILDERS,
        rules.formats,
        (CANDIDATE_DATE_FORMATS, CANDIDATE_TIME_FORMATS),
    ):
        candidates = list(dict.fromkeys([*configured, *common]))
        results += _rank_formats(
            column,
            _count_format_matches(raw, column, candidates),
            candidates,
            min_share,
        )
    columns = {
        name: [getattr(result, name) for result in results]
        for name in _FormatResult._fields
    }
    return create_local_df(raw.sparkSession, _REPORT_SCHEMA, **columns)


def _count_format_matches(
    raw: DataFrame, column: str, candidates: Sequence[str]
) -> list[_FormatMatchCount]:
    def try_format(fmt: str) -> Column:
        normalized = normalize_format(col("text"), [_FORMAT_BUILDERS[column](fmt)])
        return struct(lit(fmt).alias("format"), normalized.alias("standard"))

    def collect_formats(result_column: str) -> Column:
        return sort_array(
            collect_list(when(col(result_column).isNotNull(), col("format")))
        )

    value_counts = (
        raw.select(col(column).cast("string").alias("value")).groupBy("value").count()
    )
    cleaned_values = value_counts.withColumn("text", cleaned("value")).dropna(
        subset="text"
    )
    attempts = cleaned_values.select(
        "value", "count", inline(array(*map(try_format, candidates)))
    )
    arrival_columns = {
        name: lit(text) for name, text in _PLACEHOLDER_ARRIVAL.items()
    } | {column: attempts.standard}
    parsed = parse_day_first(
        attempts.withColumns(arrival_columns), *_FORMAT_BUILDERS, "moment"
    )
    formats_by_value = parsed.groupBy("value", "count").agg(
        collect_formats("standard").alias("shapes"),
        collect_formats("moment").alias("readers"),
    )
    return [
        _FormatMatchCount(*row)
        for row in formats_by_value.groupBy("shapes", "readers").sum("count").collect()
    ]


def _rank_formats(
    column: str,
    summary: Sequence[_FormatMatchCount],
    candidates: Sequence[str],
    min_share: float,
) -> Iterator[_FormatResult]:
    def count_parsed(groups: Sequence[_FormatMatchCount], *formats: str) -> int:
        return sum(group.rows for group in groups if set(formats) <= set(group.readers))

    match_counts = {
        fmt: sum(group.rows for group in summary if fmt in group.shapes)
        for fmt in candidates
    }
    remaining = [fmt for fmt in candidates if match_counts[fmt]]
    min_rows = max(1, min_share * sum(group.rows for group in summary))
    unmatched = summary
    for rank in range(1, len(remaining) + 1):
        best = max(remaining, key=lambda fmt: count_parsed(unmatched, fmt))
        remaining.remove(best)
        added, choice, alternative = count_parsed(unmatched, best), None, None
        if added >= min_rows:
            choice = rank
            alternative = next(
                (
                    fmt
                    for fmt in remaining
                    if count_parsed(unmatched, best, fmt) == added
                ),
                None,
            )
            unmatched = [group for group in unmatched if best not in group.shapes]
        yield _FormatResult(
            column,
            best,
            match_counts[best],
            count_parsed(summary, best),
            added,
            choice,
            alternative,
        )
