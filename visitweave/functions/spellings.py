"""Date and time format strings for parsing source data.

A format is a sequence of the tokens below. Any other character is matched literally:

    D, M, H, S      day, month or minute, hour, second, as one or two digits
    DD, MM, HH, SS  the same fields as exactly two digits
    Mon, Month      English month name, three-letter or full, case-insensitive
    Y, YY, YYYY     year as two or four digits, exactly two, or exactly four

For example, `D Month Y` matches `5 January 2024`, `DDMMYYYY` matches `05012024`, and `HHMM`
matches `0830`.
"""

import re
from collections.abc import Iterable, Mapping
from typing import NamedTuple

STANDARD_DATE_FORMATS = ("D/M/Y", "D-Mon-Y", "DMonY")
STANDARD_TIME_FORMATS = ("H:M:S",)
EXTRA_DATE_FORMATS = ("D-M-Y", "D.M.Y")

# English month names.
MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()


class DateTimeFormat(NamedTuple):
    """An anchored Java regex and the replacement that normalises a match to a standard format."""

    pattern: str
    standard: str


def _numeric_field_patterns(token: str, group_name: str) -> dict[str, str]:
    return {token: rf"(?<{group_name}>\d\d?)", 2 * token: rf"(?<{group_name}>\d\d)"}


_DATE_FIELD_PATTERNS = {
    **_numeric_field_patterns("D", "day"),
    **_numeric_field_patterns("M", "month"),
    "Mon": "(?<month>[A-Za-z]{3})",
    "Month": f"(?=(?<month>...))(?i:{'|'.join(MONTH_NAMES)})",
    "Y": r"(?<year>\d\d(?:\d\d)?)",
    "YY": r"(?<year>\d\d)",
    "YYYY": r"(?<year>\d{4})",
}
_TIME_FIELD_PATTERNS = (
    _numeric_field_patterns("H", "hour")
    | _numeric_field_patterns("M", "minute")
    | _numeric_field_patterns("S", "sec")
)


def date_spelling(name: str) -> DateTimeFormat:
    """Compile a date format string, which must contain exactly one day, month and year."""
    pattern, group_names = _build_pattern(name, _DATE_FIELD_PATTERNS)
    if group_names != ["day", "month", "year"]:
        raise ValueError(
            f"The date format {name!r} must have one day, one month and one year."
        )
    separator = "-" if "Mon" in name else "/"
    return DateTimeFormat(pattern, separator.join(["${day}", "${month}", "${year}"]))


def time_spelling(name: str) -> DateTimeFormat:
    """Compile a time format string. Seconds are optional and default to zero."""
    pattern, group_names = _build_pattern(name, _TIME_FIELD_PATTERNS)
    if group_names not in (["hour", "minute"], ["hour", "minute", "sec"]):
        raise ValueError(f"The time format {name!r} must have one hour and one minute.")
    return DateTimeFormat(
        pattern, "${hour}:${minute}:" + ("${sec}" if "sec" in group_names else "00")
    )


def tokenize_format(name: str, field_tokens: Iterable[str]) -> list[str]:
    """Split a format string into `field_tokens` and single literal characters."""
    return re.findall(
        "|".join([*sorted(field_tokens, key=len, reverse=True), "."]), name, re.DOTALL
    )


def _build_pattern(
    name: str, field_patterns: Mapping[str, str]
) -> tuple[str, list[str]]:
    """Return the regex for a format string and its sorted capture group names."""
    pattern = "".join(
        field_patterns.get(token) or re.escape(token)
        for token in tokenize_format(name, field_patterns)
    )
    return rf"\A{pattern}\z", sorted(re.findall(r"\(\?<(\w+)>", pattern))
