"""Parsing, formatting and arithmetic for wall-clock timestamps.

Hospitals record local time without a zone. Everything here stays in `timestamp_ntz`, so neither
the session's time zone nor daylight saving can shift a visit or change the length of a day.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    dayofmonth,
    expr,
    get,
    hour,
    initcap,
    left,
    lit,
    lpad,
    minute,
    month,
    regexp_replace,
    right,
    second,
    when,
)

from visitweave.functions.spellings import (
    MONTH_NAMES,
    STANDARD_DATE_FORMATS,
    STANDARD_TIME_FORMATS,
    DateTimeFormat,
    date_spelling,
    tokenize_format,
    time_spelling,
)
from visitweave.functions.text import trim_column
from visitweave.rules import SECONDS_PER_HOUR

# D/M/Y, D-Mon-Y or DMonY, with a year of two or four digits; and H:M:S.
_DATE_PATTERN = r"^\d\d?(?:/\d\d?/|-[A-Za-z]{3}-|[A-Za-z]{3})\d\d(?:\d\d)?\z"
_TIME_PATTERN = r"^\d\d?:\d\d?:\d\d?\z"
_SHORT_MONTHS = ",".join(name[:3] for name in MONTH_NAMES)
# Two-digit years at or above this value are parsed as 19xx.
_CENTURY_PIVOT_YEAR = "69"

# A single regex match validates the format. With the day padded to two digits, each field is at a
# known offset, and casting the ISO string rejects invalid dates and times.
_PARSE_SQL = f"""
    CASE WHEN _date RLIKE r'{_DATE_PATTERN}' AND _time RLIKE r'{_TIME_PATTERN}' THEN
        try_cast(concat(
            CASE WHEN substr(_date, -3, 1) BETWEEN '0' AND '9' THEN substr(_date, -4, 2)
                 WHEN substr(_date, -2) >= '{_CENTURY_PIVOT_YEAR}' THEN '19'
                 ELSE '20' END,
            substr(_date, -2), '-',
            CASE WHEN contains(_date, '/') THEN substring_index(substr(_padded, 4, 2), '/', 1)
                 ELSE string(find_in_set(
                     lower(substr(_padded, if(contains(_date, '-'), 4, 3), 3)), '{_SHORT_MONTHS}'))
                 END, '-',
            substr(_padded, 1, 2), ' ', _time
        ) AS timestamp_ntz)
    END
"""
_PAD_DAY_SQL = "if(substr(_date, 2, 1) BETWEEN '0' AND '9', _date, concat('0', _date))"


def normalize_format(text: Column, formats: Iterable[DateTimeFormat]) -> Column:
    """Rewrite `text` to a standard format using the first match in `formats`; null if none."""
    return coalesce(
        *(
            when(text.rlike(pattern), regexp_replace(text, pattern, replacement))
            for pattern, replacement in formats
        )
    )


def parse_day_first(
    df: DataFrame,
    date_column: str,
    time_column: str,
    output_column: str,
    date_formats: Sequence[str] = STANDARD_DATE_FORMATS,
    time_formats: Sequence[str] = STANDARD_TIME_FORMATS,
) -> DataFrame:
    """Parse date and time strings into a timestamp in `output_column`; null if unparseable.

    By default it accepts `05/01/2024`, `5/1/24`, `5-Jan-2024` and `05JAN2024`, with `08:30:00` or
    `8:30:00`. Other formats (see the `spellings` module) are normalized to these first.
    """
    date = trim_column(date_column)
    time = trim_column(time_column)
    if tuple(date_formats) != STANDARD_DATE_FORMATS:
        date = normalize_format(date, map(date_spelling, date_formats))
    if tuple(time_formats) != STANDARD_TIME_FORMATS:
        time = normalize_format(time, map(time_spelling, time_formats))
    temp_columns = {"_date": date, "_time": time}
    return (
        df.withColumns(temp_columns)
        .withColumn("_padded", expr(_PAD_DAY_SQL))
        .withColumn(output_column, expr(_PARSE_SQL))
        .drop(*temp_columns, "_padded")
    )


def format_date(timestamp: Column, fmt: str) -> Column:
    """Format the date part of `timestamp` using a format from the `spellings` module."""
    year = lpad(F.year(timestamp).cast("string"), 4, "0")
    month_name = initcap(get(lit(MONTH_NAMES), month(timestamp) - 1))
    fields = _zero_padded_fields("D", dayofmonth(timestamp)) | _zero_padded_fields(
        "M", month(timestamp)
    )
    fields |= {"Mon": left(month_name, lit(3)), "Month": month_name}
    return _render_format(
        fmt, fields | {"Y": year, "YY": right(year, lit(2)), "YYYY": year}
    )


def format_time(timestamp: Column, fmt: str) -> Column:
    """Format the time part of `timestamp` using a format from the `spellings` module."""
    fields = _zero_padded_fields("H", hour(timestamp)) | _zero_padded_fields(
        "M", minute(timestamp)
    )
    return _render_format(fmt, fields | _zero_padded_fields("S", second(timestamp)))


def _zero_padded_fields(letter: str, number: Column) -> dict[str, Column]:
    return dict.fromkeys((letter, 2 * letter), lpad(number.cast("string"), 2, "0"))


def _render_format(fmt: str, fields: Mapping[str, Column]) -> Column:
    return concat(
        *(fields.get(token, lit(token)) for token in tokenize_format(fmt, fields))
    )


def timestamp_ntz_literal(value: object) -> Column:
    """Build a `timestamp_ntz` literal from a date, a datetime or an ISO string."""
    return lit(str(value)).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the number of wall-clock seconds since 1970-01-01."""
    return seconds_between(timestamp_ntz_literal("1970-01-01"), timestamp)


def add_seconds(timestamp: Column, seconds: Column | int) -> Column:
    """Add `seconds` to a wall-clock timestamp."""
    return timestamp + lit(seconds).cast("interval second")


def seconds_to_hours(seconds: Column) -> Column:
    """Convert seconds to fractional hours."""
    return seconds / SECONDS_PER_HOUR
