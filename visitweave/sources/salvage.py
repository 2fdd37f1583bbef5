"""Repair CSV lines that would be rejected, so their visits can still be grouped into encounters.

Each repair that applies to an invalid line produces a candidate parse:

    separator        the delimiter is a semicolon, tab or pipe instead of a comma
    stray_quote      a field starts or ends with an unmatched quote
    record_number    the record number is corrupt, such as `4.1E+10`, and is cleared
    unquoted_note    unquoted commas in the free-text diagnosis created extra fields
    surplus_fields   extra fields trail the record, and are dropped
    cut_short        the line is truncated after the grouping columns; its last field is dropped

`separator` and `record_number` preserve field positions. The others infer the field alignment, so
they are confirmed only if every value matches a *pattern* that is common for its column in the
valid lines, such as `9/9/9` for a date or `a9` for a facility. A line is repaired if all confirmed
candidates agree. Patient numbers are never inferred.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_repeat,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    greatest,
    lit,
    posexplode,
    regexp_replace,
    struct,
    transform,
    when,
)

from visitweave.functions.clinical import holds
from visitweave.functions.csv_text import (
    clean_names,
    join_fields,
    split_line,
    split_loosely,
    without_order_mark,
)
from visitweave.functions.text import clean_text_array
from visitweave.operators.skew import salted_join
from visitweave.schema import GROUPING_COLUMNS, resolve_source_columns
from visitweave.sources.extracts import (
    ACCEPTED,
    DEFAULT_READ_OPTIONS,
    Reading,
    detect_file_layouts,
    get_header_lines,
    classify_lines,
)
from visitweave.storage import materialize_to_parquet

ALTERNATE_DELIMITERS = (";", "\t", "|")
# A pattern is common if it matches at least one in this many non-null values of its column.
COMMON_PATTERN_ONE_IN = 1000

_FREE_TEXT_COLUMN = "text_dx"
_UNAMBIGUOUS_REPAIRS = ("separator", "record_number")
_PPN_HEADER_PATTERN = r"(?i)\A\W*ppn\W*\z"
_LINE_COLUMNS = ("line_id", "file_name", "line_text")
_LOG_COLUMNS = (*_LINE_COLUMNS, "fault", "outcome", "repair", "mended_text")


class SalvageResult(NamedTuple):
    """The repaired lines and the repair log.

    Attributes:
        lines: Every line with its original id, using the repaired text where available.
        log: Each invalid line or header as received, with its `fault` (a `parse_lines` status)
            and its `outcome`. Rows with the outcome `mended` have a `repair` and a
            `mended_text`. The other outcomes are `ambiguous` (confirmed candidates disagree),
            `unconfirmed` (no candidate was confirmed), `repeated_header` and `no_repair`.
    """

    lines: DataFrame
    log: DataFrame


def salvage_lines(
    lines: DataFrame, options: Reading = DEFAULT_READ_OPTIONS
) -> SalvageResult:
    """Repair file headers, then repair the data lines that fail validation against them.

    Valid lines are never modified. Lines under an unrepairable header are skipped and remain
    rejected. Only invalid lines and distinct value patterns are shuffled to find the repairs.
    """
    headers = materialize_to_parquet(
        _validate_and_repair_headers(lines, options), "headers"
    )
    layouts = detect_file_layouts(_apply_repairs(headers), options)
    classified = classify_lines(lines.select(*_LINE_COLUMNS), layouts, options)
    # The explode stops Spark from re-splitting each line for every filter predicate below.
    parse_result = explode(array(struct("status", "fields")))
    classified = classified.where("complete").select(
        *_LINE_COLUMNS, "places", "header_fields", parse_result
    )
    classified = classified.select("*", "col.*").drop("col")
    is_valid = col("status") == ACCEPTED

    is_header = holds(options.field("ppn").rlike(_PPN_HEADER_PATTERN))
    invalid_lines = (
        classified.where(~is_valid).withColumn("is_heading", is_header).drop("fields")
    )
    invalid_lines = materialize_to_parquet(
        invalid_lines.withColumnRenamed("status", "fault"), "damaged-lines"
    )
    candidates = materialize_to_parquet(
        _build_repair_candidates(invalid_lines, options), "proposed-repairs"
    )
    selected_repairs = _select_repairs(
        candidates, _find_common_patterns(classified.where(is_valid), options)
    )

    default_outcome = when(col("is_heading"), "repeated_header").otherwise("no_repair")
    line_log = invalid_lines.join(selected_repairs, "line_id", "left")
    line_log = line_log.withColumn("outcome", coalesce("outcome", default_outcome))
    log = line_log.select(*_LOG_COLUMNS).union(
        headers.dropna(subset="fault").select(*_LOG_COLUMNS)
    )
    log = materialize_to_parquet(log, "salvage-log")
    repaired = log.select("line_id", "mended_text").dropna()
    return SalvageResult(
        _apply_repairs(lines.select(*_LINE_COLUMNS).join(repaired, "line_id", "left")),
        log,
    )


def _apply_repairs(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line_text", coalesce("mended_text", "line_text")).select(
        *_LINE_COLUMNS
    )


def _candidate_struct(repair: str, fields: Column) -> Column:
    return struct(lit(repair).alias("repair"), fields.alias("fields"))


def _alternate_split_candidates(text: Column) -> list[Column]:
    lenient_fields = when(split_line(text).isNull(), split_loosely(text))
    delimiter_candidates = (
        _candidate_struct("separator", split_line(text, sep))
        for sep in ALTERNATE_DELIMITERS
    )
    return [*delimiter_candidates, _candidate_struct("stray_quote", lenient_fields)]


def _validate_and_repair_headers(lines: DataFrame, options: Reading) -> DataFrame:
    """Return every header in the log schema. A repair must recover all required column names."""

    def has_required_columns(fields: Column) -> Column:
        missing = array_except(lit(options.required), clean_names(fields))
        return holds(array_size(missing) == 0)

    text = without_order_mark(col("line_text"))
    selected = col("mend")
    valid_candidates = F.filter(
        array(_alternate_split_candidates(text)),
        lambda c: has_required_columns(c.fields),
    )
    return (
        get_header_lines(lines)
        .withColumn(
            "fault", when(~has_required_columns(split_line(text)), "bad_header")
        )
        .withColumn("mend", when(col("fault").isNotNull(), get(valid_candidates, 0)))
        .withColumn("outcome", when(selected.isNull(), "no_repair").otherwise("mended"))
        .withColumns(
            {"repair": selected.repair, "mended_text": join_fields(selected.fields)}
        )
        .select(*_LOG_COLUMNS)
    )


def _realignment_candidates(options: Reading) -> list[Column]:
    """Build repair candidates for a line that splits into `fields` but fails validation."""
    fields = col("fields")
    header_size = col("header_fields")
    note_index = options.place(_FREE_TEXT_COLUMN)
    num_extra = array_size(fields) - header_size
    num_intact = array_size(fields) - 1
    recnum_index = options.place("project_recnum")
    last_grouping_index = greatest(
        *map(options.place, resolve_source_columns(GROUPING_COLUMNS, options.mappings))
    )

    with_blank_recnum = transform(
        fields, lambda field, i: when(i == recnum_index, "").otherwise(field)
    )
    with_merged_note = concat(
        F.slice(fields, 1, note_index),
        array(array_join(F.slice(fields, note_index + 1, num_extra + 1), ",")),
        F.slice(fields, note_index + num_extra + 2, header_size),
    )
    padded = concat(
        F.slice(fields, 1, num_intact), array_repeat(lit(""), header_size - num_intact)
    )
    return [
        _candidate_struct("record_number", when(num_extra == 0, with_blank_recnum)),
        _candidate_struct(
            "unquoted_note", when((num_extra > 0) & (note_index >= 0), with_merged_note)
        ),
        _candidate_struct(
            "surplus_fields", when(num_extra > 0, F.slice(fields, 1, header_size))
        ),
        _candidate_struct(
            "cut_short",
            when((num_extra < 0) & (last_grouping_index < num_intact), padded),
        ),
    ]


def _build_repair_candidates(invalid_lines: DataFrame, options: Reading) -> DataFrame:
    """Return each candidate that passes validation, with its `rank`, repaired text and `values`."""
    text = col("line_text")
    candidates = posexplode(
        array(*_alternate_split_candidates(text), *_realignment_candidates(options))
    )
    repaired_columns = {
        "mended_text": join_fields(col("fields")),
        "fields": clean_text_array("fields"),
    }
    return (
        invalid_lines.withColumn("fields", split_line(text))
        .select(
            "line_id", "places", "header_fields", candidates.alias("rank", "reading")
        )
        .where(array_size("reading.fields") == col("header_fields"))
        .select("line_id", "places", "rank", "reading.*")
        .withColumns(repaired_columns)
        .where(~options.has_bad_number())
        .select(
            "line_id",
            "rank",
            "repair",
            "mended_text",
            _ordered_values(options).alias("values"),
        )
    )


def _ordered_values(options: Reading) -> Column:
    """Return a line's values in canonical order, excluding free text, which has no set pattern."""
    return array(
        *(options.field(name) for name in options.columns if name != _FREE_TEXT_COLUMN)
    )


def _value_patterns(values: Column) -> Column:
    def to_pattern(value: Column) -> Column:
        return regexp_replace(regexp_replace(value, "[0-9]+", "9"), "[A-Za-z]+", "a")

    return transform(values, to_pattern).alias("shapes")


def _find_common_patterns(valid_lines: DataFrame, options: Reading) -> DataFrame:
    """Return the common value patterns (`shape`) per `column_no` across all valid lines."""
    cells = valid_lines.select(
        posexplode(_value_patterns(_ordered_values(options))).alias(
            "column_no", "shape"
        )
    )
    counts = materialize_to_parquet(
        cells.dropna().groupBy("column_no", "shape").count(), "shapes"
    )
    # The totals have one row per column, so they are always small enough to broadcast.
    totals = broadcast(counts.groupBy("column_no").agg(F.sum("count").alias("filled")))
    common = counts.join(totals, "column_no").where(
        col("count") * COMMON_PATTERN_ONE_IN >= col("filled")
    )
    return common.select("column_no", "shape")


def _select_repairs(candidates: DataFrame, common_patterns: DataFrame) -> DataFrame:
    """Return each line's `outcome`, with its first confirmed candidate if all of those agree."""
    heuristic_candidates = candidates.where(~col("repair").isin(*_UNAMBIGUOUS_REPAIRS))
    patterns = posexplode(_value_patterns(col("values"))).alias("column_no", "shape")
    cells = heuristic_candidates.select("line_id", "rank", patterns).dropna()
    unmatched = salted_join(
        cells, common_patterns, ["column_no", "shape"], "left_anti", spread_by="line_id"
    )
    unconfirmed_ranks = unmatched.groupBy("line_id").agg(
        collect_set("rank").alias("doubted")
    )

    is_confirmed = ~holds(array_contains("doubted", col("rank")))
    confirmed_values = when(is_confirmed, col("values"))
    all_agree = F.min(confirmed_values) == F.max(confirmed_values)
    outcome = (
        when(all_agree, "mended").when(~all_agree, "ambiguous").otherwise("unconfirmed")
    )
    first_confirmed = F.min(when(is_confirmed, struct("rank", "repair", "mended_text")))
    return (
        candidates.join(unconfirmed_ranks, "line_id", "left")
        .groupBy("line_id")
        .agg(outcome.alias("outcome"), when(all_agree, first_confirmed).alias("chosen"))
        .select("line_id", "outcome", "chosen.repair", "chosen.mended_text")
    )
