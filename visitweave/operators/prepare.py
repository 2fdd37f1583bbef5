"""Prepare episodes from raw visits: clean, parse, deduplicate and decode."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when

from visitweave.functions.text import PackedText
from visitweave.functions.times import parse_day_first
from visitweave.operators.lookups import Lookups
from visitweave.rules import DEFAULT_RULES, EncounterRules
from visitweave.schema import (
    ENCOUNTER_FIELDS,
    EPISODE_COLUMNS,
    NUMBER_TYPES,
    REQUIRED_COLUMNS,
    CodedColumn,
    resolve_coded_columns,
    resolve_source_columns,
    require_columns,
)

# Deduplication key: rows with equal values in these columns, including nulls, are the same visit.
VISIT_KEY = ("ppn", "arrival_dtg")


def parse_arrival(df: DataFrame, rules: EncounterRules = DEFAULT_RULES) -> DataFrame:
    """Add `arrival_dtg`, which is null if the date or time can't be parsed."""
    input_columns = ("arrival_date", "arrival_time")
    return parse_day_first(df, *input_columns, "arrival_dtg", *rules.formats)


def is_valid() -> Column:
    """Return whether an episode has the patient ID and arrival time needed for an encounter."""
    return col("ppn").isNotNull() & col("arrival_dtg").isNotNull()


def filter_valid_arrivals(df: DataFrame) -> DataFrame:
    """Keep the rows whose arrival time was parsed successfully."""
    # Spark would push a plain filter below the parsing step and parse every row twice. The
    # generator blocks that predicate pushdown.
    parsed_df = df.withColumn("arrival_dtg", explode(array("arrival_dtg")))
    return parsed_df.where(col("arrival_dtg").isNotNull())


def filter_valid_episodes(df: DataFrame) -> DataFrame:
    """Keep the rows with a patient ID and a successfully parsed arrival time."""
    return filter_valid_arrivals(df.where(col("ppn").isNotNull()))


def cast_codes_to_string(
    df: DataFrame, mappings: Sequence[CodedColumn] = ()
) -> DataFrame:
    """Cast diagnosis and other code columns to string, in case a source stored them as numbers."""
    string_columns = {*EPISODE_COLUMNS, *(mapping.code for mapping in mappings)} - set(
        NUMBER_TYPES
    )
    return df.withColumns(
        {
            name: col(name).cast("string")
            for name, dtype in df.dtypes
            if name in string_columns and dtype != "string"
        }
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row in the given order.

    Spark also applies the rank limit before the shuffle, so even a heavily duplicated key shuffles
    only one row per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")


def dedupe_episodes(df: DataFrame) -> DataFrame:
    """Deduplicate by patient and arrival time, keeping the first record in file order."""
    return first_per_key(df, VISIT_KEY, "source_row")


def with_source_row(raw_df: DataFrame) -> DataFrame:
    """Add `source_row` (file order) to a merged or rewound table; return other tables unchanged.

    Stored rows use their `origin_row`. Updates are numbered after the last stored row, in
    `origin_row` order.
    """
    if "source_row" in raw_df.columns or not {"origin", "origin_row"} <= set(
        raw_df.columns
    ):
        return raw_df
    is_update = col("origin") == "update"
    origin_row = col("origin_row")
    offset = raw_df.agg(
        F.max(when(~is_update, origin_row)) + 1 - F.min(when(is_update, origin_row))
    ).first()[0]
    return raw_df.select(
        when(is_update, origin_row + (offset or 0))
        .otherwise(origin_row)
        .alias("source_row"),
        "*",
    )


def parse_episodes(
    raw_df: DataFrame,
    rules: EncounterRules = DEFAULT_RULES,
    mappings: Sequence[CodedColumn] = (),
) -> DataFrame:
    """Validate the required columns and parse the arrival time. Extra columns pass through.

    Derived columns from a previous run are dropped, so that saved output can be regrouped.
    """
    raw_df = with_source_row(raw_df)
    mappings = resolve_coded_columns(mappings)
    code_columns, _, label_columns = zip(*mappings)
    required_columns = dict.fromkeys(
        [
            "source_row",
            *resolve_source_columns(REQUIRED_COLUMNS, mappings),
            *code_columns,
        ]
    )
    require_columns(raw_df, required_columns, "the episodes")
    source_df = raw_df.drop("arrival_dtg", *label_columns, *ENCOUNTER_FIELDS)
    return parse_arrival(cast_codes_to_string(source_df, mappings), rules)


def prepare_episodes(
    raw_df: DataFrame, lookups: Lookups, rules: EncounterRules = DEFAULT_RULES
) -> DataFrame:
    """Return cleaned, deduplicated episodes with `arrival_dtg` and all label columns.

    Labels are joined last, so that short codes are shuffled instead of long label strings.
    """
    packed_text = PackedText(parse_episodes(raw_df, rules, lookups.mappings))
    return lookups.decode(packed_text.unpack(dedupe_episodes(packed_text.rows)))
