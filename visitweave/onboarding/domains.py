"""Infer which code list each column uses.

Value counts for all columns are computed in one pass, and only these counts are joined to the code
lists. Many lists use the same small integers, so containing a column's values isn't enough: the
values must also cover the list's codes, or the list's name must be similar to the column's.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    inline,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    size,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, StringType

from visitweave.functions.text import cleaned, normalize_numeric_code, quoted
from visitweave.operators.lookups import Lookups
from visitweave.schema import NUMBER_TYPES
from visitweave.storage import materialize_to_parquet

NAME_TOKEN_PATTERN = "[a-z0-9]+"
_NON_CODE_COLUMNS = (
    "source_row",
    "origin",
    "origin_row",
    "arrival_date",
    "arrival_time",
    *NUMBER_TYPES,
)


def match_code_domains(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """Rank, for each string or integer column, the code lists that contain any of its values.

    Candidates are all dictionary domains, mapped or not, plus the facility list. `03` and `3.0`
    match `3`. Missing values and null codes are excluded, and rows are not deduplicated.

    Returns:
        One row per `column_name` and `lookup_name`, with counts of the column's non-missing rows
        (`filled`), matching rows (`listed`) and exact matches (`listed_exactly`); the list's `codes`
        and `used_codes` counts; the Jaccard similarity of the names' tokens (`name_likeness`); and
        a `fit` score from 0 to 1, the match rate times the mean of code coverage and name
        similarity. `place` is the rank within the column, with 1 the best and ties broken by name.
    """
    codes = lookups.listed_codes().withColumn("number", normalize_numeric_code("code"))
    max_code_length = codes.agg(F.max(length("code"))).first()[0] or 0
    value_counts = materialize_to_parquet(
        _count_column_values(raw, max_code_length), "column-values"
    )
    matches = (
        value_counts.withColumn("number", normalize_numeric_code("value"))
        .join(codes, "number")
        .groupBy("column_name", "lookup_name", "number", "value", "rows")
        .agg(bool_or(col("value") == col("code")).alias("is_exact"))
        .groupBy("column_name", "lookup_name")
        .agg(
            F.sum("rows").alias("listed"),
            F.sum(when(col("is_exact"), col("rows")).otherwise(0)).alias(
                "listed_exactly"
            ),
            count_distinct("number").alias("used_codes"),
        )
    )
    non_null_counts = value_counts.groupBy("column_name").agg(
        F.sum("rows").alias("filled")
    )
    lookup_sizes = codes.groupBy("lookup_name").agg(
        count_distinct("number").alias("codes")
    )
    code_coverage = col("used_codes") / col("codes")
    fit_score = (
        col("listed") / col("filled") * (code_coverage + col("name_likeness")) / 2
    )
    rank_window = Window.partitionBy("column_name").orderBy(desc("fit"), "lookup_name")
    count_columns = ("filled", "listed", "listed_exactly", "codes", "used_codes")
    return (
        matches.join(non_null_counts, "column_name")
        .join(lookup_sizes, "lookup_name")
        .select(
            "column_name",
            "lookup_name",
            *count_columns,
            _name_similarity().alias("name_likeness")
        )
        .withColumn("fit", fit_score)
        .withColumn("place", row_number().over(rank_window).cast("bigint"))
    )


def _count_column_values(raw: DataFrame, max_code_length: int) -> DataFrame:
    """Count `rows` per `column_name` and `value`, grouping values that can't be codes under null.

    This keeps high-cardinality free text out of the shuffle.
    """
    column_structs = [
        struct(
            lit(field.name).alias("column_name"),
            col(quoted(field.name)).cast("string").alias("value"),
        )
        for field in raw.schema
        if isinstance(field.dataType, StringType | IntegralType)
        and field.name not in _NON_CODE_COLUMNS
    ]
    if not column_structs:
        raise ValueError("The episodes have no column that could hold codes.")
    unpivoted = raw.select(inline(array(*column_structs))).withColumn(
        "value", cleaned("value")
    )
    is_candidate_code = (length("value") <= max_code_length) | left(
        "value", lit(1)
    ).between("0", "9")
    return (
        unpivoted.dropna(subset="value")
        .groupBy("column_name", when(is_candidate_code, col("value")).alias("value"))
        .agg(count("*").alias("rows"))
    )


def _name_similarity() -> Column:
    column_tokens, lookup_tokens = (
        regexp_extract_all(lower(name), lit(NAME_TOKEN_PATTERN), 0)
        for name in ("column_name", "lookup_name")
    )
    union_size = greatest(size(array_union(column_tokens, lookup_tokens)), lit(1))
    return size(array_intersect(column_tokens, lookup_tokens)) / union_size
