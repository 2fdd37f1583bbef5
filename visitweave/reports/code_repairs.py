"""Fuzzy matching to suggest corrections for codes that are missing from the lookup tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    flatten,
    length,
    levenshtein,
    lit,
    min_by,
    overlay,
    regexp_replace,
    sequence,
    struct,
    transform,
    upper,
)

from visitweave.operators.skew import PAIRING_ROWS, find_hot_keys, salted_join
from visitweave.reports.quality import explode_codes
from visitweave.storage import checkpoint
from visitweave.visits import Visits


def suggest_code_repairs(visits: Visits, max_edits: int = 1) -> DataFrame:
    """Suggest the closest labelled code for each code that is missing from its lookup table.

    Codes are upper-cased, and numeric codes lose leading zeros and an all-zero decimal part.
    Matching uses the symmetric delete algorithm: two strings within `max_edits` edits become equal
    after deleting at most that many characters from each. Joining on these deletion variants
    avoids comparing each unknown code with the whole lookup table. Ties in edit distance go to the
    most frequent code, then to the smallest.

    Returns:
        One row per `column_name` and unknown `code`, with its `episodes` count, the
        `suggested_code` and `suggested_label`, the edit distance as `edits`, and the number of
        `candidates` at that distance. A repair is only safe if there is exactly one candidate. The
        suggestion is null if there are none.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative.")
    column_key = ["column_name", "lookup_name"]
    lookup_key = ["lookup_name", "code"]
    code_counts = (
        explode_codes(visits)
        .groupBy(*column_key, "code")
        .agg(count("*").alias("episodes"))
    )
    code_counts = checkpoint(code_counts)
    labels = visits.lookups.labels()
    unknown_codes = code_counts.join(labels, lookup_key, "left_anti")
    frequencies = code_counts.groupBy(*lookup_key).agg(F.sum("episodes").alias("uses"))
    known_codes = labels.dropna().join(frequencies, lookup_key, "left")
    known_codes = known_codes.select(
        "lookup_name",
        col("code").alias("suggested_code"),
        col("code_label").alias("suggested_label"),
        coalesce("uses", lit(0)).alias("uses"),
        _normalize_code("code").alias("meant"),
    )
    max_code_length = known_codes.agg(F.max(length("meant"))).first()[0] or 0
    unknown_variants = (
        unknown_codes.withColumn("typed", _normalize_code("code"))
        .where(length("typed") <= max_code_length + max_edits)
        .withColumn("variant", explode(_deletion_variants(col("typed"), max_edits)))
    )
    known_variants = known_codes.withColumn(
        "variant", explode(_deletion_variants(col("meant"), max_edits))
    )

    join_key = ["lookup_name", "variant"]
    hot_keys = find_hot_keys(unknown_variants, join_key, PAIRING_ROWS)
    candidates = salted_join(
        unknown_variants, known_variants, join_key, spread_by="code", hot=hot_keys
    )
    suggestion = struct("suggested_code", "suggested_label")
    best_matches = (
        candidates.withColumn("edits", levenshtein("typed", "meant"))
        .where(col("edits") <= max_edits)
        .groupBy(*column_key, "code", "edits")
        .agg(
            min_by(suggestion, struct(-col("uses"), "suggested_code")).alias("best"),
            count_distinct("suggested_code").alias("candidates"),
        )
        .groupBy(*column_key, "code")
        .agg(min_by(struct("best.*", "edits", "candidates"), "edits").alias("repair"))
    )
    repairs = unknown_codes.join(best_matches, [*column_key, "code"], "left")
    return repairs.select("column_name", "code", "episodes", "repair.*").fillna(
        {"candidates": 0}
    )


def _normalize_code(code_col: str) -> Column:
    return regexp_replace(upper(code_col), r"\A0*(\d+)(?:\.0*)?\z", "$1")


def _deletion_variants(text: Column, max_deletions: int) -> Column:
    """Return `text` and every string formed by deleting up to `max_deletions` characters."""

    def delete_one_char(variant: Column) -> Column:
        # The position past the end deletes nothing, which keeps the original string.
        positions = sequence(lit(1), length(variant) + 1)
        return transform(positions, lambda pos: overlay(variant, lit(""), pos, 1))

    variants = array(text)
    for _ in range(max_deletions):
        variants = array_distinct(flatten(transform(variants, delete_one_char)))
    return variants
