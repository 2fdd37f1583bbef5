"""Lookup tables with one label per code, used to decode the coded episode columns."""

import warnings
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, min_by, struct, when

from visitweave.functions.text import clean_text, cleaned, normalize_numeric_code
from visitweave.operators.skew import null_safe_join, salted_join
from visitweave.rules import EncounterRules
from visitweave.schema import (
    FACILITY_LOOKUP,
    SEPARATION,
    CodedColumn,
    resolve_coded_columns,
    require_columns,
)
from visitweave.storage import content_fingerprint

DICTIONARY_COLUMNS = (
    "dictionary_row",
    "domain_item_name",
    "domain_value_code",
    "domain_value_descriptive_term",
)
FACILITY_COLUMNS = ("facility_row", "facility_code", "facility_label")

MAX_BROADCAST_CODES = 100_000
MAX_BROADCAST_BYTES = 16 * 1024 * 1024


class Lookups:
    """Lookup tables for the dictionary domains and facilities, deduplicated by code.

    Text is cleaned and then matched exactly, using null-safe equality. For duplicate codes, the
    first entry in file order is kept, even if its label is null.

    Args:
        numeric_codes: Coded episode columns to normalize as numbers, so that `03` and `3.0` match
            `3`. Useful for files that were exported from a spreadsheet.
        max_broadcast_codes: The maximum number of codes for which a broadcast join is used.
        mappings: Custom mappings for a source with different columns or domains. Each specifies a
            coded column, its domain (or `Facility`) and its label column. A mapping to a standard
            label column overrides the default mapping; any other adds a label column.
    """

    def __init__(
        self,
        dictionary: DataFrame,
        facilities: DataFrame,
        numeric_codes: Sequence[str] = (),
        max_broadcast_codes: int = MAX_BROADCAST_CODES,
        mappings: Sequence[CodedColumn] = (),
    ) -> None:
        require_columns(dictionary, DICTIONARY_COLUMNS, "the code dictionary")
        require_columns(facilities, FACILITY_COLUMNS, "the facility list")
        self._dictionary = dictionary
        self._facilities = facilities
        self.mappings = resolve_coded_columns(mappings)
        if unknown_columns := set(numeric_codes) - {
            mapping.code for mapping in self.mappings
        }:
            raise ValueError(
                f"These are no coded columns: {', '.join(sorted(unknown_columns))}."
            )
        self._numeric = [
            mapping.lookup for mapping in self.mappings if mapping.code in numeric_codes
        ]
        self.numeric_codes = tuple(numeric_codes)
        self._max_broadcast_codes = max_broadcast_codes

    def remapped(
        self, mappings: Sequence[CodedColumn], numeric_codes: Sequence[str]
    ) -> "Lookups":
        """Return a new `Lookups` over the same tables with different column mappings."""
        lookup_dfs = self._dictionary, self._facilities
        return Lookups(*lookup_dfs, numeric_codes, self._max_broadcast_codes, mappings)

    def _compared_form(self, lookup_name: Column, code_column: str) -> Column:
        """Return the join key for a code: normalized for numeric lookups, otherwise unchanged."""
        if not self._numeric:
            return col(code_column)
        return when(
            lookup_name.isin(self._numeric), normalize_numeric_code(code_column)
        ).otherwise(col(code_column))

    def _listings(self, domain_filter: Column) -> DataFrame:
        """Union the filtered dictionary entries with all facilities and clean the text."""
        domains_df = self._dictionary.where(domain_filter).select(*DICTIONARY_COLUMNS)
        facilities_df = self._facilities.select(
            "facility_row", lit(FACILITY_LOOKUP), "facility_code", "facility_label"
        )
        entries_df = domains_df.union(facilities_df).toDF(
            "file_row", "lookup_name", "code", "label"
        )
        return clean_text(entries_df)

    def listed_codes(self) -> DataFrame:
        """Return the distinct non-null (`lookup_name`, `code`) pairs, including unmapped domains."""
        entries_df = self._listings(cleaned("domain_item_name") != FACILITY_LOOKUP)
        return entries_df.select("lookup_name", "code").dropna().distinct()

    def entries(self) -> DataFrame:
        """Return one row per lookup and code, with its label and a flag for conflicting labels."""
        domain_names = {mapping.lookup for mapping in self.mappings} - {FACILITY_LOOKUP}
        # Wrap the label in a struct so that min and max don't ignore nulls.
        label_struct = struct("label")
        return (
            self._listings(cleaned("domain_item_name").isin(sorted(domain_names)))
            .withColumn("code", self._compared_form(col("lookup_name"), "code"))
            .groupBy("lookup_name", "code")
            .agg(
                min_by("label", "file_row").alias("code_label"),
                F.min("file_row").alias("first_row"),
                count("*").alias("entries"),
                (F.min(label_struct) != F.max(label_struct)).alias("conflicting"),
            )
        )

    @cached_property
    def _labels(self) -> tuple[DataFrame, bool]:
        """The deduplicated labels, and whether their measured size is small enough to broadcast."""
        labels_df = self.entries().select("lookup_name", "code", "code_label")
        head = labels_df.limit(self._max_broadcast_codes + 1).toArrow()
        if (
            head.num_rows > self._max_broadcast_codes
            or head.nbytes > MAX_BROADCAST_BYTES
        ):
            return labels_df, False
        return labels_df.sparkSession.createDataFrame(head, labels_df.schema), True

    def labels(self) -> DataFrame:
        """Return the `code_label` for each `lookup_name` and `code`."""
        return self._labels[0]

    @cached_property
    def fingerprint(self) -> dict[str, object]:
        """A fingerprint of all inputs that affect decoding, for jobs that resume saved work."""
        labels_fingerprint = content_fingerprint(self.labels())
        return {
            "labels": labels_fingerprint,
            "mappings": self.mappings,
            "numeric": self._numeric,
        }

    def domain(self, lookup_name: str) -> DataFrame:
        """Return the `code` and `code_label` pairs of one lookup."""
        labels_df, _ = self._labels
        return labels_df.where(col("lookup_name") == lookup_name).select(
            "code", "code_label"
        )

    def warn_if_no_transfers(self, rules: EncounterRules) -> None:
        """Warn if the transfer rule is enabled but no separation code maps to a transfer mode."""
        (domain_name,) = (
            mapping.lookup for mapping in self.mappings if mapping.label == SEPARATION
        )
        transfer_codes_df = self.domain(domain_name).where(
            rules.is_transfer("code_label")
        )
        if rules.uses_transfers and transfer_codes_df.isEmpty():
            warnings.warn(
                f"No label of the domain {domain_name!r} is a transfer mode, so no transfer will link "
                "visits. Name the source's own labels or domain, or turn the transfer rule off.",
                stacklevel=2,
            )

    def decode(
        self, episodes_df: DataFrame, label_columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Add label columns (all by default) to cleaned episodes. Unknown codes decode to null."""
        for mapping in self.mappings:
            if label_columns is None or mapping.label in label_columns:
                join_key = self._compared_form(lit(mapping.lookup), mapping.code)
                lookup_df = self.domain(mapping.lookup).toDF("_code", mapping.label)
                episodes_df = self._attach(
                    episodes_df.withColumn("_code", join_key), lookup_df, ["_code"]
                )
        return episodes_df.drop("_code")

    def look_up(self, codes_df: DataFrame) -> DataFrame:
        """Add `code_label` and `listed` to rows with `source_row`, `lookup_name` and `code`."""
        labels_df, _ = self._labels
        lookup_df = labels_df.withColumnRenamed("code", "_code").withColumn(
            "listed", lit(True)
        )
        keyed_df = codes_df.withColumn(
            "_code", self._compared_form(col("lookup_name"), "code")
        )
        joined_df = self._attach(keyed_df, lookup_df, ["lookup_name", "_code"])
        return joined_df.drop("_code").fillna({"listed": False})

    def _attach(
        self, df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        _, can_broadcast = self._labels
        if can_broadcast:
            return null_safe_join(df, broadcast(lookup_df), keys, "left")
        if df.isStreaming:
            return null_safe_join(df, lookup_df, keys, "left")
        return salted_join(df, lookup_df, keys, "left", nulls_match=True)
