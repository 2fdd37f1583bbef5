"""Onboarding job that infers a settings file from a source's data and saves supporting reports."""

import re
import shlex
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, col, lit

from visitweave.onboarding.domains import NAME_TOKEN_PATTERN, match_code_domains
from visitweave.onboarding.formats import detect_formats
from visitweave.onboarding.transfer_modes import MIN_MOVE_RATE, suggest_transfer_modes
from visitweave.operators.prepare import first_per_key
from visitweave.rules import EncounterRules
from visitweave.schema import (
    CODED_COLUMNS,
    FACILITY,
    FACILITY_LOOKUP,
    SEPARATION,
    CodedColumn,
)
from visitweave.sources.editions import new_edition
from visitweave.storage import save_new_table, write_note
from visitweave.visits import Visits

SETTINGS_FILE = "settings.txt"
# Minimum fraction of a column's values that a lookup must contain to count as a match.
MIN_DOMAIN_COVERAGE = 0.5
# Treat codes as numeric if at least this fraction of values match only after normalization.
MIN_NORMALIZED_SHARE = 0.05
# Minimum Jaccard similarity of column and lookup name tokens to substitute for a missing column.
MIN_NAME_SIMILARITY = 0.25
# More candidate labels than this is not a plausible list of transfer modes.
MAX_TRANSFER_MODES = 1_000


@dataclass
class SourceSettings:
    """Job configuration for a source, with warnings that need manual review in `doubts`."""

    rules: EncounterRules
    mappings: list[CodedColumn] = field(default_factory=list)
    numeric_codes: list[str] = field(default_factory=list)
    doubts: list[str] = field(default_factory=list)

    def as_options(self) -> str:
        """Render the settings as a CLI `@FILE` argument file, with warnings as comments."""
        options = [
            ["--date-formats", *self.rules.date_formats],
            ["--time-formats", *self.rules.time_formats],
            *(
                ["--map", *column]
                for column in self.mappings
                if column not in CODED_COLUMNS
            ),
            ["--numeric-codes", *self.numeric_codes],
            ["--transfer-modes", *self.rules.transfer_modes],
        ]
        comments = (f"# {warning}" for warning in self.doubts)
        return "\n".join(
            [*comments, *(shlex.join(args) for args in options if args[1:]), ""]
        )


def onboard_source(visits: Visits, path: str) -> SourceSettings:
    """Infer a source's settings from all its visits, starting from its current settings.

    Formats and domains are inferred first, because detecting transfers requires parsed, decoded
    timelines. Settings that can't be inferred are left unchanged and get a warning. Writes a new
    edition of `path` with `settings.txt` and the tables `formats`, `domains` and, if it can be
    computed, `transfer_modes`.
    """
    spark = visits.raw.sparkSession
    settings = SourceSettings(visits.rules)
    with new_edition(spark, path) as output_dir:
        _infer_formats(settings, visits, f"{output_dir}/formats")
        _infer_mappings(settings, visits, f"{output_dir}/domains")
        _learn_transfer_modes(settings, visits, f"{output_dir}/transfer_modes")
        write_note(spark, f"{output_dir}/{SETTINGS_FILE}", settings.as_options())
    return settings


def _infer_formats(settings: SourceSettings, visits: Visits, path: str) -> None:
    report = save_new_table(detect_formats(visits.raw, visits.rules), path)
    selected_rows = report.dropna(subset="choice").orderBy("choice").collect()
    for column, setting in (
        ("arrival_date", "date_formats"),
        ("arrival_time", "time_formats"),
    ):
        if formats := [
            row.format for row in selected_rows if row.column_name == column
        ]:
            settings.rules = replace(settings.rules, **{setting: formats})
        else:
            settings.doubts.append(f"No known format reads {column}.")
    for row in selected_rows:
        if row.rival:
            settings.doubts.append(
                f"What is read as {row.format!r} might be {row.rival!r}."
            )


def _infer_mappings(settings: SourceSettings, visits: Visits, path: str) -> None:
    report = save_new_table(match_code_domains(visits.raw, visits.lookups), path)
    matches = _select_domain_matches(report, visits.mappings)
    missing = [
        column for column in visits.mappings if column.code not in visits.raw.columns
    ]
    mapped = {column.code for column in visits.mappings}
    substitutes = _match_substitute_columns(
        missing, [row for name, row in matches.items() if name not in mapped]
    )
    for column in visits.mappings:
        is_numeric = column.code in visits.lookups.numeric_codes
        if match := matches.get(column.code) or substitutes.get(column):
            if column in missing:
                settings.doubts.append(
                    f"{match.column_name!r} is taken for {column.code}."
                )
            column = CodedColumn(match.column_name, match.lookup_name, column.label)
            is_numeric |= (
                match.listed - match.listed_exactly
                >= MIN_NORMALIZED_SHARE * match.filled
            )
        elif column in missing:
            settings.doubts.append(
                f"No column stands for {column.code}; name one with --map."
            )
        else:
            settings.doubts.append(f"No code list explains {column.code}.")
        settings.mappings.append(column)
        if is_numeric:
            settings.numeric_codes.append(column.code)


def _select_domain_matches(
    report: DataFrame, mappings: Sequence[CodedColumn]
) -> dict[str, Row]:
    """Select each column's configured lookup if it has enough coverage, else its best match."""
    pair = array("column_name", "lookup_name")
    is_mapped = pair.isin([lit([column.code, column.lookup]) for column in mappings])
    candidates = report.where(col("listed") >= MIN_DOMAIN_COVERAGE * col("filled"))
    best_matches = first_per_key(candidates, ["column_name"], is_mapped.desc(), "place")
    return {row.column_name: row for row in sorted(best_matches.collect())}


def _match_substitute_columns(
    missing: Sequence[CodedColumn], candidates: Sequence[Row]
) -> dict[CodedColumn, Row]:
    """Greedily match missing columns to unmapped ones by column and lookup name similarity."""

    def similarity(column: CodedColumn, match: Row) -> float:
        if FACILITY_LOOKUP in (column.lookup, match.lookup_name):
            # Prefer the most populated facility column: every visit records its own facility.
            return (column.lookup == match.lookup_name) * match.listed / max_listed
        target_tokens, candidate_tokens = (
            set(re.findall(NAME_TOKEN_PATTERN, " ".join(names).lower()))
            for names in (
                (column.code, column.lookup),
                (match.column_name, match.lookup_name),
            )
        )
        return len(target_tokens & candidate_tokens) / max(
            len(target_tokens | candidate_tokens), 1
        )

    max_listed = max((match.listed for match in candidates), default=1)
    pairs = [(column, match) for column in missing for match in candidates]
    substitutes: dict[CodedColumn, Row] = {}
    for column, match in sorted(pairs, key=lambda pair: -similarity(*pair)):
        is_unassigned = column not in substitutes and match not in substitutes.values()
        if is_unassigned and similarity(column, match) >= MIN_NAME_SIMILARITY:
            substitutes[column] = match
    return substitutes


def _learn_transfer_modes(settings: SourceSettings, visits: Visits, path: str) -> None:
    required = {
        column.code
        for column in settings.mappings
        if column.label in (SEPARATION, FACILITY)
    }
    if not required <= set(visits.raw.columns):
        settings.doubts.append(
            "Transfers can't be judged without separation and facility."
        )
        return
    lookups = visits.lookups.remapped(settings.mappings, settings.numeric_codes)
    report = suggest_transfer_modes(Visits(visits.raw, lookups, settings.rules))
    is_candidate = col("suggested") | (col("moved") >= MIN_MOVE_RATE * col("episodes"))
    candidates = (
        save_new_table(report, path).where(is_candidate).select(SEPARATION, "suggested")
    )
    if candidates.count() > MAX_TRANSFER_MODES:
        settings.doubts.append(
            "Too many separation labels act as transfers; the given ones stay."
        )
        return
    labels = sorted(candidates.collect())
    settings.doubts += [
        f"{label!r} might be a transfer."
        for label, is_suggested in labels
        if not is_suggested
    ]
    if suggested := [label for label, is_suggested in labels if is_suggested]:
        settings.rules = replace(settings.rules, transfer_modes=suggested)
    else:
        settings.doubts.append(
            "No separation label is clearly a transfer; the given ones stay."
        )
