"""Names and types of the columns that the library reads and writes."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

REQUIRED_COLUMNS = (
    "project_recnum",
    "ppn",
    "arrival_date",
    "arrival_time",
    "ed_source_of_referral",
    "mode_of_arrival",
    "mode_of_separation",
    "triage_category",
    "facility_identifier",
    "area_identifier",
    "facility_type",
    "ed_diagnosis_code",
    "ed_diagnosis_code_sct",
)
OPTIONAL_COLUMNS = (
    "age_recode",
    "clinical_codeset",
    "ed_visit_type",
    "ed_diagnosis_code_updated",
    "text_dx",
    "departure_date",
    "departure_time",
)
EPISODE_COLUMNS = REQUIRED_COLUMNS + OPTIONAL_COLUMNS

# The columns that an episode's encounter fields depend on, besides its position in file order.
GROUPING_COLUMNS = (
    "project_recnum",
    "ppn",
    "arrival_date",
    "arrival_time",
    "mode_of_separation",
    "facility_identifier",
)

# All other episode columns are strings, so that codes keep their leading zeros and full precision.
NUMBER_TYPES = {"project_recnum": "bigint", "ppn": "bigint", "age_recode": "int"}

SEPARATION = "mode_of_separation_chr"
FACILITY = "facility_identifier_chr"
AREA = "area_identifier_chr"
DIAGNOSIS = "ed_diagnosis_code_updated"

FACILITY_LOOKUP = "Facility"

# Sentinel patient number that sites use for unidentified patients.
PLACEHOLDER_PPN = 9_999_999_999


class CodedColumn(NamedTuple):
    """Mapping from an episode code column to its lookup table and output label column."""

    code: str
    lookup: str
    label: str


CODED_COLUMNS = (
    CodedColumn("ed_source_of_referral", "Referral Source - ED", "referral_source_chr"),
    CodedColumn("mode_of_arrival", "Mode of Arrival", "mode_of_arrival_chr"),
    CodedColumn("mode_of_separation", "Mode of Separation (ED)", SEPARATION),
    CodedColumn("triage_category", "Triage Category", "triage_chr"),
    CodedColumn("facility_identifier", FACILITY_LOOKUP, FACILITY),
    CodedColumn("area_identifier", "Area Identifier", AREA),
    CodedColumn("facility_type", "Facility Type", "facility_type_chr"),
)
LABEL_COLUMNS = tuple(column.label for column in CODED_COLUMNS)


def resolve_coded_columns(
    mappings: Iterable[CodedColumn] = (),
) -> tuple[CodedColumn, ...]:
    """Merge `mappings` into the standard coded columns, overriding by label and appending new ones."""
    columns = (CodedColumn(*column) for column in (*CODED_COLUMNS, *mappings))
    by_label = {column.label: column for column in columns}
    overridden = {
        default.code
        for default in CODED_COLUMNS
        if by_label[default.label].code != default.code
    }
    if conflicts := {column.code for column in by_label.values()} & (
        overridden | set(by_label)
    ):
        raise ValueError(
            f"The mappings give two meanings to {', '.join(sorted(conflicts))}."
        )
    return tuple(by_label.values())


def resolve_source_columns(
    names: Iterable[str], mappings: Iterable[CodedColumn]
) -> list[str]:
    """Translate the standard column `names` to their source column names under `mappings`."""
    source_names = {
        default.code: mapped.code
        for default, mapped in zip(CODED_COLUMNS, resolve_coded_columns(mappings))
    }
    return [source_names.get(name, name) for name in names]


# The encounter columns that grouping adds to each episode.
ENCOUNTER_COLUMNS = (
    "enctr_start_date",
    "enctr_disch_date",
    "enctr",
    "enctr_episode",
    "max_episodes",
)

# All encounter fields of the published episode table, in their published order.
ENCOUNTER_FIELDS = (
    "episode_pd_end",
    "episode_pd",
    "enctr_start_date",
    "enctr_disch_date",
    "enctr_pd",
    "enctr",
    "enctr_episode",
    "max_episodes",
    "enctr_id",
)

# The columns that come first in the published episode table.
LEADING_COLUMNS = (
    "project_recnum",
    "ppn",
    "age_recode",
    "clinical_codeset",
    "ed_source_of_referral",
    "ed_diagnosis_code",
    "ed_diagnosis_code_sct",
    "ed_visit_type",
    *LABEL_COLUMNS,
    DIAGNOSIS,
    "text_dx",
    "arrival_dtg",
    *ENCOUNTER_FIELDS,
)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    df_or_columns: DataFrame | list[str], required: Iterable[str], table_name: str
) -> None:
    """Fail fast with a `MissingColumnsError` listing all missing columns, if there are any."""
    present = (
        df_or_columns.columns if isinstance(df_or_columns, DataFrame) else df_or_columns
    )
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(
            f"Required columns missing from {table_name}: {', '.join(missing)}. "
            f"Found: {', '.join(present)}."
        )
