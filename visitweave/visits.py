"""The entry point for all reports: raw visits with their lookup tables and grouping rules."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from visitweave.functions.text import clean_text
from visitweave.operators.encounters import nullify_invalid_encounters, build_encounters
from visitweave.operators.lookups import Lookups
from visitweave.operators.prepare import (
    cast_codes_to_string,
    dedupe_episodes,
    filter_valid_episodes,
    parse_arrival,
    with_source_row,
)
from visitweave.operators.skew import HotKeys, find_hot_keys
from visitweave.operators.timelines import AggregateSpec, Timelines
from visitweave.rules import DEFAULT_RULES, EncounterRules
from visitweave.schema import (
    CODED_COLUMNS,
    FACILITY,
    GROUPING_COLUMNS,
    PLACEHOLDER_PPN,
    SEPARATION,
    CodedColumn,
    resolve_source_columns,
    require_columns,
)
from visitweave.storage import content_fingerprint

_BASE_COLUMNS = ("source_row", "ppn")
_RAW_ARRIVAL_COLUMNS = ("arrival_date", "arrival_time")


def is_identified_patient() -> Column:
    """Return a condition for rows whose patient number is neither null nor the placeholder."""
    return col("ppn") != str(PLACEHOLDER_PPN)


@dataclass(frozen=True)
class Visits:
    """Exposes raw visits at four processing stages: records, episodes, timelines and encounters.

    Each stage takes the names of the input and label columns that the caller needs, and reads,
    cleans and decodes only those. `source_row`, `ppn` and `arrival_dtg` are always included. A
    coded column can be requested by its standard name, regardless of its name in the source.

    Attributes:
        raw: The rows as reported, or a merged table or point-in-time snapshot.
        lookups: Optional unless labels are needed, either directly or to detect transfers.
        hot_patients: Detected from `raw` by default. Pass them if `raw` is expensive to compute.
    """

    raw: DataFrame
    lookups: Lookups | None = None
    rules: EncounterRules = DEFAULT_RULES
    hot_patients: HotKeys | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "raw", with_source_row(self.raw))

    @property
    def mappings(self) -> Sequence[CodedColumn]:
        """The coded columns of `raw`."""
        return self.lookups.mappings if self.lookups else CODED_COLUMNS

    @property
    def grouping_columns(self) -> list[str]:
        """The columns of `raw` that encounter grouping depends on, apart from `source_row`."""
        return resolve_source_columns(GROUPING_COLUMNS, self.mappings)

    @cached_property
    def hot(self) -> HotKeys:
        """The hot keys: patient numbers with too many rows for one task. Computed once."""
        if self.hot_patients is not None:
            return self.hot_patients
        return find_hot_keys(self.raw, ["ppn"])

    @cached_property
    def fingerprint(self) -> dict[str, object]:
        """The rules and hashes of all grouping inputs, for jobs that resume from saved state."""
        episodes_fingerprint = content_fingerprint(
            self.raw.select("source_row", *self.grouping_columns)
        )
        lookups_fingerprint = self.lookups and self.lookups.fingerprint
        return asdict(self.rules) | {
            "episodes": episodes_fingerprint,
            "code_lists": lookups_fingerprint,
        }

    def where(self, condition: Column) -> "Visits":
        """Filter the raw visits by `condition`, keeping the same lookups and rules."""
        return Visits(self.raw.where(condition), self.lookups, self.rules)

    def _cleaned(self, columns: Sequence[str]) -> DataFrame:
        code_by_label = {column.label: column.code for column in self.mappings}
        input_columns = (code_by_label.get(name, name) for name in columns)
        required_columns = list(
            dict.fromkeys((*_BASE_COLUMNS, *_RAW_ARRIVAL_COLUMNS, *input_columns))
        )
        source_columns = resolve_source_columns(required_columns, self.mappings)
        require_columns(self.raw, source_columns, "the episodes")
        selected_df = self.raw.select(
            *(
                col(source).alias(name)
                for source, name in zip(source_columns, required_columns)
            )
        )
        parsed_df = parse_arrival(
            cast_codes_to_string(selected_df, self.mappings), self.rules
        )
        return clean_text(
            parsed_df.drop(
                *(name for name in _RAW_ARRIVAL_COLUMNS if name not in columns)
            )
        )

    def _decoded(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        labels = [column.label for column in self.mappings if column.label in columns]
        if labels and self.lookups is None:
            raise ValueError(f"The code lists are needed for {', '.join(labels)}.")
        return self.lookups.decode(df, labels) if labels else df

    def records(self, *columns: str) -> DataFrame:
        """Return all reported rows, including duplicates and rows missing a patient or arrival."""
        return self._decoded(self._cleaned(columns), columns)

    def episodes(self, *columns: str) -> DataFrame:
        """Return valid, deduplicated episodes, for queries that don't compare a patient's visits."""
        return self._decoded(
            dedupe_episodes(filter_valid_episodes(self._cleaned(columns))), columns
        )

    def timelines(
        self,
        *columns: str,
        patients: DataFrame | None = None,
        keep_invalid: bool = False,
    ) -> Timelines:
        """Return the first record of each visit, by patient; see `Timelines.of` for the options."""
        timelines = Timelines.of(
            self._cleaned(columns),
            patients=patients,
            keep_invalid=keep_invalid,
            hot=self.hot,
        )
        return timelines.transform(lambda df: self._decoded(df, columns))

    def encounters(
        self,
        *columns: str,
        patients: DataFrame | None = None,
        keep_invalid: bool = False,
        totals: Mapping[str, AggregateSpec] | None = None,
        marks: Mapping[str, Column] | None = None,
    ) -> Timelines:
        """Return the episodes with their encounter columns; see `build_encounters`.

        `marks` are derived columns, computed per episode before grouping. The grouping's sorts then
        carry these columns instead of the long labels they are derived from.
        """
        labels = (SEPARATION, FACILITY) if self.rules.uses_transfers else ()
        timelines = self.timelines(
            *columns, *labels, patients=patients, keep_invalid=keep_invalid
        )
        if labels:
            self.lookups.warn_if_no_transfers(self.rules)
        if marks:
            timelines = timelines.with_columns(marks)
        grouped = build_encounters(timelines, self.rules, totals)
        return nullify_invalid_encounters(grouped) if keep_invalid else grouped
