"""Configuration for grouping visits into encounters."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql.functions import col

from visitweave.functions import clinical, spellings
from visitweave.schema import SEPARATION

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


class TransferRule(StrEnum):
    """Strategy for linking non-overlapping visits through a recorded transfer.

    A visit is *transferred in* if the previous visit ended in a transfer at another facility.

    AS_CODED
        Links a transferred-in visit to the *next* visit, if that one arrives within the
        transfer limit. Existing encounter tables were built this way, so it is the default.
    DOCUMENTED
        Links a transferred-in visit to the *previous* visit, which transferred the patient, if
        it arrives within the transfer limit. Prefer this rule for new analyses.
    OFF
        Ignores transfers. Use this for data with unreliable separation codes.
    """

    AS_CODED = "as_coded"
    DOCUMENTED = "documented"
    OFF = "off"


@dataclass(frozen=True)
class EncounterRules:
    """Thresholds, transfer rule, and source-specific labels and formats for a grouping run.

    Attributes:
        episode_hours: Assumed duration of a visit. Arrivals exactly this far apart still overlap.
        transfer_hours: A transfer links arrivals that are strictly less than this far apart.
        transfer_rule: Determines which two visits a transfer links.
        id_separator: Delimiter between the parts of `enctr_id`. Without one, ids can collide.
        more_date_spellings: Adds formats such as `05-01-2024` and `5.1.24` to `date_formats`.
        transfer_modes: Separation labels that indicate a transfer, matched exactly.
        terminal_modes: Separation labels that indicate emergency care ended. They never end an
            encounter, and a label in both lists is treated as a transfer.
        date_formats: Accepted date formats; see `functions.spellings`. The first match is used.
        time_formats: Accepted time formats, matched the same way.
    """

    episode_hours: float = 12
    transfer_hours: float = 24
    transfer_rule: TransferRule = TransferRule.AS_CODED
    id_separator: str = ""
    more_date_spellings: bool = False
    transfer_modes: Sequence[str] = clinical.TRANSFER_SEPARATIONS
    terminal_modes: Sequence[str] = clinical.TERMINAL_SEPARATIONS
    date_formats: Sequence[str] = spellings.STANDARD_DATE_FORMATS
    time_formats: Sequence[str] = spellings.STANDARD_TIME_FORMATS

    def __post_init__(self) -> None:
        object.__setattr__(self, "transfer_rule", TransferRule(self.transfer_rule))
        for name in (
            "transfer_modes",
            "terminal_modes",
            "date_formats",
            "time_formats",
        ):
            if isinstance(getattr(self, name), str):
                raise ValueError(f"{name} must be a list of texts, not one text.")
            object.__setattr__(self, name, tuple(getattr(self, name)))
        date_specs = [spellings.date_spelling(name) for name in self.date_formats]
        time_specs = [spellings.time_spelling(name) for name in self.time_formats]
        if not (date_specs and time_specs):
            raise ValueError("At least one date format and one time format are needed.")
        if self.episode_seconds < 1:
            raise ValueError(
                f"episode_hours must be positive, not {self.episode_hours}"
            )
        if self.transfer_seconds < 0:
            raise ValueError(
                f"transfer_hours must not be negative, not {self.transfer_hours}"
            )

    @property
    def episode_seconds(self) -> int:
        """The assumed visit duration, rounded to whole seconds."""
        return round(self.episode_hours * SECONDS_PER_HOUR)

    @property
    def transfer_seconds(self) -> int:
        """The transfer limit, rounded to whole seconds."""
        return round(self.transfer_hours * SECONDS_PER_HOUR)

    @property
    def uses_transfers(self) -> bool:
        """Whether grouping needs the separation and facility labels."""
        return self.transfer_rule is not TransferRule.OFF

    @property
    def formats(self) -> tuple[Sequence[str], Sequence[str]]:
        """All accepted formats, as a pair of date formats and time formats."""
        extra_formats = spellings.EXTRA_DATE_FORMATS if self.more_date_spellings else ()
        return (*self.date_formats, *extra_formats), self.time_formats

    def is_transfer(self, separation_column: str = SEPARATION) -> Column:
        """Return a boolean column that is true where the separation label indicates a transfer."""
        return clinical.is_transfer(col(separation_column), self.transfer_modes)

    def separation_class(self, separation_column: str = SEPARATION) -> Column:
        """Classify each separation label as `transfer`, `terminal` or `other`."""
        modes = self.transfer_modes, self.terminal_modes
        return clinical.separation_class(col(separation_column), *modes)


DEFAULT_RULES = EncounterRules()
