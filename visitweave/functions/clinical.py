"""Clinical label and code expressions. Predicates return false rather than null for null input."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, substring, when

# Separation labels indicating that the patient was transferred to another service.
TRANSFER_SEPARATIONS = (
    "Admitted: Transferred to another hospital",
    "Departed: Transferred to another hospital w/out 1st being admitted to hospital transferred from",
    "Departed: for other clinical service location",
)

# Separation labels indicating that emergency care ended.
TERMINAL_SEPARATIONS = (
    "Admitted & discharged as inpatient within ED",
    "Admitted: Left at own risk",
    "Admitted to Ward/inpatient unit, not a Critical Care Ward",
    "Admitted: Died in ED",
    "Admitted: To Critical Care Ward (including ICU1/ICU2/CCU/COU/NICU)",
    "Admitted: Via Operating Suite",
    "Dead on Arrival",
    "Departed: Did not wait",
    "Departed: Left at own risk",
    "Departed: Treatment completed",
)

# Separation labels indicating a death.
DEATH_SEPARATIONS = ("Admitted: Died in ED", "Dead on Arrival")

# Separation labels indicating that the patient left before completing treatment.
DID_NOT_WAIT = "Departed: Did not wait"
WALK_OUT_SEPARATIONS = (DID_NOT_WAIT, "Departed: Left at own risk")

# Triage codes, most urgent first.
TRIAGE_CODES = ("1", "2", "3", "4", "5")
URGENT_TRIAGE_CODES = TRIAGE_CODES[:2]

# Diagnosis code prefixes for injuries.
INJURY_GROUPS = ("S", "T")

MAX_PLAUSIBLE_AGE = 119


def holds(condition: Column) -> Column:
    """Return `condition` with null coalesced to false."""
    return coalesce(condition, lit(False))


def is_transfer(separation: Column, transfer_modes: Sequence[str]) -> Column:
    """Return whether the separation label is in `transfer_modes`."""
    return holds(separation.isin(list(transfer_modes)))


def is_admission(separation: Column) -> Column:
    """Return whether the separation label indicates an admission."""
    return holds(separation.startswith("Admitted"))


def is_death(separation: Column) -> Column:
    """Return whether the separation label indicates a death."""
    return holds(separation.isin(*DEATH_SEPARATIONS))


def is_walk_out(separation: Column) -> Column:
    """Return whether the separation label indicates leaving before treatment was complete."""
    return holds(separation.isin(*WALK_OUT_SEPARATIONS))


def separation_class(
    separation: Column,
    transfer_modes: Sequence[str] = TRANSFER_SEPARATIONS,
    terminal_modes: Sequence[str] = TERMINAL_SEPARATIONS,
) -> Column:
    """Classify a separation label as `transfer`, `terminal` or `other`.

    A terminal separation does not end an encounter.
    """
    return (
        when(is_transfer(separation, transfer_modes), "transfer")
        .when(separation.isin(list(terminal_modes)), "terminal")
        .otherwise("other")
    )


def facilities_differ(left: Column, right: Column) -> Column:
    """Return whether both facility labels are non-null and different.

    Codes that map to the same label count as the same facility.
    """
    return holds(left != right)


def triage_level(triage_code: Column) -> Column:
    """Cast a cleaned triage code to an integer from 1 (most urgent) to 5, or null if invalid."""
    return when(triage_code.isin(*TRIAGE_CODES), triage_code.try_cast("int"))


def is_urgent(triage_code: Column) -> Column:
    """Return whether the cleaned triage code is one of the two most urgent categories."""
    return holds(triage_code.isin(*URGENT_TRIAGE_CODES))


def diagnosis_group(diagnosis: Column) -> Column:
    """Return the diagnosis group, which is the first character of the cleaned code."""
    return substring(diagnosis, 1, 1)


def is_injury(diagnosis: Column) -> Column:
    """Return whether the cleaned diagnosis code indicates an injury."""
    return holds(diagnosis_group(diagnosis).isin(*INJURY_GROUPS))


def plausible_age(age: Column) -> Column:
    """Return the age in years, or null for out-of-range values such as the sentinel 999."""
    return when(age.between(0, MAX_PLAUSIBLE_AGE), age)


def age_band(age: Column, band_width: int = 10) -> Column:
    """Return the lower bound of the band containing `age`, or null if the age is implausible."""
    valid_age = plausible_age(age)
    return valid_age - valid_age % band_width
