"""Matched controls for study patients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    pmod,
    to_date,
    trunc,
    xxhash64,
)

from visitweave.functions.clinical import age_band
from visitweave.operators.ranking import number_within_groups
from visitweave.operators.skew import salted_join
from visitweave.reports.cohorts import cohort_index_encounters
from visitweave.schema import AREA, PLACEHOLDER_PPN
from visitweave.storage import checkpoint
from visitweave.visits import Visits

_ENROLMENT_KEY = ["study", "ppn", "index_date"]
_STRATUM_COLUMNS = ["age_band", "area", "month_start"]


def matched_controls(visits: Visits, cohort: DataFrame) -> DataFrame:
    """Match each enrolment to a non-study patient from the same stratum as its index encounter.

    An encounter's stratum is the age band, area and month of its first visit. Within a stratum,
    candidates are ordered by hash and assigned round-robin to each study's enrolments. A study
    therefore reuses a control only after using every candidate, the assignment is deterministic,
    and enrolments are never cross-joined with their candidates.

    Returns:
        The enrolment, its stratum, the number of `candidates`, and the `control_ppn` with that
        patient's first `control_enctr` in the stratum. Both are null if there is no candidate.
    """
    encounter_strata = checkpoint(
        visits.encounters("age_recode", AREA)
        .where(col("opens_encounter"))
        .select(
            "ppn",
            "enctr",
            age_band(col("age_recode")).alias("age_band"),
            col(AREA).alias("area"),
            trunc(to_date("arrival_dtg"), "month").alias("month_start"),
        )
    )
    identified = encounter_strata.dropna().where(col("ppn") != PLACEHOLDER_PPN)
    non_cohort = identified.join(cohort, "ppn", "left_anti")
    control_pool = non_cohort.groupBy(
        *_STRATUM_COLUMNS, col("ppn").alias("control_ppn")
    ).agg(F.min("enctr").alias("control_enctr"))
    sort_hash = xxhash64("control_ppn", *_STRATUM_COLUMNS)
    control_pool = checkpoint(
        number_within_groups(
            control_pool, "turn", _STRATUM_COLUMNS, sort_hash, "control_ppn"
        )
    )
    pool_sizes = control_pool.groupBy(*_STRATUM_COLUMNS).agg(
        count("*").alias("candidates")
    )

    index_encounters = cohort_index_encounters(visits, cohort).select(
        *_ENROLMENT_KEY, "enctr"
    )
    cases = index_encounters.join(encounter_strata, ["ppn", "enctr"], "left")
    cases = number_within_groups(
        checkpoint(cases), "place", ["study", *_STRATUM_COLUMNS], "ppn", "index_date"
    )
    cases = salted_join(cases, pool_sizes, _STRATUM_COLUMNS, "left", spread_by="place")
    control_index = (
        pmod(col("place") + F.hash("study", *_STRATUM_COLUMNS), col("candidates")) + 1
    )
    assignments = cases.withColumn("turn", control_index)
    return salted_join(
        assignments,
        control_pool,
        [*_STRATUM_COLUMNS, "turn"],
        "left",
        spread_by="place",
    ).select(
        *_ENROLMENT_KEY,
        *_STRATUM_COLUMNS,
        coalesce("candidates", lit(0)).alias("candidates"),
        "control_ppn",
        "control_enctr",
    )
