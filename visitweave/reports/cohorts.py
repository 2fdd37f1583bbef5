"""Reports on encounters around the index dates of study patients.

Joining enrolments to encounters would produce a Cartesian product per patient. Instead, the two are
unioned into one date-ordered timeline per patient and evaluated with window functions.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lit,
    struct,
    to_date,
    unix_date,
    when,
)

from visitweave.operators.encounters import (
    last_episode_value,
    summarise_timeline_encounters,
)
from visitweave.schema import FACILITY
from visitweave.visits import Visits

_ENROLMENT_KEY = ("study", "ppn", "index_date")


def _union_enrolments_and_encounters(
    cohort: DataFrame, encounters: DataFrame, date_col: str
) -> DataFrame:
    """Union distinct enrolments with encounters, adding `days_back` as a reverse date sort key."""
    enrolments = cohort.select(*_ENROLMENT_KEY).dropna().distinct()
    event_date = coalesce("index_date", to_date(date_col))
    timeline = enrolments.unionByName(encounters, allowMissingColumns=True)
    return timeline.withColumn("days_back", -unix_date(event_date))


def _reverse_date_window() -> WindowSpec:
    return Window.partitionBy("ppn").orderBy("days_back")


def _window_from_day_offset(offset: int) -> WindowSpec:
    """Return an expanding window over rows dated at least `offset` days after the current row."""
    return _reverse_date_window().rangeBetween(Window.unboundedPreceding, -offset)


def cohort_index_encounters(
    visits: Visits, cohort: DataFrame, days_after: int = 7
) -> DataFrame:
    """Find each enrolment's earliest encounter overlapping its index date or the days after it."""
    encounters = summarise_timeline_encounters(
        visits.encounters(FACILITY, patients=cohort),
        final_facility=last_episode_value(FACILITY),
    )
    fields = ("enctr", "enctr_start_date", "enctr_disch_date", "max_episodes")
    encounter_structs = encounters.select(
        "ppn", "enctr_disch_date", struct(*fields, "final_facility").alias("encounter")
    )
    # Only the first encounter that ends on or after the index date can be the index encounter.
    days_to_start = datediff(to_date("found.enctr_start_date"), "index_date")
    return (
        _union_enrolments_and_encounters(cohort, encounter_structs, "enctr_disch_date")
        .withColumn("found", F.min("encounter").over(_window_from_day_offset(0)))
        .dropna(subset="index_date")
        .withColumn("found", when(days_to_start <= days_after, col("found")))
        .select(
            *_ENROLMENT_KEY,
            *(f"found.{name}" for name in fields),
            days_to_start.alias("days_to_start"),
            "found.final_facility",
        )
    )


def cohort_before_after(
    visits: Visits, cohort: DataFrame, days: int = 365
) -> DataFrame:
    """Count each enrolment's encounters on the index date and in the `days` before and after it."""
    encounters = summarise_timeline_encounters(visits.encounters(patients=cohort))
    timeline = _union_enrolments_and_encounters(cohort, encounters, "enctr_start_date")
    before_window = _reverse_date_window().rangeBetween(1, days)
    index_day_window = _reverse_date_window().rangeBetween(0, 0)
    after_window = _reverse_date_window().rangeBetween(-days, -1)

    def count_episodes(window: WindowSpec) -> Column:
        return coalesce(F.sum("max_episodes").over(window), lit(0))

    next_start = to_date(F.min("enctr_start_date").over(_window_from_day_offset(1)))
    return timeline.select(
        *_ENROLMENT_KEY,
        count("enctr").over(before_window).alias("encounters_before"),
        count("enctr").over(index_day_window).alias("encounters_on_day"),
        count("enctr").over(after_window).alias("encounters_after"),
        count_episodes(before_window).alias("episodes_before"),
        count_episodes(after_window).alias("episodes_after"),
        datediff(next_start, "index_date").alias("days_to_next"),
    ).dropna(subset="index_date")
