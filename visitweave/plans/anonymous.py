"""Publish a k-anonymous release of encounters, with area, age and date as quasi-identifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    sha2,
    struct,
    substring,
    to_date,
    to_json,
    unix_date,
)

from visitweave.functions.clinical import plausible_age
from visitweave.operators.encounters import (
    first_episode_value,
    summarise_timeline_encounters,
)
from visitweave.operators.mondrian import MAX_POINTS_PER_TASK, mondrian_classes
from visitweave.operators.ranking import number_sorted
from visitweave.operators.skew import salted_join
from visitweave.plans.release import Release
from visitweave.schema import AREA
from visitweave.storage import checkpoint, require_separate_output, save_new_table
from visitweave.visits import Visits

RANGE_COLUMNS = ("age_low", "age_high", "date_low", "date_high")
RELEASED_COLUMNS = ("class_id", "area", *RANGE_COLUMNS, "max_episodes")
# Generalising an age by one year loses as much information as generalising a date by this many days.
DAYS_PER_YEAR_OF_AGE = 16


class SmallClassError(RuntimeError):
    """Raised when an equivalence class has too few patients. Nothing is published."""


def publish_anonymized_release(
    visits: Visits,
    release_path: str,
    key_path: str,
    min_patients: int = 5,
    days_per_year_of_age: float = DAYS_PER_YEAR_OF_AGE,
    max_points_per_task: int = MAX_POINTS_PER_TASK,
) -> Release:
    """Save encounters with age and date generalised to ranges shared by at least `min_patients`.

    An encounter takes the area, age and date of its first episode. Encounters are grouped into
    *pools* by area and by whether they have a plausible age. Pools with too few patients are
    suppressed, and the rest are split into equivalence classes until none can be split further.
    Before anything is saved, each class's patient count is validated against the encounter rows.

    The release has `release_row` and the `RELEASED_COLUMNS`, and its order depends only on those.
    The key table maps `release_row` to `ppn` and `enctr`, and lists the `suppressed` encounters.
    Both folders must be new. Intermediate data in the shared folder links the two tables, so
    restrict access to it as well.
    """
    if min_patients < 1:
        raise ValueError("A class needs at least one patient.")
    spark = visits.raw.sparkSession
    require_separate_output(spark, release_path, key_path)
    require_separate_output(spark, key_path, release_path)

    encounters = checkpoint(_build_pooled_encounters(visits))
    scales = {"years": days_per_year_of_age, "day": 1}
    class_lookup = mondrian_classes(
        encounters, scales, min_patients, max_points_per_task
    )
    encounter_key = struct("ppn", "enctr")
    members = salted_join(
        encounters, class_lookup, ["pool", *scales], "left", spread_by=encounter_key
    )
    members = checkpoint(members.drop("pool", *scales))
    classes = _build_validated_classes(members.dropna(subset="part"), min_patients)

    released = salted_join(
        members.drop("area"), classes, ["part"], spread_by=encounter_key
    )
    released = released.select("ppn", "enctr", *RELEASED_COLUMNS)
    released = number_sorted(
        released, "release_row", "class_id", "max_episodes", "ppn", "enctr"
    ).rows
    suppressed = members.where(col("part").isNull()).select("ppn", "enctr")
    key_table = released.select("ppn", "enctr", "release_row").unionByName(
        suppressed, allowMissingColumns=True
    )
    key_table = save_new_table(
        key_table.withColumn("suppressed", col("release_row").isNull()), key_path
    )
    return Release(
        save_new_table(released.select("release_row", *RELEASED_COLUMNS), release_path),
        key_table,
    )


def _build_pooled_encounters(visits: Visits) -> DataFrame:
    encounters = summarise_timeline_encounters(
        visits.encounters(AREA, "age_recode"),
        area=first_episode_value(AREA),
        age=plausible_age(first_episode_value("age_recode")),
    )
    date = to_date("enctr_start_date")
    return encounters.select(
        "ppn",
        "enctr",
        "max_episodes",
        "area",
        "age",
        date.alias("date"),
        to_json(struct("area", col("age").isNotNull().alias("has_age"))).alias("pool"),
        coalesce("age", lit(0)).alias("years"),
        unix_date(date).alias("day"),
    )


def _build_validated_classes(members: DataFrame, min_patients: int) -> DataFrame:
    """Validate class sizes and return each class's ranges, with an id that reveals nothing more."""
    classes = members.groupBy("part", "area").agg(
        F.min("age").alias("age_low"),
        F.max("age").alias("age_high"),
        F.min("date").alias("date_low"),
        F.max("date").alias("date_high"),
        count_distinct("ppn").alias("patients"),
    )
    classes = checkpoint(classes)
    if small_class_count := classes.where(col("patients") < min_patients).count():
        raise SmallClassError(
            f"{small_class_count} classes hold fewer than {min_patients} patients."
        )
    class_key = to_json(struct("area", "age_low", unix_date("date_low")))
    return classes.withColumn("class_id", substring(sha2(class_key, 256), 1, 32))
