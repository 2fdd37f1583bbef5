"""Reports on data quality issues in the source records and their impact on encounters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    inline,
    lead,
    lit,
    min_by,
    struct,
    to_date,
    unix_date,
    when,
    year,
)

from visitweave.functions.clinical import holds, is_death, plausible_age
from visitweave.operators.encounters import (
    encounter_id,
    encounter_key,
    summarise_timeline_encounters,
    summarise_encounters,
)
from visitweave.operators.prepare import (
    VISIT_KEY,
    dedupe_episodes,
    is_valid,
    filter_valid_arrivals,
    filter_valid_episodes,
)
from visitweave.operators.skew import salted_join
from visitweave.schema import FACILITY, SEPARATION
from visitweave.storage import checkpoint
from visitweave.visits import Visits


def duplicate_conflicts(visits: Visits) -> DataFrame:
    """Return one row per duplicated visit, showing which columns conflict between its records.

    `transfer_lost` is true if a transfer is recorded only on records that deduplication drops.
    """
    compared_columns = {
        "record_numbers": "project_recnum",
        "facility_codes": "facility_identifier",
        "separation_codes": "mode_of_separation",
        "triage_codes": "triage_category",
    }
    records = filter_valid_episodes(
        visits.records(*compared_columns.values(), SEPARATION)
    )
    records = checkpoint(
        records.withColumn("transfer", visits.rules.is_transfer()).drop(SEPARATION)
    )
    # Four distinct counts expand their input fivefold, so filter to duplicated visits first.
    duplicate_keys = (
        records.groupBy(*VISIT_KEY).count().where(col("count") > 1).drop("count")
    )
    return (
        salted_join(records, duplicate_keys, VISIT_KEY, "left_semi")
        .groupBy(*VISIT_KEY)
        .agg(
            count("*").alias("copies"),
            F.min("source_row").alias("kept_row"),
            *(
                count_distinct(column).alias(name)
                for name, column in compared_columns.items()
            ),
            (F.max("transfer") & ~min_by("transfer", "source_row")).alias(
                "transfer_lost"
            ),
        )
    )


def explode_codes(visits: Visits) -> DataFrame:
    """Unpivot each record to one row per non-null `code`, with `column_name` and `lookup_name`."""
    code_structs = [
        struct(
            lit(column.code).alias("column_name"),
            lit(column.lookup).alias("lookup_name"),
            col(column.code).alias("code"),
        )
        for column in visits.mappings
    ]
    return (
        visits.records(*(column.code for column in visits.mappings))
        .select("source_row", "ppn", inline(array(*code_structs)))
        .dropna(subset="code")
    )


def unknown_codes(visits: Visits) -> DataFrame:
    """Return the codes in use that have no label.

    `listed` is true if the code is present in its lookup table, but without a label.
    """
    return (
        visits.lookups.look_up(explode_codes(visits))
        .where(col("code_label").isNull())
        .groupBy("column_name", "code", "listed")
        .agg(
            count("*").alias("episodes"),
            count_distinct("ppn").alias("patients"),
            F.min("source_row").alias("first_row"),
        )
    )


def facility_data_quality(visits: Visits) -> DataFrame:
    """Compute missing-value counts, duplicate counts and the valid share per facility code."""
    diagnosis_columns = ("ed_diagnosis_code", "ed_diagnosis_code_sct")
    null_checks = {
        "no_patient": col("ppn"),
        "no_arrival": col("arrival_dtg"),
        "no_separation": col(SEPARATION),
        "no_triage": col("triage_chr"),
        "no_diagnosis": coalesce(*diagnosis_columns),
    }
    raw_counts = (
        visits.records(FACILITY, SEPARATION, "triage_chr", *diagnosis_columns)
        .groupBy("facility_identifier", col(FACILITY).alias("facility"))
        .agg(
            count("*").alias("records"),
            *(
                count_if(value.isNull()).alias(name)
                for name, value in null_checks.items()
            ),
        )
    )
    deduped_counts = (
        dedupe_episodes(visits.records("facility_identifier"))
        .groupBy(col("facility_identifier").alias("kept_code"))
        .agg(count("*").alias("kept"), count_if(is_valid()).alias("valid"))
    )
    return (
        raw_counts.join(
            deduped_counts,
            col("facility_identifier").eqNullSafe(col("kept_code")),
            "left",
        )
        .fillna({"kept": 0, "valid": 0})
        .select(
            *raw_counts.columns,
            (col("records") - col("kept")).alias("duplicates"),
            (col("valid") / col("records")).alias("valid_share"),
        )
    )


def facility_reporting_gaps(
    visits: Visits, min_gap_days: int = 7, lookback_days: int = 28
) -> DataFrame:
    """Find date ranges with no records from a facility, and count its records just before each."""
    daily_counts = (
        filter_valid_arrivals(visits.records(FACILITY))
        .dropna(subset=FACILITY)
        .groupBy(
            col(FACILITY).alias("facility"), to_date("arrival_dtg").alias("on_date")
        )
        .count()
        .withColumn("day", unix_date("on_date"))
    )
    day_window = Window.partitionBy("facility").orderBy("day")
    next_date = lead("on_date").over(day_window)
    return daily_counts.select(
        "facility",
        date_add("on_date", 1).alias("gap_start"),
        date_sub(next_date, 1).alias("gap_end"),
        (datediff(next_date, "on_date") - 1).alias("silent_days"),
        F.sum("count")
        .over(day_window.rangeBetween(1 - lookback_days, 0))
        .alias("records_before"),
    ).where(col("silent_days") >= min_gap_days)


def visits_after_death(visits: Visits) -> DataFrame:
    """Find patient numbers with visits after a recorded death, a sign of linkage or coding errors."""
    died = is_death(col(SEPARATION))
    death_arrival = when(died, col("arrival_dtg"))

    def summarise_after_first_death(episodes: DataFrame) -> DataFrame:
        encounters = summarise_encounters(
            episodes,
            deaths=count_if(died),
            death_arrival=F.min(death_arrival),
            death_row=min_by("source_row", death_arrival),
            death_episode=min_by("enctr_episode", death_arrival),
            last_arrival=F.max("arrival_dtg"),
        )
        cumulative_deaths = F.sum("deaths").over(
            Window.partitionBy("ppn").orderBy("enctr")
        )
        first_death_episode = min_by("death_episode", "enctr")
        return (
            encounters.withColumn("deaths_so_far", cumulative_deaths)
            .where(col("deaths_so_far") > 0)
            .groupBy("ppn")
            .agg(
                min_by("death_row", "enctr").alias("death_row"),
                F.min("death_arrival").alias("death_arrival"),
                (F.sum("max_episodes") - first_death_episode).alias("later_episodes"),
                (min_by("max_episodes", "enctr") - first_death_episode).alias(
                    "same_encounter"
                ),
                (F.sum("deaths") - 1).alias("later_deaths"),
                (count("*") - 1).alias("later_encounters"),
                F.max("last_arrival").alias("last_arrival"),
            )
        )

    deceased_ppns = checkpoint(visits.records(SEPARATION).where(died).select("ppn"))
    summary = visits.encounters(SEPARATION, patients=deceased_ppns).per_patient(
        summarise_after_first_death
    )
    return summary.where(col("later_episodes") > 0)


def encounter_id_collisions(visits: Visits) -> DataFrame:
    """Return encounters whose `enctr_id` collides with another's, each with a unique key.

    The number of encounters per id is bounded by the ways to split its digits into three parts.
    """
    return (
        summarise_timeline_encounters(visits.encounters())
        .withColumn("enctr_id", encounter_id(visits.rules.id_separator))
        .withColumn("sharers", count("*").over(Window.partitionBy("enctr_id")))
        .where(col("sharers") > 1)
        .select(
            "ppn",
            "enctr",
            "max_episodes",
            "enctr_id",
            "sharers",
            encounter_key().alias("enctr_key"),
        )
    )


def reused_record_numbers(visits: Visits) -> DataFrame:
    """Find record numbers shared by distinct visits. An upsert of one would replace them all."""
    return (
        visits.records("project_recnum")
        .dropna(subset="project_recnum")
        .groupBy("project_recnum", *VISIT_KEY)
        .agg(count("*").alias("copies"), F.min("source_row").alias("first_row"))
        .groupBy("project_recnum")
        .agg(
            F.sum("copies").alias("records"),
            count("*").alias("visits"),
            holds(F.min("ppn") != F.max("ppn")).alias("several_patients"),
            F.min("first_row").alias("first_row"),
        )
        .where(col("visits") > 1)
    )


def age_conflicts(visits: Visits) -> DataFrame:
    """Find patient numbers whose recorded ages imply inconsistent birth years.

    Arrival year minus age gives the birth year, or the year after if the birthday hasn't occurred
    yet. One person therefore has at most two implied birth years, which are consecutive.
    """
    birth_year = year("arrival_dtg") - plausible_age(col("age_recode"))
    return (
        visits.records("age_recode")
        .dropna(subset="ppn")
        .groupBy("ppn")
        .agg(
            count(birth_year).alias("records"),
            F.min(birth_year).alias("earliest_birth_year"),
            F.max(birth_year).alias("latest_birth_year"),
        )
        .where(col("latest_birth_year") - col("earliest_birth_year") > 1)
    )
