"""Emergency care activity reports by month, day, area, facility and diagnosis."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    count_if,
    date_from_unix_date,
    dayofweek,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lit,
    percentile,
    row_number,
    sequence,
    sqrt,
    struct,
    to_date,
    trunc,
    when,
    year,
)

from visitweave.functions.clinical import age_band, is_admission, is_injury
from visitweave.functions.times import (
    seconds_to_hours,
    epoch_seconds,
    add_seconds,
    seconds_between,
)
from visitweave.operators.encounters import (
    final_diagnosis,
    first_episode_value,
    summarise_timeline_encounters,
)
from visitweave.operators.timelines import AggregateSpec, cumulative_window
from visitweave.rules import SECONDS_PER_DAY
from visitweave.schema import AREA, DIAGNOSIS, FACILITY, SEPARATION
from visitweave.storage import checkpoint
from visitweave.visits import Visits

_GRAINS = {
    "facility": ("month_start", "area", "facility"),
    "area": ("month_start", "area"),
    "month": ("month_start",),
    "total": (),
}


def activity_rollup(visits: Visits) -> DataFrame:
    """Count monthly visits, encounters, patients and admissions by facility, by area and in total.

    A transferred patient may be admitted at two hospitals. `admitted_episodes` counts both visits,
    while `admissions` counts only the first admission in each encounter.
    """
    admitted = is_admission(col(SEPARATION))
    encounter_aggs = {
        "first_admitted": AggregateSpec(F.min, when(admitted, col("arrival_dtg")))
    }
    dimensions = {
        "month_start": trunc(to_date("arrival_dtg"), "month"),
        "area": col(AREA),
        "facility": col(FACILITY),
    }
    metrics = {
        "episodes": F.count("*"),
        "encounters": count_if(col("enctr_episode") == 1),
        "patients": count_distinct("ppn"),
        "admitted_episodes": count_if(admitted),
        "admissions": count_if(col("arrival_dtg") == col("first_admitted")),
    }

    def build_grouping_key(grain: str) -> Column:
        key_cols = (
            when(lit(n in _GRAINS[grain]), v).alias(n) for n, v in dimensions.items()
        )
        return struct(lit(grain).alias("grain"), *key_cols)

    # Unlike a rollup, a generator preserves partitioning by patient, so the distinct patient count
    # needs no extra shuffle. The two `per_patient` subsets share no patients, so their counts are
    # additive.
    def aggregate_subset(episodes: DataFrame) -> DataFrame:
        exploded = episodes.select(
            "*", inline(array(*map(build_grouping_key, _GRAINS)))
        )
        return exploded.groupBy("grain", *dimensions).agg(
            *(c.alias(n) for n, c in metrics.items())
        )

    return (
        visits.encounters(SEPARATION, FACILITY, AREA, totals=encounter_aggs)
        .per_patient(aggregate_subset)
        .groupBy("grain", *dimensions)
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )


def encounter_size_distribution(visits: Visits) -> DataFrame:
    """Compute encounter counts and exact duration quantiles by start year and encounter size.

    Quantiles are computed from a histogram with one-second bins, which keeps the aggregation state
    small even for large groups.
    """
    duration = seconds_between(col("enctr_start_date"), col("enctr_disch_date"))
    size_stats = (
        summarise_timeline_encounters(visits.encounters())
        .groupBy(
            year("enctr_start_date").alias("start_year"),
            "max_episodes",
            duration.alias("span"),
        )
        .count()
        .groupBy("start_year", "max_episodes")
        .agg(
            F.sum("count").alias("encounters"),
            percentile("span", [0.5, 0.9], col("count")).alias("spans"),
        )
    )
    year_total = F.sum("encounters").over(Window.partitionBy("start_year"))
    return size_stats.select(
        "start_year",
        "max_episodes",
        "encounters",
        (col("encounters") / year_total).alias("year_share"),
        seconds_to_hours(col("spans")[0]).alias("median_hours"),
        seconds_to_hours(col("spans")[1]).alias("p90_hours"),
    )


def daily_peak_load(visits: Visits) -> DataFrame:
    """Compute arrivals and peak concurrent visits per facility and date.

    Uses a sweep line: each stay is split at midnight into a +1 and a -1 event per day, so days can
    be processed independently. Events are pre-aggregated by second before taking the running sum.
    """
    facility_episodes = visits.episodes(FACILITY).dropna(subset=FACILITY)
    stays = facility_episodes.select(
        col(FACILITY).alias("facility"),
        epoch_seconds(col("arrival_dtg")).alias("start"),
    )
    start = col("start")
    end = start + visits.rules.episode_seconds
    days = sequence(floor(start / SECONDS_PER_DAY), floor(end / SECONDS_PER_DAY))
    midnight = col("day") * SECONDS_PER_DAY

    def build_event(event_time: Column, delta: int, is_arrival: Column) -> Column:
        second_of_day = (event_time - midnight).alias("second")
        return struct(
            second_of_day, lit(delta).alias("change"), is_arrival.alias("arrives")
        )

    events = array(
        build_event(greatest(start, midnight), 1, start >= midnight),
        build_event(end + 1, -1, lit(False)),
    )
    running_window = cumulative_window(
        Window.partitionBy("facility", "day").orderBy("second")
    )
    on_date = date_from_unix_date(col("day").cast("int"))
    return (
        stays.withColumn("day", explode(days))
        .select("facility", "day", inline(events))
        .groupBy("facility", "day", "second")
        .agg(F.sum("change").alias("change"), count_if("arrives").alias("arrivals"))
        .withColumn("present", F.sum("change").over(running_window))
        .groupBy("facility", "day")
        .agg(
            F.sum("arrivals").alias("arrivals"),
            F.max(struct("present", (-col("second")).alias("earliness"))).alias("peak"),
        )
        .select(
            "facility",
            on_date.alias("on_date"),
            "arrivals",
            col("peak.present").alias("peak_present"),
            add_seconds(on_date.cast("timestamp_ntz"), -col("peak.earliness")).alias(
                "peak_at"
            ),
        )
    )


def daily_area_encounters(visits: Visits, first_day: date, last_day: date) -> DataFrame:
    """Count new encounters per area and date, zero-filled for every area that ever had one."""
    daily_counts = checkpoint(
        visits.encounters(AREA)
        .where(col("opens_encounter") & col(AREA).isNotNull())
        .select(col(AREA).alias("area"), to_date("arrival_dtg").alias("on_date"))
        .groupBy("area", "on_date")
        .agg(F.count("*").alias("encounters"))
    )
    dates = explode(sequence(lit(first_day), lit(last_day)))
    date_spine = daily_counts.select("area").distinct().withColumn("on_date", dates)
    return date_spine.join(daily_counts, ["area", "on_date"], "left").fillna(
        {"encounters": 0}
    )


def daily_surges(
    visits: Visits,
    first_day: date,
    last_day: date,
    weeks: int = 8,
    min_encounters: int = 5,
) -> DataFrame:
    """Flag days when an area's count is over three Poisson standard deviations above its baseline.

    The `baseline` is the mean count for the same weekday over the preceding `weeks`.
    """
    daily_counts = daily_area_encounters(
        visits, first_day - timedelta(weeks=weeks), last_day
    )
    weekday_window = Window.partitionBy("area", dayofweek("on_date")).orderBy("on_date")
    count = col("encounters")
    baseline = col("baseline")
    return (
        daily_counts.withColumn(
            "baseline", avg(count).over(weekday_window.rowsBetween(-weeks, -1))
        )
        .where(col("on_date") >= lit(first_day))
        .withColumn(
            "surge", (count >= min_encounters) & (count > baseline + 3 * sqrt(baseline))
        )
    )


def top_diagnoses(visits: Visits, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most frequent final diagnoses of encounters per area and start year."""
    encounters = summarise_timeline_encounters(
        visits.encounters(AREA, DIAGNOSIS),
        area=first_episode_value(AREA),
        diagnosis=final_diagnosis(),
    )
    counts = checkpoint(
        encounters.dropna(subset="diagnosis")
        .groupBy("area", year("enctr_start_date").alias("start_year"), "diagnosis")
        .agg(F.count("*").alias("encounters"))
        .withColumn("group", struct("area", "start_year"))
    )
    totals = counts.groupBy("group").agg(F.sum("encounters").alias("diagnosed"))
    rank_window = Window.partitionBy("group").orderBy(desc("encounters"), "diagnosis")
    return (
        counts.withColumn("rank_no", row_number().over(rank_window))
        .where(col("rank_no") <= top_n)
        .join(totals, "group")
        .select(
            "area",
            "start_year",
            "rank_no",
            "diagnosis",
            "encounters",
            (col("encounters") / col("diagnosed")).alias("encounter_share"),
        )
    )


def injury_encounter_counts(visits: Visits) -> DataFrame:
    """Count injury encounters by start year and age band, alongside the injury visit count."""
    encounters = summarise_timeline_encounters(
        visits.encounters(FACILITY, DIAGNOSIS, "age_recode"),
        age_band=age_band(first_episode_value("age_recode")),
        injuries=count_if(is_injury(col(DIAGNOSIS))),
        several_facilities=F.min(FACILITY) != F.max(FACILITY),
    )
    return (
        encounters.where(col("injuries") > 0)
        .groupBy(year("enctr_start_date").alias("start_year"), "age_band")
        .agg(
            F.count("*").alias("encounters"),
            count_distinct("ppn").alias("patients"),
            F.sum("injuries").alias("injury_episodes"),
            count_if("several_facilities").alias("multi_facility"),
        )
        .withColumn("overcount", col("injury_episodes") / col("encounters"))
    )
