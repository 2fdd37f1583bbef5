"""Impute a missing arrival date or time from the recorded departure.

A visit without a parseable arrival joins no encounter and can split one in two. Often only the date
or only the time is missing or invalid, or the date is a system default. Two methods handle this:

    date_from_departure   use the latest timestamp at or before the departure with the recorded
                          time of day; this is exact for stays shorter than a day
    time_from_stay        subtract the median stay for the facility and triage level from the
                          departure, clamped to the recorded day; this is an estimate

Departures are used only at *reliable* facilities, where most visits with both timestamps depart
within a day after arrival. Date and time formats aren't inferred here; configure them in the rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile,
    pmod,
    transform,
    when,
)

from visitweave.functions.text import cleaned
from visitweave.functions.times import (
    epoch_seconds,
    parse_day_first,
    add_seconds,
    timestamp_ntz_literal,
    format_date,
    format_time,
)
from visitweave.operators.prepare import cast_codes_to_string
from visitweave.operators.skew import null_safe_join, salted_join
from visitweave.rules import SECONDS_PER_DAY, SECONDS_PER_HOUR
from visitweave.schema import resolve_source_columns, require_columns
from visitweave.storage import materialize_to_parquet
from visitweave.visits import Visits

FROM_DEPARTURE = "date_from_departure"
FROM_STAY = "time_from_stay"
MIN_RELIABILITY = 0.9
# Groups with fewer stays fall back to the triage level's median across all facilities.
MIN_STAYS = 20

# Sentinel value that source systems write for a missing date.
_DEFAULT_DATE = "1970-01-01"
_SECONDS_PER_MINUTE = 60
_GROUP_KEYS = {"_facility": "facility_identifier", "_triage": "triage_category"}
_DATETIME_COLUMNS = ("arrival_date", "arrival_time", "departure_date", "departure_time")


def recover_arrivals(
    visits: Visits, min_reliability: float = MIN_RELIABILITY
) -> DataFrame:
    """Report the recovery result for each raw row with an unparseable or default-date arrival.

    Returns `source_row`, `ppn`, the missing part as `lost` (`date`, `time` or `both`), the method
    as `recovered_by` and the imputed `arrival_dtg`. The last two are null if recovery fails.
    """
    date_seconds = col("_day")
    time_seconds = col("_clock")
    missing_part = (
        when(date_seconds.isNotNull(), "time")
        .when(time_seconds.isNotNull(), "date")
        .otherwise("both")
    )
    # The generator blocks predicate pushdown, which would make Spark parse every row again.
    is_complete = explode(array((date_seconds + time_seconds).isNotNull()))
    incomplete_df = (
        _with_recovery_inputs(visits)
        .withColumn("_whole", is_complete)
        .where("NOT _whole")
    )
    return _with_imputed_arrival(
        incomplete_df, _compute_stay_stats(visits, min_reliability)
    ).select(
        "source_row",
        "ppn",
        missing_part.alias("lost"),
        col("_method").alias("recovered_by"),
        col("_moment").alias("arrival_dtg"),
    )


def with_recovered_arrivals(
    visits: Visits, min_reliability: float = MIN_RELIABILITY
) -> DataFrame:
    """Return the raw visits with recovered dates and times filled in, usable as input to any job.

    Recovered values use the first configured format, so the same rules can parse the result.
    `recovered_by` records the method and `reported_as` keeps the original string. All other values
    are unchanged, including the audit values from an earlier recovery.
    """
    df = _with_imputed_arrival(
        _with_recovery_inputs(visits), _compute_stay_stats(visits, min_reliability)
    )
    method = col("_method")
    date = col("arrival_date")
    time = col("arrival_time")
    is_date_imputed = method == FROM_DEPARTURE
    is_time_imputed = method == FROM_STAY
    date_formats, time_formats = visits.rules.formats
    # Few rows need formatting. Wrapping it in `transform` keeps it out of the whole-stage codegen
    # method, which would otherwise be too large for the JVM to compile.
    date_text = transform(
        array("_moment"), lambda ts: format_date(ts, date_formats[0])
    )[0]
    time_text = transform(
        array("_moment"), lambda ts: format_time(ts, time_formats[0])
    )[0]
    arrival_columns = {
        "arrival_date": when(is_date_imputed, date_text).otherwise(date),
        "arrival_time": when(is_time_imputed, time_text).otherwise(time),
    }
    audit_columns = {
        "recovered_by": method,
        "reported_as": when(is_date_imputed, date).when(is_time_imputed, time),
    }
    audit_columns |= {
        name: coalesce(audit_columns[name], name)
        for name in audit_columns
        if name in df.columns
    }
    temp_columns = set(df.columns) - set(visits.raw.columns)
    return df.withColumns(arrival_columns | audit_columns).drop(*temp_columns)


def evaluate_recovery_accuracy(
    visits: Visits, min_reliability: float = MIN_RELIABILITY
) -> DataFrame:
    """Measure the accuracy of both imputation methods on visits with complete timestamps.

    Returns one row per `facility_identifier` with its `reliable` flag and the number of visits
    with both timestamps as `tested`. With dates masked, `dates_right` counts exact recoveries.
    With times masked, `times_estimated` counts estimates, `times_within_hour` counts those within
    an hour, and `mean_error_minutes` is their mean absolute error. The evaluation is in-sample:
    the medians come from the same visits.
    """
    df = _join_stay_stats(
        _with_recovery_inputs(visits), _compute_stay_stats(visits, min_reliability)
    )
    arrival = col("_day") + col("_clock")
    error = F.abs(_impute_time_from_stay() - arrival)
    return df.groupBy(col("_facility").alias("facility_identifier")).agg(
        F.max("_reliable").alias("reliable"),
        count(_stay_seconds()).alias("tested"),
        count_if(_impute_date_from_departure() == arrival).alias("dates_right"),
        count(error).alias("times_estimated"),
        count_if(error <= SECONDS_PER_HOUR).alias("times_within_hour"),
        (avg(error) / _SECONDS_PER_MINUTE).alias("mean_error_minutes"),
    )


def _with_recovery_inputs(visits: Visits) -> DataFrame:
    """Return the raw rows with group keys, plus `_day`, `_clock` and `_departure` in seconds."""
    code_columns = resolve_source_columns(_GROUP_KEYS.values(), visits.mappings)
    require_columns(visits.raw, [*_DATETIME_COLUMNS, *code_columns], "the episodes")
    date_formats, time_formats = visits.rules.formats
    placeholders = {"_day": lit("0:0:0"), "_clock": lit("1/1/1970")}
    df = cast_codes_to_string(visits.raw, visits.mappings).withColumns(placeholders)
    df = parse_day_first(df, "arrival_date", "_day", "_day", date_formats=date_formats)
    df = parse_day_first(
        df, "_clock", "arrival_time", "_clock", time_formats=time_formats
    )
    df = parse_day_first(
        df, "departure_date", "departure_time", "_departure", date_formats, time_formats
    )

    def epoch_seconds_unless_default(name: str) -> Column:
        is_not_default = col(name).cast("date") != lit(_DEFAULT_DATE).cast("date")
        return when(is_not_default, epoch_seconds(col(name)))

    epoch_columns = {
        name: epoch_seconds_unless_default(name) for name in ("_day", "_departure")
    }
    group_columns = dict(zip(_GROUP_KEYS, map(cleaned, code_columns)))
    return df.withColumns(
        {**epoch_columns, "_clock": epoch_seconds(col("_clock")), **group_columns}
    )


def _stay_seconds() -> Column:
    return col("_departure") - col("_day") - col("_clock")


def _compute_stay_stats(visits: Visits, min_reliability: float) -> DataFrame:
    """Compute each group's median stay in seconds (`_usual_stay`) and facility `_reliable` flag.

    Stays are pre-aggregated into minute buckets before the shuffle, so no group exceeds 1,442 rows.
    """
    if not 0 <= min_reliability <= 1:
        raise ValueError(
            f"The least reliability must be from 0 to 1, not {min_reliability}."
        )
    is_plausible = _stay_seconds().between(0, SECONDS_PER_DAY - 1)
    minutes = when(is_plausible, floor(_stay_seconds() / _SECONDS_PER_MINUTE)).alias(
        "minutes"
    )
    stay_counts = (
        _with_recovery_inputs(visits)
        .groupBy(*_GROUP_KEYS, is_plausible.alias("plausible"), minutes)
        .count()
    )
    stay_counts = materialize_to_parquet(stay_counts, "stay-counts")

    def count_stays_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")))

    median = (percentile("minutes", 0.5, col("count")) * _SECONDS_PER_MINUTE).cast(
        "bigint"
    )
    plausible_count = count_stays_where(col("plausible"))
    tested_count = count_stays_where(col("plausible").isNotNull())
    is_reliable = coalesce(plausible_count / tested_count, lit(0.0)) >= min_reliability
    group_stats = stay_counts.groupBy(*_GROUP_KEYS).agg(
        when(plausible_count >= MIN_STAYS, median).alias("own")
    )
    triage_stats = stay_counts.groupBy("_triage").agg(median.alias("general"))
    facility_stats = stay_counts.groupBy("_facility").agg(
        is_reliable.alias("_reliable")
    )
    group_stats = null_safe_join(group_stats, triage_stats, ["_triage"], "inner")
    group_stats = null_safe_join(group_stats, facility_stats, ["_facility"], "inner")
    median_stay = coalesce("own", "general").alias("_usual_stay")
    return materialize_to_parquet(
        group_stats.select(*_GROUP_KEYS, median_stay, "_reliable"), "habits"
    )


def _join_stay_stats(df: DataFrame, stay_stats: DataFrame) -> DataFrame:
    # The stats are materialized, so Spark knows their size and broadcasts them only if small.
    return salted_join(df, stay_stats, list(_GROUP_KEYS), "left", nulls_match=True)


def _impute_date_from_departure() -> Column:
    departure = col("_departure")
    return departure - pmod(departure - col("_clock"), lit(SECONDS_PER_DAY))


def _impute_time_from_stay() -> Column:
    """Estimate the arrival minute on the recorded day; null unless departure is that day or the next."""
    departure_offset = col("_departure") - col("_day")
    median_stay = col("_usual_stay")
    time_seconds = least(
        greatest(departure_offset - median_stay, lit(0)), lit(SECONDS_PER_DAY - 1)
    )
    can_impute = (
        departure_offset.between(0, 2 * SECONDS_PER_DAY - 1) & median_stay.isNotNull()
    )
    return when(
        can_impute, col("_day") + time_seconds - time_seconds % _SECONDS_PER_MINUTE
    )


def _with_imputed_arrival(df: DataFrame, stay_stats: DataFrame) -> DataFrame:
    """Add the imputed `_moment` and its `_method` to the recovery inputs; null if not imputed."""
    is_date_missing = col("_day").isNull()
    is_time_missing = col("_clock").isNull()
    seconds = when(is_date_missing, _impute_date_from_departure()).when(
        is_time_missing, _impute_time_from_stay()
    )
    arrival = add_seconds(
        timestamp_ntz_literal("1970-01-01"), when(col("_reliable"), seconds)
    )
    method = when(is_date_missing, FROM_DEPARTURE).otherwise(FROM_STAY)
    imputed_df = _join_stay_stats(df, stay_stats).withColumn("_moment", arrival)
    return imputed_df.withColumn("_method", when(col("_moment").isNotNull(), method))
