"""Approximate distinct patient counts and quantiles of the time between visits."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    trunc,
    when,
)

from visitweave.operators.overlaps import with_arrival_gaps
from visitweave.operators.prepare import filter_valid_episodes
from visitweave.operators.ranking import number_sorted
from visitweave.operators.skew import get_shuffle_partitions
from visitweave.schema import AREA, FACILITY, SEPARATION
from visitweave.sketches.merging import SKETCH_BITS, merge_salt
from visitweave.storage import save_new_table
from visitweave.visits import Visits

_FACILITIES_PER_BLOCK = 24


def save_monthly_sketches(visits: Visits, path: str) -> DataFrame:
    """Save the exact `records` count and a HyperLogLog patient `sketch` per area and month."""
    month = trunc(to_date("arrival_dtg"), "month").alias("month_start")
    sketches = (
        filter_valid_episodes(visits.records(AREA))
        .dropna(subset=AREA)
        .groupBy(col(AREA).alias("area"), month)
        .agg(
            count("*").alias("records"),
            hll_sketch_agg("ppn", SKETCH_BITS).alias("sketch"),
        )
    )
    return save_new_table(sketches, path)


def _sketch_merge_aggregates() -> list[Column]:
    return [
        F.sum("records").alias("records"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_patients"),
    ]


def estimate_patients_between(
    sketches: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Estimate distinct patients per area over a range of months, using only saved sketches."""
    in_range = sketches.where(col("month_start").between(first_month, last_month))
    return in_range.groupBy("area").agg(*_sketch_merge_aggregates())


def estimate_patients_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per area by month, by year and overall, plus a grand total."""
    grain = (
        when(col("month_start").isNotNull(), "month")
        .when(col("year_start").isNotNull(), "year")
        .when(col("area").isNotNull(), "area")
        .otherwise("total")
    )
    return (
        sketches.withColumn("year_start", trunc("month_start", "year"))
        .rollup("area", "year_start", "month_start")
        .agg(*_sketch_merge_aggregates())
        .select(
            grain.alias("grain"),
            "area",
            coalesce("month_start", "year_start").alias("period_start"),
            "records",
            "approx_patients",
        )
    )


def estimate_shared_patients(visits: Visits) -> DataFrame:
    """Estimate the size of the patient intersection and union for each pair of facilities.

    Visits are aggregated into one theta sketch per facility in a single pass. Only the sketches
    are self-joined, so the join cost depends on the number of facilities, not of patients.

    A sketch is thousands of times larger than Spark's size estimate for a binary value, so
    sketches must not be broadcast. Facilities are joined in blocks, which shuffles each sketch
    once per block instead of once per pair.
    """
    spark = visits.raw.sparkSession
    sketches = (
        visits.records(FACILITY)
        .dropna(subset=["ppn", FACILITY])
        .groupBy(col(FACILITY).alias("facility"), merge_salt(spark))
        .agg(theta_sketch_agg("ppn", SKETCH_BITS).alias("sketch"))
        .groupBy("facility")
        .agg(theta_union_agg("sketch", SKETCH_BITS).alias("sketch"))
        .withColumn("patients", theta_sketch_estimate("sketch"))
    )
    ranked, num_facilities = number_sorted(sketches, "place", "facility")
    ranked = ranked.withColumn("block", floor(col("place") / _FACILITIES_PER_BLOCK))
    left, right = (
        ranked.toDF(*(f"{name}_{side}" for name in ranked.columns)) for side in "ab"
    )
    later_blocks = explode(
        sequence("block_a", lit(num_facilities // _FACILITIES_PER_BLOCK))
    )
    earlier_blocks = explode(sequence(lit(0), "block_b"))
    num_partitions = get_shuffle_partitions(spark)
    join_keys = ["block_a", "block_b"]
    left = left.withColumn("block_b", later_blocks).repartition(
        num_partitions, *join_keys
    )
    right = right.withColumn("block_a", earlier_blocks).repartition(
        num_partitions, *join_keys
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    union_size = col("patients_a") + col("patients_b") - col("approx_shared")
    return (
        left.join(right.hint("merge"), join_keys)
        .where(col("place_a") < col("place_b"))
        .withColumn(
            "approx_shared", least(intersection_size, "patients_a", "patients_b")
        )
        .select(
            "facility_a",
            "facility_b",
            "approx_shared",
            union_size.alias("approx_either"),
        )
    )


def estimate_gap_quantiles(
    visits: Visits,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 95),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate percentiles of hours to the next visit, by the earlier visit's separation mode.

    The relative rank error of each estimate is at most 1 / `accuracy`.
    """
    estimates = percentile_approx(
        "hours_to_next", [p / 100 for p in percentiles], accuracy
    )
    gap_stats = (
        with_arrival_gaps(visits.timelines(SEPARATION))
        .select(SEPARATION, "hours_to_next")
        .dropna(subset="hours_to_next")
        .groupBy(SEPARATION)
        .agg(count("*").alias("gaps"), estimates.alias("estimates"))
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "estimates"))
    return gap_stats.select(
        SEPARATION, "gaps", by_percentile.alias("pct", "approx_hours")
    ).select(SEPARATION, "pct", "gaps", "approx_hours")
