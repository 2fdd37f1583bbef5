"""Confidence intervals for visits per encounter, using a patient-level cluster bootstrap."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    sort_array,
    struct,
    xxhash64,
    year,
)

from visitweave.operators.encounters import first_episode_value, summarise_encounters
from visitweave.schema import AREA
from visitweave.visits import Visits, is_identified_patient

_GROUP_KEYS = ("area", "start_year")


def bootstrap_overcount_intervals(
    visits: Visits, level: float = 0.95, n_resamples: int = 4000, seed: int = 0
) -> DataFrame:
    """Compute episodes per encounter by area and start year, with percentile bootstrap intervals.

    A patient's encounters are correlated, so patients are resampled with all their encounters.
    Patients with the same encounter and episode counts are interchangeable, so Spark aggregates
    each group into a histogram of those pairs. Resampling its patients with replacement is then
    exactly one multinomial draw over the bins, whose cost doesn't grow with the patient count.

    An encounter is assigned to its first episode's area, and the placeholder patient is excluded.
    The result is deterministic for a given dataset and `seed`.
    """
    if not 0 < level < 1 or n_resamples < 1:
        raise ValueError(
            "The level must lie between 0 and 1, with at least one resample."
        )

    def count_per_patient(episodes: DataFrame) -> DataFrame:
        encounters = summarise_encounters(episodes, area=first_episode_value(AREA))
        with_year = encounters.withColumn("start_year", year("enctr_start_date"))
        return with_year.groupBy("ppn", *_GROUP_KEYS).agg(
            count("*").alias("encounters"), F.sum("max_episodes").alias("episodes")
        )

    # Nested functions are pickled by value, so executors don't need this package installed.
    def compute_interval(histogram: pa.StructArray, group_hash: int) -> np.ndarray:
        encounters, episodes, patients = (
            column.to_numpy() for column in histogram.flatten()
        )
        rng = np.random.default_rng([seed, abs(group_hash)])
        n_patients = patients.sum()
        resamples = (
            rng.multinomial(n_patients, patients / n_patients)
            for _ in range(n_resamples)
        )
        ratios = [(counts @ episodes) / (counts @ encounters) for counts in resamples]
        return np.quantile(
            ratios, [(1 - level) / 2, (1 + level) / 2], method="inverted_cdf"
        )

    @arrow_udf("array<double>")
    def interval_udf(histograms: pa.Array, group_hashes: pa.Array) -> pa.Array:
        intervals = map(
            compute_interval,
            (histogram.values for histogram in histograms),
            group_hashes.to_pylist(),
        )
        return pa.array(list(intervals), pa.list_(pa.float64()))

    count_cols = ("encounters", "episodes")
    groups = (
        visits.where(is_identified_patient())
        .encounters(AREA)
        .per_patient(count_per_patient)
        .groupBy(*_GROUP_KEYS, *count_cols)
        .count()
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.sum("count").alias("patients"),
            *(F.sum(col(name) * col("count")).alias(name) for name in count_cols),
            sort_array(collect_list(struct(*count_cols, "count"))).alias("kinds"),
        )
    )
    return groups.withColumn(
        "limits", interval_udf("kinds", xxhash64(*_GROUP_KEYS))
    ).select(
        *_GROUP_KEYS,
        "patients",
        *count_cols,
        (col("episodes") / col("encounters")).alias("overcount"),
        col("limits")[0].alias("ci_low"),
        col("limits")[1].alias("ci_high"),
    )
