"""Re-identification risk assessment for a de-identified release."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    struct,
    when,
)

from visitweave.operators.timelines import Timelines
from visitweave.schema import SEPARATION
from visitweave.storage import row_hash

# Visit attributes an attacker may know. Levels are cumulative: each includes the preceding columns.
QUASI_IDENTIFIERS = {
    "age": "age_band",
    "triage": "triage_chr",
    "separation": SEPARATION,
    "days": "days_since",
    "seconds": "seconds_since",
}

_HASH_HALVES = ("high", "low")


def assess_reidentification_risk(
    release: DataFrame, rarity_threshold: int = 5
) -> DataFrame:
    """Count the patients whose full visit history is unique or rare.

    A patient's *profile* is the ordered sequence of their visits' quasi-identifiers. Profiles are
    compared by a 128-bit digest that XORs a hash of each visit's position and values, so histories
    of any length never have to be collected.

    Args:
        release: The rows written by `release_episodes`. No key or secret is required.
        rarity_threshold: A profile is rare if fewer than this many patients share it.

    Returns:
        For each `knowledge` level, one row per number of `visits` plus a total row where `visits`
        is null. The metrics are `patients`, `profiles`, `unique_patients`, `rare_patients` and
        `unique_share`.
    """
    episodes = release.select(
        col("pseudonym").alias("ppn"),
        col("shifted_arrival").alias("arrival_dtg"),
        col("enctr_episode").alias("source_row"),
        "age_band",
        "triage_chr",
        SEPARATION,
    )
    timelines = Timelines.of(episodes).with_neighbours(
        lambda neighbours: {
            "days_since": datediff("arrival_dtg", neighbours.before("arrival_dtg")),
            "seconds_since": neighbours.seconds_since(),
        }
    )

    def hash_profile(level_index: int, level_name: str) -> Column:
        columns = [
            col(name)
            for name in (
                "visit_no",
                *list(QUASI_IDENTIFIERS.values())[: level_index + 1],
            )
        ]
        hash_halves = (
            bit_xor(row_hash(lit(half), *columns)).alias(half) for half in _HASH_HALVES
        )
        return struct(lit(level_name).alias("knowledge"), *hash_halves)

    profiles = array(
        *(hash_profile(*level) for level in enumerate(QUASI_IDENTIFIERS))
    ).alias("profiles")
    patients = timelines.with_running_total("visit_no", lit(1)).per_patient(
        lambda df: df.groupBy("ppn").agg(count("*").alias("visits"), profiles)
    )
    patient_count = col("count")
    return (
        patients.select("visits", inline("profiles"))
        .groupBy("knowledge", "visits", *_HASH_HALVES)
        .count()
        .groupingSets([["knowledge", "visits"], ["knowledge"]], "knowledge", "visits")
        .agg(
            F.sum(patient_count).alias("patients"),
            count("*").alias("profiles"),
            count_if(patient_count == 1).alias("unique_patients"),
            F.sum(
                when(patient_count < rarity_threshold, patient_count).otherwise(0)
            ).alias("rare_patients"),
        )
        .withColumn("unique_share", col("unique_patients") / col("patients"))
    )
