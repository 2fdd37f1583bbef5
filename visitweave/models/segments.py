"""Segment patients by visit frequency and severity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit, log, stddev_pop

from visitweave.functions.clinical import is_admission, is_urgent
from visitweave.models.fitted import strip_training_summary
from visitweave.schema import SEPARATION
from visitweave.storage import checkpoint
from visitweave.visits import Visits

FEATURES = ("log_encounters", "transfer_share", "admitted_share", "urgent_share")


def build_patient_profiles(visits: Visits) -> DataFrame:
    """Compute each patient's log encounter count and shares of transferred, admitted and urgent visits."""

    def share(condition: Column) -> Column:
        return count_if(condition) / count("*")

    def aggregate_features(episodes: DataFrame) -> DataFrame:
        return episodes.groupBy("ppn").agg(
            log(count_if("opens_encounter")).alias("log_encounters"),
            share(visits.rules.is_transfer()).alias("transfer_share"),
            share(is_admission(col(SEPARATION))).alias("admitted_share"),
            share(is_urgent(col("triage_category"))).alias("urgent_share"),
        )

    return visits.encounters(SEPARATION, "triage_category").per_patient(
        aggregate_features
    )


def cluster_patients(visits: Visits, segments: int = 6, n_init: int = 2) -> DataFrame:
    """Assign each profile a 1-based `segment` using k-means on standardised features.

    Millions of patients share few distinct profiles, so k-means runs on those, weighted by patient
    count. The model with the lowest training cost across `n_init` random initialisations is used.
    """
    profiles = checkpoint(build_patient_profiles(visits))
    stddevs = profiles.agg(*map(stddev_pop, FEATURES)).first()
    if not any(stddevs):
        return profiles.withColumn("segment", lit(1))

    scaled_features = array_to_vector(
        array(*(col(name) / (stddev or 1) for name, stddev in zip(FEATURES, stddevs)))
    )
    distinct_profiles = checkpoint(
        profiles.groupBy(*FEATURES).count().withColumn("features", scaled_features)
    )
    kmeans = KMeans(k=segments, weightCol="count", maxIter=100, tol=1e-3)
    models = (kmeans.setSeed(seed).fit(distinct_profiles) for seed in range(n_init))
    best_model = strip_training_summary(
        profiles.sparkSession, min(models, key=lambda m: m.summary.trainingCost)
    )
    predictions = best_model.transform(profiles.withColumn("features", scaled_features))
    return predictions.select(
        "ppn", *FEATURES, (col("prediction") + 1).alias("segment")
    )
