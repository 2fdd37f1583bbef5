"""Tests that jobs can share a SparkSession without interfering with each other."""

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from visitweave.queries import predictions


@pytest.mark.parametrize(
    "query",
    [
        predictions.predict_admission,
        predictions.patient_segments,
        predictions.forecast_area_encounters,
        predictions.code_diagnosis_text,
    ],
)
def test_model_queries_run_after_session_has_observed_metrics(spark, data_dir, query):
    observation = Observation()
    spark.range(3).observe(observation, count("*").alias("rows")).collect()
    assert observation.get == {"rows": 3}
    assert query(spark, data_dir).collect()
