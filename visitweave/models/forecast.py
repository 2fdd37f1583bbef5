"""Forecast each area's daily number of new encounters."""

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    datediff,
    dayofweek,
    lit,
    log,
    sin,
    when,
)

from visitweave.models.fitted import strip_training_summary
from visitweave.reports.activity import daily_area_encounters
from visitweave.storage import checkpoint
from visitweave.visits import Visits

_DAYS_PER_YEAR = 365.25
_YEARLY_FOURIER_ORDER = 2
# Just enough regularisation to keep the coefficients finite when there are very few encounters.
_REG_PARAM = 1e-3


def _calendar_features(start_date: date) -> Column:
    elapsed_years = datediff("on_date", lit(start_date)) / _DAYS_PER_YEAR
    weekday_dummies = [
        (dayofweek("on_date") == day).cast("double") for day in range(2, 8)
    ]
    fourier_terms = [
        trig_fn(2 * math.pi * harmonic * elapsed_years)
        for harmonic in range(1, _YEARLY_FOURIER_ORDER + 1)
        for trig_fn in (sin, cos)
    ]
    return array_to_vector(array(elapsed_years, *weekday_dummies, *fourier_terms))


def forecast_area_encounters(
    visits: Visits, start_date: date, train_end_date: date, end_date: date
) -> DataFrame:
    """Return forecast and actual counts for the days after `train_end_date` through `end_date`.

    A Poisson regression fits the trend, day-of-week effects and yearly seasonality across all
    areas, with the log of each area's mean count as an offset. Training uses only the counts from
    `start_date` through `train_end_date`; areas with no encounters in that period are excluded.
    """
    is_training = col("on_date") <= lit(train_end_date)
    area_mean = avg(when(is_training, col("encounters"))).over(
        Window.partitionBy("area")
    )
    daily_counts = checkpoint(
        daily_area_encounters(visits, start_date, end_date)
        .withColumn("level", area_mean)
        .where(col("level") > 0)
        .withColumns(
            {"log_level": log("level"), "features": _calendar_features(start_date)}
        )
    )
    if daily_counts.isEmpty():
        predictions = daily_counts.withColumn("prediction", col("level"))
    else:
        regression = GeneralizedLinearRegression(
            family="poisson",
            labelCol="encounters",
            offsetCol="log_level",
            regParam=_REG_PARAM,
        )
        model = strip_training_summary(
            daily_counts.sparkSession, regression.fit(daily_counts.where(is_training))
        )
        predictions = model.transform(daily_counts.where(~is_training))
    return predictions.select(
        "area",
        "on_date",
        col("encounters").alias("actual_encounters"),
        col("prediction").alias("forecast_encounters"),
    )
