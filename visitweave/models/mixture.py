"""Distinguish continuing care from new events using only the gaps between visits.

The log-transformed gaps are modelled as a Gaussian mixture. A single pass aggregates the visits
into a fine-grained histogram, and expectation-maximisation runs on that. Gaps range from one
second to ten thousand years, so the histogram has fewer than 5,400 bins for any input.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, floor, log

from visitweave.operators.overlaps import with_arrival_gaps
from visitweave.storage import create_local_df
from visitweave.visits import Visits

BIN_WIDTH = 0.005
MIN_GAPS = 100
MIN_STDDEV = 0.1

_MAX_ITERATIONS = 2000
_CONVERGENCE_TOLERANCE = 1e-8
_SCHEMA = "component int, gaps bigint, mix_weight double, mean_log_hours double, sd_log_hours double"


class Mixture(NamedTuple):
    """Gaussian mixture parameters, with components sorted by ascending mean."""

    weights: np.ndarray
    means: np.ndarray
    deviations: np.ndarray


def fit_mixture(values: np.ndarray, counts: np.ndarray, components: int) -> Mixture:
    """Fit a Gaussian mixture to ascending `values` weighted by `counts`, initialised at quantiles."""
    frequencies = counts / counts.sum()
    quantiles = (np.arange(components) + 0.5) / components
    means = values[np.searchsorted(np.cumsum(frequencies), quantiles)]
    overall_stddev = np.sqrt(frequencies @ (values - frequencies @ values) ** 2)
    stddevs = np.full(components, max(overall_stddev / components, MIN_STDDEV))
    weights = np.full(components, 1 / components)

    log_likelihood = -np.inf
    for _ in range(_MAX_ITERATIONS):
        log_densities = (
            np.log(weights / stddevs) - ((values[:, None] - means) / stddevs) ** 2 / 2
        )
        log_marginal = np.logaddexp.reduce(log_densities, axis=1)
        if frequencies @ log_marginal - log_likelihood < _CONVERGENCE_TOLERANCE:
            break
        log_likelihood = frequencies @ log_marginal
        responsibilities = (
            frequencies[:, None] * np.exp(log_densities - log_marginal[:, None])
            + np.finfo(float).tiny
        )
        weights = responsibilities.sum(axis=0)
        means = values @ responsibilities / weights
        variances = (responsibilities * (values[:, None] - means) ** 2).sum(
            axis=0
        ) / weights
        stddevs = np.maximum(np.sqrt(variances), MIN_STDDEV)
    order = np.argsort(means)
    return Mixture(weights[order], means[order], stddevs[order])


def fit_gap_mixture(visits: Visits, components: int = 3) -> DataFrame:
    """Return one row per mixture component, or an empty DataFrame if there are too few gaps to fit."""
    log_hours = log("hours_to_next")
    histogram = (
        with_arrival_gaps(visits.timelines())
        .select("hours_to_next")
        .dropna()
        .groupBy(floor(log_hours / BIN_WIDTH).alias("bin"))
        .agg(avg(log_hours).alias("value"), count("*").alias("gaps"))
        .toArrow()
        .sort_by("bin")
    )
    counts = histogram["gaps"].to_numpy()
    spark = visits.raw.sparkSession
    if counts.sum() < MIN_GAPS:
        return spark.createDataFrame([], _SCHEMA)
    mixture = fit_mixture(histogram["value"].to_numpy(), counts, components)
    return create_local_df(
        spark,
        _SCHEMA,
        component=np.arange(1, components + 1),
        gaps=np.full(components, counts.sum()),
        mix_weight=mixture.weights,
        mean_log_hours=mixture.means,
        sd_log_hours=mixture.deviations,
    )
