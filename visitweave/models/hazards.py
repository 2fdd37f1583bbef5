"""Cox regression: estimate the effect of covariates on the rate of patient return visits.

The partial likelihood only needs sums over each day's risk set. Each Newton step is therefore a
single aggregation by day, and the driver collects one row per day of follow-up.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    count,
    count_if,
    expr,
    lit,
    log,
    shiftleft,
)

from visitweave.functions import clinical
from visitweave.functions.clinical import holds
from visitweave.operators.encounters import last_episode_value
from visitweave.reports.patients import build_follow_up_encounters
from visitweave.schema import DIAGNOSIS, SEPARATION
from visitweave.storage import checkpoint, create_local_df
from visitweave.visits import Visits, is_identified_patient

_MAX_ITERATIONS = 40
_CONVERGENCE_TOLERANCE = 1e-9
# If the information matrix's smallest eigenvalue per event is below this, the fit is not identifiable.
_MIN_INFORMATION = 1e-11
_MAX_STEP_SIZE = 5.0


class CoxFit(NamedTuple):
    """Case and event counts, plus per-term estimates (None if there is no unique finite fit)."""

    cases: int
    events: int
    coefficients: np.ndarray | None
    std_errors: np.ndarray | None


class _Likelihood(NamedTuple):
    value: float
    gradient: np.ndarray
    information: np.ndarray


def return_hazards(visits: Visits, follow_up_end: date) -> DataFrame:
    """Estimate the effects of age, urgency, outcome and prior utilisation on the return rate.

    Follow-up is defined as in `time_to_return`, excluding the placeholder patient. A single
    multivariable model gives each `term` its `hazard_ratio` and the `std_error` of the log hazard
    ratio. Standard errors treat a patient's encounters as independent, so they are underestimated.
    """
    age = col("age_recode")
    separation = col(SEPARATION)
    episode_flags = {
        "child": holds(age.between(0, 17)),
        "older": holds(age.between(65, clinical.MAX_PLAUSIBLE_AGE)),
        "urgent": clinical.is_urgent(col("triage_category")),
        "admitted": clinical.is_admission(separation),
        "did_not_wait": holds(separation == clinical.DID_NOT_WAIT),
        "injury": clinical.is_injury(col(DIAGNOSIS)),
    }
    # Pack the flags into a bitmask so that each sort and aggregation only carries one value.
    bitmask = sum(
        shiftleft(flag.cast("int"), bit)
        for bit, flag in enumerate(episode_flags.values())
    )
    terms: dict[str, Column] = {
        name: bit_get(last_episode_value("traits"), lit(bit))
        for bit, name in enumerate(episode_flags)
    }
    terms |= {"multi_episode": count("*") > 1, "log_enctr": log("enctr")}
    episodes = visits.where(is_identified_patient()).encounters(
        SEPARATION,
        DIAGNOSIS,
        "age_recode",
        "triage_category",
        marks={"traits": bitmask},
    )
    cases = episodes.per_patient(
        lambda df: build_follow_up_encounters(df, follow_up_end, **terms)
    )
    fit = fit_cox(cases, list(terms), "day_no", "came_back")
    has_estimates = fit.coefficients is not None
    return create_local_df(
        visits.raw.sparkSession,
        "term string, encounters bigint, returned bigint, hazard_ratio double, std_error double",
        term=list(terms),
        encounters=[fit.cases] * len(terms),
        returned=[fit.events] * len(terms),
        hazard_ratio=np.exp(fit.coefficients) if has_estimates else [None] * len(terms),
        std_error=fit.std_errors if has_estimates else [None] * len(terms),
    )


def fit_cox(cases: DataFrame, terms: Sequence[str], day: str, event: str) -> CoxFit:
    """Fit an unpenalised Cox proportional hazards model, using Breslow's method for ties.

    Args:
        cases: Rows with the non-null numeric or boolean covariates named in `terms`.
        day: Name of the duration column, in whole days through which a case is at risk.
        event: Name of the event indicator column: true if the event occurred that day, false if censored.
    """
    covariates = [
        col(term).cast("double").alias(f"x{n}") for n, term in enumerate(terms, 1)
    ]
    # Collapse identical cases into one weighted row so iteration cost doesn't scale with encounters.
    kinds = cases.groupBy(col(day).alias("day"), lit(1.0).alias("x0"), *covariates).agg(
        count("*").alias("cases"), count_if(event).alias("events")
    )
    kinds = checkpoint(kinds)
    sum_exprs = [f"sum(events * x{n})" for n in range(1, len(terms) + 1)]
    n_cases, n_events, *observed_sums = kinds.selectExpr(
        "sum(cases)", "sum(events)", *sum_exprs
    ).first()
    estimates = (
        _maximise_likelihood(kinds, np.array(observed_sums), n_events)
        if n_events
        else None
    )
    return CoxFit(n_cases or 0, n_events or 0, *(estimates or (None, None)))


def _maximise_likelihood(
    kinds: DataFrame, observed_sums: np.ndarray, n_events: int
) -> tuple[np.ndarray, np.ndarray] | None:
    """Run Newton's method with step halving. Divergence shows as a near-singular information matrix."""
    coefficients = np.zeros(len(observed_sums))
    current = _compute_likelihood(kinds, observed_sums, coefficients)
    for _ in range(_MAX_ITERATIONS):
        if np.linalg.eigvalsh(current.information)[0] < _MIN_INFORMATION * n_events:
            return None
        step = np.linalg.solve(current.information, current.gradient)
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return coefficients + step, np.sqrt(
                np.diag(np.linalg.inv(current.information))
            )
        step *= min(1.0, _MAX_STEP_SIZE / np.abs(step).max())
        lower_bound = current.value - _CONVERGENCE_TOLERANCE * (1 + abs(current.value))
        while (
            current := _compute_likelihood(kinds, observed_sums, coefficients + step)
        ).value < lower_bound:
            step /= 2
        coefficients += step
    return None


def _compute_likelihood(
    kinds: DataFrame, observed_sums: np.ndarray, coefficients: np.ndarray
) -> _Likelihood:
    """Compute the log partial likelihood, its gradient and the information matrix.

    Because `x0` = 1, the weighted pairwise products of covariates give all the risk set sums.
    """
    row_idx, col_idx = np.triu_indices(len(coefficients) + 1)
    linear_predictor = " + ".join(
        f"{value!r}D * x{n}" for n, value in enumerate(coefficients.tolist(), 1)
    )
    products = (expr(f"sum(weight * x{i} * x{j})") for i, j in zip(row_idx, col_idx))
    weighted = kinds.withColumn("weight", expr(f"cases * exp({linear_predictor})"))
    daily_sums = weighted.groupBy("day").agg(F.sum("events"), *products).toArrow()
    daily_sums_desc = daily_sums.sort_by([("day", "descending")])
    _, events, *sums = (column.to_numpy() for column in daily_sums_desc.columns)

    risk_set_sums = np.zeros(
        (len(events), len(coefficients) + 1, len(coefficients) + 1)
    )
    risk_set_sums[:, row_idx, col_idx] = risk_set_sums[:, col_idx, row_idx] = np.cumsum(
        np.transpose(sums), axis=0
    )
    total_weight = risk_set_sums[:, 0, 0]
    moments = risk_set_sums / total_weight[:, None, None]
    mean = moments[:, 0, 1:]
    covariance = moments[:, 1:, 1:] - mean[:, :, None] * mean[:, None, :]
    return _Likelihood(
        observed_sums @ coefficients - events @ np.log(total_weight),
        observed_sums - events @ mean,
        np.tensordot(events, covariance, 1),
    )
