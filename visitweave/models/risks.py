"""Predict the risk of a transfer, an admission or a return visit.

Each model is trained on data before a cut-off date and scores the data after it. Features are
limited to what is known at prediction time, to avoid leakage.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, floor, hour, lag, lead, log2

from visitweave.functions.clinical import (
    age_band,
    diagnosis_group,
    holds,
    is_admission,
)
from visitweave.functions.times import (
    seconds_to_hours,
    seconds_between,
    timestamp_ntz_literal,
)
from visitweave.models.classifier import save_and_load, score, train_classifier
from visitweave.operators.timelines import AggregateSpec
from visitweave.reports.patients import rolling_encounter_count
from visitweave.rules import SECONDS_PER_DAY
from visitweave.schema import DIAGNOSIS, SEPARATION
from visitweave.storage import checkpoint
from visitweave.visits import Visits

_ARRIVAL_FEATURE_COLUMNS = (
    "ed_source_of_referral",
    "mode_of_arrival",
    "triage_category",
    "ed_visit_type",
    "area_identifier",
    "facility_type",
)


def _log2_bucket(value: Column) -> Column:
    """Bucket a count or duration on a log2 scale, for use as a categorical feature."""
    return floor(log2(value + 1))


def _arrival_features() -> dict[str, Column]:
    return {name: col(name) for name in _ARRIVAL_FEATURE_COLUMNS} | {
        "age_band": age_band(col("age_recode")),
        "time_of_day": floor(hour("arrival_dtg") / 6),
        "triage_at_type": concat_ws("/", "triage_category", "facility_type"),
    }


def _build_examples(
    df: DataFrame, features: dict[str, Column], *passthrough_columns: Column | str
) -> DataFrame:
    return df.select(
        *passthrough_columns, *(value.alias(name) for name, value in features.items())
    )


def _lag_by_patient(column: str) -> Column:
    return lag(column).over(Window.partitionBy("ppn").orderBy("enctr"))


def _encounter_gap_bucket() -> Column:
    gap_seconds = seconds_between(
        _lag_by_patient("enctr_disch_date"), col("enctr_start_date")
    )
    return _log2_bucket(gap_seconds / SECONDS_PER_DAY)


def predict_transfer(visits: Visits, cut_off: date, model_path: str) -> DataFrame:
    """Predict at arrival the probability that a visit ends in a transfer, scoring with the saved model."""
    features = _arrival_features() | {
        "time_away": _log2_bucket(seconds_to_hours(col("since_previous"))),
        "previous_ending": col("previous_ending"),
    }
    episodes = visits.timelines(
        *_ARRIVAL_FEATURE_COLUMNS, "age_recode", SEPARATION
    ).with_neighbours(
        lambda neighbours: {
            "since_previous": neighbours.seconds_since(),
            "previous_ending": neighbours.before(visits.rules.separation_class()),
        }
    )
    passthrough_columns = (
        "source_row",
        "ppn",
        visits.rules.is_transfer().alias("was_transferred"),
    )
    examples = checkpoint(
        _build_examples(
            episodes.to_frame(), features, *passthrough_columns, "arrival_dtg"
        )
    )

    is_train = col("arrival_dtg") < timestamp_ntz_literal(cut_off)
    model = train_classifier(
        examples.where(is_train), "was_transferred", list(features)
    )
    scored = score(save_and_load(model, model_path), examples.where(~is_train))
    return scored.select("source_row", "ppn", "was_transferred", "probability")


def predict_admission(visits: Visits, cut_off: date) -> DataFrame:
    """Predict at an encounter's first arrival the probability of admission to any hospital."""
    features = _arrival_features() | {
        "earlier_encounters": _log2_bucket(col("enctr") - 1),
        "admitted_last_time": _lag_by_patient("was_admitted"),
        "time_away": _encounter_gap_bucket(),
    }
    label_aggregate = {
        "was_admitted": AggregateSpec(F.max, is_admission(col(SEPARATION)))
    }
    passthrough_columns = (
        "ppn",
        "enctr",
        "was_admitted",
        "enctr_start_date",
        "enctr_disch_date",
    )
    examples = checkpoint(
        visits.encounters(
            *_ARRIVAL_FEATURE_COLUMNS, "age_recode", SEPARATION, totals=label_aggregate
        )
        .where(col("opens_encounter"))
        .per_patient(
            lambda first_episodes: _build_examples(
                first_episodes, features, *passthrough_columns
            )
        )
    )

    is_train = col("enctr_disch_date") < timestamp_ntz_literal(cut_off)
    model = train_classifier(examples.where(is_train), "was_admitted", list(features))
    scored = score(
        model, examples.where(col("enctr_start_date") >= timestamp_ntz_literal(cut_off))
    )
    return scored.select("ppn", "enctr", "was_admitted", "probability")


def predict_return(
    visits: Visits, cut_off: date, score_until: date, days: int = 30
) -> DataFrame:
    """Predict at discharge the probability that the patient returns within `days`.

    The training period ends early enough for every label to be known before `cut_off`. Discharges
    from `cut_off` (inclusive) to `score_until` (exclusive) are scored.
    """
    discharge = col("enctr_disch_date")
    features = {
        "ending": col(SEPARATION),
        "triage": col("triage_category"),
        "age_band": age_band(col("age_recode")),
        "diagnosis_group": diagnosis_group(col(DIAGNOSIS)),
        "size": _log2_bucket(col("max_episodes") - 1),
        "time_away": _encounter_gap_bucket(),
        "in_past_quarter": _log2_bucket(rolling_encounter_count(91) - 1),
        "in_past_year": _log2_bucket(rolling_encounter_count(365) - 1),
    }
    next_start = lead("enctr_start_date").over(
        Window.partitionBy("ppn").orderBy("enctr")
    )
    has_returned = holds(
        seconds_between(discharge, next_start) <= days * SECONDS_PER_DAY
    )
    passthrough_columns = ("ppn", "enctr", has_returned.alias("came_back"), discharge)
    examples = checkpoint(
        visits.encounters(SEPARATION, DIAGNOSIS, "triage_category", "age_recode")
        .where(col("enctr_episode") == col("max_episodes"))
        .per_patient(
            lambda last_episodes: _build_examples(
                last_episodes, features, *passthrough_columns
            )
        )
    )

    is_train = discharge < timestamp_ntz_literal(cut_off - timedelta(days=days + 1))
    model = train_classifier(examples.where(is_train), "came_back", list(features))
    in_scoring_period = (discharge >= timestamp_ntz_literal(cut_off)) & (
        discharge < timestamp_ntz_literal(score_until)
    )
    scored = score(model, examples.where(in_scoring_period))
    return scored.select("ppn", "enctr", "came_back", "probability")
