"""Suggest links for transferred patients whose arrival was recorded under another patient number.

Every arrival in the day after a transfer is a candidate, so a pairwise join would be far too large.
The model is designed to find the best candidate without one. A candidate's log odds are the sum of
a `rating`, which depends only on the arrival, and a match weight for each field that agrees with
the transfer. Weights are non-negative and independent of the arrival. For each subset of fields, a
rolling maximum therefore finds the top-rated arrival that agrees on at least that subset, and the
best candidate is one of these few regardless of daily volume. Ratings and weights are learnt from
linkage notices.
"""

from datetime import date
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    exp,
    expr,
    get,
    getbit,
    greatest,
    lit,
    negative,
    posexplode,
    sort_array,
    struct,
    to_date,
    when,
    xxhash64,
)

from visitweave.functions.clinical import holds
from visitweave.functions.times import timestamp_ntz_literal
from visitweave.models.classifier import score, train_classifier
from visitweave.operators.periods import summarise_periods
from visitweave.operators.prepare import first_per_key
from visitweave.operators.skew import salted_join
from visitweave.operators.timelines import EPOCH_SECOND_COLUMN, AggregateSpec
from visitweave.schema import AREA, DIAGNOSIS, SEPARATION
from visitweave.storage import checkpoint
from visitweave.visits import Visits, is_identified_patient

_ARRIVAL_FEATURE_COLUMNS = (
    "ed_source_of_referral",
    "mode_of_arrival",
    "ed_visit_type",
    "facility_type",
)
COMPARISON_COLUMNS = ("age_recode", DIAGNOSIS, AREA, "triage_category")


def suggest_patient_links(
    visits: Visits,
    resolved_links: DataFrame,
    cut_off: date,
    min_confidence: float = 0.01,
) -> DataFrame:
    """Suggest the most likely arrival for each unmatched transfer on or after `cut_off`.

    Args:
        resolved_links: The output of `resolve_patient_links`. Only used to label the training
            transfers and to flag whether later ones have a true match (`has_known_link`).
        min_confidence: The minimum probability for a candidate to be suggested.

    Returns:
        `source_row`, `ppn` and `has_known_link`, plus `suggested_row`, `suggested_ppn` and
        `confidence` (null without a suggestion). Placeholder visits are excluded from both sides.
    """
    window_seconds = visits.rules.transfer_seconds
    timelines = visits.where(is_identified_patient()).timelines(
        *_ARRIVAL_FEATURE_COLUMNS, *COMPARISON_COLUMNS, SEPARATION
    )
    timelines = timelines.with_neighbours(
        lambda neighbours: {"arrived": neighbours.seconds_until() < window_seconds}
    )
    episodes = checkpoint(
        timelines.join(resolved_links.select("ppn", "person_ppn"), "left").select("*")
    )
    is_train = col("arrival_dtg") < timestamp_ntz_literal(cut_off)

    transfers = episodes.where(visits.rules.is_transfer() & ~holds(col("arrived")))
    transfers = transfers.withColumn("period_start", col(EPOCH_SECOND_COLUMN) + 1)
    transfers = checkpoint(_with_known_arrival(transfers, episodes, window_seconds - 1))
    scored_arrivals = _with_transfer_log_odds(
        episodes, transfers.where(is_train), is_train
    )
    weighted_transfers = checkpoint(
        _with_match_weights(
            transfers.where(~is_train), transfers.where(is_train), episodes
        )
    )
    suggestions = select_best_arrivals(
        weighted_transfers, scored_arrivals.where(~is_train), window_seconds - 1
    )
    suggestions = suggestions.withColumn(
        "confidence", 1 / (1 + exp(-col("log_odds")))
    ).drop("log_odds")
    suggestions = suggestions.where(col("confidence") >= min_confidence)
    has_known_link = col("known_row").isNotNull().alias("has_known_link")
    recent_transfers = transfers.where(~is_train).select(
        "source_row", "ppn", has_known_link
    )
    return recent_transfers.join(suggestions, "source_row", "left")


def select_best_arrivals(
    transfers: DataFrame, arrivals: DataFrame, window_seconds: int
) -> DataFrame:
    """Return each transfer's candidate with the highest `log_odds`, breaking ties by earliest arrival.

    Args:
        transfers: Rows with the `COMPARISON_COLUMNS`, their match `weights`, the `base_odds`, and
            the `period_start` of the candidate window, which lasts `window_seconds`.
        arrivals: Rows with the `COMPARISON_COLUMNS` and a `rating`. Nulls never match.
    """

    def with_blocking_keys(df: DataFrame) -> DataFrame:
        def blocking_key(bitmask: int) -> Column:
            columns = [
                name
                for bit, name in enumerate(COMPARISON_COLUMNS)
                if bitmask >> bit & 1
            ]
            all_not_null = expr(
                " AND ".join(["true", *(f"{name} IS NOT NULL" for name in columns)])
            )
            return when(all_not_null, xxhash64(lit(bitmask), *columns))

        blocking_keys = array(*map(blocking_key, range(2 ** len(COMPARISON_COLUMNS))))
        return df.select("*", posexplode(blocking_keys).alias("agreed", "clue")).dropna(
            subset="clue"
        )

    arrival = struct(
        negative("rating").alias("doubt"), EPOCH_SECOND_COLUMN, "source_row", "ppn"
    )
    aggregates = {"best": AggregateSpec(F.min, arrival)}
    candidates = summarise_periods(
        with_blocking_keys(transfers),
        with_blocking_keys(arrivals),
        window_seconds,
        aggregates,
    )
    match_weight = sum(
        getbit("agreed", lit(n)) * col("weights")[n]
        for n in range(len(COMPARISON_COLUMNS))
    )
    scored = candidates.withColumn(
        "log_odds", col("base_odds") + match_weight - col("best.doubt")
    )
    order = desc("log_odds"), col("best")[EPOCH_SECOND_COLUMN], "best.source_row"
    return first_per_key(scored, ["source_row"], *order).select(
        "source_row",
        col("best.source_row").alias("suggested_row"),
        col("best.ppn").alias("suggested_ppn"),
        "log_odds",
    )


def _with_known_arrival(
    transfers: DataFrame, episodes: DataFrame, window_seconds: int
) -> DataFrame:
    """Add `known_row`: the same person's first arrival in the window under another patient number."""

    def key_by_person(df: DataFrame) -> DataFrame:
        return df.dropna(subset="person_ppn").withColumn("clue", col("person_ppn"))

    aggregates = {
        "first": AggregateSpec(F.min, struct(EPOCH_SECOND_COLUMN, "source_row"))
    }
    matches = summarise_periods(
        key_by_person(transfers), key_by_person(episodes), window_seconds, aggregates
    )
    known_arrivals = matches.select(
        "source_row", col("first.source_row").alias("known_row")
    )
    return transfers.join(known_arrivals, "source_row", "left")


def _with_transfer_log_odds(
    episodes: DataFrame, train_transfers: DataFrame, is_train: Column
) -> DataFrame:
    """Add `rating`: the log odds that an episode completes a transfer, from arrival features only."""
    positives = train_transfers.select(
        col("known_row").alias("source_row"), lit(True).alias("ends_one")
    )
    examples = episodes.where(is_train).join(positives.distinct(), "source_row", "left")
    model = train_classifier(
        examples.fillna({"ends_one": False}), "ends_one", _ARRIVAL_FEATURE_COLUMNS
    )
    odds = col("probability") / (1 - col("probability"))
    return score(model, episodes).withColumn("rating", F.log(odds))


def _with_match_weights(
    transfers: DataFrame, train_transfers: DataFrame, episodes: DataFrame
) -> DataFrame:
    """Add the `weights` and `base_odds` columns required by `select_best_arrivals`.

    They compare a field's agreement rate among true matches (m probability) with the frequency of
    the transfer's own value (u probability), following Fellegi and Sunter (1969). Agreement on a
    rare diagnosis therefore carries more weight.
    """

    def unpivot_fields(df: DataFrame, *id_columns: str) -> DataFrame:
        values = array(*(col(name).cast("string") for name in COMPARISON_COLUMNS))
        return df.select(*id_columns, posexplode(values).alias("field", "value"))

    arrival_values = unpivot_fields(episodes, "source_row").toDF(
        "known_row", "field", "came_as"
    )
    pairs = (
        unpivot_fields(train_transfers, "known_row")
        .dropna()
        .join(arrival_values, ["known_row", "field"])
    )
    smoothed_rate = (count_if(col("value") == col("came_as")) + 1) / (count("*") + 2)
    agreement_rates = dict(pairs.groupBy("field").agg(smoothed_rate).collect())
    m_prob = get(
        lit(
            [
                agreement_rates.get(field, 0.5)
                for field in range(len(COMPARISON_COLUMNS))
            ]
        ),
        "field",
    )
    u_prob = col("count") / (episodes.count() + 1)
    disagreement_weight = coalesce(F.log((1 - m_prob) / (1 - u_prob)), lit(0.0))
    weight = greatest(F.log(m_prob / u_prob) - disagreement_weight, lit(0.0))

    # An arrival could complete any transfer in the preceding window, so divide the odds by their count.
    n_transfers, n_days = train_transfers.agg(
        count("*"), count_distinct(to_date("arrival_dtg"))
    ).first()
    transfers_per_day = max(n_transfers, 1) / max(n_days, 1)
    value_counts = unpivot_fields(episodes).dropna().groupBy("field", "value").count()
    fields = salted_join(
        unpivot_fields(transfers, "source_row"),
        value_counts,
        ["field", "value"],
        "left",
    )
    sorted_weights = sort_array(collect_list(struct("field", weight.alias("weight"))))
    weights = fields.groupBy("source_row").agg(
        sorted_weights.weight.alias("weights"),
        (F.sum(disagreement_weight) - log(transfers_per_day)).alias("base_odds"),
    )
    return transfers.join(weights, "source_row")
