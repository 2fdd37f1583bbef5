"""Link visits without a usable patient number to their most likely encounters.

This is stepwise deterministic linkage. A candidate is an identified visit with the same age, less
than a day apart, that satisfies one of several match rules. The strongest rule with any candidate
is applied, and it produces a link only if it resolves to a single patient. All candidates are
considered without a pairwise join, by aggregating them over exactly the day before and day after.

Unrelated patients can also match by chance. To estimate the false match rate, every visit is also
linked as a decoy, shifted two weeks forward. A rule's confidence is the proportion of its links
that chance doesn't explain.

A patient often remains unidentified throughout a transfer, leaving no identified visit to match.
Such visits are grouped with each other by age, diagnosis and location.
"""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from visitweave.functions.clinical import diagnosis_group, holds, plausible_age
from visitweave.functions.times import seconds_to_hours, epoch_seconds
from visitweave.operators.periods import summarise_periods
from visitweave.operators.prepare import first_per_key
from visitweave.operators.skew import salted_join
from visitweave.operators.timelines import EPOCH_SECOND_COLUMN, AggregateSpec
from visitweave.operators.unidentified import MATCH_COLUMNS, group_unidentified
from visitweave.rules import SECONDS_PER_DAY, EncounterRules
from visitweave.schema import AREA, DIAGNOSIS, FACILITY, PLACEHOLDER_PPN
from visitweave.storage import checkpoint
from visitweave.visits import Visits

_DECOY_OFFSET_SECONDS = 14 * SECONDS_PER_DAY
# Approximate, since some blocking keys require a transfer or a diagnosis.
_BLOCKING_KEYS_PER_VISIT = 5


class MatchRule(NamedTuple):
    """The columns two visits must match on, and whether the earlier one must end in a transfer."""

    name: str
    shared: tuple[str, ...]
    transfer: bool = False


# In priority order, strongest first.
MATCH_RULES = (
    MatchRule("diagnosis_area_transfer", (DIAGNOSIS, AREA), transfer=True),
    MatchRule("diagnosis_facility", (DIAGNOSIS, FACILITY)),
    MatchRule("diagnosis_area", (DIAGNOSIS, AREA)),
    MatchRule("diagnosis_transfer", (DIAGNOSIS,), transfer=True),
    MatchRule("diagnosis_group_facility", ("diagnosis_group", FACILITY)),
    MatchRule("area_transfer", (AREA,), transfer=True),
)


def _with_blocking_keys(
    visits: DataFrame, rules: EncounterRules, sent_on_if: int
) -> DataFrame:
    """Explode each visit into one row per applicable match rule and side, with a hashed blocking key.

    `side` is the relative position of the identified visit: -1 before, 1 after, 0 either. When it
    equals `sent_on_if`, this visit is the earlier of the two and so must be a transfer.
    """
    age = plausible_age(col("age_recode"))

    def blocking_key(priority: int, match_rule: MatchRule, side: int) -> Column:
        values = [age, *map(col, match_rule.shared)]
        is_eligible = least(*(value.isNotNull() for value in values))
        if side == sent_on_if:
            is_eligible &= rules.is_transfer()
        key = when(is_eligible, xxhash64(lit(priority), lit(side), *values))
        return struct(
            lit(priority).alias("step"), lit(side).alias("side"), key.alias("clue")
        )

    blocking_keys = [
        blocking_key(priority, match_rule, side)
        for priority, match_rule in enumerate(MATCH_RULES)
        for side in ((-1, 1) if match_rule.transfer else (0,))
    ]
    with_diagnosis_group = visits.withColumn(
        "diagnosis_group", diagnosis_group(col(DIAGNOSIS))
    )
    return with_diagnosis_group.select("*", inline(array(*blocking_keys))).dropna(
        subset="clue"
    )


def _select_best_candidates(unidentified: DataFrame, identified: Visits) -> DataFrame:
    """For each visit and decoy, return the strongest matching rule and its nearest candidate."""
    probe_time, side = col("moment"), col("side")
    shifted_time = (
        epoch_seconds(col("arrival_dtg"))
        + col("decoy").cast("int") * _DECOY_OFFSET_SECONDS
    )
    period_starts = array(
        when(side <= 0, probe_time - SECONDS_PER_DAY + 1), when(side >= 0, probe_time)
    )
    probes = (
        _with_blocking_keys(
            unidentified.dropna(subset="arrival_dtg"), identified.rules, sent_on_if=1
        )
        .withColumn("decoy", explode(lit([False, True])))
        .select(
            "source_row", "decoy", "step", "side", "clue", shifted_time.alias("moment")
        )
        .withColumn("period_start", explode(array_compact(period_starts)))
    )
    episodes = identified.encounters(*MATCH_COLUMNS).select(
        "ppn", "enctr", EPOCH_SECOND_COLUMN, *MATCH_COLUMNS
    )
    agg_columns = {"ppn": "ppn", "at": EPOCH_SECOND_COLUMN, "enctr": "enctr"}
    aggregates = {
        f"lowest_{name}": AggregateSpec(F.min, col(column))
        for name, column in agg_columns.items()
    }
    aggregates |= {
        f"highest_{name}": AggregateSpec(F.max, col(column))
        for name, column in agg_columns.items()
    }
    events = _with_blocking_keys(episodes, identified.rules, sent_on_if=-1)
    estimated_events = _BLOCKING_KEYS_PER_VISIT * identified.hot.table_rows
    candidates = summarise_periods(
        probes, events, SECONDS_PER_DAY, aggregates, sparse_events=estimated_events
    )

    # A patient's encounter numbers increase over time, so the nearest visit has the min or max of both.
    def nearest_value(name: str) -> Column:
        is_forward_window = col("period_start") == probe_time
        return when(is_forward_window, col(f"lowest_{name}")).otherwise(
            col(f"highest_{name}")
        )

    gap = nearest_value("at") - probe_time
    candidate_visit = struct(
        F.abs(gap), gap.alias("gap"), nearest_value("enctr").alias("enctr")
    )
    candidates_by_rule = candidates.groupBy("source_row", "decoy", "step").agg(
        (F.min("lowest_ppn") == F.max("highest_ppn")).alias("single"),
        F.min("lowest_ppn").alias("linked_ppn"),
        F.min(candidate_visit).alias("nearest"),
    )
    return first_per_key(candidates_by_rule, ["source_row", "decoy"], "step")


def _group_unidentified_visits(
    unidentified: DataFrame, rules: EncounterRules
) -> DataFrame:
    """Group visits and add the probability that no other patient with that profile arrived that day."""
    profile_columns = ["age_recode", DIAGNOSIS, AREA]
    date_span = datediff(F.max("arrival_dtg"), F.min("arrival_dtg")) + 1
    n_days = unidentified.agg(date_span).first()[0] or 1
    one_day_rules = replace(rules, episode_hours=24, transfer_hours=24)
    members = unidentified.join(
        group_unidentified(unidentified, one_day_rules), "source_row"
    )
    profile_counts = unidentified.groupBy(*profile_columns).agg(
        count("*").alias("alike")
    )
    non_member_count = greatest(col("alike") - col("group_size"), lit(0))
    return salted_join(
        members, profile_counts, profile_columns, nulls_match=True
    ).select(
        "source_row",
        "group_row",
        exp(-non_member_count / n_days).alias("group_confidence"),
    )


def link_unidentified_episodes(
    visits: Visits,
    placeholders: Sequence[int] = (PLACEHOLDER_PPN,),
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return a linkage result for each visit whose patient number is null or in `placeholders`.

    Different unidentified patients can share an arrival time, so rows are deduplicated only if
    they also match on facility, age and diagnosis.

    Returns:
        `status` is the first that applies of `no_arrival`, `linked`, `grouped`, `doubtful` (one
        candidate, but below `min_confidence`), `ambiguous` and `no_candidate`. Visits in the same
        group share a `group_row`, their lowest `source_row`; the more common their profile, the
        lower their `group_confidence`. A unique candidate is identified by `linked_ppn` and
        `linked_enctr`, with the match rule as `evidence`, its `confidence` from 0 to 1, and
        `gap_hours` to the nearest matching visit (negative if that visit was earlier).
    """
    is_identified = holds(~col("ppn").isin(*placeholders))
    identified_visits = visits.where(is_identified)
    unidentified_visits = visits.where(~is_identified)
    records = unidentified_visits.records(*MATCH_COLUMNS, "project_recnum").withColumn(
        "undated_record", when(col("arrival_dtg").isNull(), col("project_recnum"))
    )
    dedup_keys = [
        "ppn",
        "arrival_dtg",
        "undated_record",
        FACILITY,
        "age_recode",
        DIAGNOSIS,
    ]
    unidentified = checkpoint(first_per_key(records, dedup_keys, "source_row"))
    best_candidates = checkpoint(
        _select_best_candidates(unidentified, identified_visits)
    )

    is_decoy = col("decoy")
    is_unique_match = col("single")
    false_match_rate = (count_if(is_decoy) + 1) / (count_if(~is_decoy) + 1)
    confidence = greatest(1 - false_match_rate, lit(0.0)).alias("confidence")
    rule_confidence = (
        best_candidates.where(is_unique_match).groupBy("step").agg(confidence)
    )
    links = best_candidates.where(~is_decoy).join(
        broadcast(rule_confidence), "step", "left"
    )

    status = (
        when(col("arrival_dtg").isNull(), "no_arrival")
        .when(is_unique_match & (col("confidence") >= min_confidence), "linked")
        .when(col("group_row").isNotNull(), "grouped")
        .when(is_unique_match, "doubtful")
        .when(~is_unique_match, "ambiguous")
        .otherwise("no_candidate")
    )
    link_columns = {
        "linked_ppn": col("linked_ppn"),
        "linked_enctr": col("nearest.enctr"),
        "evidence": lit([match_rule.name for match_rule in MATCH_RULES])[col("step")],
        "gap_hours": seconds_to_hours(col("nearest.gap")),
        "confidence": col("confidence"),
    }
    grouped = unidentified.join(
        _group_unidentified_visits(unidentified, visits.rules), "source_row", "left"
    )
    return grouped.join(links, "source_row", "left").select(
        "source_row",
        "ppn",
        "arrival_dtg",
        col(FACILITY).alias("facility"),
        status.alias("status"),
        "group_row",
        "group_confidence",
        *(
            when(is_unique_match, value).alias(name)
            for name, value in link_columns.items()
        ),
    )
