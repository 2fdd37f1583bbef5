"""Rebuild encounters as of a point in time and report how later updates changed them."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from visitweave.functions.text import quoted
from visitweave.operators.encounters import encounter_id
from visitweave.operators.lookups import Lookups
from visitweave.plans.encounter_job import episodes_to_encounters, write_encounters
from visitweave.plans.history import current_episodes, episodes_as_of
from visitweave.rules import DEFAULT_RULES, EncounterRules
from visitweave.storage import row_hash, unordered_digest
from visitweave.visits import Visits

_ENCOUNTER_KEY = ["ppn", "enctr_start_date"]
_OUTPUT_COLUMN_MAP = {
    "enctr": "enctr",
    "episodes": "max_episodes",
    "disch": "enctr_disch_date",
    "id": "enctr_id",
}


def encounters_as_of(
    history: DataFrame,
    as_of: datetime | str,
    lookups: Lookups,
    path: str,
    rules: EncounterRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the main job on the episode snapshot at `as_of` and compare it with the current result.

    The historical result is saved as a new version under `path`, so published figures can be
    reproduced from it.

    Args:
        history: The table written by `save_episode_history`.

    Returns:
        One row per `ppn` and `enctr_start_date` that starts an encounter in either snapshot. It has
        that encounter's number, size, discharge and id in both, and the first `change_kind` that
        applies: `added`, `removed`, `regrouped` (different arrivals), `corrected` (different values
        in an episode), `renumbered` or `unchanged`.
    """
    past_snapshot = episodes_as_of(history, as_of)
    current_snapshot = current_episodes(history)
    value_cols = past_snapshot.drop("origin", "origin_row").columns
    past_df = write_encounters(
        episodes_to_encounters(Visits(past_snapshot, lookups, rules)), path
    )
    current_df = episodes_to_encounters(Visits(current_snapshot, lookups, rules))

    def has_changed(name: str) -> Column:
        return col(f"{name}_then") != col(f"{name}_now")

    change_kind = (
        when(col("enctr_then").isNull(), "added")
        .when(col("enctr_now").isNull(), "removed")
        .when(has_changed("arrivals"), "regrouped")
        .when(has_changed("values"), "corrected")
        .when(has_changed("enctr"), "renumbered")
        .otherwise("unchanged")
    )
    past_df = _build_encounter_digests(past_df, value_cols, "then", rules)
    current_df = _build_encounter_digests(current_df, value_cols, "now", rules)
    joined = past_df.join(current_df, _ENCOUNTER_KEY, "full")
    output_cols = (
        f"{name}_{suffix}" for suffix in ("then", "now") for name in _OUTPUT_COLUMN_MAP
    )
    return joined.select(
        *_ENCOUNTER_KEY, *output_cols, change_kind.alias("change_kind")
    )


def _build_encounter_digests(
    episodes: DataFrame, value_cols: list[str], suffix: str, rules: EncounterRules
) -> DataFrame:
    """Aggregate to one row per encounter, with digests of its arrivals and values.

    The digests are sums, so even the largest encounters benefit from partial aggregation.
    """
    # Aggregating a string column would sort all episodes, so the id is rebuilt afterwards.
    agg_exprs = (
        F.max(column).alias(column)
        for column in _OUTPUT_COLUMN_MAP.values()
        if column != "enctr_id"
    )
    arrivals_digest = unordered_digest(xxhash64("arrival_dtg"))
    values_digest = unordered_digest(
        row_hash(*(col(quoted(name)) for name in value_cols))
    )
    return (
        episodes.dropna(subset="enctr")
        .groupBy(*_ENCOUNTER_KEY)
        .agg(
            *agg_exprs,
            arrivals_digest.alias(f"arrivals_{suffix}"),
            values_digest.alias(f"values_{suffix}"),
        )
        .withColumn("enctr_id", encounter_id(rules.id_separator))
        .withColumnsRenamed(
            {column: f"{name}_{suffix}" for name, column in _OUTPUT_COLUMN_MAP.items()}
        )
    )
