"""Test that optimisations avoiding pairwise joins on skewed keys match the brute-force result."""

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from tests.made_up import assign_row_ids, collect_sorted, visit, write_tables
from visitweave.operators.periods import summarise_periods
from visitweave.operators.timelines import EPOCH_SECOND_COLUMN, AggregateSpec
from visitweave.queries import sql
from visitweave.queries.encounters import split_placeholder_encounters


def test_summarise_periods_matches_brute_force(spark):
    rng = random.Random(2)
    events = [(rng.randrange(3), rng.randrange(-60, 60)) for _ in range(90)]
    periods = [(row, rng.randrange(4), rng.randrange(-70, 70)) for row in range(200)]
    result_df = summarise_periods(
        spark.createDataFrame(periods, "source_row long, clue long, period_start long"),
        spark.createDataFrame(events, f"clue long, {EPOCH_SECOND_COLUMN} long"),
        7,
        {
            "events": AggregateSpec(F.sum, lit(1)),
            "last": AggregateSpec(F.max, col(EPOCH_SECOND_COLUMN)),
        },
    )
    event_times_by_row = {
        row: [
            second
            for key, second in events
            if key == join_key and start <= second < start + 7
        ]
        for row, join_key, start in periods
    }
    expected = [
        (row, len(seconds), max(seconds))
        for row, seconds in event_times_by_row.items()
        if seconds
    ]
    assert collect_sorted(result_df, "source_row", "events", "last") == expected
