"""Detect change points in each facility's rate of recorded transfers."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, to_date
from pyspark.sql.pandas.types import from_arrow_schema

from visitweave.schema import FACILITY, SEPARATION
from visitweave.visits import Visits

_SEGMENT_SCHEMA = pa.schema(
    {
        "facility": pa.string(),
        "segment_no": pa.int32(),
        "first_date": pa.date32(),
        "last_date": pa.date32(),
        "active_dates": pa.int64(),
        "episodes": pa.int64(),
        "transfers": pa.int64(),
    }
)

# Pickle this module's functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def detect_coding_change_points(
    visits: Visits, min_dates: int = 28, penalty: float = 2.0
) -> DataFrame:
    """Split each facility's history into segments with a stable rate of recorded transfers.

    Linking visits depends on recorded transfers, so encounter trends are not comparable across a
    change point. Spark counts episodes per facility and date, then one task per facility searches
    those counts, which have at most one row per day. Episodes with a null facility are excluded.

    Args:
        min_dates: Minimum number of dates with an episode in a segment, unless it is the
            facility's only segment.
        penalty: Each change point must reduce the binomial deviance by this value times the log
            of the facility's number of dates with an episode.
    """
    if min_dates < 1 or penalty < 0:
        raise ValueError(
            "A segment needs a date, and the penalty must not be negative."
        )

    def segment_facility(daily_counts: pa.Table) -> pa.Table:
        daily_counts = daily_counts.sort_by("date")
        episodes = daily_counts["episodes"].to_numpy()
        transfers = daily_counts["transfers"].to_numpy()
        starts = find_segment_starts(
            episodes, transfers, min_dates, penalty * np.log(len(daily_counts))
        )
        lengths = np.diff(starts, append=len(daily_counts))
        columns = [
            daily_counts["facility"].take(starts),
            np.arange(1, len(starts) + 1),
            daily_counts["date"].take(starts),
            daily_counts["date"].take(starts + lengths - 1),
            lengths,
            np.add.reduceat(episodes, starts),
            np.add.reduceat(transfers, starts),
        ]
        return pa.table(columns, schema=_SEGMENT_SCHEMA)

    transfer_count = count_if(visits.rules.is_transfer()).alias("transfers")
    return (
        visits.episodes(FACILITY, SEPARATION)
        .dropna(subset=FACILITY)
        .groupBy(col(FACILITY).alias("facility"), to_date("arrival_dtg").alias("date"))
        .agg(count("*").alias("episodes"), transfer_count)
        .groupBy("facility")
        .applyInArrow(segment_facility, from_arrow_schema(_SEGMENT_SCHEMA))
        .withColumn("transfer_share", col("transfers") / col("episodes"))
    )


def find_segment_starts(
    trials: np.ndarray, successes: np.ndarray, min_length: int, penalty: float
) -> np.ndarray:
    """Return the segment start indices that minimise total cost, using PELT.

    The optimal cost at an end index depends only on ends at least `min_length` earlier, so ends
    are processed in blocks of that size. A candidate start whose cost exceeds the best by more
    than `penalty` can never be optimal again (Killick, Fearnhead and Eckley, 2012), and is pruned
    as soon as the start that dominates it satisfies `min_length`.
    """
    size = len(trials)
    trials, successes = (
        np.concatenate([[0], np.cumsum(counts)]) for counts in (trials, successes)
    )
    min_cost = np.full(size + 1, np.inf)
    backpointers = np.zeros(size + 1, np.int64)
    prune_at = np.full(size + 1, size + 1)
    min_cost[0] = -penalty
    for block_start in range(min_length, size + 1, min_length):
        ends = np.arange(block_start, min(block_start + min_length, size + 1))[:, None]
        starts = np.flatnonzero(
            np.isfinite(min_cost[:block_start]) & (prune_at[:block_start] > block_start)
        )
        costs = min_cost[starts] + _binomial_deviance(
            trials[ends] - trials[starts], successes[ends] - successes[starts]
        )
        feasible_costs = np.where(ends - starts >= min_length, costs, np.inf)
        min_cost[ends[:, 0]] = feasible_costs.min(axis=1) + penalty
        backpointers[ends[:, 0]] = starts[feasible_costs.argmin(axis=1)]
        dominated = starts[costs[0] > min_cost[block_start]]
        prune_at[dominated] = np.minimum(prune_at[dominated], block_start + min_length)
    starts = [backpointers[size]]
    while starts[-1]:
        starts.append(backpointers[starts[-1]])
    return np.array(starts[::-1])


def _binomial_deviance(trials: np.ndarray, successes: np.ndarray) -> np.ndarray:
    total_term, success_term, failure_term = (
        n * np.log(np.maximum(n, 1)) for n in (trials, successes, trials - successes)
    )
    return 2 * (total_term - success_term - failure_term)
