"""Range partitioning of ordered, indivisible groups that minimises the largest partition.

The minimum feasible capacity is found by binary search, with a greedy fill as the feasibility
check. The full table is never collected to the driver. Instead, the search runs on a histogram of
key ranges, in which a range of several groups may be split anywhere. Whenever one is split, Spark
re-aggregates that range at a finer granularity and the search repeats, until all split points fall
between groups. At that point the histogram gives the same result as the full table, and its size
scales with the number of partitions rather than the number of groups.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, expr, get, lit, when

KEY_BITS = 62
FAN_OUT = 1024


class KeyRange(NamedTuple):
    """Totals for the groups with keys from `first` to `last` inclusive. Both keys are present."""

    first: int
    last: int
    size: int
    rows: int


class Cuts(NamedTuple):
    """The start key of each partition except the first, and the row offset of every partition."""

    keys: list[int]
    rows_before: list[int]

    def run_of(self, key: Column) -> Column:
        return _bisect_right(self.keys, key)


class _GreedyFill(NamedTuple):
    fits: bool
    stops: list[int]


def find_minimax_cuts(
    groups: DataFrame, num_partitions: int, fan_out: int = FAN_OUT
) -> Cuts:
    """Find the split points, in key order, that minimise the size of the largest partition.

    Each group must have a unique `key` below 2^62, a positive `size`, and a `rows` count.

    A group that exceeds the capacity gets its own partition, so that one outlier doesn't raise the
    capacity of all the others. Greedy filling leaves all the slack in the last partition, so
    adjacent partitions are then rebalanced within that capacity. No partition is empty unless there
    are fewer groups than partitions. `fan_out` is the number of subranges that a range is refined
    into, and does not affect the capacity.
    """
    if num_partitions < 1 or fan_out < 2:
        raise ValueError(
            "There must be at least one run, and a fan-out of at least two."
        )
    histogram = _summarise(groups, [KeyRange(0, 2**KEY_BITS - 1, 0, 0)], fan_out)
    while True:
        ends = list(accumulate((key_range.size for key_range in histogram), initial=0))
        capacities = range(ends[-1] + 1)
        capacity = bisect_left(
            capacities,
            True,
            key=lambda c: _fill_greedily(histogram, ends, c, num_partitions).fits,
        )
        stops = _fill_greedily(histogram, ends, capacity, num_partitions).stops
        infeasible_stops = _fill_greedily(
            histogram, ends, max(capacity - 1, 0), num_partitions
        ).stops
        stops = _split_largest_runs(stops, ends, num_partitions)
        candidates = (
            range(len(histogram))
            if len(histogram) < num_partitions
            else {*stops, *infeasible_stops}
        )
        to_refine = {
            histogram[i] for i in candidates if histogram[i].first < histogram[i].last
        }
        if not to_refine:
            stops = _rebalance_cuts(stops, ends)
            row_offsets = list(
                accumulate((key_range.rows for key_range in histogram), initial=0)
            )
            return Cuts(
                [histogram[i].first for i in stops],
                [row_offsets[i] for i in (0, *stops)],
            )
        histogram = sorted(
            [
                *set(histogram) - to_refine,
                *_summarise(groups, sorted(to_refine), fan_out),
            ]
        )


def _fill_greedily(
    histogram: Sequence[KeyRange],
    ends: Sequence[int],
    capacity: int,
    num_partitions: int,
) -> _GreedyFill:
    """Fill partitions greedily. Each stop indexes the first range that doesn't fully fit."""
    position, stops = 0, []
    for _ in range(num_partitions):
        stop = bisect_right(ends, position + capacity) - 1
        if stop < len(histogram) and histogram[stop].first < histogram[stop].last:
            position += capacity
        else:
            stop += stop < len(histogram) and ends[stop] == position
            position = ends[stop]
        if stop == len(histogram):
            return _GreedyFill(True, stops)
        stops.append(stop)
    return _GreedyFill(False, stops)


def _split_largest_runs(
    stops: list[int], ends: Sequence[int], num_partitions: int
) -> list[int]:
    """Halve the largest splittable partition until there are `num_partitions` or none can split."""
    boundaries = [0, *stops, len(ends) - 1]
    while len(boundaries) <= num_partitions:
        splittable = [
            (ends[b] - ends[a], a, b) for a, b in pairwise(boundaries) if b - a > 1
        ]
        if not splittable:
            break
        _, first, end = max(splittable)
        boundaries = sorted([*boundaries, _find_midpoint_boundary(ends, first, end)])
    return boundaries[1:-1]


def _rebalance_cuts(stops: list[int], ends: Sequence[int]) -> list[int]:
    """Move each split point to best balance its two partitions. The larger one never grows."""
    boundaries = [0, *stops, len(ends) - 1]
    previous = None
    while boundaries != previous:
        previous = list(boundaries)
        for i in range(len(stops), 0, -1):
            boundaries[i] = _find_midpoint_boundary(
                ends, boundaries[i - 1], boundaries[i + 1]
            )
    return boundaries[1:-1]


def _find_midpoint_boundary(ends: Sequence[int], first: int, end: int) -> int:
    """Return the boundary strictly between `first` and `end` that is nearest to their midpoint.

    Ties go to the earlier boundary.
    """
    twice_midpoint = ends[first] + ends[end]
    upper = bisect_left(ends, (twice_midpoint + 1) // 2, first + 1, end - 1)
    return min(
        max(upper - 1, first + 1),
        upper,
        key=lambda i: abs(2 * ends[i] - twice_midpoint),
    )


def _summarise(
    groups: DataFrame, ranges: Sequence[KeyRange], fan_out: int
) -> list[KeyRange]:
    """Aggregate the groups in each of the sorted `ranges` into at most `fan_out` subranges."""

    def lookup_by_range(values: list[int]) -> Column:
        return get(long_array(values), col("range"))

    start_keys = [key_range.first for key_range in ranges]
    widths = [(key_range.last - key_range.first) // fan_out + 1 for key_range in ranges]
    subranges_df = (
        groups.withColumn("range", _bisect_right(start_keys, col("key")) - 1)
        .where(col("key") <= lookup_by_range([key_range.last for key_range in ranges]))
        .withColumns(
            {
                "distance": col("key") - lookup_by_range(start_keys),
                "step": lookup_by_range(widths),
            }
        )
        .groupBy("range", expr("distance div step").alias("part"))
        .agg(F.min("key"), F.max("key"), F.sum("size"), F.sum("rows"))
    )
    return sorted(
        KeyRange(*row) for row in subranges_df.drop("range", "part").collect()
    )


def long_array(values: Sequence[int]) -> Column:
    """Return a literal array of 64-bit integers."""
    return expr(f"CAST(array({', '.join(map(str, values))}) AS array<long>)")


def _bisect_right(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the `sorted_values` that are at most `value`, using binary search."""
    sorted_array = long_array(sorted_values)
    steps = lit([1 << bit for bit in range(len(sorted_values).bit_length(), -1, -1)])
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(sorted_array, acc + step - 1) <= value, acc + step
        ).otherwise(acc),
    )
