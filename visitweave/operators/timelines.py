"""Skew-safe, time-ordered episode timelines for each patient.

Nearly all patients have a handful of visits. Their rows are shuffled once, by patient, and every
later step is a window over that partitioning. A few hot keys, especially the placeholder patient
number, hold a large share of the table. These *long* timelines are split into time buckets that are
processed in parallel, and only a few rows per bucket enter a window over the whole patient.

Both window sizes are bounded by the time range, not the data volume. Rows are deduplicated and
arrivals are whole seconds, so a daily bucket holds at most 86,400 rows, and the number of buckets
per year is fixed.

Operators are written once against the `Timelines` API, which picks the right strategy for short and
long timelines. If there are no long timelines, the query plan contains no bucketing logic.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_first,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from visitweave.functions.times import epoch_seconds
from visitweave.operators.prepare import dedupe_episodes, filter_valid_arrivals
from visitweave.operators.screening import filter_possible_matches
from visitweave.operators.skew import HotKeys, find_hot_keys, repartition_by_size
from visitweave.rules import SECONDS_PER_DAY
from visitweave.storage import checkpoint

# Arrival time in epoch seconds, present on every timeline row for sorting and arithmetic.
EPOCH_SECOND_COLUMN = "_second"

# Maximum lag/lead offset, in episodes, that `Neighbours` supports.
MAX_NEIGHBOUR_OFFSET = 2

_SLOT_COLUMN = "_slot"
# An epoch second or time bucket that no real arrival can have.
_NULL_TIME_SENTINEL = 2**63 - 1

Transform = Callable[[DataFrame], DataFrame]


def oldest_first_window(*partition_cols: str) -> WindowSpec:
    """Return a per-patient window ordered by ascending arrival, with null arrivals last."""
    return Window.partitionBy("ppn", *partition_cols).orderBy(
        asc_nulls_last(EPOCH_SECOND_COLUMN)
    )


def latest_first_window(*partition_cols: str) -> WindowSpec:
    """Return a per-patient window in the reverse order of `oldest_first_window`."""
    return Window.partitionBy("ppn", *partition_cols).orderBy(
        desc_nulls_first(EPOCH_SECOND_COLUMN)
    )


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return `window` with a frame from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole(window: WindowSpec) -> WindowSpec:
    """Return a full-partition frame that shares its sort and pass with other frames on `window`."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _time_bucket(seconds: int) -> Column:
    return coalesce(floor(col(EPOCH_SECOND_COLUMN) / seconds), lit(_NULL_TIME_SENTINEL))


class Neighbours:
    """Builds lag/lead expressions over a patient's preceding and following episodes."""

    def __init__(self, *partition_cols: str) -> None:
        self._order = latest_first_window(*partition_cols)

    def before(self, value: Column | str, offset: int = 1) -> Column:
        """Return `value` from `offset` episodes earlier, or null if there is no such episode."""
        return lead(value, self._checked(offset)).over(self._order)

    def after(self, value: Column | str, offset: int = 1) -> Column:
        """Return `value` from `offset` episodes later, or null if there is no such episode."""
        return lag(value, self._checked(offset)).over(self._order)

    def seconds_since(self) -> Column:
        """Return the seconds since the previous arrival."""
        return col(EPOCH_SECOND_COLUMN) - self.before(EPOCH_SECOND_COLUMN)

    def seconds_until(self, offset: int = 1) -> Column:
        """Return the seconds until the arrival `offset` episodes later."""
        return self.after(EPOCH_SECOND_COLUMN, offset) - col(EPOCH_SECOND_COLUMN)

    @staticmethod
    def _checked(offset: int) -> int:
        if not 1 <= offset <= MAX_NEIGHBOUR_OFFSET:
            raise ValueError(
                f"Neighbours are 1 to {MAX_NEIGHBOUR_OFFSET} episodes away, not {offset}."
            )
        return offset


class AggregateSpec(NamedTuple):
    """An aggregate function and the per-episode expression it is applied to."""

    combine: Callable[[Column], Column]
    value: Column


@dataclass(frozen=True)
class Timelines:
    """Deduplicated episodes, split by patient into short and long timelines.

    Attributes:
        short: Episodes of patients not in `hot`, partitioned by `ppn`.
        long: Episodes of the patients in `hot`, or None if there are none.
        hot: Patient numbers with too many rows for a single task.
    """

    short: DataFrame
    long: DataFrame | None
    hot: HotKeys

    @classmethod
    def of(
        cls,
        episodes: DataFrame,
        *,
        patients: DataFrame | None = None,
        keep_invalid: bool = False,
        hot: HotKeys | None = None,
    ) -> Self:
        """Build timelines from episodes, deduplicating to the first row of each visit.

        Args:
            episodes: Rows with `source_row`, `ppn` and `arrival_dtg`. Pass only the columns that
                are needed, since long timelines carry all of them.
            patients: If given, keep only the patients in its `ppn` column.
            keep_invalid: Whether to keep rows with a null patient number or arrival.
            hot: Precomputed hot patient numbers, if available.
        """
        if not keep_invalid:
            episodes = episodes.where(col("ppn").isNotNull())
        if hot is None:
            hot = find_hot_keys(episodes, ["ppn"])
        elif not keep_invalid:
            hot = hot.without_null()
        short = episodes.where(~hot.matches()) if hot else episodes
        if patients is not None:
            hot = hot.among(patients)
            short = filter_possible_matches(short, patients.select("ppn"), ["ppn"])
        timelines = cls(short, episodes.where(hot.matches()) if hot else None, hot)
        if patients is not None:
            timelines = timelines.join(patients.select("ppn").distinct(), "left_semi")
        arrival_seconds = epoch_seconds(col("arrival_dtg"))

        def dedupe_short(df: DataFrame) -> DataFrame:
            # Sort latest first to match the downstream neighbour window, so both share one sort.
            window = Window.partitionBy("ppn").orderBy(
                desc_nulls_first(EPOCH_SECOND_COLUMN), "source_row"
            )
            is_duplicate = (
                lag(EPOCH_SECOND_COLUMN, 1, _NULL_TIME_SENTINEL)
                .over(window)
                .eqNullSafe(col(EPOCH_SECOND_COLUMN))
            )
            df = repartition_by_size(df, hot.table_rows, "ppn")
            df = df.withColumn(EPOCH_SECOND_COLUMN, arrival_seconds).withColumn(
                "_repeat", is_duplicate
            )
            deduped = df.where(~col("_repeat")).drop("_repeat")
            return (
                deduped
                if keep_invalid
                else deduped.where(col(EPOCH_SECOND_COLUMN).isNotNull())
            )

        def dedupe_long(df: DataFrame) -> DataFrame:
            deduped = dedupe_episodes(df if keep_invalid else filter_valid_arrivals(df))
            return deduped.withColumn(EPOCH_SECOND_COLUMN, arrival_seconds)

        return timelines._apply(dedupe_short, dedupe_long)

    def _apply(self, short_func: Transform, long_func: Transform) -> Self:
        long = None if self.long is None else long_func(self.long)
        return replace(self, short=short_func(self.short), long=long)

    def transform(self, func: Transform) -> Self:
        """Apply a row-wise transformation, such as a filter or a lookup."""
        return self._apply(func, func)

    def with_columns(self, columns: Mapping[str, Column]) -> Self:
        """Add columns computed from row-wise expressions."""
        return self.transform(lambda df: df.withColumns(dict(columns)))

    def where(self, condition: Column) -> Self:
        """Filter episodes. Those on either side of a removed episode become neighbours."""
        return self.transform(lambda df: df.where(condition))

    def drop(self, *names: str) -> Self:
        """Drop columns."""
        return self.transform(lambda df: df.drop(*names))

    def join(self, side: DataFrame, how: str = "inner") -> Self:
        """Join a table with at most one row per patient, on `ppn`.

        Long timelines need only the hot patients' rows of `side`, few enough to broadcast.
        """
        return self._apply(
            lambda df: df.join(side, "ppn", how),
            lambda df: df.join(broadcast(side.where(self.hot.matches())), "ppn", how),
        )

    def per_patient(self, func: Transform) -> DataFrame:
        """Apply a per-patient transformation to short and long timelines and union the results.

        Grouping by keys that include `ppn` needs no extra shuffle for short timelines. `func` may
        use a window over a whole patient only after aggregating episodes into encounters or
        stretches, of which there can be only a few per day.
        """
        result = func(self.short)
        return result if self.long is None else result.unionByName(func(self.long))

    def select(self, *columns: Column | str) -> DataFrame:
        """Return the given columns of all episodes as one DataFrame."""
        return self.per_patient(lambda df: df.select(*columns))

    def to_frame(self) -> DataFrame:
        """Return all episodes as one DataFrame."""
        return self.per_patient(lambda df: df.drop(EPOCH_SECOND_COLUMN))

    def with_neighbours(
        self, build_columns: Callable[[Neighbours], dict[str, Column]]
    ) -> Self:
        """Add columns computed from an episode and its neighbours, regardless of the time gap.

        In a long timeline, a day's interior rows use a window over that day. Rows at the start and
        end of each day share a per-patient window, padded with enough adjacent rows from their day.
        """

        def compute_by_day(df: DataFrame) -> DataFrame:
            day_window = latest_first_window(_SLOT_COLUMN)
            row_number = F.row_number().over(day_window)
            edge_distance = least(
                row_number, count("*").over(whole(day_window)) + 1 - row_number
            )
            df = df.withColumn(_SLOT_COLUMN, _time_bucket(SECONDS_PER_DAY)).withColumn(
                "_depth", edge_distance
            )
            day_columns = {
                f"_day{name}": value
                for name, value in build_columns(Neighbours(_SLOT_COLUMN)).items()
            }
            partition_key = when(
                col("_depth") > 2 * MAX_NEIGHBOUR_OFFSET, col(_SLOT_COLUMN)
            )
            output_columns = {
                name: when(
                    col("_depth") > MAX_NEIGHBOUR_OFFSET, col(f"_day{name}")
                ).otherwise(value)
                for name, value in build_columns(Neighbours("_company")).items()
            }
            df = df.withColumns({**day_columns, "_company": partition_key}).withColumns(
                output_columns
            )
            return df.drop(_SLOT_COLUMN, "_depth", "_company", *day_columns)

        return self._apply(
            lambda df: df.withColumns(build_columns(Neighbours())), compute_by_day
        )

    def with_surroundings(
        self, seconds: int, build_columns: Callable[[WindowSpec], dict[str, Column]]
    ) -> Self:
        """Add columns that depend only on the episodes at most `seconds` earlier or later.

        `build_columns` receives a time-ordered window suitable for range frames. In a long
        timeline, rows near a bucket boundary are replicated into the adjacent bucket.
        """
        bucket_seconds = 8 * seconds

        def compute_by_bucket(df: DataFrame) -> DataFrame:
            first_bucket, last_bucket = (
                floor((col(EPOCH_SECOND_COLUMN) + offset) / bucket_seconds)
                for offset in (-seconds, seconds)
            )
            return (
                df.withColumn(
                    _SLOT_COLUMN, explode(sequence(first_bucket, last_bucket))
                )
                .withColumns(
                    build_columns(
                        Window.partitionBy("ppn", _SLOT_COLUMN).orderBy(
                            EPOCH_SECOND_COLUMN
                        )
                    )
                )
                .where(col(_SLOT_COLUMN) == _time_bucket(bucket_seconds))
                .drop(_SLOT_COLUMN)
            )

        patient_window = Window.partitionBy("ppn").orderBy(EPOCH_SECOND_COLUMN)
        return self._apply(
            lambda df: df.withColumns(build_columns(patient_window)), compute_by_bucket
        )

    def stretches(self, seconds: int, aggregates: Mapping[str, AggregateSpec]) -> Self:
        """Pre-aggregate the timelines so that a window over a whole patient is safe to use.

        A *stretch* is one episode of a short timeline, or all episodes of a long timeline in one
        time bucket of `seconds`. It has `ppn`, its first arrival as `EPOCH_SECOND_COLUMN`, and one
        column per aggregate.
        """
        row_values = {name: spec.value for name, spec in aggregates.items()}
        agg_exprs = [
            agg_func(value).alias(name)
            for name, (agg_func, value) in aggregates.items()
        ]
        bucket = _time_bucket(seconds).alias(_SLOT_COLUMN)
        return self._apply(
            lambda df: df.withColumns(row_values),
            lambda df: df.groupBy("ppn", bucket).agg(
                F.min(EPOCH_SECOND_COLUMN).alias(EPOCH_SECOND_COLUMN), *agg_exprs
            ),
        )

    def with_stretches(
        self,
        seconds: int,
        aggregates: Mapping[str, AggregateSpec],
        func: Transform,
        running: Mapping[str, Column] | None = None,
    ) -> Self:
        """Compute columns on `stretches` and join them back to the episodes of each stretch.

        Args:
            seconds: The longest interval over which the new columns are guaranteed to be constant.
            aggregates: The per-stretch aggregates that `func` needs.
            func: Adds columns to the stretches. It may use windows over a whole patient.
            running: Values to sum cumulatively within a stretch, including the current episode.
        """
        running = dict(running or {})
        checkpointed = self._apply(lambda df: df, checkpoint)
        computed = (
            checkpointed.stretches(seconds, aggregates)
            .transform(func)
            .drop(*aggregates)
        )
        short = computed.short.withColumns(running)
        if checkpointed.long is None:
            return replace(self, short=short)

        bucket_window = cumulative_window(oldest_first_window(_SLOT_COLUMN))
        long = (
            checkpointed.long.withColumn(_SLOT_COLUMN, _time_bucket(seconds))
            .withColumns(
                {
                    name: F.sum(value).over(bucket_window)
                    for name, value in running.items()
                }
            )
            .join(
                computed.long.drop(EPOCH_SECOND_COLUMN), ["ppn", _SLOT_COLUMN], "left"
            )
            .drop(_SLOT_COLUMN)
        )
        return replace(self, short=short, long=long)

    def with_running_total(self, name: str, value: Column) -> Self:
        """Add the per-patient cumulative sum of `value`, including the current episode."""
        preceding_total = F.sum("_total").over(
            cumulative_window(oldest_first_window())
        ) - col("_total")
        partial_sums = self.with_stretches(
            SECONDS_PER_DAY,
            {"_total": AggregateSpec(F.sum, value)},
            lambda stretches: stretches.withColumn("_earlier", preceding_total),
            running={"_own": value},
        )
        total = col("_earlier") + col("_own")
        return partial_sums.with_columns({name: total}).drop("_earlier", "_own")
