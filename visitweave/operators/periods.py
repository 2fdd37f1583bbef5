"""Aggregate the events in a fixed-length period after each probe row, without a range join.

Time is divided into buckets of the same length as the period, so every period is a suffix of one
bucket plus a prefix of the next. Both are computed as running aggregates within a bucket. The cost
is therefore linear regardless of event density, and a window partition holds at most one row per
second of its bucket.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    floor,
    inline,
    lit,
    struct,
    when,
)

from visitweave.operators.skew import repartition_by_size, salted_join
from visitweave.operators.timelines import (
    EPOCH_SECOND_COLUMN,
    AggregateSpec,
    cumulative_window,
)


def summarise_periods(
    probes_df: DataFrame,
    events_df: DataFrame,
    period_seconds: int,
    aggregates: Mapping[str, AggregateSpec],
    sparse_events: int = 0,
) -> DataFrame:
    """For each probe, compute `aggregates` over the events in its period with the same `clue` key.

    Args:
        probes_df: Rows with `source_row`, `clue` and `period_start`. Evaluated more than once.
        events_df: Rows with `clue` and `EPOCH_SECOND_COLUMN`.
        period_seconds: The length of each period. The start is inclusive and the end exclusive.
        sparse_events: The estimated event count. Set this if `clue` is so selective that few events
            share a bucket, in which case pre-aggregating by second would only add a shuffle.

    Returns:
        The probes with at least one event in their period, with the aggregate columns added.
    """
    group_keys = ["clue", EPOCH_SECOND_COLUMN]
    end_flags = explode(lit([False, True])).alias("closes")
    boundaries_df = probes_df.select("clue", "period_start", end_flags).select(
        "clue",
        (col("period_start") + col("closes").cast("int") * period_seconds).alias(
            EPOCH_SECOND_COLUMN
        ),
        (~col("closes")).alias("opens"),
        "closes",
    )
    aggregates = {"_any": AggregateSpec(F.max, lit(True)), **aggregates}
    agg_exprs = [
        agg_func(col(name)).alias(name) for name, (agg_func, _) in aggregates.items()
    ]
    points_df = (
        events_df.select(
            *group_keys, *(value.alias(name) for name, (_, value) in aggregates.items())
        )
        .unionByName(boundaries_df, allowMissingColumns=True)
        .withColumn("slot", floor(col(EPOCH_SECOND_COLUMN) / period_seconds))
    )
    per_second_df = (
        repartition_by_size(points_df, sparse_events, "clue", "slot")
        .groupBy(*group_keys, "slot")
        .agg(F.max("opens").alias("opens"), F.max("closes").alias("closes"), *agg_exprs)
    )

    def build_partial_aggregate(
        flag_column: str, period_start: Column, frame: WindowSpec
    ) -> Column:
        values = (
            agg_func(col(name)).over(frame).alias(name)
            for name, (agg_func, _) in aggregates.items()
        )
        return when(
            col(flag_column), struct(period_start.alias("period_start"), *values)
        )

    bucket_window = Window.partitionBy("clue", "slot")
    preceding_frame = bucket_window.orderBy(EPOCH_SECOND_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    partial_aggregates = array(
        build_partial_aggregate(
            "opens",
            col(EPOCH_SECOND_COLUMN),
            cumulative_window(bucket_window.orderBy(desc(EPOCH_SECOND_COLUMN))),
        ),
        build_partial_aggregate(
            "closes", col(EPOCH_SECOND_COLUMN) - period_seconds, preceding_frame
        ),
    )
    periods_df = (
        per_second_df.select("clue", partial_aggregates.alias("halves"))
        .select("clue", inline("halves"))
        .where("_any")
        .groupBy("clue", "period_start")
        .agg(*agg_exprs)
    )
    return salted_join(probes_df, periods_df.drop("_any"), ["clue", "period_start"])
