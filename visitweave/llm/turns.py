"""Number the turns within each conversation, handling skew from very long conversations.

A conversations table has one row per turn: an integer `conv_id`, an integer `turn`, a `role` and
a `text`. Rows with a null `conv_id` form one conversation, and other columns are ignored.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
)

from visitweave.operators.ranking import number_within_groups
from visitweave.operators.skew import null_safe_join
from visitweave.storage import checkpoint, materialize_to_parquet

MAX_BROADCAST_IDS = 1_000_000


class NumberedTurns(NamedTuple):
    """Turns with a zero-based `position`, split into two disjoint sets of conversations.

    Attributes:
        short: Normal-sized conversations, partitioned by `conv_id`.
        long: Conversations too large for a single task, or None if there are none.
    """

    short: DataFrame
    long: DataFrame | None

    def together(self) -> DataFrame:
        """Return the union of the short and long conversations."""
        return self.short if self.long is None else self.short.unionByName(self.long)


def normalize_turns(conversations: DataFrame) -> DataFrame:
    """Select and cast the four turn columns, replacing a null role or text with an empty string."""
    numeric_cols = (col(name).cast("long").alias(name) for name in ("conv_id", "turn"))
    string_cols = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    return conversations.select(*numeric_cols, *string_cols).toDF(
        "conv_id", "turn", "role", "text"
    )


def number_turns(
    turns: DataFrame, max_turns: int, *tiebreak_cols: str
) -> NumberedTurns:
    """Number each conversation's turns, ordered by `turn` (nulls first), then `tiebreak_cols`.

    Conversations of up to `max_turns` turns use a window function. Longer ones use a
    range-partitioned sort, where a materialised row id spreads even large runs of identical rows
    across tasks.
    """
    order_cols = ("turn", *tiebreak_cols)
    position = (
        row_number()
        .over(Window.partitionBy("conv_id").orderBy(*order_cols))
        .cast("long")
        - 1
    )
    turn_counts = turns.groupBy("conv_id").count()
    long_ids = checkpoint(turn_counts.where(col("count") > max_turns).select("conv_id"))
    n_long = long_ids.count()
    if not n_long:
        return NumberedTurns(turns.withColumn("position", position), None)

    if n_long <= MAX_BROADCAST_IDS:
        long_ids = broadcast(long_ids)
    short_df, long_df = (
        null_safe_join(turns, long_ids, ["conv_id"], how) for how in ("anti", "semi")
    )
    long_df = materialize_to_parquet(
        long_df.withColumn("serial", monotonically_increasing_id()), "long-turns"
    )
    long_df = number_within_groups(
        long_df, "position", ["conv_id"], *order_cols, "serial"
    ).drop("serial")
    return NumberedTurns(
        short_df.withColumn("position", position),
        long_df.withColumn("position", col("position") - 1),
    )


def distinct_conv_ids(df: DataFrame) -> DataFrame:
    """Return the distinct `conv_id` values, cast to long."""
    return df.select(col("conv_id").cast("long").alias("conv_id")).distinct()
