"""Data skew handling: hot key detection, partition sizing and salted joins.

The placeholder patient number alone can account for a third of a table. Classifying a key as hot
only affects the execution plan: every row is processed, and the results are the same either way.
"""

import math
from collections import defaultdict
from collections.abc import Container, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, IntegralType, StringType

from visitweave.session import temporary_settings

HOT_KEY_SETTING = "spark.visitweave.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
# Self-joins need a much lower hot key threshold, as their output is quadratic in the rows per key.
PAIRING_ROWS = 1_000
TASK_ROWS_SETTING = "spark.visitweave.taskRows"
DEFAULT_TASK_ROWS = 250_000

# Shuffle blocks get tiny above this limit, so exceed it only if the session is configured to.
_MAX_TASKS = 20_000
# A shuffle map task buffers its rows only once, so it can handle more than a task that sorts them.
_TASKS_PER_SCAN = 4
_SCAN_TASKS_SETTING = "spark.sql.files.minPartitionNum"

# Expected sample count for a key at the threshold, which estimates its size to about 10% error.
_SAMPLE_HITS_AT_THRESHOLD = 100
# A key is not salted until it would fill a task, or a quarter of an average shuffle partition.
_MAX_HOT_KEYS_PER_PARTITION = 4
# Salt buckets are hash-partitioned, so they must be small enough for several to share a task.
_SPLITS_AT_THRESHOLD = 32


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def estimate_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Estimate the tasks needed for `row_count` rows at about `spark.visitweave.taskRows` each.

    Returns None if one task per core is enough, in which case partitioning is best left to Spark.
    """
    required_tasks = row_count / _get_rows_per_task(spark)
    shuffle_partitions = get_shuffle_partitions(spark)
    parallelism = min(spark.sparkContext.defaultParallelism, shuffle_partitions)
    if required_tasks <= parallelism:
        return None
    return min(
        parallelism * math.ceil(required_tasks / parallelism),
        max(_MAX_TASKS, shuffle_partitions),
    )


def repartition_by_size(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by `keys`, scaling the number of partitions with the estimated `row_count`.

    Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partitions.
    However, each sort and aggregation in a stage holds another uncompressed copy of a task's rows.
    """
    num_tasks = estimate_task_count(rows.sparkSession, row_count)
    return rows.repartition(num_tasks, *keys) if num_tasks else rows


def range_repartition_by_size(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Like `repartition_by_size`, but by range, so a later sort by `keys` needs no extra shuffle."""
    num_tasks = estimate_task_count(rows.sparkSession, row_count)
    return (
        rows.repartitionByRange(num_tasks, *keys)
        if num_tasks
        else rows.repartitionByRange(*keys)
    )


def scale_scan_partitions(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Return a context manager that scales file scan partitions with the estimated `row_count`.

    Spark splits files by compressed bytes. A well-compressed Parquet split expands tenfold, and a
    task that can't buffer that for its shuffle spills, writing the rows to disk twice.
    """
    num_tasks = estimate_task_count(spark, row_count // _TASKS_PER_SCAN) or 0
    has_enough_partitions = num_tasks <= int(
        spark.conf.get(_SCAN_TASKS_SETTING, None) or 0
    )
    return temporary_settings(
        spark, {} if has_enough_partitions else {_SCAN_TASKS_SETTING: num_tasks}
    )


@dataclass(frozen=True)
class HotKeys:
    """Hot keys, identified by hash, and the number of salt buckets for each.

    For a single integer or string key column, `values` maps each hash to its key value.
    `table_rows` is the estimated row count of the whole table that was sampled.
    """

    key_types: Mapping[str, DataType]
    parts_by_hash: Mapping[int, int]
    values: Mapping[int, object] | None = None
    table_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.parts_by_hash)

    def _keys(self) -> list[Column]:
        # Cast so that both sides of a join produce the same hashes, even if their key types differ.
        return [
            col(key).try_cast(data_type) for key, data_type in self.key_types.items()
        ]

    def _only(self, key_hashes: Container[int]) -> Self:
        buckets_by_hash = {
            key_hash: n
            for key_hash, n in self.parts_by_hash.items()
            if key_hash in key_hashes
        }
        return replace(self, parts_by_hash=buckets_by_hash)

    def matches(self) -> Column:
        """Return a non-null predicate for hot keys. With `values`, it can be pushed to the scan."""
        if self.values is None:
            return xxhash64(*self._keys()).isin(list(self.parts_by_hash))
        (key,) = self._keys()
        hot_values = [self.values[key_hash] for key_hash in self.parts_by_hash]
        is_hot_value = key.isNotNull() & key.isin(
            [value for value in hot_values if value is not None]
        )
        return is_hot_value | key.isNull() if None in hot_values else is_hot_value

    def among(self, rows: DataFrame) -> Self:
        """Return the subset of hot keys that occur in `rows`."""
        if not self:
            return self
        matched_hashes_df = (
            rows.where(self.matches()).select(xxhash64(*self._keys())).distinct()
        )
        return self._only({row[0] for row in matched_hashes_df.collect()})

    def without_null(self) -> Self:
        """Return the hot keys without the null key. Has no effect unless `values` is set."""
        if self.values is None:
            return self
        return self._only(
            {key_hash for key_hash, key in self.values.items() if key is not None}
        )

    def parts(self) -> Column:
        """Return the number of salt buckets for a row's key, which is 1 unless the key is hot."""
        hashes_by_bucket_count = defaultdict(list)
        for key_hash, num_buckets in self.parts_by_hash.items():
            hashes_by_bucket_count[num_buckets].append(key_hash)
        cases = [
            when(xxhash64(*self._keys()).isin(hashes), n)
            for n, hashes in hashes_by_bucket_count.items()
        ]
        return coalesce(*cases, lit(1))


NO_HOT_KEYS = HotKeys({}, {})


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], min_rows: int | None = None
) -> HotKeys:
    """Find keys with over `min_rows` rows that would fill a task or a quarter of a partition.

    Row counts are estimated from a sample. Only the largest keys are returned, at most four per
    shuffle partition regardless of data size. Null is treated as a key. `min_rows` defaults to the
    session's `spark.visitweave.hotKeyRows`.
    """
    spark = rows.sparkSession
    min_rows = min_rows or int(
        spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    max_hot_keys = _MAX_HOT_KEYS_PER_PARTITION * get_shuffle_partitions(spark)
    sample_fraction = min(1.0, _SAMPLE_HITS_AT_THRESHOLD / min_rows)
    key_types = {key: rows.schema[key].dataType for key in keys}
    match_by_value = len(keys) == 1 and isinstance(
        key_types[keys[0]], IntegralType | StringType
    )
    top_keys = (
        rows.select(*keys)
        .sample(fraction=sample_fraction, seed=0)
        .select(xxhash64(*keys), col(keys[0]) if match_by_value else lit(0))
        .toDF("key_hash", "value")
        .rollup("key_hash")
        .agg(F.count("*").alias("seen"), F.max("value").alias("value"))
        .orderBy(desc("seen"))
        .limit(max_hot_keys + 1)
        .collect()
    )
    sample_counts = {row.key_hash: row.seen for row in top_keys}
    sample_size = sample_counts.pop(None, 0)
    skew_threshold = max(min_rows * sample_fraction, sample_size / max_hot_keys)
    # The partition-based threshold grows with the table, but task memory doesn't, so cap it.
    task_threshold = max(min_rows, _get_rows_per_task(spark)) * sample_fraction
    buckets_by_hash = {
        key_hash: _SPLITS_AT_THRESHOLD
        * 2 ** max(0, math.ceil(math.log2(count / skew_threshold)))
        for key_hash, count in sample_counts.items()
        if count > min(skew_threshold, task_threshold)
    }
    values_by_hash = {
        row.key_hash: row.value for row in top_keys if row.key_hash in buckets_by_hash
    }
    return HotKeys(
        key_types,
        buckets_by_hash,
        values_by_hash if match_by_value else None,
        round(sample_size / sample_fraction),
    )


def null_safe_join(
    rows: DataFrame, side: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join on columns of the same name, treating null keys as equal."""
    key_aliases = {key: f"_side_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(side.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def salted_join(
    rows: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Column | str = "source_row",
    nulls_match: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Equi-join `rows` with `side`, salting the hot keys of `rows` to spread them across tasks.

    Rows with a hot key are assigned to salt buckets by a hash of `spread_by`, and only that key's
    rows in `side` are replicated to each bucket. Without hot keys this is a plain join.

    Args:
        how: `inner`, `left`, `left_semi` or `left_anti`. Other join types would expose the
            replicated rows.
        spread_by: The column of `rows` to derive the salt from. It should vary within a key.
        nulls_match: Whether to compare keys with null-safe equality.
        hot: Precomputed hot keys of `rows`. Detected by sampling if omitted.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A salted join can't be a {how} join.")
    if hot is None:
        hot = find_hot_keys(rows, keys)
    keys = list(keys)
    if hot:
        rows = rows.withColumn("_part", pmod(F.hash(spread_by), hot.parts()))
        side = side.withColumn("_part", explode(sequence(lit(0), hot.parts() - 1)))
        keys.append("_part")
    joined_df = (
        null_safe_join(rows, side, keys, how)
        if nulls_match
        else rows.join(side, keys, how)
    )
    return joined_df.drop("_part")
