"""A versioned, merge-on-read Parquet table that supports upserts and deletes.

Each version is a folder of changed rows. It becomes visible only once its commit file exists under
`commits`, so commits are atomic, and writing a committed version again is a no-op. This makes job
and stream restarts safe. Files are never deleted; old folders are left to retention policies.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, pmod, rank
from pyspark.sql.types import StructType

from visitweave.operators.skew import null_safe_join
from visitweave.storage import (
    HIGH_COMPRESSION_CODEC,
    list_names,
    read_metadata_file,
    write_note,
)

# The version that last wrote a row.
VERSION_COLUMN = "table_version"

MAX_BROADCAST_CHANGES = 1_000_000
# An IN filter with more values than this matches nearly every file, so it would prune nothing.
MAX_LISTED_VALUES = 2_000

_TOMBSTONE_COLUMN = "row_removed"
_BUCKET_COLUMN = "bucket_no"


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table with increasing version numbers.

    Attributes:
        key: The upsert key. A version's rows replace all earlier rows with the same key, so each
            key should match few rows. Without a key, the table is append-only.
        compact_every: The number of folders merged at each level of tiered compaction. Read and
            write amplification then grow only logarithmically with the number of versions.
        partition_by: Partition columns. Filters on them benefit from partition pruning.
        cluster_by: A column used to hash-partition rows into `buckets` subfolders and to sort
            them within each bucket. A read for a few of its values then prunes the other
            buckets and skips nearly all row groups and pages in the matching ones.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    compact_every: int = 8
    partition_by: Sequence[str] = ()
    cluster_by: str | None = None
    buckets: int = 16

    def _commits(self) -> dict[int, str]:
        names = list_names(self.spark, f"{self.path}/commits")
        return {int(name.partition("-")[0]): name for name in names}

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return list(self._commits())

    def _current_folders(self, before: int | None) -> dict[int, str]:
        """Return the active folders by version. Each name encodes the first version it covers."""
        folders: dict[int, str] = {}
        for version, name in self._commits().items():
            if before is None or version < before:
                first_version = int(name.split("-")[2])
                folders = {
                    v: folder for v, folder in folders.items() if v < first_version
                } | {version: name}
        return folders

    def _bucket(self) -> Column:
        return pmod(F.hash(col(self.cluster_by).cast("string")), lit(self.buckets))

    def _near(self, rows: DataFrame | None) -> Column:
        """Build a pushdown predicate that matches at least every `cluster_by` value in `rows`."""
        if rows is None:
            return lit(True)
        distinct_values = rows.select(self.cluster_by, self._bucket()).distinct()
        bucket_by_value = dict(distinct_values.head(MAX_LISTED_VALUES + 1))
        if len(bucket_by_value) > MAX_LISTED_VALUES:
            return lit(True)
        cluster_col = col(self.cluster_by)
        value_filter = cluster_col.isin(
            [value for value in bucket_by_value if value is not None]
        )
        value_filter |= cluster_col.isNull() & lit(None in bucket_by_value)
        return (
            col(_BUCKET_COLUMN).isin(sorted(set(bucket_by_value.values())))
            & value_filter
        )

    def _scan(
        self, folders: Sequence[str], predicate: Column | str = "true"
    ) -> DataFrame:
        schema_json = read_metadata_file(
            self.spark, f"{self.path}/commits/{folders[-1]}"
        )
        schema = StructType.fromJson(json.loads(schema_json))
        dfs = (
            self.spark.read.schema(schema).parquet(f"{self.path}/data/{f}")
            for f in folders
        )
        return reduce(DataFrame.unionByName, dfs).where(predicate).drop(_BUCKET_COLUMN)

    def _newest(self, rows: DataFrame) -> DataFrame:
        latest_first = Window.partitionBy(*self.key).orderBy(
            desc(VERSION_COLUMN), _TOMBSTONE_COLUMN
        )
        return (
            rows.withColumn("_age", rank().over(latest_first))
            .where("_age = 1")
            .drop("_age")
        )

    def read(
        self,
        before: int | None = None,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame | None:
        """Read a snapshot, including `VERSION_COLUMN`; return None if there is no version to read.

        If few rows have changed since the oldest folder, only those are sorted. Their keys are
        broadcast, so the base data isn't shuffled. Otherwise the whole table is shuffled once.

        Args:
            before: Read the table as it was before this version.
            key_filter: A filter on the key, applied before superseded rows are dropped.
            near: Rows containing the `cluster_by` values to read. That column must be part of
                the key, if there is one. If there are few values, all other data is skipped.
        """
        folders = list(self._current_folders(before).values())
        if not folders:
            return None
        key_filter = key_filter or (lambda rows: rows)
        predicate = self._near(near)
        if self.key and len(folders) > 1:
            changes = self._scan(folders[1:], predicate)
            if changes.count() <= MAX_BROADCAST_CHANGES:
                changed_keys = broadcast(changes.select(*self.key))
                base_rows = key_filter(self._scan(folders[:1], predicate))
                unchanged_rows = null_safe_join(
                    base_rows, changed_keys, self.key, "left_anti"
                )
                rows = unchanged_rows.unionByName(self._newest(key_filter(changes)))
            else:
                rows = self._newest(key_filter(self._scan(folders, predicate)))
        else:
            rows = key_filter(self._scan(folders, predicate))
        return rows.where(~col(_TOMBSTONE_COLUMN)).drop(_TOMBSTONE_COLUMN)

    def written_by(self, version: int) -> DataFrame:
        """Return the rows inserted or updated by `version`."""
        rows = self._scan([self._commits()[version]])
        return rows.where(
            (col(VERSION_COLUMN) == version) & ~col(_TOMBSTONE_COLUMN)
        ).drop(VERSION_COLUMN, _TOMBSTONE_COLUMN)

    def write(
        self,
        version: int,
        rows: DataFrame,
        removed: DataFrame | None = None,
        widen: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Commit a version, or do nothing if it is already committed.

        Args:
            rows: The rows to upsert.
            removed: Keys to delete, unless they also appear in `rows`.
            widen: A row-wise enrichment, such as adding labels. It is deferred until after the
                shuffle to the write tasks, unless this write compacts older folders.
        """
        versions = self.versions()
        if version in versions:
            return
        changes = rows.withColumn(_TOMBSTONE_COLUMN, lit(False))
        if removed is not None:
            tombstones = removed.select(*self.key).withColumn(
                _TOMBSTONE_COLUMN, lit(True)
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn(VERSION_COLUMN, lit(version).cast("bigint"))

        first_version = self._first_to_merge([*versions, version])
        if folders_to_compact := [
            name
            for v, name in self._current_folders(version).items()
            if v >= first_version
        ]:
            if widen:
                changes, widen = widen(changes), None
            changes = changes.unionByName(self._scan(folders_to_compact))
            if self.key:
                changes = self._newest(changes)
            if first_version == versions[0]:
                changes = changes.where(~col(_TOMBSTONE_COLUMN))
        partition_columns = list(self.partition_by)
        if self.cluster_by:
            changes = changes.withColumn(_BUCKET_COLUMN, self._bucket())
            partition_columns.append(_BUCKET_COLUMN)
        if partition_columns:
            changes = changes.hint("rebalance", *partition_columns)
        if widen:
            changes = widen(changes)
        if self.cluster_by:
            changes = changes.sortWithinPartitions(*partition_columns, self.cluster_by)
        folder = f"{version:012d}-changes-{first_version}-{uuid.uuid4().hex}"
        writer = changes.write.partitionBy(*partition_columns)
        writer.parquet(f"{self.path}/data/{folder}", compression=HIGH_COMPRESSION_CODEC)
        write_note(self.spark, f"{self.path}/commits/{folder}", changes.schema.json())

    def _first_to_merge(self, versions: Sequence[int]) -> int:
        span = 1
        while (
            self.compact_every > 1 and len(versions) % (span * self.compact_every) == 0
        ):
            span *= self.compact_every
        return versions[-span]
