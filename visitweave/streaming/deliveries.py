"""Shared infrastructure for streaming jobs: file sources, micro-batches and restart handling.

Visits can be reported years late and none may be dropped, so no watermark could ever evict their
state. Jobs on visits therefore keep their history in versioned tables instead of the state store.
That history is partitioned by arrival month and sorted by patient, and patient-level tables are
clustered by patient. A micro-batch reads only the months and patients it affects, and shuffles and
writes only their rows. Each micro-batch writes one version of each table, so replaying a batch
after a restart is idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    month,
    sequence,
    struct,
    year,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from visitweave.functions.text import quoted
from visitweave.functions.times import add_seconds
from visitweave.operators.lookups import Lookups
from visitweave.operators.prepare import VISIT_KEY, first_per_key
from visitweave.operators.skew import null_safe_join, salted_join
from visitweave.rules import DEFAULT_RULES, EncounterRules
from visitweave.schema import EPISODE_COLUMNS, NUMBER_TYPES, CodedColumn
from visitweave.sources.versioned import VERSION_COLUMN, VersionedTable
from visitweave.storage import list_names, require_same_settings

_EPISODE_FIELDS_DDL = ", ".join(
    f"{n} {NUMBER_TYPES.get(n, 'string')}" for n in EPISODE_COLUMNS
)
EPISODE_SCHEMA = f"source_row bigint, {_EPISODE_FIELDS_DDL}"
UPDATE_SCHEMA = f"update_seq bigint, received_at timestamp_ntz, change_type string, {_EPISODE_FIELDS_DDL}"

MAX_BROADCAST_KEYS = 1_000_000

# Partition column of the visit history: months since year 0, or -1 if the arrival can't be parsed.
MONTH_COLUMN = "arrival_month"


def _arrival_month_index(offset_seconds: int = 0) -> Column:
    timestamp = add_seconds(col("arrival_dtg"), offset_seconds)
    return coalesce(12 * year(timestamp) + month(timestamp) - 1, lit(-1))


def month_partition_filter(visits_df: DataFrame, within_seconds: int = 0) -> Column:
    """Build a partition filter for the months within `within_seconds` of the given visits.

    The number of distinct months is bounded by the calendar, so they are safe to collect.
    """
    months = explode(
        sequence(
            _arrival_month_index(-within_seconds), _arrival_month_index(within_seconds)
        )
    )
    return col(MONTH_COLUMN).isin(
        sorted(row[0] for row in visits_df.select(months).distinct().collect())
    )


def with_coded_columns(schema: str, mappings: Sequence[CodedColumn]) -> str:
    """Extend `EPISODE_SCHEMA` or `UPDATE_SCHEMA` with source-specific coded columns."""
    extra_columns = dict.fromkeys(
        column.code for column in mappings if column.code not in EPISODE_COLUMNS
    )
    return ", ".join([schema, *(f"{quoted(name)} string" for name in extra_columns)])


def read_parquet_stream(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Stream the Parquet files under `folder` recursively, reading each file once."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with its data (`rows`), batch ID (`number`) and row count (`size`)."""

    rows: DataFrame
    number: int
    size: int
    max_broadcast_keys: int = MAX_BROADCAST_KEYS

    def is_small(self, keys_per_row: int = 1) -> bool:
        """Return whether the batch's keys, at `keys_per_row` per row, fit the broadcast limit."""
        return self.size * keys_per_row <= self.max_broadcast_keys

    def among(
        self, keys_df: DataFrame, keys_per_row: int = 1
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a function that filters stored rows by a null-safe semi join with `keys_df`.

        The keys must come from this batch, with at most `keys_per_row` per row. If that bound is
        within the broadcast limit, the keys are broadcast to avoid shuffling the stored rows.
        """

        def filter_by_keys(stored_df: DataFrame) -> DataFrame:
            join_keys = keys_df.columns
            distinct_keys_df = keys_df.distinct()
            if self.is_small(keys_per_row):
                return null_safe_join(
                    stored_df, broadcast(distinct_keys_df), join_keys, "left_semi"
                )
            row = struct(*stored_df.columns)
            return salted_join(
                stored_df,
                distinct_keys_df,
                join_keys,
                "left_semi",
                spread_by=row,
                nulls_match=True,
            )

        return filter_by_keys

    def reached(self, stored_df: DataFrame, *keys: str) -> DataFrame:
        """Return the rows of `stored_df` that share their `keys` with a row written by this batch.

        For a large batch this avoids the join in `among`, and later windows over the same keys
        reuse its shuffle. All rows of any one key must fit in a single task.
        """
        latest_version = F.max(VERSION_COLUMN).over(Window.partitionBy(*keys))
        flagged_df = stored_df.withColumn("_reached", latest_version == self.number)
        return flagged_df.where("_reached").drop("_reached")

    def unseen(
        self, table: VersionedTable, order_by: Sequence[str] = ("source_row",)
    ) -> DataFrame:
        """Return the first row per patient and arrival that no earlier batch wrote to `table`."""
        df = self.rows.withColumn("_new", lit(True))
        stored_df = table.read(before=self.number, near=self.rows)
        if stored_df is not None:
            stored_keys_df = stored_df.where(month_partition_filter(self.rows)).select(
                *VISIT_KEY
            )
            if self.is_small():
                stored_keys_df = self.among(self.rows.select(*VISIT_KEY))(
                    stored_keys_df
                )
            # Stored keys sort first, so one shuffle deduplicates both within and across batches.
            stored_keys_df = stored_keys_df.withColumn("_new", lit(False))
            df = df.unionByName(stored_keys_df, allowMissingColumns=True)
        deduped_df = first_per_key(df, VISIT_KEY, "_new", *order_by)
        return (
            deduped_df.where("_new")
            .drop("_new")
            .withColumn(MONTH_COLUMN, _arrival_month_index())
        )


class StreamingJob(ABC):
    """A resumable streaming job that stores its tables and checkpoints in one folder."""

    output_mode = "append"
    lookups: Lookups | None = None

    def __init__(
        self, spark: SparkSession, folder: str, rules: EncounterRules = DEFAULT_RULES
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.rules = rules

    def table(
        self, name: str, key: Sequence[str] = (), cluster_by: str | None = None
    ) -> VersionedTable:
        """Return the versioned table `name` in the job's folder."""
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", key, cluster_by=cluster_by
        )

    @property
    def episodes(self) -> VersionedTable:
        """The visit history table, for jobs that maintain one."""
        path = f"{self.folder}/episodes"
        return VersionedTable(
            self.spark, path, partition_by=[MONTH_COLUMN], cluster_by="ppn", buckets=1
        )

    @property
    @abstractmethod
    def output(self) -> VersionedTable:
        """The output table that the job maintains."""

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run on the streaming DataFrame, before `foreachBatch`."""

    @abstractmethod
    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of the prepared stream. Must be idempotent to allow replays."""

    def current(self) -> DataFrame:
        """Return the output as of the last completed micro-batch."""
        output_df = self.output.read()
        if output_df is None:
            raise FileNotFoundError(f"No delivery has reached {self.output.path} yet.")
        return output_df.drop(VERSION_COLUMN, MONTH_COLUMN)

    def settings(self) -> dict[str, object]:
        """Return the settings that the stored tables depend on. They must match to resume."""
        lookups_fingerprint = self.lookups and self.lookups.fingerprint
        return {
            "job": type(self).__name__,
            "code_lists": lookups_fingerprint,
            **asdict(self.rules),
        }

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint directory name."""
        writer = self.prepare(stream).writeStream.outputMode(self.output_mode)
        return {"tables": writer.foreachBatch(self.on_batch)}

    def start(
        self, stream: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with a trigger `interval`, such as `5 minutes`, or `availableNow`."""
        if self.output.versions() and not list_names(
            self.spark, f"{self.folder}/progress"
        ):
            # Without checkpoints, batch IDs restart at zero and new batches would look like replays.
            raise ValueError(
                f"{self.folder} has tables but has lost the record of its progress."
            )
        require_same_settings(self.spark, self.folder, self.settings())
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/progress/{name}"
            )
            for name, writer in self.writers(stream).items()
        ]

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(stream)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


class MicroBatchJob(StreamingJob):
    """A streaming job that processes each micro-batch against the history in its stored tables."""

    max_broadcast_keys = MAX_BROADCAST_KEYS

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            self.apply(
                MicroBatch(
                    batch_df, batch_id, batch_df.count(), self.max_broadcast_keys
                )
            )
        finally:
            batch_df.unpersist()

    @abstractmethod
    def apply(self, batch: MicroBatch) -> None:
        """Update the stored tables with one micro-batch."""
