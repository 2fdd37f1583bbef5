"""Streaming jobs on the update feed, whose updates can arrive out of order and more than once.

A redelivered update is an exact duplicate, so Spark's built-in streaming deduplication and
aggregation are sufficient. Their state has one entry per update and never expires, so it is stored
on disk in RocksDB.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct, to_date, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from visitweave.functions.text import cleaned
from visitweave.functions.times import seconds_to_hours
from visitweave.operators.lookups import Lookups
from visitweave.operators.prepare import parse_arrival
from visitweave.operators.updates import (
    DELETE,
    UPSERT,
    get_rejected_updates,
    filter_valid_updates,
)
from visitweave.rules import DEFAULT_RULES, SECONDS_PER_DAY, EncounterRules
from visitweave.schema import FACILITY, resolve_source_columns
from visitweave.session import temporary_settings
from visitweave.sources.versioned import VersionedTable
from visitweave.streaming.deliveries import StreamingJob

_DEFAULT_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class _AggregatingJob(StreamingJob):
    """Base class for jobs that upsert changed streaming aggregates into their output table.

    `state_partitions` is fixed at the first start and defaults to the session's shuffle partitions.
    Each partition has a state store that commits on every micro-batch, so use about one per core.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        state_partitions: int | None = None,
        rules: EncounterRules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, folder, rules)
        self.state_partitions = state_partitions

    def start(
        self, stream: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        spark = stream.sparkSession
        settings = {
            key: spark.conf.get(key, value)
            for key, value in _DEFAULT_STATE_STORE_CONF.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = self.state_partitions
        # A query copies the session config when it starts, so the original values can be restored.
        with temporary_settings(spark, settings):
            return super().start(stream, interval)

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self.output.versions():
            # This batch is already written, but the state store only advances if it is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.output.write(batch_id, batch_df)


class LatestRecords(_AggregatingJob):
    """Maintains the latest state of each record, and writes invalid updates to `quarantine`.

    A deleted record is kept as a tombstone, so that an older, late-arriving update can't restore it.
    """

    @property
    def output(self) -> VersionedTable:
        return self.table("records", key=["project_recnum"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_deleted = col("change_type") == DELETE
        value_columns = (
            "ppn",
            "arrival_dtg",
            "mode_of_separation",
            "facility_identifier",
        )
        state = struct(
            is_deleted.alias("is_deleted"),
            *(when(~is_deleted, col(n)).alias(n) for n in value_columns),
        )
        return (
            parse_arrival(filter_valid_updates(stream), self.rules)
            .select("project_recnum", "update_seq", state.alias("state"))
            .dropDuplicates(["update_seq"])
            .groupBy("project_recnum")
            .agg(
                F.max("update_seq").alias("update_seq"),
                count("*").alias("versions"),
                max_by("state", "update_seq").alias("state"),
            )
            .select("project_recnum", "update_seq", "versions", "state.*")
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        quarantine_writer = get_rejected_updates(stream).writeStream.format("parquet")
        path = f"{self.folder}/quarantine"
        return super().writers(stream) | {
            "quarantine": quarantine_writer.option("path", path)
        }


class ReportingDelay(_AggregatingJob):
    """Counts upserts by the delay between arrival and receipt, per date received and facility."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lookups: Lookups,
        state_partitions: int | None = None,
        rules: EncounterRules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, folder, state_partitions, rules)
        self.lookups = lookups

    @property
    def output(self) -> VersionedTable:
        return self.table("delays", key=["received_on", "facility"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        (facility_column,) = resolve_source_columns(
            ["facility_identifier"], self.lookups.mappings
        )
        upserts_df = parse_arrival(
            stream.where(col("change_type") == UPSERT), self.rules
        ).select(
            "update_seq",
            to_date("received_at").alias("received_on"),
            cleaned(facility_column).alias(facility_column),
            (col("received_at") - col("arrival_dtg"))
            .cast("decimal(20, 6)")
            .alias("delay"),
        )
        delay = col("delay")
        day = SECONDS_PER_DAY
        week = 7 * SECONDS_PER_DAY
        return (
            self.lookups.decode(upserts_df.dropDuplicates(["update_seq"]), [FACILITY])
            .groupBy("received_on", col(FACILITY).alias("facility"))
            .agg(
                count("*").alias("upserts"),
                count_if(delay.isNull()).alias("undated"),
                count_if(delay < 0).alias("early"),
                count_if(delay.between(0, day)).alias("within_day"),
                count_if((delay > day) & (delay <= week)).alias("within_week"),
                count_if(delay > week).alias("later"),
                seconds_to_hours(F.max(delay).cast("double")).alias("max_delay_hours"),
            )
        )
