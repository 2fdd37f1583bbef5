"""Streaming ingestion of CSV extract files."""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit

from visitweave.operators.prepare import parse_arrival
from visitweave.operators.ranking import number_in_file_order
from visitweave.rules import DEFAULT_RULES, EncounterRules
from visitweave.sources import extracts
from visitweave.sources.extracts import DEFAULT_READ_OPTIONS, Reading
from visitweave.sources.versioned import VersionedTable
from visitweave.storage import checkpoint
from visitweave.streaming.deliveries import MicroBatch, MicroBatchJob

# Each micro-batch gets its own range of line IDs, so IDs increase monotonically across batches.
_IDS_PER_MICRO_BATCH = 10**12


def read_csv_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of the CSV files under `folder` recursively, reading each file once."""
    return extracts.with_line_positions(
        spark.readStream.text(folder, recursiveFileLookup=True), folder
    )


class ExtractFiles(MicroBatchJob):
    """Appends visits from new files to `episodes`, and rejected lines to `quarantine`.

    The output has one row per file, with counts of appended, duplicate and rejected lines. If a
    visit appears in several files of one micro-batch, the row from the first file by name is kept.

    The stream must come from `read_csv_line_stream`, or contain whole files that are already split
    into numbered lines.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: EncounterRules = DEFAULT_RULES,
        reading: Reading = DEFAULT_READ_OPTIONS,
    ) -> None:
        super().__init__(spark, folder, rules)
        self.reading = reading

    def settings(self) -> dict[str, object]:
        custom_options = (
            None if self.reading == DEFAULT_READ_OPTIONS else asdict(self.reading)
        )
        return super().settings() | {"reading": custom_options}

    @property
    def output(self) -> VersionedTable:
        return self.table("files")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def apply(self, batch: MicroBatch) -> None:
        lines_df = batch.rows
        if "line_id" not in lines_df.columns:
            line_id = col("line_id") + batch.number * _IDS_PER_MICRO_BATCH
            lines_df = number_in_file_order(lines_df, "line_id").withColumn(
                "line_id", line_id
            )
        parsed_df = checkpoint(extracts.parse_lines(lines_df, reading=self.reading))
        self.table("quarantine").write(
            batch.number, extracts.get_rejected_lines(parsed_df)
        )

        episodes = self.episodes
        accepted_df = parse_arrival(
            extracts.get_accepted_records(parsed_df), self.rules
        )
        accepted_batch = replace(batch, rows=accepted_df)
        episodes.write(
            batch.number, accepted_batch.unseen(episodes, ("file_name", "source_row"))
        )

        is_accepted = col("status") == extracts.ACCEPTED
        line_counts_df = parsed_df.groupBy("file_name").agg(
            count_if(is_accepted).alias("accepted"),
            count_if(~is_accepted).alias("rejected"),
        )
        new_counts_df = episodes.written_by(batch.number).groupBy("file_name").count()
        appended_count = coalesce("count", lit(0))
        summary_df = line_counts_df.join(new_counts_df, "file_name", "left").select(
            "file_name",
            appended_count.alias("appended"),
            (col("accepted") - appended_count).alias("repeats"),
            "rejected",
        )
        self.output.write(batch.number, summary_df)
