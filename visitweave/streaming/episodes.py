"""Streaming jobs on raw visits, which must be delivered in file order.

Each job first appends previously unseen episodes to its history, then processes only those.
"""

from abc import abstractmethod
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    floor,
    last,
    struct,
    when,
)

from visitweave.functions.clinical import holds, is_urgent
from visitweave.functions.text import PackedText, clean_text
from visitweave.functions.times import seconds_to_hours, epoch_seconds
from visitweave.operators.encounters import assumed_end, encounter_id
from visitweave.operators.lookups import Lookups
from visitweave.operators.prepare import (
    VISIT_KEY,
    filter_valid_episodes,
    parse_arrival,
    parse_episodes,
)
from visitweave.operators.screening import filter_possible_matches
from visitweave.operators.skew import repartition_by_size
from visitweave.operators.timelines import cumulative_window
from visitweave.rules import DEFAULT_RULES, SECONDS_PER_DAY, EncounterRules
from visitweave.schema import FACILITY, SEPARATION, resolve_source_columns
from visitweave.sources.versioned import VersionedTable
from visitweave.streaming.deliveries import (
    MicroBatch,
    MicroBatchJob,
    month_partition_filter,
)
from visitweave.streaming.outlines import (
    build_encounters_from_outlines,
    build_outline,
    outline_time_bucket,
)


class PreparedEpisodes(MicroBatchJob):
    """Maintains the cleaned, decoded and deduplicated episode table."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lookups: Lookups,
        rules: EncounterRules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, folder, rules)
        self.lookups = lookups

    @property
    def output(self) -> VersionedTable:
        return self.episodes

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_episodes(stream, self.rules, self.lookups.mappings)

    def apply(self, batch: MicroBatch) -> None:
        packed = PackedText(batch.rows)
        new_df = replace(batch, rows=packed.rows).unseen(self.output)
        self.output.write(
            batch.number,
            new_df,
            widen=lambda df: self.lookups.decode(packed.unpack(df)),
        )


class _ValidEpisodeJob(MicroBatchJob):
    """Base class for jobs on valid episodes. `codes` lists the coded columns to store."""

    codes: tuple[str, ...] = ()

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_df = filter_valid_episodes(parse_arrival(stream, self.rules))
        return clean_text(valid_df.select("source_row", *VISIT_KEY, *self.codes))

    def apply(self, batch: MicroBatch) -> None:
        self.episodes.write(batch.number, batch.unseen(self.episodes))
        new_df = self.episodes.written_by(batch.number)
        self.output.write(batch.number, self.changes(batch, new_df))

    def history_around(
        self, batch: MicroBatch, new_df: DataFrame, seconds: int
    ) -> DataFrame:
        """Read stored episodes, new ones included, for the months within `seconds` of `new_df`."""
        return self.episodes.read(batch.number + 1, near=new_df).where(
            month_partition_filter(new_df, seconds)
        )

    @abstractmethod
    def changes(self, batch: MicroBatch, new_df: DataFrame) -> DataFrame:
        """Return the output rows to upsert for the new episodes in `new_df`."""


class _LabelledEpisodeJob(_ValidEpisodeJob):
    """Base class for jobs that also need each episode's facility and mode of separation."""

    codes = ("mode_of_separation", "facility_identifier")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lookups: Lookups,
        rules: EncounterRules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, folder, rules)
        self.lookups = lookups
        self.codes = tuple(resolve_source_columns(self.codes, lookups.mappings))

    def labelled(self, episodes_df: DataFrame) -> DataFrame:
        """Add the separation and facility labels."""
        return self.lookups.decode(episodes_df, (SEPARATION, FACILITY))


class OverlapEncounters(_ValidEpisodeJob):
    """Maintains time-based encounters, extending and merging them when late visits arrive.

    New visits are merged with their patients' stored encounters as intervals. No earlier visit has
    to be regrouped, even for the placeholder patient number.
    """

    @property
    def output(self) -> VersionedTable:
        return self.table("encounters", key=["ppn"], cluster_by="ppn")

    def changes(self, batch: MicroBatch, new_df: DataFrame) -> DataFrame:
        # Visits in the same episode-length time bucket overlap, so each bucket is a single interval.
        bucket = floor(epoch_seconds(col("arrival_dtg")) / self.rules.episode_seconds)
        intervals_df = new_df.groupBy("ppn", bucket.alias("slot")).agg(
            F.min("arrival_dtg").alias("enctr_start_date"),
            F.max(assumed_end(self.rules)).alias("enctr_disch_date"),
            F.count("*").alias("max_episodes"),
        )
        stored_df = self.output.read(
            batch.number, batch.among(new_df.select("ppn")), near=new_df
        )
        if stored_df is not None:
            intervals_df = intervals_df.unionByName(stored_df, allowMissingColumns=True)

        window = Window.partitionBy("ppn").orderBy("enctr_start_date")
        max_prior_end = F.max("enctr_disch_date").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals_df.withColumn(
                "opens", ~holds(col("enctr_start_date") <= max_prior_end)
            )
            .withColumn("enctr", count_if("opens").over(cumulative_window(window)))
            .groupBy("ppn", "enctr")
            .agg(
                F.min("enctr_start_date").alias("enctr_start_date"),
                F.max("enctr_disch_date").alias("enctr_disch_date"),
                F.sum("max_episodes").alias("max_episodes"),
            )
            .drop("enctr")
        )


def _repartition_by_keys(stored_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` so that all windows over them, or a superset, share one shuffle."""
    return repartition_by_size(stored_df.repartition(*keys), stored_df.count(), *keys)


class Encounters(_LabelledEpisodeJob):
    """Maintains the full encounter table, including transfers.

    A late visit can merge, split or renumber any later encounter of its patient, so all stored
    encounters of a patient with a new visit are replaced. They are recomputed from the patient's
    outline, so only visits in the same time buckets as the new ones are read again.
    """

    @property
    def output(self) -> VersionedTable:
        return self.table("encounters", key=["ppn"], cluster_by="ppn")

    def changes(self, batch: MicroBatch, new_df: DataFrame) -> DataFrame:
        bucket = outline_time_bucket(self.rules).alias("slot")
        history_df = self.history_around(
            batch, new_df, self.rules.episode_seconds
        ).select("*", bucket)
        if batch.is_small():
            affected_df = batch.among(new_df.select("ppn", bucket))(history_df)
        else:
            affected_df = batch.reached(
                _repartition_by_keys(history_df, "ppn", "slot"), "ppn", "slot"
            )
        outline_table = self.table("outlines", key=["ppn", "slot"], cluster_by="ppn")
        outline_table.write(
            batch.number, build_outline(self.labelled(affected_df), self.rules)
        )
        next_batch_id = batch.number + 1
        if batch.is_small():
            outlines_df = outline_table.read(
                next_batch_id, batch.among(new_df.select("ppn")), near=new_df
            )
        else:
            partitioned_df = outline_table.read(
                next_batch_id, lambda df: _repartition_by_keys(df, "ppn")
            )
            outlines_df = batch.reached(partitioned_df, "ppn")
        return build_encounters_from_outlines(outlines_df, self.rules).select(
            "ppn",
            "enctr",
            "enctr_start_date",
            "enctr_disch_date",
            "max_episodes",
            encounter_id(self.rules.id_separator).alias("enctr_id"),
            "first_row",
            "last_row",
        )


class TransferMatches(_LabelledEpisodeJob):
    """Matches each transfer with the patient's next arrival at another facility.

    The two may be reported in either order. A match must fall within the transfer time limit, so
    with time buckets at least that wide, a new visit can only affect transfers in its own bucket
    and the previous one. Only those buckets are rematched.
    """

    @property
    def output(self) -> VersionedTable:
        return self.table("matches", key=["source_row"])

    def changes(self, batch: MicroBatch, new_df: DataFrame) -> DataFrame:
        max_gap = self.rules.transfer_seconds
        arrival_seconds = epoch_seconds(col("arrival_dtg"))
        bucket_seconds = max(max_gap, SECONDS_PER_DAY)
        arrival_bucket = floor(arrival_seconds / bucket_seconds)

        def explode_buckets(episodes_df: DataFrame) -> DataFrame:
            return episodes_df.withColumn(
                "slot", explode(array(arrival_bucket, arrival_bucket - 1))
            )

        keys = ["ppn", "slot"]
        history_df = self.history_around(batch, new_df, 2 * bucket_seconds)
        visits_df = explode_buckets(history_df)
        if batch.is_small(keys_per_row=2):
            affected_df = batch.among(
                explode_buckets(new_df).select(keys), keys_per_row=2
            )(visits_df)
        else:
            # Most buckets contain no transfer, so prefilter them before the shuffle.
            transfers_df = self.labelled(history_df).where(self.rules.is_transfer())
            transfer_keys_df = transfers_df.select("ppn", arrival_bucket.alias("slot"))
            candidates_df = filter_possible_matches(visits_df, transfer_keys_df, keys)
            affected_df = batch.reached(
                repartition_by_size(candidates_df, history_df.count(), *keys), *keys
            )
        labelled_df = self.labelled(affected_df).withColumns(
            {"second": arrival_seconds, "own_slot": arrival_bucket}
        )

        # In reverse time order, compare each visit with the next one that has a known facility. If
        # the facility differs, that visit is the match; otherwise its match is carried over.
        desc_window = Window.partitionBy("ppn", "slot").orderBy(desc("second"))
        later_visits_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
        facility = col(FACILITY)
        visit_with_facility = when(
            facility.isNotNull(), struct("source_row", FACILITY, "second")
        )
        next_at_other_facility = when(col("next")[FACILITY] != facility, col("next"))
        gap = col("match.second") - col("second")
        return (
            labelled_df.withColumn(
                "next",
                last(visit_with_facility, ignorenulls=True).over(later_visits_window),
            )
            .withColumn(
                "match",
                last(next_at_other_facility, ignorenulls=True).over(
                    cumulative_window(desc_window)
                ),
            )
            .where(self.rules.is_transfer() & (col("slot") == col("own_slot")))
            .withColumn(
                "match", when(facility.isNotNull() & (gap < max_gap), col("match"))
            )
            .select(
                "source_row",
                *VISIT_KEY,
                facility.alias("from_facility"),
                col("match.source_row").alias("to_row"),
                col("match")[FACILITY].alias("to_facility"),
                seconds_to_hours(gap).alias("gap_hours"),
            )
        )


class FacilityLoad(_LabelledEpisodeJob):
    """Maintains counts of arrivals, urgent cases and transfers per facility and sliding window."""

    codes = (*_LabelledEpisodeJob.codes, "triage_category")
    window_length = "12 hours"
    window_step = "6 hours"

    @property
    def output(self) -> VersionedTable:
        return self.table("load", key=["facility", "window_start"])

    def changes(self, batch: MicroBatch, new_df: DataFrame) -> DataFrame:
        window = F.window("arrival_dtg", self.window_length, self.window_step)
        (triage_column,) = resolve_source_columns(
            ["triage_category"], self.lookups.mappings
        )
        counts = {
            "arrivals": F.count("*"),
            "urgent": count_if(is_urgent(col(triage_column))),
            "transfers": count_if(self.rules.is_transfer()),
        }
        delta_df = (
            self.labelled(new_df)
            .dropna(subset=FACILITY)
            .groupBy(col(FACILITY).alias("facility"), window)
            .agg(*(count.alias(name) for name, count in counts.items()))
            .select(
                "facility",
                col("window.start").alias("window_start"),
                col("window.end").alias("window_end"),
                *counts,
            )
        )
        keys = list(self.output.key)
        stored_df = self.output.read(
            batch.number, lambda df: df.join(delta_df, keys, "left_semi")
        )
        if stored_df is None:
            return delta_df
        return (
            delta_df.unionByName(stored_df.select(delta_df.columns))
            .groupBy(*keys, "window_end")
            .agg(*(F.sum(name).alias(name) for name in counts))
        )
