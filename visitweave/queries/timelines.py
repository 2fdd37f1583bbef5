"""Queries on gaps, overlaps and links between each patient's visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from visitweave.operators import link_steps, overlaps
from visitweave.schema import FACILITY, SEPARATION
from visitweave.sources.tables import read_table, read_unlabelled_visits, read_visits


def arrival_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours between each visit and the patient's previous and next visits."""
    gaps = overlaps.with_arrival_gaps(
        read_unlabelled_visits(spark, data_dir).timelines()
    )
    return gaps.select(
        "source_row", "ppn", "arrival_dtg", "hours_to_next", "hours_since_previous"
    )


def overlap_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's assumed end time and whether it overlaps another of the same patient."""
    flags = overlaps.with_overlap_flags(
        read_unlabelled_visits(spark, data_dir).timelines()
    )
    return flags.select(
        "source_row", "ppn", "arrival_dtg", "episode_pd_end", "has_overlap"
    )


def overlap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's recency rank, the range of ranks it overlaps, and its anchor row."""
    timelines = read_unlabelled_visits(spark, data_dir).timelines()
    return overlaps.with_overlap_ranges(timelines).select(
        "source_row",
        "ppn",
        "item_no",
        "overlaps_with",
        "overlaps_to",
        "overlap_count",
        "anchor_row",
        "lag_dist",
    )


def overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of overlapping visits for patients in the study cohort."""
    cohort = read_table(spark, data_dir, "study_cohort")
    timelines = read_unlabelled_visits(spark, data_dir).timelines(patients=cohort)
    return overlaps.find_overlap_pairs(timelines)


def transfer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's as-coded transfer link flag and the three conditions it is based on."""
    timelines = read_visits(spark, data_dir).timelines(SEPARATION, FACILITY)
    return link_steps.with_transfer_links(timelines).select(
        "source_row",
        "ppn",
        "after_transfer",
        "facility_changed",
        col("next_within_limit").alias("next_within_24h"),
        "transfer_link",
    )


def provisional_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounter numbers based on direct links, before overlap chains are merged."""
    timelines = read_visits(spark, data_dir).timelines(SEPARATION, FACILITY)
    return link_steps.with_provisional_numbers(timelines).select(
        "source_row",
        "ppn",
        "lag_dist",
        "same_as_next",
        "enctr_step",
        "provisional_enctr",
    )


def merge_overlap_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounter numbers after propagating them along overlap chains."""
    timelines = read_visits(spark, data_dir).timelines(SEPARATION, FACILITY)
    return link_steps.with_merged_chains(timelines).select(
        "source_row",
        "ppn",
        "provisional_enctr",
        "root_row",
        "merged_enctr",
        "relabelled",
        "enctr",
    )
