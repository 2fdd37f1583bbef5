"""Queries on patient transfers between hospitals."""

from pyspark.sql import DataFrame, SparkSession

from visitweave.reports import network, transfers
from visitweave.sources.tables import read_visits


def transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient transfer flows between each pair of facilities."""
    return transfers.transfer_flows(read_visits(spark, data_dir))


def encounter_pathways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return direct and staged routes from an encounter's first hospital to its final one."""
    return transfers.encounter_pathways(read_visits(spark, data_dir))


def unmatched_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recorded transfers with no matching arrival at another facility within a day."""
    return transfers.unmatched_transfers(read_visits(spark, data_dir))


def triage_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how triage ratings change after an encounter's first facility."""
    return transfers.triage_changes(read_visits(spark, data_dir))


def transfer_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank facilities by weighted PageRank on the transfer graph."""
    return network.transfer_hub_rank(read_visits(spark, data_dir))


def referral_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's parent hospital in the referral hierarchy and its catchment size."""
    return network.referral_hierarchy(read_visits(spark, data_dir))
