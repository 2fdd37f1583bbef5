"""Readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from visitweave.operators.lookups import Lookups
from visitweave.rules import DEFAULT_RULES, EncounterRules, TransferRule
from visitweave.visits import Visits


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_lookups(spark: SparkSession, data_dir: str) -> Lookups:
    """Read the `code_dictionary` and `facility_list` lookup tables."""
    return Lookups(
        read_table(spark, data_dir, "code_dictionary"),
        read_table(spark, data_dir, "facility_list"),
    )


def read_visits(
    spark: SparkSession, data_dir: str, rules: EncounterRules = DEFAULT_RULES
) -> Visits:
    """Read the `ed_episodes` table with its lookup tables."""
    return Visits(
        read_table(spark, data_dir, "ed_episodes"), read_lookups(spark, data_dir), rules
    )


def read_unlabelled_visits(spark: SparkSession, data_dir: str) -> Visits:
    """Read `ed_episodes` without lookups. The transfer rule needs labels, so it is disabled."""
    rules = EncounterRules(transfer_rule=TransferRule.OFF)
    return Visits(read_table(spark, data_dir, "ed_episodes"), rules=rules)
