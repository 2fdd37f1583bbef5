"""Queries on the steps that transform raw visits into prepared episodes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from visitweave.functions.clinical import separation_class
from visitweave.operators import prepare
from visitweave.schema import LABEL_COLUMNS, SEPARATION
from visitweave.sources.tables import read_table, read_visits


def parse_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the arrival timestamp of each raw visit."""
    raw_df = read_table(spark, data_dir, "ed_episodes")
    return prepare.parse_arrival(raw_df).select("source_row", "arrival_dtg")


def decode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven decoded label columns for each raw visit."""
    return (
        read_visits(spark, data_dir)
        .records(*LABEL_COLUMNS)
        .select("source_row", *LABEL_COLUMNS)
    )


def classify_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw visit's mode of separation as transfer, terminal or other."""
    class_col = separation_class(col(SEPARATION)).alias("separation_class")
    return (
        read_visits(spark, data_dir)
        .records(SEPARATION)
        .select("source_row", SEPARATION, class_col)
    )


def prepare_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, decoded and deduplicated episode table."""
    visits = read_visits(spark, data_dir)
    return prepare.prepare_episodes(visits.raw, visits.lookups)
