"""Shared sketch utilities: sketch size and salting for two-stage merges."""

import math

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import spark_partition_id

from visitweave.operators.skew import get_shuffle_partitions

# 2**14 registers or entries give a distinct-count sketch a standard error of about 0.8%.
SKETCH_BITS = 14


def merge_salt(spark: SparkSession) -> Column:
    """Return a salt column to add to the grouping key in the first merge stage.

    Every input partition yields one sketch per group. Without a salt, few groups and a million
    partitions would leave a single task per group merging all of that group's sketches.
    """
    return (spark_partition_id() % math.isqrt(get_shuffle_partitions(spark))).alias(
        "_branch"
    )
