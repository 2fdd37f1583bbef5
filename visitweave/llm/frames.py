"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

# Word separators, for use inside a regex character class.
WHITESPACE = r"\x20\x09-\x0D"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select only the id and text, so that other columns can't collide with intermediate ones."""
    return docs.select(
        col(id_column).cast("long").alias(id_column), text_or_empty().alias("text")
    )


def exclude_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded_df` on `doc_id`, preserving column order."""
    ids_df = excluded_df.select(col("doc_id").alias("unwanted_id"))
    return docs.join(ids_df, docs["doc_id"] == ids_df["unwanted_id"], "left_anti")


def aggregate_by_key(rows: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Aggregate by `key` so that the result can be safely joined back to a skewed table.

    Adaptive query execution splits a skewed join partition only if both sides come directly from
    a shuffle. Deriving the key from an aggregate hides the result's partitioning from the planner,
    which forces a separate shuffle.
    """
    agg_columns = [column.alias(name) for name, column in aggregates.items()]
    agg_df = rows.groupBy(col(key).alias("_group")).agg(
        F.max(key).alias(key), *agg_columns
    )
    return agg_df.drop("_group")


def with_group_aggregates(rows: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add aggregates like a window over `key`, but no task holds a whole group. Drops null keys."""
    return rows.join(aggregate_by_key(rows, key, **aggregates), key)
