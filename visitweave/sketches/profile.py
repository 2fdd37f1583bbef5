"""Single-pass data profiling of a raw table, without shuffling its rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    when,
)

from visitweave.functions.text import cleaned, quoted, trim_column
from visitweave.sketches.merging import SKETCH_BITS, merge_salt
from visitweave.storage import create_local_df

# The error of a frequent-items sketch with m counters is at most 3.5 / m of the row count. Sixteen
# counters per reportable value keep the error under a quarter of the reporting threshold.
_COUNTERS_PER_VALUE = 16


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the null count and approximate distinct count of each column.

    String columns also get counts of padded and blank values, and their maximum length.
    """
    spark = df.sparkSession
    is_text = [dtype == "string" for _, dtype in df.dtypes]

    # Sketch a hash of each value, because sketches ignore empty strings and support few types.
    def build_cell_expr(index: int, name: str) -> str:
        value = quoted(name)
        text = value if is_text[index] else "string(NULL)"
        hashed = f"if({value} IS NULL, NULL, xxhash64({value}))"
        return f"struct({index} AS place, {text} AS text, {hashed} AS hashed)"

    cell_exprs = ", ".join(
        build_cell_expr(index, name) for index, name in enumerate(df.columns)
    )
    counts = {
        "records": F.count("*"),
        "null_rows": count_if(col("hashed").isNull()),
        "padded_rows": count_if(trim_column("text") != col("text")),
        "blank_rows": F.count("text") - F.count(cleaned("text")),
    }
    column_stats = (
        df.selectExpr(f"inline(array({cell_exprs}))")
        .groupBy("place", merge_salt(spark))
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.max(length("text")).alias("max_length"),
            hll_sketch_agg("hashed", SKETCH_BITS).alias("sketch"),
        )
        .groupBy("place")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.max("max_length").alias("max_length"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )
    column_metadata = create_local_df(
        spark,
        "place int, column_name string, is_text boolean",
        place=range(len(is_text)),
        column_name=df.columns,
        is_text=is_text,
    )
    return (
        column_metadata.join(column_stats, "place", "left")
        .fillna(0, subset=[*counts, "approx_distinct"])
        .withColumns(
            {n: when(col("is_text"), col(n)) for n in ("padded_rows", "blank_rows")}
        )
        .drop("place", "is_text")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], one_in: int = 1000
) -> DataFrame:
    """Find the heavy hitters in each column, such as placeholders and default times.

    Every value with a frequency of at least 1 / `one_in` is reported. Values below half that
    frequency are never reported.
    """
    string_df = df.select(
        *(col(quoted(name)).cast("string").alias(name) for name in columns)
    )
    counters = _COUNTERS_PER_VALUE * one_in
    sketch = expr(f"approx_top_k_accumulate(value_text, {counters})")
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {counters}), {2 * one_in})"
    )
    return (
        string_df.unpivot([], None, "column_name", "value_text")
        .groupBy("column_name", merge_salt(df.sparkSession))
        .agg(F.count("*").alias("records"), sketch.alias("sketch"))
        .groupBy("column_name")
        .agg(F.sum("records").alias("records"), top_k.alias("top"))
        .select("column_name", "records", inline("top"))
        .where(
            col("item").isNotNull() & (col("count") >= 0.75 * col("records") / one_in)
        )
        .select(
            "column_name",
            col("item").alias("value_text"),
            col("count").alias("approx_rows"),
        )
    )
