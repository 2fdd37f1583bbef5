"""Mix corpus sources to target weights by upsampling and downsampling their documents."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf, isfinite
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from visitweave.llm.arrays import split_words, split_text_batches
from visitweave.llm.frames import text_or_empty
from visitweave.operators.ranking import number_sorted
from visitweave.operators.skew import null_safe_join, salted_join
from visitweave.storage import checkpoint, materialize_to_parquet

MAX_BROADCAST_BYTES = 32 << 20
_BYTES_PER_SOURCE = 96


@dataclass(frozen=True)
class MixRules:
    """Size budget and sampling settings for a mix.

    Attributes:
        budget: Target word count of the mix, as a multiple of the corpus word count.
        max_rate: Maximum sampling rate for any source.
        seed: Sampling seed, which determines the documents that get an extra copy.
        size_exponent: Each weight is multiplied by its source's size to this power. With equal
            weights, 0 gives all sources the same share and 1 preserves their original proportions.
            Values in between upweight small sources, as is common for multilingual corpora.
    """

    budget: float = 1.5
    max_rate: float = 2.0
    seed: int = 0
    size_exponent: float = 0.0

    def __post_init__(self) -> None:
        if not all(
            isfinite(value) and value >= 0 for value in (self.budget, self.max_rate)
        ):
            raise ValueError(
                "The budget and the highest rate must be finite and not negative."
            )
        if not 0 <= self.size_exponent <= 1:
            raise ValueError(
                f"The size exponent must be from 0 to 1, not {self.size_exponent}."
            )


class Mix(NamedTuple):
    """A sampling plan produced by `plan_mix`.

    Attributes:
        sources: One row per `source`, with its `weight`, word count (`source_size`), `target` word
            count and sampling `rate` (`target / source_size`).
        documents: One row per input row, with `doc_id`, word count (`size`), its source's columns,
            a uniform `draw` in [0, 1) and its number of `copies` in the mix.
    """

    sources: DataFrame
    documents: DataFrame
    rules: MixRules


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | None = None,
    rules: MixRules = MixRules(),
    size: Column | None = None,
) -> Mix:
    """Compute per-document copy counts so that each source's share of words matches its weight.

    The budget is allocated in proportion to the `weight` of each `source`. Targets are capped at
    `max_rate`, and the excess is redistributed among the uncapped sources. Each document gets
    `floor(rate)` copies, plus one more with probability equal to the fractional part of the rate.
    The draw is a hash of the seed, ID and text, so it is deterministic across reruns and task
    retries. A source meets its target in expectation, and more closely the more documents it has.

    Words are split on ASCII whitespace. Null or empty texts have no words, and long texts are not
    truncated. A null source is treated as a regular source. Sources with no positive weight or no
    words contribute nothing, and duplicate weight entries are summed. If every source is capped,
    the mix falls short of its budget. Duplicate rows are all counted and share the same draw.
    Empty input returns no rows. Other columns are ignored.

    Args:
        weights: Per-source weights. Defaults to equal weights.
        size: Precomputed token count per document, used in place of the word count throughout.
            Null or negative counts are treated as zero.
    """
    doc_sizes = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        _source_column(),
        _uniform_hash(rules.seed),
        _size() if size is None else greatest(size.cast("long"), lit(0)).alias("size"),
    )
    doc_sizes = materialize_to_parquet(doc_sizes, "document-sizes")
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    scaled_weight = col("weight") * F.pow("source_size", float(rules.size_exponent))
    totals = checkpoint(
        _with_weights(totals, weights).withColumn("weight", scaled_weight)
    )
    share = when(
        col("weight") > 0, col("weight") * _solve_words_per_weight(totals, rules)
    )
    target = least(share.otherwise(0.0), col("source_size") * float(rules.max_rate))
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    sources = totals.withColumn("target", target).withColumn("rate", rate)
    return Mix(sources, _with_copy_counts(doc_sizes, sources), rules)


def apply_mix(docs: DataFrame, mix: Mix, copy_column: str = "copy_no") -> DataFrame:
    """Replicate each row of `docs` by its copy count in the mix, preserving all columns.

    `copy_column` holds the zero-based copy index and overwrites any existing column of that name.
    Copies are adjacent in the output, so shuffle or shard the result before training on it.
    """
    rows = docs.select(
        struct("*").alias("row"), _source_column(), _uniform_hash(mix.rules.seed)
    )
    sampled = _with_copy_counts(rows, mix.sources).where("copies > 0")
    copies = sampled.select(
        "row", explode(sequence(lit(0), col("copies") - 1)).alias("copy")
    )
    doc_columns = (
        copies["row"][name].alias(name) for name in docs.columns if name != copy_column
    )
    return copies.select(*doc_columns, col("copy").alias(copy_column))


def build_mix_report(mix: Mix) -> DataFrame:
    """Report each source's sampled size against its target, with the expected sampling error.

    Returns the columns of `Mix.sources`, plus document counts (`documents`, `left_out` and
    `repeated`), the sampled word count (`taken`) and its standard deviation across seeds
    (`spread`). A spread that is large relative to the target means a few long documents dominate
    the source; splitting them before mixing reduces the error. Duplicate rows share a draw, which
    increases the spread.
    """
    copies, words = col("copies"), col("words")
    draws = mix.documents.groupBy("source", "draw", "copies").agg(
        count("*").alias("rows"), F.sum("size").alias("words")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    totals = draws.groupBy("source").agg(
        F.sum("rows").alias("documents"),
        count_rows_where(copies == 0).alias("left_out"),
        count_rows_where(copies > 1).alias("repeated"),
        F.sum(words * copies).alias("taken"),
        F.sum(F.pow(words, 2)).alias("squares"),
    )
    extra_copy_prob = col("rate") % 1
    stddev = sqrt(col("squares") * extra_copy_prob * (1 - extra_copy_prob))
    report = null_safe_join(mix.sources, totals, ["source"], "inner")
    return report.withColumn("spread", stddev).drop("squares")


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in `pattern` round-robin to sources sorted by code point, nulls last."""
    sources = docs.select(_source_column()).distinct()
    numbered = number_sorted(sources, "number", asc_nulls_last("source")).rows
    index = ((col("number") - 1) % len(pattern)).cast("int")
    return numbered.select(
        "source", get(lit(list(map(float, pattern))), index).alias("weight")
    )


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _uniform_hash(seed: int) -> Column:
    """Return a deterministic uniform value in [0, 1), hashed from the seed, ID and text."""
    row_hash = xxhash64(
        lit(seed).cast("long"), col("doc_id").cast("long"), text_or_empty()
    )
    return (shiftrightunsigned(row_hash, 11) / float(1 << 53)).alias("draw")


def _size() -> Column:
    @arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        batches = split_text_batches([pa.record_batch({"text": texts})])
        counts = [np.diff(split_words(batch["text"]).bounds) for batch in batches]
        return pa.array(np.concatenate([np.empty(0, np.int64), *counts]))

    return count_words(text_or_empty()).alias("size")


def _with_weights(totals: DataFrame, weights: DataFrame | None) -> DataFrame:
    if weights is None:
        return totals.withColumn("weight", lit(1.0))
    weight = greatest(F.sum(col("weight").cast("double")), lit(0.0))
    source_weights = weights.groupBy(_source_column()).agg(weight.alias("weight"))
    return null_safe_join(totals, source_weights, ["source"], "left").fillna(
        {"weight": 0.0}
    )


def _solve_words_per_weight(totals: DataFrame, rules: MixRules) -> float:
    """Solve for the words allocated per unit of weight, with every source capped at `max_rate`.

    The number of sources is unbounded, so each iteration runs as a single aggregation. It caps
    all sources that the previous iteration's estimate would have oversampled.
    """
    budget = rules.budget * (totals.agg(F.sum("source_size")).first()[0] or 0)
    max_words = col("source_size") * float(rules.max_rate)
    words_per_weight, n_capped = 0.0, None
    while True:
        is_capped = col("weight") * words_per_weight > max_words
        stats = totals.agg(
            count_if(is_capped).alias("n_stopped"),
            F.sum(when(is_capped, max_words).otherwise(0.0)).alias("given"),
            F.sum(when(~is_capped, col("weight"))).alias("open_weight"),
        ).first()
        if stats.n_stopped == n_capped:
            return words_per_weight
        if not stats.open_weight:
            return inf
        words_per_weight = max(
            words_per_weight, (budget - stats.given) / stats.open_weight
        )
        n_capped = stats.n_stopped


def _with_copy_counts(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join `rows` to `sources` on `source` and compute `copies` from each row's `draw`."""
    name_bytes = coalesce(octet_length("source"), lit(0))
    if (
        sources.agg(F.sum(name_bytes + _BYTES_PER_SOURCE)).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES:
        joined = null_safe_join(rows, broadcast(sources), ["source"], "inner")
    else:
        joined = salted_join(
            rows, sources, ["source"], spread_by="draw", nulls_match=True
        )
    base_copies = floor("rate")
    has_extra_copy = col("draw") < col("rate") - base_copies
    return joined.withColumn("copies", base_copies + has_extra_copy.cast("long"))
