"""Detect benchmark items in a corpus, even when their numbers, names and units were substituted.

A document's *trace* is the set of benchmark windows it contains, with their relative positions.
The trace alone determines what the document leaks, so each distinct trace is compared with the
items only once. This avoids a join explosion on phrases shared by many items and many documents.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    flatten,
    greatest,
    inline,
    least,
    lit,
    min_by,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from visitweave.llm.arrays import lengths_to_offsets, split_text_batches, window_hashes
from visitweave.llm.bloom import build_filter, might_contain
from visitweave.llm.frames import aggregate_by_key, select_id_and_text, text_or_empty
from visitweave.llm.templates import SlotType, Template, extract_templates
from visitweave.storage import materialize_to_parquet

MAX_BROADCAST_WINDOWS = 500_000
_ITEM_KEY_COLUMNS = ("item_id", "item_hash")
_WINDOW_SCHEMA = pa.schema(
    [
        # The text's token count and the window's token range, both before placeholder folding.
        *((name, pa.int64()) for name in ("n_tokens", "first", "end")),
        *((name, pa.int64()) for name in ("width", "position", "key")),
        ("slots", pa.list_(pa.struct([("at", pa.int64()), ("value", pa.int64())]))),
    ]
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds that determine when a document leaks a benchmark item.

    Texts are compared in windows of `window` tokens. With placeholders, a window must still have
    `min_fixed` literal words, so that tables of numbers or names match nothing. A document leaks
    an item if matching windows cover `min_tokens` of its tokens or a fraction `min_share` of them.
    `min_consistency` is the fraction of a passage's slots that must fit a one-to-one substitution
    of values; it is below 1 because two different quantities may be equal by chance.

    An item shorter than a window must match in full. If it has fewer than `min_fixed` tokens, it
    must also appear as a standalone sentence or line, since such short phrases are common in
    longer texts.
    """

    window: int = 8
    min_fixed: int = 4
    min_tokens: int = 13
    min_share: float = 0.6
    min_consistency: float = 0.8

    def __post_init__(self) -> None:
        if not 0 < self.min_fixed <= self.window:
            raise ValueError(
                "A window must hold at least min_fixed tokens, and that at least one."
            )


class _WindowFilter(NamedTuple):
    """The distinct widths of the benchmark windows and a Bloom filter of their keys."""

    widths: Sequence[int]
    bloom: Broadcast


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per document and `benchmark` item (`item_id`, `text`) that it leaks.

    Case and punctuation are ignored. Both sides are split into windows twice, verbatim and with
    typed placeholders, and joined on the window hash. A Bloom filter of the benchmark windows drops
    nearly all non-matching windows before the join. Windows that match at the same offset form a
    passage, which counts only if its slots are consistent: where the item repeats a value, so must
    the document, and vice versa.

    Returns `doc_id`, `item_id`, the item's `matched_tokens` and `matched_share`, and whether the
    leak is `reparameterised`. Duplicate rows count once. Every distinct benchmark text is an item,
    even if its ID is null or duplicated; only an item with no letters or digits matches nothing.
    """
    candidates, leaks = _match_benchmark(docs, benchmark, rules)
    pairs = candidates.join(materialize_to_parquet(leaks, "leaks"), "trace")
    return pairs.withColumnRenamed("suspect_id", "doc_id").drop(
        "trace", "text_hash", "item_hash"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return a `contaminated` flag for every input row, using the same matching as `find_leaks`.

    `n_items` counts the leaked items. `item_id`, `matched_tokens` and `reparameterised` describe
    the longest leak, with ties broken by the smallest `item_id`, nulls last.

    Null or empty texts are clean, and long texts are searched in full. Each row is evaluated on its
    own text, even if its ID is null or duplicated, and duplicate items have no effect. An empty
    benchmark leaves all documents clean, and empty input yields no rows. Other columns are ignored.
    """
    candidates, leaks = _match_benchmark(docs, benchmark, rules)
    leak = struct("item_id", "matched_tokens", "reparameterised")
    sort_key = struct(
        -col("matched_tokens"), col("item_id").isNull(), *_ITEM_KEY_COLUMNS
    )
    longest_leak = min_by(leak, sort_key)
    leak_summaries = aggregate_by_key(
        leaks, "trace", n_items=count("*"), leak=longest_leak
    )
    contaminated = materialize_to_parquet(
        candidates.join(leak_summaries, "trace"), "leaking-documents"
    )
    doc_keys = select_id_and_text(docs).select("doc_id", _text_hash().alias("own_hash"))
    return (
        doc_keys.join(
            contaminated,
            _suspect_join_condition(
                doc_keys["doc_id"], doc_keys["own_hash"], contaminated
            ),
            "left",
        )
        .select(
            "doc_id", col("leak").isNotNull().alias("contaminated"), "n_items", "leak.*"
        )
        .fillna({"n_items": 0, "matched_tokens": 0, "reparameterised": False})
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows of `docs` that leak a benchmark item, preserving all columns."""
    candidates, leaks = _match_benchmark(docs, benchmark, rules)
    contaminated = materialize_to_parquet(
        candidates.join(leaks, "trace", "left_semi"), "leaking-documents"
    )
    return docs.join(
        contaminated,
        _suspect_join_condition(docs["doc_id"], _text_hash(), contaminated),
        "left_anti",
    )


def _text_hash() -> Column:
    return xxhash64(text_or_empty())


def _suspect_join_condition(
    doc_id: Column, text_hash: Column, candidates: DataFrame
) -> Column:
    return doc_id.eqNullSafe(candidates["suspect_id"]) & (
        text_hash == candidates["text_hash"]
    )


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules
) -> tuple[DataFrame, DataFrame]:
    """Return the trace of each distinct row with a benchmark window, and the leaks per trace."""
    items = select_id_and_text(benchmark, "item_id").withColumn(
        "item_hash", _text_hash()
    )
    item_windows = materialize_to_parquet(
        _extract_windows(items, rules), "benchmark-windows"
    )
    bloom = docs.sparkSession.sparkContext.broadcast(build_filter(item_windows))
    counts_by_width = dict(item_windows.groupBy("width").count().collect())
    item_windows = item_windows.withColumnsRenamed(
        {"position": "item_position", "slots": "item_slots"}
    )
    keys = item_windows.select("key").distinct()
    if sum(counts_by_width.values()) <= MAX_BROADCAST_WINDOWS:
        item_windows = broadcast(item_windows)
        keys = broadcast(keys)
    else:
        keys = materialize_to_parquet(keys, "benchmark-keys")

    texts = (
        select_id_and_text(docs)
        .toDF("suspect_id", "text")
        .withColumn("text_hash", _text_hash())
    )
    matched_windows = _extract_windows(
        texts, rules, _WindowFilter(sorted(counts_by_width), bloom)
    ).join(keys, "key")
    traces = materialize_to_parquet(_build_traces(matched_windows), "traces")
    trace_windows = (
        traces.select("trace", "windows").distinct().select("trace", inline("windows"))
    )
    return traces.drop("windows"), _filter_leaked_items(
        trace_windows.join(item_windows, "key"), rules
    )


def _build_traces(windows: DataFrame) -> DataFrame:
    """Collect each text's windows and add their SHA-256 digest as `trace`.

    Folding shifts the positions of template windows, so template and verbatim positions are each
    made relative to the first window of their own kind.
    """
    has_slots = size("slots") > 0
    grouped = windows.groupBy("suspect_id", "text_hash").agg(
        F.min(when(has_slots, col("position"))).alias("first_template"),
        F.min(when(~has_slots, col("position"))).alias("first_verbatim"),
        collect_set(struct("position", "key", "slots")).alias("windows"),
    )

    def normalize_position(window: Column) -> Column:
        template_start = when(size(window.slots) > 0, col("first_template"))
        return window.withField(
            "position", window.position - coalesce(template_start, "first_verbatim")
        )

    sorted_windows = sort_array(transform("windows", normalize_position))
    traces = grouped.select("suspect_id", "text_hash", sorted_windows.alias("windows"))
    return traces.withColumn("trace", unhex(sha2(to_json("windows"), 256)))


def _filter_leaked_items(matched_windows: DataFrame, rules: LeakRules) -> DataFrame:
    """Return the (trace, item) pairs whose consistent passages meet a coverage threshold."""
    bindings = zip_with(
        "item_slots",
        "slots",
        lambda item_slot, doc_slot: struct(
            item_slot.at, item_slot.value.alias("old"), doc_slot.value.alias("new")
        ),
    )
    offset = col("position") - col("item_position")
    group_keys = ("trace", *_ITEM_KEY_COLUMNS, "n_tokens")
    passages = matched_windows.groupBy(*group_keys, size("slots") > 0, offset).agg(
        collect_set(struct("first", "end")).alias("spans"),
        array_distinct(flatten(collect_set(bindings))).alias("bindings"),
    )
    has_substitution = exists("bindings", lambda binding: binding.old != binding.new)
    matched_tokens = _count_covered_tokens(sort_array(flatten(collect_set("spans"))))
    coverage = col("matched_tokens") / col("n_tokens")
    return (
        passages.where(_binding_consistency(col("bindings")) >= rules.min_consistency)
        .groupBy(*group_keys)
        .agg(
            matched_tokens.alias("matched_tokens"),
            bool_or(has_substitution).alias("reparameterised"),
        )
        .where(
            (col("matched_tokens") >= rules.min_tokens) | (coverage >= rules.min_share)
        )
        .select(
            "trace",
            *_ITEM_KEY_COLUMNS,
            "matched_tokens",
            coverage.alias("matched_share"),
            "reparameterised",
        )
    )


class _TokenView(NamedTuple):
    """A batch's tokens, verbatim or with placeholders. `edges` maps them to verbatim offsets."""

    template: Template
    hashes: np.ndarray
    edges: np.ndarray
    with_placeholders: bool


def _extract_windows(
    texts: DataFrame, rules: LeakRules, window_filter: _WindowFilter | None = None
) -> DataFrame:
    """Explode each `text` into one row per window.

    Without `window_filter`, texts are treated as benchmark items. With it, only the windows that
    may match the benchmark are kept.
    """

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            for view in _iter_token_views(batch["text"]):
                for width in (
                    window_filter.widths
                    if window_filter
                    else range(1, rules.window + 1)
                ):
                    starts = _window_starts(
                        view, width, rules, of_items=not window_filter
                    )
                    keys = window_hashes(view.hashes, width)[starts]
                    selected = (
                        might_contain(window_filter.bloom.value, keys)
                        if window_filter
                        else slice(None)
                    )
                    yield _build_window_batch(
                        batch, view, width, starts[selected], keys[selected]
                    )

    schema = StructType(
        [*texts.drop("text").schema, *from_arrow_schema(_WINDOW_SCHEMA)]
    )
    return texts.mapInArrow(generate_windows, schema)


def _iter_token_views(texts: pa.Array) -> Iterator[_TokenView]:
    verbatim = extract_templates(texts)
    yield _TokenView(
        verbatim, verbatim.values, np.arange(len(verbatim.values) + 1), False
    )
    folded, verbatim_offsets = verbatim.folded()
    yield _TokenView(folded, folded.canonical(), verbatim_offsets, True)


def _window_starts(
    view: _TokenView, width: int, rules: LeakRules, of_items: bool
) -> np.ndarray:
    template = view.template
    bounds = template.tokens.bounds
    if of_items and width < rules.window:
        starts = bounds[:-1][np.diff(bounds) == width]
    else:
        starts = template.tokens.window_starts(width)
    if view.with_placeholders:
        cumulative_slots = lengths_to_offsets(template.slots != SlotType.NONE)
        n_slots = cumulative_slots[starts + width] - cumulative_slots[starts]
        return starts[(n_slots > 0) & (n_slots <= width - rules.min_fixed)]
    return (
        starts
        if width >= rules.min_fixed
        else starts[template.is_sentence(starts, width)]
    )


def _build_window_batch(
    batch: pa.RecordBatch,
    view: _TokenView,
    width: int,
    starts: np.ndarray,
    keys: np.ndarray,
) -> pa.RecordBatch:
    tokens, values, slot_types = view.template
    row_indices = tokens.text_of(starts)
    token_indices = np.add.outer(starts, np.arange(width))
    is_slot = (slot_types[token_indices] != SlotType.NONE) & view.with_placeholders
    slot_positions = (token_indices - tokens.bounds[row_indices, None])[is_slot]
    slots = [slot_positions, values[token_indices[is_slot]].view(np.int64)]
    slots = pa.StructArray.from_arrays(slots, ["at", "value"])
    source_rows = batch.drop_columns("text").take(row_indices)
    text_starts = view.edges[tokens.bounds[row_indices]]
    columns = [
        *source_rows.columns,
        *(
            view.edges[indices] - text_starts
            for indices in (tokens.bounds[row_indices + 1], starts, starts + width)
        ),
        np.full(len(starts), width),
        starts - tokens.bounds[row_indices],
        keys.view(np.int64),
        pa.ListArray.from_arrays(lengths_to_offsets(is_slot.sum(axis=1)), slots),
    ]
    return pa.record_batch(
        columns, schema=pa.schema([*source_rows.schema, *_WINDOW_SCHEMA])
    )


def _binding_consistency(bindings: Column) -> Column:
    """Return 1 minus the number of one-to-one mapping violations per slot."""

    def count_distinct(values: Column) -> Column:
        return size(array_distinct(values))

    pair_hashes = transform(
        bindings, lambda binding: xxhash64(binding.old, binding.new)
    )
    n_violations = count_distinct(pair_hashes) - least(
        count_distinct(bindings.old), count_distinct(bindings.new)
    )
    return 1 - n_violations / greatest(size(bindings), lit(1))


def _count_covered_tokens(spans: Column) -> Column:
    """Count the tokens covered by at least one span. `spans` must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reach, span.end)
        newly_covered = max_end - greatest(acc.reach, span.first)
        return struct(
            (acc.total + newly_covered).alias("total"), max_end.alias("reach")
        )

    initial_value = struct(
        *(lit(0).cast("long").alias(name) for name in ("total", "reach"))
    )
    return aggregate(spans, initial_value, merge_span).total
