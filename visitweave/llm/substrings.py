"""Substring deduplication: use recompression to remove passages found in an earlier document.

Each Spark round runs several more phases of run and pair compression, then finds the documents that
contain each new symbol across the corpus. Only shared symbols advance to the next round, so the
table shrinks to the repeats, and a long repeat compresses to a few high-level symbols. A symbol
that occurs in an earlier document verifies every window inside it as a duplicate at once.

That leaves short repeats, and windows at the edges of long repeats or across their symbol
boundaries. Shared anchors identify all such candidates, and window signatures verify them. Symbols,
anchors and signatures are all matched the same way, as plain rows, so the cost per word is
independent of corpus size.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    inline,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from visitweave.llm.arrays import (
    WordSpans,
    lengths_to_offsets,
    covered,
    segment_sums,
    split_words,
    strings_from_utf8,
    split_text_batches,
    utf8_bytes,
    words_from_mask,
)
from visitweave.llm.frames import select_id_and_text
from visitweave.llm.recompression import (
    STEPS_PER_PHASE,
    steps,
    compute_window_anchors,
    compute_window_signatures,
)
from visitweave.llm.symbols import (
    ANCHORS_TYPE,
    SYMBOLS_TYPE,
    Symbols,
    mask_windows_in_spans,
)
from visitweave.operators.skew import find_hot_keys
from visitweave.storage import materialize_to_parquet

# Each phase cuts the symbol count to 3/4, so symbols here span about 30, 1,000 and 10 million words.
ROUND_LEVELS = (12, 24, 56)

# Rows with the same id and text produce the same result, so they can share a key.
_TEXT_KEY_FIELDS = {"doc_id": pa.int64(), "text_hash": pa.int64()}
_DOC_ID_BOUND_COLUMNS = ("earliest", "latest")
_PARSED_SCHEMA = pa.schema({**_TEXT_KEY_FIELDS, "symbols": SYMBOLS_TYPE})
_ANCHORED_SCHEMA = _PARSED_SCHEMA.append(pa.field("anchors", ANCHORS_TYPE))
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "text": pa.string(),
    }
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, round_levels: Sequence[int] = ROUND_LEVELS
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Removing a word also
    removes its trailing whitespace. Windows are matched against the original input, and repeats
    within a single document are kept. `round_levels` is the cumulative number of phases completed
    after each round. It does not affect the result, since windows that no high-level symbol
    verifies are compared by signature.

    Returns `doc_id`, `n_words`, `n_removed` and the remaining `text` for every input row. A null
    text is treated as empty, texts shorter than a window are unchanged, and long texts are processed
    in full. Rows with the same id are not deduplicated against each other. Rows with a null id are
    excluded from matching. Empty input returns no rows. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    if not round_levels or any(
        start_level >= end_level
        for start_level, end_level in pairwise([0, *round_levels])
    ):
        raise ValueError("There must be a round, and each must reach a higher level.")
    texts = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))
    parse_first_round = partial(_parse_batch, level=round_levels[0], window=window)
    parsed = materialize_to_parquet(
        _map_arrow_batches(
            texts.dropna(subset="doc_id"), parse_first_round, _ANCHORED_SCHEMA
        ),
        "symbols",
    )
    verified = _find_long_repeats(parsed, round_levels)

    candidates = _group_spans_by_text(
        revealed=_shared(parsed, "anchors"), verified=verified
    )
    candidates = texts.join(
        materialize_to_parquet(candidates, "revealed-spans"), list(_TEXT_KEY_FIELDS)
    )
    signatures = _map_arrow_batches(
        candidates, partial(_compute_batch_signatures, window=window), _PARSED_SCHEMA
    )
    repeats = _shared(materialize_to_parquet(signatures, "spellings"), "symbols").where(
        "is_repeat"
    )

    repeats = materialize_to_parquet(
        _group_spans_by_text(repeats=repeats.union(verified)), "repeated-spans"
    )
    texts_with_repeats = texts.join(repeats, list(_TEXT_KEY_FIELDS), "left")
    return _map_arrow_batches(
        texts_with_repeats, partial(_cut, window=window), _RESULT_SCHEMA
    )


def _find_long_repeats(parsed: DataFrame, round_levels: Sequence[int]) -> DataFrame:
    """Return the symbols from all rounds that also occur in an earlier document."""
    shared_by_round = [
        materialize_to_parquet(_shared(parsed, "symbols"), "shared-symbols")
    ]
    for start_level, end_level in pairwise(round_levels):
        parsed = materialize_to_parquet(
            _recompress_shared_symbols(shared_by_round[-1], start_level, end_level),
            "symbols",
        )
        shared_by_round.append(
            materialize_to_parquet(_shared(parsed, "symbols"), "shared-symbols")
        )
    return reduce(DataFrame.union, shared_by_round).where("is_repeat")


def _shared(parsed: DataFrame, column: str) -> DataFrame:
    """Return all occurrences of symbols that appear in more than one document.

    `is_repeat` is true in every document but the earliest. Rare symbols are shuffled once and
    evaluated with a window function. Hot keys, at most a few per shuffle partition, are aggregated
    map-side, and their min and max `doc_id` are broadcast.
    """
    occurrences = parsed.select(*_TEXT_KEY_FIELDS, inline(column))
    symbol_keys = [
        name for name in occurrences.columns if name not in (*_TEXT_KEY_FIELDS, "span")
    ]
    bound_aggs = [F.min("doc_id"), F.max("doc_id")]
    hot_keys = find_hot_keys(occurrences, ["name"])
    windowed_bounds = (agg.over(Window.partitionBy(symbol_keys)) for agg in bound_aggs)
    with_bounds = occurrences.where(~hot_keys.matches()).withColumns(
        dict(zip(_DOC_ID_BOUND_COLUMNS, windowed_bounds))
    )
    if hot_keys:
        hot_rows = occurrences.where(hot_keys.matches())
        hot_bounds = (
            hot_rows.groupBy(symbol_keys)
            .agg(*bound_aggs)
            .toDF(*symbol_keys, *_DOC_ID_BOUND_COLUMNS)
        )
        with_bounds = with_bounds.unionByName(
            hot_rows.join(broadcast(hot_bounds), symbol_keys)
        )
    is_repeat = col("doc_id") > col("earliest")
    return with_bounds.where("earliest < latest").select(
        *occurrences.columns, is_repeat.alias("is_repeat")
    )


def _recompress_shared_symbols(
    shared_symbols: DataFrame, start_level: int, end_level: int
) -> DataFrame:
    """Recompress each contiguous segment of shared symbols from `start_level` to `end_level`.

    The unshared context has been dropped, so equal segments parse identically, even at their ends.
    """

    def recompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols = Symbols.of_column(batch["symbols"])
            compression_steps = steps(
                symbols.name, symbols.stretch_starts(), first_phase=start_level
            )
            compressed = symbols.after(
                islice(compression_steps, STEPS_PER_PHASE * (end_level - start_level))
            )
            yield pa.record_batch(
                [*map(batch.column, _TEXT_KEY_FIELDS), compressed.column()],
                schema=_PARSED_SCHEMA,
            )

    sorted_symbols = sort_array(collect_set(struct("span", "name", "checksum")))
    symbols_by_text = shared_symbols.groupBy(*_TEXT_KEY_FIELDS).agg(
        sorted_symbols.alias("symbols")
    )
    return symbols_by_text.mapInArrow(recompress, from_arrow_schema(_PARSED_SCHEMA))


def _group_spans_by_text(**occurrences: DataFrame) -> DataFrame:
    """Collect each text's spans into one array per input. Array size is bounded by text length."""
    span_dfs = (
        df.select(*_TEXT_KEY_FIELDS, col("span").alias(name))
        for name, df in occurrences.items()
    )
    spans = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), span_dfs)
    return spans.groupBy(*_TEXT_KEY_FIELDS).agg(
        *(collect_set(name).alias(name) for name in occurrences)
    )


def _map_arrow_batches(
    texts: DataFrame,
    compute_columns: Callable[[pa.RecordBatch], list],
    schema: pa.Schema,
) -> DataFrame:
    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            yield pa.record_batch(compute_columns(batch), schema=schema)

    return texts.mapInArrow(transform_batches, from_arrow_schema(schema))


def _parse_batch(batch: pa.RecordBatch, level: int, window: int) -> list:
    """Compute each text's symbols at `level` and the anchors of all its windows."""
    words = split_words(batch["text"])
    word_symbols = Symbols.of_words(words)
    starts = words.window_starts(window)
    compression_steps = list(
        islice(steps(word_symbols.name, word_symbols.bounds), STEPS_PER_PHASE * level)
    )
    anchors = word_symbols.anchored(
        compute_window_anchors(compression_steps, window)[starts], starts, window
    )
    return [
        *map(batch.column, _TEXT_KEY_FIELDS),
        word_symbols.after(compression_steps).column(),
        anchors.column(ANCHORS_TYPE),
    ]


def _compute_batch_signatures(batch: pa.RecordBatch, window: int) -> list:
    """Compute signatures for candidate (`revealed`) windows not yet `verified`, from their words only."""
    words = split_words(batch["text"])
    is_candidate, is_verified = (
        mask_windows_in_spans(batch[name], words, window)
        for name in ("revealed", "verified")
    )
    starts = np.flatnonzero(is_candidate & ~is_verified)
    word_indices = np.flatnonzero(covered(starts, starts + window, len(words.starts)))
    word_symbols = Symbols.of_words(words, word_indices)
    starts = np.searchsorted(word_indices, starts)
    signatures = compute_window_signatures(
        steps(word_symbols.name, word_symbols.bounds), starts, window
    )
    return [
        *map(batch.column, _TEXT_KEY_FIELDS),
        word_symbols.joined(signatures, starts, starts + window).column(),
    ]


def _cut(batch: pa.RecordBatch, window: int) -> list:
    words = split_words(batch["text"])
    starts = np.flatnonzero(mask_windows_in_spans(batch["repeats"], words, window))
    removed = covered(starts, starts + window, len(words.starts))
    return [
        batch["doc_id"],
        np.diff(words.bounds),
        segment_sums(removed, words.bounds),
        _remove_words(batch["text"], words, removed),
    ]


def _remove_words(texts: pa.Array, words: WordSpans, removed: np.ndarray) -> pa.Array:
    data, offsets = utf8_bytes(texts)
    passages = words_from_mask(removed, words.bounds, removed)
    starts = words.starts[passages.starts]
    next_word_starts = np.append(words.starts, len(data))[passages.ends]
    ends = np.minimum(next_word_starts, offsets[words.text_of(passages.starts) + 1])
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    lengths = np.diff(offsets) - segment_sums(ends - starts, passages.bounds)
    return strings_from_utf8(data[keep_mask], lengths_to_offsets(lengths)).cast(
        pa.string()
    )
