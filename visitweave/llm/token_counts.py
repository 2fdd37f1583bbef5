"""Count the tokens in a corpus under a unigram vocabulary, without materialising them."""

from collections.abc import Iterator
from dataclasses import asdict
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from visitweave.llm.arrays import segment_sums, split_words, split_text_batches
from visitweave.llm.frames import select_id_and_text
from visitweave.llm.unigram import ViterbiTrie, UnigramVocabulary

_BATCHES_PER_PASS = 32
_STRINGS_PER_CHUNK = 50_000
_SEGMENTATION_DTYPE = np.dtype([("tokens", np.int64), ("log_prob", np.float64)])
_TOKEN_COUNTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_pre_tokens", pa.int64()),
        ("n_tokens", pa.int64()),
        ("log_prob", pa.float64()),
    ]
)


def count_tokens(
    docs: DataFrame, vocabulary: UnigramVocabulary, max_trie_nodes: int = 20_000
) -> DataFrame:
    """Count the tokens in each document's most likely segmentation, in one pass with no shuffle.

    A pre-token is a word delimited by ASCII whitespace and prefixed with the vocabulary's
    word-start marker. Each task deduplicates the pre-tokens in a few tens of megabytes of text at
    a time and inserts them into a `ViterbiTrie`, so a shared prefix is scored only once. They are
    inserted in sorted order, so when the trie is cleared at `max_trie_nodes`, only one of its
    branches is still in use. That limit does not affect the result.

    Returns `doc_id`, `n_pre_tokens`, `n_tokens` and the segmentation's `log_prob` for every input
    row. Null or empty text gives zero for all three metrics, and long texts and words are never
    truncated. Ties go to the segmentation with the longer last piece. Rows are processed
    independently, so null and duplicate ids pass through. Empty input returns no rows. Other
    columns are ignored.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(asdict(vocabulary))
    word_start = vocabulary.word_start

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = ViterbiTrie(UnigramVocabulary(**broadcast_vocab.value), max_trie_nodes)
        for batch_group in batched(
            map(_dictionary_encode_words, split_text_batches(batches)),
            _BATCHES_PER_PASS,
        ):
            doc_ids, bounds, words = zip(*batch_group)
            words = pa.chunked_array(words).unify_dictionaries().chunks
            segmentations = _compute_best_segmentations(
                words[0].dictionary, word_start, trie
            )
            yield from (
                _sum_by_document(*batch, segmentations)
                for batch in zip(doc_ids, bounds, words)
            )

    return select_id_and_text(docs).mapInArrow(
        count_partition, from_arrow_schema(_TOKEN_COUNTS_SCHEMA)
    )


def _dictionary_encode_words(
    batch: pa.RecordBatch,
) -> tuple[list[int], np.ndarray, pa.DictionaryArray]:
    words = split_words(batch["text"])
    distinct_words, codes = words.distinct()
    encoded = pa.DictionaryArray.from_arrays(codes, distinct_words)
    return batch["doc_id"].to_pylist(), words.bounds, encoded


def _compute_best_segmentations(
    words: pa.Array, word_start: str, trie: ViterbiTrie
) -> np.ndarray:
    segmentations = np.empty(len(words), _SEGMENTATION_DTYPE)
    sorted_idx = pc.sort_indices(words).to_numpy()
    for start in range(0, len(sorted_idx), _STRINGS_PER_CHUNK):
        chunk_idx = sorted_idx[start : start + _STRINGS_PER_CHUNK]
        pre_tokens = word_start + words.take(chunk_idx).to_numpy(zero_copy_only=False)
        segmentations[chunk_idx] = np.fromiter(
            map(trie.insert, pre_tokens), _SEGMENTATION_DTYPE, len(chunk_idx)
        )
    return segmentations


def _sum_by_document(
    doc_ids: list[int],
    bounds: np.ndarray,
    words: pa.DictionaryArray,
    segmentations: np.ndarray,
) -> pa.RecordBatch:
    codes = words.indices.to_numpy()
    n_tokens, log_prob = (
        segment_sums(segmentations[name][codes], bounds)
        for name in _SEGMENTATION_DTYPE.names
    )
    return pa.record_batch(
        [doc_ids, np.diff(bounds), n_tokens, log_prob.round(6)],
        schema=_TOKEN_COUNTS_SCHEMA,
    )
