"""Language identification by nearest-centroid classification of TF-IDF character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from visitweave.llm.arrays import lengths_to_offsets, split_text_batches
from visitweave.llm.frames import select_id_and_text, text_or_empty
from visitweave.llm.ngrams import FEATURES, Vectors, count_ngrams, spherical_k_means
from visitweave.operators.ranking import number_sorted
from visitweave.operators.skew import salted_join
from visitweave.storage import checkpoint, materialize_to_parquet

UNDETERMINED = "und"
# A batch of this many centroids takes 64 MB.
CENTROIDS_PER_BATCH = 256
# A language's acceptance threshold, as a fraction of the cosine similarity that 99% of its training
# examples reach.
ACCEPTANCE_QUANTILE = 0.75
MAX_BROADCAST_LANGUAGES = 1_000_000
_BATCH_BYTES = 256 << 10
_CENTROID_SCHEMA = pa.schema(
    [
        ("lang", pa.string()),
        ("cluster", pa.int32()),
        ("radius", pa.float64()),
        ("centroid", pa.binary()),
    ]
)
_NEAREST_SCHEMA = pa.schema(
    {"nearest": pa.string(), "cosine": pa.float64(), "radius": pa.float64()}
)


class CentroidBatch(NamedTuple):
    """Centroids with their languages and acceptance radii (maximum cosine distances)."""

    centroids: np.ndarray
    languages: np.ndarray
    radii: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Inverse document frequencies, and a table of `size` centroids numbered in language order."""

    idf: np.ndarray
    centroids: DataFrame
    size: int

    def panels(self, size: int = CENTROIDS_PER_BATCH) -> Iterator[CentroidBatch]:
        """Lazily collect the centroids in batches that are small enough to broadcast."""
        for start in range(1, self.size + 1, size):
            batch_df = self.centroids.where(
                col("number").between(start, start + size - 1)
            )
            table = batch_df.toArrow().sort_by("number")
            values = np.frombuffer(b"".join(table["centroid"].to_pylist()), "<f4")
            languages, radii = (table[name].to_numpy() for name in ("lang", "radius"))
            yield CentroidBatch(values.reshape(-1, FEATURES), languages, radii)


def train_language_model(
    labelled_df: DataFrame, clusters: int = 4, sample_per_language: int = 2000
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns; `doc_id` is used only for sampling.

    Document frequencies are computed over all labelled texts. Each language's `clusters` centroids
    are then fitted in a single task, on a hash-based sample of at most `sample_per_language` texts.
    The model takes 256 KB per centroid and supports any number of languages.

    The sample is deduplicated, so a repeated row can't dominate it. Rows with a null language or
    no letters are ignored. If no rows remain, the model has no languages.
    """
    examples_df = labelled_df.select(
        col("lang").cast("string").alias("lang"),
        pmod(xxhash64("doc_id", "text"), lit(1 << 52)).alias("draw"),
        text_or_empty().alias("text"),
    ).where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    keyed_df = examples_df.withColumn("key", xxhash64("lang"))
    counts_df = checkpoint(keyed_df.groupBy("key").count())
    n_languages, n_examples = counts_df.agg(count("*"), F.sum("count")).first()
    idf = _inverse_document_frequencies(examples_df, n_examples or 0)
    if n_languages <= MAX_BROADCAST_LANGUAGES:
        joined_df = keyed_df.join(broadcast(counts_df), "key")
    else:
        joined_df = salted_join(keyed_df, counts_df, ["key"], spread_by="draw")
    # Oversample by 2x; each language's task then keeps the rows with the lowest `draw` hashes.
    is_sampled = col("draw") / (1 << 52) < 2 * sample_per_language / col("count")
    sample_df = joined_df.where(is_sampled).select(examples_df.columns).distinct()
    centroids_df = materialize_to_parquet(
        _centroids(sample_df, idf, clusters, sample_per_language), "centroids"
    )
    return LanguageModel(idf, *number_sorted(centroids_df, "number", "lang", "cluster"))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    centroids_per_batch: int = CENTROIDS_PER_BATCH,
) -> DataFrame:
    """Predict each document's language by comparing its full text with every centroid.

    Makes one shuffle-free pass over the texts per batch of centroids. `centroids_per_batch` limits
    the broadcast size and does not affect the result.

    Returns `doc_id`, `nearest` (the nearest centroid's language), `score` (the cosine similarity to
    it), `rejected` (whether the text is outside its radius) and `language` (`und` if rejected).

    Null texts and texts with no letters get `nearest` = `und` and a score of 0, as do all texts if
    the model has no languages. Ties go to the first language by name. Rows are processed
    independently, so null and duplicate ids pass through. Empty input gives empty output. Other
    columns are ignored.
    """
    defaults = {"nearest": lit(UNDETERMINED), "cosine": lit(-1.0), "radius": lit(0.0)}
    best_df = select_id_and_text(docs).withColumns(defaults)
    for batch_number, centroid_batch in enumerate(model.panels(centroids_per_batch), 1):
        is_last = batch_number * centroids_per_batch >= model.size
        best_df = _update_nearest_centroid(
            best_df, model.idf, centroid_batch, keep_text=not is_last
        )
        best_df = (
            best_df if is_last else materialize_to_parquet(best_df, "nearest-centroids")
        )
    score = F.round(least(greatest("cosine", lit(0.0)), lit(1.0)), 6)
    is_rejected = 1 - score > col("radius")
    language = when(is_rejected, UNDETERMINED).otherwise(col("nearest"))
    predictions_df = best_df.select("doc_id", "nearest", score, is_rejected, language)
    return predictions_df.toDF("doc_id", "nearest", "score", "rejected", "language")


def _update_nearest_centroid(
    best: DataFrame, idf: np.ndarray, centroid_batch: CentroidBatch, keep_text: bool
) -> DataFrame:
    """Update each text's nearest centroid if `centroid_batch` contains a closer one."""
    centroids_bc = best.sparkSession.sparkContext.broadcast(tuple(centroid_batch))
    passthrough_fields = (
        {"doc_id": pa.int64(), "text": pa.string()}
        if keep_text
        else {"doc_id": pa.int64()}
    )
    schema = pa.schema([*pa.schema(passthrough_fields), *_NEAREST_SCHEMA])

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids, languages, radii = centroids_bc.value
        for batch in split_text_batches(batches, _BATCH_BYTES):
            vectors = count_ngrams(batch["text"]).tf_idf(idf)
            cosines = vectors.cosines(centroids)
            best_index = cosines.argmax(axis=1)
            max_cosine = cosines.max(axis=1)
            is_closer = (np.diff(vectors.bounds) > 0) & (
                max_cosine > batch["cosine"].to_numpy()
            )
            candidates = zip(
                _NEAREST_SCHEMA.names,
                (languages[best_index], max_cosine, radii[best_index]),
            )
            updated = (
                np.where(is_closer, values, batch[name]) for name, values in candidates
            )
            yield pa.record_batch(
                [*batch.select(list(passthrough_fields)).columns, *updated],
                schema=schema,
            )

    return best.mapInArrow(score_partition, from_arrow_schema(schema))


def _inverse_document_frequencies(
    examples_df: DataFrame, n_examples: int
) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(FEATURES, np.int64)
        for batch in split_text_batches(batches, _BATCH_BYTES):
            doc_freqs += np.bincount(
                count_ngrams(batch["text"]).features, minlength=FEATURES
            )
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
        )

    counts_df = examples_df.select("text").mapInArrow(
        count_doc_freqs, "feature long, texts long"
    )
    totals = counts_df.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    doc_freqs = np.zeros(FEATURES)
    doc_freqs[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + n_examples) / (1 + doc_freqs))).astype(np.float32)


def _centroids(
    sample: DataFrame, idf: np.ndarray, clusters: int, bound: int
) -> DataFrame:
    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BATCH_BYTES):
            features, values, offsets = count_ngrams(batch["text"]).tf_idf(idf)
            vectors = batch.drop_columns("text")
            for name, entries in (("features", features), ("values", values)):
                vectors = vectors.append_column(
                    name, pa.ListArray.from_arrays(offsets, entries)
                )
            yield vectors.filter(np.diff(offsets) > 0)

    def fit_centroids(table: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(table["draw"])[:bound])
        vectors = Vectors(
            pc.list_flatten(table["features"]).to_numpy(),
            pc.list_flatten(table["values"]).to_numpy(),
            lengths_to_offsets(pc.list_value_length(table["features"]).to_numpy()),
        )
        centroids = spherical_k_means(vectors, clusters)
        radius = 1 - ACCEPTANCE_QUANTILE * np.quantile(
            vectors.cosines(centroids).max(axis=1), 0.01
        )
        columns = [
            [table["lang"][0].as_py()] * len(centroids),
            list(range(len(centroids))),
            [float(radius)] * len(centroids),
            [centroid.astype("<f4").tobytes() for centroid in centroids],
        ]
        return pa.table(columns, schema=_CENTROID_SCHEMA)

    vectors_df = sample.mapInArrow(
        vectorise, "lang string, draw long, features array<int>, values array<float>"
    )
    return vectors_df.groupBy("lang").applyInArrow(
        fit_centroids, from_arrow_schema(_CENTROID_SCHEMA)
    )
