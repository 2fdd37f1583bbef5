"""Streaming SHA-256 for texts that are split into chunks because they may not fit in one row."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema

EMPTY_SHA256 = hashlib.sha256().hexdigest()


def joined_sha256(
    chunks_df: DataFrame, key: str, order_by: str, separator: str
) -> DataFrame:
    """Return the `sha256` of each `key`'s non-null `piece` values, joined in `order_by` order.

    SHA-256 can't be parallelised, so each key's chunks stream through a single task, which holds at
    most one batch in memory. Texts that fit in one row are better hashed directly.
    """
    schema = chunks_df.select(key, lit("").alias("sha256")).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, str]]:
        rows = (
            row
            for batch in batches
            for row in zip(batch[key].to_pylist(), batch["piece"])
        )
        for key_value, group in groupby(rows, key=itemgetter(0)):
            digest = hashlib.sha256(next(group)[1].as_buffer())
            for _, chunk in group:
                digest.update(separator.encode())
                digest.update(chunk.as_buffer())
            yield key_value, digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_digests(batches), 10_000):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    non_null_df = chunks_df.select(key, order_by, "piece").dropna(subset="piece")
    sorted_df = non_null_df.repartition(key).sortWithinPartitions(key, order_by)
    return sorted_df.mapInArrow(hash_partition, schema)
