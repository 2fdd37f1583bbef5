"""Builders for test corpora. All texts, names and numbers here are synthetic."""

import random
import re
from collections.abc import Iterable, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Row = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One",
    "two  words",
    "no\u00a0break and\u2003wide\u0085spaces stay\x1cinside words",
    "ÉCOLE Straße İstanbul ǅ 𝔘𝔫𝔦 😀 漢字かな \ufeff",
    "nul\x00inside a text\r\nwith\r\n\r\nwindows lines\n\n",
    "it's we'll ' s 'd   <|endoftext|> between <|endof text|>",
    "1,200.50 3.5km ,7 8. ...",
    "x" * 30_000,
    "again " * 3000,
    "tick tock " * 900,
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "node component cell block key size shard slot kept row place owner spans failure_bits n_words "
    "ids leftover signature unwanted_id item_id draw score to suspect_id text_hash trace"
).split() + ["odd.`name"]


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 4900) -> str:
    """Generate a text of random synthetic lowercase words."""
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    word_ids = (rng.randrange(vocab_size) for _ in range(num_words))
    return " ".join(
        syllables[word_id % 70] + syllables[word_id // 70] for word_id in word_ids
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng, 1) + "x"
    return " ".join(words)


def assign_doc_ids(texts: Iterable[str | None]) -> list[Row]:
    return list(enumerate(texts))


def table(
    rows: Iterable[Row] | Mapping[int, str], id_column: str = "doc_id"
) -> pa.Table:
    rows = list(rows.items() if isinstance(rows, Mapping) else rows)
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    return pa.table([[row[0] for row in rows], [row[1] for row in rows]], schema=schema)


def documents(
    spark: SparkSession,
    rows: Iterable[Row] | Mapping[int, str],
    id_column: str = "doc_id",
) -> DataFrame:
    """Build a three-partition DataFrame with extra columns that collide with internal names."""
    docs = spark.createDataFrame(
        table(rows, id_column), f"{id_column} long, text string"
    )
    extra_columns = [
        lit("extra").alias(name) for name in CONFLICTING_COLUMNS if name != id_column
    ]
    return docs.repartition(3).select(*extra_columns[:2], "*", *extra_columns[2:])


def read_generated_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a generated table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_generated_texts(data_dir: str) -> list[Row]:
    return [(row["doc_id"], row["text"]) for row in read_generated_rows(data_dir)]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in ascending order with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
