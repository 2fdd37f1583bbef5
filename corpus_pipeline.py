"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage.
`sf_dir` is the directory containing the `documents` and `benchmark` tables. Every stage except the
last preserves its input columns, regardless of their names or null values. All stages process long
texts without truncation and return an empty result for empty input.

Run it with `python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER`, or likewise with `spark-submit`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from visitweave.llm.decontamination import drop_contaminated
from visitweave.llm.encoding import get_tokenizer_path
from visitweave.llm.near_duplicates import drop_near_duplicates
from visitweave.llm.packing import assemble_sequences, pack_documents
from visitweave.llm.quality import (
    build_documents_with_metrics,
    select_passing_documents,
)
from visitweave.llm.queries import PACKING_TOKENIZER
from visitweave.llm.secret_scan import redact_secrets
from visitweave.session import start_session
from visitweave.sources.tables import read_table
from visitweave.storage import save_new_table, materialize_to_parquet


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty ones.

    Rows are evaluated independently, so null and duplicate ids have no effect. The metrics are
    persisted in the shared directory as `quality-ledger-…`, so other policies and the
    ablations can reuse them without rescoring any text.
    """
    return select_passing_documents(build_documents_with_metrics(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact or near duplicates.

    A duplicate id is kept once. Rows with a null id or no words match nothing and are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with different values.

    Each row is evaluated on its own text, even if its id is null or duplicated. Rows with null
    text are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def scrub_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker and recompute `n_chars` if present.

    No rows are dropped, and null text remains null.
    """
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into 1,024-token sequences, returning one checksummed row per segment.

    Every row is packed. A null or empty text is encoded as just the end-of-text token.
    """
    segments_df = pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER))
    return segments_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", scrub_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline and save one row per padded training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    save_new_table(assemble_sequences(run(start_session(), args.data)), args.output)


if __name__ == "__main__":
    main()
