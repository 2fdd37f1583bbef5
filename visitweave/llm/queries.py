"""Corpus operators with their production settings, exposed as functions of `(spark, data_dir)`.

`data_dir` contains the Parquet tables `documents`, `benchmark` and `conversations`. Each query
processes a full table and returns digests in place of text, token ids or spans, so that two runs
are cheap to compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from visitweave.llm import pii, quality, secret_scan
from visitweave.llm.decontamination import flag_contaminated
from visitweave.llm.encoding import get_tokenizer_path
from visitweave.llm.frames import WHITESPACE
from visitweave.llm.language import identify_languages, train_language_model
from visitweave.llm.mixing import (
    Mix,
    apply_mix,
    build_mix_report,
    plan_mix,
    assign_cyclic_weights,
)
from visitweave.llm.near_duplicates import near_duplicate_groups
from visitweave.llm.packing import pack_documents
from visitweave.llm.prefix_trie import build_prefix_trie, build_trie_report
from visitweave.llm.repair import plan_repairs, build_repair_report, apply_repairs
from visitweave.llm.sharding import assign_shards
from visitweave.llm.substrings import remove_repeated_passages
from visitweave.llm.token_counts import count_tokens
from visitweave.llm.unigram import read_vocabulary
from visitweave.sources.tables import read_table

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
NUM_SHARDS = 24
NUM_FOLDS = 5
SOURCE_WEIGHTS = (3, 1, 2)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and checksum."""
    chunks = pack_documents(
        _read_documents(spark, data_dir), get_tokenizer_path(PACKING_TOKENIZER)
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different values."""
    return flag_contaminated(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept after deduplication."""
    return near_duplicate_groups(_read_documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the always-reported kinds."""
    kinds = [
        recognizer.kind for recognizer in pii.RECOGNIZERS if recognizer.always_reported
    ]
    return _build_span_report(
        pii.find_personal_data(_read_documents(spark, data_dir)), kinds
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics and results under the minimal and current policies."""
    return quality.apply_policy(
        quality.build_quality_metrics(_read_documents(spark, data_dir))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.MINIMAL_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each policy and rule, count the documents that fail it and those it alone would filter out."""
    return quality.compute_rule_ablations(
        quality.build_quality_metrics(_read_documents(spark, data_dir))
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 24 shards balanced by byte size.

    Shard boundaries are recomputed whenever the shard count changes, so `grown_shard` is always null.
    """
    return assign_shards(_read_documents(spark, data_dir), NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with one of five folds held out."""
    docs = _read_documents(spark, data_dir)
    fold = crc32(col("doc_id").cast("string")) % NUM_FOLDS
    is_held_out = coalesce(fold == 0, lit(True))
    model = train_language_model(docs.where(~is_held_out))
    return identify_languages(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("nearest").alias("lang_pred"),
        "score",
        "rejected",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier passages, and hash the remainder."""
    deduplicated = remove_repeated_passages(_read_documents(spark, data_dir))
    normalized_text = trim(regexp_replace("text", f"[{WHITESPACE}]+", " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the known secret formats."""
    detections = secret_scan.find_secrets(_read_documents(spark, data_dir))
    return _build_span_report(detections, secret_scan.KNOWN_SECRET_KINDS)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's most likely segmentation under a public 32,000-piece vocabulary."""
    vocabulary = read_vocabulary(get_tokenizer_path(COUNTING_VOCABULARY))
    return count_tokens(_read_documents(spark, data_dir), vocabulary)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a 150% mix, upsampling each source at most 2x."""
    return _plan_source_mix(_read_documents(spark, data_dir)).documents.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "source",
        "rate",
        "copies",
    )


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the target, sampled word count and sampling variability for each source in `source_mix`."""
    return build_mix_report(_plan_source_mix(_read_documents(spark, data_dir)))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus planned by `source_mix`, with one row per sampled copy of each document."""
    docs = _read_documents(spark, data_dir)
    return apply_mix(docs, _plan_source_mix(docs))


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's violations and the minimum-cost edits that make it well-formed."""
    return build_repair_report(
        plan_repairs(read_table(spark, data_dir, "conversations"))
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turns of all conversations after applying the edits from `conversation_repairs`."""
    return apply_repairs(plan_repairs(read_table(spark, data_dir, "conversations")))


def shared_beginnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each distinct conversation prefix and the savings from deduplicating it."""
    return build_trie_report(
        build_prefix_trie(read_table(spark, data_dir, "conversations"))
    )


def _plan_source_mix(docs: DataFrame) -> Mix:
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _build_span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(labels, ",")

    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )
