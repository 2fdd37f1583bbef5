"""Tests comparing corpus queries with their reference SQL, plus end-to-end pipeline tests."""

import random
from collections import defaultdict

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    read_generated_texts,
    sort_rows,
    assign_doc_ids,
    generate_text,
    table,
)
from tests.made_up import collect_sorted
from visitweave.llm import queries, sql
from visitweave.llm.__main__ import main
from visitweave.llm.encoding import get_tokenizer_path


@pytest.mark.parametrize("name", ["quality_verdicts", "repeated_passages"])
def test_query_matches_reference_sql(spark, data_dir, tmp_path, name):
    docs_table = table(
        assign_doc_ids(
            [
                *(text for _, text in read_generated_texts(data_dir)),
                *EDGE_CASE_TEXTS * 2,
            ]
        )
    )
    pq.write_table(docs_table, tmp_path / "documents.parquet")
    result_df = getattr(queries, name)(spark, str(tmp_path))
    with duckdb.connect() as conn:
        expected = conn.register("documents", docs_table).sql(sql.get_query_sql(name))
        assert result_df.columns == expected.columns
        assert collect_sorted(result_df) == sort_rows(expected.fetchall())


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    clean_text, original_text, base_text, secret_prefix, benchmark_text = (
        generate_text(rng, 80) for _ in range(5)
    )
    # The password is fake test data.
    rows = [
        (0, original_text.upper()),
        (1, clean_text),
        (1, clean_text),
        (2, original_text),
        (3, replace_random_words(rng, original_text, 1)),
        (4, f"{base_text} {benchmark_text}"),
        (5, f"{secret_prefix} password: tr0ub4dor"),
        (6, None),
        (7, ""),
        (None, base_text),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(
        table({1: benchmark_text}, "item_id"), tmp_path / "benchmark.parquet"
    )

    ids_by_doc = defaultdict(list)
    for row in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        ids_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.PACKING_TOKENIZER)))
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    } == {
        1: clean_text,
        2: original_text,
        5: f"{secret_prefix} [ASSIGN]",
        None: base_text,
    }


@pytest.mark.parametrize(
    ("name", "survivors"),
    [
        ("quality_rules", [99, 99]),
        ("near_dedup", [*(n for n in range(len(EDGE_CASE_TEXTS)) if n != 4), 99, None]),
        ("decontamination", [*range(len(EDGE_CASE_TEXTS)), 99, 99, None]),
        ("secret_scan", [*range(len(EDGE_CASE_TEXTS)), 99, 99, None]),
        ("packing", [*range(len(EDGE_CASE_TEXTS)), 99, 99, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, data_dir, name, survivors
):
    long_text = generate_text(random.Random(2), 30_000)
    docs_df = documents(
        spark, [*assign_doc_ids(EDGE_CASE_TEXTS), *[(99, long_text)] * 2, (None, None)]
    )
    docs_df = docs_df.withColumns(
        {column: lit(None).cast("string") for column in ("lang", "source")}
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    if name == "packing":
        result_df = result_df.where("start = 0")
    else:
        assert result_df.dtypes == docs_df.dtypes
    assert [doc_id for (doc_id,) in collect_sorted(result_df, "doc_id")] == survivors


def test_scrub_secrets_updates_n_chars(spark):
    # The token is fake test data.
    docs_df = documents(spark, {1: "my token=abcdef123456", 2: None}).withColumn(
        "n_chars", lit(21)
    )
    scrubbed_df = corpus_pipeline.scrub_secrets(spark, docs_df, "")
    assert scrubbed_df.dtypes == docs_df.dtypes
    assert collect_sorted(scrubbed_df, "text", "n_chars") == [
        ("my [ASSIGN]", 11),
        (None, None),
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    pq.write_table(table([]), tmp_path / "documents.parquet")
    pq.write_table(table([], "item_id"), tmp_path / "benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_cli_writes_query_output_and_refuses_to_overwrite(spark, tmp_path):
    pq.write_table(table({1: "two words"}), tmp_path / "documents.parquet")
    argv = ["token_counts", "--data", str(tmp_path), "--output", str(tmp_path / "out")]
    main(argv)
    with pytest.raises(FileExistsError):
        main(argv)
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "out")), "doc_id", "n_pre_tokens"
    ) == [(1, 2)]
