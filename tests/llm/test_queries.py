"""End-to-end tests for the named corpus queries and the corpus pipeline."""

import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size, split

import corpus_pipeline
from quayside.llm import queries
from quayside.llm.__main__ import main
from tests.building import create_df, write_tables
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.corpora import generate_text


@pytest.mark.usefixtures("losing_executors")
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(queries.line_dedup, queries.LINE_DEDUP_SQL, id="line_dedup"),
        pytest.param(
            queries.benchmark_contamination,
            queries.BENCHMARK_CONTAMINATION_SQL,
            id="contamination",
        ),
        pytest.param(
            queries.near_duplicates, queries.NEAR_DUPLICATES_SQL, id="near_duplicates"
        ),
    ],
)
def test_query_matches_reference_sql_despite_executor_loss(
    spark, sample_dir, query, sql
):
    assert_matches_sql(query(spark, sample_dir), sample_dir, sql)


def test_spans_are_serialized_as_strings(spark, tmp_path):
    # The phone number and email address are synthetic.
    text = "+1 (555) 555-0100 or a@b.example. All rights reserved."
    corpus_dir = write_tables(
        tmp_path, documents=[{"doc_id": 1, "text": text}, {"doc_id": 2}]
    )
    pii_spans = "email:21:32,phone:0:17"
    digests = [hashlib.sha256(spans.encode()).hexdigest() for spans in (pii_spans, "")]
    # In a corpus this small, each of the other four words identifies the person.
    word_spans = "removed:18:20,removed:34:37,removed:38:44,removed:45:53"
    expected = [
        (1, 1, 0, 0, 1, digests[0], f"{pii_spans},{word_spans}"),
        (2, 0, 0, 0, 0, digests[1], ""),
    ]
    assert_rows(queries.personal_data(spark, corpus_dir), expected)
    expected = [
        (1, 1, "LicenseRef-Reserved", 1.0, "LicenseRef-Reserved:34:53:1.0"),
        (2, 0, "", None, ""),
    ]
    main(["license_scan", corpus_dir, str(tmp_path / "result")], spark)
    assert_rows(spark.read.parquet(str(tmp_path / "result")), expected)


def test_each_pipeline_stage_removes_injected_bad_data(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 100) for doc_id in range(20)}
    footer = generate_text(50, 60)
    benchmark_text = generate_text(51, 15)
    injected_texts = {
        20: "too short",
        21: generate_text(21, 100).upper().replace(" ", "!! "),
        22: f"{generate_text(22, 100)}\n{footer}",
        23: footer,
        24: f"{generate_text(24, 100)}\n{footer}",
        25: f"{clean_texts[0]} and a little more",
        26: f"{generate_text(26, 50)} {benchmark_text} {generate_text(27, 50)}",
    }
    rows = [
        (doc_id, text, "en", "ab"[doc_id % 2], len(text))
        for doc_id, text in (clean_texts | injected_texts).items()
    ]
    corpus_dir = write_tables(tmp_path, documents=rows)
    create_df(
        spark, "item_id bigint, text string", [(1, benchmark_text)]
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    spark.range(10).selectExpr(
        "id as doc_id", "1 as quality", "0 as toxic"
    ).write.parquet(f"{corpus_dir}/labels.parquet")

    mixed_df = corpus_pipeline.run(spark, corpus_dir)
    retained_texts = clean_texts | {22: generate_text(22, 100), 24: injected_texts[24]}
    assert set(mixed_df.select("doc_id", "text", "n_chars").collect()) <= {
        (*row, len(row[1])) for row in retained_texts.items()
    }
    # Source a is capped at twice its 1,260 words. Source b gets the rest of the 1.5 * 2,260 budget, in whole documents.
    word_counts_df = mixed_df.groupBy("source").agg(F.sum(size(split("text", r"\s"))))
    assert_rows(word_counts_df, [("a", 2520), ("b", 900)])
