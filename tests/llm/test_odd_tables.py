"""Tests for every operator and stage with edge-case rows, empty input and conflicting column names."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit

from corpus_pipeline import STAGES
from quayside.llm.decontamination import (
    find_contamination,
    remove_contaminated_spans,
    with_contamination,
)
from quayside.llm.frames import bounded_sample
from quayside.llm.license_texts import build_standard_templates
from quayside.llm.licenses import with_licenses
from quayside.llm.lines import LineIndex
from quayside.llm.mixing import (
    sampling_key,
    measure_documents,
    plan_mix,
    with_copy_counts,
)
from quayside.llm.near_duplicates import find_near_duplicates
from quayside.llm.privacy import find_disclosing_terms, sanitize
from quayside.llm.quality import fit_log_ratios, with_quality_metrics
from quayside.llm.tokens import with_token_counts
from quayside.llm.urls import classify_urls, train_url_model
from quayside.llm.warc import read_archives, write_archives
from quayside.session import new_scratch_path
from tests.building import create_df
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text

# Output and intermediate column names, plus names that need quoting.
CONFLICTING_COLUMNS = (
    "kept score n_words removed spans licenses n_tokens host verdict copies target epoch text_hash size draw words "
    "start node digest shard term hash features suffix payload content row others trusted a.b `c`"
).split()


def judged(pages: DataFrame) -> DataFrame:
    return classify_urls(
        pages,
        [],
        train_url_model(pages.withColumn("blocked", length("url") > 10), trees=2),
    )


def archived(pages: DataFrame) -> DataFrame:
    path = new_scratch_path(pages.sparkSession, "archives")
    write_archives(pages, path)
    return read_archives(pages.sparkSession, path, strict=True)


def mixed(docs: DataFrame) -> DataFrame:
    return with_copy_counts(
        docs, plan_mix(measure_documents(docs), [1], [1], max_epochs=2), sampling_key()
    )


def contamination(docs: DataFrame) -> DataFrame:
    matches = find_contamination(docs, docs.withColumn("item_id", col("doc_id")))
    return remove_contaminated_spans(with_contamination(docs, matches), matches)


# Each operator and the conflicting columns it overwrites, or None if it returns a table with its own schema.
OPERATORS = {
    "urls": (judged, {"host", "verdict"}),
    "privacy": (lambda docs: sanitize(docs, find_disclosing_terms(docs)), {"spans"}),
    "warc": (archived, None),
    "lines": (lambda docs: LineIndex.build(docs).deduplicate(docs), {"removed"}),
    "mixing": (mixed, {"copies", "target"}),
    "decontamination": (contamination, {"n_words", "spans"}),
    "tokens": (lambda docs: with_token_counts(docs, {"x": -1.0}), {"n_tokens"}),
    "near_duplicates": (find_near_duplicates, None),
    "quality": (
        lambda docs: with_quality_metrics(docs, fit_log_ratios(docs, docs)),
        {"kept", "score", "n_words"},
    ),
    "licenses": (
        lambda docs: with_licenses(docs, build_standard_templates()),
        {"licenses"},
    ),
}


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(request, spark, tmp_path_factory) -> DataFrame:
    """Return a DataFrame with both document and page columns. One text is deliberately invalid UTF-8."""
    texts = [
        None if text is None else text.encode()
        for text in [*EDGE_CASE_TEXTS, generate_text(1, 40)]
    ] + [b"bad \xff byte"]
    id_source_pairs = [(1, "a"), (1, "a"), (None, None)]
    rows = [
        (doc_id, text, None, source, None)
        for text in texts
        for doc_id, source in id_source_pairs
    ]
    df = create_df(
        spark,
        "doc_id bigint, text binary, lang string, source string, n_chars bigint",
        rows,
    )
    text = col("text").cast("string")
    df = df.withColumns(
        {"text": text, "url": text, "html": text, "page_id": col("doc_id")}
    )
    path = str(tmp_path_factory.mktemp("documents") / request.param)
    df = df.select("*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS])
    df.filter(lit(request.param == "odd")).coalesce(2).write.parquet(path)
    return spark.read.parquet(path)


def get_preserved_columns(df: DataFrame) -> set[str]:
    rows = [row.asDict() for row in df.collect()]
    return {
        name
        for name in CONFLICTING_COLUMNS
        if (name, "string") in df.dtypes and all(row[name] == "mine" for row in rows)
    }


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_row_count_and_overwrites_only_output_columns(docs, name):
    operator, overwritten_columns = OPERATORS[name]
    result = operator(docs)
    assert len(result.collect()) == docs.count()
    assert len(set(result.columns)) == len(result.columns)
    assert not [column for column in result.columns if column.startswith("_")]
    if overwritten_columns is not None:
        assert (
            get_preserved_columns(result)
            >= set(CONFLICTING_COLUMNS) - overwritten_columns
        )


@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_preserves_input_columns(spark, sample_dir, docs, name):
    result = dict(STAGES)[name](spark, docs, sample_dir)
    assert result.columns == docs.columns
    assert get_preserved_columns(result) == set(CONFLICTING_COLUMNS) - (
        {"epoch"} if name == "source_mix" else set()
    )
    assert result.isEmpty() == docs.isEmpty()


def test_bounded_sample_is_independent_of_partitioning_and_duplicates(spark):
    df = spark.range(1000)
    sample = bounded_sample(df, 50).collect()
    assert len(sample) == 50
    assert_rows(bounded_sample(df.union(df).repartition(7), 50), sample)
