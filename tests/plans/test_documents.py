"""Tests for mapping-based document loading and full-text search."""

from collections import Counter
from datetime import datetime

from pyspark.sql.functions import col

from quayside.functions.words import standard_terms
from quayside.operators.mapping import schema_to_mapping
from quayside.operators.search import rank_by_relevance
from quayside.plans.documents import indexing, queries, terms
from quayside.plans.documents.indexing import DOCUMENT_MAPPING, DOCUMENTS, ReplaceResult
from quayside.plans.facts.loading import QUARANTINE, LoadCounts
from quayside.sources.tables import read_table
from tests.building import create_df, write_rows
from tests.comparison import assert_rows


def test_load_casts_valid_documents_and_quarantines_rejects_with_raw_values(
    spark, tmp_path, store
):
    rows = [
        (1, "CA", "Crate", " 7 ", "1.5", "2024", "true"),
        (2, "TX", None, "many", "", "2023-02-29", "false"),
    ]
    source = write_rows(tmp_path / "raw" / "documents.parquet", "raw_docs", rows)
    assert indexing.load_documents(spark, source, store.location) == LoadCounts(1, 1)
    assert schema_to_mapping(store.read(DOCUMENTS).schema) == {
        "doc_id": "long",
        **DOCUMENT_MAPPING,
    }
    assert_rows(
        store.read(DOCUMENTS), [(1, "CA", "Crate", 7, 1.5, datetime(2024, 1, 1), True)]
    )
    rejected_df = store.read(QUARANTINE).select(
        "doc_id", "errors", "raw.count", "raw.created_at"
    )
    assert_rows(rejected_df, [(2, ["count", "created_at"], "many", "2023-02-29")])


def test_index_is_replaced_only_after_successful_validation_and_publish(
    spark, store, crash_on_publish
):
    def try_replace_index(*counts: str) -> ReplaceResult:
        return indexing.replace_index_if_valid(
            create_df(spark, "doc_id bigint, count string", enumerate(counts)), store
        )

    indexing.create_mapped_index(store, {"count": "integer"})
    assert try_replace_index("1", "") == ReplaceResult(
        offered=2, rejected=0, accepted=True
    )
    assert try_replace_index("5", "five") == ReplaceResult(
        offered=2, rejected=1, accepted=False
    )
    assert try_replace_index() == ReplaceResult(offered=0, rejected=0, accepted=False)
    with crash_on_publish():
        try_replace_index("9")
    assert_rows(store.read(DOCUMENTS), [(0, 1), (1, None)])


def test_term_index_search_matches_full_scan(spark, awkward_dir, store):
    documents = read_table(spark, awkward_dir, "raw_docs")
    terms.build_term_index(documents, "description", store)
    for query, num_hits in [
        ("倉庫 REFUND refund unheard", 5),
        ("unheard", 0),
        ("...", 0),
    ]:
        expected = rank_by_relevance(
            documents, "doc_id", "description", query, 5
        ).collect()
        assert len(expected) == num_hits
        assert_rows(terms.search_term_index(store, query, 5), expected)


def test_analyzer_terms_are_counted_per_document(spark, data_dir):
    analyzed_df = read_table(spark, data_dir, "raw_docs").select(
        "doc_id", standard_terms(col("description"))
    )
    expected = [
        (term, doc_id, tf, len(words))
        for doc_id, words in analyzed_df.collect()
        for term, tf in Counter(words).items()
    ]
    assert_rows(queries.standard_analyzer_terms(spark, data_dir), expected)
