"""Document queries over a directory of tables: ``raw_docs`` (untyped documents) and ``documents`` (free text)."""

from __future__ import annotations

from dataclasses import astuple
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trim

from quayside.functions.text import matches_any_token
from quayside.functions.words import standard_terms
from quayside.operators.facets import terms_facet
from quayside.operators.search import rank_by_relevance, build_postings
from quayside.operators.summaries import document_totals
from quayside.plans.documents import indexing, terms
from quayside.session import new_scratch_path
from quayside.sources.store import create_scratch_store
from quayside.sources.tables import read_table, table_path

# Common table expressions that parse raw_docs into typed columns.
TYPED_DOCUMENTS_SQL = r"""
trimmed AS (
    SELECT doc_id, state, description, nullif(trim("count", ' '), '') AS count_text,
           nullif(trim(avg_value, ' '), '') AS value_text, nullif(trim(created_at, ' '), '') AS time_text,
           nullif(trim(is_active, ' '), '') AS flag_text,
           regexp_extract(
               time_text,
               '^(\d{4})(?:-(\d\d)(?:-(\d\d)(?:T([01]\d|2[0-3])(?::([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?)?'
               || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?)?)?$',
               ['y', 'mo', 'd', 'h', 'mi', 's', 'fraction', 'sign', 'zone_h', 'zone_mi']
           ) AS p
    FROM raw_docs
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(count_text, '[+-]?\d+') THEN TRY_CAST(count_text AS INTEGER) END AS "count",
           CASE WHEN regexp_full_match(value_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     AND isfinite(TRY_CAST(value_text AS FLOAT)) THEN TRY_CAST(value_text AS FLOAT) END AS avg_value,
           CASE WHEN flag_text IN ('true', 'false') THEN flag_text = 'true' END AS is_active,
           TRY_CAST(nullif(nullif(p.y, ''), '0000') || '-' || coalesce(nullif(p.mo, ''), '01') || '-'
                    || coalesce(nullif(p.d, ''), '01') AS TIMESTAMP)
               + to_hours(('0' || p.h)::INTEGER) + to_minutes(('0' || p.mi)::INTEGER)
               + to_microseconds(('0' || p.s || rpad(p.fraction, 6, '0'))::BIGINT)
               + to_minutes(if(p.sign = '-', 1, -1) * (60 * ('0' || p.zone_h)::INTEGER + ('0' || p.zone_mi)::INTEGER))
               AS iso,
           CASE WHEN regexp_full_match(time_text, '-?\d{1,13}') THEN epoch_ms(time_text::BIGINT) END AS millis,
           coalesce(iso, millis) AS created_at
    FROM trimmed
)
"""


def mapped_index_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw documents using the six-field mapping and return each stored document with its invalid field names."""
    store = create_scratch_store(spark, "documents")
    indexing.load_documents(spark, table_path(data_dir, "raw_docs"), store.location)
    return indexing.read_stored_documents(store)


MAPPED_INDEX_LOAD_SQL = f"""
WITH {TYPED_DOCUMENTS_SQL}
SELECT doc_id, state, description, "count", avg_value, created_at, is_active,
       [name FOR name IN [
           CASE WHEN value_text IS NOT NULL AND avg_value IS NULL THEN 'avg_value' END,
           CASE WHEN count_text IS NOT NULL AND "count" IS NULL THEN 'count' END,
           CASE WHEN time_text IS NOT NULL AND created_at IS NULL THEN 'created_at' END,
           CASE WHEN flag_text IS NOT NULL AND is_active IS NULL THEN 'is_active' END
       ] IF name IS NOT NULL] AS errors
FROM typed
"""


def index_replace_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to replace an index seeded with facts, first with all raw documents, then twice with only the valid ones."""
    store = create_scratch_store(spark, "documents")
    indexing.create_mapped_index(store, {"state": "keyword", "count": "integer"})
    store.append(
        indexing.DOCUMENTS, read_table(spark, data_dir, "tallies").drop("color")
    )
    raw_df = read_table(spark, data_dir, "raw_docs")
    valid_df = indexing.get_valid_documents(raw_df, store)

    step_results = []
    for step, batch_df in enumerate([raw_df, valid_df, valid_df], start=1):
        input_count, rejected_count, accepted = map(
            lit, astuple(indexing.replace_index_if_valid(batch_df, store))
        )
        step_results.append(
            document_totals(store.read(indexing.DOCUMENTS), []).select(
                lit(step).alias("step"),
                input_count.cast("bigint").alias("offered"),
                rejected_count.cast("bigint").alias("rejected"),
                accepted.alias("accepted"),
                "*",
            )
        )
    return reduce(DataFrame.union, step_results)


INDEX_REPLACE_GUARDED_SQL = f"""
WITH {TYPED_DOCUMENTS_SQL},
steps AS (
    SELECT unnest([1, 2, 3]) AS step, count(*) AS every, sum("count") AS total,
           count(*) FILTER (count_text IS NULL OR "count" IS NOT NULL) AS conforming
    FROM typed
)
SELECT step, if(step = 1, every, conforming) AS offered, offered - conforming AS rejected,
       offered > 0 AND rejected = 0 AS accepted,
       if(accepted, conforming, (SELECT count(*) FROM tallies)) AS documents,
       if(accepted, total, (SELECT sum("count") FROM tallies))::BIGINT AS total_count
FROM steps
"""


def parse_dates_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw documents by creation day and date format."""
    return indexing.date_histogram(
        read_table(spark, data_dir, "raw_docs"), "created_at"
    )


PARSE_DATES_HISTOGRAM_SQL = f"""
WITH {TYPED_DOCUMENTS_SQL}
SELECT CASE WHEN time_text IS NULL THEN 'missing' WHEN iso IS NOT NULL THEN 'iso'
            WHEN millis IS NOT NULL THEN 'epoch_millis' ELSE 'invalid' END AS form,
       created_at::DATE AS day, count(*) AS documents, min(created_at) AS earliest, max(created_at) AS latest
FROM typed GROUP BY ALL
"""


LAKE_LANDING_SQL = (
    "SELECT unnest(['csv', 'json', 'parquet']) AS file_format, * FROM raw_docs"
)


def term_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index of the free-text documents and return its stored contents."""
    store = create_scratch_store(spark, "terms")
    terms.build_term_index(read_table(spark, data_dir, "documents"), "text", store)
    return terms.read_term_index(store)


TERM_INDEX_SQL = r"""
WITH occurrences AS (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\pL\pN]+')) AS term FROM documents)
SELECT term, doc_id, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id)::BIGINT AS doc_length,
       count(*) OVER (PARTITION BY term) AS df
FROM occurrences GROUP BY term, doc_id
"""


def standard_analyzer_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return term frequencies for each description, tokenized as by a search cluster's standard analyzer."""
    return build_postings(
        read_table(spark, data_dir, "raw_docs"), "doc_id", "description", standard_terms
    ).drop("is_first")


def fulltext_search(
    spark: SparkSession, data_dir: str, query: str = "Frozen crate café"
) -> DataFrame:
    """Return the top ten documents by relevance of their description to a query, using a full scan."""
    return rank_by_relevance(
        read_table(spark, data_dir, "raw_docs"), "doc_id", "description", query, 10
    )


def indexed_search(
    spark: SparkSession, data_dir: str, query: str = "Frozen crate café"
) -> DataFrame:
    """Return the same ranking as `fulltext_search` using a stored inverted index, which suits repeated searches."""
    store = create_scratch_store(spark, "terms")
    terms.build_term_index(
        read_table(spark, data_dir, "raw_docs"), "description", store
    )
    return terms.search_term_index(store, query)


FULLTEXT_SEARCH_SQL = r"""
WITH analyzed AS (
    SELECT doc_id, regexp_extract_all(lower(description), '[\pL\pN]+') AS terms, len(terms) AS dl,
           count(*) OVER () AS n, avg(len(terms)) OVER () AS avgdl
    FROM raw_docs WHERE len(terms) > 0
),
hits AS (
    SELECT doc_id, dl, n, avgdl, count(*)::DOUBLE AS tf, count(*) OVER (PARTITION BY term)::DOUBLE AS df
    FROM (SELECT *, unnest(terms) AS term FROM analyzed)
    WHERE term IN ('frozen', 'crate', 'café') GROUP BY doc_id, dl, n, avgdl, term
),
scored AS (
    SELECT doc_id,
           sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS score
    FROM hits GROUP BY doc_id
)
SELECT row_number() OVER (ORDER BY round(score, 6) DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scored QUALIFY rank <= 10
"""
INDEXED_SEARCH_SQL = FULLTEXT_SEARCH_SQL


def faceted_search(
    spark: SparkSession, data_dir: str, query: str = "damaged refund"
) -> DataFrame:
    """Return the top five states by number of active documents that match a query."""
    documents = read_table(spark, data_dir, "raw_docs")
    hits = documents.filter(
        (trim("is_active") == "true") & matches_any_token(col("description"), query)
    )
    return terms_facet(hits, "state", 5).select(
        "rank", "state", "doc_count", col("total_docs").alias("total_hits")
    )


FACETED_SEARCH_SQL = r"""
WITH hits AS (
    SELECT state, count(*) OVER () AS total_hits FROM raw_docs
    WHERE trim(is_active, ' ') = 'true'
      AND list_has_any(regexp_extract_all(lower(description), '[\pL\pN]+'), ['damaged', 'refund'])
)
SELECT row_number() OVER (ORDER BY count(*) DESC, state)::INTEGER AS rank, state, count(*) AS doc_count, total_hits
FROM hits WHERE state IS NOT NULL GROUP BY state, total_hits QUALIFY rank <= 5
"""
