"""Queries that run each corpus operator on a full table in a data directory and return a compact per-row report.

The directory contains ``documents``, ``pages``, ``labels``, ``url_labels`` and ``benchmark``. Large values, such as
texts and lists, are reported as SHA-256 digests, so that two runs can be compared row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    octet_length,
    sha2,
    size,
    sort_array,
    substring_index,
    transform,
    zeroifnull,
)

from quayside.llm.decontamination import find_contamination, with_contamination
from quayside.llm.frames import read_corpus_table, stored, valid_utf8_text
from quayside.llm.identifiers import IDENTIFIER_KINDS
from quayside.llm.license_texts import build_standard_templates
from quayside.llm.licenses import with_licenses
from quayside.llm.lines import LineIndex
from quayside.llm.mixing import measure_documents, plan_mix, with_copy_counts
from quayside.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from quayside.llm.privacy import find_disclosing_terms, sanitize
from quayside.llm.quality import fit_log_ratios, get_trusted_ids, with_quality_metrics
from quayside.llm.tokens import read_piece_scores, with_token_counts
from quayside.llm.urls import UrlRule, classify_urls, train_url_model
from quayside.llm.warc import read_archives, with_original_responses, write_archives
from quayside.session import new_scratch_path

URL_RULES = (
    UrlRule("net", "/", "block"),
    UrlRule("example.net", "/en/", "allow"),
    UrlRule("example.com", "/de/", "block"),
    UrlRule("org", "/fr/", "allow"),
)
URL_REPORT_COLUMNS = ("page_id", "host", "path", "rule", "verdict", "block_probability")

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to a model trained on ``url_labels (url, blocked)``."""
    model = train_url_model(read_corpus_table(spark, data_dir, "url_labels"))
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES, model
    ).select(*URL_REPORT_COLUMNS)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's identifier counts by kind, a digest of the identifier spans, and all sanitised spans."""
    docs = read_corpus_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return sanitize(docs, find_disclosing_terms(docs)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ],
        sha2(
            _format_spans(filter_spans(*IDENTIFIER_KINDS), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(col("spans"), "kind", "start", "end").alias("spans"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and report each record read back. Revisits report the original response's payload."""
    archive_path = new_scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_path)
    records = read_archives(spark, archive_path, strict=True).select(
        col("page_id").cast("long"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to",
    )
    return with_original_responses(
        stored(records, "archived-records"), "page_id", "payload_bytes"
    ).select(
        "page_id",
        coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's line count, cross-document duplicate lines dropped, and a digest of the remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return (
        LineIndex.build(docs)
        .deduplicate(docs)
        .select(
            "doc_id",
            "n_lines",
            size("removed").cast("long").alias("n_dropped"),
            sha2(valid_utf8_text(), 256).alias("kept_sha256"),
        )
    )


LINE_DEDUP_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
shared AS (
    SELECT key, max(doc_id) AS owner FROM keyed WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
),
judged AS (SELECT *, coalesce(doc_id <> owner, false) AS dropped FROM keyed LEFT JOIN shared USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count, its source's size and target, and the words it contributes to the mix."""
    doc_sizes = measure_documents(read_corpus_table(spark, data_dir, "documents"))
    mix_df = with_copy_counts(
        doc_sizes,
        plan_mix(doc_sizes, SOURCE_WEIGHTS, [MIX_BUDGET], MAX_EPOCHS),
        col("draw"),
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count, words covered by benchmark n-grams, and count and digest of matched items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_contamination(
        docs, find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
),
split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
windows AS (
    SELECT id AS item_id, least(len(words), 10) AS n,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM split WHERE is_item AND len(words) > 0
),
phrases AS (
    SELECT id, n, unnest(range(1, len(words) - n + 2)) AS start,
           unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM (SELECT id, words, unnest((SELECT list(DISTINCT n) FROM windows)) AS n FROM split WHERE NOT is_item)
),
hits AS (
    SELECT id, CAST(item_id AS VARCHAR) AS item, unnest(range(start, start + n)) AS place
    FROM phrases JOIN windows USING (n, phrase)
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id
"""


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's size in bytes and its token count under the default vocabulary."""
    counts_df = with_token_counts(
        read_corpus_table(spark, data_dir, "documents"), read_piece_scores()
    )
    return counts_df.select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shingle count and cluster at 85% similarity, flagging each cluster's lowest id as kept."""
    clusters = find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )
    is_representative = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return clusters.select("doc_id", "n_shingles", "component_id", is_representative)


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^ \x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 85 * (a.n + b.n - common.n)
),
reached(doc_id, one) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, n AS n_shingles, min(one) AS component_id, doc_id = min(one) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's rule-based quality metrics, filter decision and likelihood ratio scores."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_df = with_quality_metrics(
        docs,
        fit_log_ratios(
            docs, get_trusted_ids(read_corpus_table(spark, data_dir, "labels"))
        ),
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "score", "avoided_score"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected licences, best coverage, and matches as ``license:start:end:coverage``."""
    licenses_df = with_licenses(
        read_corpus_table(spark, data_dir, "documents"), build_standard_templates()
    )
    return licenses_df.select(
        "doc_id",
        size("licenses").cast("long").alias("n_matches"),
        array_join(sort_array(array_distinct("licenses.license")), ",").alias(
            "licenses"
        ),
        array_max("licenses.coverage").alias("best_coverage"),
        _format_spans(col("licenses"), "license", "start", "end", "coverage").alias(
            "spans"
        ),
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining each span's fields with colons."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", *[span[name] for name in fields])),
        ",",
    )
