"""Document search and relevance ranking.

Relevance is scored with BM25 (Robertson and Zaragoza, "The Probabilistic Relevance Framework", 2009).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    asc,
    avg,
    coalesce,
    col,
    count,
    get,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from quayside.functions.text import matches_any_token, query_tokens, tokens
from quayside.operators.columns import repartition_if_small, with_column_computed_once
from quayside.operators.joins import scalar_aggregate
from quayside.operators.mapping import schema_to_mapping
from quayside.operators.ranking import top_k
from quayside.session import materialize_with_metrics

# BM25 parameters: term frequency saturation (K1) and document length normalization (B).
K1 = 1.2
B = 0.75

# Round scores to this many decimals when ranking, so floating-point summation order cannot change the result.
SCORE_DECIMALS = 6

Analyzer = Callable[[Column], Column]


def match(documents: DataFrame, field: str, value: str) -> DataFrame:
    """Return documents that match any token of ``value`` for a text field, or the exact value for other fields."""
    is_text = schema_to_mapping(documents.schema).get(field) == "text"
    return documents.filter(
        matches_any_token(col(field), value) if is_text else col(field) == value
    )


def first_page(hits: DataFrame, order: Sequence[Column], size: int) -> DataFrame:
    """Return the first ``size`` hits, each with its ``rank`` and the exact ``total_hits`` count."""
    return top_k(hits, order, size).withColumn(
        "total_hits", scalar_aggregate(hits, count("*"))
    )


def build_postings(
    documents: DataFrame, id_col: str, field: str, analyzer: Analyzer = tokens
) -> DataFrame:
    """Build one posting ``(term, <id_col>, tf, doc_length, is_first)`` per distinct term in each document.

    Terms are sorted and run-length encoded within each row to avoid shuffling tokens. ``is_first`` marks one posting
    per document, so documents can be counted without collecting their IDs.
    """
    texts = repartition_if_small(documents.select(id_col, field), id_col)
    analyzed = with_column_computed_once(
        texts, "terms", sort_array(analyzer(col(field)))
    )

    def get_run_end(term: Column, position: Column) -> Column:
        return when(~term.eqNullSafe(get("terms", position + 1)), position + 1)

    def build_posting(end: Column, run_index: Column) -> Column:
        start = coalesce(get("ends", run_index - 1), lit(0))
        return struct(
            get("terms", end - 1).alias("term"),
            (end - start).cast("bigint").alias("tf"),
        )

    run_ends = with_column_computed_once(
        analyzed, "ends", array_compact(transform("terms", get_run_end))
    )
    postings = with_column_computed_once(
        run_ends, "postings", transform("ends", build_posting)
    )
    with_length = postings.select(
        id_col, F.size("terms").cast("bigint").alias("doc_length"), "postings"
    )
    exploded = with_length.select(
        id_col, "doc_length", posexplode("postings").alias("place", "posting")
    )
    return exploded.select(
        "posting.term",
        id_col,
        "posting.tf",
        "doc_length",
        (col("place") == 0).alias("is_first"),
    )


def bm25(
    term_freq: Column,
    doc_length: Column,
    doc_freq: Column,
    doc_count: Column,
    avg_doc_length: Column,
) -> Column:
    """Compute one query term's contribution to a document's BM25 score."""
    idf = log(1 + (doc_count - doc_freq + 0.5) / (doc_freq + 0.5))
    return (
        idf
        * (K1 + 1)
        * term_freq
        / (term_freq + K1 * (1 - B + B * doc_length / avg_doc_length))
    )


def top_k_by_score(scored: DataFrame, id_col: str, size: int) -> DataFrame:
    """Return ``(rank, <id_col>, score)`` for the ``size`` highest-scoring documents."""
    order = [F.round("score", SCORE_DECIMALS).desc(), asc(id_col)]
    return top_k(scored, order, size).select("rank", id_col, "score")


def rank_by_relevance(
    documents: DataFrame, id_col: str, field: str, query: str, size: int
) -> DataFrame:
    """Rank documents against a query without an index, returning ``(rank, <id_col>, score)``.

    Each document is tokenized once and reduced to its length and query term frequencies. No tokens are shuffled.
    """
    terms = sorted(set(query_tokens(query)))
    analyzed = with_column_computed_once(documents, "terms", tokens(col(field))).filter(
        F.size("terms") > 0
    )
    tf_cols = {
        f"tf_{i}": F.size("terms") - F.size(array_remove("terms", term))
        for i, term in enumerate(terms)
    }
    doc_stats, metrics = materialize_with_metrics(
        analyzed.withColumns({"length": F.size("terms"), **tf_cols}).select(
            id_col, "length", *tf_cols
        ),
        documents=count("*"),
        mean_length=avg("length"),
        **{tf: count(when(col(tf) > 0, True)) for tf in tf_cols},
    )
    corpus_stats = lit(metrics["documents"]), lit(metrics["mean_length"])
    score = sum(
        (
            bm25(col(tf), col("length"), lit(metrics[tf]), *corpus_stats)
            for tf in tf_cols
        ),
        lit(0.0),
    )
    return top_k_by_score(
        doc_stats.select(id_col, score.alias("score")).filter(col("score") > 0),
        id_col,
        size,
    )
