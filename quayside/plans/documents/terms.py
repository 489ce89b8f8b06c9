"""A persisted inverted index that lets searches look up query terms instead of scanning every document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, first, struct

from quayside.functions.numbers import rate, sum_or_zero
from quayside.functions.text import query_tokens
from quayside.operators.joins import join_per_key_values, scalar_aggregate
from quayside.operators.search import top_k_by_score, bm25, build_postings
from quayside.sources.shards import SHARD, lookup_by_key, stage_sharded
from quayside.sources.store import IndexStore

POSTINGS = "postings"
TERMS = "terms"
CORPUS = "corpus"


def build_term_index(
    documents: DataFrame, field: str, store: IndexStore, num_shards: int = 16
) -> None:
    """Overwrite the index with the postings, term statistics and corpus statistics of a text field.

    Postings and terms are sharded and sorted by term. Documents are tokenized once, and postings are read back once.
    """
    postings = stage_sharded(
        store,
        POSTINGS,
        build_postings(documents, "doc_id", field),
        "term",
        num_shards,
        sort=True,
    )
    aggs = [
        count("*").alias("df"),
        F.sum("tf").alias("occurrences"),
        count_if("is_first").alias("first_in"),
    ]
    term_stats = store.read_staged(postings).groupBy("term").agg(*aggs)
    terms = stage_sharded(store, TERMS, term_stats, "term", num_shards, sort=True)
    doc_count = sum_or_zero("first_in")
    corpus_stats = (
        store.read_staged(terms)
        .agg(doc_count, rate(F.sum("occurrences"), doc_count))
        .toDF("documents", "mean_length")
    )
    store.publish(replace=[postings, terms, store.stage(CORPUS, corpus_stats)])


def read_term_index(store: IndexStore) -> DataFrame:
    """Read the full index as ``(term, doc_id, tf, doc_length, df)``."""
    return _with_document_frequency(store.read(POSTINGS), store.read(TERMS))


def search_term_index(store: IndexStore, query: str, size: int = 10) -> DataFrame:
    """Return ``(rank, doc_id, score)`` for the top BM25 matches, reading only the shards for the query terms."""
    hits = _with_document_frequency(
        *[lookup_by_key(store, name, query_tokens(query)) for name in (POSTINGS, TERMS)]
    )
    corpus_stats = scalar_aggregate(
        store.read(CORPUS), first(struct("documents", "mean_length"))
    )
    term_score = bm25(
        *map(col, ["tf", "doc_length", "df", "corpus.documents", "corpus.mean_length"])
    )
    scored = (
        hits.withColumn("corpus", corpus_stats)
        .groupBy("doc_id")
        .agg(F.sum(term_score).alias("score"))
    )
    return top_k_by_score(scored, "doc_id", size)


def _with_document_frequency(postings: DataFrame, terms: DataFrame) -> DataFrame:
    # As the left side of a left outer join, the postings are never broadcast, regardless of their compressed size.
    return join_per_key_values(
        postings.drop(SHARD, "is_first"), terms.select("term", "df"), ["term"], "left"
    )
