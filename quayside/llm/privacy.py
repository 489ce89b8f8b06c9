"""Redact personal data along with the terms that could re-identify it.

Masking an address achieves little if a nickname or street that always co-occurs with it remains. Following Sánchez
and Batet ("C-sanitized: a privacy model for document redaction and sanitization", 2016), a term ``t`` discloses

    PMI(e; t) / IC(e)  =  log(p(e | t) / p(e)) / -log p(e)

of a protected entity ``e``: 0 if they are independent, and 1 if the term occurs only with the entity. Probabilities are
fractions of all documents. A term that discloses too much of any entity is replaced by its *generalisation*, a short
prefix plus an asterisk. Generalisations are scored like terms, and if one also discloses too much, the term is removed.

This applies to documents that contain an entity. A term that co-occurs with an entity in several distinct contexts is
an *alias*: it identifies the person even where the entity is not mentioned, so it is sanitised in every document.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    lit,
    log,
    try_divide,
    xxhash64,
)

from quayside.llm.batches import with_kernel_columns, flat_map_texts
from quayside.llm.frames import temp_column_name, row_key, stored, join_results
from quayside.llm.identifiers import Span, find_identifiers
from quayside.llm.words import (
    TERM_PATTERN,
    ascii_lower,
    hash_strings,
    isin_sorted,
    sorted_distinct,
    split_terms,
)
from quayside.operators.joins import scalar_aggregate

MAX_BROADCAST_TERMS = 4_000_000

_GENERALIZATION_PREFIX_LENGTH = 2
_ROWS_PER_CHUNK = 10_000

# Rows with null entity and term count all documents. ``word`` and ``context`` are set only for entity-term pairs.
_COOCCURRENCES_SCHEMA = (
    "entity bigint, term bigint, word string, context bigint, documents bigint"
)


class PrivacyPolicy(NamedTuple):
    """The entities to protect and the thresholds for sanitising related terms.

    Entities are the matches of `find_identifiers` and the case-insensitive phrases in ``names``. An entity found in
    several distinct texts co-occurs with every term in the same document. For an entity found in only one text, counts
    cannot show which rare terms relate to it, so co-occurrence is limited to the ``window`` terms on either side.

    A term is sanitised if its disclosure is at least ``max_disclosure``. It is an alias if it also co-occurs with the
    entity in at least ``min_contexts`` distinct contexts. Duplicates of a text do not add contexts.
    """

    names: Sequence[str] = ()
    max_disclosure: float = 0.9
    window: int = 10
    min_contexts: int = 3


def find_disclosing_terms(
    docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Return ``(term, word, disclosure, is_alias)`` for each term or generalisation that discloses an entity.

    ``term`` is the hash of ``word``. Counts include duplicate rows. An entity found in every document carries no
    information, so no term discloses it.
    """
    cooccurrences = flat_map_texts(
        docs, lambda texts: _count_cooccurrences(texts, policy), _COOCCURRENCES_SCHEMA
    ).groupBy("entity", "term", "word")
    count_aggs = [
        F.sum("documents").alias("documents"),
        count_distinct("context").alias("contexts"),
    ]
    counts = stored(cooccurrences.agg(*count_aggs), "co-occurrences")

    entity_counts = counts.filter("term is null").select(
        "entity", col("documents").alias("with_entity")
    )
    term_counts = counts.filter("entity is null").select(
        "term", col("documents").alias("with_term")
    )
    total_docs = scalar_aggregate(
        counts.filter("entity is null and term is null"), F.sum("documents")
    )
    doc_level_counts = (
        _get_document_cooccurrences(docs, policy)
        .groupBy("entity", "term", "word")
        .agg(*count_aggs)
    )
    pairs = (
        counts.unionByName(doc_level_counts)
        .join(entity_counts, "entity")
        .join(term_counts, "term")
    )
    information_content = log(total_docs / col("with_entity"))
    mutual_information = log(col("documents") / col("with_term")) + information_content
    scored_pairs = pairs.withColumn(
        "disclosure", try_divide(mutual_information, information_content)
    )
    disclosing_by_term = scored_pairs.filter(
        col("disclosure") >= policy.max_disclosure
    ).groupBy("term", "word")
    is_alias = (F.max("contexts") >= policy.min_contexts).alias("is_alias")
    return stored(
        disclosing_by_term.agg(F.max("disclosure").alias("disclosure"), is_alias),
        "disclosing-terms",
    )


def sanitize(
    docs: DataFrame,
    disclosing_terms: DataFrame,
    policy: PrivacyPolicy = PrivacyPolicy(),
    max_broadcast: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Redact entities and ``disclosing_terms`` from ``text``, and add their ``spans`` in the original text.

    Spans are ``(kind, start, end)`` in code points. Those from `find_identifiers` come first, in its order, followed by
    ``name``, ``generalised`` and ``removed``. Each entity is replaced by ``[kind]``, and overlapping entities are merged.
    A null text stays null and has no spans. Above ``max_broadcast`` terms, a join is used instead of a broadcast.
    """
    terms_col = temp_column_name()
    aliases_col = temp_column_name()
    sanitized_col = temp_column_name()
    docs_with_terms, terms_broadcast = _broadcast_or_join_terms(
        docs, disclosing_terms, terms_col, max_broadcast, holding=policy
    )
    docs_with_terms, aliases_broadcast = _broadcast_or_join_terms(
        docs_with_terms, disclosing_terms.filter("is_alias"), aliases_col, max_broadcast
    )

    def sanitize_texts(
        texts: pa.Array, joined_terms: pa.Array, joined_aliases: pa.Array
    ) -> tuple:
        return _sanitize_batch(
            texts,
            _resolve_term_hashes(terms_broadcast, joined_terms),
            _resolve_term_hashes(aliases_broadcast, joined_aliases),
            policy,
        )

    schema = f"{sanitized_col} string, spans array<struct<kind: string, start: int, end: int>>"
    sanitized_docs = with_kernel_columns(
        docs_with_terms, sanitize_texts, schema, col(terms_col), col(aliases_col)
    )
    return sanitized_docs.withColumn("text", coalesce(sanitized_col, "text")).drop(
        terms_col, aliases_col, sanitized_col
    )


def _get_document_cooccurrences(docs: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Return `_COOCCURRENCES_SCHEMA` rows pairing each recurring entity with every term in the documents containing it."""
    keyed_docs = docs.select(xxhash64("doc_id", "text").alias("holder"), "text")
    recurring_entities = stored(
        _find_recurring_entities(keyed_docs, policy), "recurring-entities"
    )
    terms = flat_map_texts(
        keyed_docs.join(recurring_entities, "holder", "left_semi"),
        lambda texts, doc_keys: _extract_terms_with_context(texts, doc_keys, policy),
        "holder bigint, term bigint, word string, context bigint",
        col("holder"),
    )
    return (
        terms.join(recurring_entities, "holder")
        .withColumn("documents", lit(1))
        .drop("holder")
    )


def _find_recurring_entities(keyed_docs: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Return ``(holder, entity)`` for entities found in multiple distinct texts. ``holder`` is the document key.

    Entities that occur in exactly the same documents, such as two versions of a contact list, have the same disclosure
    scores, so only one representative is kept.
    """

    def explode_entities(texts: pa.Array, doc_keys: pa.Array) -> tuple:
        raw_texts = texts.to_pylist()
        texts_with_spans = zip(
            raw_texts, _find_entities(raw_texts, policy), strict=True
        )
        entity_sets = [
            {_hash_entity(text, span) for span in spans}
            for text, spans in texts_with_spans
        ]
        doc_indices = np.repeat(
            np.arange(len(entity_sets)), list(map(len, entity_sets))
        )
        return (
            doc_keys.take(doc_indices),
            hash_strings(texts).view(np.int64)[doc_indices],
            list(chain.from_iterable(entity_sets)),
        )

    schema = "holder bigint, text_hash bigint, entity bigint"
    doc_entities = stored(
        flat_map_texts(keyed_docs, explode_entities, schema, col("holder")),
        "held-entities",
    )
    entity_stats = doc_entities.groupBy("entity").agg(
        (F.min("text_hash") < F.max("text_hash")).alias("recurs"),
        F.sum(col("holder").cast("decimal(38, 0)")).alias("holders"),
    )
    representatives = (
        entity_stats.filter("recurs")
        .groupBy("holders")
        .agg(F.min("entity").alias("entity"))
    )
    return (
        doc_entities.join(representatives, "entity", "left_semi")
        .select("holder", "entity")
        .distinct()
    )


def _broadcast_or_join_terms(
    docs: DataFrame,
    terms: DataFrame,
    output_col: str,
    max_broadcast: int,
    holding: PrivacyPolicy | None = None,
) -> tuple[DataFrame, Broadcast]:
    """Broadcast the term hashes or, above ``max_broadcast``, join each document's matching hashes into ``output_col``.

    If ``holding`` is set, hashes are joined only to documents that contain an entity protected by that policy.
    """

    def explode_terms(
        texts: pa.Array, doc_ids: pa.Array, text_hashes: pa.Array
    ) -> tuple:
        if holding:
            texts = pc.if_else(
                [bool(spans) for spans in _find_entities(texts.to_pylist(), holding)],
                texts,
                "",
            )
        hashes, doc_indices, term_indices = _hash_document_terms(texts)
        return (
            doc_ids.take(doc_indices),
            text_hashes.take(doc_indices),
            hashes[term_indices],
        )

    broadcast = docs.sparkSession.sparkContext.broadcast
    if terms.count() <= max_broadcast:
        hashes = np.sort(terms.select("term").toArrow()["term"].to_numpy())
        return docs.withColumn(output_col, lit(None).cast("array<bigint>")), broadcast(
            hashes
        )
    doc_terms = flat_map_texts(
        docs,
        explode_terms,
        "doc_id bigint, text_hash bigint, term bigint",
        *row_key().values(),
    )
    matched_terms = (
        doc_terms.join(terms, "term", "left_semi")
        .groupBy(*row_key())
        .agg(collect_set("term").alias(output_col))
    )
    return join_results(
        docs, stored(matched_terms, "held-terms"), row_key()
    ), broadcast(None)


def _resolve_term_hashes(
    broadcast_hashes: Broadcast, joined_hashes: pa.Array
) -> np.ndarray:
    """Return a batch's sorted term hashes, whether `_broadcast_or_join_terms` broadcast or joined them."""
    return (
        np.sort(joined_hashes.flatten().to_numpy())
        if broadcast_hashes.value is None
        else broadcast_hashes.value
    )


def _hash_text(text: str) -> int:
    return int.from_bytes(xxhash.xxh3_64_digest(text.encode()), signed=True)


def _generalize_term(term: str) -> str:
    return term[:_GENERALIZATION_PREFIX_LENGTH] + "*"


def _find_entities(texts: list[str], policy: PrivacyPolicy) -> Iterator[list[Span]]:
    names_longest_first = sorted(filter(None, policy.names), key=len, reverse=True)
    name_pattern = re.compile(
        rf"(?<!\w)(?:{'|'.join(map(re.escape, names_longest_first))})(?!\w)",
        re.IGNORECASE,
    )
    for text in texts:
        name_matches = name_pattern.finditer(text) if names_longest_first else ()
        yield find_identifiers(text) + [
            Span("name", *match.span()) for match in name_matches
        ]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.end > offset:
            parts += [
                text[offset : span.start],
                " " * (span.end - max(offset, span.start)),
            ]
            offset = span.end
    return "".join([*parts, text[offset:]])


def _hash_document_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all term and generalisation hashes, plus the distinct (document index, hash index) pairs as two arrays."""
    terms = split_terms(texts)
    vocabulary, term_indices = terms.encoded()
    generalizations = pc.utf8_replace_slice(
        vocabulary, _GENERALIZATION_PREFIX_LENGTH, np.iinfo(np.int32).max, "*"
    ).dictionary_encode()
    hashes = np.concatenate(
        [hash_strings(vocabulary), hash_strings(generalizations.dictionary)]
    ).view(np.int64)
    generalization_indices = (len(vocabulary) + generalizations.indices.to_numpy())[
        term_indices
    ]
    doc_index_bits = terms.owners() << 32
    packed_pairs = sorted_distinct(
        np.concatenate(
            [doc_index_bits | term_indices, doc_index_bits | generalization_indices]
        )
    )
    return hashes, packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def _count_cooccurrences(texts: pa.Array, policy: PrivacyPolicy) -> list[pa.Array]:
    """Return a batch's counts as `_COOCCURRENCES_SCHEMA` columns. Terms inside entity spans are not counted."""
    raw_texts = texts.to_pylist()
    spans_by_doc = list(_find_entities(raw_texts, policy))
    masked_texts = list(map(_mask_spans, raw_texts, spans_by_doc))
    hashes, _, term_indices = _hash_document_terms(
        pa.array(masked_texts, pa.large_string())
    )
    nulls = pa.nulls(len(hashes), pa.int64())
    doc_counts = pa.array(np.bincount(term_indices), pa.int64())
    columns = [
        [values]
        for values in (
            nulls,
            pa.array(hashes),
            nulls.cast(pa.string()),
            nulls,
            doc_counts,
        )
    ]

    docs_with_entities = [
        doc
        for doc in zip(raw_texts, masked_texts, spans_by_doc, strict=True)
        if doc[-1]
    ]
    rows = chain(
        [(None, None, None, None, len(raw_texts))],
        *[_get_entity_cooccurrences(*doc, policy.window) for doc in docs_with_entities],
    )
    # Convert in chunks: a contact list yields about one row per byte, too many to keep in memory as Python objects.
    while chunk := list(islice(rows, _ROWS_PER_CHUNK)):
        for parts, values in zip(columns, zip(*chunk, strict=True), strict=True):
            parts.append(pa.array(values, parts[0].type))
    return [pa.concat_arrays(parts) for parts in columns]


def _get_entity_cooccurrences(
    text: str, masked_text: str, entity_spans: list[Span], window: int
) -> Iterator[tuple]:
    """Yield one row per distinct entity in a text, and one per distinct term or generalisation within its window."""
    matches = list(TERM_PATTERN.finditer(ascii_lower(masked_text)))
    mentions = defaultdict(list)
    for span in entity_spans:
        mentions[_hash_entity(text, span)].append(
            bisect_left(matches, span.start, key=re.Match.start)
        )
    for entity, positions in mentions.items():
        contexts = {}
        for position in positions:
            window_terms = [
                match.group()
                for match in matches[max(0, position - window) : position + window]
            ]
            context = _hash_text(" ".join(window_terms))
            for word in [*window_terms, *map(_generalize_term, window_terms)]:
                contexts.setdefault(word, context)
        yield entity, None, None, None, 1
        yield from (
            (entity, _hash_text(word), word, context, 1)
            for word, context in contexts.items()
        )


def _extract_terms_with_context(
    texts: pa.Array, doc_keys: pa.Array, policy: PrivacyPolicy
) -> tuple:
    """Return each text's distinct non-entity terms and generalisations, with the context hash of their first occurrence."""
    raw_texts = texts.to_pylist()
    doc_indices, words, contexts = [], [], []
    for doc_index, masked_text in enumerate(
        map(_mask_spans, raw_texts, _find_entities(raw_texts, policy))
    ):
        terms = TERM_PATTERN.findall(ascii_lower(masked_text))
        first_contexts = {}
        for position, term in enumerate(terms):
            if term not in first_contexts:
                first_contexts[term] = _hash_text(
                    " ".join(
                        terms[
                            max(0, position - policy.window) : position
                            + policy.window
                            + 1
                        ]
                    )
                )
                first_contexts.setdefault(_generalize_term(term), first_contexts[term])
        doc_indices += [doc_index] * len(first_contexts)
        words += first_contexts
        contexts += first_contexts.values()
    return (
        doc_keys.take(pa.array(doc_indices, pa.int64())),
        list(map(_hash_text, words)),
        words,
        contexts,
    )


def _hash_entity(text: str, span: Span) -> int:
    return _hash_text(
        span.kind + _normalize_entity(span.kind, text[span.start : span.end])
    )


def _normalize_entity(kind: str, value: str) -> str:
    return (
        re.sub("[^0-9]", "", value) if kind in ("card", "phone") else value.casefold()
    )


def _sanitize_batch(
    texts: pa.Array,
    disclosing_hashes: np.ndarray,
    alias_hashes: np.ndarray,
    policy: PrivacyPolicy,
) -> tuple:
    raw_texts = texts.to_pylist()
    spans_by_doc = list(_find_entities(raw_texts, policy))
    has_entity = np.array([bool(spans) for spans in spans_by_doc])
    for sensitive_hashes, doc_indices in (
        (disclosing_hashes, np.flatnonzero(has_entity)),
        (alias_hashes, np.flatnonzero(~has_entity)),
    ):
        if len(sensitive_hashes) and len(doc_indices):
            terms = split_terms(texts.take(doc_indices))
            vocabulary, term_indices = terms.encoded()
            for doc_index in doc_indices[
                terms.totals(
                    isin_sorted(
                        hash_strings(vocabulary).view(np.int64), sensitive_hashes
                    )[term_indices]
                )
                > 0
            ]:
                spans_by_doc[doc_index] += _find_term_spans(
                    _mask_spans(raw_texts[doc_index], spans_by_doc[doc_index]),
                    sensitive_hashes,
                )
    return [
        _redact_spans(text, spans) if spans else None
        for text, spans in zip(raw_texts, spans_by_doc, strict=True)
    ], spans_by_doc


def _find_term_spans(masked_text: str, sensitive_hashes: np.ndarray) -> list[Span]:
    def are_sensitive(words: list[str]) -> np.ndarray:
        return isin_sorted(
            np.array([_hash_text(word) for word in words], dtype=np.int64),
            sensitive_hashes,
        )

    matches = list(TERM_PATTERN.finditer(ascii_lower(masked_text)))
    sensitive_matches = [
        matches[i]
        for i in np.flatnonzero(are_sensitive([match.group() for match in matches]))
    ]
    kinds = np.where(
        are_sensitive([_generalize_term(match.group()) for match in sensitive_matches]),
        "removed",
        "generalised",
    ).tolist()
    return sorted(
        Span(kind, *match.span())
        for kind, match in zip(kinds, sensitive_matches, strict=True)
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, offset = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= offset:
            parts += [
                text[offset:start],
                (
                    _generalize_term(text[start:end])
                    if kind == "generalised"
                    else f"[{kind}]"
                ),
            ]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])
