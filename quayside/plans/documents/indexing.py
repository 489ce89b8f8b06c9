"""Ingestion of raw, string-typed documents into indices with an explicit mapping."""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    size,
    trim,
    when,
)

from quayside.functions.times import truncate_to_day, parse_epoch_millis, parse_iso_time
from quayside.operators.mapping import (
    apply_mapping,
    schema_to_mapping,
    mapping_to_schema,
)
from quayside.plans.facts.loading import QUARANTINE, LoadCounts
from quayside.sources.store import IndexStore, StagedWrite
from quayside.sources.tables import read_with_table_schema

logger = logging.getLogger(__name__)

DOCUMENTS = "documents"

# Field names and types of the document index.
DOCUMENT_MAPPING = {
    "state": "keyword",
    "description": "text",
    "count": "integer",
    "avg_value": "float",
    "created_at": "date",
    "is_active": "boolean",
}


@dataclass(frozen=True)
class ReplaceResult:
    """The outcome of an attempt to replace an index."""

    offered: int
    rejected: int
    accepted: bool


def create_mapped_index(store: IndexStore, mapping: Mapping[str, str]) -> bool:
    """Create the index with ``doc_id`` and the mapped fields if it does not exist."""
    return store.create(DOCUMENTS, mapping_to_schema({"doc_id": "long", **mapping}))


def load_documents(spark: SparkSession, input_dir: str, output_dir: str) -> LoadCounts:
    """Apply the document mapping to a directory of raw documents, index the valid ones and quarantine the rest."""
    documents = read_with_table_schema(spark, input_dir, "raw_docs")
    store = IndexStore(spark, output_dir)
    create_mapped_index(store, DOCUMENT_MAPPING)
    return append_documents(documents, store)


def append_documents(documents: DataFrame, store: IndexStore) -> LoadCounts:
    """Append documents using the index's mapping. Quarantine invalid ones with their ``raw`` values and ``errors``."""
    start_time = time.monotonic()
    valid, rejected = _stage_documents(documents, store)
    store.publish(append=[valid, rejected])
    counts = LoadCounts(valid.rows, rejected.rows)
    logger.info("Loaded documents: %s", counts.describe(time.monotonic() - start_time))
    return counts


def replace_index_if_valid(documents: DataFrame, store: IndexStore) -> ReplaceResult:
    """Overwrite the index if the input is non-empty and all documents are valid. Otherwise leave it unchanged."""
    valid, rejected = _stage_documents(documents, store)
    result = ReplaceResult(
        valid.rows + rejected.rows, rejected.rows, valid.rows > 0 and rejected.rows == 0
    )
    if result.accepted:
        store.publish(replace=[valid])
        logger.info("Replaced the index with %d documents", valid.rows)
    else:
        logger.warning(
            "Kept the old index: %d documents offered, %d rejected",
            result.offered,
            result.rejected,
        )
    return result


def get_valid_documents(documents: DataFrame, store: IndexStore) -> DataFrame:
    """Return the documents that pass validation, cast to the index schema."""
    return (
        _apply_index_mapping(documents, store)
        .filter(size("errors") == 0)
        .drop("raw", "errors")
    )


def read_stored_documents(store: IndexStore) -> DataFrame:
    """Return the union of indexed and quarantined documents. ``errors`` is empty for indexed documents."""
    indexed = store.read(DOCUMENTS).withColumn("errors", array().cast("array<string>"))
    return indexed.unionByName(store.read(QUARANTINE).drop("raw"))


def date_histogram(documents: DataFrame, field: str) -> DataFrame:
    """Count documents by the UTC day and format of a date string field.

    The ``form`` column holds the format: ``iso``, ``epoch_millis``, ``missing`` or ``invalid``.
    """
    date_str = trim(field)
    parsed = documents.select(
        (coalesce(date_str, lit("")) == "").alias("missing"),
        parse_iso_time(date_str).alias("iso"),
        parse_epoch_millis(date_str).alias("epoch_millis"),
    )
    date_format = when(col("missing"), "missing").when(isnotnull("iso"), "iso")
    date_format = date_format.when(isnotnull("epoch_millis"), "epoch_millis").otherwise(
        "invalid"
    )
    timestamp = coalesce("iso", "epoch_millis")
    return parsed.groupBy(
        date_format.alias("form"), truncate_to_day(timestamp).alias("day")
    ).agg(
        count("*").alias("documents"),
        F.min(timestamp).alias("earliest"),
        F.max(timestamp).alias("latest"),
    )


def _apply_index_mapping(documents: DataFrame, store: IndexStore) -> DataFrame:
    schema = store.schema(DOCUMENTS)
    return apply_mapping(documents.select(*schema.names), schema_to_mapping(schema))


def _stage_documents(
    documents: DataFrame, store: IndexStore
) -> tuple[StagedWrite, StagedWrite]:
    typed = _apply_index_mapping(documents, store)
    route = when(size("errors") == 0, DOCUMENTS).otherwise(QUARANTINE)
    staged = store.stage_routed(
        typed,
        route,
        {DOCUMENTS: store.schema(DOCUMENTS).names, QUARANTINE: typed.columns},
    )
    return staged[DOCUMENTS], staged[QUARANTINE]
