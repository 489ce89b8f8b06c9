"""Ingest log files into daily indices."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, isnotnull, isnull, lit

from quayside.functions.times import truncate_to_day
from quayside.plans.logs.severity import normalize_severity
from quayside.sources.ledger import list_files, iter_pending_batches
from quayside.sources.store import IndexStore, StagedWrite, collect_partitions
from quayside.sources.tables import empty_table, read_with_table_schema

logger = logging.getLogger(__name__)

LOGS = "logs"
QUARANTINE = "quarantine"
INDEX_NAME = "index_name"

# Each batch rewrites the daily partitions it touches, so make batches as large as the path list allows.
FILES_PER_BATCH = 200_000

# Deduplication key: lines matching on all of these columns are redeliveries. Severity is compared before normalization.
CONTENT_COLUMNS = [
    "ts",
    "host",
    "service",
    "sent_severity",
    "message",
    "latency_ms",
    "trace_id",
]


def centralize_logs(
    spark: SparkSession, log_dir: str, output_path: str, file_format: str = "parquet"
) -> None:
    """Incrementally load new files from ``log_dir`` into the daily indices.

    Lines are deduplicated within and across runs, keeping the lowest ``log_id``. Lines with a null timestamp are
    quarantined. Only the daily partitions that receive new lines are rewritten.
    """
    files = list_files(spark, log_dir)
    store = IndexStore(spark, output_path)
    store.create(
        LOGS,
        _deduplicate_lines(_prepare_raw_lines(empty_table(spark, "app_logs"))).schema,
    )
    for paths, ledger_write in iter_pending_batches(
        store, LOGS, files, FILES_PER_BATCH
    ):
        _index_log_lines(
            read_with_table_schema(spark, paths, "app_logs", file_format),
            store,
            ledger_write,
        )


def read_daily_index(store: IndexStore, index_name: str) -> DataFrame:
    """The lines of one daily index, such as ``logs-2025-03-01``."""
    return store.read(LOGS, [index_name])


def index_overview(store: IndexStore) -> DataFrame:
    """Count stored lines and dropped duplicates per daily index and severity."""
    grouped = store.read(LOGS).groupBy(INDEX_NAME, "severity")
    return grouped.agg(
        count("*").alias("lines"),
        F.sum(col("deliveries") - 1).alias("copies_dropped"),
        F.min("log_id").alias("first_log_id"),
    )


def _index_log_lines(
    lines: DataFrame, store: IndexStore, ledger_write: StagedWrite
) -> None:
    valid_lines = _prepare_raw_lines(lines.filter(isnotnull("ts")))
    partitions = set(
        valid_lines.select(_index_name()).agg(collect_partitions(INDEX_NAME)).first()[0]
    )
    merged = _deduplicate_lines(
        valid_lines.unionByName(
            store.read(LOGS, partitions).select(*valid_lines.columns)
        )
    )
    index_write = store.stage(LOGS, merged, INDEX_NAME, replacing=partitions)
    quarantine_write = store.stage(QUARANTINE, lines.filter(isnull("ts")))
    store.publish(append=[quarantine_write, ledger_write], replace=[index_write])
    logger.info(
        "%d daily indices now hold %d lines; %d lines quarantined",
        len(partitions),
        index_write.rows,
        quarantine_write.rows,
    )


def _prepare_raw_lines(lines: DataFrame) -> DataFrame:
    return lines.withColumnRenamed("severity", "sent_severity").withColumn(
        "deliveries", lit(1).cast("bigint")
    )


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    deduped = lines.groupBy(*CONTENT_COLUMNS).agg(
        F.min("log_id").alias("log_id"), F.sum("deliveries").alias("deliveries")
    )
    return deduped.select(
        "*", normalize_severity(col("sent_severity")).alias("severity"), _index_name()
    )


def _index_name() -> Column:
    return concat(lit("logs-"), truncate_to_day(col("ts")).cast("string")).alias(
        INDEX_NAME
    )
