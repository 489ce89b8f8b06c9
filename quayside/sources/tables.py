"""Explicit schemas for the input tables, which avoid a schema inference job on every read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.sources.files import read_files

# All timestamps are in UTC.
SCHEMAS = {
    "tally_lines": "file_id bigint, line_no bigint, line string",
    "tallies": "doc_id bigint, state string, color string, count int",
    "state_codes": "state string, region string",
    "raw_docs": (
        "doc_id bigint, state string, description string, count string, avg_value string, created_at string, "
        "is_active string"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "readings": (
        "id bigint, name string, temperature double, ts timestamp_ntz, received_at timestamp_ntz, "
        "location struct<lat: double, lon: double>"
    ),
    "devices": "name string, model string, low_limit double, high_limit double",
    "topic_messages": "topic string, partition_id bigint, msg_offset bigint, appended_at timestamp_ntz, value binary",
    "purchases": (
        "order_id bigint, line_no bigint, ts timestamp_ntz, logged_at timestamp_ntz, buyer_id bigint, state string, "
        "product_id bigint, units int, unit_price decimal(12,2)"
    ),
    "products": "product_id bigint, title string, category string",
    "payments": (
        "tx_id bigint, user_id bigint, ts timestamp_ntz, amount decimal(12,2), state string, channel string, "
        "handset string, memo string, features array<float>, is_fraud boolean"
    ),
    "app_logs": (
        "log_id bigint, ts timestamp_ntz, host string, service string, severity string, message string, "
        "latency_ms double, trace_id string"
    ),
    "load_log": (
        "run_id bigint, attempt bigint, chunk_no bigint, job_name string, started_at timestamp_ntz, "
        "ended_at timestamp_ntz, docs_ok int, docs_rejected int, failed boolean"
    ),
}

# Non-nullable columns of the streaming input tables.
REQUIRED_COLUMNS = {
    "tallies": ("doc_id",),
    "readings": ("id", "received_at"),
    "purchases": ("order_id", "line_no", "logged_at"),
    "payments": ("tx_id", "ts"),
    "app_logs": ("log_id",),
}


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the named table's schema, for deriving output schemas."""
    return spark.createDataFrame([], SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_with_table_schema(
    spark: SparkSession,
    source: str | Sequence[str],
    name: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a folder or a list of files with the named table's schema, failing on malformed records."""
    return read_files(
        spark.read.format(file_format).schema(SCHEMAS[name]).option("mode", "FAILFAST"),
        source,
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return read_with_table_schema(spark, table_path(data_dir, name), name)
