"""Streaming jobs for raw topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, isnotnull, length, sha2, url_encode, when
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.times import truncate_to_day
from quayside.plans.messages.codec import FIELDS, OK, decode_messages
from quayside.plans.sensors.alerts import with_limits
from quayside.sources.store import IndexStore, WriteId
from quayside.sources.tables import SCHEMAS, empty_table, read_with_table_schema
from quayside.sources.topics import open_topic
from quayside.streaming.runner import declare_indices, start_job, writer_for
from quayside.streaming.typed import (
    DEAD_LETTER_COLUMNS,
    DEAD_LETTERS,
    POSITION_COLUMNS,
    start_decoding_job,
)

MESSAGES = "messages"
QUARANTINE = "quarantine"
ALERTS = "alerts"

_OFFSETS_PER_FILE = 4_000_000

# Spark's path escaping can triple a directory name's length, and most file systems limit names to 255 bytes.
_MAX_FOLDER_NAME_LENGTH = 80


def index_messages(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Decode incoming sensor messages into an index, and quarantine invalid ones with their raw payload."""
    decoded = decode_messages(open_topic(spark, source).stream_messages())
    columns = {MESSAGES: [*POSITION_COLUMNS, *FIELDS], QUARANTINE: DEAD_LETTER_COLUMNS}
    target_index = when(col("status") == OK, MESSAGES).otherwise(QUARANTINE)
    store = IndexStore(spark, output)
    declare_indices(store, decoded, columns)

    def process_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        store.publish(
            append=store.stage_routed(batch_df, target_index, columns).values(),
            write_id=write_id,
        )

    return start_job(decoded, store, progress, process_batch, every)


def raise_message_alerts(
    spark: SparkSession,
    source: str,
    registry: str,
    output: str,
    progress: str,
    every: str | None = None,
    *,
    strict: bool = False,
) -> StreamingQuery:
    """Append sensor messages that violate their device's limits to the alert index, and store dead letters."""

    def find_alerts(messages: DataFrame) -> DataFrame:
        enriched = with_limits(
            messages, read_with_table_schema(spark, registry, "devices")
        )
        return enriched.filter(isnotnull("side")).select(
            *POSITION_COLUMNS, *FIELDS, "side"
        )

    store = IndexStore(spark, output)
    store.create(
        ALERTS,
        find_alerts(decode_messages(empty_table(spark, "topic_messages"))).schema,
    )

    def process_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        store.publish(
            append=[store.stage(ALERTS, find_alerts(batch_df))], write_id=write_id
        )

    messages = open_topic(spark, source).stream_messages()
    return start_decoding_job(
        messages, decode_messages, store, progress, process_batch, every, strict
    )


def read_message_outcomes(store: IndexStore) -> DataFrame:
    """Read the messages stored by `raise_message_alerts`, labelled ``low``, ``high``, ``empty`` or ``undecodable``."""
    error_type = (
        when(col("status") == "empty", "empty")
        .otherwise("undecodable")
        .alias("outcome")
    )
    dead_letters = store.read(DEAD_LETTERS).select(
        *POSITION_COLUMNS, error_type, length("value").alias("payload_bytes")
    )
    alerts = store.read(ALERTS).select(
        *POSITION_COLUMNS, col("side").alias("outcome"), "name", "temperature"
    )
    return dead_letters.unionByName(alerts, allowMissingColumns=True)


def archive_messages(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Archive all raw messages to the data lake, partitioned by topic and day.

    Spark's file sink keeps its own commit log, which gives exactly-once output across restarts. Each offset range of
    a topic partition is written by one task, so the file count scales with message volume rather than input tasks.
    """
    messages = open_topic(spark, source).stream_messages()
    # Not every string is a valid directory name, so the original topic is also kept as a data column.
    encoded = url_encode("topic")
    topic_dir = when(length(encoded) <= _MAX_FOLDER_NAME_LENGTH, encoded).otherwise(
        sha2("topic", 256)
    )
    keyed = messages.withColumns(
        {"topic_folder": topic_dir, "day": truncate_to_day(col("appended_at"))}
    )
    repartitioned = keyed.repartition(
        "topic_folder",
        "day",
        "partition_id",
        floor(col("msg_offset") / _OFFSETS_PER_FILE),
    )
    return (
        writer_for(repartitioned, progress, every)
        .format("parquet")
        .partitionBy("topic_folder", "day")
        .start(output)
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived messages from all committed batches, including the ``day`` partition column."""
    return spark.read.schema(
        f"{SCHEMAS['topic_messages']}, topic_folder string, day date"
    ).parquet(path)
