"""End-to-end topic checks: publish, wait for delivery, replay from the earliest offset and count the messages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length

from quayside.functions.numbers import sum_or_zero
from quayside.functions.payloads import decode_text, encode_text
from quayside.plans.messages.codec import decode_messages, encode_readings
from quayside.session import materialize_with_metrics
from quayside.sources.tables import read_with_table_schema
from quayside.sources.topics import open_topic

logger = logging.getLogger(__name__)


def send_and_replay_readings(
    spark: SparkSession, input_dir: str, topic: str
) -> DataFrame:
    """Publish a directory of readings as JSON, then decode the whole topic and count the messages per reading.

    A message that cannot be decoded fails the query before any rows are returned.
    """
    replayed = _publish_and_replay(
        encode_readings(read_with_table_schema(spark, input_dir, "readings")), topic
    )
    grouped = decode_messages(replayed, required=["id"], strict=True).groupBy(
        "id", "name"
    )
    counts = grouped.agg(
        F.max("temperature").alias("temperature"), count("*").alias("messages")
    )
    return _materialize_replay(counts, "messages")


def send_and_replay_text(df: DataFrame, column: str, topic: str) -> DataFrame:
    """Publish a column as plain UTF-8, then count the ``deliveries`` of each payload in the whole topic."""
    replayed = _publish_and_replay(
        df.select(encode_text(col(column)).alias("value")), topic
    )
    counts = _materialize_replay(
        replayed.groupBy("value").agg(count("*").alias("deliveries")), "deliveries"
    )
    payload = col("value")
    return counts.select(
        decode_text(payload).alias(column),
        length(payload).alias("payload_bytes"),
        "deliveries",
    )


def _publish_and_replay(messages: DataFrame, location: str) -> DataFrame:
    topic = open_topic(messages.sparkSession, location)
    topic.create()
    logger.info("Produced %d messages", topic.publish(messages))
    return topic.replay()


def _materialize_replay(counts: DataFrame, count_col: str) -> DataFrame:
    """Materialize the counts so that the replay runs only once, and log the number of messages consumed."""
    materialized, metrics = materialize_with_metrics(
        counts, messages=sum_or_zero(count_col)
    )
    logger.info("Consumed %d messages", metrics["messages"])
    return materialized
