"""Run streaming jobs on typed rows from a topic that also contains probes, tombstones and malformed messages.

A message that fails to decode is a *dead letter*. It is stored with its topic, partition, offset, raw payload and error
status, and the job continues. Failing the job instead would make every restart fail on the same message.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from quayside.plans.messages.codec import OK, decode_rows
from quayside.session import materialize_with_metrics
from quayside.sources.store import IndexStore, WriteId
from quayside.sources.tables import REQUIRED_COLUMNS, SCHEMAS
from quayside.sources.topics import open_topic
from quayside.streaming.runner import BatchHandler, declare_indices, start_job

logger = logging.getLogger(__name__)

DEAD_LETTERS = "dead_letters"
POSITION_COLUMNS = ["topic", "partition_id", "msg_offset"]
DEAD_LETTER_COLUMNS = [*POSITION_COLUMNS, "appended_at", "status", "value"]


class UndecodableMessageError(ValueError):
    """Raised when a message cannot be decoded in strict mode."""


def start_typed_job(
    source: str,
    table: str,
    store: IndexStore,
    progress: str,
    handler: BatchHandler,
    every: str | None,
    strict: bool,
) -> StreamingQuery:
    """Run `start_job` on rows with the declared schema of ``table``, parsing JSON if the topic holds raw messages."""
    topic = open_topic(store.spark, source)
    if topic.holds_rows:
        return start_job(topic.stream_rows(table), store, progress, handler, every)

    def decode(messages: DataFrame) -> DataFrame:
        return decode_rows(messages, SCHEMAS[table], REQUIRED_COLUMNS[table])

    def process_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        handler(batch_df.drop(*POSITION_COLUMNS), write_id)

    return start_decoding_job(
        topic.stream_messages(), decode, store, progress, process_batch, every, strict
    )


def start_decoding_job(
    messages: DataFrame,
    decode: Callable[[DataFrame], DataFrame],
    store: IndexStore,
    progress: str,
    handler: BatchHandler,
    every: str | None,
    strict: bool,
) -> StreamingQuery:
    """Start a job that passes the position columns and decoded fields of valid messages to ``handler``.

    ``decode`` must add the decoded fields and a ``status`` column. With ``strict``, a batch that contains an invalid
    message fails before any of it is written.
    """
    declare_indices(
        store,
        messages.withColumn("status", lit(OK)),
        {DEAD_LETTERS: DEAD_LETTER_COLUMNS},
    )
    is_invalid = col("status") != OK

    def process_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        pruned = decode(batch_df).withColumn("value", when(is_invalid, col("value")))
        decoded, metrics = materialize_with_metrics(
            pruned, read=count("*"), bad=count(when(is_invalid, True))
        )
        num_read = metrics["read"]
        num_invalid = metrics["bad"]
        dead_letters = decoded.filter(is_invalid).select(*DEAD_LETTER_COLUMNS)
        if num_invalid and strict:
            raise UndecodableMessageError(
                f"Undecodable message: {dead_letters.select(*POSITION_COLUMNS, 'status').first()}"
            )
        if num_invalid:
            dead_letter_write_id = WriteId(
                f"{write_id.writer}/{DEAD_LETTERS}", write_id.step
            )
            store.publish(
                append=[store.stage(DEAD_LETTERS, dead_letters)],
                write_id=dead_letter_write_id,
            )
        handler(
            decoded.filter(~is_invalid).drop("appended_at", "status", "value"), write_id
        )
        logger.info(
            "Batch %d: %d messages read, %d good, %d quarantined",
            write_id.step,
            num_read,
            num_read - num_invalid,
            num_invalid,
        )

    return start_job(messages, store, progress, process_batch, every)
