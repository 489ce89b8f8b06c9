"""Topics: append-only logs of keyless messages.

A location such as ``kafka://host:9092,other:9092/telemetry`` refers to a Kafka topic and requires Spark's Kafka
connector on the classpath. Any other location is a folder of Parquet files. Jobs that read typed rows assume the folder
contains them, unless the location has the form ``messages:<folder>``, which denotes raw broker records, as in an archive.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from quayside.functions.times import to_utc_ntz
from quayside.sources.files import Folder, literal_path, require_input
from quayside.sources.tables import SCHEMAS

# Rate limits per micro-batch. A backlog is split by file time or offset, so batches may not be in event-time order.
FILES_PER_BATCH = 10_000
MESSAGES_PER_BATCH = 100_000_000

_RAW_FOLDER = "messages:"


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files."""

    spark: SparkSession
    location: str
    holds_rows: bool = True

    def create(self) -> None:
        """Create the topic if it does not exist."""
        Folder(self.spark, self.location).create()

    def publish(self, messages: DataFrame) -> int:
        """Append the ``value`` column to the topic. Returns the message count once the write completes."""
        observed_df, observation = _observe_message_count(messages)
        observed_df.write.mode("append").parquet(self.location)
        return observation.get["messages"]

    def replay(self) -> DataFrame:
        """Batch-read the ``value`` of every message currently in the topic."""
        require_input(self.spark, self.location, "Topic")
        return self.spark.read.schema("value binary").parquet(
            literal_path(self.location), recursiveFileLookup=True
        )

    def stream_messages(self) -> DataFrame:
        """Stream raw broker records from the start of the topic, with the ``topic_messages`` schema."""
        return self.stream_rows("topic_messages")

    def stream_rows(self, table: str) -> DataFrame:
        """Stream rows from the start of the topic, with the declared schema of ``table``."""
        reader = self.spark.readStream.schema(SCHEMAS[table]).option(
            "maxFilesPerTrigger", FILES_PER_BATCH
        )
        return reader.parquet(literal_path(self.location), recursiveFileLookup=True)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with the same message interface as `FolderTopic`."""

    spark: SparkSession
    servers: str
    name: str
    holds_rows = False

    def create(self) -> None:
        """No-op: brokers auto-create a missing topic on the first write, if configured to do so."""

    def publish(self, messages: DataFrame) -> int:
        observed_df, observation = _observe_message_count(messages)
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "topic": self.name,
        }
        observed_df.write.format("kafka").options(**options).save()
        return observation.get["messages"]

    def replay(self) -> DataFrame:
        return (
            self.spark.read.format("kafka")
            .options(**self._from_earliest())
            .load()
            .select("value")
        )

    def stream_messages(self) -> DataFrame:
        reader = self.spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", MESSAGES_PER_BATCH
        )
        records_df = reader.options(**self._from_earliest()).load()
        return records_df.select(
            "topic",
            col("partition").cast("bigint").alias("partition_id"),
            col("offset").alias("msg_offset"),
            to_utc_ntz(col("timestamp")).alias("appended_at"),
            "value",
        )

    def _from_earliest(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }


def open_topic(spark: SparkSession, location: str) -> FolderTopic | KafkaTopic:
    """Return a `KafkaTopic` for a ``kafka://`` location, otherwise a `FolderTopic`."""
    parsed_url = urlsplit(location)
    if parsed_url.scheme == "kafka":
        return KafkaTopic(spark, parsed_url.netloc, parsed_url.path.strip("/"))
    return FolderTopic(
        spark,
        location.removeprefix(_RAW_FOLDER),
        holds_rows=not location.startswith(_RAW_FOLDER),
    )


def _observe_message_count(messages: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        messages.select("value").observe(observation, count("*").alias("messages")),
        observation,
    )
