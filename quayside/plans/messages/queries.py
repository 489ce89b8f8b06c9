"""Message queries over a data directory: ``topic_messages`` holds raw broker records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.messages import audits, round_trips
from quayside.session import new_scratch_path
from quayside.sources.tables import read_table, table_path

# CTEs that validate each payload and extract its top-level fields, keeping the last value for duplicate keys. DuckDB
# accepts NaN and trailing commas as valid JSON, so the text outside string literals is validated separately.
JSON_FIELDS_SQL = r"""
texts AS (
    SELECT *, TRY(decode(value)) AS text, regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'gs') AS outline,
           CASE WHEN json_valid(text) AND regexp_matches(outline, '^\s*\{')
                     AND NOT regexp_matches(outline, '(?i)nan|inf|,\s*[}\]]') THEN text END AS document
    FROM topic_messages
),
fields AS (
    SELECT topic, partition_id, msg_offset, appended_at, e.key AS field, e.value AS sent,
           CASE WHEN e.type = 'VARCHAR' THEN 'string'
                WHEN e.type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(e.type)
                WHEN regexp_full_match(e.value::VARCHAR, '-?\d+') THEN 'integer' ELSE 'float' END AS kind
    FROM texts, LATERAL json_each(document) e
    QUALIFY row_number() OVER (PARTITION BY topic, partition_id, msg_offset, e.key ORDER BY e.id DESC) = 1
)
"""


def message_round_trip(
    spark: SparkSession, data_dir: str, topic: str | None = None
) -> DataFrame:
    """Publish all readings to a topic as JSON, replay the topic, and count the messages per reading."""
    topic = topic or new_scratch_path(spark, "topic")
    return round_trips.send_and_replay_readings(
        spark, table_path(data_dir, "readings"), topic
    )


MESSAGE_ROUND_TRIP_SQL = """
SELECT id, name, CASE WHEN isfinite(temperature) THEN temperature END AS temperature, count(*) AS messages
FROM readings GROUP BY ALL
"""


def text_payload_round_trip(
    spark: SparkSession, data_dir: str, topic: str | None = None
) -> DataFrame:
    """Publish all log messages to a topic as plain text, replay the topic, and count the deliveries per message."""
    topic = topic or new_scratch_path(spark, "topic")
    return round_trips.send_and_replay_text(
        read_table(spark, data_dir, "app_logs"), "message", topic
    )


TEXT_PAYLOAD_ROUND_TRIP_SQL = """
SELECT message, strlen(message)::INTEGER AS payload_bytes, count(*) AS deliveries FROM app_logs GROUP BY message
"""


def topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, offset gaps and duplicate payloads per topic partition."""
    return audits.audit_partitions(read_table(spark, data_dir, "topic_messages"))


TOPIC_REPLAY_SQL = """
SELECT topic, partition_id, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (msg_offset > previous + 1) AS gaps, count(*) - count(value) AS null_payloads,
       count(value) - count(DISTINCT value) AS resent, coalesce(sum(octet_length(value)), 0)::BIGINT AS payload_bytes
FROM (
    SELECT *, lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS previous
    FROM topic_messages
)
GROUP BY topic, partition_id
"""


TOPIC_DECODE_SQL = f"""
WITH {JSON_FIELDS_SQL},
decoded AS (
    SELECT topic, partition_id, msg_offset,
           max(TRY_CAST(sent::VARCHAR AS BIGINT)) FILTER (field = 'id' AND kind = 'integer') AS sent_id,
           max(sent ->> '$') FILTER (field = 'name' AND kind = 'string') AS sent_name,
           max(coalesce(TRY_CAST(sent::VARCHAR AS DOUBLE), 'nan')) FILTER (field = 'temperature' AND kind <> 'null')
               AS degrees
    FROM fields GROUP BY ALL
)
SELECT topic, partition_id, msg_offset,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty' WHEN text IS NULL THEN 'bad_utf8'
            WHEN document IS NULL THEN 'bad_json'
            WHEN sent_id IS NULL OR sent_name IS NULL OR NOT isfinite(degrees) THEN 'bad_field' ELSE 'ok' END AS status,
       if(status = 'ok', sent_id, NULL) AS id, if(status = 'ok', sent_name, NULL) AS name,
       if(status = 'ok', degrees, NULL) AS temperature
FROM texts LEFT JOIN decoded USING (topic, partition_id, msg_offset)
"""


def dynamic_mapping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the dynamic index mapping for each topic and count the messages that would conflict with it."""
    return audits.infer_dynamic_mapping(read_table(spark, data_dir, "topic_messages"))


DYNAMIC_MAPPING_REPORT_SQL = f"""
WITH {JSON_FIELDS_SQL}
SELECT topic, field, kind, count(*) AS messages, kind <> 'null' AND min(arrival) = 1 AS mapped
FROM (
    SELECT *, row_number() OVER by_arrival AS arrival FROM fields
    WINDOW by_arrival AS (PARTITION BY topic, field ORDER BY kind = 'null', appended_at, partition_id, msg_offset)
)
GROUP BY topic, field, kind
"""
