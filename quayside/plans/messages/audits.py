"""Topic audits covering offsets, duplicate payloads and JSON schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    element_at,
    getbit,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    reverse,
    shiftleft,
    shiftright,
    size,
    struct,
    transform,
    when,
)

from quayside.functions.numbers import sum_or_zero
from quayside.functions.payloads import (
    decode_text,
    json_field_types,
    json_object,
    json_outline,
    parse_json,
)
from quayside.operators.columns import with_column_computed_once

PARTITION_KEY = ["topic", "partition_id"]


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Return each partition's offset range and counts of messages, offset ``gaps``, and null and duplicate payloads."""
    occurrences = col("copies")
    payload_stats = messages.groupBy(*PARTITION_KEY, "value").agg(
        count("*").alias("copies"),
        F.min("msg_offset").alias("lowest"),
        F.max("msg_offset").alias("highest"),
    )
    partition_stats = payload_stats.groupBy(*PARTITION_KEY).agg(
        F.sum(occurrences).alias("messages"),
        F.min("lowest").alias("first_offset"),
        F.max("highest").alias("last_offset"),
        sum_or_zero(when(isnull("value"), occurrences)).alias("null_payloads"),
        sum_or_zero(when(isnotnull("value"), occurrences - 1)).alias("resent"),
        sum_or_zero(length("value") * occurrences).alias("payload_bytes"),
    )
    return partition_stats.join(_count_offset_gaps(messages), PARTITION_KEY).select(
        *PARTITION_KEY,
        "messages",
        "first_offset",
        "last_offset",
        "gaps",
        "null_payloads",
        "resent",
        "payload_bytes",
    )


def infer_dynamic_mapping(messages: DataFrame) -> DataFrame:
    """Return ``(topic, field, kind, messages, mapped)`` for the top-level fields of all JSON object payloads.

    Dynamic mapping infers a field's type from its first non-null value. That type is flagged as ``mapped``, and the
    rows for the field's other types count the messages that conflict with it.
    """
    arrival_order = struct("appended_at", "partition_id", "msg_offset")
    outlines = messages.groupBy(
        "topic", json_outline(decode_text(col("value"))).alias("outline")
    ).agg(count("*").alias("messages"), F.min(arrival_order).alias("first"))
    parsed = with_column_computed_once(outlines, "parsed", parse_json(col("outline")))
    with_fields = with_column_computed_once(
        parsed, "fields", json_field_types(json_object(col("parsed")))
    )
    exploded = with_fields.select(
        "topic", "messages", "first", inline(_deduplicate_fields(col("fields")))
    )
    type_counts = exploded.groupBy("topic", "field", "kind").agg(
        F.sum("messages").alias("messages"), F.min("first").alias("first")
    )
    # A field has at most seven JSON types, so each window partition is tiny.
    first_type = min_by("kind", when(col("kind") != "null", col("first")))
    is_mapped = col("kind").eqNullSafe(
        first_type.over(Window.partitionBy("topic", "field"))
    )
    return type_counts.select(
        "topic", "field", "kind", "messages", is_mapped.alias("mapped")
    )


def archive_summary(messages: DataFrame) -> DataFrame:
    """Count messages, partitions, payload bytes and distinct payloads per topic and ``day``."""
    return messages.groupBy("topic", "day").agg(
        count("*").alias("messages"),
        count_distinct("partition_id").alias("partitions"),
        sum_or_zero(length("value")).alias("payload_bytes"),
        count_distinct("value").alias("distinct_payloads"),
    )


def _count_offset_gaps(messages: DataFrame) -> DataFrame:
    """Count offset gaps per partition without sorting, since one partition may hold much of the topic.

    Offsets are packed into 64-bit bitmap words before the shuffle. A contiguous run of offsets starts at each set bit
    whose preceding bit is clear. For bit 0, the preceding bit is carried over from the top bit of the previous word.
    """
    offset = col("msg_offset")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), offset.bitwiseAND(63).cast("int")
    )
    bitmaps = messages.groupBy(*PARTITION_KEY, shiftright(offset, 6).alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    top_bit = getbit("bits", lit(63))
    carry_bits = bitmaps.select(
        *PARTITION_KEY, (col("word") + 1).alias("word"), top_bit.alias("carry")
    )
    preceding_bits = shiftleft("bits", 1).bitwiseOR(coalesce("carry", lit(0)))
    run_count = bit_count(col("bits").bitwiseAND(bitwise_not(preceding_bits)))
    with_carry = bitmaps.join(carry_bits, [*PARTITION_KEY, "word"], "left")
    return with_carry.groupBy(*PARTITION_KEY).agg((F.sum(run_count) - 1).alias("gaps"))


def _deduplicate_fields(fields: Column) -> Column:
    names = fields["field"]
    last_positions = transform(
        array_distinct(names), lambda name: -array_position(reverse(names), name)
    )
    deduplicated = transform(
        last_positions, lambda position: element_at(fields, position.cast("int"))
    )
    return when(size(array_distinct(names)) == size(fields), fields).otherwise(
        deduplicated
    )
