"""Per-key sessionization of activity spans (``started_at``, ``ended_at``) separated by inactivity gaps."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from quayside.functions.times import floor_micros, add_duration


def aggregate_slot_spans(
    events: DataFrame, key: str, time_col: str, max_gap: timedelta, *aggs: Column
) -> DataFrame:
    """Pre-aggregate events into one span per key and time bucket of width ``max_gap``.

    A gap longer than ``max_gap`` cannot fit inside a bucket, so no session boundary is lost. Even a hot key is reduced
    to at most one row per bucket, which bounds the size of the window partitions below.
    """
    buckets = events.groupBy(key, floor_micros(col(time_col), max_gap).alias("_slot"))
    return buckets.agg(
        F.min(time_col).alias("started_at"), F.max(time_col).alias("ended_at"), *aggs
    ).drop("_slot")


def with_preceding_gap(spans: DataFrame, key: str, max_gap: timedelta) -> DataFrame:
    """Add ``paused_since``: the key's last activity time, if it is more than ``max_gap`` before the span starts."""
    window = (
        Window.partitionBy(key)
        .orderBy("started_at", "ended_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_end = F.max("ended_at").over(window)
    return spans.withColumn(
        "paused_since",
        when(add_duration(last_end, max_gap) < col("started_at"), last_end),
    )


def merge_spans(
    spans: DataFrame, key: str, max_gap: timedelta, *aggs: Column
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``max_gap`` apart, aggregating them with ``aggs``."""
    session_id = count("paused_since").over(
        Window.partitionBy(key).orderBy("started_at", "ended_at")
    )
    sessionized = with_preceding_gap(spans, key, max_gap).withColumn(
        "_session", session_id
    )
    bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    return sessionized.groupBy(key, "_session").agg(*bounds, *aggs).drop("_session")
