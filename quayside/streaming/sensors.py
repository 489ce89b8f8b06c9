"""Streaming jobs for sensor readings."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, isnotnull, lead, lit, when
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.numbers import mean
from quayside.functions.times import (
    truncate_to_day,
    epoch_micros,
    floor_micros,
    from_epoch_micros,
    duration_micros,
)
from quayside.operators.changes import (
    as_changes,
    changes_between,
    net_changes,
    present_rows,
)
from quayside.operators.ranking import latest_per_key
from quayside.operators.spans import merge_spans, aggregate_slot_spans
from quayside.plans.sensors.alerts import with_limits
from quayside.plans.sensors.telemetry import (
    delay_micros,
    is_measurement,
    temperature_statistics,
)
from quayside.session import materialize
from quayside.sources.store import IndexStore, WriteId
from quayside.sources.tables import empty_table, read_with_table_schema
from quayside.sources.upserts import compact_if_needed, stage_new_rows, stage_upsert
from quayside.streaming.runner import declare_indices
from quayside.streaming.typed import start_typed_job

logger = logging.getLogger(__name__)

WINDOWS = "windows"
RECENT_READINGS = "recent_readings"
UNTIMELY = "untimely"
OVERDUE = "overdue"
ALERTS = "alerts"
QUARANTINE = "quarantine"
LATEST_READINGS = "latest"
ACTIVITY = "activity"
SILENCES = "silences"

# Windows are partitioned by their start time in epoch seconds.
WINDOW_SLOT = "slot"


def summarize_windows(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    every: str | None = None,
    *,
    length: timedelta = timedelta(hours=1),
    tolerance: timedelta = timedelta(hours=1),
    allowed_lateness: timedelta = timedelta(days=3),
    strict: bool = False,
) -> StreamingQuery:
    """Maintain temperature statistics per device and tumbling event-time window (hourly by default).

    Readings whose event time is not within ``tolerance`` of their ingestion time go to the ``untimely`` index. Windows
    are published while still open, and each batch rewrites only the affected windows. Each day's readings are retained
    for deduplication until ingestion time is ``allowed_lateness`` past that day. Readings that arrive after that
    cannot be deduplicated and go to the ``overdue`` index.
    """
    empty_readings = _with_day_received(empty_table(spark, "readings"))
    is_timely = coalesce(
        F.abs(delay_micros()) <= duration_micros(tolerance), lit(False)
    )
    retention = allowed_lateness + timedelta(days=1)

    def aggregate_by_window(df: DataFrame) -> DataFrame:
        start = floor_micros(col("ts"), length)
        stats = df.groupBy("name", from_epoch_micros(start).alias("window_start")).agg(
            *temperature_statistics()
        )
        return stats.withColumn(
            WINDOW_SLOT, floor(epoch_micros(col("window_start")) / 1e6)
        )

    def has_expired(day: str, days: set[str]) -> bool:
        return date.fromisoformat(max(days)) - date.fromisoformat(day) >= retention

    store = IndexStore(spark, output)
    measurement_columns = ["id", "name", "ts", "temperature", "day"]
    columns = {
        RECENT_READINGS: measurement_columns,
        UNTIMELY: empty_readings.columns,
        OVERDUE: empty_readings.columns,
    }
    declare_indices(store, empty_readings, columns)
    store.create(WINDOWS, aggregate_by_window(empty_readings).schema)

    def process_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        retained_days = store.partitions(RECENT_READINGS)
        age = lit(max(retained_days, default=None)).cast("date") - col("day")
        target_index = (
            when(~is_timely, UNTIMELY)
            .when(age >= retention, OVERDUE)
            .otherwise(RECENT_READINGS)
        )
        readings = _with_day_received(batch_df.filter(~is_timely | is_measurement()))
        staged = stage_new_rows(store, readings, "id", "day", target_index, columns)
        updated_windows = stage_upsert(
            store,
            WINDOWS,
            aggregate_by_window(store.read_staged(staged[RECENT_READINGS])),
            WINDOW_SLOT,
            _merge_windows,
        )
        days = retained_days | staged[RECENT_READINGS].partitions
        expired = store.stage_removal(
            RECENT_READINGS, {day for day in retained_days if has_expired(day, days)}
        )
        store.publish(
            append=staged.values(),
            replace=[updated_windows, expired],
            write_id=write_id,
        )
        if staged[OVERDUE].rows:
            logger.warning(
                "%d readings came too far out of order; see the index %s",
                staged[OVERDUE].rows,
                OVERDUE,
            )

    return start_typed_job(
        source, "readings", store, progress, process_batch, every, strict
    )


def raise_sensor_alerts(
    spark: SparkSession,
    source: str,
    registry: str,
    output: str,
    progress: str,
    every: str | None = None,
    *,
    strict: bool = False,
) -> StreamingQuery:
    """Append each reading that violates its device's limits to the alert index once, even if late or duplicated.

    Readings from unregistered devices are quarantined. The registry is reloaded for each batch.
    """
    empty_readings = _with_day_received(empty_table(spark, "readings"))

    def find_violations(batch_df: DataFrame) -> DataFrame:
        enriched = with_limits(
            _with_day_received(batch_df),
            read_with_table_schema(spark, registry, "devices"),
        )
        return enriched.filter(~col("registered") | isnotnull("side"))

    columns = {
        ALERTS: [
            "id",
            "name",
            "model",
            "side",
            "temperature",
            "ts",
            "received_at",
            "day",
        ],
        QUARANTINE: empty_readings.columns,
    }
    target_index = when(col("registered"), ALERTS).otherwise(QUARANTINE)
    store = IndexStore(spark, output)
    declare_indices(store, find_violations(empty_readings), columns)

    def process_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        staged = stage_new_rows(
            store, find_violations(batch_df), "id", "day", target_index, columns
        )
        store.publish(append=staged.values(), write_id=write_id)

    return start_typed_job(
        source, "readings", store, progress, process_batch, every, strict
    )


def upsert_latest_readings(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    every: str | None = None,
    *,
    strict: bool = False,
) -> StreamingQuery:
    """Maintain each device's latest reading by event time, regardless of arrival order.

    Readings with an event time after their ingestion time are ignored, as they would mask valid readings until that
    time is reached. Each batch upserts by appending one row per device, and `read_latest` deduplicates on read.
    """

    def get_latest_valid_readings(batch_df: DataFrame) -> DataFrame:
        valid_readings = batch_df.filter(
            isnotnull("name") & (col("ts") <= col("received_at"))
        )
        return _latest_per_device(
            valid_readings.select("name", "id", "ts", "temperature", "location.*")
        )

    store = IndexStore(spark, output)
    store.create(
        LATEST_READINGS,
        get_latest_valid_readings(empty_table(spark, "readings")).schema,
    )

    def process_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        store.publish(
            append=[store.stage(LATEST_READINGS, get_latest_valid_readings(batch_df))],
            write_id=write_id,
        )
        compact_if_needed(store, LATEST_READINGS, _latest_per_device)

    return start_typed_job(
        source, "readings", store, progress, process_batch, every, strict
    )


def read_latest(store: IndexStore) -> DataFrame:
    """Return each device's latest reading as ``(name, id, ts, temperature, lat, lon)``."""
    return _latest_per_device(store.read(LATEST_READINGS))


def detect_silences(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    every: str | None = None,
    *,
    pause: timedelta = timedelta(hours=6),
    strict: bool = False,
) -> StreamingQuery:
    """Record the start and end of each silence: a gap longer than ``pause`` with no data received from a device.

    The latest ingestion time across all devices is used as the current time, so replays and live runs produce the same
    results. An out-of-order reading shortens, splits or retracts the gap it falls in. Each batch appends only its own
    devices' activity and the gaps that changed.
    """

    def merge_activity(spans: DataFrame) -> DataFrame:
        return merge_spans(spans, "name", pause)

    def build_activity_spans(batch_df: DataFrame) -> DataFrame:
        # Include readings with a null device name, since they also advance the latest ingestion time.
        return merge_activity(
            aggregate_slot_spans(batch_df, "name", "received_at", pause)
        )

    store = IndexStore(spark, output)
    empty_activity = build_activity_spans(empty_table(spark, "readings"))
    store.create(ACTIVITY, empty_activity.schema)
    store.create(
        SILENCES, as_changes(_find_silences(empty_activity, pause, now=0)).schema
    )

    def process_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        new_activity = store.stage(ACTIVITY, build_activity_spans(batch_df))
        changes = _compute_silence_changes(
            store, store.read_staged(new_activity), pause
        )
        store.publish(
            append=[new_activity, store.stage(SILENCES, changes)], write_id=write_id
        )
        compact_if_needed(store, ACTIVITY, merge_activity)
        compact_if_needed(store, SILENCES, net_changes)

    return start_typed_job(
        source, "readings", store, progress, process_batch, every, strict
    )


def read_silences(store: IndexStore) -> DataFrame:
    """Return all reporting gaps as ``(name, silent_from, resumed_at)``. Ongoing gaps have a null ``resumed_at``."""
    return present_rows(store.read(SILENCES))


def _merge_windows(stored: DataFrame, new: DataFrame) -> DataFrame:
    weighted_mean = mean(
        col("mean_temperature"), lambda value: F.sum(value * col("n")) / F.sum("n")
    )
    grouped = stored.unionByName(new).groupBy("name", "window_start", WINDOW_SLOT)
    return grouped.agg(
        F.sum("n").alias("n"),
        F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"),
        weighted_mean.alias("mean_temperature"),
    )


def _latest_per_device(readings: DataFrame) -> DataFrame:
    return latest_per_key(readings, ["name"], ["ts", "id"])


def _compute_silence_changes(
    store: IndexStore, new_activity: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Recompute the gaps for devices that reported or timed out since the last batch, and return the changes."""
    stored = store.read(ACTIVITY)
    ended_at = epoch_micros(col("ended_at"))
    activity = stored.withColumn("is_new", lit(False)).unionByName(
        new_activity.withColumn("is_new", lit(True))
    )
    previous_time, now = activity.agg(
        F.max(when(~col("is_new"), ended_at)), F.max(ended_at)
    ).first()
    affected = activity.filter(
        col("is_new")
        | (ended_at + duration_micros(max_gap)).between(previous_time, now)
    )
    devices = materialize(affected.select("name").dropna().distinct())
    old_silences = present_rows(store.read(SILENCES).join(devices, "name", "left_semi"))
    return changes_between(
        old_silences,
        _find_silences(activity.join(devices, "name", "left_semi"), max_gap, now),
    )


def _find_silences(
    activity: DataFrame, max_gap: timedelta, now: int | None
) -> DataFrame:
    resumed_at = (
        lead("started_at")
        .over(Window.partitionBy("name").orderBy("started_at"))
        .alias("resumed_at")
    )
    gaps = merge_spans(activity, "name", max_gap).select(
        "name", col("ended_at").alias("silent_from"), resumed_at
    )
    return gaps.filter(
        epoch_micros(col("silent_from")) + duration_micros(max_gap) < lit(now)
    )


def _with_day_received(readings: DataFrame) -> DataFrame:
    return readings.withColumn("day", truncate_to_day(col("received_at")))
