"""Per-device statistics and time series.

Each reading has two timestamps: ``ts`` (device event time) and ``received_at`` (gateway ingestion time).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    isnotnull,
    lead,
    lit,
    regr_slope,
    sequence,
    struct,
    when,
)

from quayside.functions.numbers import is_finite, mean, overflow_safe_aggregate
from quayside.functions.times import (
    floor_micros,
    from_epoch_micros,
    duration_micros,
    micros_between,
)
from quayside.operators.copies import deduplicate_by_key
from quayside.operators.joins import scalar_aggregate

# Device-to-gateway clock skew above this limit means the device clock was reset, so its timestamps are invalid.
MAX_CLOCK_ERROR = timedelta(days=7)


def delay_micros() -> Column:
    """Return the ingestion delay in microseconds, which is negative if the device clock runs ahead."""
    return micros_between(col("ts"), col("received_at"))


def is_measurement() -> Column:
    """Check whether a reading has a device name and a finite temperature."""
    return isnotnull("name") & is_finite(col("temperature"))


def get_valid_measurements(readings: DataFrame) -> DataFrame:
    """Return ``(id, name, ts, temperature)`` for valid measurements, deduplicated by ``id``."""
    return deduplicate_by_key(
        readings.filter(is_measurement()).select("id", "name", "ts", "temperature"),
        "id",
    )


def filter_valid_timestamps(readings: DataFrame) -> DataFrame:
    """Keep readings whose event time is within ``MAX_CLOCK_ERROR`` of their ingestion time."""
    return readings.filter(F.abs(delay_micros()) <= duration_micros(MAX_CLOCK_ERROR))


def temperature_statistics() -> list[Column]:
    """Return aggregate expressions for the reading count and the min, max and mean temperature."""
    return [
        count("*").alias("n"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        mean(col("temperature")).alias("mean_temperature"),
    ]


def device_summaries(readings: DataFrame) -> DataFrame:
    """Return each device's temperature statistics and its latest measurement by event time."""
    latest = F.max(when(isnotnull("ts"), struct("ts", "id", "temperature")))
    by_device = get_valid_measurements(readings).groupBy("name")
    return by_device.agg(
        *temperature_statistics(),
        latest["temperature"].alias("latest_temperature"),
        latest["ts"].alias("latest_ts"),
    )


def delivery_audit(
    readings: DataFrame, late_after: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Report duplicate, late, future-dated and null-timestamp readings per device, to help choose watermarks."""
    deduplicated = readings.groupBy("id", "name").agg(
        count("*").alias("copies"), first(delay_micros()).alias("delay")
    )
    delay = col("delay")
    return deduplicated.groupBy("name").agg(
        F.sum("copies").alias("deliveries"),
        count("*").alias("readings"),
        count_if(delay.isNull()).alias("untimed"),
        count_if(delay > duration_micros(late_after)).alias("late"),
        count_if(delay < 0).alias("ahead"),
        (F.max(delay) / 1e6).alias("max_delay_seconds"),
    )


def resample(
    readings: DataFrame, interval: timedelta = timedelta(hours=1), window_size: int = 6
) -> DataFrame:
    """Compute each device's mean temperature per ``bucket`` and a ``moving`` average over ``window_size`` buckets.

    Empty buckets between a device's first and last reading are included. Readings are pre-aggregated, so the window
    functions process one row per bucket regardless of how often a device reports.
    """
    by_bucket = get_valid_measurements(filter_valid_timestamps(readings)).groupBy(
        "name", floor_micros(col("ts"), interval).alias("start")
    )
    buckets = by_bucket.agg(
        count("*").alias("n"), mean(col("temperature")).alias("mean")
    )

    device_window = Window.partitionBy("name")
    last_slot = coalesce(
        lead("start").over(device_window.orderBy("start")) - duration_micros(interval),
        "start",
    )
    slots = explode(sequence("start", "before_next", lit(duration_micros(interval))))
    has_readings = col("slot") == col("start")
    gap_filled = (
        buckets.withColumn("before_next", last_slot)
        .withColumn("slot", slots)
        .select(
            "name",
            from_epoch_micros(col("slot")).alias("bucket"),
            when(has_readings, col("n")).otherwise(0).alias("n"),
            when(has_readings, col("mean")).alias("mean"),
        )
    )
    moving_window = device_window.orderBy("bucket").rowsBetween(1 - window_size, 0)
    return gap_filled.withColumn(
        "moving", mean(col("mean"), lambda value: avg(value).over(moving_window))
    )


def compute_temperature_drift(readings: DataFrame) -> DataFrame:
    """Compute the least-squares slope of each device's temperature, in degrees per day."""
    # Measure time relative to a timestamp in the data to preserve microsecond precision in the running means.
    elapsed = micros_between(
        scalar_aggregate(readings, F.max("received_at")), col("ts")
    ).cast("double")
    slope_per_microsecond = overflow_safe_aggregate(
        lambda value: regr_slope(value, "elapsed"), col("temperature")
    )
    slope = (
        when(F.min("ts") == F.max("ts"), None)
        .when(F.min("temperature") == F.max("temperature"), 0.0)
        .otherwise(slope_per_microsecond * duration_micros(timedelta(days=1)))
    )
    by_device = (
        get_valid_measurements(filter_valid_timestamps(readings))
        .withColumn("elapsed", elapsed)
        .groupBy("name")
    )
    return by_device.agg(
        count("*").alias("n"),
        mean(col("temperature")).alias("mean_temperature"),
        slope.alias("slope_per_day"),
    )
