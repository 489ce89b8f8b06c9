"""Alerts for readings that violate the temperature limits in the device registry."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, min_by, when

from quayside.functions.numbers import finite_or_null
from quayside.operators.copies import deduplicate_by_key
from quayside.operators.ranking import with_running_totals, with_windowed_totals
from quayside.operators.skew import transform_with_skew_handling
from quayside.plans.sensors.telemetry import get_valid_measurements

LOW = "low"
HIGH = "high"


def with_limits(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Left join the device registry, adding a ``registered`` flag and the ``side`` of the violated limit, if any.

    Non-finite temperatures and limits are ignored. If a device's limits are swapped, the low limit takes precedence.
    """
    temperature, low, high = (
        finite_or_null(col(name)) for name in ("temperature", "low_limit", "high_limit")
    )
    joined = readings.join(devices.withColumn("registered", lit(True)), "name", "left")
    return joined.withColumns(
        {
            "registered": isnotnull("registered"),
            "side": when(temperature < low, LOW).when(temperature > high, HIGH),
        }
    )


def threshold_alerts(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Return each reading outside its device's limits, with its ``excess`` beyond the limit."""
    temperature = col("temperature")
    excess = when(col("side") == LOW, col("low_limit") - temperature).otherwise(
        temperature - col("high_limit")
    )
    alerts = with_limits(readings, devices).filter(isnotnull("side"))
    return deduplicate_by_key(
        alerts.select(
            "id", "name", "ts", "temperature", "side", excess.alias("excess")
        ),
        "id",
    )


def find_alert_episodes(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Return one row per episode: a run of consecutive measurements from a device that violate the same limit."""
    return transform_with_skew_handling(
        readings,
        "name",
        ordinary=lambda df: _build_episodes(df, devices, with_windowed_totals),
        hot=lambda df: _build_episodes(df, devices, with_running_totals),
    )


def alerts_per_device(alerts: DataFrame) -> DataFrame:
    """Aggregate stored alerts by device and side."""
    return alerts.groupBy("name", "side", "model").agg(
        count("*").alias("alerts"),
        _extreme_temperature().alias("worst"),
        F.min("received_at").alias("first_received_at"),
    )


def _build_episodes(
    readings: DataFrame, devices: DataFrame, with_totals: Callable[..., DataFrame]
) -> DataFrame:
    """Group consecutive violations into episodes (gaps and islands).

    Two readings on the same side share an episode if and only if the running count of readings not on that side is
    the same for both.
    """
    measurements = with_limits(
        get_valid_measurements(readings.filter(isnotnull("ts"))), devices
    ).filter("registered")
    gap_flags = {
        f"not_{side}": (~col("side").eqNullSafe(side)).cast("int")
        for side in (LOW, HIGH)
    }
    running_counts = with_totals(
        measurements.select("id", "name", "ts", "temperature", "side"),
        ["name"],
        ["ts", "id"],
        place=lit(1),
        **gap_flags,
    )
    episode_key = (
        when(col("side") == LOW, col("not_low")).otherwise(col("not_high")).alias("run")
    )
    episodes = running_counts.filter(isnotnull("side")).groupBy(
        "name", "side", episode_key
    )
    return episodes.agg(
        min_by("id", "place").alias("first_id"),
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        count("*").alias("n"),
        _extreme_temperature().alias("peak"),
    ).select("first_id", "name", "side", "started_at", "ended_at", "n", "peak")


def _extreme_temperature() -> Column:
    return when(col("side") == LOW, F.min("temperature")).otherwise(
        F.max("temperature")
    )
