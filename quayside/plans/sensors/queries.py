"""Sensor queries over a data directory with the tables ``readings`` (telemetry) and ``devices`` (device registry)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.sensors import alerts, forecast, maps, telemetry
from quayside.sources.store import create_scratch_store
from quayside.sources.tables import read_table

# CTEs shared by the queries: the deduplicated readings and filtered subsets of them.
READINGS_SQL = """
once AS (SELECT DISTINCT id, name, temperature, ts, received_at, location.lat, location.lon FROM readings),
measured AS (FROM once WHERE name IS NOT NULL AND isfinite(temperature)),
well_timed AS (FROM measured WHERE ts BETWEEN received_at - INTERVAL 7 DAYS AND received_at + INTERVAL 7 DAYS),
judged AS (
    SELECT *, CASE WHEN isfinite(low_limit) AND temperature < low_limit THEN 'low'
                   WHEN isfinite(high_limit) AND temperature > high_limit THEN 'high' END AS side
    FROM measured JOIN devices USING (name)
),
located AS (
    SELECT *, floor(lat / 0.5)::INTEGER AS lat_cell, floor(lon / 0.5)::INTEGER AS lon_cell
    FROM once WHERE abs(lat) <= 90 AND abs(lon) <= 180
)
"""


def device_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature statistics and the latest measurement for each device."""
    return telemetry.device_summaries(read_table(spark, data_dir, "readings"))


DEVICE_SUMMARY_SQL = f"""
WITH {READINGS_SQL}
SELECT name, count(*) AS n, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS mean_temperature,
       last(temperature ORDER BY ts, id) FILTER (ts IS NOT NULL) AS latest_temperature, max(ts) AS latest_ts
FROM measured GROUP BY name
"""


def reading_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate deliveries, late arrivals and clock errors for each device."""
    return telemetry.delivery_audit(read_table(spark, data_dir, "readings"))


READING_DELIVERY_AUDIT_SQL = """
SELECT name, count(*) AS deliveries, count(DISTINCT id) AS readings, count(DISTINCT id) FILTER (ts IS NULL) AS untimed,
       count(DISTINCT id) FILTER (received_at > ts + INTERVAL 1 HOUR) AS late,
       count(DISTINCT id) FILTER (received_at < ts) AS ahead,
       max(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS max_delay_seconds
FROM readings GROUP BY name
"""


def time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each device's temperature to hourly buckets, including empty ones, with a six-hour moving average."""
    return telemetry.resample(read_table(spark, data_dir, "readings"))


TIME_SERIES_SQL = f"""
WITH {READINGS_SQL},
hourly AS (
    SELECT name, date_trunc('hour', ts) AS bucket, count(*) AS n, avg(temperature) AS mean FROM well_timed GROUP BY ALL
),
hours AS (
    SELECT name, unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 HOUR)) AS bucket FROM hourly GROUP BY name
)
SELECT name, bucket, coalesce(n, 0) AS n, mean,
       avg(mean) OVER (PARTITION BY name ORDER BY bucket ROWS 5 PRECEDING) AS moving
FROM hours LEFT JOIN hourly USING (name, bucket)
"""


def device_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's linear temperature trend to detect sensor drift."""
    return telemetry.compute_temperature_drift(read_table(spark, data_dir, "readings"))


DEVICE_DRIFT_SQL = f"""
WITH {READINGS_SQL}
SELECT name, count(*) AS n, avg(temperature) AS mean_temperature,
       CASE WHEN min(ts) < max(ts) THEN regr_slope(temperature, elapsed) * 86400e6 END AS slope_per_day
FROM (SELECT *, epoch_us(ts) - epoch_us(min(ts) OVER (PARTITION BY name)) AS elapsed FROM well_timed) GROUP BY name
"""


def temperature_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 3, 7)
) -> DataFrame:
    """Fit each device's daily seasonality on readings before ``cutoff`` and forecast the later readings."""
    return forecast.backtest(
        read_table(spark, data_dir, "readings"),
        cutoff,
        create_scratch_store(spark, "forecast"),
    )


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings outside their device's temperature limits."""
    return alerts.threshold_alerts(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "devices")
    )


THRESHOLD_ALERTS_SQL = f"""
WITH {READINGS_SQL}
SELECT id, name, ts, temperature, side, abs(temperature - if(side = 'low', low_limit, high_limit)) AS excess
FROM judged WHERE side IS NOT NULL
"""


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive out-of-limit readings into episodes, so each incident produces a single alert."""
    return alerts.find_alert_episodes(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "devices")
    )


ALERT_EPISODES_SQL = f"""
WITH {READINGS_SQL},
runs AS (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY ts, id)
              - row_number() OVER (PARTITION BY name, side ORDER BY ts, id) AS run
    FROM judged WHERE ts IS NOT NULL
)
SELECT first(id ORDER BY ts, id) AS first_id, name, side, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n,
       if(side = 'low', min(temperature), max(temperature)) AS peak
FROM runs WHERE side IS NOT NULL GROUP BY name, side, run
"""


def geo_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings into a heat map of half-degree grid cells."""
    return maps.heat_map(read_table(spark, data_dir, "readings"))


GEO_GRID_SQL = f"""
WITH {READINGS_SQL}
SELECT lat_cell, lon_cell, count(*) AS n, count(DISTINCT name) AS devices,
       avg(temperature) FILTER (isfinite(temperature)) AS mean_temperature
FROM located GROUP BY lat_cell, lon_cell
"""


def geo_radius_search(
    spark: SparkSession,
    data_dir: str,
    lat: float = 12.4,
    lon: float = 34.6,
    radius_km: float = 50.0,
) -> DataFrame:
    """Find devices whose last known position is within a given radius of a point."""
    return maps.find_nearby_devices(
        read_table(spark, data_dir, "readings"), lat, lon, radius_km
    )


GEO_RADIUS_SEARCH_SQL = f"""
WITH {READINGS_SQL}
SELECT name, ts, lat, lon,
       2 * 6371 * asin(sqrt(least(1, sin(radians(lat - 12.4) / 2) ** 2
           + cos(radians(lat)) * cos(radians(12.4)) * sin(radians(lon - 34.6) / 2) ** 2))) AS distance_km
FROM located WHERE name IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name ORDER BY ts DESC, id DESC) = 1 AND distance_km <= 50
"""


def geo_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster grid cells that contain multiple devices into contiguous areas."""
    return maps.find_hotspots(read_table(spark, data_dir, "readings"))


GEO_HOTSPOTS_SQL = f"""
WITH RECURSIVE dense AS (SELECT lat_cell, lon_cell, n FROM ({GEO_GRID_SQL}) WHERE devices >= 2),
reached(lat_cell, lon_cell, n, origin) AS (
    SELECT *, [lat_cell, lon_cell] FROM dense
    UNION
    SELECT d.*, origin
    FROM reached r JOIN dense d ON abs(r.lat_cell - d.lat_cell) <= 1 AND abs(r.lon_cell - d.lon_cell) <= 1
)
SELECT lat_cell, lon_cell, area[1] AS area_lat_cell, area[2] AS area_lon_cell,
       count(*) OVER (PARTITION BY area) AS area_cells, sum(n) OVER (PARTITION BY area)::BIGINT AS area_readings
FROM (SELECT lat_cell, lon_cell, n, min(origin) AS area FROM reached GROUP BY ALL)
"""
