"""Sensor telemetry: device statistics, alerts, forecasts and maps."""
