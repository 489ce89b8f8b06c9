"""Helpers for log severities, which applications emit with inconsistent case and whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, trim, upper, when

ERROR_SEVERITIES = ("ERROR", "FATAL")


def normalize_severity(raw_severity: Column) -> Column:
    """Trim and uppercase the severity, mapping WARNING to WARN and null or blank values to UNKNOWN."""
    severity = coalesce(upper(trim(raw_severity)), lit(""))
    return (
        when(severity == "", "UNKNOWN")
        .when(severity == "WARNING", "WARN")
        .otherwise(severity)
    )


def is_error() -> Column:
    """Return whether a line has an error severity, or null if its severity is null."""
    return upper(trim("severity")).isin(*ERROR_SEVERITIES)
