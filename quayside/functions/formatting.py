"""Formatting helpers for human-readable reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import format_number, lit, replace


def with_thousands(number: Column) -> Column:
    """Format as an integer with commas as thousands separators."""
    return format_number(number, 0)


def with_two_decimals(number: Column) -> Column:
    """Format with two decimals and no thousands separators. Rounds half to even, unlike ``%.2f`` in the JVM."""
    return replace(format_number(number, 2), lit(","), lit(""))
