"""Arithmetic on ``timestamp_ntz`` values interpreted as UTC.

``date_trunc``, ``unix_micros`` and ``timestampdiff`` convert these values through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    expr,
    left,
    length,
    lit,
    pmod,
    rtrim,
    substr,
    timestamp_add,
    trunc,
    unix_micros,
    when,
)

EPOCH = datetime(1970, 1, 1)

# yyyy[-MM[-dd[THH[:mm[:ss[.fraction]]][Z|±HH:mm]]]]
ISO_PATTERN = (
    r"\A(?!0000)[0-9]{4}(?:-[0-9]{2}(?:-[0-9]{2}"
    r"(?:T(?:[01][0-9]|2[0-3])(?::[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?)?"
    r"(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])?)?)?)?\z"
)
EPOCH_MILLIS_PATTERN = r"\A-?[0-9]{1,13}\z"

_ISO_PADDING_TEMPLATE = "0001-01-01T00:00:00"


def duration_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def time_literal(timestamp: datetime) -> Column:
    """Convert a naive ``datetime`` to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return call_function("div", end - start, expr("INTERVAL '0.000001' SECOND"))


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(time_literal(EPOCH), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of `epoch_micros`."""
    return timestamp_add("MICROSECOND", micros, time_literal(EPOCH))


def add_duration(timestamp: Column, duration: timedelta) -> Column:
    """Add ``duration``, which may be negative, to a timestamp."""
    return timestamp_add("MICROSECOND", lit(duration_micros(duration)), timestamp)


def floor_micros(timestamp: Column, interval: timedelta) -> Column:
    """Floor ``timestamp`` to an epoch-aligned multiple of ``interval``, returning epoch microseconds."""
    micros = epoch_micros(timestamp)
    return micros - pmod(micros, lit(duration_micros(interval)))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware ``timestamp`` to ``timestamp_ntz`` in UTC."""
    return from_epoch_micros(unix_micros(timestamp))


def truncate_to_day(timestamp: Column) -> Column:
    """Return the timestamp's calendar date."""
    return timestamp.cast("date")


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return trunc(truncate_to_day(timestamp), "month")


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 date with optional time and offset to UTC. Return null for malformed or nonexistent dates."""
    # In a string that matches ISO_PATTERN, a UTC offset can only be the last six characters.
    sign = text.substr(-6, 1)
    hours = text.substr(-5, 2)
    colon = text.substr(-3, 1)
    minutes = text.substr(-2, 2)
    has_offset = sign.isin("+", "-") & (colon == ":")
    offset_minutes = when(sign == "+", 1).otherwise(-1) * (
        hours.try_cast("int") * 60 + minutes.try_cast("int")
    )
    local_text = when(has_offset, left(text, length(text) - 6)).otherwise(
        rtrim(text, lit("Z"))
    )
    local_ts = concat(
        local_text, substr(lit(_ISO_PADDING_TEMPLATE), length(local_text) + 1)
    ).try_cast("timestamp_ntz")
    utc_ts = timestamp_add(
        "MINUTE", when(has_offset, -offset_minutes).otherwise(0), local_ts
    )
    return when(text.rlike(ISO_PATTERN), utc_ts)


def parse_epoch_millis(text: Column) -> Column:
    """Parse integer epoch milliseconds as a timestamp. Return null for any other input."""
    return when(
        text.rlike(EPOCH_MILLIS_PATTERN), from_epoch_micros(text.cast("bigint") * 1000)
    )


def parse_time(text: Column) -> Column:
    """Parse ISO 8601 or epoch milliseconds. ISO takes precedence, so ``2024`` is read as a year."""
    return coalesce(parse_iso_time(text), parse_epoch_millis(text))
