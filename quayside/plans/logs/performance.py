"""Service volume and latency metrics. Redelivered log lines are not deduplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    regexp_replace,
    split,
    substring_index,
    when,
)

from quayside.functions.times import truncate_to_day
from quayside.operators.joins import with_share
from quayside.operators.percentiles import approximate_percentiles, exact_percentiles
from quayside.plans.logs.severity import normalize_severity

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Matches an HTTP method, request target and status code, such as "GET /v1/basket/42?page=2 200".
REQUEST_PATTERN = r"\A[A-Z]+ /\P{IsWhite_Space}* [0-9]{3}\z"
NUMERIC_SEGMENT_PATTERN = r"/[0-9]+(?=/|\z)"


def severity_counts(logs: DataFrame) -> DataFrame:
    """Count lines per day, service and severity, with each severity's ``share`` of the service's daily total."""
    raw_counts = logs.groupBy(
        truncate_to_day(col("ts")).alias("day"), "service", "severity"
    ).agg(count("*").alias("n"))
    grouped = raw_counts.groupBy(
        "day", "service", normalize_severity(col("severity")).alias("severity")
    )
    return with_share(grouped.agg(F.sum("n").alias("n")), ["day", "service"], "n")


def service_latency(logs: DataFrame) -> DataFrame:
    """Compute exact latency percentiles and maximum latency per service."""
    return exact_percentiles(
        logs.filter(_has_valid_latency()),
        "service",
        "latency_ms",
        {**PERCENTILES, "max_ms": 1.0},
    )


def daily_latency(logs: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute approximate latency percentiles per service and day in a single pass."""
    valid_logs = logs.filter(_has_valid_latency() & isnotnull("ts")).withColumn(
        "day", truncate_to_day(col("ts"))
    )
    return approximate_percentiles(
        valid_logs, ["service", "day"], "latency_ms", PERCENTILES, rank_error
    )


def endpoint_performance(logs: DataFrame) -> DataFrame:
    """Aggregate requests, server errors and latency per method and path, normalizing numeric segments to ``:id``."""
    requests = logs.filter(col("message").rlike(REQUEST_PATTERN)).withColumn(
        "parts", split("message", " ")
    )
    method, target, status = (col("parts")[i] for i in range(3))
    endpoint = regexp_replace(
        substring_index(target, "?", 1), NUMERIC_SEGMENT_PATTERN, "/:id"
    )
    latency = when(_has_valid_latency(), col("latency_ms"))
    return requests.groupBy(method.alias("method"), endpoint.alias("endpoint")).agg(
        count("*").alias("requests"),
        count_if(status.startswith("5")).alias("server_errors"),
        avg(latency).alias("mean_ms"),
        F.max(latency).alias("max_ms"),
    )


def _has_valid_latency() -> Column:
    return (col("latency_ms") >= 0) & (col("latency_ms") < float("inf"))
