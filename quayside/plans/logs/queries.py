"""Log queries over a data directory: ``app_logs`` holds raw lines from the log collector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.facets import frequent_values
from quayside.plans.logs import centralize, performance, troubleshooting
from quayside.sources.store import create_scratch_store
from quayside.sources.tables import read_table, table_path

# CTE that adds the normalized severity and validated latency to each line.
LOG_LINES_SQL = """
logs AS (
    SELECT *, coalesce(upper(trim(severity, ' ')), '') AS capitals, capitals IN ('ERROR', 'FATAL') AS is_error,
           CASE capitals WHEN '' THEN 'UNKNOWN' WHEN 'WARNING' THEN 'WARN' ELSE capitals END AS level,
           CASE WHEN isfinite(latency_ms) AND latency_ms >= 0 THEN latency_ms END AS latency
    FROM app_logs
)
"""


def log_centralize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the logs into deduplicated daily indices and return a summary of each index."""
    store = create_scratch_store(spark, "logs")
    centralize.centralize_logs(spark, table_path(data_dir, "app_logs"), store.location)
    return centralize.index_overview(store)


LOG_CENTRALIZE_SQL = f"""
WITH {LOG_LINES_SQL},
merged AS (
    SELECT ts, level, min(log_id) AS log_id, count(*) - 1 AS copies FROM logs WHERE ts IS NOT NULL
    GROUP BY ts, host, service, severity, level, message, latency_ms, trace_id
)
SELECT strftime(ts, 'logs-%Y-%m-%d') AS index_name, level AS severity, count(*) AS lines,
       sum(copies)::BIGINT AS copies_dropped, min(log_id) AS first_log_id
FROM merged GROUP BY index_name, level
"""


def log_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log lines per day, service and severity."""
    return performance.severity_counts(read_table(spark, data_dir, "app_logs"))


LOG_SEVERITY_COUNTS_SQL = f"""
WITH {LOG_LINES_SQL}
SELECT ts::DATE AS day, service, level AS severity, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY ts::DATE, service) AS share
FROM logs GROUP BY ts::DATE, service, level
"""


def log_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles per service."""
    return performance.service_latency(read_table(spark, data_dir, "app_logs"))


LOG_LATENCY_SQL = f"""
WITH {LOG_LINES_SQL}
SELECT service, count(*) AS n, quantile_cont(latency, 0.5) AS p50, quantile_cont(latency, 0.95) AS p95,
       quantile_cont(latency, 0.99) AS p99, max(latency) AS max_ms
FROM logs WHERE latency IS NOT NULL GROUP BY service
"""


def log_latency_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily latency percentiles per service, with a rank error of at most 0.1%."""
    return performance.daily_latency(read_table(spark, data_dir, "app_logs"))


def log_endpoint_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, server errors and latency per endpoint from the request log lines."""
    return performance.endpoint_performance(read_table(spark, data_dir, "app_logs"))


LOG_ENDPOINT_PERFORMANCE_SQL = rf"""
WITH {LOG_LINES_SQL},
requests AS (
    SELECT string_split(message, ' ') AS parts, string_split(split_part(parts[2], '?', 1), '/') AS segments, latency
    FROM logs WHERE regexp_full_match(message, '[A-Z]+ /[^\s\v\pZ\x85]* \d\d\d')
)
SELECT parts[1] AS method,
       array_to_string([if(regexp_full_match(s, '\d+'), ':id', s) FOR s IN segments], '/') AS endpoint,
       count(*) AS requests, count(*) FILTER (parts[3] LIKE '5%') AS server_errors, avg(latency) AS mean_ms,
       max(latency) AS max_ms
FROM requests GROUP BY method, endpoint
"""


def terms_facet_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that make up at least 0.2% of all lines, with counts accurate to within 0.04% of the total."""
    return frequent_values(
        read_table(spark, data_dir, "app_logs"),
        "message",
        min_share=0.002,
        max_error=0.0004,
    )


def log_error_search(
    spark: SparkSession, data_dir: str, query: str = "timeout"
) -> DataFrame:
    """Return the 100 most recent errors matching ``query``."""
    return troubleshooting.search_errors(read_table(spark, data_dir, "app_logs"), query)


LOG_ERROR_SEARCH_SQL = rf"""
WITH {LOG_LINES_SQL}
SELECT row_number() OVER (ORDER BY ts DESC, log_id DESC)::INTEGER AS rank, log_id, ts, host, service, message,
       count(*) OVER () AS total_hits
FROM logs WHERE is_error AND list_contains(regexp_extract_all(lower(message), '[\pL\pN]+'), 'timeout')
QUALIFY rank <= 100
"""


def log_error_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines logged by the same host in the 30 seconds before each error."""
    return troubleshooting.error_context(read_table(spark, data_dir, "app_logs"))


LOG_ERROR_CONTEXT_SQL = f"""
WITH {LOG_LINES_SQL}
SELECT e.log_id AS error_id, c.log_id, c.ts, c.severity, epoch_us(e.ts) - epoch_us(c.ts) AS micros_before
FROM logs e JOIN logs c ON c.host = e.host AND c.ts BETWEEN e.ts - INTERVAL 30 SECONDS AND e.ts
WHERE e.is_error AND (c.ts < e.ts OR c.log_id < e.log_id)
"""


def log_failed_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the trace of each failed request across services."""
    return troubleshooting.failed_traces(read_table(spark, data_dir, "app_logs"))


LOG_FAILED_TRACES_SQL = f"""
WITH {LOG_LINES_SQL}
SELECT trace_id, count(*) AS lines, count(*) FILTER (is_error) AS errors, count(DISTINCT service) AS services,
       epoch_us(max(ts)) - epoch_us(min(ts)) AS duration_micros,
       first(log_id ORDER BY ts, log_id) FILTER (is_error) AS first_error_id,
       first(service ORDER BY ts, log_id) FILTER (is_error) AS first_error_service
FROM logs WHERE ts IS NOT NULL AND trace_id <> '' GROUP BY trace_id HAVING errors > 0
"""


def log_error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group errors by signature: the first line of the message with numbers masked."""
    return troubleshooting.error_signatures(read_table(spark, data_dir, "app_logs"))


LOG_ERROR_SIGNATURES_SQL = f"""
WITH {LOG_LINES_SQL}
SELECT regexp_replace(trim(string_split(message, chr(10))[1], ' '), '[0-9]+', '#', 'g') AS signature,
       count(*) AS errors, count(DISTINCT host) AS hosts, min(ts) AS first_seen, max(ts) AS last_seen,
       min(log_id) AS example_id
FROM logs WHERE is_error GROUP BY signature
"""


def log_pattern_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine message templates from all logs and flag those that are rare or new."""
    return troubleshooting.discover_patterns(read_table(spark, data_dir, "app_logs"))
