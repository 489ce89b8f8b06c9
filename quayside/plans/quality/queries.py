"""Data-quality queries over a directory of tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quayside.operators import expectations
from quayside.operators.summaries import histogram
from quayside.plans.quality import load_runs
from quayside.sources.tables import read_table

REQUIRED_COLUMNS = {
    "tallies": ["state", "color", "count"],
    "readings": ["name", "temperature", "ts", "location"],
}


def expect_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column of ``tallies`` and ``readings``."""
    reports = [
        expectations.expect_not_null(
            read_table(spark, data_dir, table), columns
        ).select(lit(table).alias("table_name"), "*")
        for table, columns in REQUIRED_COLUMNS.items()
    ]
    return reduce(DataFrame.union, reports)


EXPECT_NOT_NULL_SQL = """
WITH counted AS (
    SELECT 'tallies' AS table_name, unnest(['state', 'color', 'count']) AS column_name, count(*) AS checked,
           unnest([count(state), count(color), count("count")]) AS filled
    FROM tallies
    UNION ALL
    SELECT 'readings', unnest(['name', 'temperature', 'ts', 'location']), count(*),
           unnest([count(name), count(temperature), count(ts), count(location)])
    FROM readings
)
SELECT table_name, column_name, checked, checked - filled AS null_rows, null_rows / nullif(checked, 0) AS null_share,
       null_rows = 0 AS passed
FROM counted
"""


def expect_in_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid state codes in the fact index, each with a suggested correction."""
    facts = read_table(spark, data_dir, "tallies")
    allowed_states = read_table(spark, data_dir, "state_codes")
    return expectations.expect_in_domain(facts, "state", allowed_states, "doc_id")


EXPECT_IN_DOMAIN_SQL = """
SELECT t.state, count(*) AS documents, min(doc_id) AS first_doc_id, s.state AS suggestion
FROM tallies t LEFT JOIN state_codes s ON s.state = upper(trim(t.state, ' '))
WHERE t.state IS NOT NULL AND t.state NOT IN (SELECT state FROM state_codes)
GROUP BY t.state, s.state
"""


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of ``count`` per color, with a bucket width of 10, to help spot outliers."""
    return histogram(read_table(spark, data_dir, "tallies"), "color", "count", width=10)


VALUE_DISTRIBUTION_SQL = """
SELECT color, floor("count" / 10)::BIGINT * 10 AS bucket_start, count(*) AS documents,
       count(*) / sum(count(*)) OVER (PARTITION BY color) AS share
FROM tallies GROUP BY color, bucket_start
"""


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for each attempt of each load run."""
    return load_runs.attempt_metrics(read_table(spark, data_dir, "load_log"))


LOAD_METRICS_SQL = """
WITH attempts AS (
    SELECT job_name, run_id, attempt, coalesce(sum(docs_ok), 0)::BIGINT AS ok,
           coalesce(sum(docs_rejected), 0)::BIGINT AS rejected,
           epoch_us(max(ended_at)) - epoch_us(min(started_at)) AS micros, bool_or(failed) AS failed
    FROM (SELECT DISTINCT * FROM load_log) GROUP BY job_name, run_id, attempt
)
SELECT job_name, run_id, attempt, ok AS documents_indexed, rejected AS documents_rejected, micros / 1e6 AS seconds,
       CASE WHEN micros > 0 THEN ok * 1e6 / micros END AS docs_per_second,
       CASE WHEN ok + rejected > 0 THEN rejected / (ok + rejected) END AS error_rate, failed
FROM attempts
"""


def load_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for loads with low throughput or a high error rate, and for jobs with repeated failures."""
    return load_runs.evaluate_alert_rules(read_table(spark, data_dir, "load_log"))


LOAD_ALERTS_SQL = f"""
WITH metrics AS ({LOAD_METRICS_SQL}),
runs AS (SELECT job_name, arg_max(failed, attempt) AS failed FROM metrics GROUP BY job_name, run_id)
SELECT 'slow' AS rule, job_name, run_id, attempt, docs_per_second AS observed FROM metrics WHERE docs_per_second < 1000
UNION ALL SELECT 'error_rate', job_name, run_id, attempt, error_rate FROM metrics WHERE error_rate > 0.05
UNION ALL SELECT 'failures', job_name, NULL, NULL, count(*) FROM runs WHERE failed GROUP BY job_name HAVING count(*) > 2
"""
