"""Metrics and alerts from the load log, which has one row per bulk request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from quayside.functions.numbers import rate, sum_or_zero
from quayside.functions.times import micros_between
from quayside.operators.copies import deduplicate_by_key

# Alert thresholds for load runs.
MAX_FAILED_RUNS = 2
MIN_DOCS_PER_SECOND = 1000
MAX_ERROR_RATE = 0.05

ATTEMPT_KEY = ["job_name", "run_id", "attempt"]


def attempt_metrics(load_log: DataFrame) -> DataFrame:
    """Compute document counts, duration, throughput and error rate per attempt.

    A retry restarts the load from the beginning, so attempts are not summed.
    """
    requests = deduplicate_by_key(load_log, "run_id", "attempt", "chunk_no")
    indexed = sum_or_zero("docs_ok")
    rejected = sum_or_zero("docs_rejected")
    elapsed_micros = micros_between(F.min("started_at"), F.max("ended_at"))
    return requests.groupBy(*ATTEMPT_KEY).agg(
        indexed.alias("documents_indexed"),
        rejected.alias("documents_rejected"),
        (elapsed_micros / 1e6).alias("seconds"),
        # Use a single division of integer values, so rounding cannot push a load exactly at the threshold below it.
        rate(indexed * 1e6, elapsed_micros).alias("docs_per_second"),
        rate(rejected, indexed + rejected).alias("error_rate"),
        bool_or("failed").alias("failed"),
    )


def flag_attempt_metrics(load_log: DataFrame) -> DataFrame:
    """Return `attempt_metrics` with ``error_alert`` and ``slow_alert`` flags for threshold violations."""
    alert_conditions = {
        "error_alert": col("error_rate") > MAX_ERROR_RATE,
        "slow_alert": col("docs_per_second") < MIN_DOCS_PER_SECOND,
    }
    return attempt_metrics(load_log).withColumns(
        {
            name: condition.eqNullSafe(True)
            for name, condition in alert_conditions.items()
        }
    )


def evaluate_alert_rules(
    load_log: DataFrame,
    max_failed_runs: int = MAX_FAILED_RUNS,
    min_docs_per_second: float = MIN_DOCS_PER_SECOND,
    max_error_rate: float = MAX_ERROR_RATE,
) -> DataFrame:
    """Return ``(rule, job_name, run_id, attempt, observed)`` for each rule violation.

    ``slow`` and ``error_rate`` apply to single attempts. ``failures`` counts a job's runs whose last attempt failed.
    """

    def build_check(rule: str, metric_col: str, is_violated: Column) -> Column:
        return struct(
            lit(rule).alias("rule"),
            col(metric_col).alias("observed"),
            is_violated.alias("broken"),
        )

    checks = array(
        build_check(
            "slow", "docs_per_second", col("docs_per_second") < min_docs_per_second
        ),
        build_check("error_rate", "error_rate", col("error_rate") > max_error_rate),
    )
    attempt_alerts = (
        attempt_metrics(load_log).select(*ATTEMPT_KEY, inline(checks)).filter("broken")
    )

    last_attempt_failed = F.max(when(col("failed"), col("attempt"))) == F.max("attempt")
    runs = load_log.groupBy("job_name", "run_id").agg(
        last_attempt_failed.alias("failed")
    )
    jobs = runs.groupBy("job_name").agg(
        count_if("failed").cast("double").alias("observed")
    )
    job_alerts = jobs.filter(col("observed") > max_failed_runs).withColumn(
        "rule", lit("failures")
    )
    return attempt_alerts.unionByName(job_alerts, allowMissingColumns=True).select(
        "rule", *ATTEMPT_KEY, "observed"
    )
