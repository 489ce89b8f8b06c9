"""Load facts and record each run in a load log for metrics and alerting."""

from __future__ import annotations

import logging
import time
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StructType

from quayside.functions.times import time_literal
from quayside.plans.facts.loading import (
    create_fact_index,
    stage_load,
    with_file_row_count,
)
from quayside.plans.quality import load_runs
from quayside.sources.csv_files import open_csv, scan_lines
from quayside.sources.files import file_listing
from quayside.sources.store import IndexStore
from quayside.sources.tables import SCHEMAS, read_with_table_schema

logger = logging.getLogger(__name__)

LOAD_ALERTS = "load_alerts"


def load_with_log(
    spark: SparkSession,
    input_folder: str,
    output: str,
    log_folder: str,
    job_name: str,
    run_id: Column | None = None,
) -> DataFrame:
    """Load a folder of CSV files, log one run per file, and return metrics for all logged runs.

    ``log_folder`` holds Parquet files with the ``load_log`` schema. Files are loaded together, so they share start and
    end times and are all logged as failed if the load fails. The `LOAD_ALERTS` index is overwritten with the alerts
    for the entire log. ``run_id`` is an expression that derives the run ID from the path in ``file_id``; it defaults
    to a hash of the path and start time.
    """
    file_ids = file_listing(spark, input_folder).select(
        col("_metadata.file_path").alias("file_id")
    )
    started_at = datetime.now(UTC).replace(tzinfo=None)
    timer_start = time.monotonic()
    run_id = xxhash64("file_id", time_literal(started_at)) if run_id is None else run_id

    def log_runs(file_stats: DataFrame, failed: bool) -> None:
        ended_at = started_at + timedelta(seconds=time.monotonic() - timer_start)
        counts = [F.sum(name).alias(name) for name in ("docs_ok", "docs_rejected")]
        runs = file_stats.groupBy(run_id.alias("run_id")).agg(*counts)
        constants = {
            "attempt": 1,
            "chunk_no": 0,
            "job_name": job_name,
            "failed": failed,
        }
        timestamps = {
            "started_at": time_literal(started_at),
            "ended_at": time_literal(ended_at),
        }
        log_entries = runs.withColumns(
            {name: lit(value) for name, value in constants.items()} | timestamps
        )
        log_entries.to(StructType.fromDDL(SCHEMAS["load_log"])).write.mode(
            "append"
        ).parquet(log_folder)

    store = IndexStore(spark, output)
    try:
        file_stats = _load(scan_lines(spark, input_folder), store)
    except Exception:
        log_runs(
            file_ids.withColumns(
                dict.fromkeys(["docs_ok", "docs_rejected"], lit(None).cast("int"))
            ),
            failed=True,
        )
        raise
    log_runs(file_stats, failed=False)

    load_log = read_with_table_schema(spark, log_folder, "load_log")
    if alert_count := store.replace(
        LOAD_ALERTS, load_runs.evaluate_alert_rules(load_log)
    ):
        logger.warning(
            "The load log raises %d alerts; see the index %s", alert_count, LOAD_ALERTS
        )
    return load_runs.flag_attempt_metrics(load_log)


def _load(lines: DataFrame, store: IndexStore) -> DataFrame:
    with open_csv(lines) as files:
        create_fact_index(store)
        documents, rejects = stage_load(files, store)
    store.publish(append=[documents, rejects])
    file_stats = with_file_row_count(
        files.files(), store.read_staged(rejects), "docs_rejected"
    )
    return file_stats.withColumn("docs_ok", col("records") - col("docs_rejected"))
