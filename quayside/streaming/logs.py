"""Streaming job that monitors error rates in application logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, window
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.numbers import rate
from quayside.functions.times import truncate_to_day
from quayside.plans.logs.severity import is_error
from quayside.sources.store import IndexStore, WriteId
from quayside.sources.tables import empty_table
from quayside.sources.upserts import add_up_by, stage_upsert
from quayside.streaming.typed import start_typed_job

WINDOW_COUNTS = "window_counts"
ALERTS = "alerts"


def watch_error_rate(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    every: str | None = None,
    *,
    length: str = "10 minutes",
    slide: str = "5 minutes",
    max_error_rate: float = 0.05,
    min_errors: int = 3,
    strict: bool = False,
) -> StreamingQuery:
    """Maintain a table of the sliding windows in which a service breaches the error count and rate thresholds.

    Late log lines are still counted and can raise or retract an alert for an old window. Streaming state would grow
    unbounded without a watermark, so the counts are stored in a table and each batch updates only the affected day
    partitions.
    """
    group_keys = ["service", "window_start", "day"]

    def count_by_window(batch_df: DataFrame) -> DataFrame:
        lines = batch_df.filter(isnotnull("ts")).select(
            "service", "ts", is_error().alias("is_error")
        )
        windowed = lines.withColumn(
            "window_start", window("ts", length, slide)["start"]
        )
        grouped = windowed.withColumn(
            "day", truncate_to_day(col("window_start"))
        ).groupBy(*group_keys)
        return grouped.agg(
            count("*").alias("lines"), count_if("is_error").alias("errors")
        )

    def find_alerts(window_counts: DataFrame) -> DataFrame:
        error_rates = window_counts.withColumn(
            "error_rate", rate(col("errors"), col("lines"))
        )
        return error_rates.filter(
            (col("errors") >= min_errors) & (col("error_rate") > max_error_rate)
        )

    store = IndexStore(spark, output)
    empty_counts = count_by_window(empty_table(spark, "app_logs"))
    store.create(WINDOW_COUNTS, empty_counts.schema)
    store.create(ALERTS, find_alerts(empty_counts).schema)

    def process_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        counts = stage_upsert(
            store,
            WINDOW_COUNTS,
            count_by_window(batch_df),
            "day",
            add_up_by(*group_keys),
        )
        alerts = store.stage(
            ALERTS,
            find_alerts(store.read_staged(counts)),
            "day",
            replacing=counts.partitions,
        )
        store.publish(replace=[counts, alerts], write_id=write_id)

    return start_typed_job(
        source, "app_logs", store, progress, process_batch, every, strict
    )
