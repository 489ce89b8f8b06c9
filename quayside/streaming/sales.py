"""Streaming job that aggregates logged order lines into daily sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.numbers import sum_money
from quayside.functions.times import truncate_to_day, truncate_to_month
from quayside.plans.sales.lines import (
    LINE_KEY,
    with_category,
    with_region,
    with_revenue,
)
from quayside.sources.store import IndexStore, WriteId
from quayside.sources.tables import empty_table, read_with_table_schema
from quayside.sources.upserts import add_up_by, stage_new_rows, stage_upsert
from quayside.streaming.typed import start_typed_job

DAILY_SALES = "daily_sales"
PROCESSED_LINES = "counted_lines"


def keep_sales_dashboard(
    spark: SparkSession,
    source: str,
    products: str,
    state_codes: str,
    output: str,
    progress: str,
    every: str | None = None,
    *,
    strict: bool = False,
) -> StreamingQuery:
    """Maintain order line counts and revenue per day, region and category.

    Lines may arrive out of order, and a late line updates the totals for its order date regardless of age. Processed
    lines are partitioned by log date, so each batch checks only the matching partitions for duplicates.
    """
    group_keys = ["day", "region", "category", "month"]

    def with_log_date(lines: DataFrame) -> DataFrame:
        return lines.withColumn("logged_on", truncate_to_day(col("logged_at"))).drop(
            "logged_at", "buyer_id"
        )

    def aggregate_sales(batch_df: DataFrame) -> DataFrame:
        catalog = read_with_table_schema(spark, products, "products")
        regions = read_with_table_schema(spark, state_codes, "state_codes")
        sales = with_revenue(batch_df).withColumns(
            {"day": truncate_to_day(col("ts")), "month": truncate_to_month(col("ts"))}
        )
        grouped = with_category(with_region(sales, regions), catalog).groupBy(
            *group_keys
        )
        return grouped.agg(
            count("*").alias("lines"), sum_money("revenue").alias("revenue")
        )

    store = IndexStore(spark, output)
    empty_lines = with_log_date(empty_table(spark, "purchases"))
    store.create(PROCESSED_LINES, empty_lines.schema)
    store.create(DAILY_SALES, aggregate_sales(empty_lines).schema)

    def process_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        columns = {PROCESSED_LINES: empty_lines.columns}
        new_lines = stage_new_rows(
            store,
            with_log_date(batch_df),
            LINE_KEY,
            "logged_on",
            lit(PROCESSED_LINES),
            columns,
        )[PROCESSED_LINES]
        updated_sales = stage_upsert(
            store,
            DAILY_SALES,
            aggregate_sales(store.read_staged(new_lines)),
            "month",
            add_up_by(*group_keys),
        )
        store.publish(append=[new_lines], replace=[updated_sales], write_id=write_id)

    return start_typed_job(
        source, "purchases", store, progress, process_batch, every, strict
    )
