"""Streaming jobs that ingest fact files from a landing directory and maintain a live summary of fact documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayside.plans.facts.loading import create_fact_index, load_facts
from quayside.plans.facts.publishing import (
    STATE_SHARDS,
    STATE_SUMMARY,
    additive_totals,
    with_average,
)
from quayside.sources.csv_files import open_csv, stream_lines
from quayside.sources.files import Folder
from quayside.sources.shards import SHARD, with_shard
from quayside.sources.store import IndexStore, WriteId
from quayside.sources.tables import empty_table
from quayside.sources.topics import FILES_PER_BATCH
from quayside.sources.upserts import add_up_by, stage_upsert
from quayside.streaming.runner import start_job
from quayside.streaming.typed import start_typed_job

RUNNING_TOTALS = "running_totals"


def load_arriving_files(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    every: str | None = None,
    *,
    line_separator: str | None = None,
) -> StreamingQuery:
    """Watch a directory and load each CSV file exactly once, using its own header.

    Files must be fully written before they are moved into the directory.
    """
    Folder(spark, source).create()
    store = IndexStore(spark, output)
    create_fact_index(store)

    def process_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        with open_csv(batch_df) as files:
            load_facts(files, store, write_id)

    return start_job(
        stream_lines(spark, source, FILES_PER_BATCH, line_separator),
        store,
        progress,
        process_batch,
        every,
    )


def keep_state_summary(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    every: str | None = None,
    *,
    strict: bool = False,
) -> StreamingQuery:
    """Maintain running totals per state. Each batch upserts only the affected states."""

    def aggregate_by_state(facts: DataFrame) -> DataFrame:
        return with_shard(
            facts.groupBy("state").agg(*additive_totals()), "state", STATE_SHARDS
        )

    store = IndexStore(spark, output)
    empty_totals = aggregate_by_state(empty_table(spark, "tallies"))
    store.create(RUNNING_TOTALS, empty_totals.schema)
    store.create(STATE_SUMMARY, with_average(empty_totals).schema)

    def process_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        totals = stage_upsert(
            store,
            RUNNING_TOTALS,
            aggregate_by_state(batch_df),
            SHARD,
            add_up_by("state", SHARD),
        )
        summary = store.stage(
            STATE_SUMMARY,
            with_average(store.read_staged(totals)),
            SHARD,
            replacing=totals.partitions,
        )
        store.publish(replace=[totals, summary], write_id=write_id)

    return start_typed_job(
        source, "tallies", store, progress, process_batch, every, strict
    )
