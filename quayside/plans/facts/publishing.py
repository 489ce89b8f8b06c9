"""Publish fact summaries for dashboards and build reports from the published indices."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    isnotnull,
    isnull,
    lit,
    struct,
    trim,
    when,
)

from quayside.functions.formatting import with_thousands, with_two_decimals
from quayside.functions.numbers import parse_integer, rate, sum_or_zero
from quayside.operators.ranking import descending_rank_order, top_k, with_rank
from quayside.operators.search import first_page
from quayside.operators.summaries import (
    aggregate_by_dimensions,
    summarize,
    summary_aggregates,
)
from quayside.plans.facts.loading import (
    CSV_COLUMNS,
    QUARANTINE,
    QUARANTINE_COLUMNS,
    checked_facts,
)
from quayside.session import materialize
from quayside.sources.csv_files import CsvFiles, scan_lines, weighted_records
from quayside.sources.shards import SHARD, with_shard
from quayside.sources.store import IndexStore, StagedWrite
from quayside.sources.upserts import has_merged, merge_totals, with_merge_outcome

logger = logging.getLogger(__name__)

STATE_SUMMARY = "state_summary"
COLOR_SUMMARY = "color_summary"
STATE_TOTALS = "state_totals"
AGGREGATIONS = "aggregations"

# Grouping key and document fields for each summary index.
SUMMARY_KEYS = {STATE_SUMMARY: "state", COLOR_SUMMARY: "color"}
SUMMARY_FIELDS = {
    STATE_SUMMARY: [
        "state",
        "total_records",
        "total_count",
        "avg_count",
        "processed_at",
    ],
    COLOR_SUMMARY: ["color", "total_records", "total_count", "processed_at"],
}

STATE_SHARDS = 4
PREVIEW_ROWS = 10

# Line templates for the dashboard report, whose readers expect Portuguese.
STATE_LINE = "%s. %s: %s (média: %s)"
COLOR_LINE = "%s: %s registros"
DISTINCT_STATES_LINE = "Estados únicos: %s"
DISTINCT_COLORS_LINE = "Cores únicas: %s"


@dataclass(frozen=True)
class PublishCounts:
    """The number of documents written to each summary index."""

    state_documents: int
    color_documents: int


@dataclass(frozen=True)
class RunReport:
    """A run's input record count, schema and published document counts, with a preview of the largest totals."""

    records: int
    schema: str
    published: PublishCounts
    leading_states: list[Row]
    leading_colors: list[Row]


def ranked_summary(facts: DataFrame, key: str) -> DataFrame:
    """Aggregate facts by ``key`` and add a ``rank`` by descending ``total_count``."""
    ranked = with_rank(
        summarize(facts, [key]), descending_rank_order("total_count", key)
    )
    return ranked.withColumn("rank", col("rank").cast("int"))


def aggregate_and_publish(
    spark: SparkSession,
    input_folder: str,
    output: str,
    line_separator: str | None = None,
) -> RunReport:
    """Aggregate a folder of CSV files by state and by color, and overwrite both summary indices.

    Records with an invalid count are included in ``total_records`` but do not contribute to ``total_count``.
    """
    records = weighted_records(
        scan_lines(spark, input_folder, line_separator), CSV_COLUMNS
    )
    facts = records.withColumn("count", parse_integer(trim("count")))
    store = IndexStore(spark, output)
    publish_counts = publish_summaries(facts, store, weight="weight")
    previews = [
        store.read(name)
        .select(key, "total_count")
        .orderBy(*descending_rank_order("total_count", key))
        .take(PREVIEW_ROWS)
        for name, key in SUMMARY_KEYS.items()
    ]
    (records_read,) = (
        store.read(STATE_SUMMARY).agg(sum_or_zero("total_records")).first()
    )
    report = RunReport(
        records_read,
        facts.drop("weight").schema.simpleString(),
        publish_counts,
        *previews,
    )
    logger.info("Read %d records as %s", report.records, report.schema)
    return report


def publish_summaries(
    facts: DataFrame,
    store: IndexStore,
    processed_at: datetime | None = None,
    weight: str | None = None,
) -> PublishCounts:
    """Overwrite the state and color summaries in a single commit, scanning the facts once.

    All documents share the ``processed_at`` timestamp, which defaults to the current UTC time. For ``weight``, see
    `summary_aggregates`.
    """
    timestamp = (processed_at or datetime.now(UTC).replace(tzinfo=None)).isoformat(
        timespec="microseconds"
    )
    groups = aggregate_by_dimensions(
        facts,
        {name: col(key) for name, key in SUMMARY_KEYS.items()},
        *summary_aggregates("count", weight),
    )
    groups = groups.filter(col("total_records") > 0)
    documents = groups.withColumns(
        {"state": col("label"), "color": col("label"), "processed_at": lit(timestamp)}
    )
    states, colors = store.stage_routed(
        documents, col("dimension"), SUMMARY_FIELDS
    ).values()
    store.publish(replace=[states, colors])
    logger.info(
        "Published %d state documents and %d color documents", states.rows, colors.rows
    )
    return PublishCounts(states.rows, colors.rows)


def read_published_summaries(store: IndexStore) -> DataFrame:
    """Return the union of both summary indices, with the state or color column renamed to ``label``."""
    states, colors = _read_labelled_summaries(store)
    return states.unionByName(colors, allowMissingColumns=True)


def verify_summaries(store: IndexStore, size: int = 3) -> DataFrame:
    """Return the top ``size`` documents of each summary index, with the index's document count as ``documents``."""
    order = descending_rank_order("total_count", "label")
    states, colors = (
        first_page(index, order, size) for index in _read_labelled_summaries(store)
    )
    top_documents = states.unionByName(
        colors, allowMissingColumns=True
    ).withColumnRenamed("total_hits", "documents")
    return top_documents.select(
        "index_name", "rank", "label", "total_count", "avg_count", "documents"
    )


def dashboard_report(
    store: IndexStore, top_states: int = 5, top_colors: int = 10
) -> DataFrame:
    """Build the report as ``(section, rank, line)``: top states, top colors, and the distinct count of each."""
    states, colors = _read_labelled_summaries(store)
    order = descending_rank_order("total_count", "label")
    total = with_thousands(col("total_count"))
    mean = with_two_decimals(col("avg_count"))

    def build_section(
        df: DataFrame, section: str, rank: Column, line: Column
    ) -> DataFrame:
        return df.select(
            lit(section).alias("section"), rank.alias("rank"), line.alias("line")
        )

    rank = col("rank")
    return (
        build_section(
            top_k(states, order, top_states),
            "states",
            rank,
            format_string(STATE_LINE, rank, "label", total, mean),
        )
        .union(
            build_section(
                top_k(colors, order, top_colors),
                "colors",
                rank,
                format_string(COLOR_LINE, "label", total),
            )
        )
        .union(
            build_section(
                states,
                "totals",
                lit(1),
                format_string(DISTINCT_STATES_LINE, count("*")),
            )
        )
        .union(
            build_section(
                colors,
                "totals",
                lit(2),
                format_string(DISTINCT_COLORS_LINE, count("*")),
            )
        )
    )


def publish_category_counts(
    spark: SparkSession,
    input_folder: str,
    output: str,
    column: str,
    line_separator: str | None = None,
) -> int:
    """Count the records in a folder of CSV files by ``column``, and append the counts to the `AGGREGATIONS` index."""
    records = weighted_records(
        scan_lines(spark, input_folder, line_separator), {"category": column}
    )
    counts = records.groupBy("category").agg(F.sum("weight").alias("count"))
    return IndexStore(spark, output).append(
        AGGREGATIONS, counts.filter(col("count") > 0)
    )


def additive_totals() -> list[Column]:
    """Return additive aggregates for incremental merges. ``counted`` is the denominator of the average."""
    return [
        count("*").alias("total_records"),
        F.sum("count").alias("total_count"),
        count("count").alias("counted"),
    ]


def with_average(totals: DataFrame) -> DataFrame:
    """Replace the ``counted`` column from `additive_totals` with ``avg_count``."""
    averaged = totals.withColumn("counted", rate(col("total_count"), col("counted")))
    return averaged.withColumnRenamed("counted", "avg_count")


def merge_facts(facts: DataFrame, store: IndexStore, merge_id: str) -> None:
    """Merge facts into the stored state totals without rereading earlier facts. Idempotent per ``merge_id``."""
    _merge_state_totals(facts.groupBy("state").agg(*additive_totals()), store, merge_id)


def merge_files(files: CsvFiles, store: IndexStore, merge_id: str) -> None:
    """Merge valid CSV records as in `merge_facts`, and quarantine invalid ones in the same commit."""
    if has_merged(store, STATE_TOTALS, merge_id):
        return
    # Each invalid record forms its own group, so a single pass over the files yields both totals and rejects.
    reject = when(isnull("count"), struct(*QUARANTINE_COLUMNS)).alias("reject")
    groups = materialize(
        checked_facts(files).groupBy("state", reject).agg(*additive_totals())
    )
    rejects = store.stage(
        QUARANTINE, groups.filter(isnotnull("reject")).select("reject.*")
    )
    _merge_state_totals(
        groups.filter(isnull("reject")).drop("reject"), store, merge_id, rejects
    )


def read_merged_summary(store: IndexStore, merge_id: str) -> DataFrame:
    """Read the stored state totals, with each state's ``outcome`` from the latest merge."""
    totals = with_average(with_merge_outcome(store.read(STATE_TOTALS), merge_id))
    return totals.select(
        "state", "total_records", "total_count", "avg_count", "outcome"
    )


def _read_labelled_summaries(store: IndexStore) -> list[DataFrame]:
    return [
        store.read(name)
        .withColumnRenamed(key, "label")
        .select(lit(name).alias("index_name"), "*")
        for name, key in SUMMARY_KEYS.items()
    ]


def _merge_state_totals(
    totals: DataFrame, store: IndexStore, merge_id: str, *staged_appends: StagedWrite
) -> None:
    sharded = with_shard(totals, "state", STATE_SHARDS)
    merge_totals(
        store, STATE_TOTALS, sharded, [SHARD, "state"], SHARD, merge_id, staged_appends
    )
