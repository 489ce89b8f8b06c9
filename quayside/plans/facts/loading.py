"""Load CSV fact files into the fact index.

A record is valid if its count is an integer that fits the index's count type. State and color are nullable and are not
validated. Identical records represent separate facts, so they are never deduplicated by content.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnotnull, isnull, trim, when
from pyspark.sql.types import StructType

from quayside.functions.numbers import integer_problem, parse_integer, sum_or_zero
from quayside.operators.facets import multi_facet
from quayside.operators.joins import (
    join_per_key_values,
    estimate_size_bytes,
    can_broadcast,
)
from quayside.operators.mapping import mapping_to_schema
from quayside.session import materialize_with_metrics
from quayside.sources.csv_files import CsvFiles, open_csv, scan_lines
from quayside.sources.ledger import FILES_PER_BATCH, list_files, iter_pending_batches
from quayside.sources.store import IndexStore, StagedWrite, WriteId

logger = logging.getLogger(__name__)

FACTS = "facts"
QUARANTINE = "quarantine"
FILE_VERDICTS = "file_verdicts"

# Mapping types and source CSV columns for the fact index fields.
FACT_MAPPING = {"state": "keyword", "color": "keyword", "count": "integer"}
CSV_COLUMNS = {"state": "State", "color": "Color", "count": "Count"}

QUARANTINE_COLUMNS = (
    "file_id",
    "line_no",
    "line",
    "reason",
    "state",
    "color",
    "count_text",
)
_LOGGED_FAILURES = 100


class LoadReconciliationError(RuntimeError):
    """Raised when the records a load wrote do not reconcile with the records it read."""


@dataclass(frozen=True)
class LoadCounts:
    """Counts of indexed and quarantined records."""

    indexed: int
    rejected: int

    def describe(self, seconds: float) -> str:
        """Format the counts, error rate and throughput for logging, given the load duration."""
        error_rate = self.rejected / max(self.indexed + self.rejected, 1)
        throughput = (
            f"in {seconds:.1f} s, {self.indexed / seconds:,.0f} documents per second"
        )
        return f"{self.indexed} indexed and {self.rejected} rejected ({error_rate:.1%}) {throughput}"


def create_fact_index(store: IndexStore, traced_to: DataFrame | None = None) -> bool:
    """Create the fact index if it does not exist. If ``traced_to`` is given, add its ``file_id`` field for lineage."""
    lineage_fields = [] if traced_to is None else [traced_to.schema["file_id"]]
    return store.create(
        FACTS, StructType([*lineage_fields, *mapping_to_schema(FACT_MAPPING)])
    )


def checked_facts(files: CsvFiles, count_type: str = "int") -> DataFrame:
    """Return all records with ``count`` parsed as ``count_type``. Invalid records get a null count and a ``reason``."""
    return _with_typed_count(
        files.records(CSV_COLUMNS).withColumnRenamed("count", "count_text"), count_type
    )


def stage_load(files: CsvFiles, store: IndexStore) -> tuple[StagedWrite, StagedWrite]:
    """Stage valid records for the index and invalid ones for quarantine. Raise if the row counts do not reconcile."""
    documents, rejects = _stage_validated_records(
        checked_facts(files, _get_count_type(store)), store
    )
    if (records_read := files.record_count) != documents.rows + rejects.rows:
        raise LoadReconciliationError(
            f"Read {records_read} records, but indexed {documents.rows} and rejected {rejects.rows}"
        )
    return documents, rejects


def load_facts(
    files: CsvFiles, store: IndexStore, write_id: WriteId | None = None
) -> LoadCounts:
    """Append valid records to the index and quarantine invalid ones, in a single pass and a single commit.

    Nothing is published unless the indexed and rejected counts add up to the source record count.
    """
    start_time = time.monotonic()
    documents, rejects = stage_load(files, store)
    store.publish(append=[documents, rejects], write_id=write_id)
    counts = LoadCounts(documents.rows, rejects.rows)
    logger.info(
        "Read %d records: %s",
        files.record_count,
        counts.describe(time.monotonic() - start_time),
    )
    return counts


def load_and_facet(
    spark: SparkSession,
    input_folder: str,
    output: str,
    line_separator: str | None = None,
) -> DataFrame:
    """Append a folder of CSV files to the fact index, then return its document count and top states and colors."""
    store = IndexStore(spark, output)
    with open_csv(scan_lines(spark, input_folder, line_separator)) as files:
        create_fact_index(store)
        load_facts(files, store)
    return index_statistics(store.read(FACTS))


def index_statistics(facts: DataFrame, size: int = 5) -> DataFrame:
    """Return the document count and the most frequent states and colors."""
    return multi_facet(facts, {"by_state": "state", "by_color": "color"}, size)


def load_valid_files(files: CsvFiles, store: IndexStore) -> DataFrame:
    """Load only files with no invalid records, and return ``(file_id, status, records, first_bad_line)`` per file.

    These validation results are also stored in the same commit as the documents.
    """
    validated_records = checked_facts(files, _get_count_type(store))
    bad_lines = (
        validated_records.filter(isnull("count"))
        .groupBy("file_id")
        .agg(F.min("line_no").alias("first_bad_line"))
    )
    status = (
        when(col("records") == 0, "empty")
        .when(isnotnull("first_bad_line"), "failed")
        .otherwise("loaded")
    )
    file_stats = files.files().join(bad_lines, "file_id", "left")
    file_statuses, metrics = materialize_with_metrics(
        file_stats.select(
            "file_id", status.alias("status"), "records", "first_bad_line"
        ),
        size=estimate_size_bytes("file_id"),
        failed=count("first_bad_line"),
    )

    valid_files = file_statuses.filter(col("status") == "loaded").select("file_id")
    accepted_records = join_per_key_values(
        validated_records,
        broadcast(valid_files) if can_broadcast(metrics["size"]) else valid_files,
        ["file_id"],
        "left_semi",
    )
    documents = store.stage(FACTS, accepted_records.select(*store.schema(FACTS).names))
    store.publish(append=[documents, store.stage(FILE_VERDICTS, file_statuses)])
    if metrics["failed"]:
        logger.warning(
            "%d files were not loaded; the index %s lists them all",
            metrics["failed"],
            FILE_VERDICTS,
        )
    for failure in file_statuses.filter(col("status") == "failed").take(
        _LOGGED_FAILURES
    ):
        logger.warning(
            "File %s was not loaded: line %d is invalid",
            failure.file_id,
            failure.first_bad_line,
        )
    return file_statuses


def load_in_batches(
    file_ids: DataFrame,
    read_lines: Callable[[Sequence], DataFrame],
    store: IndexStore,
    load_id: str,
    files_per_step: int = FILES_PER_BATCH,
    max_steps: int | None = None,
) -> LoadCounts:
    """Load the files not yet processed under ``load_id``, in batches of ``files_per_step``.

    Each batch is reconciled, then commits its documents, rejects and file checkpoint together. An interruption loses
    at most one batch, and rerunning a completed load is a no-op. ``read_lines`` reads the files with the given IDs.
    """
    indexed = rejected = 0
    for batch_file_ids, checkpoint_write in islice(
        iter_pending_batches(store, load_id, file_ids, files_per_step), max_steps
    ):
        with open_csv(read_lines(batch_file_ids)) as files:
            documents, rejects = stage_load(files, store)
        store.publish(append=[documents, rejects, checkpoint_write])
        logger.info(
            "Load %s: %d files, %d indexed, %d rejected",
            load_id,
            len(batch_file_ids),
            documents.rows,
            rejects.rows,
        )
        indexed = indexed + documents.rows
        rejected = rejected + rejects.rows
    return LoadCounts(indexed, rejected)


def resume_load(
    spark: SparkSession,
    input_folder: str,
    output: str,
    load_id: str,
    line_separator: str | None = None,
) -> LoadCounts:
    """Load a folder of CSV files, skipping those already processed by earlier runs with the same ``load_id``."""
    file_ids = list_files(spark, input_folder)
    store = IndexStore(spark, output)
    create_fact_index(store, traced_to=file_ids)
    return load_in_batches(
        file_ids, lambda paths: scan_lines(spark, paths, line_separator), store, load_id
    )


def widen_count(store: IndexStore) -> None:
    """Widen the index's ``count`` field to 64 bits. Spark upcasts existing files on read, so none are rewritten."""
    (long_field,) = mapping_to_schema({"count": "long"})
    store.redeclare(
        FACTS,
        StructType(
            [
                long_field if field.name == "count" else field
                for field in store.schema(FACTS)
            ]
        ),
    )


def retry_quarantined(store: IndexStore) -> DataFrame:
    """Revalidate quarantined records against the current count type, and move those that pass to the index.

    Returns ``(file_id, retried, recovered, still_rejected, recovered_total)``.
    """
    revalidated_records = _with_typed_count(
        store.read(QUARANTINE), _get_count_type(store)
    )
    documents, rejects = _stage_validated_records(revalidated_records, store)
    store.publish(append=[documents], replace=[rejects])
    logger.info(
        "Recovered %d records; %d stay in quarantine", documents.rows, rejects.rows
    )
    return revalidated_records.groupBy("file_id").agg(
        count("*").alias("retried"),
        count("count").alias("recovered"),
        count("reason").alias("still_rejected"),
        sum_or_zero(col("count").cast("decimal(38,0)")).alias("recovered_total"),
    )


def with_file_row_count(file_stats: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    """Add a column ``name`` with the number of ``rows`` from each file, defaulting to zero."""
    counts = rows.groupBy("file_id").agg(count("*").alias(name))
    return file_stats.join(counts, "file_id", "left").fillna({name: 0})


def reconcile(
    files: CsvFiles, store: IndexStore, fail_if_empty: bool = False
) -> DataFrame:
    """Compare source and stored row counts per file, returning ``(file_id, records_read, written, rejected, passed)``.

    A file passes if it produced at least one document and ``records_read`` equals ``written + rejected``.
    """
    documents = store.read(FACTS)
    if fail_if_empty and documents.isEmpty():
        raise LoadReconciliationError(f"No document was indexed in {store.location}")
    file_stats = files.files().select("file_id", col("records").alias("records_read"))
    file_stats = with_file_row_count(file_stats, documents, "written")
    rejects = store.read(QUARANTINE) if store.exists(QUARANTINE) else documents.limit(0)
    file_stats = with_file_row_count(file_stats, rejects, "rejected")
    counts_match = col("records_read") == col("written") + col("rejected")
    return file_stats.withColumn("passed", (col("written") > 0) & counts_match)


def _get_count_type(store: IndexStore) -> str:
    return store.schema(FACTS)["count"].dataType.simpleString()


def _with_typed_count(records: DataFrame, count_type: str) -> DataFrame:
    count_text = trim("count_text")
    parsed_records = records.withColumn("count", parse_integer(count_text, count_type))
    return parsed_records.withColumn(
        "reason", when(isnull("count"), integer_problem(count_text))
    )


def _stage_validated_records(
    records: DataFrame, store: IndexStore
) -> tuple[StagedWrite, StagedWrite]:
    target_index = when(isnull("reason"), FACTS).otherwise(QUARANTINE)
    staged = store.stage_routed(
        records,
        target_index,
        {FACTS: store.schema(FACTS).names, QUARANTINE: QUARANTINE_COLUMNS},
    )
    return staged[FACTS], staged[QUARANTINE]
