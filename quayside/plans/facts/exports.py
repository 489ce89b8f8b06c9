"""Export documents to a search cluster, either as index action files or directly from the executors."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    from_json,
    lit,
    regexp_replace,
    sha2,
    size,
    struct,
)
from pyspark.sql.types import StructType

from quayside.functions.numbers import sum_or_zero
from quayside.functions.payloads import json_text
from quayside.operators.batching import batch_texts
from quayside.plans.facts.loading import (
    CSV_COLUMNS,
    FACTS,
    QUARANTINE,
    create_fact_index,
    load_in_batches,
)
from quayside.plans.facts.publishing import SUMMARY_KEYS, publish_summaries
from quayside.sources import search_cluster
from quayside.sources.csv_files import scan_lines
from quayside.sources.files import read_files
from quayside.sources.ledger import list_files
from quayside.sources.search_cluster import (
    REQUEST_SIZE,
    Destination,
    DocumentsRejectedError,
    DryRun,
    open_destination,
)
from quayside.sources.store import IndexStore

logger = logging.getLogger(__name__)

REJECTED_DOCUMENTS = "refused_documents"
SUMMARY_REQUEST_SIZE = 100


@dataclass(frozen=True)
class ExportCounts:
    """Counts of exported index actions and the bulk requests they were batched into."""

    actions: int
    requests: int


def export_actions(
    documents: DataFrame,
    index_name: str,
    folder: str,
    request_size: int = REQUEST_SIZE,
    requests_per_file: int = 1000,
) -> ExportCounts:
    """Write documents to a new folder as JSON Lines, with one index action for ``index_name`` per document.

    Actions are batched into requests of at most ``request_size``, and a request never spans multiple files. Pass
    ``requests_per_file=1`` if the consumer treats each file as a single request.
    """
    action = json_text(
        struct(lit(index_name).alias("_index"), struct("*").alias("_source"))
    )
    observation = Observation()
    requests = batch_texts(documents, action, request_size).observe(
        observation,
        sum_or_zero(size("batch")).alias("actions"),
        count("*").alias("requests"),
    )
    requests.select(array_join("batch", "\n")).write.option(
        "maxRecordsPerFile", requests_per_file
    ).text(folder)
    counts = ExportCounts(**observation.get)
    logger.info(
        "Exported %d actions in %d requests to %s",
        counts.actions,
        counts.requests,
        folder,
    )
    return counts


def read_actions(
    spark: SparkSession, folder: str, document_schema: StructType
) -> DataFrame:
    """Read exported actions as ``(_index, _source)``, parsing ``_source`` with ``document_schema``."""
    schema = StructType().add("_index", "string").add("_source", document_schema)
    return read_files(
        spark.read.format("json").schema(schema).option("mode", "FAILFAST"), folder
    )


def load_and_send(
    spark: SparkSession,
    input_folder: str,
    output: str,
    url: str | None = None,
    dry_run_folder: str | None = None,
    line_separator: str | None = None,
) -> DataFrame:
    """Load new CSV files from a folder, publish both summaries, and send all three indices to a search cluster.

    Reruns are idempotent in both the store and the cluster. If ``dry_run_folder`` is set, requests are written there
    instead of being sent.
    """
    destination = open_destination(spark, url, dry_run_folder)
    file_ids = list_files(spark, input_folder)
    store = IndexStore(spark, output)
    create_fact_index(store)
    load_in_batches(
        file_ids,
        lambda paths: scan_lines(spark, paths, line_separator),
        store,
        "search cluster",
    )
    records = store.read(FACTS).select(*CSV_COLUMNS)
    if store.exists(QUARANTINE):
        records = records.unionByName(
            store.read(QUARANTINE).select("state", "color"), allowMissingColumns=True
        )
    publish_summaries(records, store)
    return _send_with_summaries(store.read(FACTS), None, store, destination)


def send_index(
    spark: SparkSession,
    location: str,
    index_name: str,
    url: str | None = None,
    dry_run_folder: str | None = None,
    id_column: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Send a stored index to the cluster index of the same name, adding to or replacing it. Reruns are idempotent.

    Without ``id_column``, IDs are derived from document contents, and identical documents are not deduplicated.
    """
    destination = open_destination(spark, url, dry_run_folder)
    store = IndexStore(spark, location)
    return _send_documents(
        store.read(index_name),
        index_name,
        col(id_column) if id_column else None,
        store,
        destination,
        replace,
    )


def send_facts(
    facts: DataFrame, store: IndexStore, destination: Destination
) -> DataFrame:
    """Send facts keyed by ``doc_id``, publish and send both summaries, and return delivery metrics per index."""
    publish_summaries(facts, store)
    return _send_with_summaries(facts, col("doc_id"), store, destination)


def summarize_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return a dry run's action count and deduplicated document count and total, per index, state and color."""
    source = from_json(
        "_source", "state string, color string, count bigint, total_count bigint"
    ).alias("source")
    index_alias = regexp_replace("_index", r"-[0-9a-f]{32}\z", "").alias("index_name")
    actions = (
        DryRun(folder)
        .actions(spark)
        .select(index_alias, "_id", source)
        .select("index_name", "_id", "source.*")
    )
    group_keys = ["index_name", "state", "color"]
    documents = actions.groupBy(*group_keys, "_id").agg(
        count("*").alias("actions"),
        F.max(coalesce("count", "total_count")).alias("total_count"),
    )
    return documents.groupBy(*group_keys).agg(
        F.sum("actions").alias("actions"),
        count("*").alias("documents"),
        F.sum("total_count").alias("total_count"),
    )


def _send_with_summaries(
    facts: DataFrame,
    fact_id: Column | None,
    store: IndexStore,
    destination: Destination,
) -> DataFrame:
    index_metrics = [_send_documents(facts, FACTS, fact_id, store, destination)]
    for index_name, key in SUMMARY_KEYS.items():
        # Hash the key because it may be null, empty or longer than the maximum document ID length.
        document_id = sha2(json_text(struct(key)), 256)
        index_metrics.append(
            _send_documents(
                store.read(index_name),
                index_name,
                document_id,
                store,
                destination,
                True,
                SUMMARY_REQUEST_SIZE,
            )
        )
    return reduce(DataFrame.union, index_metrics)


def _send_documents(
    documents: DataFrame,
    index_name: str,
    document_id: Column | None,
    store: IndexStore,
    destination: Destination,
    replace: bool = False,
    request_size: int = REQUEST_SIZE,
) -> DataFrame:
    """Send one index and return its delivery metrics. Append rejects and their reasons to `REJECTED_DOCUMENTS`."""

    def save_rejects(rejects: DataFrame) -> None:
        store.append(
            REJECTED_DOCUMENTS, rejects.select(lit(index_name).alias("index_name"), "*")
        )

    send = (
        search_cluster.replace_documents if replace else search_cluster.send_documents
    )
    try:
        request_results = send(
            documents, index_name, document_id, destination, request_size
        )
    except DocumentsRejectedError as error:
        save_rejects(error.refused)
        raise
    save_rejects(search_cluster.refused_documents(request_results))
    return request_results.agg(
        lit(index_name).alias("index_name"),
        lit(isinstance(destination, DryRun)).alias("dry_run"),
        count("*").alias("requests"),
        *[
            sum_or_zero(metric).alias(metric)
            for metric in ("documents", "accepted", "retries")
        ],
        sum_or_zero(size("refusals")).alias("rejected"),
    )
