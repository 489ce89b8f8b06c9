"""Write documents from the executors to a search cluster through the bulk API (Elasticsearch, OpenSearch).

Every document is sent with an ID, which makes writes idempotent: a request that is resent after an error or a Spark
task retry overwrites the same documents instead of creating duplicates.
"""

from __future__ import annotations

import http.client
import json
import random
import sys
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import asdict, dataclass, field

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    explode,
    from_json,
    inline,
    least,
    left,
    lit,
    sequence,
    sha2,
    struct,
    substring_index,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.functions.payloads import json_text
from quayside.operators.batching import MAX_BATCH_BYTES, batch_texts
from quayside.operators.mapping import KINDS, get_field_kind
from quayside.session import materialize
from quayside.sources.files import read_files

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

URL_SETTING = "spark.quayside.search.url"
# Spark redacts config values from its logs when the key contains "token".
TOKEN_SETTING = "spark.quayside.search.token"

REQUEST_SIZE = 1000
RETRYABLE_STATUSES = frozenset({408, 429, 502, 503, 504})

_COPIES_PER_TASK = 1_000_000

# Default settings for new indices, tuned for bulk loads on a small cluster.
INDEX_SETTINGS = {
    "number_of_shards": 3,
    "number_of_replicas": 1,
    "refresh_interval": "30s",
}

# Additional mapping parameters for each field type.
KIND_OPTIONS = {
    "text": {"analyzer": "standard"},
    "date": {"format": "strict_date_optional_time||epoch_millis"},
}

_RECEIPT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["documents", "accepted", "retries"], pa.int64()),
        "refusals": pa.list_(pa.struct({"action": pa.string(), "error": pa.string()})),
    }
)

Transport = Callable[[str, str, str], tuple[int, str]]
"""Callable that sends a request (method, path, body) and returns the response status and body."""


class SearchClusterError(RuntimeError):
    """Raised when the cluster rejects a request or retries are exhausted."""


class DocumentsRejectedError(SearchClusterError):
    """Raised when an index is not replaced because the cluster rejected the documents in ``refused``."""

    def __init__(self, message: str, rejected_df: DataFrame) -> None:
        super().__init__(message)
        self.refused = rejected_df


@dataclass(frozen=True)
class HttpTransport:
    """HTTP transport for the cluster at ``url``. Pass credentials in ``headers``."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60.0

    def __call__(self, method: str, path: str, body: str) -> tuple[int, str]:
        headers = {"Content-Type": "application/json", **self.headers}
        request = urllib.request.Request(
            self.url.rstrip("/") + path, body.encode() or None, headers, method=method
        )
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read().decode()
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode(errors="replace")
        except (OSError, http.client.HTTPException) as error:
            return http.HTTPStatus.SERVICE_UNAVAILABLE, str(error)


@dataclass
class BulkResult:
    """Result of one bulk request. Each entry in ``refusals`` holds a rejected ``action`` and its ``error``."""

    documents: int
    accepted: int = 0
    retries: int = 0
    refusals: list[dict] = field(default_factory=list)


@dataclass(frozen=True)
class SearchCluster:
    """Search cluster client that retries transient failures with exponential backoff."""

    transport: Transport
    max_retries: int = 5
    first_pause_seconds: float = 1.0

    def create_index(
        self, name: str, mapping: Mapping[str, str], settings: Mapping = INDEX_SETTINGS
    ) -> None:
        """Create an index if it does not exist. ``mapping`` maps field names to field types."""
        properties = {
            column: {"type": kind, **KIND_OPTIONS.get(kind, {})}
            for column, kind in mapping.items()
        }
        body = {"settings": dict(settings), "mappings": {"properties": properties}}
        self._call(
            "PUT",
            f"/{name}",
            json.dumps(body),
            harmless_error="resource_already_exists_exception",
        )

    def refresh(self, name: str) -> None:
        """Refresh an index so that all indexed documents are searchable."""
        self._call("POST", f"/{name}/_refresh", "")

    def point_alias(self, alias: str, name: str) -> None:
        """Atomically switch an alias to the index ``name``."""
        remove_action = {"index": f"{alias}-*", "alias": alias, "must_exist": False}
        actions = [{"remove": remove_action}, {"add": {"index": name, "alias": alias}}]
        self._call("POST", "/_aliases", json.dumps({"actions": actions}))

    def deliver(self, actions: list[str]) -> BulkResult:
        """Send one bulk request, recursively splitting it in half if it is too large.

        Raises `SearchClusterError` when retries are exhausted, leaving Spark to retry the task.
        """
        result = BulkResult(len(actions))
        self._deliver(actions, result)
        return result

    def _deliver(self, actions: list[str], result: BulkResult) -> None:
        for attempt in self._attempts():
            result.retries += bool(attempt)
            status, response_body = self.transport(
                "POST", "/_bulk", "\n".join(actions) + "\n"
            )
            if status == http.HTTPStatus.REQUEST_ENTITY_TOO_LARGE:
                self._deliver_halves(actions, result)
                return
            if status < 300:
                actions = _process_bulk_response(
                    actions, json.loads(response_body)["items"], result
                )
            elif status not in RETRYABLE_STATUSES:
                raise SearchClusterError(
                    f"A bulk request failed with status {status}: {response_body}"
                )
            if not actions:
                return
        raise SearchClusterError(
            f"{len(actions)} documents undelivered after {self.max_retries} retries"
        )

    def _deliver_halves(self, actions: list[str], result: BulkResult) -> None:
        if len(actions) == 1:
            result.refusals.append(
                {"action": actions[0], "error": json.dumps("too large for a request")}
            )
        else:
            self._deliver(actions[: len(actions) // 2], result)
            self._deliver(actions[len(actions) // 2 :], result)

    def _call(
        self, method: str, path: str, body: str, harmless_error: str | None = None
    ) -> None:
        for _ in self._attempts():
            status, response_body = self.transport(method, path, body)
            if status < 300 or (harmless_error and harmless_error in response_body):
                return
            if status not in RETRYABLE_STATUSES:
                break
        raise SearchClusterError(
            f"{method} {path} failed with status {status}: {response_body}"
        )

    def _attempts(self) -> Iterator[int]:
        yield 0
        for retry in range(self.max_retries):
            time.sleep(self.first_pause_seconds * 2**retry * random.uniform(0.5, 1.0))
            yield retry + 1


@dataclass(frozen=True)
class DryRun:
    """Destination that writes bulk requests to ``folder`` instead of sending them to a cluster."""

    folder: str

    def actions(self, spark: SparkSession) -> DataFrame:
        """Return ``(_index, _id, _source)`` for each document in the stored requests, with ``_source`` as JSON."""
        reader = (
            spark.read.format("parquet")
            .schema("batch array<string>")
            .option("recursiveFileLookup", "true")
        )
        actions_df = read_files(reader, self.folder).select(
            explode("batch").alias("action")
        )
        action_metadata = from_json(
            substring_index("action", "\n", 1),
            "index struct<_index: string, _id: string>",
        )
        parsed_df = actions_df.select(
            action_metadata.alias("target"),
            substring_index("action", "\n", -1).alias("_source"),
        )
        return parsed_df.select("target.index.*", "_source")


Destination = SearchCluster | DryRun


def open_destination(
    spark: SparkSession, url: str | None = None, dry_run_folder: str | None = None
) -> Destination:
    """Return a `DryRun` if ``dry_run_folder`` is set, otherwise a client for ``url`` or ``spark.quayside.search.url``.

    ``spark.quayside.search.token`` is sent as the ``Authorization`` header.
    """
    if dry_run_folder:
        return DryRun(dry_run_folder)
    url = url or spark.conf.get(URL_SETTING, None)
    token = spark.conf.get(TOKEN_SETTING, None)
    if not url:
        raise ValueError(
            f"No search cluster: give its address, set {URL_SETTING}, or ask for a dry run."
        )
    return SearchCluster(HttpTransport(url, {"Authorization": token} if token else {}))


def build_bulk_requests(
    documents: DataFrame,
    index: str,
    document_id: Column | None,
    size: int = REQUEST_SIZE,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Build one row per bulk request. ``batch`` holds two-line index actions, capped by ``size`` and ``max_bytes``.

    If ``document_id`` is None, each ID is a content hash plus a sequence number that distinguishes duplicates. These
    IDs do not depend on where or when a document was stored, so they are stable across later loads and compactions.
    """
    source = json_text(struct("*")).alias("source")
    with_ids_df = (
        _with_content_ids(documents.select(source))
        if document_id is None
        else documents.select(source, document_id)
    )
    action_metadata = struct(
        lit(index).alias("_index"), col("id").cast("string").alias("_id")
    )
    action = concat(
        json_text(struct(action_metadata.alias("index"))), lit("\n"), "source"
    )
    return batch_texts(with_ids_df.toDF("source", "id"), action, size, max_bytes)


def send_documents(
    documents: DataFrame,
    index: str,
    document_id: Column | None,
    destination: Destination,
    size: int = REQUEST_SIZE,
) -> DataFrame:
    """Index documents without failing on rejected ones. In a dry run, ``accepted`` is always 0.

    Returns one `BulkResult` row per request. The result is materialized, so reading it does not resend any requests.
    """

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                asdict(destination.deliver(actions.as_py()))
                for actions in batch["batch"]
            ]
            yield pa.RecordBatch.from_pylist(results, _RECEIPT_SCHEMA)

    requests_df = build_bulk_requests(documents, index, document_id, size)
    if isinstance(destination, DryRun):
        return _store_requests(requests_df, f"{destination.folder}/{uuid.uuid4().hex}")
    destination.create_index(index, _infer_mapping(documents))
    results_df = materialize(
        requests_df.mapInArrow(send_partition, from_arrow_schema(_RECEIPT_SCHEMA))
    )
    destination.refresh(index)
    return results_df


def replace_documents(
    documents: DataFrame,
    alias: str,
    document_id: Column | None,
    destination: Destination,
    size: int = REQUEST_SIZE,
) -> DataFrame:
    """Load a new index ``<alias>-<random>``, then switch the alias to it so that readers never see a partial load.

    Any rejected document fails the job and leaves the alias unchanged. Old indices are left for the cluster to expire.
    """
    index = f"{alias}-{uuid.uuid4().hex}"
    results_df = send_documents(documents, index, document_id, destination, size)
    if isinstance(destination, SearchCluster):
        rejected_df = refused_documents(results_df)
        if rejection := rejected_df.first():
            raise DocumentsRejectedError(
                f"Kept the old {alias}, since a document was refused: {rejection.error}",
                rejected_df,
            )
        destination.point_alias(alias, index)
    return results_df


def refused_documents(results_df: DataFrame) -> DataFrame:
    """Return ``(action, error)`` for each rejected document so that it can be corrected and resent."""
    return results_df.select(inline("refusals"))


def _infer_mapping(documents: DataFrame) -> dict[str, str]:
    """Infer the field type of each supported column. Other columns are left to the cluster's dynamic mapping."""
    supported_types = [kind.data_type for kind in KINDS.values()]
    return {
        column.name: get_field_kind(column)
        for column in documents.schema
        if column.dataType in supported_types
    }


def _with_content_ids(documents: DataFrame) -> DataFrame:
    """Add a content-based ID to each ``source``. Heavily duplicated documents are split across tasks to avoid skew."""
    counts_df = documents.groupBy("source").agg(count("*").alias("copies"))
    chunks_df = counts_df.withColumn(
        "first", explode(sequence(lit(1), "copies", lit(_COPIES_PER_TASK)))
    )
    is_skewed = col("copies") > _COPIES_PER_TASK
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    balanced_df = chunks_df.where(~is_skewed).union(
        chunks_df.where(is_skewed).repartition(num_partitions, "source", "first")
    )
    sequence_numbers = sequence(
        "first", least("copies", col("first") + _COPIES_PER_TASK - 1)
    )
    digest = left(sha2("source", 256), lit(32))
    numbered_df = balanced_df.withColumn("digest", digest).withColumn(
        "number", explode(sequence_numbers)
    )
    return numbered_df.select("source", concat_ws("-", "digest", "number"))


def _store_requests(requests: DataFrame, folder: str) -> DataFrame:
    requests.write.parquet(folder)
    stored_df = read_files(
        requests.sparkSession.read.format("parquet").schema(requests.schema), folder
    )
    result = struct(F.size("batch"), lit(0), lit(0), array()).cast(
        from_arrow_schema(_RECEIPT_SCHEMA)
    )
    return stored_df.select(result.alias("receipt")).select("receipt.*")


def _process_bulk_response(
    actions: list[str], items: list[dict], result: BulkResult
) -> list[str]:
    """Record accepted and rejected actions in ``result`` and return the actions to retry."""
    retryable_actions = []
    for action, item in zip(actions, items, strict=True):
        outcome = item["index"]
        if outcome["status"] < 300:
            result.accepted += 1
        elif outcome["status"] in RETRYABLE_STATUSES:
            retryable_actions.append(action)
        else:
            result.refusals.append(
                {"action": action, "error": json.dumps(outcome.get("error"))}
            )
    return retryable_actions
