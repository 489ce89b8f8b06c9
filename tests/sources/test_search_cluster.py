"""Tests for the search cluster client. All responses, URLs and tokens are fake."""

import io
import json
import sys
import urllib.error
import uuid
from dataclasses import dataclass
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quayside.plans.facts import exports
from quayside.sources import search_cluster
from quayside.sources.search_cluster import (
    DryRun,
    HttpTransport,
    BulkResult,
    SearchCluster,
    SearchClusterError,
    refused_documents,
    replace_documents,
    send_documents,
)
from tests.building import create_df, write_csv_files
from tests.comparison import assert_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def make_bulk_response(*statuses: int) -> tuple[int, str]:
    items = [
        {"index": {"status": status, **({"error": "no"} if status >= 300 else {})}}
        for status in statuses
    ]
    return 200, json.dumps({"items": items})


def make_mock_cluster(*responses: tuple[int, str]) -> SearchCluster:
    return SearchCluster(
        MagicMock(side_effect=responses), max_retries=2, first_pause_seconds=0.0
    )


@dataclass(frozen=True)
class RecordingTransport:
    """Fake transport that records each request to a file and rejects documents containing ``unwanted``."""

    folder: Path

    def __call__(self, method: str, path: str, body: str) -> tuple[int, str]:
        (self.folder / uuid.uuid4().hex).write_text(json.dumps([method, path, body]))
        return make_bulk_response(
            *[400 if "unwanted" in line else 201 for line in body.split("\n")[1::2]]
        )

    def bodies(self, endpoint: str) -> list[str]:
        requests = [json.loads(file.read_text()) for file in self.folder.iterdir()]
        return [body for _, path, body in requests if path == endpoint]

    def documents(self) -> dict[tuple[str, str], dict]:
        lines = [
            json.loads(line)
            for body in self.bodies("/_bulk")
            for line in body.split("\n")[:-1]
        ]
        pairs = zip(lines[::2], lines[1::2], strict=True)
        return {
            (action["index"]["_index"], action["index"]["_id"]): document
            for action, document in pairs
        }


@pytest.fixture
def recorder(tmp_path, monkeypatch) -> RecordingTransport:
    """Patch ``HttpTransport`` so that requests to any URL go to one ``RecordingTransport``."""
    (tmp_path / "requests").mkdir()
    transport = RecordingTransport(tmp_path / "requests")
    monkeypatch.setattr(search_cluster, "HttpTransport", lambda *_: transport)
    return transport


def test_bisects_oversized_request_to_isolate_oversized_document():
    cluster = make_mock_cluster(
        (413, ""),
        make_bulk_response(201),
        (413, ""),
        (413, ""),
        make_bulk_response(201),
    )
    assert cluster.deliver(["a", "b", "c"]) == BulkResult(
        3, 2, 0, [{"action": "b", "error": '"too large for a request"'}]
    )


def test_retries_only_documents_with_transient_errors():
    cluster = make_mock_cluster(
        (503, "busy"), make_bulk_response(201, 429, 400), make_bulk_response(200)
    )
    result = cluster.deliver(["a", "b", "c"])
    assert result == BulkResult(
        documents=3, accepted=2, retries=2, refusals=[{"action": "c", "error": '"no"'}]
    )
    assert [call.args[2] for call in cluster.transport.call_args_list] == [
        "a\nb\nc\n",
        "a\nb\nc\n",
        "b\n",
    ]


def test_delivery_fails_on_exhausted_retries_or_rejected_request():
    with pytest.raises(SearchClusterError, match="undelivered after 2 retries"):
        make_mock_cluster(*[make_bulk_response(429)] * 3).deliver(["a"])
    with pytest.raises(SearchClusterError, match="401"):
        make_mock_cluster((401, "who are you")).deliver(["a"])


def test_creates_index_with_mapping_if_not_exists():
    mapping = {"state": "keyword", "description": "text", "created_at": "date"}
    cluster = make_mock_cluster(
        (429, ""),
        (400, '{"error": {"type": "resource_already_exists_exception"}}'),
        (403, "closed"),
    )
    cluster.create_index("documents", mapping)
    method, path, body = cluster.transport.call_args.args
    assert (method, path) == ("PUT", "/documents")
    assert json.loads(body)["mappings"]["properties"] == {
        "state": {"type": "keyword"},
        "description": {"type": "text", "analyzer": "standard"},
        "created_at": {
            "type": "date",
            "format": "strict_date_optional_time||epoch_millis",
        },
    }
    with pytest.raises(SearchClusterError, match="closed"):
        cluster.create_index("documents", mapping)


def test_http_transport_maps_responses_and_errors_to_status_codes(monkeypatch):
    response = MagicMock(status=200, read=lambda: b"fine")
    response.__enter__.return_value = response
    http_error = urllib.error.HTTPError("", 400, "", None, io.BytesIO(b"bad"))
    urlopen = MagicMock(
        side_effect=[response, http_error, ConnectionResetError("reset")]
    )
    monkeypatch.setattr("urllib.request.urlopen", urlopen)
    transport = HttpTransport(
        "https://search.invalid/", {"Authorization": "ApiKey made-up"}
    )
    assert [transport("POST", "/_bulk", "é\n") for _ in range(3)] == [
        (200, "fine"),
        (400, "bad"),
        (503, "reset"),
    ]
    (request,) = urlopen.call_args.args
    assert (request.full_url, request.data) == (
        "https://search.invalid/_bulk",
        "é\n".encode(),
    )
    assert request.get_header("Authorization") == "ApiKey made-up"


def test_tasks_send_each_document_once_and_record_rejections(spark, tmp_path):
    texts = ["unwanted", None, 'two\nlines "é"', *["equal"] * 20]
    documents_df = create_df(
        spark, "id int, text string", enumerate(texts)
    ).repartition(3)
    recorder = RecordingTransport(tmp_path)
    results_df = send_documents(
        documents_df, "texts", col("id"), SearchCluster(recorder), size=5
    )

    assert_rows(
        results_df.agg(F.sum("documents"), F.sum("accepted"), F.max("documents")),
        [(23, 22, 5)],
    )
    (rejection,) = refused_documents(results_df).collect()
    assert (
        rejection.action
        == '{"index":{"_index":"texts","_id":"0"}}\n{"id":0,"text":"unwanted"}'
    )
    assert len(recorder.bodies("/_bulk")) == results_df.count()
    assert recorder.documents() == {
        ("texts", str(doc_id)): {"id": doc_id, "text": text}
        for doc_id, text in enumerate(texts)
    }


def test_swaps_alias_only_after_load_without_rejections(spark, tmp_path):
    documents_df = create_df(spark, "text string", [("fine",), ("unwanted",)])
    recorder = RecordingTransport(tmp_path)
    with pytest.raises(SearchClusterError, match="Kept the old texts"):
        replace_documents(documents_df, "texts", col("text"), SearchCluster(recorder))
    assert recorder.bodies("/_aliases") == []

    replace_documents(
        documents_df.filter("text = 'fine'"),
        "texts",
        col("text"),
        SearchCluster(recorder),
    )
    (body,) = recorder.bodies("/_aliases")
    add_action = json.loads(body)["actions"][-1]["add"]
    assert add_action["alias"] == "texts"
    assert [
        doc_id for index, doc_id in recorder.documents() if index == add_action["index"]
    ] == ["fine"]


@pytest.mark.parametrize("dry_run", [True, False])
def test_reports_delivery_counts_for_facts_and_summaries(
    spark, tmp_path, store, recorder, dry_run
):
    facts_df = create_df(
        spark,
        "tallies",
        [(1, "CA", "Red", 5), (2, "CA", "Red", 5), (3, None, "", None), (4, "", "", 1)],
    )
    report_df = exports.send_facts(
        facts_df,
        store,
        DryRun(str(tmp_path / "dry")) if dry_run else SearchCluster(recorder),
    )
    doc_counts = {"facts": 4, "state_summary": 3, "color_summary": 2}
    expected = [
        (name, dry_run, count, 0 if dry_run else count, 0, 0)
        for name, count in doc_counts.items()
    ]
    assert_rows(report_df.drop("requests"), expected)
    assert len(recorder.documents()) == (0 if dry_run else sum(doc_counts.values()))


def test_job_requires_cluster_url_unless_dry_run(spark, tmp_path, store):
    with pytest.raises(ValueError, match="No search cluster"):
        exports.load_and_send(
            spark,
            write_csv_files(tmp_path / "landed", facts="State,Color,Count\n"),
            store.location,
        )
    assert store.names() == []


@pytest.mark.parametrize("color", ["Red", "unwanted"])
def test_csv_indexing_is_idempotent_and_stores_rejections(
    spark, tmp_path, store, recorder, color
):
    landing_dir = write_csv_files(
        tmp_path / "landed",
        facts=f"State,Color,Count\nCA,{color},1\nCA,{color},1\nTX,Blue,x\n",
    )

    def run_export() -> None:
        exports.load_and_send(
            spark, landing_dir, store.location, "https://search.invalid"
        )

    if color == "unwanted":
        with pytest.raises(SearchClusterError, match="Kept the old color_summary"):
            run_export()
        expected_rejections = [
            ("facts", '"no"'),
            ("facts", '"no"'),
            ("color_summary", '"no"'),
        ]
        assert_rows(
            store.read(exports.REJECTED_DOCUMENTS).drop("action"), expected_rejections
        )
    else:
        run_export()
        run_export()
        assert len(recorder.bodies("/_aliases")) == 4
    facts = [
        document
        for (index, _), document in recorder.documents().items()
        if index == "facts"
    ]
    assert facts == [{"state": "CA", "color": color, "count": 1}] * 2
    assert_rows(
        store.read("state_summary").select("state", "total_count"),
        [("CA", 2), ("TX", None)],
    )
