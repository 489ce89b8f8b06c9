"""Tests for loading, publishing and exporting facts, including reruns and crash recovery."""

import json
from datetime import datetime

import pytest

from quayside.plans.facts import (
    exports,
    inspection,
    loading,
    monitoring,
    publishing,
    queries,
)
from quayside.plans.facts.loading import (
    FACTS,
    QUARANTINE,
    LoadReconciliationError,
    LoadCounts,
)
from quayside.plans.facts.publishing import (
    AGGREGATIONS,
    COLOR_SUMMARY,
    STATE_SUMMARY,
    PublishCounts,
)
from quayside.sources.csv_files import CsvFiles, scan_lines
from quayside.sources.ledger import list_files
from quayside.sources.store import MissingIndexError
from tests.building import create_df, write_csv_files
from tests.comparison import assert_rows, run_sql

HEADER = "State,Color,Count\n"
VALID_FACTS = [
    ("CA", "Red", 10),
    ("CA", "Red", 10),
    (None, "Red, dark", 3),
    ("TX", "Blue", 7),
]


@pytest.fixture
def landed(tmp_path) -> str:
    return write_csv_files(
        tmp_path / "landed",
        clean=HEADER + 'CA,Red,10\nCA,Red,10\n,"Red, dark",+3\n',
        dirty="Count,Color,State\n 7 ,Blue,TX\n7.5,Blue,TX\n\n2147483648,Red,WA\n,Red\n",
        bare=HEADER,
    )


@pytest.fixture
def files(spark, landed) -> CsvFiles:
    return CsvFiles(scan_lines(spark, landed))


@pytest.mark.parametrize(
    "job", [publishing.aggregate_and_publish, loading.load_and_facet]
)
def test_missing_input_fails_job_before_writing(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError):
        job(spark, str(tmp_path / "absent"), str(tmp_path / "output"))
    assert list(tmp_path.iterdir()) == []


def test_publish_replaces_both_summaries_atomically(
    spark, landed, store, crash_on_publish
):
    previous_df = create_df(spark, "tallies", [(1, "NV", "Teal", 1)])
    publishing.publish_summaries(previous_df, store, datetime(2025, 1, 15))
    with crash_on_publish():
        publishing.aggregate_and_publish(spark, landed, store.location)
    assert_rows(
        store.read(STATE_SUMMARY), [("NV", 1, 1, 1.0, "2025-01-15T00:00:00.000000")]
    )
    assert_rows(
        store.read(COLOR_SUMMARY), [("Teal", 1, 1, "2025-01-15T00:00:00.000000")]
    )

    report = publishing.aggregate_and_publish(spark, landed, store.location)
    assert (report.records, report.published) == (7, PublishCounts(4, 3))
    assert report.schema == "struct<state:string,color:string,count:int>"
    assert report.leading_states == [("CA", 20), ("TX", 7), (None, 3), ("WA", None)]
    expected = [
        ("CA", 2, 20, 10.0),
        ("TX", 2, 7, 7.0),
        (None, 2, 3, 3.0),
        ("WA", 1, None, None),
    ]
    assert_rows(store.read(STATE_SUMMARY).drop("processed_at"), expected)


@pytest.mark.parametrize(
    "reader", [publishing.verify_summaries, publishing.dashboard_report]
)
def test_reports_require_published_summaries(store, reader):
    with pytest.raises(MissingIndexError):
        reader(store)


def test_category_counts_are_appended(spark, landed, store):
    for column in ("Color", "Absent"):
        publishing.publish_category_counts(spark, landed, store.location, column)
    assert_rows(
        store.read(AGGREGATIONS), [("Red", 4), ("Red, dark", 1), ("Blue", 2), (None, 7)]
    )


def test_second_load_appends_duplicate_facts(spark, landed, store, log):
    loading.load_and_facet(spark, landed, store.location)
    assert "Read 7 records: 4 indexed and 3 rejected (42.9%)" in log.text
    facets_df = loading.load_and_facet(spark, landed, store.location)
    assert_rows(store.read(FACTS), VALID_FACTS * 2)
    rejects = [
        (3, "7.5,Blue,TX", "not_integer"),
        (5, "2147483648,Red,WA", "out_of_range"),
        (6, ",Red", "missing"),
    ]
    assert_rows(store.read(QUARANTINE).select("line_no", "line", "reason"), rejects * 2)
    expected = [
        ("total", 1, None, 8),
        ("by_state", 1, "CA", 4),
        ("by_state", 2, "TX", 2),
    ]
    assert_rows(facets_df.filter("facet != 'by_color'"), expected)


def test_load_with_record_count_mismatch_is_not_published(files, store):
    loading.create_fact_index(store)
    files.record_count += 1
    with pytest.raises(LoadReconciliationError, match="Read 8 records"):
        loading.load_facts(files, store)
    assert_rows(store.read(FACTS), [])


def test_single_invalid_record_rejects_entire_file(files, store, log):
    loading.create_fact_index(store)
    file_status_df = loading.load_valid_files(files, store)
    assert_rows(
        file_status_df.drop("file_id"),
        [("loaded", 3, None), ("failed", 4, 3), ("empty", 0, None)],
    )
    assert_rows(store.read(FACTS), VALID_FACTS[:3])
    assert_rows(store.read(loading.FILE_VERDICTS), file_status_df.collect())
    assert "1 files were not loaded" in log.text
    assert "dirty.csv was not loaded: line 3" in log.text


def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    spark, landed, store, crash_on_publish
):
    file_ids = list_files(spark, landed)
    loading.create_fact_index(store, traced_to=file_ids)
    first_batch_counts = loading.load_in_batches(
        file_ids,
        lambda paths: scan_lines(spark, paths),
        store,
        "march",
        files_per_step=2,
        max_steps=1,
    )
    assert first_batch_counts == LoadCounts(3, 0)
    with crash_on_publish():
        loading.resume_load(spark, landed, store.location, "march")
    assert store.read(FACTS).count() == 3

    assert loading.resume_load(spark, landed, store.location, "march") == LoadCounts(
        1, 3
    )
    assert loading.resume_load(spark, landed, store.location, "march") == LoadCounts(
        0, 0
    )
    assert_rows(store.read(FACTS).drop("file_id"), VALID_FACTS)
    assert loading.resume_load(spark, landed, store.location, "april") == LoadCounts(
        4, 3
    )


def test_batch_with_record_count_mismatch_is_not_published(
    spark, landed, store, monkeypatch
):
    checked_facts = loading.checked_facts
    with monkeypatch.context() as patch, pytest.raises(
        LoadReconciliationError, match="Read 7 records"
    ):
        patch.setattr(
            loading,
            "checked_facts",
            lambda *args: checked_facts(*args).filter("line_no != 6"),
        )
        loading.resume_load(spark, landed, store.location, "march")
    assert loading.resume_load(spark, landed, store.location, "march") == LoadCounts(
        4, 3
    )


def test_load_logs_runs_and_alerts_only_above_five_percent_error_rate(
    spark, tmp_path, store
):
    contents = {
        "limit": HEADER + "CA,Red,1\n" * 19 + "x",
        "beyond": HEADER + "CA,Red,1\n" * 18 + "x",
        "bare": HEADER,
    }
    input_dir = write_csv_files(tmp_path / "landed", **contents)
    runs_df = monitoring.load_with_log(
        spark, input_dir, store.location, str(tmp_path / "log"), "nightly"
    )
    metrics_df = runs_df.select(
        "documents_indexed", "documents_rejected", "error_rate", "error_alert"
    )
    assert_rows(
        metrics_df, [(19, 1, 0.05, False), (18, 1, 1 / 19, True), (0, 0, None, False)]
    )
    assert runs_df.filter("seconds > 0 and slow_alert").count() == 3
    assert_rows(
        store.read(monitoring.LOAD_ALERTS).filter("rule != 'slow'").select("observed"),
        [(1 / 19,)],
    )
    assert (store.read(FACTS).count(), store.read(QUARANTINE).count()) == (37, 2)


def test_crashed_load_is_logged_as_failed(
    spark, tmp_path, landed, store, crash_on_publish
):
    with crash_on_publish():
        monitoring.load_with_log(
            spark, landed, store.location, str(tmp_path / "log"), "nightly"
        )
    runs_df = monitoring.load_with_log(
        spark, landed, store.location, str(tmp_path / "log"), "nightly"
    )
    assert_rows(
        runs_df.groupBy("failed").sum("documents_indexed"), [(True, 0), (False, 4)]
    )
    failures_df = store.read(monitoring.LOAD_ALERTS).filter("rule = 'failures'")
    assert_rows(failures_df, [("failures", "nightly", None, None, 3.0)])


def test_resume_load_handles_special_characters_in_paths(spark, tmp_path, store):
    write_csv_files(tmp_path / "são paulo 1", sibling=HEADER + "TX,Red,1\nTX,Red,2\n")
    input_dir = write_csv_files(
        tmp_path / "são paulo [1]", **{"100% [new] #1+2": HEADER + "CA,Red,1\n"}
    )
    load_counts = [
        loading.resume_load(spark, input_dir, store.location, "march") for _ in range(2)
    ]
    assert load_counts == [LoadCounts(1, 0), LoadCounts(0, 0)]


def test_retry_after_type_widening_recovers_only_in_range_records_once(files, store):
    loading.create_fact_index(store)
    loading.load_facts(files, store)
    loading.widen_count(store)
    assert_rows(loading.retry_quarantined(store).drop("file_id"), [(3, 1, 2, 2**31)])
    assert_rows(loading.retry_quarantined(store).drop("file_id"), [(2, 0, 2, 0)])
    assert_rows(store.read(FACTS), [*VALID_FACTS, ("WA", "Red", 2**31)])
    assert_rows(
        store.read(QUARANTINE).select("reason"), [("not_integer",), ("missing",)]
    )


def test_reconcile_detects_missing_records(spark, landed, files, store):
    loading.resume_load(spark, landed, store.location, "march")
    store.replace(QUARANTINE, store.read(QUARANTINE).filter("reason != 'missing'"))
    assert_rows(
        loading.reconcile(files, store).drop("file_id"),
        [(3, 3, 0, True), (4, 1, 2, False), (0, 0, 0, False)],
    )
    store.replace(FACTS, store.read(FACTS).limit(0))
    with pytest.raises(LoadReconciliationError, match="No document"):
        loading.reconcile(files, store, fail_if_empty=True)


def test_merge_is_idempotent(spark, files, store, crash_on_publish):
    publishing.merge_facts(
        create_df(
            spark, "state string, count int", [("CA", 1), ("CA", None), ("NV", 2)]
        ),
        store,
        "a",
    )
    with crash_on_publish():
        publishing.merge_files(files, store, "b")
    for _ in range(2):
        publishing.merge_files(files, store, "b")
    expected = [("CA", 4, 21, 7.0, "updated"), ("NV", 1, 2, 2.0, "kept")]
    expected += [("TX", 1, 7, 7.0, "inserted"), (None, 1, 3, 3.0, "inserted")]
    assert_rows(publishing.read_merged_summary(store, "b"), expected)
    assert store.read(QUARANTINE).count() == 3


def test_profile_text_counts_characters_and_bytes(spark, tmp_path):
    lines_df = scan_lines(spark, write_csv_files(tmp_path, notes="é😀\r\n\n   \n\t"))
    assert_rows(inspection.profile_text(lines_df).drop("file_id"), [(4, 2, 6, 10, 3)])


def test_each_state_maps_to_one_deterministic_shard(spark, sample_dir, awkward_dir):
    shard_maps = []
    for data_dir in (sample_dir, awkward_dir):
        result_df = queries.partitioned_write(spark, data_dir)
        expected = run_sql(
            data_dir, 'SELECT state, count(*), sum("count") FROM tallies GROUP BY state'
        )
        assert_rows(result_df.drop("partition_no"), expected)
        shard_maps.append(dict(result_df.select("state", "partition_no").collect()))
    assert set(shard_maps[0].values()) == set(range(10))
    assert [shard_maps[0][state] for state in ("CA", "", None)] == [
        shard_maps[1][state] for state in ("CA", "", None)
    ]


def test_export_actions_supports_one_request_per_file(spark, tmp_path):
    documents_df = create_df(
        spark, "state string, count int", [(None, 1)] * 25
    ).repartition(1)
    counts = exports.export_actions(
        documents_df,
        "copy",
        str(tmp_path / "out"),
        request_size=10,
        requests_per_file=1,
    )
    requests = [path.read_text().splitlines() for path in tmp_path.glob("out/*.txt")]
    assert counts == exports.ExportCounts(actions=25, requests=3)
    assert sorted(map(len, requests)) == [5, 10, 10]
    assert json.loads(requests[0][0]) == {
        "_index": "copy",
        "_source": {"state": None, "count": 1},
    }
