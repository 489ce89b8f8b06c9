"""Tests for running jobs through the CLI."""

from datetime import datetime, timedelta

import pytest

from quayside.cli import build_parser, main
from quayside.sources.tables import table_path
from quayside.sources.warehouse import get_embedded_warehouse
from tests.building import write_csv_files, write_rows
from tests.comparison import assert_rows


@pytest.fixture
def run(spark, capsys):
    def run_command(*args: object) -> str:
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run_command


def test_arguments_are_parsed_to_parameter_types():
    parse = build_parser().parse_args
    args = parse(
        [
            "--conf",
            "a=b=c",
            "stream-payment-bursts",
            "in",
            "out",
            "progress",
            "--pause",
            "90",
        ]
    )
    assert (args.conf, args.pause, args.min_payments) == (
        [("a", "b=c")],
        timedelta(seconds=90),
        5,
    )
    assert parse(["train-fraud-model", "in", "model", "2025-03-22"]).cutoff == datetime(
        2025, 3, 22
    )
    assert parse(["check-load", "in", "out", "--fail-if-empty"]).fail_if_empty is True


def test_save_option_writes_result_to_parquet(spark, run, tmp_path):
    run("--save", tmp_path / "squares", "smoke-test", "--size", 10)
    assert_rows(
        spark.read.parquet(str(tmp_path / "squares")),
        [(number, number**2) for number in range(10)],
    )


def test_publishing_and_reporting(run, tmp_path):
    landing_dir = write_csv_files(
        tmp_path / "landed", facts="State,Color,Count\nCA,Red,1200\nCA,Red,1\n"
    )
    assert "records=2" in run("aggregate-and-publish", landing_dir, tmp_path / "out")
    assert "1. CA: 1,201 (média: 600.50)" in run("report-summaries", tmp_path / "out")


def test_loading_and_querying_facts(run, tmp_path):
    landing_dir = write_csv_files(
        tmp_path / "landed",
        facts="State,Color,Count\nCA,Red,1\nCA,Teal,2\nTX,Blue,30\n",
    )
    output_dir = tmp_path / "out"
    assert "|Count|int" in run("inspect-files", landing_dir)
    assert "|loaded|" in run("load-strictly", landing_dir, output_dir)
    assert "|Blue" in run("find-documents", output_dir, "facts", "state", "TX")
    assert "|Teal" not in run(
        "top-documents", output_dir, "facts", "count", "--size", 1
    )
    assert "|CA   |2 " in run("facet", output_dir, "facts", "state")
    assert "|true" in run("check-load", landing_dir, output_dir)
    assert "actions=3" in run(
        "export-index", output_dir, "facts", "copy", tmp_path / "actions"
    )
    assert "|inserted|" in run("merge-summary", landing_dir, output_dir, "march")


def test_training_and_scoring(run, tmp_path, awkward_dir):
    payments_path = table_path(awkward_dir, "payments")
    readings_path = table_path(awkward_dir, "readings")
    assert "|probability" in run(
        "train-fraud-model", payments_path, tmp_path / "model", "2025-03-18"
    )
    assert "|prediction" in run("score-payments", payments_path, tmp_path / "model")
    assert "|forecast" in run(
        "forecast-temperatures", readings_path, tmp_path / "out", "2025-03-18"
    )


def test_streaming_ingestion_and_index_maintenance(run, tmp_path):
    for name in ("first", "second"):
        landing_dir = write_csv_files(
            tmp_path / "landed",
            **{name: "State,Color,Count\nCA,Red,1\nCA,Red,9999999999\n"}
        )
        run("stream-file-arrival", landing_dir, tmp_path / "out", tmp_path / "progress")
    run("retry-rejects", tmp_path / "out")
    assert "files_after=1" in run(
        "compact-indices", tmp_path / "out", "--name", "facts"
    )
    assert run("count-documents", tmp_path / "out") == "{'facts': 4, 'quarantine': 0}\n"
    assert run("list-removable", tmp_path / "out").count("/data/") == 3


def test_loading_and_searching_documents(run, tmp_path):
    rows = [
        {"doc_id": 4711, "description": "Frozen crate"},
        {"doc_id": 4712, "description": "Dry box"},
    ]
    run(
        "load-documents",
        write_rows(tmp_path / "raw.parquet", "raw_docs", rows),
        tmp_path / "out",
    )
    run("index-terms", tmp_path / "out")
    hits = run("search", tmp_path / "out", "CRATE")
    assert "|4711" in hits
    assert "|4712" not in hits


def test_loading_dataset_into_lake_and_warehouse_is_idempotent(spark, run, tmp_path):
    warehouse = get_embedded_warehouse(spark)
    lake_dir = tmp_path / "lake"
    with pytest.raises(FileNotFoundError):
        run("land-dataset", tmp_path / "absent", "csv", lake_dir, "prices")
    assert not lake_dir.exists()
    source_dir = write_csv_files(
        tmp_path / "upload", prices='id,net price,name\n1,2.5,"two\nlines "\n1,,\n'
    )
    run("land-dataset", source_dir, "csv", lake_dir, "prices")
    assert run("load-warehouse", lake_dir, "prices", warehouse.url, "prices") == "2\n"
    assert (
        run(
            "onboard-dataset", source_dir, "csv", lake_dir, "prices", warehouse.url
        ).count("|net price")
        == 2
    )
    assert_rows(warehouse.read("prices"), [(1, 2.5, "two\nlines "), (1, None, None)])


def test_unknown_query_error_lists_available_queries(run):
    with pytest.raises(LookupError, match="state_summary"):
        run("query", "state_sumary", "tables")
