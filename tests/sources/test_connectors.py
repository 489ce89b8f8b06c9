"""Tests for the data lake, warehouse and topic connectors."""

import atexit
import tempfile
import time
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lpad, timestamp_millis
from quayside.sources.topics import KafkaTopic, open_topic
from quayside.sources.warehouse import Warehouse, get_embedded_warehouse
from tests.building import create_df
from tests.comparison import assert_rows

TEXTS = [
    None,
    "",
    " ",
    "null",
    " padded ",
    'a "b", c',
    "back\\",
    "two\r\nlines\n",
    "007",
    "\\N",
    "倉庫😀",
]


def test_warehouse_replace_preserves_values_and_is_idempotent(spark):
    last_sale = datetime(2025, 3, 9, 2, 30, 0, 1)
    revenue = Decimal("1234567890123456789012345678.91")
    rows = [
        (date(2025, 3, day), text, revenue, last_sale)
        for day, text in enumerate(TEXTS, start=1)
    ] + [(None,) * 4]
    sales_df = create_df(
        spark,
        "day date, state string, revenue decimal(30,2), last_sale timestamp_ntz",
        rows,
    )
    warehouse = get_embedded_warehouse(spark)
    assert [
        warehouse.replace("sales", sales_df, "revenue DECIMAL(30,2)") for _ in range(2)
    ] == [len(rows)] * 2
    assert_rows(
        warehouse.read("sales", "day", (date(2025, 3, 3), date(2025, 3, 8))), rows
    )
    assert warehouse.read("sales").filter(col("state") == "").count() == 1


def test_embedded_warehouse_persists_to_disk_and_cleans_up_on_exit(
    spark, tmp_path, monkeypatch
):
    exit_handlers = []
    unrelated_file = tmp_path / "neighbour"
    unrelated_file.touch()
    with monkeypatch.context() as patch:
        patch.setattr(tempfile, "tempdir", str(tmp_path))
        patch.setattr(
            atexit,
            "register",
            lambda *args, **kwargs: exit_handlers.append(partial(*args, **kwargs)),
        )
        warehouse = get_embedded_warehouse(spark)
    row_count, length = 2_000, 1_000
    assert (
        warehouse.replace(
            "texts",
            spark.range(row_count).select(lpad(F.hex("id"), length, "0").alias("text")),
        )
        == row_count
    )
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*") if path.is_file())
        > row_count * length
    )
    for handler in exit_handlers:
        handler()
    assert list(tmp_path.iterdir()) == [unrelated_file]


def test_warehouse_retries_load_that_wrote_duplicates(spark, monkeypatch):
    original_load, load_calls = Warehouse._load, []

    def load_with_simulated_task_retry(warehouse, table, df, column_types):
        load_calls.append(table)
        original_load(
            warehouse, table, df.union(df) if len(load_calls) == 1 else df, column_types
        )

    monkeypatch.setattr(Warehouse, "_load", load_with_simulated_task_retry)
    warehouse = get_embedded_warehouse(spark)
    warehouse.replace("numbers", spark.range(2), "id BIGINT")
    assert_rows(warehouse.read("numbers"), [(0,), (1,)])


def test_failed_warehouse_update_leaves_table_unchanged(spark):
    warehouse = get_embedded_warehouse(spark)
    warehouse.replace("numbers", spark.range(2))
    with pytest.raises(Exception, match="number of values"):
        warehouse.replace_by(
            "numbers", spark.range(1).withColumn("surplus", lit(1)), "id"
        )
    assert_rows(warehouse.read("numbers"), [(0,), (1,)])


def test_warehouse_update_avoids_quadratic_row_comparison(spark):
    def make_devices_df(day: date | None, count: int):
        return spark.range(count).select(
            lit(day).cast("date").alias("day"), F.hex("id").alias("name")
        )

    day1 = date(2025, 3, 1)
    day2 = date(2025, 3, 2)
    row_count = 50_000
    warehouse = get_embedded_warehouse(spark)
    warehouse.create("devices", like=make_devices_df(None, 0))
    warehouse.replace_by(
        "devices",
        make_devices_df(day1, row_count)
        .union(make_devices_df(day2, 3))
        .union(make_devices_df(None, 2)),
        "day",
    )
    start = time.monotonic()
    assert (
        warehouse.replace_by(
            "devices",
            make_devices_df(day2, row_count).union(make_devices_df(None, 1)),
            "day",
        )
        == row_count + 1
    )
    elapsed_seconds = time.monotonic() - start
    assert_rows(
        warehouse.read("devices").groupBy("day").count(),
        [(day1, row_count), (day2, row_count), (None, 3)],
    )
    assert elapsed_seconds < 30


def test_topic_retains_all_published_messages(spark, tmp_path):
    payloads = [(None,), (b"",), (b"\xff\n",)]
    topic = open_topic(spark, str(tmp_path / "topic [1]"))
    with pytest.raises(FileNotFoundError, match="Topic"):
        topic.replay()
    for _ in range(2):
        topic.create()
        assert topic.publish(create_df(spark, "value binary", payloads)) == 3
    assert_rows(topic.replay(), payloads * 2)


def test_kafka_records_are_mapped_to_table_schema(spark):
    schema = "topic string, partition int, offset bigint, millis bigint, value binary"
    payload = b'{"doc_id": 7, "state": "CA", "count": 3}'
    records_df = create_df(
        spark,
        schema,
        [("facts", 2, 40, 1741487400000, payload), ("facts", 2, 41, 0, None)],
    )
    mock_session = MagicMock()
    mock_options = (
        mock_session.readStream.format.return_value.option.return_value.options
    )
    mock_options.return_value.load.return_value = records_df.withColumn(
        "timestamp", timestamp_millis("millis")
    )

    # The broker addresses are fake.
    topic = open_topic(mock_session, "kafka://one.invalid:9092,two.invalid:9092/facts")
    assert topic == KafkaTopic(
        mock_session, "one.invalid:9092,two.invalid:9092", "facts"
    )
    assert_rows(
        topic.stream_messages().limit(1),
        [("facts", 2, 40, datetime(2025, 3, 9, 2, 30), payload)],
    )
    assert not topic.holds_rows
    assert mock_options.call_args.kwargs["startingOffsets"] == "earliest"
