"""Tests for streaming ingestion of files, facts and raw messages. The corrupt payloads are synthetic."""

from datetime import datetime

from quayside.plans.facts.loading import FACTS, QUARANTINE
from quayside.plans.facts.publishing import STATE_SUMMARY
from quayside.session import session_settings
from quayside.sources.shards import SHARD
from quayside.streaming import facts, messages
from tests.building import write_csv_files
from tests.comparison import assert_rows

MONDAY = datetime(2025, 3, 3, 23, 59)
TUESDAY = datetime(2025, 3, 4)
PAYLOAD = b'{"id": 1, "name": "probe", "temperature": 4}'


def test_each_new_file_is_loaded_exactly_once(rig_for, store):
    harness = rig_for(facts.load_arriving_files)
    harness.run()
    assert_rows(store.read(FACTS), [])
    write_csv_files(harness.source, first="State,Color,Count\nCA,Red,1\nCA,Red,one\n")
    harness.run()
    write_csv_files(
        harness.source,
        second="\nCount,State\n2,TX\n",
        equal="State,Color,Count\nCA,Red,1\n",
    )
    harness.run()
    harness.repeat_last_batch()
    assert_rows(
        store.read(FACTS), [("CA", "Red", 1), ("CA", "Red", 1), ("TX", None, 2)]
    )
    assert_rows(store.read(QUARANTINE).select("line_no", "line"), [(3, "CA,Red,one")])


def test_running_summary_includes_all_batches_after_crash_recovery(
    rig_for, store, crash_on_publish
):
    harness = rig_for(facts.keep_state_summary, "tallies")
    harness.feed([(1, "CA", "Red", 4), (2, None, "Red", None)])
    harness.repeat_last_batch()
    with crash_on_publish():
        harness.feed([(3, None, "Red", 3), (4, "", "Red", 1)])
    assert_rows(
        store.read(STATE_SUMMARY).drop(SHARD),
        [("CA", 1, 4, 4.0), (None, 1, None, None)],
    )
    harness.run()
    assert_rows(
        store.read(STATE_SUMMARY).drop(SHARD),
        [("CA", 1, 4, 4.0), (None, 2, 3, 3.0), ("", 1, 1, 1.0)],
    )


def test_each_message_is_indexed_or_quarantined_exactly_once(
    rig_for, store, crash_on_publish
):
    harness = rig_for(messages.index_messages, "topic_messages")
    harness.feed([("t", 0, 1, MONDAY, PAYLOAD), ("t", 0, 2, MONDAY, b"\xff")])
    with crash_on_publish():
        harness.feed([("t", 0, 3, TUESDAY, PAYLOAD)])
    harness.run()
    harness.repeat_last_batch()
    assert_rows(
        store.read(messages.MESSAGES),
        [("t", 0, offset, 1, "probe", 4.0) for offset in (1, 3)],
    )
    assert_rows(
        store.read(messages.QUARANTINE), [("t", 0, 2, MONDAY, "bad_utf8", b"\xff")]
    )


def test_archive_preserves_raw_bytes_and_partitions_by_topic_and_day(
    spark, rig_for, store, tmp_path
):
    records = [
        ("a/b", 0, 1, MONDAY, b"\xff"),
        ("t", 0, 1, MONDAY, None),
        ("é" * 300, 0, 2, TUESDAY, b""),
    ]
    harness = rig_for(messages.archive_messages, "topic_messages")
    harness.feed(records[:2])
    harness.feed(records[2:])
    harness.repeat_last_batch()
    assert_rows(
        messages.read_archive(spark, store.location).drop("topic_folder", "day"),
        records,
    )
    assert len(list(tmp_path.glob("store/topic_folder=*/day=*"))) == 3


def test_archive_file_count_is_independent_of_input_partition_count(
    spark, rig_for, tmp_path
):
    harness = rig_for(messages.archive_messages, "topic_messages")
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "12"}):
        harness.feed(
            *[
                [
                    ("t", 0, offset, MONDAY, PAYLOAD),
                    ("t", 0, 50 + offset, TUESDAY, None),
                ]
                for offset in range(12)
            ]
        )
    assert len(list(tmp_path.glob("store/*/*/*.parquet"))) == 2
