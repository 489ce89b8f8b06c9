"""Tests for dead-letter handling in typed streams. The malformed messages are synthetic."""

from datetime import datetime

import pytest

from quayside.plans.facts.publishing import STATE_SUMMARY
from quayside.sources.shards import SHARD
from quayside.streaming import facts, messages
from quayside.streaming.typed import DEAD_LETTERS
from tests.building import write_rows
from tests.comparison import assert_rows

NOW = datetime(2025, 3, 3)
FACT_PAYLOAD = b'{"doc_id": 7, "state": "CA", "count": 3}'


def records(*payloads: bytes | None, start: int = 0) -> list[tuple]:
    return [
        ("t", 0, offset, NOW, payload) for offset, payload in enumerate(payloads, start)
    ]


def test_invalid_and_null_payloads_are_dead_lettered_without_failing_job(
    rig_for, store, log
):
    harness = rig_for(facts.keep_state_summary, "topic_messages")
    harness.feed(records(FACT_PAYLOAD, b"ping", None))
    harness.repeat_last_batch()
    harness.feed(records(FACT_PAYLOAD, start=3))
    assert_rows(
        store.read(DEAD_LETTERS),
        [("t", 0, 1, NOW, "bad_json", b"ping"), ("t", 0, 2, NOW, "empty", None)],
    )
    assert_rows(store.read(STATE_SUMMARY).drop(SHARD), [("CA", 2, 6, 3.0)])
    assert "3 messages read, 1 good, 2 quarantined" in log.text


def test_strict_mode_fails_before_writing_any_rows(rig_for, store):
    with pytest.raises(Exception, match="Undecodable message.*msg_offset=1"):
        rig_for(facts.keep_state_summary, "topic_messages", strict=True).feed(
            records(FACT_PAYLOAD, b"ping")
        )
    assert_rows(store.read(STATE_SUMMARY), [])
    assert_rows(store.read(DEAD_LETTERS), [])


def test_crash_between_dead_letter_and_alert_writes_creates_no_duplicates(
    rig_for, store, tmp_path, monkeypatch
):
    original_stage = type(store).stage

    def fail_on_alerts(self, name, *args):
        assert name != messages.ALERTS, "stopped"
        return original_stage(self, name, *args)

    registry_path = write_rows(
        tmp_path / "devices.parquet", "devices", [("a", None, 0.0, 8.0)]
    )
    payloads = [
        b'{"id": 1, "name": "a", "temperature": %d}' % temperature
        for temperature in (9, 9, 8, -1)
    ]
    harness = rig_for(
        messages.raise_message_alerts, "topic_messages", registry=registry_path
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(type(store), "stage", fail_on_alerts)
        harness.feed(
            records(
                *payloads,
                b"",
                None,
                b"\xff",
                b'{"id": "1", "name": "a", "temperature": 9}'
            )
        )
    harness.run()
    alerts = [
        (0, "high", None, "a", 9.0),
        (1, "high", None, "a", 9.0),
        (3, "low", None, "a", -1.0),
    ]
    dead_letters = [
        (4, "empty", 0),
        (5, "empty", None),
        (6, "undecodable", 1),
        (7, "undecodable", 42),
    ]
    outcomes_df = messages.read_message_outcomes(store).drop("topic", "partition_id")
    assert_rows(
        outcomes_df,
        alerts + [(*dead_letter, None, None) for dead_letter in dead_letters],
    )
