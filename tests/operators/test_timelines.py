"""Tests for trailing windows, range joins and sessionization against brute-force references."""

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from quayside.functions.times import EPOCH
from quayside.operators.spans import merge_spans, aggregate_slot_spans
from quayside.operators.trailing import join_preceding_rows, with_trailing_count
from tests.building import create_df
from tests.comparison import assert_rows

pytestmark = pytest.mark.usefixtures("many_tasks")

SCHEMA = "id int, key string, ts timestamp_ntz"
SPAN = timedelta(seconds=30)
MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def events() -> list[tuple]:
    """Return events on both sides of the Unix epoch, with many tied timestamps and gaps within a microsecond of SPAN."""
    rng = Random(3)
    timestamps = [
        EPOCH + step * SPAN / 2 + offset * MICROSECOND
        for step in range(-20, 20)
        for offset in (0, 1)
    ]
    return [
        (event_id, rng.choice(["hot"] * 4 + ["a", ""]), rng.choice(timestamps))
        for event_id in range(250)
    ]


def test_trailing_count_includes_both_window_bounds(spark, events):
    expected = [
        (
            event_id,
            key,
            ts,
            sum(
                other_key == key and ts - SPAN <= other_ts <= ts
                for _, other_key, other_ts in events
            ),
        )
        for event_id, key, ts in events
    ]
    assert_rows(
        with_trailing_count(
            create_df(spark, SCHEMA, events), "key", "ts", SPAN, "recent"
        ),
        expected,
    )


@pytest.mark.parametrize("anchors_per_salt", [1, 1000])
def test_joins_each_anchor_to_each_preceding_row_once(spark, events, anchors_per_salt):
    anchors = events[::3]
    expected = [
        (anchor_id, event_id, key, ts, (anchor_ts - ts) // MICROSECOND)
        for anchor_id, anchor_key, anchor_ts in anchors
        for event_id, key, ts in events
        if key == anchor_key
        and anchor_ts - SPAN <= ts
        and (ts, event_id) < (anchor_ts, anchor_id)
    ]
    join_inputs = create_df(spark, SCHEMA, anchors), create_df(spark, SCHEMA, events)
    assert_rows(
        join_preceding_rows(*join_inputs, "key", "ts", "id", SPAN, anchors_per_salt),
        expected,
    )


def test_salting_spreads_hot_time_bucket_across_partitions(spark):
    burst_df = create_df(
        spark,
        SCHEMA,
        [(event_id, "hot", datetime(2025, 3, 1)) for event_id in range(400)],
    )
    pairs_df = join_preceding_rows(
        burst_df, burst_df, "key", "ts", "id", SPAN, anchors_per_salt=4
    )
    partition_sizes = [
        size for _, size in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400 * 399 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_spans_merge_into_sessions(spark, events):
    sessions = []
    for key, ts in sorted((key, ts) for _, key, ts in events):
        if sessions and sessions[-1][0] == key and ts - sessions[-1][2] <= SPAN:
            _, started_at, _, num_events = sessions.pop()
            sessions.append((key, started_at, ts, num_events + 1))
        else:
            sessions.append((key, ts, ts, 1))
    spans_df = aggregate_slot_spans(
        create_df(spark, SCHEMA, events), "key", "ts", SPAN, count("*").alias("n")
    )
    assert_rows(merge_spans(spans_df, "key", SPAN, F.sum("n")), sessions)
