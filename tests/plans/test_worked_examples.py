"""Tests for reports on small synthetic datasets, with hand-calculated expected results."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from quayside.operators.components import EDGES_PER_TASK_SETTING
from quayside.plans.catalog import find_query
from quayside.session import session_settings
from tests.building import write_tables
from tests.comparison import assert_rows

NEAR_MAX_DOUBLE = 1.7e308


def timestamp_at(minutes: float) -> datetime:
    return datetime(2025, 3, 9) + timedelta(minutes=minutes)


def make_reading(
    reading_id: int,
    name: str | None,
    temperature: float,
    minute: float,
    lat=0.0,
    lon=0.0,
) -> tuple:
    return (
        reading_id,
        name,
        temperature,
        timestamp_at(minute),
        timestamp_at(minute),
        {"lat": lat, "lon": lon},
    )


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: find_query(name)(
        spark, write_tables(tmp_path, **tables)
    )


@pytest.fixture
def several_slices(spark):
    with session_settings(spark, {EDGES_PER_TASK_SETTING: "8"}):
        yield


def test_fact_reports(run):
    tallies = [
        (1, "CA", "Red", 5),
        (2, "CA", "Red", None),
        (3, "CA", "Blue", 7),
        (4, "ca", "red", 12),
    ]
    tallies += [(5, None, "Red", -1)]
    expected = [("CA", 3, 12, 6.0, 1), ("ca", 1, 12, 12.0, 2), (None, 1, -1, -1.0, 3)]
    assert_rows(run("state_summary", tallies=tallies), expected)
    expected = [
        ("CA", "RED", 2, 3, 17),
        ("CA", "BLUE", 1, 1, 7),
        (None, "RED", 1, 1, -1),
    ]
    assert_rows(run("upper_keys_summary"), expected)
    expected = [
        ("CA", 1, "Blue", 1, 7, 12),
        ("CA", 2, "Red", 1, 5, 12),
        ("ca", 1, "red", 1, 12, 12),
    ]
    assert_rows(run("top_colors_per_state"), expected)
    assert_rows(run("terms_facet"), [(1, "CA", 3, 0, 1), (2, "ca", 1, 0, 1)])
    assert_rows(run("match_keyword"), [(*row, 3) for row in tallies[:3]])
    states_df = run("shared_scan_summaries").filter("dimension = 'state'")
    assert_rows(
        states_df, [("state", "CA", 3, 3), ("state", "ca", 1, 3), ("state", None, 1, 3)]
    )
    assert_rows(
        run("color_summary"), [("red", 1, 12, 1), ("Blue", 1, 7, 2), ("Red", 3, 4, 3)]
    )
    assert_rows(
        run("top_documents").select("rank", "doc_id"),
        enumerate([4, 3, 1, 5, 2], start=1),
    )
    assert_rows(
        run("derive_squared").select("squared"), [(25,), (None,), (49,), (144,), (1,)]
    )
    top_ranked_df = run("published_verification").filter("rank = 1").drop("rank")
    assert_rows(
        top_ranked_df,
        [("state_summary", "CA", 12, 6.0, 3), ("color_summary", "red", 12, None, 3)],
    )


def test_quality_reports(run):
    tallies = [
        (1, " ca", None, -1),
        (2, " ca", None, 9),
        (3, "", None, 0),
        (4, None, None, None),
    ]
    tallies += [(5, "CA", "null", 10)]
    null_checks_df = run(
        "expect_not_null", tallies=tallies, readings=[], state_codes=[("CA", "West")]
    )
    expected = [
        ("tallies", "color", 5, 4, 0.8, False),
        ("readings", "ts", 0, 0, None, True),
    ]
    assert_rows(null_checks_df.filter("column_name in ('color', 'ts')"), expected)
    assert_rows(run("expect_in_domain"), [(" ca", 2, 1, "CA"), ("", 1, 3, None)])
    expected = [
        (None, -10, 1, 0.25),
        (None, 0, 2, 0.5),
        (None, None, 1, 0.25),
        ("null", 10, 1, 1.0),
    ]
    assert_rows(run("value_distribution"), expected)
    lines = ["", "a,b,c,,e", '+1,1,"2", 3', ",2147483648,1e3,4,"]
    types_df = run(
        "csv_schema_report", tally_lines=[(1, *line) for line in enumerate(lines)]
    ).drop("file_id", "column_no")
    numeric_columns = [("a", "int", 1), ("b", "bigint", 2), ("c", "double", 2)]
    assert_rows(types_df, [*numeric_columns, (None, "string", 2), ("e", "string", 0)])


def test_document_reports(run):
    raw_docs = [
        (1, "", "DAMAGED, damaged", None, None, " 2024 ", " true"),
        (2, None, "no_refund", None, None, "2024-01-02T00:30+01:00", "true"),
        (3, "CA", "refunds", None, None, "-1000", "true"),
        (4, "CA", "refund", None, None, "2024-02-30", "TRUE"),
    ]
    assert_rows(run("faceted_search", raw_docs=raw_docs), [(1, "", 1, 2)])
    expected = [
        (
            "iso",
            date(2024, 1, 1),
            2,
            datetime(2024, 1, 1),
            datetime(2024, 1, 1, 23, 30),
        ),
        (
            "epoch_millis",
            date(1969, 12, 31),
            1,
            *[datetime(1969, 12, 31, 23, 59, 59)] * 2,
        ),
        ("invalid", None, 1, None, None),
    ]
    assert_rows(run("parse_dates_histogram"), expected)
    terms_df = run(
        "term_index",
        documents=[
            {"doc_id": 1, "text": "É's é"},
            {"doc_id": 2, "text": "S"},
            {"doc_id": 3},
        ],
    )
    assert_rows(terms_df, [("é", 1, 2, 3, 1), ("s", 1, 1, 3, 2), ("s", 2, 1, 1, 2)])


def test_payment_reports(run):
    def make_payment(
        tx_id: int, user_id: int | None, minute: int, amount: int, memo: str
    ) -> dict:
        return {
            "tx_id": tx_id,
            "user_id": user_id,
            "ts": timestamp_at(minute),
            "amount": Decimal(amount),
            "memo": memo,
        }

    payments = [
        make_payment(1, 7, 0, -2, "URGENT: transfer"),
        make_payment(2, 7, 1440, 0, "transfer, urgent"),
    ]
    payments += [
        make_payment(3, 7, 1441, 2, "urgent transfer " * 2),
        make_payment(4, None, 0, 9, "urgent transfer"),
    ]
    expected = [
        (7, 3, Decimal(0), 0.0, 2.0, Decimal(2), timestamp_at(0), timestamp_at(1441))
    ]
    assert_rows(run("user_profile", payments=payments * 2), expected)
    risk_terms = [(1, -1.0, 1, -4.9), (2, 0.0, 2, -3.8), (3, 1.0, 2, -2.8)]
    assert_rows(
        run("risk_score"),
        [
            (tx_id, 7, z, recent_count, 1 / (1 + math.exp(-logit)))
            for tx_id, z, recent_count, logit in risk_terms
        ],
    )
    hits_df = run("payment_history_search").select("tx_id", "occurrences", "hit_no")
    assert_rows(hits_df, [(3, 2, 1), (1, 1, 2), (4, 1, None)])


def test_device_reports(run):
    readings = [
        make_reading(1, "a", 1.0, 0, 12.4, 34.6),
        *[make_reading(2, "a", 5.0, 0, -0.1, 180.0)] * 2,
    ]
    readings += [
        (3, "a", 9.0, None, timestamp_at(0), None),
        (
            4,
            "b",
            math.inf,
            timestamp_at(0),
            timestamp_at(61),
            {"lat": 12.5, "lon": 34.6},
        ),
    ]
    assert_rows(
        run("device_summary", readings=readings),
        [("a", 3, 1.0, 9.0, 5.0, 5.0, timestamp_at(0))],
    )
    assert_rows(
        run("reading_delivery_audit"),
        [("a", 4, 3, 1, 0, 0, 0.0), ("b", 1, 1, 0, 1, 0, 3660.0)],
    )
    assert_rows(
        run("geo_grid"),
        [(24, 69, 1, 1, 1.0), (-1, 360, 1, 1, 5.0), (25, 69, 1, 1, None)],
    )
    assert_rows(
        run("geo_radius_search"),
        [("b", timestamp_at(0), 12.5, 34.6, 6371 * math.radians(0.1))],
    )


def test_load_metrics_and_alerts(run):
    def make_log_entry(
        run_id: int,
        attempt: int,
        chunk_no: int,
        indexed: int | None,
        rejected: int | None,
    ) -> tuple:
        ended_at = None if indexed is None else timestamp_at((chunk_no + 1) / 60)
        return (
            run_id,
            attempt,
            chunk_no,
            "job",
            timestamp_at(chunk_no / 60),
            ended_at,
            indexed,
            rejected,
            indexed is None,
        )

    # Run 1 fails and its retry is exactly at both alert thresholds. Run 2 breaches both, and runs 3 to 5 never succeed.
    load_log = [
        make_log_entry(1, 1, 0, None, None),
        make_log_entry(1, 2, 0, 9000, 1000),
        *[make_log_entry(1, 2, 18, 10_000, 0)] * 2,
    ]
    load_log += [
        make_log_entry(2, 1, 0, 900, 100),
        *[make_log_entry(run_id, 1, 0, None, None) for run_id in (3, 4, 5)],
    ]
    expected = [
        (1, 1, 0, 0, None, None, None, True),
        (1, 2, 19_000, 1000, 19.0, 1000.0, 0.05, False),
    ]
    assert_rows(
        run("load_metrics", load_log=load_log).filter("run_id = 1").drop("job_name"),
        expected,
    )
    expected = [
        ("slow", 2, 1, 900.0),
        ("error_rate", 2, 1, 0.1),
        ("failures", None, None, 3.0),
    ]
    assert_rows(run("load_alerts").drop("job_name"), expected)


def test_time_series_preserves_gaps_and_uses_unweighted_six_hour_moving_average(run):
    readings = [
        *[make_reading(1, "a", 1.0, 0)] * 2,
        make_reading(2, "a", 3.0, 59),
        make_reading(3, "a", 8.0, 60),
    ]
    readings += [
        make_reading(4, "a", math.nan, 130),
        make_reading(5, "a", 6.0, 480),
        (6, "a", 0.0, timestamp_at(-11_000), timestamp_at(0), None),
    ]
    hourly_stats = [
        (2, 2.0, 2.0),
        (1, 8.0, 5.0),
        *[(0, None, 5.0)] * 4,
        (0, None, 8.0),
        (0, None, None),
        (1, 6.0, 6.0),
    ]
    assert_rows(
        run("time_series", readings=readings),
        [("a", timestamp_at(60 * hour), *row) for hour, row in enumerate(hourly_stats)],
    )


def test_alert_episode_ends_only_on_in_range_reading_or_opposite_breach(run):
    temperatures = [9.0, math.nan, 12.0, -1.0, 8.0, -3.0, -2.0]
    readings = [
        make_reading(i, "a", value, 1000 * (i // 2))
        for i, value in enumerate(temperatures)
    ]
    tables = {
        "readings": [*readings * 2, make_reading(9, "A", 99.0, 0)],
        "devices": [("a", None, 0.0, 8.0)],
    }
    expected = [
        (0, "a", "high", timestamp_at(0), timestamp_at(1000), 2, 12.0),
        (3, "a", "low", timestamp_at(1000), timestamp_at(1000), 1, -1.0),
        (5, "a", "low", timestamp_at(2000), timestamp_at(3000), 2, -3.0),
    ]
    assert_rows(run("alert_episodes", **tables), expected)
    assert_rows(
        run("threshold_alerts").select("id", "excess"),
        [(0, 1.0), (2, 4.0), (3, 1.0), (5, 3.0), (6, 2.0)],
    )


def test_mean_of_extreme_temperatures_does_not_overflow(run):
    readings = [
        make_reading(1, "a", NEAR_MAX_DOUBLE, 0),
        make_reading(2, "a", NEAR_MAX_DOUBLE, 0),
        make_reading(3, "a", NEAR_MAX_DOUBLE, 60),
    ]
    for name in ("device_summary", "device_drift", "geo_grid"):
        assert_rows(
            run(name, readings=readings).select("mean_temperature"),
            [(NEAR_MAX_DOUBLE,)],
        )
    assert_rows(
        run("time_series").select("mean", "moving"),
        [(NEAR_MAX_DOUBLE, NEAR_MAX_DOUBLE)] * 2,
    )
    rising_readings = [
        make_reading(1, "a", -NEAR_MAX_DOUBLE, 0),
        make_reading(2, "a", NEAR_MAX_DOUBLE, 4 * 24 * 60),
    ]
    assert_rows(
        run("device_drift", readings=rising_readings),
        [("a", 2, 0.0, NEAR_MAX_DOUBLE / 2)],
    )


@pytest.mark.usefixtures("several_slices")
def test_diagonally_adjacent_dense_cells_form_one_hotspot(run):
    diagonal = [(i, -i) for i in range(12)]
    device_cells = [
        (name, cell)
        for cell in [*diagonal, (13, -13), (0, 359), (0, -360)]
        for name in "ab"
    ]
    device_cells += [("a", (12, -12)), (None, (12, -12)), (None, (0, 0))]
    readings = [
        make_reading(i, name, 0.0, 0, row / 2, column / 2)
        for i, (name, (row, column)) in enumerate(device_cells)
    ]
    expected = [(*cell, 0, 0, 12, 25) for cell in diagonal]
    expected += [(*cell, *cell, 1, 2) for cell in [(13, -13), (0, 359), (0, -360)]]
    assert_rows(run("geo_hotspots", readings=readings * 2), expected)


@pytest.mark.usefixtures("several_slices")
def test_long_chain_of_shared_handsets_forms_one_connected_component(run):
    user_handsets = [
        (user_id, f"h{user_id + offset}")
        for user_id in range(5, 20)
        for offset in (0, 1)
    ]
    user_handsets += [(1, ""), (2, ""), (2, None), (None, "h5"), (3, "H5")]
    payments = [
        {
            "tx_id": tx_id,
            "user_id": user_id,
            "handset": handset,
            "is_fraud": handset == "h9",
        }
        for tx_id, (user_id, handset) in enumerate(user_handsets)
    ]
    expected = [(user_id, 5, 15, 2) for user_id in range(5, 20)] + [
        (user_id, user_id, 1, 0) for user_id in (1, 2, 3)
    ]
    assert_rows(run("linked_accounts", payments=payments * 2), expected)


def test_topic_replay_counts_offset_gaps_nulls_and_duplicate_payloads(run):
    payloads = {62: b"ab", 63: None, 64: b"ab", 66: b"", 67: b"", 200: None}
    records = [
        ("t", 0, offset, timestamp_at(0), payload)
        for offset, payload in payloads.items()
    ] + [("t", 1, 5, timestamp_at(0), b"ab")]
    expected = [("t", 0, 6, 62, 200, 2, 2, 2, 4), ("t", 1, 1, 5, 5, 0, 0, 0, 2)]
    assert_rows(run("topic_replay", topic_messages=records), expected)


def test_log_reports(run):
    app_logs = [
        (
            4,
            timestamp_at(0),
            "h",
            "web",
            "INFO",
            "GET /basket/42?page=2 200",
            10.0,
            "t",
        ),
        (3, timestamp_at(0.5), "h", "db", " error ", "Timeout after 30 s", None, "t"),
        (
            2,
            timestamp_at(0.5),
            "g",
            None,
            "Fatal",
            "Timeout after 5 s\n at line 1",
            -1.0,
            "t",
        ),
        (1, None, "g", "web", "INFO", "GET /basket/7 503", 30.0, "t"),
        (5, timestamp_at(9), "g", "web", "WARNING", "slow", math.nan, "T"),
    ]
    assert_rows(
        run("log_failed_traces", app_logs=app_logs),
        [("t", 3, 2, 2, 30_000_000, 2, None)],
    )
    assert_rows(run("log_latency"), [("web", 2, 20.0, 29.0, 29.8, 30.0)])
    assert_rows(
        run("log_endpoint_performance"), [("GET", "/basket/:id", 2, 1, 20.0, 30.0)]
    )
    assert_rows(
        run("log_error_signatures"),
        [("Timeout after # s", 2, 2, timestamp_at(0.5), timestamp_at(0.5), 2)],
    )
    assert_rows(run("log_error_context").select("error_id", "log_id"), [(3, 4)])
    assert_rows(
        run("log_error_search").select("rank", "log_id", "total_hits"),
        [(1, 3, 2), (2, 2, 2)],
    )
    expected = [
        (timestamp_at(0).date(), "INFO", 1, 0.5),
        (timestamp_at(0).date(), "WARN", 1, 0.5),
        (None, "INFO", 1, 1.0),
    ]
    assert_rows(
        run("log_severity_counts").filter("service = 'web'").drop("service"), expected
    )
