"""Tests that the sales, payment and log streams process late-arriving rows regardless of delay."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from quayside.plans.payments.models import save_checkout_model
from quayside.streaming import logs, payments, sales
from tests.building import write_rows
from tests.comparison import assert_rows

MINUTES_PER_DAY = 24 * 60


def timestamp_at(minutes: float) -> datetime:
    return datetime(2025, 3, 10) + timedelta(minutes=minutes)


def payment(minute: int, user_id: int | None = 1, features: list | None = None) -> dict:
    return {
        "tx_id": minute,
        "user_id": user_id,
        "ts": timestamp_at(minute),
        "amount": Decimal("1.50"),
        "features": features,
    }


@pytest.mark.usefixtures("any_batch_size")
def test_late_line_item_updates_totals_for_its_sale_date(rig_for, store, tmp_path):
    def make_line_item(line_no: int, sale_day: int, logged_day: int) -> tuple:
        return (
            1,
            line_no,
            timestamp_at(sale_day * MINUTES_PER_DAY),
            timestamp_at(logged_day * MINUTES_PER_DAY),
            None,
            "CA",
            7,
            2,
            Decimal("1.25"),
        )

    products_path = write_rows(
        tmp_path / "products.parquet", "products", [(7, "Lamp", "home")]
    )
    state_codes_path = write_rows(
        tmp_path / "state_codes.parquet", "state_codes", [("TX", "South")]
    )
    harness = rig_for(
        sales.keep_sales_dashboard,
        "purchases",
        products=products_path,
        state_codes=state_codes_path,
    )
    harness.feed([make_line_item(2, 40, 40)], [make_line_item(1, 0, -30_000)])
    harness.repeat_last_batch()
    harness.feed(
        [
            make_line_item(2, 40, 40),
            make_line_item(3, 0, 40),
            make_line_item(1, 0, -30_000),
        ]
    )
    expected = [
        (date(2025, 3, 10), None, "home", 2, Decimal("5.00")),
        (date(2025, 4, 19), None, "home", 1, Decimal("2.50")),
    ]
    assert_rows(store.read(sales.DAILY_SALES).drop("month"), expected)


def test_each_payment_is_scored_and_alerted_once(spark, rig_for, store, tmp_path):
    model_path = str(tmp_path / "model")
    save_checkout_model(spark, model_path)
    rows = [
        payment(1, features=[4, 0, 0, 0, 0, 0]),
        payment(2, features=[3, 0, 0, 0, 0, 0]),
        payment(3, features=[9]),
    ]
    harness = rig_for(payments.raise_fraud_alerts, "payments", model=model_path)
    harness.feed(rows * 2)
    harness.feed([*rows, payment(-90 * MINUTES_PER_DAY, None, [4, 0, 0, 0, 0, 0])])
    expected_alerts = [
        (tx_id, 1 / (1 + math.exp(-1))) for tx_id in (1, -90 * MINUTES_PER_DAY)
    ]
    assert_rows(
        store.read(payments.ALERTS).select("tx_id", "probability"), expected_alerts
    )
    assert_rows(
        store.read(payments.SCORES).select("tx_id"),
        [(1,), (2,), (-90 * MINUTES_PER_DAY,)],
    )
    assert_rows(store.read(payments.QUARANTINE).select("tx_id"), [(3,)])


def test_late_payment_merges_sessions_across_midnight(rig_for, store):
    harness = rig_for(payments.detect_bursts, "payments")
    harness.feed(map(payment, [-10, -9, -8, -7, -6, 4, 5, 9 * MINUTES_PER_DAY]))
    assert_rows(
        store.read(payments.BURSTS).drop("day"),
        [(1, timestamp_at(-10), timestamp_at(-6), 5, Decimal("7.50"))],
    )
    unaffected_files = store.read(payments.SESSIONS, ["2025-03-19"]).inputFiles()

    harness.feed([payment(-1), payment(-6), payment(-2, user_id=None)])
    harness.repeat_last_batch()
    assert_rows(
        store.read(payments.BURSTS).drop("day"),
        [(1, timestamp_at(-10), timestamp_at(5), 8, Decimal("12.00"))],
    )
    assert (
        store.read(payments.SESSIONS, ["2025-03-19"]).inputFiles() == unaffected_files
    )


def test_multi_day_session_merges_payments_within_and_after_its_window(rig_for, store):
    minutes = range(3, 3 * MINUTES_PER_DAY, 5)
    harness = rig_for(payments.detect_bursts, "payments")
    harness.feed(map(payment, minutes))
    harness.feed([payment(100)])
    harness.feed([payment(3 * MINUTES_PER_DAY + 3)])
    bursts_df = store.read(payments.BURSTS).select("started_at", "ended_at", "n")
    assert_rows(
        bursts_df,
        [(timestamp_at(3), timestamp_at(3 * MINUTES_PER_DAY + 3), len(minutes) + 2)],
    )


def test_new_payment_does_not_rewrite_other_sessions_on_same_day(rig_for):
    harness = rig_for(payments.detect_bursts, "payments")
    harness.feed(payment(minute, user_id=minute) for minute in range(1000))
    # Expect three rows: the payment, a retraction of the user's previous session, and the extended session.
    assert harness.rows_written_by([payment(1001, user_id=999)]) == 3


def test_late_log_lines_retract_alert(rig_for, store):
    def make_log_lines(count: int, minute: int, severity: str) -> list[dict]:
        return [
            {"log_id": log_id, "ts": timestamp_at(minute), "severity": severity}
            for log_id in range(count)
        ]

    harness = rig_for(logs.watch_error_rate, "app_logs")
    harness.feed(
        make_log_lines(3, 0, " error") + make_log_lines(2, 9 * MINUTES_PER_DAY, "FATAL")
    )
    assert_rows(
        store.read(logs.ALERTS).drop("day"),
        [(None, timestamp_at(-5), 3, 3, 1.0), (None, timestamp_at(0), 3, 3, 1.0)],
    )
    harness.feed(make_log_lines(57, -1, "INFO"))
    harness.repeat_last_batch()
    assert_rows(
        store.read(logs.ALERTS).drop("day"), [(None, timestamp_at(0), 3, 3, 1.0)]
    )
