"""Tests for payment anomaly detection at and near the z-score threshold."""

from datetime import datetime
from decimal import Decimal

import pytest

from quayside.plans.payments.behaviour import amount_anomalies, risk_scores
from tests.building import create_df
from tests.comparison import assert_rows


@pytest.mark.parametrize("usual", [1999, 19_990_000, -999_999_999_900])
def test_payment_at_exactly_three_stddevs_is_not_anomalous(spark, usual):
    def make_history(baseline_count: int, delta: int) -> list[Decimal]:
        return [
            Decimal(cents) / 100
            for cents in [usual] * baseline_count + [usual - delta, usual + delta]
        ]

    # With 17 equal payments, the other two are exactly 3 standard deviations from the mean. With 18, they exceed that.
    histories = {delta: make_history(17, delta) for delta in range(1, 60)} | {
        0: make_history(18, 1)
    }
    rows = [
        (user_id, amount)
        for user_id, amounts in histories.items()
        for amount in amounts
    ]
    payment_rows = [
        (tx_id, *row, datetime(2025, 3, 1)) for tx_id, row in enumerate(rows)
    ]
    payments_df = create_df(
        spark,
        "tx_id bigint, user_id bigint, amount decimal(12,2), ts timestamp_ntz",
        payment_rows,
    )
    expected = [(0, Decimal(usual + sign) / 100, sign * 9.5**0.5) for sign in (-1, 1)]
    assert_rows(amount_anomalies(payments_df).drop("tx_id"), expected)
    assert_rows(
        risk_scores(payments_df).filter("user_id = 1").select("zscore").distinct(),
        [(-3.0,), (0.0,), (3.0,)],
    )


@pytest.mark.parametrize("outlier", [1, 7, 999_999_999_999])
def test_threshold_is_exact_when_mean_has_fractional_cents(spark, outlier):
    # With three equal payments, the fourth is exactly 1.5 standard deviations from the mean.
    rows = [
        (tx_id, 1, Decimal(cents) / 100)
        for tx_id, cents in enumerate([0, 0, 0, outlier])
    ]
    payments_df = create_df(
        spark, "tx_id bigint, user_id bigint, amount decimal(12,2)", rows
    )
    assert [
        amount_anomalies(payments_df, threshold).count() for threshold in (1.5, 1.499)
    ] == [0, 1]
