"""Tests for the ML models: holdout accuracy, label leakage, row order independence and malformed inputs."""

import math
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random
from statistics import mean, median

import numpy as np
import pytest

from quayside.plans.payments import models
from quayside.plans.payments import queries as payment_queries
from quayside.plans.sensors import forecast
from quayside.plans.sensors import queries as sensor_queries
from quayside.sources.tables import read_table
from tests.building import create_df
from tests.comparison import assert_rows, run_sql

CUTOFF = datetime(2025, 3, 22)


@pytest.fixture(scope="module")
def payments() -> list[dict]:
    """Generate one synthetic payment per minute. About 5% are fraudulent and have shifted feature means."""
    rng, rows = Random(6), []
    for tx_id in range(-2000, 1000):
        is_fraud = rng.random() < 0.05
        features = [rng.gauss(shift * is_fraud, 1) for shift in (2, -2, 1, 0, 0, 0)]
        rows.append(
            {
                "tx_id": tx_id,
                "ts": CUTOFF + timedelta(minutes=tx_id),
                "amount": Decimal(rng.randrange(1, 100)),
                "features": rng.choice(
                    [features] * 300 + [None, [], [math.nan] * 6, [-3e38] * 6]
                ),
                "is_fraud": rng.choice([is_fraud] * 9 + [None]),
            }
        )
    return rows


def test_classifier_separates_holdout_payments_without_label_leakage(
    spark, tmp_path, payments, log
):
    scored = models.train_and_score(
        create_df(spark, "payments", payments * 2), CUTOFF, str(tmp_path / "a")
    ).collect()
    fraud_probs, legit_probs = (
        [row.probability for row in scored if row.is_fraud is label]
        for label in (True, False)
    )
    auc = mean(
        fraud_prob > legit_prob
        for fraud_prob in fraud_probs
        for legit_prob in legit_probs
    )
    assert sorted(row.tx_id for row in scored) == list(range(1000))
    assert auc > 0.9
    assert float(log.messages[-1].split()[-1]) == pytest.approx(auc, abs=0.01)
    assert mean(fraud_probs + legit_probs) == pytest.approx(
        len(fraud_probs) / len(fraud_probs + legit_probs), abs=0.02
    )

    relabelled = [
        {**row, "is_fraud": True} if row["tx_id"] >= 0 else row for row in payments
    ]
    rescored_df = models.train_and_score(
        create_df(spark, "payments", relabelled), CUTOFF, str(tmp_path / "b")
    )
    assert_rows(
        rescored_df.drop("is_fraud"), [(row.tx_id, row.probability) for row in scored]
    )


def test_both_payment_models_detect_fraud_in_sample_data(spark, sample_dir):
    scored = payment_queries.fraud_model_train(spark, sample_dir).dropna().collect()
    fraud_probs, legit_probs = (
        np.array([row.probability for row in scored if row.is_fraud is label])
        for label in (True, False)
    )
    assert (fraud_probs[:, None] > legit_probs).mean() >= 0.7
    assert mean(row.probability for row in scored) == pytest.approx(
        len(fraud_probs) / len(scored), abs=0.03
    )

    labelled = (
        payment_queries.payment_outlier_model(spark, sample_dir).dropna().collect()
    )
    assert mean(row.is_fraud for row in labelled if row.flagged) >= 3 * mean(
        row.is_fraud for row in labelled
    )


@pytest.mark.parametrize(("label", "share"), [(True, 1.0), (False, 0.0), (None, 0.0)])
def test_single_class_training_predicts_base_rate(spark, tmp_path, label, share):
    rows = [
        {"tx_id": 1, "ts": CUTOFF - timedelta(days=1), "is_fraud": label},
        {"tx_id": 2, "ts": CUTOFF},
    ]
    assert_rows(
        models.train_and_score(
            create_df(spark, "payments", rows), CUTOFF, str(tmp_path / "a")
        ),
        [(2, None, share)],
    )


def test_malformed_payments_get_valid_probability(spark, awkward_dir):
    scored_df = payment_queries.fraud_model_train(
        spark, awkward_dir, datetime(2025, 3, 18)
    )
    holdout_rows = run_sql(
        awkward_dir,
        "SELECT DISTINCT tx_id, is_fraud FROM payments WHERE ts >= '2025-03-18'",
    )
    assert holdout_rows
    assert_rows(
        scored_df.filter("probability BETWEEN 0 AND 1").drop("probability"),
        holdout_rows,
    )


def test_load_model_raises_when_model_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Model not found"):
        models.load_model(spark, str(tmp_path / "absent"))


def test_python_scoring_matches_spark_scoring(spark, awkward_dir):
    intercept = models.CHECKOUT_INTERCEPT
    weights = np.array(models.CHECKOUT_WEIGHTS)

    def make_predict_fn():
        return lambda features: (1 + np.tanh((intercept + features @ weights) / 2)) / 2

    features_df = read_table(spark, awkward_dir, "payments").select("tx_id", "features")
    expected = models.score(
        features_df, models.build_logistic_model(intercept, weights)
    ).collect()
    assert_rows(models.score_in_python(features_df, make_predict_fn), expected)


def test_outlier_model_detects_fraud_independently_of_labels_and_row_order(
    spark, tmp_path, payments
):
    scored = models.flag_outliers(
        create_df(spark, "payments", payments * 2), str(tmp_path / "a")
    ).collect()
    labelled = [row for row in scored if row.is_fraud is not None]
    assert mean(row.is_fraud for row in labelled if row.flagged) > 5 * mean(
        row.is_fraud for row in labelled
    )

    unlabelled_df = create_df(
        spark, "payments", [{**row, "is_fraud": None} for row in reversed(payments)]
    )
    assert_rows(
        models.flag_outliers(unlabelled_df, str(tmp_path / "b")).drop("is_fraud"),
        [row[:3] for row in scored],
    )
    rescored_df = models.load_model(spark, str(tmp_path / "a")).transform(unlabelled_df)
    assert_rows(
        rescored_df.select("tx_id", "outlier_score"), [row[:2] for row in scored]
    )


def test_outlier_model_flags_exactly_top_two_percent(spark, data_dir):
    result_df = payment_queries.payment_outlier_model(spark, data_dir)
    assert_rows(
        result_df.select("tx_id", "is_fraud"),
        run_sql(data_dir, "SELECT DISTINCT tx_id, is_fraud FROM payments"),
    )
    ranked = sorted(
        result_df.collect(), key=lambda row: (-row.outlier_score, row.tx_id)
    )
    assert all(math.isfinite(row.outlier_score) for row in ranked)
    assert [row.flagged for row in ranked] == [
        rank < len(ranked) / 50 for rank in range(len(ranked))
    ]


def test_forecast_fits_daily_seasonality_despite_outliers(spark, store):
    def make_reading(name: str, hour: int, temperature: float) -> tuple:
        ts = CUTOFF + timedelta(hours=hour)
        return 1000 * len(name) + hour, name, temperature, ts, ts, None

    def daily_sine(hour: int) -> float:
        return 5 + 4 * math.sin(2 * math.pi * (hour - 7) / 24)

    rows = [
        make_reading(
            "waving", hour, {-5: 1e300, -9: -999.0}.get(hour, daily_sine(hour))
        )
        for hour in range(-96, 0)
    ]
    rows += [make_reading("flat", hour, -18.0) for hour in range(-20, 1)]
    rows += [make_reading("new", hour, 1.0) for hour in range(-19, 1)]
    rows += [make_reading("waving", hour, 77.0) for hour in range(24)]
    forecasts = (
        forecast.backtest(create_df(spark, "readings", rows * 2), CUTOFF, store)
        .orderBy("id")
        .collect()
    )
    assert [row.forecast for row in forecasts] == pytest.approx(
        [-18.0, *map(daily_sine, range(24))], abs=0.15
    )
    assert_rows(store.read(forecast.MODELS).select("name"), [("waving",), ("flat",)])


BASELINE_SQL = f"""
WITH {sensor_queries.READINGS_SQL},
usual AS (
    SELECT name, median(temperature) AS baseline FROM well_timed WHERE ts < '{{cutoff}}'
    GROUP BY name HAVING count(*) >= 20
)
SELECT id, abs(baseline - temperature) FROM well_timed JOIN usual USING (name) WHERE ts >= '{{cutoff}}'
"""


def test_forecast_outperforms_device_median_baseline(spark, sample_dir):
    baseline_errors = dict(
        run_sql(sample_dir, BASELINE_SQL.format(cutoff="2025-03-07"))
    )
    forecasts = sensor_queries.temperature_forecast(spark, sample_dir).collect()
    assert sorted(row.id for row in forecasts) == sorted(baseline_errors)
    assert median(
        abs(row.forecast - row.temperature) for row in forecasts
    ) < 0.5 * median(baseline_errors.values())


def test_forecast_is_finite_for_edge_case_readings(spark, awkward_dir):
    expected = dict(run_sql(awkward_dir, BASELINE_SQL.format(cutoff="2025-03-18")))
    forecasts = sensor_queries.temperature_forecast(
        spark, awkward_dir, datetime(2025, 3, 18)
    ).collect()
    assert expected
    assert sorted(row.id for row in forecasts if math.isfinite(row.forecast)) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "query", [payment_queries.fraud_model_train, sensor_queries.temperature_forecast]
)
def test_empty_tables_produce_no_predictions(spark, empty_dir, query):
    assert_rows(query(spark, empty_dir), [])
