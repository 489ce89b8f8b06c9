"""Per-device temperature forecasting with harmonic regression: a constant level plus daily seasonality.

Fitting needs only sums per device and temperature bin, so it scans the history once and never collects it.
"""

from __future__ import annotations

import logging
import math
from datetime import datetime, timedelta
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, cos, lit, percentile_approx, pmod, sin

from quayside.functions.numbers import finite_or_null
from quayside.functions.times import epoch_micros, duration_micros, time_literal
from quayside.operators.joins import join_per_key_values
from quayside.operators.quartiles import binned_quartiles
from quayside.plans.sensors.telemetry import (
    get_valid_measurements,
    filter_valid_timestamps,
)
from quayside.session import materialize_with_metrics
from quayside.sources.store import IndexStore

logger = logging.getLogger(__name__)

MODELS = "device_models"
MIN_HISTORY = 20

# Readings more than this many interquartile ranges outside the quartiles are outliers and are excluded from the fit.
_IQR_MULTIPLIER = 1.5
_BIN_DEGREES = 0.5

# Shrinks the seasonal weights toward zero when a device's readings cover too little of the day to estimate them.
_RIDGE_PENALTY = 0.01


def fit_models(history: DataFrame, min_history: int = MIN_HISTORY) -> DataFrame:
    """Return ``(name, median, level, sine_weight, cosine_weight)`` for each device with enough measurements."""

    def covariance(left: str, right: str) -> Column:
        return col(f"{left}_{right}") - col(left) * col(right)

    # Solve the normal equations of the two-feature regression with Cramer's rule.
    sine_variance = covariance("sine", "sine") + _RIDGE_PENALTY
    cosine_variance = covariance("cosine", "cosine") + _RIDGE_PENALTY
    sine_cosine_cov = covariance("sine", "cosine")
    sine_temp_cov = covariance("sine", "temperature")
    cosine_temp_cov = covariance("cosine", "temperature")
    determinant = sine_variance * cosine_variance - sine_cosine_cov * sine_cosine_cov
    weights = {
        "sine_weight": (
            sine_temp_cov * cosine_variance - cosine_temp_cov * sine_cosine_cov
        )
        / determinant,
        "cosine_weight": (
            cosine_temp_cov * sine_variance - sine_temp_cov * sine_cosine_cov
        )
        / determinant,
    }
    level = (col("temperature") - _daily_seasonality()).alias("level")
    return (
        _compute_inlier_means(history, min_history)
        .withColumns(weights)
        .select("name", "median", level, *weights)
    )


def predict(df: DataFrame, models: DataFrame) -> DataFrame:
    """Add the ``forecast`` for each row's ``name`` and ``ts``, and the device's ``median`` as a baseline."""
    forecast = coalesce(
        finite_or_null(col("level") + _daily_seasonality()), "median"
    ).alias("forecast")
    return join_per_key_values(_with_time_of_day(df), models, ["name"]).select(
        *df.columns, forecast, "median"
    )


def backtest(readings: DataFrame, cutoff: datetime, store: IndexStore) -> DataFrame:
    """Fit the models on the readings before ``cutoff``, store them, and forecast the later readings."""
    valid_readings = filter_valid_timestamps(readings)
    is_before_cutoff = col("ts") < time_literal(cutoff)
    store.replace(
        MODELS,
        fit_models(get_valid_measurements(valid_readings.filter(is_before_cutoff))),
    )

    def median_absolute_error(prediction_col: str) -> Column:
        return percentile_approx(F.abs(col(prediction_col) - col("temperature")), 0.5)

    predictions, metrics = materialize_with_metrics(
        predict(
            get_valid_measurements(valid_readings.filter(~is_before_cutoff)),
            store.read(MODELS),
        ),
        forecast=median_absolute_error("forecast"),
        baseline=median_absolute_error("median"),
    )
    logger.info(
        "Median absolute error: %(forecast)s for the forecast, %(baseline)s for the baseline",
        metrics,
    )
    return predictions.drop("median")


def _compute_inlier_means(history: DataFrame, min_history: int) -> DataFrame:
    """Compute per-device means of the regression variables and their pairwise products, excluding outliers."""
    variables = ["sine", "cosine", "temperature"]
    pairs = combinations_with_replacement(variables, 2)
    products = {f"{left}_{right}": col(left) * col(right) for left, right in pairs}
    terms = [*variables, *products]
    with_terms = _with_time_of_day(history).withColumns(products)
    bins = binned_quartiles(
        with_terms,
        ["name"],
        "temperature",
        _BIN_DEGREES,
        *[F.sum(term).alias(term) for term in terms],
    )

    q1 = col("lower_quartile")
    q3 = col("upper_quartile")
    iqr_margin = _IQR_MULTIPLIER * (q3 - q1)
    is_inlier = (col("highest") >= q1 - iqr_margin) & (col("lowest") <= q3 + iqr_margin)
    bins_by_device = bins.filter(is_inlier & (col("key_rows") >= min_history)).groupBy(
        "name", "median"
    )
    return bins_by_device.agg(
        *[(F.sum(term) / F.sum("rows")).alias(term) for term in terms]
    )


def _daily_seasonality() -> Column:
    return col("sine_weight") * col("sine") + col("cosine_weight") * col("cosine")


def _with_time_of_day(df: DataFrame) -> DataFrame:
    micros_per_day = duration_micros(timedelta(days=1))
    angle = pmod(epoch_micros(col("ts")), lit(micros_per_day)) * (
        2 * math.pi / micros_per_day
    )
    return df.withColumns({"sine": sin(angle), "cosine": cos(angle)})
