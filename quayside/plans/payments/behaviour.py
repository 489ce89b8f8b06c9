"""Per-user payment profiles, anomaly detection, risk scoring and memo search."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
    sqrt,
    try_add,
    try_multiply,
    when,
)

from quayside.functions.numbers import MONEY_TYPE, logistic, rate
from quayside.functions.text import phrase_count
from quayside.functions.times import epoch_micros, duration_micros
from quayside.operators.copies import deduplicate_by_key
from quayside.operators.joins import join_per_key_values
from quayside.operators.ranking import with_row_number
from quayside.operators.skew import transform_with_skew_handling
from quayside.operators.trailing import with_trailing_count
from quayside.session import materialize

_EXACT_INTEGER_TYPE = "decimal(38,0)"


@dataclass(frozen=True)
class RiskWeights:
    """Coefficients of the risk score's logit: ``base + per_deviation * zscore + per_recent_payment * recent``."""

    base: float = -4.0
    per_deviation: float = 1.0
    per_recent_payment: float = 0.1
    recent_span: timedelta = timedelta(hours=24)


def user_profiles(payments: DataFrame) -> DataFrame:
    """Return the count, total, mean, standard deviation, maximum and time range of each user's payments."""
    min_max_aggs = [
        F.max("amount").alias("max_amount"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    ]
    user_stats = _with_central_moments(
        _get_valid_payments(payments, "ts")
        .groupBy("user_id")
        .agg(*_moments(), *min_max_aggs)
    )
    stat_cols = [
        rate(col("total"), col("n")).alias("mean"),
        (col("spread") / 100).alias("stddev"),
    ]
    return user_stats.select(
        "user_id", "n", "total", *stat_cols, "max_amount", "first_ts", "last_ts"
    )


def amount_anomalies(payments: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Return payments more than ``threshold`` standard deviations above or below their user's mean.

    The comparison uses integer arithmetic, so a payment exactly at the threshold is never flagged, however large.
    """
    valid_payments = _get_valid_payments(payments)
    with_stats = join_per_key_values(
        valid_payments,
        _with_central_moments(valid_payments.groupBy("user_id").agg(*_moments())),
        ["user_id"],
    )
    return with_stats.filter(_exceeds_deviation_threshold(threshold)).select(
        *valid_payments.columns, _zscore().alias("zscore")
    )


def risk_scores(payments: DataFrame, weights: RiskWeights = RiskWeights()) -> DataFrame:
    """Give each payment a ``score`` from 0 to 1 that rises with its ``zscore`` and its user's ``recent`` payments."""

    def add_stats_with_windows(df: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("user_id").orderBy(epoch_micros(col("ts")))
        # Spark recomputes a sliding frame for every row, but updates an expanding frame incrementally.
        running_count, expired_count = (
            count("*").over(user_window.rangeBetween(Window.unboundedPreceding, end))
            for end in (0, -duration_micros(weights.recent_span) - 1)
        )
        moment_cols = _moments(Window.partitionBy("user_id"))
        return _with_central_moments(
            _get_valid_payments(df, "ts").select(
                "*", (running_count - expired_count).alias("recent"), *moment_cols
            )
        )

    def add_stats_with_joins(df: DataFrame) -> DataFrame:
        valid_payments = materialize(_get_valid_payments(df, "ts"))
        with_recent_count = with_trailing_count(
            valid_payments, "user_id", "ts", weights.recent_span, "recent"
        )
        return join_per_key_values(
            with_recent_count,
            _with_central_moments(valid_payments.groupBy("user_id").agg(*_moments())),
            ["user_id"],
        )

    with_stats = transform_with_skew_handling(
        payments, "user_id", ordinary=add_stats_with_windows, hot=add_stats_with_joins
    )
    scored = with_stats.withColumn("zscore", coalesce(_zscore(), lit(0.0)))
    logit = (
        weights.base
        + weights.per_deviation * col("zscore")
        + weights.per_recent_payment * col("recent")
    )
    return scored.select(
        "tx_id", "user_id", "zscore", "recent", logistic(logit).alias("score")
    )


def search_memos(payments: DataFrame, phrase: str) -> DataFrame:
    """Return payments whose memo contains the phrase. ``hit_no`` ranks each non-null user's hits, newest first."""
    with_occurrences = payments.select(
        "tx_id",
        "user_id",
        "ts",
        "amount",
        "memo",
        phrase_count(col("memo"), phrase).alias("occurrences"),
    )
    hits = deduplicate_by_key(with_occurrences.filter(col("occurrences") > 0), "tx_id")
    ranked = with_row_number(hits, ["user_id"], [desc("ts"), desc("tx_id")], "hit_no")
    return ranked.withColumn("hit_no", when(isnotnull("user_id"), col("hit_no")))


def _get_valid_payments(payments: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated payments with a non-null user and amount."""
    non_null = payments.filter(isnotnull("user_id") & isnotnull("amount"))
    return deduplicate_by_key(
        non_null.select("tx_id", "user_id", "amount", *extra_cols), "tx_id", "user_id"
    )


def _amount_in_cents() -> Column:
    return (col("amount") * 100).cast("bigint")


def _moments(window: WindowSpec | None = None) -> list[Column]:
    """Return the exact count ``n``, ``total`` and sum of ``squares`` (in cents) of amounts over a group or window."""
    aggregates = [
        count("amount"),
        F.sum("amount"),
        F.sum(_amount_in_cents().cast(_EXACT_INTEGER_TYPE) * _amount_in_cents()),
    ]
    n, total, sum_of_squares = (
        agg.over(window) if window else agg for agg in aggregates
    )
    return [
        n.alias("n"),
        total.cast(MONEY_TYPE).alias("total"),
        sum_of_squares.alias("squares"),
    ]


def _with_central_moments(moments: DataFrame) -> DataFrame:
    """Add the mean, as an integer ``centre`` plus ``excess / n``, and the standard deviation ``spread``, in cents.

    ``scatter``, the sum of squared deviations from ``centre``, is exact, which avoids catastrophic cancellation.
    """
    n = col("n")
    total_cents = (col("total") * 100).cast(_EXACT_INTEGER_TYPE)
    remainder = col("excess").cast("double")
    return (
        moments.withColumn("centre", F.round(rate(total_cents, n)).cast("bigint"))
        .withColumn(
            "excess",
            (total_cents - col("centre").cast(_EXACT_INTEGER_TYPE) * n).cast("bigint"),
        )
        .withColumn(
            "scatter", col("squares") - (total_cents + col("excess")) * col("centre")
        )
        .withColumn(
            "spread", sqrt(rate(col("scatter") - remainder * remainder / n, n - 1))
        )
    )


def _zscore() -> Column:
    """Return the amount's z-score, or null if the user's amounts have no variance."""
    return rate(
        _amount_in_cents() - col("centre") - col("excess") / col("n"), col("spread")
    )


def _exceeds_deviation_threshold(threshold: float) -> Column:
    """Evaluate ``(n - 1) * (deviation - excess / n)^2 > threshold^2 * (scatter - excess^2 / n)`` exactly.

    Multiplied by ``n^2``, the difference of the two sides is a polynomial in ``n``. If that overflows, its leading
    coefficient dominates and determines the sign. The exact check is skipped for payments well within the threshold.
    """
    numerator, denominator = (Fraction(str(threshold)) ** 2).as_integer_ratio()
    n = col("n")
    remainder = col("excess").cast(_EXACT_INTEGER_TYPE)
    deviation = (_amount_in_cents() - col("centre")).cast(_EXACT_INTEGER_TYPE)
    leading_coeff = denominator * deviation * (
        deviation * (n - 1) - 2 * remainder
    ) - numerator * col("scatter")
    lower_order_terms = (
        remainder
        * (2 * denominator * deviation + (denominator + numerator) * remainder)
        * n
        - denominator * remainder * remainder
    )
    difference = try_add(
        try_multiply(leading_coeff, n.cast(_EXACT_INTEGER_TYPE) * n), lower_order_terms
    )
    return when(
        F.abs(_zscore()) >= threshold / 2, coalesce(difference, leading_coeff) > 0
    )
