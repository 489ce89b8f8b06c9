"""Payment queries over a directory of tables, where ``payments`` is the transaction feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.copies import deduplicate_by_key
from quayside.plans.payments import behaviour, models, rings
from quayside.session import new_scratch_path
from quayside.sources.tables import read_table

# CTEs that select deduplicated payments with a non-null user and amount, and add their z-scores.
ATTRIBUTED_PAYMENTS_SQL = """
attributed AS (
    SELECT DISTINCT tx_id, user_id, ts, amount FROM payments WHERE user_id IS NOT NULL AND amount IS NOT NULL
),
standardized AS (
    SELECT *, CASE WHEN min(amount) OVER own < max(amount) OVER own
                   THEN (amount::DOUBLE - avg(amount::DOUBLE) OVER own) / stddev_samp(amount) OVER own END AS z
    FROM attributed WINDOW own AS (PARTITION BY user_id)
)
"""


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment statistics for each user."""
    return behaviour.user_profiles(read_table(spark, data_dir, "payments"))


USER_PROFILE_SQL = f"""
WITH {ATTRIBUTED_PAYMENTS_SQL}
SELECT user_id, count(*) AS n, sum(amount)::DECIMAL(30, 2) AS total, sum(amount)::DOUBLE / count(*) AS mean,
       stddev_samp(amount) AS stddev, max(amount) AS max_amount, min(ts) AS first_ts, max(ts) AS last_ts
FROM attributed GROUP BY user_id
"""


def amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments more than three standard deviations from their user's mean amount."""
    return behaviour.amount_anomalies(read_table(spark, data_dir, "payments"))


AMOUNT_ANOMALIES_SQL = f"""
WITH {ATTRIBUTED_PAYMENTS_SQL}
SELECT tx_id, user_id, amount, z AS zscore FROM standardized WHERE abs(z) > 3
"""


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment's risk score from its amount and its user's payment count in the trailing 24 hours."""
    return behaviour.risk_scores(read_table(spark, data_dir, "payments"))


RISK_SCORE_SQL = f"""
WITH {ATTRIBUTED_PAYMENTS_SQL}
SELECT tx_id, user_id, coalesce(z, 0) AS zscore,
       count(*) OVER (PARTITION BY user_id ORDER BY ts RANGE INTERVAL 24 HOURS PRECEDING) AS recent,
       1 / (1 + exp(4 - zscore - 0.1 * recent)) AS score
FROM standardized
"""


def payment_history_search(
    spark: SparkSession, data_dir: str, phrase: str = "urgent transfer"
) -> DataFrame:
    """Return payments whose memo contains ``phrase``, ranked per user, newest first."""
    return behaviour.search_memos(read_table(spark, data_dir, "payments"), phrase)


PAYMENT_HISTORY_SEARCH_SQL = r"""
WITH analyzed AS (
    SELECT DISTINCT tx_id, user_id, ts, amount, memo, regexp_extract_all(lower(memo), '[\pL\pN]+') AS terms
    FROM payments
)
SELECT tx_id, user_id, ts, amount, memo,
       len([i FOR i IN range(1, len(terms)) IF terms[i:i + 1] = ['urgent', 'transfer']])::INTEGER AS occurrences,
       CASE WHEN user_id IS NOT NULL THEN row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, tx_id DESC) END
           AS hit_no
FROM analyzed WHERE occurrences > 0
"""


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ring of accounts linked by shared handsets, with its size and known fraud count."""
    return rings.find_account_rings(read_table(spark, data_dir, "payments"))


LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE uses AS (SELECT DISTINCT user_id, handset FROM payments WHERE user_id IS NOT NULL AND handset <> ''),
users AS (
    SELECT user_id, count(DISTINCT tx_id) FILTER (is_fraud) AS frauds
    FROM payments WHERE user_id IS NOT NULL GROUP BY user_id
),
reached(user_id, origin) AS (
    SELECT user_id, user_id FROM users
    UNION
    SELECT other.user_id, origin FROM reached JOIN uses own USING (user_id) JOIN uses other USING (handset)
    WHERE origin < other.user_id
)
SELECT user_id, ring_id, count(*) OVER ring AS ring_users, sum(frauds) OVER ring::BIGINT AS ring_frauds
FROM (SELECT user_id, min(origin) AS ring_id FROM reached GROUP BY user_id) JOIN users USING (user_id)
WINDOW ring AS (PARTITION BY ring_id)
"""


def model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the checkout model, reload it and score every payment with it."""
    model_path = new_scratch_path(spark, "checkout-model")
    models.save_checkout_model(spark, model_path)
    scored = models.score(
        read_table(spark, data_dir, "payments"), models.load_model(spark, model_path)
    )
    return deduplicate_by_key(
        scored.select("tx_id", "probability", "prediction"), "tx_id"
    )


MODEL_SCORE_SQL = """
WITH margins AS (
    SELECT DISTINCT tx_id, features::DOUBLE[] AS x,
           CASE WHEN len(x) = 6 AND len([v FOR v IN x IF isfinite(v)]) = 6
                THEN -3 + x[1] - 0.75 * x[2] + 0.5 * x[3] + 0.25 * x[4] + 0.5 * x[5] - 0.25 * x[6] END AS margin
    FROM payments
)
SELECT tx_id, 1 / (1 + exp(-margin)) AS probability, margin > 0 AS prediction FROM margins
"""


def fraud_model_train(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 3, 22)
) -> DataFrame:
    """Train a fraud classifier on the payments before ``cutoff``, and predict a probability for each later payment."""
    return models.train_and_score(
        read_table(spark, data_dir, "payments"),
        cutoff,
        new_scratch_path(spark, "fraud-model"),
    )


def payment_outlier_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each payment with an unsupervised outlier model, and flag the top two percent for review."""
    return models.flag_outliers(
        read_table(spark, data_dir, "payments"),
        new_scratch_path(spark, "outlier-model"),
    )
