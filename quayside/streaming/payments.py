"""Streaming jobs for payments, which may be duplicated or arrive out of order. Late payments are never dropped."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.numbers import sum_money
from quayside.functions.times import truncate_to_day, add_duration
from quayside.operators.changes import as_changes, changes_between, present_rows
from quayside.operators.spans import merge_spans, aggregate_slot_spans
from quayside.plans.payments.models import load_model, score
from quayside.session import materialize_with_metrics
from quayside.sources.store import IndexStore, WriteId, collect_partitions
from quayside.sources.tables import empty_table
from quayside.sources.upserts import stage_new_rows
from quayside.streaming.runner import declare_indices
from quayside.streaming.typed import start_typed_job

SCORES = "scores"
ALERTS = "alerts"
QUARANTINE = "quarantine"
PROCESSED_PAYMENTS = "counted_payments"
SESSIONS = "sessions"
BURSTS = "bursts"

_PAYMENT_COLUMNS = ["tx_id", "user_id", "ts", "amount"]


def raise_fraud_alerts(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    progress: str,
    every: str | None = None,
    *,
    strict: bool = False,
) -> StreamingQuery:
    """Score each payment once with a saved model, index the score, and alert if the model predicts fraud.

    A payment that the model cannot score is quarantined.
    """
    empty_payments = empty_table(spark, "payments")
    fraud_model = load_model(spark, model)

    def score_payments(batch_df: DataFrame) -> DataFrame:
        return score(
            batch_df.withColumn("day", truncate_to_day(col("ts"))), fraud_model
        )

    alert_columns = [*_PAYMENT_COLUMNS, "probability"]
    columns = {
        SCORES: [*alert_columns, "prediction", "day"],
        QUARANTINE: [*empty_payments.columns, "day"],
    }
    target_index = when(isnull("probability"), QUARANTINE).otherwise(SCORES)
    store = IndexStore(spark, output)
    declare_indices(
        store, score_payments(empty_payments), {**columns, ALERTS: alert_columns}
    )

    def process_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        staged = stage_new_rows(
            store, score_payments(batch_df), "tx_id", "day", target_index, columns
        )
        alerts = (
            store.read_staged(staged[SCORES])
            .filter("prediction")
            .select(*alert_columns)
        )
        store.publish(
            append=[*staged.values(), store.stage(ALERTS, alerts)], write_id=write_id
        )

    return start_typed_job(
        source, "payments", store, progress, process_batch, every, strict
    )


def detect_bursts(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    every: str | None = None,
    *,
    pause: timedelta = timedelta(minutes=5),
    min_payments: int = 5,
    strict: bool = False,
) -> StreamingQuery:
    """Maintain a table of bursts: user sessions with at least ``min_payments`` payments and no gap over ``pause``.

    A late payment may extend an old session or merge two, so all sessions are stored, partitioned by end date.
    Each batch merges only its users' sessions within ``pause`` of its time range, and appends the resulting changes.
    """

    def select_user_payments(batch_df: DataFrame) -> DataFrame:
        return batch_df.filter(isnotnull("user_id")).select(
            *_PAYMENT_COLUMNS, truncate_to_day(col("ts")).alias("day")
        )

    def build_spans(df: DataFrame) -> DataFrame:
        return aggregate_slot_spans(
            df,
            "user_id",
            "ts",
            pause,
            count("*").alias("n"),
            sum_money("amount").alias("total"),
        )

    store = IndexStore(spark, output)
    empty_payments = select_user_payments(empty_table(spark, "payments"))
    store.create(PROCESSED_PAYMENTS, empty_payments.schema)
    store.create(
        SESSIONS, as_changes(_with_day_ended(build_spans(empty_payments))).schema
    )
    store.create(BURSTS, _with_day_ended(build_spans(empty_payments)).schema)

    def process_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        columns = {PROCESSED_PAYMENTS: empty_payments.columns}
        new_payments = stage_new_rows(
            store,
            select_user_payments(batch_df),
            "tx_id",
            "day",
            lit(PROCESSED_PAYMENTS),
            columns,
        )[PROCESSED_PAYMENTS]
        if not new_payments.rows:
            return
        session_changes = store.stage(
            SESSIONS,
            _compute_session_changes(
                store, build_spans(store.read_staged(new_payments)), pause
            ),
            "day",
        )
        burst_changes = store.read_staged(session_changes).filter(
            col("n") >= min_payments
        )
        days = set(burst_changes.agg(collect_partitions("day")).first()[0])
        bursts = present_rows(
            as_changes(store.read(BURSTS, days)).unionByName(burst_changes)
        )
        store.publish(
            [new_payments, session_changes],
            [store.stage(BURSTS, bursts, "day", replacing=days)],
            write_id,
        )

    return start_typed_job(
        source, "payments", store, progress, process_batch, every, strict
    )


def _with_day_ended(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("day", truncate_to_day(col("ended_at")))


def _compute_session_changes(
    store: IndexStore, spans: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Return change records that retract the sessions superseded by ``spans`` and insert the merged sessions."""
    start = add_duration(F.min("started_at"), -max_gap)
    end = add_duration(F.max("ended_at"), max_gap)
    bounds = {"day": truncate_to_day(start), "first": start, "last": end}
    spans, metrics = materialize_with_metrics(
        spans, **{name: value.cast("string") for name, value in bounds.items()}
    )
    start, end = (
        lit(metrics[name]).cast("timestamp_ntz") for name in ("first", "last")
    )
    stored = store.read(
        SESSIONS, {day for day in store.partitions(SESSIONS) if day >= metrics["day"]}
    )
    overlapping = stored.filter((col("ended_at") >= start) & (col("started_at") <= end))
    old_sessions = present_rows(overlapping.join(spans, "user_id", "left_semi"))
    aggregations = [F.sum("n").alias("n"), sum_money("total").alias("total")]
    merged_sessions = merge_spans(
        old_sessions.drop("day").unionByName(spans), "user_id", max_gap, *aggregations
    )
    return changes_between(old_sessions, _with_day_ended(merged_sessions))
