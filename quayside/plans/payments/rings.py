"""Account ring detection: connected components of users who pay from the same handsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, when

from quayside.operators.components import connected_components, with_component
from quayside.operators.joins import join_per_key_values
from quayside.session import materialize


def find_account_rings(payments: DataFrame) -> DataFrame:
    """Return ``(user_id, ring_id, ring_users, ring_frauds)`` per user. ``ring_id`` is the ring's minimum user ID."""
    user_payments = payments.filter(isnotnull("user_id"))
    fraud_counts = user_payments.groupBy("user_id").agg(
        count_distinct(when(col("is_fraud"), col("tx_id"))).alias("frauds")
    )
    members = materialize(
        with_component(
            fraud_counts,
            "user_id",
            connected_components(_build_shared_device_edges(user_payments)),
        )
    )
    rings = members.groupBy("component").agg(
        F.min("user_id").alias("ring_id"),
        count("*").alias("ring_users"),
        F.sum("frauds").alias("ring_frauds"),
    )
    return join_per_key_values(members, rings, ["component"]).drop(
        "component", "frauds"
    )


def _build_shared_device_edges(payments: DataFrame) -> DataFrame:
    """Link each user of a shared handset to that handset's minimum user ID.

    This gives the same connectivity as linking all pairs, with only one edge per user and handset.
    """
    handset_users = (
        payments.filter(col("handset") != "")
        .select("handset", col("user_id").alias("src"))
        .distinct()
    )
    handsets = handset_users.groupBy("handset").agg(
        F.min("src").alias("dst"), count("*").alias("users")
    )
    return join_per_key_values(
        handset_users, handsets.filter(col("users") > 1), ["handset"]
    ).select("src", "dst")
