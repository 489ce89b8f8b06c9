"""Trailing-window counts and range joins that avoid processing a key's entire history in one task."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from quayside.functions.times import (
    epoch_micros,
    floor_micros,
    duration_micros,
    micros_between,
)
from quayside.operators.joins import join_per_key_values
from quayside.operators.ranking import with_running_totals

ANCHORS_PER_SALT = 32


def with_trailing_count(
    df: DataFrame, key: str, time_col: str, lookback: timedelta, output_col: str
) -> DataFrame:
    """Add the per-key row count over the ``lookback`` window ending at each row's timestamp, both bounds inclusive.

    Each timestamp emits a positive delta on arrival and a negative delta after ``lookback``. The count is the running
    total of these deltas, so the cost is independent of the number of rows in a window.
    """
    events = df.withColumn("_at", epoch_micros(col(time_col)))
    timestamp_counts = events.groupBy(key, "_at").agg(count("*").alias("rows"))

    def build_delta(timestamp: Column, is_expiry: bool, delta: Column) -> Column:
        return struct(
            timestamp.alias("_at"),
            lit(is_expiry).alias("expires"),
            delta.alias("change"),
        )

    arrival = build_delta(col("_at"), False, col("rows"))
    expiry = build_delta(col("_at") + duration_micros(lookback), True, -col("rows"))
    deltas = timestamp_counts.select(key, inline(array(arrival, expiry)))
    totals = with_running_totals(
        deltas, [key], ["_at", "expires"], **{output_col: col("change")}
    )
    return join_per_key_values(
        events,
        totals.filter(~col("expires")).select(key, "_at", output_col),
        [key, "_at"],
    ).drop("_at")


def join_preceding_rows(
    anchors: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    id_col: str,
    lookback: timedelta,
    anchors_per_salt: int = ANCHORS_PER_SALT,
) -> DataFrame:
    """Join each anchor to same-key events that precede it in ``(time_col, id_col)`` order by at most ``lookback``.

    Returns the columns of ``events`` plus ``anchor_id`` and ``micros_before``. Time is split into buckets of width
    ``lookback``, and each anchor joins only its own and the previous bucket, so a hot key is spread across buckets.

    A burst of anchors causes join fan-out that Spark's skew handling cannot detect from the input size. Each bucket's
    anchors are therefore salted in proportion to their count, and its events are replicated once per salt value.
    """
    bucket = floor_micros(col(time_col), lookback)
    join_keys = [key, "_slot"]
    probes = anchors.select(
        key,
        col(id_col).alias("anchor_id"),
        col(time_col).alias("_anchor_time"),
        explode(array(bucket, bucket - duration_micros(lookback))).alias("_slot"),
    )
    salt_counts = probes.groupBy(*join_keys).agg(
        ceil(count("*") / anchors_per_salt).alias("_salts")
    )
    salted = join_per_key_values(probes, salt_counts, join_keys).withColumn(
        "_salt", pmod(xxhash64("anchor_id"), "_salts")
    )
    salt_values = explode(sequence(lit(0), col("_salts") - 1))
    replicated = join_per_key_values(
        events.withColumn("_slot", bucket), salt_counts, join_keys
    ).withColumn("_salt", salt_values)

    lag_micros = micros_between(col(time_col), col("_anchor_time"))
    precedes_anchor = (lag_micros > 0) | (
        (lag_micros == 0) & (col(id_col) < col("anchor_id"))
    )
    # Use a sort-merge join: a broadcast join would keep all replicas of a row in one task and defeat the salting.
    pairs = replicated.join(salted.hint("merge"), [*join_keys, "_salt"]).filter(
        precedes_anchor & (lag_micros <= duration_micros(lookback))
    )
    return pairs.select("anchor_id", *events.columns, lag_micros.alias("micros_before"))
