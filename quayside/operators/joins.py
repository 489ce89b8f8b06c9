"""Join per-key aggregates back to their source rows, and check whether data is small enough to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, octet_length, try_divide

from quayside.functions.numbers import sum_or_zero

BROADCAST_LIMIT_BYTES = 256 * 1024**2

# Estimated per-row overhead for a few numeric columns and a hash table entry.
_BYTES_PER_ROW = 96


def estimate_size_bytes(*columns: str) -> Column:
    """Return an aggregate that estimates the rows' in-memory size from their variable-width ``columns``."""
    concatenated = concat_ws("", *[col(name).cast("string") for name in columns])
    return sum_or_zero(octet_length(concatenated) + _BYTES_PER_ROW)


def can_broadcast(size: int) -> bool:
    """Return whether ``size``, as computed by `estimate_size_bytes`, is within the broadcast limit."""
    return size <= BROADCAST_LIMIT_BYTES


def join_per_key_values(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which has one row per key, using null-safe equality.

    This replaces a window partitioned by the key, which would send all rows of a hot key to one task. Spark broadcasts
    ``lookup_df`` if it is small at runtime, and otherwise splits hot keys across tasks with a skew join. Skew join
    optimization requires both sides to come directly from a shuffle. The null-safe condition also ensures this: it
    joins on derived keys, so Spark cannot reuse the partitioning from an earlier ``groupBy``.
    """
    aliases = {key: f"_attached_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def scalar_aggregate(rows: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate as a scalar subquery for use in another query."""
    return rows.agg(aggregate).scalar()


def with_share(
    df: DataFrame, keys: Sequence[str], measure_col: str, name: str = "share"
) -> DataFrame:
    """Add each row's ``measure_col`` as a fraction of the total for its keys."""
    totals_df = df.groupBy(*keys).agg(F.sum(measure_col).alias("_whole"))
    return (
        join_per_key_values(df, totals_df, keys)
        .withColumn(name, try_divide(measure_col, "_whole"))
        .drop("_whole")
    )
