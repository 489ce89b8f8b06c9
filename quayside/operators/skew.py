"""Data skew handling that processes hot keys separately."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count

from quayside.operators.joins import (
    join_per_key_values,
    estimate_size_bytes,
    can_broadcast,
)
from quayside.session import materialize_with_metrics

HOT_KEY_SETTING = "spark.quayside.hotKeyRows"
HOT_KEY_ROWS = 50_000

Transform = Callable[[DataFrame], DataFrame]


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is too large for a single task."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))


def transform_with_skew_handling(
    df: DataFrame, key: str, ordinary: Transform, hot: Transform
) -> DataFrame:
    """Apply a per-key transform, with a separate implementation for hot keys. Both must produce the same result.

    An initial scan of the key column finds keys with more rows than ``spark.quayside.hotKeyRows``. Their rows are
    passed to ``hot``, which must handle keys of any size. The remaining rows are repartitioned by key and passed to
    ``ordinary``, so its windows are small and its operations on that key need no further shuffle.
    """
    threshold = hot_key_rows(df.sparkSession)
    over_threshold = (
        df.groupBy(key)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > threshold)
        .select(key)
    )
    hot_keys, metrics = materialize_with_metrics(
        over_threshold, size=estimate_size_bytes(key)
    )
    if metrics["size"] == 0:
        return ordinary(df.repartition(key))
    if not can_broadcast(metrics["size"]):
        return hot(df)
    ordinary_df, hot_df = (
        join_per_key_values(df, broadcast(hot_keys), [key], how)
        for how in ("left_anti", "left_semi")
    )
    return ordinary(ordinary_df.repartition(key)).unionByName(hot(hot_df))
