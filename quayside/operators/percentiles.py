"""Per-key percentiles, either exact or approximate with a bounded rank error."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    percentile_approx,
    when,
)

from quayside.operators.joins import join_per_key_values
from quayside.operators.skew import hot_key_rows

_SKETCH_ACCURACY = 10_000


def exact_percentiles(
    df: DataFrame, key: str, value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Return the key, ``n`` and one linearly interpolated percentile per entry of ``fractions``.

    ``fractions`` maps output column names to values between 0 and 1.

    Spark's built-in ``percentile`` holds all distinct values of a key in one task's memory. To avoid that, a first
    scan finds narrow bounds guaranteed to contain each percentile of each hot key. A second scan counts rows by value,
    collapsing each gap between those ranges into one bucket, so only about 0.1% of a hot key is shuffled and sorted.
    """
    non_null_df = df.filter(col(value_col).isNotNull()).select(key, value_col)
    with_bounds_df = join_per_key_values(
        non_null_df,
        _estimate_percentile_bounds(
            non_null_df, key, value_col, sorted(fractions.values())
        ),
        [key],
        "left",
    )
    clamped_to_lower = [
        when(
            col(value_col) <= col("_edges")[2 * i + 1],
            greatest(value_col, col("_edges")[2 * i]),
        )
        for i in range(len(fractions))
    ]
    clamped_to_upper = least(value_col, col("_edges")[2 * len(fractions) - 1])
    histogram_df = with_bounds_df.groupBy(
        key, coalesce(*clamped_to_lower, clamped_to_upper).alias(value_col)
    ).agg(count("*").alias("_rows"))

    running_window = Window.partitionBy(key).orderBy(value_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_df = histogram_df.withColumns(
        {
            "_through": F.sum("_rows").over(running_window),
            "n": F.sum("_rows").over(full_window),
        }
    )

    def get_value_at(position: Column) -> Column:
        return F.min(when(position < col("_through"), col(value_col)))

    def interpolate_percentile(fraction: float) -> Column:
        position = (col("n") - 1) * fraction
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    return cumulative_df.groupBy(key, "n").agg(
        *[
            interpolate_percentile(fraction).alias(name)
            for name, fraction in fractions.items()
        ]
    )


def approximate_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate `exact_percentiles` in one pass. Each result is an observed value within ``rank_error * n`` ranks."""
    estimates = percentile_approx(
        value_col, list(fractions.values()), math.ceil(1 / rank_error)
    )
    aggregated_df = df.groupBy(*keys).agg(
        count(value_col).alias("n"), estimates.alias("percentiles")
    )
    return aggregated_df.select(
        *keys,
        "n",
        *[col("percentiles")[i].alias(name) for i, name in enumerate(fractions)],
    )


def _estimate_percentile_bounds(
    df: DataFrame, key: str, value_col: str, fractions: Sequence[float]
) -> DataFrame:
    """Return ``_edges`` for each hot key: a flat array of the lower and upper bound of each percentile, in order."""
    hot_key_threshold = max(hot_key_rows(df.sparkSession), 1)
    # Allow for sketch error and for the adjacent values used in interpolation.
    margin = 2 / _SKETCH_ACCURACY + 3 / hot_key_threshold
    ranks = [
        min(max(fraction + sign * margin, 0.0), 1.0)
        for fraction in fractions
        for sign in (-1, 1)
    ]
    bounds = percentile_approx(value_col, ranks, _SKETCH_ACCURACY).alias("_edges")
    return (
        df.groupBy(key)
        .agg(bounds, count("*").alias("_rows"))
        .filter(col("_rows") > hot_key_threshold)
        .drop("_rows")
    )
