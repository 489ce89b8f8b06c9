"""Histogram-based quartiles for models that must be deterministic regardless of row order.

Quantile sketches depend on row order, and exact quantiles require a sort. This module uses fixed log-scale bins that
are narrow near 0 and widen with magnitude, so fewer than 50,000 cover all finite doubles. A window over a key's bins
therefore stays small regardless of its row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log1p, signum, when

QUARTILES = {"lower_quartile": 0.25, "median": 0.5, "upper_quartile": 0.75}

# Ratio of a value's magnitude to its bin width, for values far from 0.
_RESOLUTION = 32


def binned_quartiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bin_width: float,
    *aggregates: Column,
) -> DataFrame:
    """Bin finite values, returning one row per key and bin with the key's `QUARTILES` and row count (``key_rows``).

    Each bin also has its own count (``rows``), its ``lowest`` and ``highest`` values, and any extra ``aggregates``.
    ``bin_width`` is the width of the bins adjacent to 0. Each quartile is interpolated within the bin containing it.
    """
    bin_index = floor(
        signum(value_col)
        * log1p(F.abs(value_col) / (bin_width * _RESOLUTION))
        * _RESOLUTION
    )
    histogram_df = df.groupBy(*keys, bin_index.alias("_bin")).agg(
        count("*").alias("rows"),
        F.min(value_col).alias("lowest"),
        F.max(value_col).alias("highest"),
        *aggregates,
    )
    running_window = Window.partitionBy(*keys).orderBy("_bin")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_df = histogram_df.withColumns(
        {
            "_before": F.sum("rows").over(running_window) - col("rows"),
            "key_rows": F.sum("rows").over(full_window),
        }
    )

    def interpolate_quantile(fraction: float) -> Column:
        position_in_bin = (fraction * col("key_rows") - col("_before")) / col("rows")
        estimate = col("lowest") + (col("highest") - col("lowest")) * position_in_bin
        return F.max(
            when((position_in_bin > 0) & (position_in_bin <= 1), estimate)
        ).over(full_window)

    quartiles = {
        name: interpolate_quantile(fraction) for name, fraction in QUARTILES.items()
    }
    return cumulative_df.withColumns(quartiles).drop("_bin", "_before")
