"""Skew-tolerant top-k, row numbering and running totals."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    percentile_approx,
    row_number,
    spark_partition_id,
    struct,
    to_json,
)

from quayside.operators.joins import join_per_key_values
from quayside.session import materialize, materialize_with_metrics

# Up to this row count, ranking in a single task is faster than distributed ranking.
FEW_ROWS = 50_000

_SLICE = "_slice"
_QUANTILE_ACCURACY = 1000


def descending_rank_order(measure: str, tiebreaker: str) -> list[Column]:
    """Return sort expressions for ``measure`` descending, then ``tiebreaker`` ascending, both with nulls last."""
    return [desc_nulls_last(measure), asc_nulls_last(tiebreaker)]


def top_k(rows: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``rank``. Each task keeps its local top ``k``, avoiding a global sort."""
    return (
        rows.orderBy(*order)
        .limit(k)
        .withColumn("rank", row_number().over(Window.orderBy(*order)))
    )


def top_k_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key with their ``rank``.

    For ``k`` below 1,000, Spark applies the limit before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= k)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts highest on the ``order`` columns."""
    other_cols = [column for column in rows.columns if column not in (*keys, *order)]
    latest = rows.groupBy(*keys).agg(F.max(struct(*order, *other_cols)).alias("latest"))
    return latest.select(*keys, "latest.*").select(*rows.columns)


def with_windowed_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **amounts: Column,
) -> DataFrame:
    """Add a per-key cumulative sum of each named amount, including the current row.

    ``order`` must be unique within a key, and amounts must not be null. A single task processes all rows of a key.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumns(
        {name: F.sum(value).over(window) for name, value in amounts.items()}
    )


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **amounts: Column,
) -> DataFrame:
    """Add the same totals as `with_windowed_totals`, distributing rows evenly across tasks despite key skew.

    Rows are range-partitioned by key and order, summed within each partition, and then offset by their key's total
    from the preceding partitions. This takes one shuffle. The amounts must be integers.
    """
    sorted_df = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    summed = sorted_df.withColumns(
        {
            _SLICE: spark_partition_id(),
            "_totals": _partition_running_totals(keys, amounts),
        }
    )
    # Range boundaries are sampled, so materialize to keep the partitioning consistent across both reads.
    local_totals = materialize(
        summed.withColumns({name: col("_totals")[name] for name in amounts}).drop(
            "_totals"
        )
    )

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    subtotals = local_totals.groupBy(_SLICE, *keys).agg(
        *[F.sum(value).alias(name) for name, value in amounts.items()]
    )
    offset_cols = {
        f"_carried_{name}": F.sum(name).over(preceding_window) for name in amounts
    }
    # Only a partition's first key can start in an earlier partition, so there is at most one offset row per partition.
    offsets = (
        subtotals.withColumns(offset_cols)
        .drop(*amounts)
        .dropna(subset=list(offset_cols))
    )

    joined = join_per_key_values(
        local_totals, broadcast(offsets), [_SLICE, *keys], "left"
    )
    totals = {
        name: col(name) + coalesce(f"_carried_{name}", lit(0)) for name in amounts
    }
    return joined.withColumns(totals).drop(_SLICE, *offset_cols)


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number per key, or a global row number if ``keys`` is empty."""
    return with_running_totals(rows, keys, order, **{name: lit(1)})


def with_rank(
    rows: DataFrame, order: Sequence[Column], max_single_task_rows: int = FEW_ROWS
) -> DataFrame:
    """Add a global 64-bit ``rank``. Rows are counted first to choose between single-task and distributed ranking."""
    rows, metrics = materialize_with_metrics(rows, size=count("*"))
    if metrics["size"] <= max_single_task_rows:
        return top_k(rows, order, metrics["size"]).withColumn(
            "rank", col("rank").cast("bigint")
        )
    return with_row_number(rows, [], order, "rank")


def flag_top_fraction(
    rows: DataFrame, score_col: str, id_col: str, share: Fraction, name: str
) -> DataFrame:
    """Flag exactly ``share`` of the rows, rounded up, selecting those with the highest non-null score.

    Ties are broken by ascending ``id_col``. An approximate quantile gives a guaranteed lower bound on the cutoff
    score, so only rows at or above that bound need to be ranked.
    """
    safe_quantile = max(0.0, 1 - float(share) - 2 / _QUANTILE_ACCURACY)
    rows, metrics = materialize_with_metrics(
        rows,
        size=count("*"),
        floor=percentile_approx(score_col, safe_quantile, _QUANTILE_ACCURACY),
    )
    candidates = rows.filter(col(score_col) >= lit(metrics["floor"])).select(
        score_col, id_col
    )
    ranked = with_rank(candidates, descending_rank_order(score_col, id_col))
    cutoff_row = ranked.filter(
        col("rank") == math.ceil(metrics["size"] * share)
    ).first()
    if cutoff_row is None:
        return rows.withColumn(name, lit(False))
    wins_tie = (col(score_col) == cutoff_row[score_col]) & (
        col(id_col) <= cutoff_row[id_col]
    )
    return rows.withColumn(name, (col(score_col) > cutoff_row[score_col]) | wins_tie)


def _partition_running_totals(
    keys: Sequence[str], amounts: Mapping[str, Column]
) -> Column:
    """Compute per-key running totals within a sorted partition, avoiding the extra shuffle of a window function."""
    names = list(amounts)

    def accumulate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_key, last_totals = None, 0
        for batch in batches:
            key, *values = batch.flatten()
            deltas = np.array([value.to_numpy() for value in values], dtype=np.int64)
            group_ids = key.dictionary_encode().indices.to_numpy()
            totals = np.cumsum(deltas, axis=1)
            totals -= (totals - deltas)[:, np.searchsorted(group_ids, group_ids)]
            if key[0].as_py() == last_key:
                totals[:, group_ids == 0] += last_totals
            last_key = key[-1].as_py()
            last_totals = totals[:, -1:]
            yield pa.StructArray.from_arrays(
                [pa.array(total) for total in totals], names
            )

    key = to_json(struct(lit(0).alias("_any"), *keys)).alias("_key")
    totals_udf = arrow_udf(
        accumulate, ", ".join(f"{name} bigint" for name in names)
    ).asNondeterministic()
    return totals_udf(
        struct(key, *[value.alias(name) for name, value in amounts.items()])
    )
