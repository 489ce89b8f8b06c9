"""Grouped aggregations of a measure."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    grouping,
    lit,
    pmod,
    upper,
    when,
)

from quayside.operators.joins import with_share
from quayside.operators.ranking import descending_rank_order, top_k_per_key
from quayside.session import materialize, materialize_with_metrics


def summary_aggregates(measure: str, weight_col: str | None = None) -> list[Column]:
    """Return the record count, sum and average expressions for a measure.

    ``total_records`` counts every row, or sums ``weight_col`` if given. ``total_count`` and ``avg_count`` ignore
    null measures.
    """
    record_count = F.sum(weight_col) if weight_col else count("*")
    return [
        record_count.alias("total_records"),
        F.sum(measure).alias("total_count"),
        avg(measure).alias("avg_count"),
    ]


def summarize(df: DataFrame, keys: Sequence[str], measure: str = "count") -> DataFrame:
    """Compute `summary_aggregates` of the measure, grouped by ``keys``. Null keys form their own group."""
    return df.groupBy(*keys).agg(*summary_aggregates(measure))


def document_totals(
    documents: DataFrame, keys: Sequence[str], measure: str = "count"
) -> DataFrame:
    """Return the document count (``documents``) and the sum of the measure (``total_count``), grouped by ``keys``."""
    return documents.groupBy(*keys).agg(
        count("*").alias("documents"), F.sum(measure).alias("total_count")
    )


def aggregate_by_dimensions(
    df: DataFrame, dimensions: Mapping[str, Column], *aggs: Column
) -> DataFrame:
    """Aggregate by each dimension independently in one scan and one shuffle. Returns ``(dimension, label, *aggs)``."""
    labels = {f"_by_{name}": value.cast("string") for name, value in dimensions.items()}
    grouped = df.withColumns(labels).groupingSets(
        [[label] for label in labels], *labels
    )
    dimension = coalesce(
        *[when(grouping(f"_by_{name}") == 0, name) for name in dimensions]
    )
    aggregated = grouped.agg(
        dimension.alias("dimension"), coalesce(*labels).alias("label"), *aggs
    )
    return aggregated.drop(*labels)


def count_by_dimensions(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``(dimension, label, documents, distinct_values)``: rows per value of each field, and its number of values."""
    is_dimension = {field: col("dimension") == field for field in fields}
    value_counts, cardinalities = materialize_with_metrics(
        aggregate_by_dimensions(
            df, {field: col(field) for field in fields}, count("*").alias("documents")
        ),
        **{field: count(when(is_dimension[field], True)) for field in fields},
    )
    size = coalesce(
        *[when(is_dimension[field], cardinalities[field]) for field in fields]
    )
    return value_counts.withColumn("distinct_values", size.cast("bigint"))


def drill_down(
    df: DataFrame, outer_key: str, inner_key: str, size: int, measure: str = "count"
) -> DataFrame:
    """Return the top ``size`` values of ``inner_key`` by total for each value of ``outer_key``.

    ``<outer_key>_total`` sums over all inner values. Rows with a null in either key or the measure are excluded.
    """
    pairs = materialize(
        document_totals(
            df.dropna(subset=[outer_key, inner_key, measure]),
            [outer_key, inner_key],
            measure,
        )
    )
    top_pairs = top_k_per_key(
        pairs, [outer_key], descending_rank_order("total_count", inner_key), size
    )
    outer_totals = pairs.groupBy(outer_key).agg(
        F.sum("total_count").alias(f"{outer_key}_total")
    )
    return top_pairs.select(
        outer_key, "rank", inner_key, "documents", "total_count"
    ).join(outer_totals, outer_key)


def summarize_ignoring_case(
    df: DataFrame, keys: Sequence[str], measure: str = "count"
) -> DataFrame:
    """Compute totals by upper-cased keys, with the number of case variants per group in ``spellings``.

    Rows are pre-aggregated by their original keys, so only distinct keys are upper-cased.
    """
    grouped = summarize(df, keys, measure).groupBy(
        *[upper(key).alias(key) for key in keys]
    )
    return grouped.agg(
        count("*").alias("spellings"),
        F.sum("total_records").alias("total_records"),
        F.sum("total_count").alias("total_count"),
    )


def histogram(df: DataFrame, key: str, measure: str, width: int) -> DataFrame:
    """Count ``documents`` per key and bucket of an integer measure, with each bucket's ``share`` of the key's rows."""
    value = col(measure).cast("bigint")
    buckets = df.groupBy(key, (value - pmod(value, lit(width))).alias("bucket_start"))
    return with_share(buckets.agg(count("*").alias("documents")), [key], "documents")
