"""Facet aggregations: document counts for the most frequent values of a field. Nulls do not form a bucket."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    expr,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
)

from quayside.functions.numbers import sum_or_zero
from quayside.operators.joins import scalar_aggregate
from quayside.operators.ranking import descending_rank_order, top_k, top_k_per_key
from quayside.operators.summaries import aggregate_by_dimensions

TOTAL = "total"

# The error of a frequent-items sketch with m slots is at most this factor times rows / m.
_SKETCH_ERROR_FACTOR = 3.5
_SKETCH_GROUPS = 512


def terms_facet(df: DataFrame, field: str, size: int) -> DataFrame:
    """Return the ``size`` most frequent values as ``(rank, field, doc_count, other_docs, missing_docs, total_docs)``.

    The last three columns are the same in every row. They count documents with a value outside the top ``size``,
    documents with a null value, and all documents.
    """
    counts_df = df.groupBy(field).agg(count("*").alias("doc_count"))
    is_missing = col(field).isNull()
    # Sorting the null group last instead of filtering it out lets all branches share one scan and shuffle.
    top_values_df = top_k(
        counts_df, [is_missing, *descending_rank_order("doc_count", field)], size
    ).filter(~is_missing)
    totals = scalar_aggregate(
        counts_df,
        struct(
            sum_or_zero("doc_count").alias("total_docs"),
            sum_or_zero(when(is_missing, col("doc_count"))).alias("missing_docs"),
        ),
    )
    top_doc_count = expr("sum(doc_count) OVER ()")
    return top_values_df.withColumns(
        {"totals": totals, "listed": top_doc_count}
    ).select(
        "rank",
        field,
        "doc_count",
        (col("totals.total_docs") - col("totals.missing_docs") - col("listed")).alias(
            "other_docs"
        ),
        "totals.missing_docs",
        "totals.total_docs",
    )


def multi_facet(df: DataFrame, fields: Mapping[str, str], size: int) -> DataFrame:
    """Compute several facets and a ``total`` facet in one scan, returning ``(facet, rank, label, doc_count)``.

    ``fields`` maps each facet name to its field.
    """
    dimensions = {name: col(field) for name, field in fields.items()}
    counts_df = aggregate_by_dimensions(
        df, dimensions, count("*").alias("doc_count")
    ).withColumnRenamed("dimension", "facet")
    is_missing = col("label").isNull()
    top_values_df = top_k_per_key(
        counts_df,
        ["facet"],
        [is_missing, *descending_rank_order("doc_count", "label")],
        size,
    )
    # Every document is counted once per facet, so divide by the number of facets.
    total_df = counts_df.agg(
        call_function("div", sum_or_zero("doc_count"), lit(len(fields))).alias(
            "doc_count"
        )
    )
    total_facet_df = total_df.withColumns(
        {"facet": lit(TOTAL), "rank": lit(1), "label": lit(None).cast("string")}
    )
    return total_facet_df.unionByName(top_values_df.filter(~is_missing)).select(
        "facet", "rank", "label", "doc_count"
    )


def frequent_values(
    df: DataFrame, field: str, min_share: float, max_error: float
) -> DataFrame:
    """Return ``(field, doc_count, total_docs)`` for values found in roughly ``min_share`` or more of non-null rows.

    The error in ``doc_count`` is at most ``max_error`` times the row count. Every value that reaches ``min_share`` is
    returned, and none below ``min_share - 2 * max_error``. Only fixed-size sketches are shuffled, regardless of
    cardinality, and they are merged in two stages so that no task has to read all of them.
    """
    if not 0 < 2 * max_error < min_share:
        raise ValueError("max_error must be positive and less than half of min_share")
    sketch_size = lit(math.ceil(_SKETCH_ERROR_FACTOR / max_error))
    max_results = lit(math.ceil(1 / (min_share - 2 * max_error)))
    non_null_df = df.filter(col(field).isNotNull()).withColumn(
        "_group", spark_partition_id() % _SKETCH_GROUPS
    )
    sketches_df = non_null_df.groupBy("_group").agg(
        call_function("approx_top_k_accumulate", col(field), sketch_size).alias(
            "sketch"
        ),
        count("*").alias("rows"),
    )
    # A grouping key makes empty input produce no rows. A global aggregate would fail when merging zero sketches.
    merged_df = sketches_df.groupBy(col("rows") > 0).agg(
        call_function("approx_top_k_combine", col("sketch"), sketch_size).alias(
            "sketch"
        ),
        F.sum("rows").alias("total_docs"),
    )
    items = inline(call_function("approx_top_k_estimate", col("sketch"), max_results))
    estimates_df = merged_df.select(items.alias(field, "doc_count"), "total_docs")
    return estimates_df.filter(
        col("doc_count") >= col("total_docs") * (min_share - max_error)
    )
