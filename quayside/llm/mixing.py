"""Mix sources to target weights using hash thresholds, with built-in expressions only and without sorting documents.

Every document has a deterministic hash as its sampling key (the ``draw`` column). A source is repeated for as many full
epochs as fit in its target size, and the remainder is filled with documents whose key is below a threshold. The
threshold is found from a histogram of sizes by source and by the key's leading bits. Only the bucket in which the
budget runs out is refined, using the next bits, until it contains a single key.

Thresholds increase with the budget, so mixes are nested: a small trial run trains on a subset of a larger run's data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    expr,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    try_divide,
    try_mod,
    when,
    xxhash64,
    zeroifnull,
)

from quayside.llm.frames import (
    pack_columns,
    temp_column_name,
    stored,
    unpack_columns,
    valid_utf8_text,
    join_results,
)
from quayside.operators.joins import join_per_key_values
from quayside.operators.ranking import with_rank

Weights = Mapping[str | None, float] | Sequence[float]
"""Weights keyed by source name, or a sequence assigned round-robin to sources in code point order with nulls last."""

_SAMPLING_KEY_BITS = 60
_BITS_PER_LEVEL = 12


def sampling_key(seed: int = 0) -> Column:
    """Return the deterministic hash that sets a document's sampling order within its source."""
    return shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - _SAMPLING_KEY_BITS
    )


def measure_documents(
    docs: DataFrame, size: Column | None = None, seed: int = 0
) -> DataFrame:
    """Return ``(doc_id, source, size, draw)`` per row. ``size`` defaults to the word count, and null counts as 0."""
    size = regexp_count(valid_utf8_text(), lit(r"\S+")) if size is None else size
    doc_sizes = docs.select(
        "doc_id",
        "source",
        zeroifnull(size).cast("long").alias("size"),
        sampling_key(seed).alias("draw"),
    )
    return stored(doc_sizes, "document-sizes")


def plan_mix(
    doc_sizes: DataFrame, weights: Weights, budgets: Sequence[float], max_epochs: float
) -> DataFrame:
    """Return ``(budget, source, source_size, target, epochs, threshold)`` for each budget and source in ``doc_sizes``.

    A budget is a multiple of the corpus size and is split across sources by weight. Each ``target`` is capped at
    ``max_epochs`` times the source size. The excess is redistributed, and dropped only if every source is capped. A
    null source is treated like any other, and a source missing from ``weights`` gets a weight of 0.

    A source's sampled size differs from its target by at most half of one document, or of one group of duplicate rows,
    since duplicates share a sampling key and are included or excluded together.
    """
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(_with_weight(sources, weights), "sources")
    targets = reduce(
        DataFrame.unionByName,
        [_compute_target_sizes(sources, budget, max_epochs) for budget in budgets],
    )
    remainder = zeroifnull(try_mod("target", "source_size"))
    epochs = zeroifnull(
        F.round(try_divide(col("target") - remainder, "source_size"))
    ).cast("int")
    thresholds = _compute_sampling_thresholds(
        doc_sizes, targets.select("budget", "source", remainder.alias("missing"))
    )
    plan = join_per_key_values(
        targets.withColumn("epochs", epochs), thresholds, ["budget", "source"], "left"
    )
    return stored(plan.withColumn("threshold", zeroifnull("threshold")), "mix-plan")


def with_copy_counts(
    df: DataFrame, plan: DataFrame, sampling_key_expr: Column
) -> DataFrame:
    """Add ``budget``, ``source_size``, ``target`` and the number of sampled ``copies``. Rows appear once per budget."""
    epochs_col = temp_column_name()
    threshold_col = temp_column_name()
    key_col = temp_column_name()
    renamed_plan = plan.withColumnsRenamed(
        {"epochs": epochs_col, "threshold": threshold_col}
    )
    joined = join_results(
        df.withColumn(key_col, sampling_key_expr),
        renamed_plan,
        {"source": col("source")},
    )
    copies = col(epochs_col) + (col(key_col) < col(threshold_col)).cast("int")
    return joined.withColumn("copies", copies).drop(epochs_col, threshold_col, key_col)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float,
    max_epochs: float,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample documents according to `plan_mix`, returning one row per copy with a zero-based ``epoch``."""
    plan = plan_mix(measure_documents(docs, size, seed), weights, [budget], max_epochs)
    sampled = with_copy_counts(
        pack_columns(docs, "source"), plan, sampling_key(seed)
    ).filter("copies > 0")
    return unpack_columns(
        sampled.withColumn("epoch", expr("explode(sequence(0, copies - 1))")),
        docs,
        "epoch",
    )


def _with_weight(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        source_weights = sources.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        return join_per_key_values(sources, source_weights, ["source"], "left").fillna(
            0.0, "weight"
        )
    round_robin_weight = lit([float(weight) for weight in weights])[
        ((col("rank") - 1) % len(weights)).cast("int")
    ]
    return (
        with_rank(sources, [asc_nulls_last("source")])
        .withColumn("weight", round_robin_weight)
        .drop("rank")
    )


def _compute_target_sizes(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess until no further source reaches its cap."""
    cap = col("source_size") * float(max_epochs)
    allocation, prev_num_capped = lit(0.0), -1
    while True:
        is_capped = cap <= allocation
        remaining_expr = F.sum("source_size") * float(budget) - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        remaining_size, uncapped_weight, num_capped = sources.agg(
            remaining_expr, F.sum(when(~is_capped, col("weight"))), count_if(is_capped)
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        allocation = col("weight") * remaining_size / uncapped_weight
        prev_num_capped = num_capped
    target = least(cap, allocation).alias("target")
    return sources.select(
        lit(float(budget)).alias("budget"), "source", "source_size", target
    )


def _compute_sampling_thresholds(
    doc_sizes: DataFrame, remainders: DataFrame
) -> DataFrame:
    """For each budget and source, find the sampling key below which the total size is closest to ``missing``."""
    boundaries = remainders.filter("missing > 0").withColumn(
        "prefix", lit(0).cast("long")
    )
    preceding_window = (
        Window.partitionBy("budget", "source")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for shift in range(_SAMPLING_KEY_BITS, 0, -_BITS_PER_LEVEL):
        bucket_columns = {
            "prefix": shiftright("draw", shift),
            "bucket": shiftright("draw", shift - _BITS_PER_LEVEL),
        }
        boundary_docs = join_per_key_values(
            doc_sizes.filter("size > 0").withColumns(bucket_columns),
            boundaries,
            ["source", "prefix"],
            "left_semi",
        )
        histogram = boundary_docs.groupBy("source", "prefix", "bucket").agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("first"),
            F.max("draw").alias("last"),
        )
        buckets = join_per_key_values(
            histogram,
            boundaries.select("budget", "source", "prefix", "missing"),
            ["source", "prefix"],
        )
        buckets = buckets.withColumn(
            "missing", col("missing") - zeroifnull(F.sum("size").over(preceding_window))
        )
        next_boundaries = buckets.filter("0 <= missing and missing < size").withColumn(
            "prefix", col("bucket")
        )
        boundaries = stored(next_boundaries, "mix-boundaries")
        if boundaries.filter("first < last").isEmpty():
            break
    include_boundary = (2 * col("missing") > col("size")).cast("long")
    return boundaries.select(
        "budget", "source", (col("first") + include_boundary).alias("threshold")
    )
