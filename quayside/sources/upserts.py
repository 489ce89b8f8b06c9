"""Incremental upserts into partitioned indices. Only the affected partitions are read and rewritten."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, substring_index, when

from quayside.operators.copies import deduplicate_by_key
from quayside.operators.joins import join_per_key_values
from quayside.session import materialize_with_metrics
from quayside.sources.store import IndexStore, StagedWrite, WriteId, collect_partitions

COMPACTION_FOLDER_THRESHOLD = 8

Combine = Callable[[DataFrame, DataFrame], DataFrame]
"""Merge function that takes the existing rows and the updates, and returns the rows to write."""


def stage_upsert(
    store: IndexStore,
    name: str,
    updates_df: DataFrame,
    partition_by: str,
    merge_fn: Combine,
) -> StagedWrite:
    """Stage the merged contents of the partitions affected by ``updates_df``, to be published as a replacement.

    The updates must have one row per key, because they are written as is when all affected partitions are empty.
    """
    updates_df, metrics = materialize_with_metrics(
        updates_df, touched=collect_partitions(partition_by)
    )
    affected_partitions = set(metrics["touched"])
    if affected_partitions & store.partitions(name):
        updates_df = merge_fn(store.read(name, affected_partitions), updates_df).select(
            *updates_df.columns
        )
    return store.stage(name, updates_df, partition_by, replacing=affected_partitions)


def upsert(
    store: IndexStore,
    name: str,
    updates_df: DataFrame,
    partition_by: str,
    merge_fn: Combine,
    write_id: WriteId | None = None,
) -> None:
    """Merge ``updates_df`` into an existing index, unless ``write_id`` has already been published."""
    store.publish(
        replace=[stage_upsert(store, name, updates_df, partition_by, merge_fn)],
        write_id=write_id,
    )


def overwrite_by(*keys: str) -> Combine:
    """Return a merge function that overwrites existing rows with updates by key. Key matching is null-safe."""

    def merge(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return join_per_key_values(
            existing_df, updates_df.select(*keys), keys, "left_anti"
        ).unionByName(updates_df)

    return merge


def add_up_by(*keys: str) -> Combine:
    """Return a merge function that sums existing rows and updates by key. All non-key columns are measures."""

    def merge(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(updates_df)
            .groupBy(*keys)
            .agg(*_sum_measures(updates_df, keys))
        )

    return merge


def merge_totals(
    store: IndexStore,
    name: str,
    totals_df: DataFrame,
    keys: Sequence[str],
    partition_by: str,
    merge_id: str,
    append: Iterable[StagedWrite] = (),
) -> None:
    """Add ``totals_df`` to an index once per ``merge_id``, recording which merges created and last updated each row.

    The staged writes in ``append`` are published in the same atomic commit, also exactly once.
    """

    def merge(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        is_current_merge = col("changed_by") == merge_id
        grouped = existing_df.unionByName(updates_df).groupBy(*keys)
        return grouped.agg(
            *_sum_measures(totals_df, keys),
            min_by("created_by", is_current_merge).alias("created_by"),
            max_by("changed_by", is_current_merge).alias("changed_by"),
        )

    if has_merged(store, name, merge_id):
        return
    updates_df = totals_df.withColumns(
        {"created_by": lit(merge_id), "changed_by": lit(merge_id)}
    )
    store.create(name, updates_df.schema)
    store.publish(
        append,
        [stage_upsert(store, name, updates_df, partition_by, merge)],
        _merge_write_id(name, merge_id),
    )


def has_merged(store: IndexStore, name: str, merge_id: str) -> bool:
    """Return whether `merge_totals` has already applied ``merge_id`` to the index."""
    return store.has_published(_merge_write_id(name, merge_id))


def with_merge_outcome(merged_df: DataFrame, merge_id: str) -> DataFrame:
    """Label each row with its outcome in the latest `merge_totals`: ``inserted``, ``updated`` or ``kept``."""
    outcome = when(col("created_by") == merge_id, "inserted").when(
        col("changed_by") == merge_id, "updated"
    )
    return merged_df.withColumn("outcome", outcome.otherwise("kept")).drop(
        "created_by", "changed_by"
    )


def stage_new_rows(
    store: IndexStore,
    df: DataFrame,
    keys: str | Sequence[str],
    partition_by: str,
    route: Column,
    columns: Mapping[str, Sequence[str]],
) -> dict[str, StagedWrite]:
    """Deduplicate rows by key, drop keys already in any target index, and stage the rest via `IndexStore.stage_routed`.

    Duplicates are assumed to match in all columns, so they always fall in the same partition. Deduplicating against
    the stored rows avoids unbounded state and catches duplicates however late they arrive. Only the key columns of the
    affected partitions are read, and files whose first key column is outside the incoming range are skipped.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    incoming_df, metrics = materialize_with_metrics(
        deduplicate_by_key(df, *keys),
        touched=collect_partitions(partition_by),
        lowest=F.min(keys[0]),
        highest=F.max(keys[0]),
    )
    existing_keys_df = reduce(
        DataFrame.union,
        [store.read(name, set(metrics["touched"])).select(*keys) for name in columns],
    )
    keys_in_range_df = existing_keys_df.filter(
        col(keys[0]).between(metrics["lowest"], metrics["highest"])
    )
    return store.stage_routed(
        incoming_df.join(keys_in_range_df, keys, "left_anti"),
        route,
        columns,
        partition_by,
    )


def compact_if_needed(
    store: IndexStore, name: str, merge_changes: Callable[[DataFrame], DataFrame]
) -> None:
    """Compact a merge-on-read index, whose readers apply ``merge_changes`` to resolve appended changes to current rows.

    The index is rewritten only when the appended changes exceed the base data in size, so the amortized cost of a
    batch is proportional to its changes.
    """
    if len(store.folders(name)) >= COMPACTION_FOLDER_THRESHOLD:
        write_sizes_df = (
            store.files(name)
            .groupBy(substring_index("file", "/", 1))
            .agg(F.sum("length").alias("length"))
        )
        if write_sizes_df.agg(F.sum("length") > 2 * F.max("length")).first()[0]:
            store.replace(name, merge_changes(store.read(name)))


def _merge_write_id(name: str, merge_id: str) -> WriteId:
    return WriteId(f"{name}/{merge_id}")


def _sum_measures(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    measures = [field for field in df.schema if field.name not in keys]
    return [
        F.sum(field.name).cast(field.dataType).alias(field.name) for field in measures
    ]
