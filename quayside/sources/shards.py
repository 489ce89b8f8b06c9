"""Indices that are hash-sharded by key, so that a single-key lookup reads only one shard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from quayside.sources.store import IndexStore, StagedWrite

SHARD = "shard"


def compute_shard_id(key: Column, num_shards: int) -> Column:
    """Compute a deterministic shard ID from the hash of the key."""
    return pmod(xxhash64(key), lit(num_shards)).cast("int")


def with_shard(df: DataFrame, key: str, num_shards: int) -> DataFrame:
    """Add the shard partition column. Its metadata records the key and shard count for `lookup_by_key`."""
    return df.select(
        "*",
        compute_shard_id(col(key), num_shards).alias(
            SHARD, metadata={"key": key, "shards": num_shards}
        ),
    )


def stage_sharded(
    store: IndexStore,
    name: str,
    df: DataFrame,
    key: str,
    num_shards: int,
    sort: bool = False,
) -> StagedWrite:
    """Stage rows partitioned by shard. Hot keys do not cause task skew.

    By default there is no shuffle and each task writes to every shard. With ``sort``, each task writes one shard, or
    part of a large one, sorted by key.
    """
    return store.stage(
        name,
        with_shard(df, key, num_shards),
        SHARD,
        gather=sort,
        sort_by=key if sort else None,
    )


def lookup_by_key(store: IndexStore, name: str, values: Sequence[object]) -> DataFrame:
    """Return the rows whose key is in ``values``, which may include None. Only the matching shards are read."""
    schema = store.schema(name)
    key = schema[SHARD].metadata["key"]
    num_shards = schema[SHARD].metadata["shards"]
    key_literals = [lit(value).cast(schema[key].dataType) for value in values]
    matches_key = col(key).isin(key_literals) | (
        col(key).isNull() & lit(None in values)
    )
    return store.read(name).filter(
        col(SHARD).isin([compute_shard_id(value, num_shards) for value in key_literals])
        & matches_key
    )
