"""Deduplicate rows that were delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType


def deduplicate_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key, assuming that rows with the same key are identical in all columns.

    Partial aggregation removes duplicates before the shuffle, so heavily duplicated rows do not cause skew.
    Variable-width columns are added to the key, which gives the same result but lets Spark use a hash aggregate
    instead of a sort aggregate.
    """
    variable_width_types = (StringType, BinaryType, ArrayType, StructType)
    extra_keys = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, variable_width_types) and field.name not in keys
    ]
    return df.dropDuplicates([*keys, *extra_keys])
