"""Control where and how often Spark evaluates expensive expressions."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

from quayside.sources.files import file_listing

_SMALL_SCAN_BYTES = 128 * 1024**2
_SMALL_SCAN_TASKS = 8


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that downstream filters reuse instead of recomputing.

    Predicate pushdown inlines a projected expression into a filter once per reference. Spark cannot do that with
    generator output, so the expression is wrapped in a single-element array and exploded.
    """
    return df.withColumn(name, explode(array(expr)))


def repartition_if_small(df: DataFrame, id_col: str) -> DataFrame:
    """Repartition a scan of a few small files, which would run in only a task or two. Larger scans are not shuffled."""
    files = [unquote(url) for url in df.inputFiles()]
    if not 0 < len(files) < _SMALL_SCAN_TASKS:
        return df
    total_bytes = sum(
        file.length
        for file in file_listing(df.sparkSession, files).select("length").collect()
    )
    return (
        df.repartition(_SMALL_SCAN_TASKS, id_col)
        if total_bytes <= _SMALL_SCAN_BYTES
        else df
    )
