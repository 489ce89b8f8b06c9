"""DataFrame helpers for reading, materializing, sampling and joining corpus tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from quayside.session import new_scratch_path
from quayside.sources.files import read_files
from quayside.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``, inferring its schema."""
    return read_files(spark.read.format("parquet"), table_path(data_dir, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared scratch directory and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the result is compressed, supports
    column pruning, and has size statistics that Spark can use to choose a join strategy.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path)
    return read_files(spark.read.format("parquet").schema(df.schema), path)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex[:12]}"


def pack_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``required_cols``; pack the rest in a struct so they cannot be overwritten."""
    return docs.select(
        "doc_id", "text", *required_cols, struct("*").dropFields("text").alias("others")
    )


def unpack_columns(packed: DataFrame, docs: DataFrame, *result_cols: str) -> DataFrame:
    """Undo `pack_columns`, restoring the columns of ``docs`` while keeping the current ``text`` and ``result_cols``."""
    columns = {name: col("others")[name] for name in docs.columns}
    columns |= {name: col(name) for name in ("text", *result_cols)}
    return packed.select(*[expr.alias(name) for name, expr in columns.items()])


def valid_utf8_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def row_key() -> dict[str, Column]:
    """Return the composite key that identifies a document even when IDs are null or duplicated."""
    return {"doc_id": col("doc_id"), "text_hash": xxhash64("text")}


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the `row_key` columns and ``text``."""
    return docs.select(*[expr.alias(name) for name, expr in row_key().items()], "text")


def join_results(
    df: DataFrame, results: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left join the non-key columns of ``results``. ``join_keys`` maps its key columns to expressions on ``df``.

    The join is null-safe, and unmatched rows get nulls. Hot keys are split by Spark's skew join optimization.
    """
    left_prefix = temp_column_name()
    right_prefix = temp_column_name()
    left = df.withColumns(
        {left_prefix + name: expr for name, expr in join_keys.items()}
    )
    right = results.toDF(*[right_prefix + name for name in results.columns])
    joined = left.join(
        right,
        [
            col(left_prefix + name).eqNullSafe(col(right_prefix + name))
            for name in join_keys
        ],
        "left",
    )
    result_cols = {
        name: col(right_prefix + name)
        for name in results.columns
        if name not in join_keys
    }
    return joined.withColumns(result_cols).drop(
        *right.columns, *[left_prefix + name for name in join_keys]
    )


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Deterministically sample up to ``limit`` distinct rows by taking those with the smallest hashes.

    An approximate distinct count is used to prefilter the scan to about ``2 * limit`` distinct rows before the shuffle.
    """
    row_hash = shiftrightunsigned(xxhash64(*df.columns), 1)
    (distinct_count,) = df.agg(approx_count_distinct(row_hash)).first()
    candidates = df.filter(
        row_hash / 2.0**63 * distinct_count <= 2 * limit + 100
    ).distinct()
    return candidates.orderBy(row_hash, *df.columns).limit(limit)
