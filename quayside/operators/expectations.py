"""Data quality expectations. Checks only report results; the caller decides whether to fail the job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, trim, upper

from quayside.functions.numbers import rate


def expect_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls in one scan, returning ``(column_name, checked, null_rows, null_share, passed)`` per column."""
    null_counts_df = df.agg(
        count("*").alias("checked"),
        *[count_if(isnull(name)).alias(name) for name in columns],
    )
    return null_counts_df.unpivot(
        "checked", list(columns), "column_name", "null_rows"
    ).select(
        "column_name",
        "checked",
        "null_rows",
        rate(col("null_rows"), col("checked")).alias("null_share"),
        (col("null_rows") == 0).alias("passed"),
    )


def expect_in_domain(
    df: DataFrame, field: str, allowed_df: DataFrame, id_col: str
) -> DataFrame:
    """Return ``(field, documents, first_doc_id, suggestion)`` for each non-null ``field`` value not in ``allowed_df``.

    ``suggestion`` is the allowed value that matches after trimming and uppercasing, if any.
    """
    domain_df = allowed_df.select(col(field).alias("suggestion")).distinct()
    grouped = df.filter(col(field).isNotNull()).groupBy(field)
    counts_df = grouped.agg(
        count("*").alias("documents"), F.min(id_col).alias("first_doc_id")
    )
    violations_df = counts_df.join(
        domain_df, col(field) == col("suggestion"), "left_anti"
    )
    return violations_df.join(
        domain_df, upper(trim(field)) == col("suggestion"), "left"
    )
