"""Helpers for building DataFrames, tables and files from test rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.sources.tables import SCHEMAS, table_path

Rows = Iterable[tuple | dict]
"""A row given as a dict may omit its null columns."""


def create_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is either a DDL string or the name of a known table."""
    ddl = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(_to_arrow_table(ddl, rows), ddl)


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value. The shuffle prevents Spark from evaluating it at planning time."""
    df = create_df(
        spark, f"place int, value {data_type}", enumerate(values)
    ).repartition(1)
    return [
        result
        for _, result in sorted(df.select("place", column_fn(col("value"))).collect())
    ]


def write_rows(path: Path, table: str, rows: Rows) -> str:
    """Write one Parquet file with the table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(SCHEMAS[table], rows), path)
    return str(path)


def write_tables(output_dir: Path, **tables: Rows) -> str:
    """Write each table as Parquet under ``output_dir``."""
    for table, rows in tables.items():
        write_rows(Path(table_path(str(output_dir), table)), table, rows)
    return str(output_dir)


def write_csv_files(output_dir: Path, **contents: str) -> str:
    """Write each string to ``<name>.csv``, preserving its line endings."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, text in contents.items():
        (output_dir / f"{name}.csv").write_bytes(text.encode())
    return str(output_dir)


def _to_arrow_table(ddl: str, rows: Rows) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)
