"""Schema inference and profiling for raw files before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    length,
    lit,
    octet_length,
    posexplode,
    when,
)

from quayside.functions.numbers import DECIMAL_PATTERN, parse_integer
from quayside.functions.text import is_blank
from quayside.sources.csv_files import CsvFiles

# Ordered from narrowest to widest: each type can be widened to any later one.
COLUMN_TYPES = ["int", "bigint", "double", "string"]


def infer_column_types(files: CsvFiles) -> DataFrame:
    """Infer the narrowest type for each column of each file as ``(file_id, column_no, field, data_type, filled)``.

    Scans all values because sampling could miss a single malformed one.
    """
    value = col("value")
    narrowest_type_index = (
        when(parse_integer(value).isNotNull(), COLUMN_TYPES.index("int"))
        .when(~value.rlike(DECIMAL_PATTERN), COLUMN_TYPES.index("string"))
        .when(parse_integer(value, "bigint").isNotNull(), COLUMN_TYPES.index("bigint"))
        .otherwise(COLUMN_TYPES.index("double"))
    )
    values = files.values().filter(value.isNotNull())
    column_stats = values.groupBy("file_id", "place").agg(
        F.max(narrowest_type_index).alias("widest"), count("*").alias("filled")
    )
    headers = files.files().select(
        "file_id", posexplode("header").alias("place", "field")
    )
    return headers.join(column_stats, ["file_id", "place"], "left").select(
        "file_id",
        (col("place") + 1).alias("column_no"),
        "field",
        coalesce(get(lit(COLUMN_TYPES), "widest"), lit("string")).alias("data_type"),
        coalesce("filled", lit(0)).alias("filled"),
    )


def profile_text(lines: DataFrame) -> DataFrame:
    """Return line counts and length statistics per file. Lengths exclude line endings."""
    return lines.groupBy("file_id").agg(
        count("*").alias("lines"),
        count_if(is_blank(col("line"))).alias("blank_lines"),
        F.sum(length("line")).alias("characters"),
        F.sum(octet_length("line")).alias("utf8_bytes"),
        F.max(length("line")).alias("longest_line"),
    )
