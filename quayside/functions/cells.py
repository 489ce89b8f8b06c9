"""Parse CSV lines with an unknown number of columns, which ``from_csv`` cannot do because it requires a schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

# A double-quoted cell, with embedded quotes escaped by doubling.
QUOTED_CELL_PATTERN = r'"(?:[^"]++|"")*+"'


def split_cells(line: Column) -> Column:
    """Split a line into raw cells to be unquoted with `cell_value`. Unmatched quotes are treated as literals."""
    quote_aware_cells = regexp_extract_all(
        concat(line, lit(",")), lit(f"({QUOTED_CELL_PATTERN}|[^,]*),"), 1
    )
    return when(line.contains('"'), quote_aware_cells).otherwise(split(line, ","))


def cell_value(cell: Column) -> Column:
    """Unquote a cell without trimming it. Return null if it is empty."""
    is_quoted = cell.startswith('"') & cell.rlike(rf"\A{QUOTED_CELL_PATTERN}\z")
    unquoted = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.isin("", '""'), None).when(is_quoted, unquoted).otherwise(cell)
