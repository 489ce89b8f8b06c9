"""Text and CSV readers that scan files in splits, so large files are read in parallel.

Spark's CSV reader applies one column order to all files and does not expose line numbers. Incoming files have varying
headers, and rejected records must be traceable to their source, so `CsvFiles` scans raw lines and joins each to its
file's header. Multiline records are not supported.

Lines end with LF or CRLF unless ``line_separator`` is set; any other carriage return is kept as part of the line.
A byte order mark (BOM) at the very start of a file is treated as an encoding marker. Anywhere else, including in a
table of already decoded lines, it is an ordinary character.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count,
    first,
    get,
    left,
    length,
    lit,
    min_by,
    mode,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    reverse,
    size,
    struct,
    transform,
    when,
)

from quayside.functions.cells import cell_value, split_cells
from quayside.functions.numbers import sum_or_zero
from quayside.functions.text import is_blank
from quayside.operators.columns import with_column_computed_once
from quayside.operators.joins import estimate_size_bytes, can_broadcast
from quayside.session import materialize_with_metrics, session_settings
from quayside.sources.files import literal_path, read_files

# Quotes inside a quoted cell are escaped by doubling; a backslash is an ordinary character.
CSV_DIALECT = {"quote": '"', "escape": '"'}

_INPUT_CHANGED_MESSAGE = "The CSV input changed while it was being read"
_SPLIT_COUNT_SETTING = "spark.sql.files.minPartitionNum"

# Force one task per file: files up to 1 TiB are neither split nor packed into a partition with other files.
_TASK_PER_FILE_SETTINGS = dict.fromkeys(
    ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"], str(2**40)
)


def scan_lines(
    spark: SparkSession, source: str | Sequence[str], line_separator: str | None = None
) -> DataFrame:
    """Read a directory or list of files as ``(file_id, split, line)`` rows. ``split`` is the split's byte offset."""
    reader = spark.read.format("text").options(
        recursiveFileLookup=True, lineSep=line_separator or "\n"
    )
    return _as_lines(read_files(reader, source), line_separator)


def stream_lines(
    spark: SparkSession,
    folder: str,
    files_per_batch: int,
    line_separator: str | None = None,
) -> DataFrame:
    """Stream lines with the same schema as `scan_lines`. All lines of a file arrive in the same micro-batch."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return _as_lines(
        reader.text(literal_path(folder), lineSep=line_separator or "\n"),
        line_separator,
    )


@contextmanager
def open_csv(lines: DataFrame) -> Iterator[CsvFiles]:
    """Yield a `CsvFiles` with the minimum partition count pinned, so every scan of a file uses the same splits.

    Outside this context, split size depends on the number of active executors, and a change between scans fails the job.
    """
    conf = lines.sparkSession.conf
    min_partitions = conf.get(_SPLIT_COUNT_SETTING, None) or conf.get(
        "spark.sql.shuffle.partitions"
    )
    with session_settings(lines.sparkSession, {_SPLIT_COUNT_SETTING: min_partitions}):
        yield CsvFiles(lines)


def weighted_records(lines: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse ``columns`` from `scan_lines` output in a single full scan. Only valid for additive aggregations.

    Each file's header is read first. The full scan cannot distinguish a header from an identical record, so it emits
    every non-blank line with a ``weight`` of 1, and each header is emitted again with a weight of -1 to cancel it out.
    """
    non_blank_lines = lines.filter(~is_blank(col("line")))
    headers, size_bytes = _read_file_headers(non_blank_lines)
    column_positions = headers.withColumns(
        {**_column_positions(columns), "header": lit(True)}
    )
    weighted = non_blank_lines.select("file_id", "line", lit(1).alias("weight")).union(
        headers.withColumn("weight", lit(-1))
    )
    joined = weighted.join(
        broadcast(column_positions) if can_broadcast(size_bytes) else column_positions,
        "file_id",
        "left",
    )
    cells = when(col("header"), split_cells(col("line"))).otherwise(
        raise_error(lit(_INPUT_CHANGED_MESSAGE))
    )
    return _with_values(joined.withColumn("cells", cells), columns).select(
        "values.*", "weight"
    )


def read_with_inferred_schema(
    spark: SparkSession, folder: str, **options: str | bool
) -> DataFrame:
    """Read CSV files with a common header, inferring the schema from all records. A header mismatch is an error.

    ``options`` are passed to Spark's CSV reader.
    """
    reader = (
        spark.read.format("csv")
        .options(**CSV_DIALECT, recursiveFileLookup=True)
        .options(**options)
    )
    return read_files(
        reader.options(header=True, inferSchema=True, enforceSchema=False), folder
    )


def parse_headerless_lines(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Parse the non-blank lines of headerless files, returning ``file_id`` and the leading cells as string columns."""
    records = with_column_computed_once(
        lines.filter(~is_blank(col("line"))), "cells", split_cells(col("line"))
    )
    return records.select(
        "file_id",
        *[
            cell_value(get("cells", index)).alias(name)
            for index, name in enumerate(column_names)
        ],
    )


class CsvFiles:
    """Reader for CSV files that treats each file's first non-blank line as its header.

    ``lines`` is either a DataFrame of ``(file_id, line_no, line)`` or `scan_lines` output passed through `open_csv`.
    The constructor scans it once and checkpoints one metadata row per split. The lines are never persisted or sorted,
    and are shuffled only if the split metadata is too large to broadcast. ``record_count`` is the total number of
    records across all files.
    """

    def __init__(self, lines: DataFrame) -> None:
        has_line_numbers = "line_no" in lines.columns
        self._lines = lines.select(
            "file_id",
            (lit(0) if has_line_numbers else col("split")).alias("split"),
            (
                col("line_no") if has_line_numbers else monotonically_increasing_id()
            ).alias("position"),
            "line",
        )
        self._splits, metrics = materialize_with_metrics(
            _describe_splits(self._lines, has_line_numbers),
            records=sum_or_zero("records"),
            size=estimate_size_bytes("file_id", "header"),
        )
        self._fits_broadcast = can_broadcast(metrics["size"])
        self.record_count: int = metrics["records"]

    def files(self) -> DataFrame:
        """Return ``(file_id, header, records)`` with each file's header cells and record count."""
        per_file = self._splits.groupBy("file_id", "header").agg(
            F.sum("records").alias("records")
        )
        return per_file.withColumn("header", _header_names())

    def values(self) -> DataFrame:
        """Explode records into one ``(file_id, place, value)`` row per cell. ``place`` is the 0-based column index."""
        exploded = self._records_with().select(
            "file_id", posexplode("cells").alias("place", "value")
        )
        return exploded.withColumn("value", cell_value(col("value")))

    def records(self, columns: Mapping[str, str]) -> DataFrame:
        """Return ``file_id``, ``line_no``, ``line`` and one string column per entry in ``columns``.

        ``columns`` maps output names to header names. Columns missing from a file are null. If a header contains
        duplicate names, the last occurrence is used.
        """
        records = _with_values(
            self._records_with(**_column_positions(columns)), columns
        )
        return records.select("file_id", "line_no", "line", "values.*")

    def _records_with(self, **header_exprs: Column) -> DataFrame:
        splits = self._splits.withColumns(header_exprs).drop("header", "records")
        joined = self._lines.join(
            broadcast(splits) if self._fits_broadcast else splits,
            ["file_id", "split"],
            "left",
        )
        position = col("position")
        is_record = when(
            position.between(col("first_position"), col("last_position")),
            ~is_blank(col("line")) & (position + col("shift") > col("header_line_no")),
        ).otherwise(raise_error(lit(_INPUT_CHANGED_MESSAGE)))
        return joined.filter(is_record).withColumns(
            {"line_no": position + col("shift"), "cells": split_cells(col("line"))}
        )


def _as_lines(text_df: DataFrame, line_separator: str | None) -> DataFrame:
    line = col("value")
    if line_separator is None:
        line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    return text_df.select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("split"),
        line.alias("line"),
    )


def _read_file_headers(lines: DataFrame) -> tuple[DataFrame, int]:
    """Return each file's first line as ``(file_id, header)``, and the size of the IDs from `estimate_size_bytes`.

    Runs one task per file, stopping after the first line. Falls back to a full scan if a file is missed, which can
    happen when it is blank or the session's settings pack it into a partition after another file.
    """
    indexed_lines = lines.withColumn("position", monotonically_increasing_id())
    metric_exprs = {"files": count("*"), "size": estimate_size_bytes("file_id")}
    with session_settings(lines.sparkSession, _TASK_PER_FILE_SETTINGS):
        first_lines = _first_row_per_partition(indexed_lines.filter("split = 0"))
        headers, metrics = materialize_with_metrics(
            _first_line_per_file(first_lines), **metric_exprs
        )
    if metrics["files"] != len(lines.inputFiles()):
        headers, metrics = materialize_with_metrics(
            _first_line_per_file(indexed_lines), **metric_exprs
        )
    return headers, metrics["size"]


def _first_row_per_partition(df: DataFrame) -> DataFrame:
    """Stop each task after one row with a Catalyst ``LocalLimit``. The public ``limit`` also adds a ``GlobalLimit``."""
    spark = df.sparkSession
    jvm_sql = spark._jvm.org.apache.spark.sql
    limit_expr = spark._jsparkSession.sessionState().sqlParser().parseExpression("1")
    limit_plan = jvm_sql.catalyst.plans.logical.LocalLimit(
        limit_expr, df._jdf.logicalPlan()
    )
    return DataFrame(
        jvm_sql.classic.Dataset.ofRows(spark._jsparkSession, limit_plan), spark
    )


def _first_line_per_file(lines: DataFrame) -> DataFrame:
    # As in `_describe_splits`, taking the mode of a constant forces object hash aggregation and avoids a sort.
    header = min_by("line", struct("split", "position")).alias("header")
    return (
        lines.groupBy(col("file_id").alias("key"))
        .agg(mode("file_id").alias("file_id"), header)
        .drop("key")
    )


def _column_positions(columns: Mapping[str, str]) -> dict[str, Column]:
    return {
        f"{name}_at": _last_position(_header_names(), header_name)
        for name, header_name in columns.items()
    }


def _with_values(records: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    values = struct(
        *[cell_value(get("cells", f"{name}_at")).alias(name) for name in columns]
    )
    return with_column_computed_once(records, "values", values)


def _describe_splits(lines: DataFrame, has_line_numbers: bool) -> DataFrame:
    """Compute each split's record count, file header and ``shift``, the offset from position to line number."""
    non_blank_position = when(~is_blank(col("line")), col("position"))
    splits = lines.groupBy("file_id", col("split").alias("start")).agg(
        # `split` is constant within a group, so `mode` returns it unchanged. Using it forces object hash aggregation;
        # `min_by` on a string alone would fall back to sort-based aggregation and sort all lines.
        mode("split").alias("split"),
        count("*").alias("lines"),
        count(non_blank_position).alias("filled"),
        F.min("position").alias("first_position"),
        F.max("position").alias("last_position"),
        F.min(non_blank_position).alias("first_filled_position"),
        min_by("line", non_blank_position).alias("first_filled_line"),
    )
    cumulative_window = Window.partitionBy("file_id").orderBy("split")
    file_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    line_offset = (
        lit(0)
        if has_line_numbers
        else F.sum("lines").over(cumulative_window) - col("last_position")
    )
    first_non_blank_line_no = col("first_filled_position") + col("shift")
    header_line_no = F.min(first_non_blank_line_no).over(file_window)
    return splits.withColumn("shift", line_offset).select(
        "file_id",
        "split",
        "first_position",
        "last_position",
        "shift",
        (
            col("filled")
            - when(first_non_blank_line_no == header_line_no, 1).otherwise(0)
        ).alias("records"),
        header_line_no.alias("header_line_no"),
        first("first_filled_line", ignorenulls=True).over(file_window).alias("header"),
    )


def _header_names() -> Column:
    return transform(split_cells(col("header")), cell_value)


def _last_position(header: Column, header_name: str) -> Column:
    position_from_end = array_position(reverse(header), header_name)
    return when(position_from_end > 0, size(header) - position_from_end).cast("int")
