"""Running array code over a task's texts, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.llm.frames import temp_column_name, valid_utf8_text
from quayside.operators.columns import with_column_computed_once

# Working arrays take some tens of bytes for each byte of text, so this is what bounds a Python worker's memory.
SLICE_BYTES = 2 * 1024**2

Kernel = Callable[..., Sequence]
"""Takes an Arrow array of texts, then one array for each further input. Returns one sequence per output column."""


def with_kernel_columns(
    docs: DataFrame, kernel: Kernel, schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns of ``schema``, which ``kernel`` computes for each text. No other column leaves the JVM."""
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for result in _apply_kernel_in_slices(
                kernel, batch.flatten(), arrow_schema
            ):
                yield result.to_struct_array()

    packed = temp_column_name()
    computed = with_column_computed_once(
        docs, packed, arrow_udf(run, fields)(struct(*_build_kernel_inputs(inputs)))
    )
    return computed.withColumns(
        {name: col(packed)[name] for name in fields.names}
    ).drop(packed)


def flat_map_texts(
    docs: DataFrame, kernel: Kernel, schema: str, *inputs: Column
) -> DataFrame:
    """The rows, however many, that ``kernel`` makes of the texts."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _apply_kernel_in_slices(kernel, batch.columns, arrow_schema)

    return docs.select(*_build_kernel_inputs(inputs)).mapInArrow(run, schema)


def _build_kernel_inputs(inputs: Sequence[Column]) -> list[Column]:
    return [
        value.alias(f"input_{place}")
        for place, value in enumerate([valid_utf8_text(), *inputs])
    ]


def _apply_kernel_in_slices(
    kernel: Kernel, columns: Sequence[pa.Array], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    filled = np.cumsum(pc.binary_length(columns[0]).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(filled // SLICE_BYTES, prepend=-1))
    for start, stop in pairwise([*starts.tolist(), len(filled)]):
        results = kernel(*[column[start:stop] for column in columns])
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(results, schema, strict=True)
        ]
        yield pa.record_batch(arrays, schema=schema)
