"""Group rows into size-limited batches for sinks that accept requests rather than files."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

MAX_BATCH_BYTES = 8 * 1024**2


def batch_texts(
    df: DataFrame, text: Column, batch_size: int, max_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Return one row per ``batch``, an array of at most ``batch_size`` texts, built per partition without a shuffle.

    Each batch is limited to ``max_bytes``, counting a newline after each text. An oversized text gets its own batch.
    """
    if batch_size < 1:
        raise ValueError("size must be at least 1")

    def split_into_batches(
        chunks: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            lengths = pc.binary_length(chunk.column(0)).fill_null(0).to_numpy() + 1
            byte_offsets = np.concatenate([[0], np.cumsum(lengths)])
            bounds = [0]
            while (start := bounds[-1]) < chunk.num_rows:
                max_end = (
                    int(
                        np.searchsorted(
                            byte_offsets, byte_offsets[start] + max_bytes, side="right"
                        )
                    )
                    - 1
                )
                bounds.append(max(start + 1, min(start + batch_size, max_end)))
            yield pa.record_batch(
                [pa.ListArray.from_arrays(bounds, chunk.column(0))], ["batch"]
            )

    return df.select(text.alias("text")).mapInArrow(
        split_into_batches, "batch array<string>"
    )
