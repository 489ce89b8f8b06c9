"""Ledger of the files each load has processed. Committing entries together with their data makes loads restartable."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quayside.sources.files import file_listing
from quayside.sources.store import IndexStore, StagedWrite

LOADED_FILES = "loaded_files"
FILES_PER_BATCH = 10_000


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the path of each non-empty file under ``folder`` as ``file_id``, without opening any files."""
    return file_listing(spark, folder).select(col("path").alias("file_id"))


def iter_pending_batches(
    store: IndexStore,
    load_id: str,
    file_ids: DataFrame,
    files_per_batch: int = FILES_PER_BATCH,
) -> Iterator[tuple[list, StagedWrite]]:
    """Yield the load's unprocessed files in batches of at most ``files_per_batch``.

    Each batch is a tuple of file IDs and their staged ledger entries. The caller must append those entries together
    with the files' rows before requesting the next batch.
    """
    entries = file_ids.select("file_id", lit(load_id).alias("load_id"))
    store.create(LOADED_FILES, entries.schema)
    while True:
        pending = entries.join(store.read(LOADED_FILES), entries.columns, "left_anti")
        staged_batch = store.stage(
            LOADED_FILES, pending.orderBy("file_id").limit(files_per_batch)
        )
        if staged_batch.rows:
            yield [
                row.file_id for row in store.read_staged(staged_batch).collect()
            ], staged_batch
        if staged_batch.rows < files_per_batch:
            return
