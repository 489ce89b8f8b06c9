"""Fixtures that run a streaming job one batch at a time, restarting it before each batch."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quayside.session import session_settings
from quayside.sources import topics
from quayside.sources.store import IndexStore
from tests.building import Rows, write_rows


class StreamingJobHarness:
    """Test harness for a streaming job and its source, output and checkpoint directories."""

    def __init__(
        self,
        store: IndexStore,
        base_dir: Path,
        job: Callable,
        table: str | None,
        **options,
    ) -> None:
        self.source = base_dir / "source [1]"
        self.progress = base_dir / "progress"
        self._store = store
        self._job = job
        self._table = table
        self._options = options
        self._deliveries = 0

    def feed(self, *rows_per_file: Rows) -> None:
        """Write each set of rows to a new source file, then run the job on the available input."""
        for rows in rows_per_file:
            self._deliveries += 1
            path = write_rows(
                self.source / f"{self._deliveries}.parquet", self._table, rows
            )
            os.utime(path, (self._deliveries, self._deliveries))
        self.run()

    def rows_written_by(self, rows: Rows) -> int:
        """Run the job on ``rows`` and return the number of rows written across all indices."""
        store_dir = Path(self._store.location)
        existing_files = set(store_dir.rglob("*.parquet"))
        self.feed(rows)
        return sum(
            pq.read_metadata(path).num_rows
            for path in set(store_dir.rglob("*.parquet")) - existing_files
        )

    def run(self) -> None:
        """Start the job and wait for it to process all available input and terminate."""
        source = (
            f"messages:{self.source}"
            if self._table == "topic_messages"
            else str(self.source)
        )
        paths = {
            "source": source,
            "output": self._store.location,
            "progress": str(self.progress),
        }
        assert self._job(self._store.spark, **paths, **self._options).awaitTermination(
            timeout=120
        )

    def repeat_last_batch(self) -> None:
        """Replay the last batch, simulating a crash between publishing it and committing the checkpoint."""
        for commits_dir in self.progress.rglob("commits"):
            last_batch_id = max(
                int(name) for name in os.listdir(commits_dir) if name.isdigit()
            )
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)
        self.run()


@pytest.fixture
def rig_for(spark, store, tmp_path):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield lambda job, table=None, **options: StreamingJobHarness(
            store, tmp_path, job, table, **options
        )
    for query in spark.streams.active:
        query.stop()


@pytest.fixture(
    params=[topics.FILES_PER_BATCH, 1], ids=["one batch", "a batch per file"]
)
def any_batch_size(request, monkeypatch) -> None:
    monkeypatch.setattr(topics, "FILES_PER_BATCH", request.param)
