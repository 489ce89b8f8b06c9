"""Storage for indices: named Parquet tables under one location, updated with a write-audit-publish pattern.

Spark stages each change in a new folder that is invisible to readers. Publishing then writes one small manifest that
lists the folders of each index. As a result, an interrupted job leaves the indices unchanged, multiple indices can be
updated atomically, and nothing relies on folder renames, which are not atomic on object stores::

    <location>/data/_write=<random>/_table=<index>/[<column>=<value>/]*.parquet
    <location>/manifests/<version without its last two digits>/<version>.json

Only one job may write to a location at a time. The store never deletes files; see `compaction.removable`.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    regexp_extract,
    when,
)
from pyspark.sql.types import StructType

from quayside.session import new_scratch_path
from quayside.sources.files import Folder, file_listing, read_files

_VERSIONS_PER_FOLDER = 100
_UNPARTITIONED = "_table"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MissingIndexError(LookupError):
    """Raised when the requested index does not exist in the store."""


class ConflictingWriteError(RuntimeError):
    """Raised when the rows that a staged write was computed from are no longer in the index."""


@dataclass(frozen=True)
class WriteId:
    """Idempotency key for a write. ``step`` must increase monotonically for each ``writer``."""

    writer: str
    step: int = 0


@dataclass(frozen=True)
class StagedWrite:
    """Rows that have been written for an index but not yet published.

    For a partial overwrite, ``supersedes`` lists the folders being replaced. A path to a single file may be used in
    place of a folder.
    """

    name: str
    schema: StructType
    folders: tuple[str, ...]
    rows: int
    supersedes: tuple[str, ...] | None = None

    @property
    def partitions(self) -> set[str]:
        """The non-empty partitions of a partitioned write."""
        return {parse_partition(folder) for folder in self.folders}


def parse_partition(path: str) -> str:
    """Extract the partition value from an index folder or file path. An unpartitioned index has a single partition."""
    return path.rpartition("=")[2].partition("/")[0]


def parse_partition_column(path: str) -> str | None:
    """Extract the partition column from an index folder or file path. Returns None if the index is unpartitioned."""
    column = path.rpartition("=")[0].rpartition("/")[2]
    return None if column == _UNPARTITIONED else column


def collect_partitions(column: str) -> Column:
    """Aggregate the distinct partition values. Partitions are days, hours or shards, so cardinality is low."""
    return collect_set(coalesce(col(column).cast("string"), lit(_NULL_PARTITION)))


class IndexStore:
    """Manages the indices stored under one location."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._data = Folder(spark, f"{self.location}/data")
        self._manifests = Folder(spark, f"{self.location}/manifests")
        self._lock = threading.RLock()
        latest_versions = next(
            filter(None, map(self._versions_in, reversed(self._manifests.entries()))),
            [1],
        )
        self._version = max(latest_versions) - 1
        self._manifest = {"indices": {}, "writers": {}}

    def names(self) -> list[str]:
        """Return the sorted names of all indices."""
        return sorted(self._current()["indices"])

    def exists(self, name: str) -> bool:
        """Return whether the index exists."""
        return name in self._current()["indices"]

    def schema(self, name: str) -> StructType:
        """Return the declared schema of the index, including field metadata."""
        return StructType.fromJson(self._entry(name)["schema"])

    def partitions(self, name: str) -> set[str]:
        """Return the non-empty partitions of a partitioned index."""
        return {parse_partition(folder) for folder in self.folders(name)}

    def files(self, name: str) -> DataFrame:
        """List an index's data files as ``(url, file, length)``. ``file`` is relative to the store's data folder."""
        folders = [f"{self._data.location}/{folder}" for folder in self.folders(name)]
        if not folders:
            return self._scan(
                StructType.fromDDL("url string, file string, length bigint"), ()
            )
        relative_path = regexp_extract("path", ".*/(_write=.*)", 1).alias("file")
        return file_listing(self.spark, folders).select(
            col("_metadata.file_path").alias("url"), relative_path, "length"
        )

    def folders(
        self, name: str, partitions: Collection[str] | None = None
    ) -> tuple[str, ...]:
        """Return the index's folders relative to the store's data folder, optionally filtered by partition."""
        folders = self._entry(name)["folders"]
        return tuple(
            folder
            for folder in folders
            if partitions is None or parse_partition(folder) in partitions
        )

    def has_published(self, write_id: WriteId | None) -> bool:
        """Return whether the write with this ID has already been published."""
        return (
            write_id is not None
            and self._current()["writers"].get(write_id.writer, -1) >= write_id.step
        )

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the index. If ``partitions`` is given, all others are pruned before file listing."""
        return self._scan(self.schema(name), self.folders(name, partitions))

    def read_staged(self, staged: StagedWrite) -> DataFrame:
        """Read staged rows to validate them or derive another index from them before publishing."""
        return self._scan(staged.schema, staged.folders)

    def create(self, name: str, schema: StructType) -> bool:
        """Create an empty index if it does not exist. Returns whether it was created."""
        if self.exists(name):
            return False
        self.publish(append=[StagedWrite(name, schema, (), 0)])
        return True

    def redeclare(self, name: str, schema: StructType) -> None:
        """Evolve the index schema by widening types or adding columns, without rewriting data files."""
        self.publish(replace=[StagedWrite(name, schema, self.folders(name), 0)])

    def append(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> int:
        """Append rows, creating the index with their schema if needed. Returns the number of rows written."""
        staged = self.stage(name, rows, partition_by)
        self.publish(append=[staged])
        return staged.rows

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> int:
        """Overwrite the entire index with ``rows``. Returns the number of rows written."""
        staged = self.stage(name, rows, partition_by)
        self.publish(replace=[staged])
        return staged.rows

    def stage(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        *,
        gather: bool = True,
        sort_by: str | None = None,
        replacing: Collection[str] | None = None,
    ) -> StagedWrite:
        """Stage rows for one index, optionally partitioned by the date or integer column ``partition_by``.

        If ``gather`` is False, there is no shuffle and each task writes a file to every partition it has rows for.
        Sorting the files by ``sort_by`` lets lookups on that column skip most Parquet pages. ``replacing`` limits an
        overwrite to the given partitions.
        """
        folder = f"{_new_write_folder_name()}/{_UNPARTITIONED}={name}"
        output_df = _rebalance_for_write(rows, partition_by) if gather else rows
        row_count = self._write(
            output_df, folder, [partition_by], {name: count("*")}, sort_by
        )[name]
        supersedes = None if replacing is None else self.folders(name, replacing)
        return StagedWrite(
            name,
            rows.schema,
            self._leaves(folder, partition_by, row_count),
            row_count,
            supersedes,
        )

    def stage_removal(self, name: str, partitions: Collection[str]) -> StagedWrite:
        """Stage an overwrite that empties the given partitions."""
        return StagedWrite(
            name, self.schema(name), (), 0, self.folders(name, partitions)
        )

    def stage_routed(
        self,
        rows: DataFrame,
        route: Column,
        columns: Mapping[str, Sequence[str]],
        partition_by: str | None = None,
    ) -> dict[str, StagedWrite]:
        """Stage rows for multiple indices in a single pass.

        ``route`` evaluates to the name of each row's target index. ``columns`` lists the columns to store per index.
        """
        routed_df = rows.withColumn(_UNPARTITIONED, route)
        indices_by_column = {
            column: [name for name in columns if column in columns[name]]
            for column in rows.columns
        }
        projection = [
            when(col(_UNPARTITIONED).isin(names), col(c)).alias(c)
            for c, names in indices_by_column.items()
            if names
        ]
        write_folder = _new_write_folder_name()
        row_counts = self._write(
            _rebalance_for_write(
                routed_df.select(_UNPARTITIONED, *projection), partition_by
            ),
            write_folder,
            [_UNPARTITIONED, partition_by],
            {name: count(when(col(_UNPARTITIONED) == name, True)) for name in columns},
        )
        return {
            name: StagedWrite(
                name,
                StructType([rows.schema[column] for column in columns[name]]),
                self._leaves(
                    f"{write_folder}/{_UNPARTITIONED}={name}",
                    partition_by,
                    row_counts[name],
                ),
                row_counts[name],
            )
            for name in columns
        }

    def publish(
        self,
        append: Iterable[StagedWrite] = (),
        replace: Iterable[StagedWrite] = (),
        write_id: WriteId | None = None,
    ) -> None:
        """Atomically publish staged writes. This is a no-op if ``write_id`` has already been published."""
        with self._lock:
            if self.has_published(write_id):
                return
            current_manifest = self._current()
            indices = dict(current_manifest["indices"])
            for staged in append:
                indices[staged.name] = _update_manifest_entry(
                    indices.get(staged.name), staged
                )
            for staged in replace:
                indices[staged.name] = _update_manifest_entry(
                    None if staged.supersedes is None else indices[staged.name], staged
                )
            writers = {
                **current_manifest["writers"],
                **({write_id.writer: write_id.step} if write_id else {}),
            }
            manifest = {"indices": indices, "writers": writers}
            self._manifests.write_text(
                _manifest_name(self._version + 1), json.dumps(manifest)
            )
            self._version, self._manifest = self._version + 1, manifest

    def unused_folders(self) -> list[str]:
        """List the folders of superseded or abandoned writes. They can be expired once no running job uses them."""
        entries = self._current()["indices"].values()
        referenced = {
            folder.partition("/")[0] for entry in entries for folder in entry["folders"]
        }
        return [
            f"{self._data.location}/{write_folder}"
            for write_folder in self._data.entries()
            if write_folder not in referenced
        ]

    def superseded_versions(self) -> list[str]:
        """List all superseded manifests, as whole folders where possible. They can be expired like `unused_folders`."""
        self._current()
        current_folder = _manifest_name(self._version).partition("/")[0]
        old_folders = [
            folder for folder in self._manifests.entries() if folder < current_folder
        ]
        old_files = [
            _manifest_name(version)
            for version in self._versions_in(current_folder)
            if version < self._version
        ]
        return [
            f"{self._manifests.location}/{name}" for name in [*old_folders, *old_files]
        ]

    def _current(self) -> dict:
        with self._lock:
            while self._manifests.exists(_manifest_name(self._version + 1)):
                self._version += 1
                self._manifest = json.loads(
                    self._manifests.read_text(_manifest_name(self._version))
                )
            return self._manifest

    def _entry(self, name: str) -> dict:
        entry = self._current()["indices"].get(name)
        if entry is None:
            raise MissingIndexError(f"No index named {name!r} in {self.location}")
        return entry

    def _versions_in(self, folder: str) -> list[int]:
        return [
            int(name.removesuffix(".json"))
            for name in self._manifests.entries(folder)
            if name.endswith(".json")
        ]

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        if not folders:
            null_columns = [
                lit(None)
                .cast(field.dataType)
                .alias(field.name, metadata=field.metadata)
                for field in schema
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        reader = (
            self.spark.read.format("parquet")
            .schema(schema)
            .option("basePath", self._data.location)
        )
        return read_files(
            reader, [f"{self._data.location}/{folder}" for folder in folders]
        ).select(*schema.names)

    def _write(
        self,
        rows: DataFrame,
        folder: str,
        partition_by: Sequence[str | None],
        count_exprs: Mapping[str, Column],
        sort_by: str | None = None,
    ) -> dict[str, int]:
        partition_columns = [column for column in partition_by if column]
        # Count rows in the write stage, where Spark records each task's metrics only once, even if it is retried.
        observation = Observation()
        observed_df = rows.observe(
            observation, *[expr.alias(name) for name, expr in count_exprs.items()]
        )
        output_df = (
            observed_df.sortWithinPartitions(*partition_columns, sort_by)
            if sort_by
            else observed_df
        )
        output_df.write.partitionBy(partition_columns).parquet(
            f"{self._data.location}/{folder}"
        )
        return observation.get

    def _leaves(
        self, folder: str, partition_by: str | None, rows: int
    ) -> tuple[str, ...]:
        if not rows:
            return ()
        if not partition_by:
            return (folder,)
        return tuple(
            f"{folder}/{name}"
            for name in self._data.entries(folder)
            if name.startswith(f"{partition_by}=")
        )


def create_scratch_store(spark: SparkSession, label: str) -> IndexStore:
    """Create an empty store in the shared scratch folder."""
    return IndexStore(spark, new_scratch_path(spark, label))


def _new_write_folder_name() -> str:
    return f"_write=w{uuid.uuid4().hex}"


def _manifest_name(version: int) -> str:
    return f"{version // _VERSIONS_PER_FOLDER:010d}/{version:012d}.json"


def _rebalance_for_write(rows: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance rows so that each small partition is written as one file and large ones are split across tasks."""
    return rows.hint("rebalance", partition_by) if partition_by else rows


def _update_manifest_entry(entry: dict | None, staged: StagedWrite) -> dict:
    """Return a manifest entry with the staged folders added and the superseded folders removed."""
    if entry is None:
        return {"schema": staged.schema.jsonValue(), "folders": list(staged.folders)}
    declared_schema = StructType.fromJson(entry["schema"]).simpleString()
    staged_schema = staged.schema.simpleString()
    if declared_schema != staged_schema:
        raise ValueError(
            f"Index {staged.name!r} holds {declared_schema} and cannot take {staged_schema}"
        )
    superseded_folders = set(staged.supersedes or ())
    if not superseded_folders <= set(entry["folders"]):
        raise ConflictingWriteError(
            f"Another job changed index {staged.name!r} while this one was rewriting it"
        )
    retained_folders = [
        folder for folder in entry["folders"] if folder not in superseded_folders
    ]
    return {"schema": entry["schema"], "folders": [*retained_folders, *staged.folders]}
