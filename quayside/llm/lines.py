"""Line-level deduplication across documents, with support for incremental inserts and deletes.

A line's *key* is the 128-bit hash of the line after trimming ASCII whitespace and lowercasing A-Z. A `LineIndex`
consists of three tables:

- ``references``: which documents contain which keys;
- ``counts``: each key's exact document count and its *owner*, the largest ID among the documents that contain it;
- ``filters``: one cuckoo filter per shard, containing the keys that meet the document count threshold for removal.

The filters rule out most lines, and the rest are verified against the exact counts. When documents are inserted or
deleted, only their keys are recounted, and keys that cross the threshold are added to or removed from their filter.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    lit,
    pmod,
    xxhash64,
)

from quayside.llm.batches import with_kernel_columns, flat_map_texts
from quayside.llm.cuckoo import CuckooFilter, FilterFullError
from quayside.llm.frames import temp_column_name, row_key, stored, join_results
from quayside.llm.words import as_bytes
from quayside.operators.joins import join_per_key_values
from quayside.sources.files import Folder, read_files

MIN_LINE_LENGTH = 20
MIN_DOCUMENTS = 3

_MIN_SHARDS = 16
_REFERENCES_PER_TASK = 2_000_000

# Each update materializes only the affected rows but adds a join to every later read. Compact after this many updates.
_CHANGES_PER_FOLD = 8

# The two halves of a key's hash. The first selects the shard, and the second is stored in that shard's filter.
_KEY_COLUMNS = ["key_high", "key_low"]
_REFERENCES_SCHEMA = "doc_id bigint, text_hash bigint, key_high bigint, key_low bigint"
_FILTERS_SCHEMA = "shard bigint, slots binary"
_TABLE_NAMES = ("references", "counts", "filters")


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of the lines in a corpus. Each update returns a new index and leaves the old one usable.

    Rows with the same ``doc_id`` count as one document. Rows with a null ID count once per distinct text, and own a
    line only if no document with an ID contains it.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_length: int
    min_documents: int
    unfolded_changes: int = 0

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        min_length: int = MIN_LINE_LENGTH,
        min_documents: int = MIN_DOCUMENTS,
        shards: int = 0,
    ) -> LineIndex:
        """Build a line index over ``docs``.

        A normalized line is a duplicate if it has at least ``min_length`` code points and occurs in at least
        ``min_documents`` documents. By default, ``shards`` is derived from the size of ``docs``; set it higher if the
        corpus is expected to grow substantially.
        """
        references = _extract_line_references(docs, min_length)
        shards = shards or max(
            _MIN_SHARDS, math.ceil(references.count() / _REFERENCES_PER_TASK)
        )
        counts = _count_documents_per_line(references)
        filters = _build_shard_filters(
            counts.filter(col("n_documents") >= min_documents), shards
        )
        return cls(references, counts, filters, shards, min_length, min_documents)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        """Load an index written by `save`."""
        tables = [
            read_files(spark.read.format("parquet"), f"{path}/{name}")
            for name in _TABLE_NAMES
        ]
        return cls(
            *tables, **json.loads(Folder(spark, path).read_text("settings.json"))
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory, compacting all updates."""
        for name in _TABLE_NAMES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = {
            "shards": self.shards,
            "min_length": self.min_length,
            "min_documents": self.min_documents,
        }
        Folder(self.counts.sparkSession, path).write_text(
            "settings.json", json.dumps(settings)
        )

    def insert(self, docs: DataFrame) -> LineIndex:
        """Upsert documents by ``doc_id``. A document with an existing ID is replaced, so retrying it is idempotent."""
        return self._revised(
            docs.select("doc_id").dropna(),
            _extract_line_references(docs, self.min_length),
        )

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """Remove the documents with the given ``doc_id`` values, as if they had never been inserted."""
        return self._revised(doc_ids.select("doc_id"), self.references.limit(0))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove every occurrence of each duplicate line from the ``text`` of all indexed documents except its owner.

        Adds ``n_lines`` (the original line count) and ``removed`` (the removed lines and their positions), which
        `restore_lines` uses to reconstruct the text. A null or empty text counts as one empty line and is left
        unchanged. Texts that are not in the index are also left unchanged.
        """
        duplicates = (
            self._probe()
            .join(self._shared(self.counts), _KEY_COLUMNS)
            .filter("not doc_id <=> owner")
        )
        keys_col = temp_column_name()
        deduped_col = temp_column_name()
        keys_per_doc = duplicates.groupBy(*row_key()).agg(
            collect_set("key_low").alias(keys_col)
        )
        docs_with_keys = join_results(
            docs, stored(keys_per_doc, "surplus-lines"), row_key()
        )
        schema = f"{deduped_col} string, n_lines bigint, removed array<struct<position: int, line: string>>"
        deduped = with_kernel_columns(
            docs_with_keys, _drop_lines, schema, col(keys_col)
        )
        return deduped.withColumn("text", coalesce(deduped_col, "text")).drop(
            keys_col, deduped_col
        )

    def _shared(self, counts: DataFrame) -> DataFrame:
        return counts.filter(col("n_documents") >= self.min_documents)

    def _revised(self, deleted_ids: DataFrame, new_refs: DataFrame) -> LineIndex:
        deleted_ids = stored(deleted_ids.distinct(), "leaving-documents")
        deleted_refs, retained_refs = (
            join_per_key_values(self.references, deleted_ids, ["doc_id"], how)
            for how in ("left_semi", "left_anti")
        )
        references = retained_refs.unionByName(new_refs)
        affected_keys = stored(
            deleted_refs.unionByName(new_refs).select(*_KEY_COLUMNS).distinct(),
            "touched-lines",
        )
        updated_counts = _count_documents_per_line(
            references.join(affected_keys, _KEY_COLUMNS, "left_semi")
        )
        counts = self.counts.join(affected_keys, _KEY_COLUMNS, "left_anti").unionByName(
            updated_counts
        )

        retractions = (
            self._shared(self.counts)
            .join(affected_keys, _KEY_COLUMNS, "left_semi")
            .select(*_KEY_COLUMNS, lit(-1).alias("change"))
        )
        deltas = retractions.unionByName(
            self._shared(updated_counts).select(*_KEY_COLUMNS, lit(1).alias("change"))
        )
        changes = (
            deltas.groupBy(*_KEY_COLUMNS)
            .agg(F.sum("change").alias("change"))
            .filter("change != 0")
        )
        filters = _update_shard_filters(self.filters, changes, self.shards)
        overflowed_shards = filters.filter(col("slots").isNull()).select("shard")
        if not overflowed_shards.isEmpty():
            rebuild_keys = self._shared(counts).join(
                overflowed_shards, _shard_id(self.shards) == col("shard"), "left_semi"
            )
            filters = filters.dropna().unionByName(
                _build_shard_filters(rebuild_keys, self.shards)
            )
        tables = {"references": references, "counts": counts, "filters": filters}
        updates_since_compaction = (self.unfolded_changes + 1) % _CHANGES_PER_FOLD
        if not updates_since_compaction:
            tables = {
                name: stored(table, f"line-{name}") for name, table in tables.items()
            }
        return replace(self, **tables, unfolded_changes=updates_since_compaction)

    def _probe(self) -> DataFrame:
        """Return the references that pass their shard's cuckoo filter.

        To handle skew, each shard is salted into buckets (``lane``) in proportion to its size, and its filter is
        replicated to each bucket. A hot key, such as a line found in a third of the corpus, is thus spread across tasks.
        """
        num_partitions = int(
            self.references.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        bucket_size = min(
            self.references.count() // (4 * num_partitions) + 1, _REFERENCES_PER_TASK
        )
        references = self.references.withColumn("shard", _shard_id(self.shards))
        # Safe to broadcast: two integers per shard, and the number of shards is fixed.
        bucket_counts = broadcast(
            references.groupBy("shard").agg(
                ceil(count("*") / bucket_size).alias("lanes")
            )
        )
        salted_refs = references.join(bucket_counts, "shard").withColumn(
            "lane", pmod(xxhash64(*row_key(), *_KEY_COLUMNS), "lanes")
        )
        replicated_filters = self.filters.join(bucket_counts, "shard").withColumn(
            "lane", expr("explode(sequence(0, lanes - 1))")
        )
        partitioned = (
            salted_refs.unionByName(replicated_filters, allowMissingColumns=True)
            .repartition("shard", "lane")
            .drop("lane", "lanes")
        )
        return partitioned.sortWithinPartitions(
            "shard", col("slots").isNull()
        ).mapInArrow(_probe_filters, _REFERENCES_SCHEMA)


def restore_lines(docs: DataFrame) -> DataFrame:
    """Undo `LineIndex.deduplicate` using the ``n_lines`` and ``removed`` columns it added."""
    restored_col = temp_column_name()
    restored = with_kernel_columns(
        docs, _reinsert_lines, f"{restored_col} string", col("n_lines"), col("removed")
    )
    return restored.withColumn("text", coalesce(restored_col, "text")).drop(
        restored_col, "n_lines", "removed"
    )


def _shard_id(shards: int) -> Column:
    return pmod("key_high", lit(shards))


def _extract_line_references(docs: DataFrame, min_length: int) -> DataFrame:
    def extract_references(
        texts: pa.Array, doc_ids: pa.Array, text_hashes: pa.Array
    ) -> tuple:
        keys_per_text = [_hash_long_lines(text, min_length) for text in as_bytes(texts)]
        row_indices = np.repeat(
            np.arange(len(keys_per_text)), [len(keys) for keys in keys_per_text]
        )
        key_halves = np.frombuffer(
            b"".join(key for keys in keys_per_text for key in keys), "<i8"
        )
        return (
            doc_ids.take(row_indices),
            text_hashes.take(row_indices),
            key_halves[0::2],
            key_halves[1::2],
        )

    return stored(
        flat_map_texts(
            docs, extract_references, _REFERENCES_SCHEMA, *row_key().values()
        ),
        "line-references",
    )


def _hash_long_lines(text: bytes, min_length: int) -> set[bytes]:
    normalized_lines = {line.strip() for line in text.lower().split(b"\n")}
    return {
        xxhash.xxh3_128_digest(line)
        for line in normalized_lines
        if len(line.decode()) >= min_length
    }


def _count_documents_per_line(references: DataFrame) -> DataFrame:
    doc_count = count_distinct(coalesce("doc_id", "text_hash")).alias("n_documents")
    return stored(
        references.groupBy(*_KEY_COLUMNS).agg(
            doc_count, F.max("doc_id").alias("owner")
        ),
        "line-counts",
    )


def _build_shard_filters(keys: DataFrame, shards: int) -> DataFrame:
    by_shard = keys.select(_shard_id(shards).alias("shard"), "key_low").groupBy("shard")
    return stored(by_shard.applyInArrow(_build_filter, _FILTERS_SCHEMA), "line-filters")


def _update_shard_filters(
    filters: DataFrame, changes: DataFrame, shards: int
) -> DataFrame:
    """Apply the inserts (1) and deletes (-1) in the ``change`` column. Filters that overflow get null ``slots``."""
    by_shard = changes.select(
        _shard_id(shards).alias("shard"), "key_low", "change"
    ).groupBy("shard")
    return stored(
        by_shard.cogroup(filters.groupBy("shard")).applyInArrow(
            _update_filter, _FILTERS_SCHEMA
        ),
        "line-filters",
    )


def _build_filter(shard: tuple, keys: pa.Table) -> pa.Table:
    capacity = keys.num_rows
    while True:
        cuckoo = CuckooFilter.sized_for(capacity)
        try:
            cuckoo.insert(np.sort(keys["key_low"].to_numpy()))
            return _build_filter_row(shard, cuckoo.to_bytes())
        except FilterFullError:
            capacity *= 2


def _update_filter(shard: tuple, changes: pa.Table, current: pa.Table) -> pa.Table:
    cuckoo = (
        CuckooFilter(current["slots"][0].as_py())
        if current.num_rows
        else CuckooFilter.sized_for(len(changes))
    )
    keys = changes["key_low"].to_numpy()
    deltas = changes["change"].to_numpy()
    cuckoo.delete(keys[deltas < 0])
    try:
        cuckoo.insert(keys[deltas > 0])
    except FilterFullError:
        return _build_filter_row(shard, None)
    return _build_filter_row(shard, cuckoo.to_bytes())


def _build_filter_row(shard: tuple, slots: bytes | None) -> pa.Table:
    return pa.table(
        {"shard": [shard[0].as_py()], "slots": pa.array([slots], pa.binary())}
    )


def _probe_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield references that pass their shard's filter. A shard's filter, if any, must directly precede its references."""
    loaded_shard, cuckoo = None, None
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(shard_ids, prepend=-1)).tolist(), len(shard_ids)]
        ):
            shard_rows = batch[start:stop]
            if shard_rows["slots"][0].is_valid:
                loaded_shard = shard_ids[start]
                cuckoo = CuckooFilter(shard_rows["slots"][0].as_py())
            if loaded_shard == shard_ids[start]:
                references = shard_rows.filter(
                    shard_rows["slots"].is_null()
                ).drop_columns(["shard", "slots"])
                yield references.filter(
                    cuckoo.might_contain(references["key_low"].to_numpy())
                )


def _drop_lines(texts: pa.Array, surplus_keys: pa.Array) -> tuple:
    results = []
    for text, keys in zip(as_bytes(texts), surplus_keys.to_pylist(), strict=True):
        duplicate_keys = {key.to_bytes(8, "little", signed=True) for key in keys or ()}
        retained_lines, removed = [], []
        for position, line in enumerate(text.split(b"\n") if duplicate_keys else ()):
            if xxhash.xxh3_128_digest(line.strip().lower())[8:] in duplicate_keys:
                removed.append((position, line))
            else:
                retained_lines.append(line)
        results.append(
            (
                b"\n".join(retained_lines) if removed else None,
                text.count(b"\n") + 1,
                removed,
            )
        )
    return tuple(zip(*results, strict=True))


def _reinsert_lines(
    texts: pa.Array, line_counts: pa.Array, removals: pa.Array
) -> tuple:
    restored = []
    for text, n_lines, removed in zip(
        texts.to_pylist(), line_counts.to_pylist(), removals.to_pylist(), strict=True
    ):
        removed_by_pos, retained_lines = {
            entry["position"]: entry["line"] for entry in removed
        }, iter(text.split("\n"))
        lines = [
            removed_by_pos[pos] if pos in removed_by_pos else next(retained_lines)
            for pos in range(n_lines)
        ]
        restored.append("\n".join(lines) if removed_by_pos else None)
    return (restored,)
