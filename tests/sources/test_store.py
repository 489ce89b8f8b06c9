"""Tests for the index store: publishing, upserts, sharding and compaction."""

from datetime import date

import pytest
from pyspark.sql.functions import col, isnull, lit, raise_error, when

from quayside.operators.mapping import schema_to_mapping, mapping_to_schema
from quayside.sources.files import Folder
from quayside.sources.shards import SHARD, lookup_by_key, with_shard
from quayside.sources.store import (
    ConflictingWriteError,
    IndexStore,
    MissingIndexError,
    WriteId,
)
from quayside.sources.upserts import (
    add_up_by,
    overwrite_by,
    stage_new_rows,
    stage_upsert,
    upsert,
)
from tests.building import create_df
from tests.comparison import assert_rows

SCHEMA = "key string, amount bigint, day date"
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
ROWS = [("a", 1, MONDAY), (None, 2, TUESDAY), ("c", 3, None)]


@pytest.fixture
def rows(spark):
    return create_df(spark, SCHEMA, ROWS)


def test_append_accumulates_rows_and_replace_is_idempotent(store, rows):
    assert [store.append("appended", rows), store.append("appended", rows)] == [3, 3]
    assert [store.replace("replaced", rows), store.replace("replaced", rows)] == [3, 3]
    assert_rows(store.read("appended"), ROWS * 2)
    assert_rows(store.read("replaced"), ROWS)
    assert len(store.unused_folders()) == 1


def test_index_is_created_once_and_preserves_mapping(spark, store):
    assert store.create("documents", mapping_to_schema({"title": "text"}))
    assert not store.create("documents", mapping_to_schema({"size": "integer"}))
    reopened_store = IndexStore(spark, store.location)
    assert_rows(reopened_store.read("documents"), [])
    reopened_store.append("documents", create_df(spark, "title string", [("a",)]))
    assert schema_to_mapping(store.read("documents").schema) == {"title": "text"}
    assert_rows(store.read("documents"), [("a",)])


def test_read_raises_when_index_is_missing(store):
    with pytest.raises(MissingIndexError, match="absent"):
        store.read("absent")


def test_append_rejects_schema_mismatch(store, rows):
    store.append("totals", rows)
    with pytest.raises(ValueError, match="cannot take"):
        store.append("totals", rows.drop("day"))


def test_reads_are_isolated_from_staged_rows_and_later_writes(store, rows):
    store.append("totals", rows)
    staged = store.stage("totals", rows.filter("key = 'a'"))
    snapshot_df = store.read("totals")
    store.publish(replace=[staged])
    assert_rows(snapshot_df, ROWS)
    assert_rows(store.read("totals"), ROWS[:1])


def test_partial_write_failure_leaves_index_unchanged(spark, store):
    store.append("numbers", spark.range(2))
    failing_col = when(col("id") < 99, col("id")).otherwise(
        raise_error(lit("disk full"))
    )
    with pytest.raises(Exception, match="disk full"):
        store.replace(
            "numbers", spark.range(0, 100, 1, 4).select(failing_col.alias("id"))
        )
    assert_rows(store.read("numbers"), [(0,), (1,)])


def test_publish_is_idempotent_per_write_id(spark, store, rows):
    for write_id in (
        WriteId("job", 1),
        WriteId("job", 1),
        WriteId("job", 0),
        WriteId("other job", 0),
    ):
        reopened_store = IndexStore(spark, store.location)
        reopened_store.publish(
            append=[reopened_store.stage("totals", rows)], write_id=write_id
        )
    assert_rows(store.read("totals"), ROWS * 2)


def test_routes_rows_to_target_index_and_selects_its_columns(store, rows):
    route = when(isnull("key"), "keyless").otherwise("keyed")
    staged = store.stage_routed(
        rows, route, {"keyed": ["key"], "keyless": ["amount", "day"], "unused": ["key"]}
    )
    store.publish(append=staged.values())
    assert {name: staged_write.rows for name, staged_write in staged.items()} == {
        "keyed": 2,
        "keyless": 1,
        "unused": 0,
    }
    assert_rows(store.read("keyed"), [("a",), ("c",)])
    assert_rows(store.read("keyless"), [(2, TUESDAY)])


@pytest.mark.parametrize(
    ("combine", "amounts"), [(overwrite_by, (10, 20)), (add_up_by, (12, 23))]
)
def test_upsert_is_null_safe_and_rewrites_only_affected_partitions(
    spark, store, rows, combine, amounts
):
    store.append("totals", rows, "day")
    monday_files = store.read("totals", [str(MONDAY)]).inputFiles()
    updates_df = create_df(
        spark, SCHEMA, [(None, 10, TUESDAY), ("c", 20, None), ("new", 5, TUESDAY)]
    )
    upsert(store, "totals", updates_df, "day", combine("key", "day"))
    expected = [
        ROWS[0],
        (None, amounts[0], TUESDAY),
        ("c", amounts[1], None),
        ("new", 5, TUESDAY),
    ]
    assert_rows(store.read("totals"), expected)
    assert store.read("totals", [str(MONDAY)]).inputFiles() == monday_files


def test_stale_upsert_raises_write_conflict(store, rows):
    store.append("totals", rows, "day")
    stale_upsert = stage_upsert(store, "totals", rows, "day", add_up_by("key", "day"))
    store.replace("totals", rows, "day")
    with pytest.raises(ConflictingWriteError):
        store.publish(replace=[stale_upsert])


def test_stage_new_rows_skips_existing_and_duplicate_rows(spark, store, rows):
    store.append("seen", rows, "day")
    incoming_df = create_df(spark, SCHEMA, [*ROWS[1:], ("d", 4, MONDAY)] * 2)
    staged = stage_new_rows(
        store, incoming_df, "amount", "day", lit("seen"), {"seen": rows.columns}
    )
    assert_rows(store.read_staged(staged["seen"]), [("d", 4, MONDAY)])


def test_opening_store_lists_only_latest_manifests(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr("quayside.sources.store._VERSIONS_PER_FOLDER", 3)
    store = IndexStore(spark, str(tmp_path / "odd [1] *"))
    for i in range(6):
        store.create(f"index_{i}", rows.schema)
    store.append("index_0", rows)
    *manifest_dirs, manifest_file = store.superseded_versions()
    assert (len(manifest_dirs), manifest_file[-6:]) == (2, "6.json")

    original_entries, listed_dirs = Folder.entries, []
    monkeypatch.setattr(
        Folder,
        "entries",
        lambda folder, name="": listed_dirs.append(name)
        or original_entries(folder, name),
    )
    assert_rows(IndexStore(spark, store.location).read("index_0"), ROWS)
    assert listed_dirs == ["", "0000000002"]


@pytest.mark.parametrize("key", ["key 7", "", None])
def test_lookup_reads_only_matching_shard(spark, store, tmp_path, key):
    keys_df = create_df(
        spark, "key string", [("",), (None,), *[(f"key {i}",) for i in range(60)]]
    )
    store.replace("keys", with_shard(keys_df, "key", 10), SHARD)
    (shard,) = (
        store.read("keys").filter(col("key").eqNullSafe(key)).select(SHARD).first()
    )
    other_shard_files = [
        path
        for path in tmp_path.rglob("*.parquet")
        if path.parent.name != f"{SHARD}={shard}"
    ]
    assert len(other_shard_files) == 9
    for path in other_shard_files:
        path.write_bytes(b"ruined for the test")
    assert_rows(lookup_by_key(store, "keys", [key]), [(key, shard)])
