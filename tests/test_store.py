"""Tests for store commits, upserts and the shared working directory."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from riskloom.schemas import SchemaError
from riskloom.storage import store as storage
from riskloom.storage.buckets import HASH_BUCKETS, HashBuckets, RangeBuckets
from riskloom.storage.store import Store, Table
from riskloom.storage.workspace import new_output_path, shared_folder
from tests.helpers import assert_rows

LOG = Table("log", {"id": "bigint", "note": "string"}, partition_by=("note",))
STATE = Table("state", LOG.columns, key=("id",))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def make_notes_df(spark, ids: range, note: str):
    return spark.range(ids.start, ids.stop, numPartitions=1).selectExpr(
        "id", f"'{note}' AS note"
    )


def test_unwritten_table_is_empty_with_declared_schema(store):
    assert store.read(LOG).isEmpty()
    assert dict(store.read(LOG).dtypes) == LOG.columns


def test_failed_commit_publishes_no_tables(spark, store):
    with pytest.raises(InterruptedError), store.begin() as commit:
        commit.write(LOG, make_notes_df(spark, range(2), "lost"))
        commit.write(STATE, make_notes_df(spark, range(2), "lost"))
        raise InterruptedError
    store.write(LOG, make_notes_df(spark, range(1), "007"))
    assert_rows(store.read(LOG), [(0, "007")])
    assert store.read(STATE).isEmpty()
    assert store.unused_folders(LOG) == [f"{store.root}/commit=1/table=log"]


def test_upserts_replace_by_key_and_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(storage, "COMPACT_AFTER", 3)
    store.write(STATE, make_notes_df(spark, range(3), "a"))
    store.write(STATE, make_notes_df(spark, range(1, 3), "b"))
    assert_rows(store.read(STATE), [(0, "a"), (1, "b"), (2, "b")])
    store.write(STATE, make_notes_df(spark, range(2, 4), "c"))
    assert_rows(store.read(STATE), [(0, "a"), (1, "b"), (2, "c"), (3, "c")])
    assert all("commit=4/" in path for path in store.read(STATE).inputFiles())
    assert len(store.unused_folders(STATE)) == 3


@pytest.mark.parametrize(
    "buckets",
    [
        HashBuckets(("id",)),
        HashBuckets(("id",), for_joins=True),
        RangeBuckets("id", 25),
    ],
)
def test_batch_reads_and_rewrites_only_affected_buckets(
    spark, store, monkeypatch, with_settings, buckets
):
    monkeypatch.setattr(storage, "COMPACT_AFTER", 3)
    with_settings({HASH_BUCKETS: "4"})
    table = Table(
        "state", LOG.columns, key=("id",), buckets=buckets, removed_if="note = 'gone'"
    )
    store.write(table, make_notes_df(spark, range(100), "a"))
    initial_pieces = set(store.pieces(table))
    batch_df = make_notes_df(spark, range(7, 8), "b")
    scanned_rows = (
        store.read(table, touching=batch_df)
        .selectExpr("id", "input_file_name() AS file")
        .collect()
    )
    assert (
        len(initial_pieces) == 4
        and len({row.file for row in scanned_rows}) == 1
        and 7 in {row.id for row in scanned_rows}
    )

    store.write(table, batch_df)
    store.write(table, make_notes_df(spark, range(7, 8), "gone"))
    (compacted_piece,) = set(store.pieces(table)) - initial_pieces
    assert (
        compacted_piece.merges == 1
        and len(initial_pieces & set(store.pieces(table))) == 3
    )
    assert_rows(
        store.read(table), [(row_id, "a") for row_id in range(100) if row_id != 7]
    )


def test_appended_commits_use_tiered_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(storage, "COMPACT_AFTER", 2)
    unpartitioned_table = Table("plain", {"id": "bigint"})
    for row_id in range(5):
        with store.begin() as commit:
            batch_df = spark.range(row_id, row_id + 1).selectExpr(
                "*", "'a' note", "explode(array('log', 'plain')) table"
            )
            commit.write_together([LOG, unpartitioned_table], batch_df)
    for table in (LOG, unpartitioned_table):
        assert_rows(store.read(table).select("id"), [(row_id,) for row_id in range(5)])
        assert (
            len(
                {
                    path.partition("/table=")[0]
                    for path in store.read(table).inputFiles()
                }
            )
            == 2
        )


def test_replace_with_empty_dataframe_truncates_table(spark, store):
    store.write(LOG, make_notes_df(spark, range(2), "old"))
    store.replace(LOG, make_notes_df(spark, range(0), "new"))
    assert store.read(LOG).isEmpty()


@pytest.mark.parametrize(
    "columns", [["note", "id"], ["int(id) AS id", "note"], ["id"], ["id AS ID", "note"]]
)
def test_schema_mismatch_is_rejected_for_empty_dataframe(spark, store, columns):
    with pytest.raises(SchemaError):
        store.write(LOG, make_notes_df(spark, range(0), "a").selectExpr(*columns))
    assert store.published_commits() == []


def test_output_paths_are_under_checkpoint_dir(spark):
    assert new_output_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
