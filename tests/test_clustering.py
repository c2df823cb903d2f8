"""Test compaction into files sorted by host."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riskloom.plans.scheduled import FINDING_HISTORY
from riskloom.plans.scheduled_sql import FINDING_HISTORY as HISTORY_SQL
from riskloom.sources.tables import read_tables
from riskloom.storage.clustering import ClusteredTable, CompactionError
from riskloom.storage.store import Commit, Store, Table
from tests.helpers import assert_matches_sql, assert_rows, plan_nodes, collect_rows

LOADS = Table(
    "history",
    {"id": "bigint", "host": "string", "day": "bigint"},
    partition_by=("day",),
)
HISTORY = ClusteredTable(LOADS, ("host", "id"), rows_per_file=2_000, rows_per_group=100)


def load(store: Store, ids: range) -> None:
    host_expr = "IF(id % 3 = 0, 'gateway', concat('host-', id % 1000 * 2)) AS host"
    store.write(
        LOADS,
        store.spark.range(ids.start, ids.stop).selectExpr(
            "id", host_expr, "id % 7 AS day"
        ),
    )


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for start in (0, 6_000):
        load(store, range(start, start + 6_000))
    return store


def rows_scanned(df) -> int:
    df.collect()
    scans = (
        node for node, _ in plan_nodes(df) if node.nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_compaction_preserves_rows_limits_file_size_and_deletes_old_files(store):
    rows = collect_rows(HISTORY.read(store))
    report = HISTORY.compact(store)
    assert_rows(HISTORY.read(store), rows)
    files = list(Path(store.root).rglob("*.parquet"))
    assert report.before.files == 14 > len(files)
    assert report.after == (len(files), sum(file.stat().st_size for file in files))
    assert (
        max(pq.read_metadata(file).num_rows for file in files) <= HISTORY.rows_per_file
    )


def test_lookup_prunes_row_groups_by_host(store):
    assert rows_scanned(HISTORY.lookup(store, "host-1234")) > 6_000
    HISTORY.compact(store)
    assert HISTORY.lookup(store, "host-1234").count() == 8
    assert (
        0
        < rows_scanned(HISTORY.lookup(store, "host-1234"))
        <= 2 * HISTORY.rows_per_group
    )
    assert rows_scanned(HISTORY.lookup(store, "host-1235")) == 0


def test_compacting_small_load_does_not_rewrite_large_sorted_run(store):
    HISTORY.compact(store)
    for start, rewritten_count in ((12_000, 10), (12_010, 20)):
        store.write(
            LOADS,
            store.spark.range(start, start + 10).selectExpr(
                "id", "'new' AS host", "0L AS day"
            ),
        )
        assert HISTORY.compact(store).rows == rewritten_count
    assert HISTORY.compact(store).rows == 0
    assert_rows(
        HISTORY.read(store).select("id"), [(row_id,) for row_id in range(12_020)]
    )


def test_compaction_aborts_and_preserves_data_on_row_mismatch(store, monkeypatch):
    expected_rows = collect_rows(HISTORY.read(store))
    original_write = Commit.write

    def write_corrupted_rows(commit, table, df, **options):
        original_write(commit, table, df.replace("host-2", "host-3"), **options)

    monkeypatch.setattr(Commit, "write", write_corrupted_rows)
    with pytest.raises(CompactionError):
        HISTORY.compact(store)
    assert_rows(HISTORY.read(store), expected_rows)


def test_directories_from_previous_run_are_reported_but_not_deleted(store):
    report = HISTORY.compact(Store(store.spark, store.root))
    assert len(report.left_to_expire) == 2 and all(
        Path(directory).is_dir() for directory in report.left_to_expire
    )


def test_redeliveries_are_deduplicated_after_compaction(spark, awkward_dir):
    store = Store(spark)
    tables = read_tables(spark, awkward_dir, "vuln_rows", "scans")
    FINDING_HISTORY.load(store, *tables)
    FINDING_HISTORY.by_host.compact(store)
    FINDING_HISTORY.load(store, *tables)
    assert_matches_sql(FINDING_HISTORY.read(store), awkward_dir, HISTORY_SQL)
