"""Tests for repeated, out-of-order and interrupted loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.adapters import CONTAINER_JSON, VULN_CSV
from riskloom.ingest.core import Ingest
from riskloom.ingest.store import FINDINGS, QUARANTINE, REJECTS, UploadStore
from riskloom.plans import feed, lifecycle_sql, scheduled_sql, store_loads
from riskloom.plans.current_findings import CURRENT_FINDINGS, merge_scans
from riskloom.plans.scheduled import FINDING_HISTORY
from riskloom.sources.arrivals import split_by_arrival_time
from riskloom.sources.tables import read_table, read_tables
from riskloom.storage.store import Commit, Store
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    at,
    collect_rows,
    write_tables,
)
from tests.plain_ingest import load_all

HEADER = "CVE,Risk,Host,Port,Name,Description,Solution,Plugin Output,VPR Score\n"


def make_upload(
    upload_id: int, body: str, product: str = "shop", adapter: str = "vuln_csv"
) -> dict:
    media_type = "json" if adapter.endswith("json") else "text/csv"
    metadata = {
        "adapter": adapter,
        "product": product,
        "file_name": "report",
        "media_type": media_type,
    }
    return {
        "upload_id": upload_id,
        "received_at": at(days=upload_id),
        "body": body,
        **metadata,
    }


def make_uploads_df(spark, folder, *rows):
    return read_table(spark, write_tables(folder, uploads=list(rows)), "uploads")


def test_quarantined_files_and_rejected_records_are_stored_with_reasons(
    spark, tmp_path
):
    uploads = make_uploads_df(
        spark,
        tmp_path,
        make_upload(1, HEADER + ",High,a\n,None,b\n"),
        make_upload(2, "CVE,Risk,Host,Name,Description,Solution,Plugin Output\n"),
        make_upload(
            3,
            '{"vulnerabilities": [{"severity": "UNKNOWN"}]}',
            adapter="container_json",
        ),
    )
    store = UploadStore(spark)
    store.load(uploads, Ingest([VULN_CSV, CONTAINER_JSON]))
    quarantined = store.read(QUARANTINE).selectExpr(
        "upload_id", "refusal", "left(body, 8)"
    )
    assert_rows(
        quarantined, [(2, "required columns are missing: port, vpr_score", "CVE,Risk")]
    )
    rejects = store.read(REJECTS).select("upload_id", "record_no", "reason", "content")
    assert_rows(
        rejects,
        [
            (1, 2, "informational", ",None,b"),
            (3, 1, "invalid", '{"severity":"UNKNOWN"}'),
        ],
    )
    assert all(
        "/category=VA/adapter=vuln_csv/" in path
        for path in store.read(FINDINGS).inputFiles()
    )


def test_only_new_uploads_are_loaded(spark, tmp_path):
    valid_csv = HEADER + ",High,a\n"
    ingest = Ingest([VULN_CSV])
    store = UploadStore(spark)
    store.load(
        make_uploads_df(
            spark, tmp_path / "first", make_upload(1, valid_csv), make_upload(3, "")
        ),
        ingest,
    )
    second_batch = make_uploads_df(
        spark,
        tmp_path / "second",
        make_upload(1, valid_csv),
        make_upload(2, valid_csv),
        make_upload(3, valid_csv),
    )
    store.load(second_batch, ingest)
    assert_rows(
        store_loads.summarize_uploads(store),
        [(1, "accepted", 1, 1), (2, "accepted", 1, 1), (3, "broken", 0, 0)],
    )

    commits = store.published_commits()
    store.load(second_batch, ingest)
    assert store.published_commits() == commits


def test_built_in_adapter_without_a_catalog_row_is_unknown(spark, tmp_path):
    data_dir = write_tables(tmp_path, uploads=[make_upload(1, HEADER + ",High,a\n")])
    store = UploadStore(spark)
    assert store_loads.findings_store_load(spark, data_dir, store.root).isEmpty()
    assert_rows(
        store.read(QUARANTINE).select("upload_id", "verdict"), [(1, "unknown_adapter")]
    )


def test_compliance_and_findings_loads_can_share_a_store(spark, awkward_dir, tmp_path):
    assert not store_loads.compliance_store_load(
        spark, awkward_dir, str(tmp_path)
    ).isEmpty()
    assert not store_loads.findings_store_load(
        spark, awkward_dir, str(tmp_path)
    ).isEmpty()
    verdicts = (
        UploadStore(spark, str(tmp_path)).verdicts().select("upload_id", "verdict")
    )
    assert_rows(
        verdicts, [(file.upload_id, file.verdict) for file in load_all(awkward_dir)]
    )


@pytest.mark.parametrize("order", [[(1, 2), (3, 4, 5)], [(5, 4), (3,), (1, 2), (3,)]])
def test_current_reports_do_not_depend_on_batch_order(spark, tmp_path, order):
    uploads = make_uploads_df(
        spark,
        tmp_path,
        make_upload(1, HEADER + ",High,old\n"),
        make_upload(2, HEADER + ",High,cleared\n", product="blog"),
        make_upload(3, HEADER + ",Low,new\n" * 2),
        make_upload(4, HEADER, product="blog"),
        make_upload(5, "refused"),
    )
    store = Store(spark)
    for ids in order:
        store_loads.merge_current_reports(
            store, uploads.where(F.col("upload_id").isin(*ids)), Ingest([VULN_CSV])
        )
    assert_rows(
        store_loads.current_report_findings(store).select("upload_id", "host"),
        [(3, "new")] * 2,
    )


def test_history_load_handles_partial_late_and_duplicate_batches(spark, awkward_dir):
    records, scans = read_tables(spark, awkward_dir, "vuln_rows", "scans")
    early, late = split_by_arrival_time(scans, 2)
    store = Store(spark)
    for batch_records, batch_scans in [
        (records.where("record_no < 700"), late),
        (records, early),
        (records, scans),
    ]:
        FINDING_HISTORY.load(store, batch_records, batch_scans)
    FINDING_HISTORY.set_aside_unmatched(store, records, scans)
    assert_matches_sql(
        store.read(FINDING_HISTORY.table), awkward_dir, scheduled_sql.FINDING_HISTORY
    )

    tables = (FINDING_HISTORY.table, FINDING_HISTORY.rejects, FINDING_HISTORY.unmatched)
    row_counts = [store.read(table).count() for table in tables]
    assert all(row_counts)
    assert sum(row_counts) == records.distinct().count()


def test_finding_upserts_handle_interrupted_replayed_and_out_of_order_batches(
    spark, awkward_dir, monkeypatch
):
    records, scans = read_tables(spark, awkward_dir, "vuln_rows", "scans")
    early, late = split_by_arrival_time(scans, 2)
    store = Store(spark)
    merge_scans(store, records, late)
    with monkeypatch.context() as patch:
        patch.setattr(Commit, "publish", lambda commit: None)
        merge_scans(store, records, early)
    merge_scans(store, records, scans)
    merge_scans(store, records, late)
    current = store.read(CURRENT_FINDINGS).drop("last_scan_id")
    assert_matches_sql(current, awkward_dir, lifecycle_sql.CURRENT_FINDINGS)


def test_feed_load_stores_rejected_lines_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    first_run_rows = collect_rows(
        feed.feed_ndjson_ingest(spark, awkward_dir, str(tmp_path))
    )
    assert_rows(
        feed.feed_ndjson_ingest(spark, awkward_dir, str(tmp_path)), first_run_rows
    )
    rejects = (
        Store(spark, str(tmp_path))
        .read(feed.FEED_REJECTS)
        .where("reason = 'unreadable'")
    )
    unreadable = feed.route_lines(read_table(spark, awkward_dir, "feed_lines")).where(
        "route = 'unreadable'"
    )
    assert_rows(
        rejects.select("line_id", "payload"),
        unreadable.select("line_id", "payload").collect(),
    )
