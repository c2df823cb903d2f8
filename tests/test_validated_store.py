"""Tests for validation on write and the reconciliation check that runs before a commit is published."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from riskloom.adapters import VULN_CSV
from riskloom.ingest.core import Ingest
from riskloom.ingest.in_parts import FileIngest
from riskloom.ingest.store import CHECKS, FINDINGS
from riskloom.ingest.validated import HELD, LoadValidationError, ValidatedStore
from riskloom.plans.store_loads import validated_store_publish
from riskloom.schemas import FINDING
from riskloom.session import PART_BYTES, WHOLE_FILE_BYTES
from riskloom.sources.files import as_uploads, list_files
from riskloom.sources.tables import read_table
from riskloom.storage.store import Commit
from tests.awkward import EXPORT_HEADERS
from tests.helpers import assert_rows, at, write_tables
from tests.plain_ingest import load_all


def is_invalid_row(file, row: tuple) -> bool:
    if file.checks:
        risk, _, port, *_ = row
        return risk not in (None, "HIGH", "MEDIUM", "LOW") or not 0 <= port <= 65535
    cve, _, _, port, *_, score = row
    return not (
        (
            file.adapter == "bounty_csv"
            or re.fullmatch(r"(CVE-[0-9]{4}-[0-9]{4,})?", cve)
        )
        and (file.adapter in ("code_json", "code_csv") or 0 <= port <= 65535)
        and re.fullmatch(r"([0-9]+(\.[0-9]+)?)?", score)
    )


def test_uploads_are_published_atomically(spark, data_dir):
    outcomes = []
    findings = []
    check_count = 0
    held_rows = []
    for file in load_all(data_dir):
        is_invalid = [is_invalid_row(file, row) for row in file.findings + file.checks]
        outcome = (
            "refused"
            if file.verdict != "accepted"
            else "held" if any(is_invalid) else "published"
        )
        counts = (
            len(is_invalid) + len(file.dropped_labels),
            len(is_invalid),
            sum(is_invalid),
            0 if any(is_invalid) else len(is_invalid),
        )
        outcomes.append((file.upload_id, file.adapter, outcome, *counts))
        if any(is_invalid):
            held_rows += [(file.upload_id, flag) for flag in is_invalid]
        else:
            findings = findings + file.findings
            check_count = check_count + len(file.checks)

    store = ValidatedStore(spark)
    assert_rows(validated_store_publish(spark, data_dir, store.root), outcomes)
    assert_rows(store.read(FINDINGS).select(*FINDING.columns), findings)
    assert store.read(CHECKS).count() == check_count
    assert_rows(
        store.read(HELD).select("upload_id", F.size("broken_rules") > 0), held_rows
    )


@pytest.fixture
def uploads(spark, tmp_path):
    # Synthetic exports: two valid, and one with an out-of-range port and a malformed CVE.
    records = [
        ",High,db,22\n,None,db,22",
        ",Low,db,80\n,Low,db,443",
        "CVE-1,Low,db,70000\n,Low,db,1",
    ]
    common_fields = {
        "adapter": "vuln_csv",
        "media_type": "text/csv",
        "received_at": at(),
    }
    rows = [
        {"upload_id": n, "body": f"{','.join(EXPORT_HEADERS)}\n{text}", **common_fields}
        for n, text in enumerate(records)
    ]
    return read_table(spark, write_tables(tmp_path, uploads=rows), "uploads")


def test_load_writes_and_validates_in_single_scan(spark, uploads):
    read_count = spark.sparkContext.accumulator(0)
    count_reads = F.udf(lambda body: read_count.add(1) or body).asNondeterministic()
    store = ValidatedStore(spark)
    store.load(uploads.withColumn("body", count_reads("body")), Ingest([VULN_CSV]))
    assert read_count.value == 3
    held_df = store.read(HELD).selectExpr("port", "array_join(broken_rules, ' ')")
    assert_rows(held_df, [(70000, "bad_cve bad_port"), (1, "")])


def test_large_files_are_validated_as_a_unit_and_written_in_parallel(
    spark, tmp_path, with_settings
):
    # Synthetic exports; one has an out-of-range port in its last record.
    csv_text = ",".join(EXPORT_HEADERS) + "\n" + ",Low,db,80\n" * 3_000
    (tmp_path / "sound.csv").write_text(csv_text)
    (tmp_path / "spoilt.csv").write_text(csv_text + ",Low,db,70000\n")
    with_settings({PART_BYTES: "4000", WHOLE_FILE_BYTES: "4000"})
    store = ValidatedStore(spark)
    store.load(
        as_uploads(list_files(spark, str(tmp_path)), VULN_CSV.name),
        FileIngest([VULN_CSV]),
    )
    outcomes_df = store.outcomes().drop("upload_id", "adapter")
    assert_rows(
        outcomes_df,
        [("published", 3_000, 3_000, 0, 3_000), ("held", 3_001, 3_001, 1, 0)],
    )
    assert store.read(HELD).count() == 3_001
    assert all(len(store.read(table).inputFiles()) > 1 for table in (FINDINGS, HELD))


@pytest.mark.parametrize("lost_in", ["conforming", "writing"])
def test_batch_with_record_loss_is_not_published(spark, monkeypatch, uploads, lost_in):
    store = ValidatedStore(spark)
    ingest = Ingest([VULN_CSV])
    store.load(uploads.where("upload_id = 0"), ingest)
    original_run = Ingest.run
    original_read = Commit.read
    if lost_in == "conforming":
        monkeypatch.setattr(
            Ingest, "run", lambda *args: original_run(*args).where("port != 443")
        )
    else:
        monkeypatch.setattr(
            Commit, "read", lambda *args: original_read(*args).where("record_no != 2")
        )
    with pytest.raises(LoadValidationError):
        store.load(uploads, ingest)
    assert_rows(store.outcomes(), [(0, "vuln_csv", "published", 2, 1, 0, 1)])

    monkeypatch.undo()
    store.load(uploads, ingest)
    assert_rows(store.read(FINDINGS).select("port"), [(22,), (80,), (443,)])
