"""Test the bug-bounty export's output files, counts and options using synthetic reports."""

from __future__ import annotations

import csv
import json
from pathlib import Path

import pytest

from riskloom.plans.bounty_export import export_reports
from tests.helpers import assert_rows, write_tables

PENDING = {"workflow_state": "Accepted", "ask_for_fix_verification_status": "PENDING"}


@pytest.fixture
def landed(spark, tmp_path):
    keys_by_program = {"shop": [1, 2, 3, 4], "blog": [5]}
    details = {
        "1": {**PENDING, "criticity": "h"},
        "2": {**PENDING, "criticity": "info"},
        "3": {"criticity": "c"},
    }
    page_rows = [
        {
            "program_slug": program,
            "body": json.dumps(
                {"items": [{"id": key, "criticity": "l"} for key in keys]}
            ),
        }
        for program, keys in keys_by_program.items()
    ]
    detail_rows = [
        {"fetch_id": int(key), "report_key": key, "body": json.dumps(body)}
        for key, body in details.items()
    ]
    return write_tables(
        tmp_path / "landed", bounty_pages=page_rows, bounty_details=detail_rows
    )


def test_csv_files_have_expected_header_and_round_trip(spark, awkward_dir):
    export = export_reports(spark, awkward_dir, only_pending=False)
    written_rows = []
    for path in Path(export.path).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            assert (
                file.readline()
                == "CVE,Risk,Host,Port,Name,Description,Solution,Plugin Output,VPR Score\n"
            )
            written_rows += csv.reader(file)
    assert_rows(export.rows.drop("program_slug", "from_detail"), written_rows)
    assert export.counts["exported"] == len(written_rows) > 0


def test_pending_filter_reads_details_even_when_use_details_is_false(spark, landed):
    export = export_reports(spark, landed, programs=["shop"], use_details=False)
    assert_rows(export.rows.select("risk"), [("HIGH",)])
    skip_counts = {"skipped_status": 2, "skipped_criticality": 1, "failed_details": 1}
    assert export.counts == {"listed": 4, "exported": 1, **skip_counts}


def test_empty_export_skips_write_and_logs_message(spark, landed, tmp_path, caplog):
    export = export_reports(spark, landed, str(tmp_path / "out"), programs=["blog"])
    assert export.path is None
    assert not (tmp_path / "out").exists()
    assert "no file is written" in caplog.text
