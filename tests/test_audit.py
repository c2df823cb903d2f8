"""Test recursive file listing and reconciliation against a manifest."""

from __future__ import annotations

import hashlib

import pytest

from riskloom.cli import main
from riskloom.ingest.audit import audit_landing_folder, make_manifest
from riskloom.sources.files import list_files
from riskloom.storage.store import Store
from tests.helpers import assert_rows

FILES = {
    "top.gz": b"not packed",
    "a/scan.dat": b"one",
    "b/scan.dat": b"",
    "b/.scan.dat.crc": b"dot",
    "_day/x=1/deep/er/_nightly.dat": b"\xff\x00",
    "b/export [2] {x,y} 100%25 é*:?.dat": b"two",
}


@pytest.fixture
def tree(tmp_path):
    (tmp_path / "tree/nothing here").mkdir(parents=True)
    for name, content in FILES.items():
        (tmp_path / "tree" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "tree" / name).write_bytes(content)
    return str(tmp_path / "tree")


def entry(name: str, content: bytes) -> tuple:
    return name, len(content), hashlib.sha256(content).hexdigest()


def test_lists_all_files_regardless_of_name_or_depth(spark, tree):
    assert_rows(
        make_manifest(list_files(spark, tree)), [entry(*file) for file in FILES.items()]
    )


def test_audit_returns_one_verdict_per_path(spark, tree):
    top_level, scan, empty, hidden, nightly, special_chars = FILES
    manifest_rows = [
        *(entry(name, FILES[name]) for name in (top_level, empty, nightly, nightly)),
        *(
            entry(top_level, b"zzz packed"),
            entry(scan, b"eno"),
            entry(special_chars, b"longer"),
            entry("c/scan.dat", b""),
        ),
    ]
    manifest_df = spark.createDataFrame(
        manifest_rows, "relative_path string, size_bytes int, sha256 string"
    )
    expected = [
        (top_level, 10, 10, "altered"),
        (scan, 3, 3, "altered"),
        (empty, 0, 0, "empty"),
        (hidden, None, 3, "unlisted"),
        (nightly, 2, 2, "intact"),
        (special_chars, 6, 3, "altered"),
        ("c/scan.dat", 0, None, "absent"),
    ]
    assert_rows(audit_landing_folder(Store(spark), tree, manifest_df), expected)


def test_audit_command_reports_files_that_fail_validation(
    spark, tmp_path, tree, capsys
):
    make_manifest(list_files(spark, tree)).write.parquet(str(tmp_path / "manifest"))
    assert main(["audit", tree, "--manifest", str(tmp_path / "manifest")]) == 1
    assert capsys.readouterr().out == "5 intact, 1 not\nb/scan.dat: empty\n"
