"""Test the CLI using the shared test SparkSession and synthetic reports."""

from __future__ import annotations

import pytest

from riskloom import cli
from riskloom.ingest.store import FINDINGS, UploadStore
from tests.helpers import assert_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_lists_jobs_with_descriptions(capsys):
    assert cli.main(["jobs"]) == 0
    output = capsys.readouterr().out
    assert "Measure how long findings stay open." in output
    assert "read_table" not in output


def test_run_writes_parquet_output(spark, sample_dir, tmp_path):
    assert (
        cli.main(
            [
                "run",
                "media_type_gate",
                "--data",
                sample_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).columns == [
        "adapter",
        "media_type",
        "file_count",
        "admitted",
    ]


def test_load_reports_rejected_files_and_is_idempotent(spark, tmp_path, capsys):
    reports_dir = tmp_path / "reports"
    reports_dir.mkdir()
    (reports_dir / "good.json").write_text(
        '[{"risk": "low", "host": "db", "port": 5432}]'
    )
    (reports_dir / "bad.csv").write_text("host\ndb\n")
    for _ in range(2):
        assert (
            cli.main(
                [
                    "load",
                    str(reports_dir),
                    "--adapter",
                    "multi_format",
                    "--store",
                    str(tmp_path / "store"),
                ]
            )
            == 1
        )
        output = capsys.readouterr().out
        assert "1 accepted, 1 refused" in output
        assert "bad.csv: required columns are missing: risk" in output
    assert_rows(
        UploadStore(spark, str(tmp_path / "store"))
        .read(FINDINGS)
        .select("host", "port"),
        [("db", 5432)],
    )


def test_export_fails_when_no_reports_match(sample_dir, tmp_path):
    args = ["export-bounty", "--data", sample_dir, "--output", str(tmp_path / "out")]
    assert cli.main([*args, "no-such-program"]) == 1
    assert cli.main([*args, "--all-states", "--summaries-only"]) == 0
    assert list((tmp_path / "out").glob("*.csv"))
