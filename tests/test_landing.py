"""Tests for loading report folders and JSON reports of any size. Reports are synthetic, some deliberately malformed."""

from __future__ import annotations

import json

import pytest

from riskloom.adapters import CONTAINER_JSON, WEB_XML
from riskloom.ingest.core import Ingest, RejectedFileError
from riskloom.ingest.landing import (
    get_file_stats,
    load_landing_folder,
    load_report_folder,
)
from riskloom.ingest.store import QUARANTINE, REJECTS, UploadStore
from riskloom.sources.files import files_as_uploads
from riskloom.sources.tables import read_table
from tests.helpers import assert_rows

HEADER = "CVE,Risk,Host,Port,Name,Description,Solution,Plugin Output,VPR Score\n"
ENTRY = json.dumps(
    {
        "VulnerabilityID": "CVE-2099-1000",
        "Severity": "HIGH",
        "Description": "d" * 10_000,
    }
)
MALFORMED_RESULTS = '"Results": [{"Vulnerabilities": "n/a"}, '
DEEPLY_NESTED_JSON = '[{"a":' * 20_000 + '"]"' + "}]" * 20_000


def modern(num_entries: int, unread: str = "0") -> str:
    entries_json = ",".join([ENTRY] * num_entries)
    return f'{{"Unread": {unread}, "Results": [{{"Target": "image", "Vulnerabilities": [{entries_json}]}}]}}'


@pytest.fixture
def landing(spark, tmp_path, sample_dir):
    files = {
        "a scan.csv": (
            "vuln_csv",
            f"{HEADER},High,db,22,Old,,,,\n,Low,db,22,Older,,,,\n",
        ),
        "audit.csv": (
            "compliance_csv",
            f"{HEADER},FAILED,db,,x,Root login: [FAILED],,,\n",
        ),
        "crashed 100%.csv": ("vuln_csv", ""),
    }
    for name, (_, body) in files.items():
        (tmp_path / name).write_text(body)
    rows = [
        (name, i, adapter, "shop", "text/csv")
        for i, (name, (adapter, _)) in enumerate(files.items())
    ]
    manifest = spark.createDataFrame(
        rows, ["relative_path", "upload_id", "adapter", "product", "media_type"]
    )
    return str(tmp_path), manifest, read_table(spark, sample_dir, "adapters")


def test_landing_load_records_each_file_exactly_once(spark, tmp_path, landing):
    (tmp_path / "stray.txt").write_text("?")
    store = UploadStore(spark)
    expected = [
        ("vuln_csv", (tmp_path / "a scan.csv").stat().st_size, "accepted", 2, 0),
        ("compliance_csv", (tmp_path / "audit.csv").stat().st_size, "accepted", 0, 1),
        ("vuln_csv", 0, "broken", 0, 0),
        (None, 1, "unknown_adapter", 0, 0),
    ]
    for _ in range(2):
        assert_rows(load_landing_folder(store, *landing).drop("upload_id"), expected)
    assert (
        store.read(QUARANTINE).where("upload_id = 2").first().file_name
        == f"file:{tmp_path}/crashed 100%.csv"
    )


def test_strict_load_raises_on_empty_file_and_stores_nothing(spark, landing):
    store = UploadStore(spark)
    with pytest.raises(RejectedFileError, match="crashed 100%.csv: the file is blank"):
        load_landing_folder(store, *landing, strict=True)
    assert store.verdicts().isEmpty()


def test_hidden_missing_and_same_named_files_get_separate_verdicts(
    spark, tmp_path, sample_dir
):
    bodies = {
        "a/scan.json": modern(2),
        "b/scan.json": "",
        "_nightly.json": modern(1),
        ".x/.x.json": "",
        "gone": None,
    }
    for name in list(bodies)[:-1]:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(bodies[name])
    rows = [
        (name, upload_id, "container_json", "shop", "json")
        for upload_id, name in enumerate(bodies)
    ]
    manifest = spark.createDataFrame(
        rows, ["relative_path", "upload_id", "adapter", "product", "media_type"]
    )
    store = UploadStore(spark)
    catalog = read_table(spark, sample_dir, "adapters")
    with pytest.raises(RejectedFileError, match="gone: .* has not landed"):
        load_landing_folder(store, str(tmp_path), manifest, catalog, strict=True)
    expected = [
        (0, len(modern(2)), "accepted", 2),
        (1, 0, "broken", 0),
        (2, len(modern(1)), "accepted", 1),
        (3, 0, "broken", 0),
        (4, None, "absent", 0),
    ]
    assert_rows(
        load_landing_folder(store, str(tmp_path), manifest, catalog).drop(
            "adapter", "stored_checks"
        ),
        expected,
    )


def test_loads_reports_regardless_of_size_string_length_or_nesting_depth(
    spark, tmp_path
):
    reports = {
        "large.json": modern(14_000).replace('"Results": [', MALFORMED_RESULTS),
        "long.json": modern(2, unread=f'"{"s" * 21_000_000}"'),
        "deep.json": modern(3, unread="[" * 1_100 + "]" * 1_100),
        "deeper.json": modern(4, unread=f'{{"{"k" * 60_000}": {DEEPLY_NESTED_JSON}}}'),
    }
    assert len(reports["large.json"]) > 128 * 1024**2
    for name, body in reports.items():
        (tmp_path / name).write_text(body)
    stats = load_report_folder(UploadStore(spark), str(tmp_path), CONTAINER_JSON).drop(
        "upload_id", "file_name"
    )
    assert_rows(
        stats,
        [
            ("accepted", count, count, count, 1, 10_000 * count)
            for count in (14_000, 2, 3, 4)
        ],
    )


def test_explicit_schema_gives_same_verdicts_as_full_json_parse(spark):
    results = '"Results": [{"Vulnerabilities": [{"Severity": "LOW"}]}]'
    cases = {
        "{} junk": ("broken", None, 0),
        f"{{{results}}} junk": ("broken", None, 0),
        f"{{{results}}}, {{}}": ("broken", None, 0),
        f"{{{results},}}": ("broken", None, 0),
        f'{{"a": nope, {results}}}': ("broken", None, 0),
        "{'Results': []}": ("broken", None, 0),
        "{,}": ("broken", None, 0),
        " { } ": ("unknown_layout", None, 0),
        "null": ("unknown_layout", None, 0),
        f'{{"vulnerabilities": null, {results}}}': ("accepted", "legacy", 0),
        f'{{"vulnerabilities": 5, {results}}}': ("accepted", "legacy", 0),
        f'\n{{"_seal": 1, "Results": null, {results}}}\n': ("accepted", "modern", 1),
        '{"Results": ["x", null, {"Vulnerabilities": {}}, {"Vulnerabilities": [null, {}]}]}': (
            "accepted",
            "modern",
            2,
        ),
        '{"Results": "[{\\"Vulnerabilities\\": [{}]}]"}': ("accepted", "modern", 0),
        f'{{"Results": [{{"x": {DEEPLY_NESTED_JSON}, "Vulnerabilities": [{{"y": {DEEPLY_NESTED_JSON}}}, {DEEPLY_NESTED_JSON}]}}]}}': (
            "accepted",
            "modern",
            2,
        ),
        f'{{"Results": [{{"Vulnerabilities": [{{"{"é" * 60_000}": 1}}]}}]}}': (
            "accepted",
            "modern",
            1,
        ),
        f'{{"x": {DEEPLY_NESTED_JSON.replace("}]", "]]", 1)}, {results}}}': (
            "broken",
            None,
            0,
        ),
        f'{{"{"k" * 60_000}\\x": 1, {results}}}': ("broken", None, 0),
        f'{{"x": {DEEPLY_NESTED_JSON}, {results}}} junk': ("broken", None, 0),
        f'{{"x": {DEEPLY_NESTED_JSON}}}, "end": true': ("broken", None, 0),
    }
    rows = [
        (upload_id, "container_json", "json", body)
        for upload_id, body in enumerate(cases)
    ]
    parsed = Ingest([CONTAINER_JSON]).split(
        spark.createDataFrame(rows, ["upload_id", "adapter", "media_type", "body"])
    )
    verdicts = parsed.groupBy("upload_id", "verdict", "layout").max("record_no")
    assert_rows(
        verdicts,
        [(upload_id, *expected) for upload_id, expected in enumerate(cases.values())],
    )


def test_malformed_value_in_large_upload_does_not_affect_other_records(spark, tmp_path):
    (tmp_path / "large.json").write_text(
        modern(14_000).replace('"Results": [', MALFORMED_RESULTS)
    )
    ingested = Ingest([CONTAINER_JSON]).run(
        files_as_uploads(spark, str(tmp_path), CONTAINER_JSON.name)
    )
    assert_rows(
        ingested.groupBy("table").count(), [("receipts", 1), ("findings", 14_000)]
    )


def test_oversized_record_is_reported_as_too_large_not_broken(spark, tmp_path):
    (tmp_path / "huge.json").write_text(
        modern(1).replace("d" * 10_000, "d" * 129 * 1024**2)
    )
    screened = Ingest([CONTAINER_JSON]).screen(
        files_as_uploads(spark, str(tmp_path), CONTAINER_JSON.name)
    )
    assert_rows(screened.select("verdict"), [("too_large",)])


def test_quarantined_files_can_be_retried(spark, tmp_path):
    for name, body in {
        "good.json": modern(2),
        "cut.json": modern(2)[:-1],
        "unread.txt": "?",
    }.items():
        (tmp_path / name).write_text(body)
    store = UploadStore(spark)
    store.load(
        files_as_uploads(spark, str(tmp_path), CONTAINER_JSON.name), Ingest([WEB_XML])
    )
    store.retry(Ingest([CONTAINER_JSON]), ["unknown_adapter"])
    store.retry(Ingest([CONTAINER_JSON]), ["broken"])
    stats = get_file_stats(store).select("verdict", "stored_findings")
    assert_rows(stats, [("accepted", 2), ("broken", 0), ("media_type", 0)])


def test_rejected_issue_preserves_full_xml_element(spark, tmp_path):
    nested = f"{'<a>' * 5_000}<b/>{'</a>' * 5_000}"
    issue = f"<issue><type>7</type><path>/cärt</path>{nested}<severity>Information</severity></issue>"
    (tmp_path / "web.xml").write_text(
        f"<issues>{issue}\n<issue><severity>High</severity></issue></issues>"
    )
    store = UploadStore(spark)
    assert_rows(
        load_report_folder(store, str(tmp_path), WEB_XML).select(
            "records_in", "stored_findings"
        ),
        [(2, 1)],
    )
    assert_rows(store.read(REJECTS).select("content"), [(issue,)])
