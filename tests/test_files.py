"""Test reading report files from disk. All reports are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import SparkRuntimeException

from riskloom.adapters import (
    BOUNTY_CSV,
    CODE_CSV,
    CODE_JSON,
    COMPLIANCE_CSV,
    CONTAINER_JSON,
    VULN_CSV,
    WEB_XML,
)
from riskloom.adapters.spec import Adapter, XmlReader
from riskloom.ingest.core import Ingest
from riskloom.ingest.files import read_csv_export, read_json_lines, read_reports
from riskloom.operators.conform import ConformRules
from riskloom.schemas import CHECK, FINDING, SchemaError
from riskloom.sources.files import files_as_uploads
from tests.helpers import assert_rows

HEADER = "CVE,Risk,Host,Port,Name,Description,Solution,Plugin Output,VPR Score\n"


@pytest.fixture
def report(tmp_path):
    def write_report(name, content):
        (tmp_path / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
        return str(tmp_path / name)

    return write_report


def test_reads_network_export(spark, report):
    path = report(
        "scan.csv",
        HEADER
        + ',High,db,65535,"A ""b"" <i>","one\ntwo",,,7.5\n,None,db,22,Banner,,,,\n',
    )
    expected = (
        "",
        "HIGH",
        "db",
        65535,
        'A "b" <i>',
        "one <br/> two",
        "No remediation available",
        "",
        "7.5",
    )
    assert_rows(read_reports(spark, path, VULN_CSV), [expected])


def test_reads_compliance_export(spark, report):
    path = report(
        "audit.csv",
        HEADER
        + ',failed,db,,x,"Root login: [FAILED]\n\nWhy.\nActual Value:\nyes",Set it,,\n',
    )
    expected = (None, "db", 0, "Root login", "Why.<br/>", "Set it", "yes", "FAILED")
    assert_rows(read_reports(spark, path, COMPLIANCE_CSV), [expected])


def test_report_without_findings_preserves_schema(spark, report):
    findings_df = read_reports(spark, report("clean.json", '{"errors": []}'), CODE_JSON)
    assert findings_df.isEmpty()
    assert dict(findings_df.dtypes) == FINDING.columns


@pytest.mark.parametrize(
    ("adapter", "name", "content", "message"),
    [
        (VULN_CSV, "scan.json", "{}", "does not admit the media type"),
        (
            BOUNTY_CSV,
            "export.csv",
            "CVE,Risk,Host,Port,Name,Description\n",
            "solution, plugin_output, vpr_score",
        ),
        (CONTAINER_JSON, "image.json", '{"results": []}', "no layout"),
        (WEB_XML, "web.xml", "<issues></issues> trailing", "not well-formed"),
        (
            WEB_XML,
            "web.xml",
            '<!DOCTYPE r [<!ENTITY e SYSTEM "file:///etc/hostname">]><r>&e;</r>',
            "not well-formed",
        ),
        (CONTAINER_JSON, "crashed.json", "", "blank"),
        (
            VULN_CSV,
            "latin.csv",
            HEADER.encode() + b",High,h\xf6st\n",
            "not well-formed",
        ),
    ],
)
def test_strict_read_raises_on_rejected_file(
    spark, report, adapter, name, content, message
):
    with pytest.raises(SparkRuntimeException, match=f"{name}: .*{message}"):
        read_reports(spark, report(name, content), adapter).collect()


def test_large_files_and_fields_are_not_truncated(spark, report):
    large_field = 'quote "" comma , line\n' * 100_000
    csv_path = report(
        "large.csv",
        HEADER
        + ",LOW,h,1,n,d,s,e,1\n" * 50_000
        + f',LOW,h,1,n,d,s,"{large_field}",1\n',
    )
    findings_df = read_reports(spark, csv_path, BOUNTY_CSV)
    assert_rows(
        findings_df.selectExpr("count(*)", "max(length(evidence))"),
        [(50_001, 2_500_000)],
    )

    entries = [{"VulnerabilityID": str(i), "Severity": "LOW"} for i in range(50_000)]
    json_path = report(
        "large.json", json.dumps({"Results": [{"Vulnerabilities": entries}]})
    )
    assert (
        read_reports(spark, json_path, CONTAINER_JSON).select("cve").distinct().count()
        == 50_000
    )


def test_streamed_csv_matches_whole_file_reader(spark, report):
    header = " Risk ,CVE,Host,Name,Description,Solution,Plugin Output,VPR Score\n"
    path = report(
        "code.csv", header + 'high,,app,n,d,s,"File: a\nLine: 18",\nNote,,app,n,d,s,,\n'
    )
    records_df = read_csv_export(spark, path, CODE_CSV)
    assert_rows(
        records_df.select("port", "vpr_score", "reason"),
        [(18, "0", None), (0, "0", "informational")],
    )
    assert_rows(
        records_df.where("reason IS NULL").drop("label", "reason"),
        read_reports(spark, path, CODE_CSV).collect(),
    )
    with pytest.raises(SchemaError, match="risk, port"):
        read_csv_export(spark, path, VULN_CSV)


def test_reads_json_lines(spark, report):
    path = report(
        "feed.ndjson",
        '{"level": "High", "at": {"host": "db", "port": 5432}}\n\n[1]\n{"level": "info"}\n',
    )
    records_df = read_json_lines(
        spark,
        path,
        {"risk": "level", "host": "at.host", "port": "at.port"},
        ConformRules(FINDING),
    )
    expected = [
        ("db", 5432, None),
        ("unknown", 0, "unreadable"),
        ("unknown", 0, "informational"),
    ]
    assert_rows(records_df.select("host", "port", "reason"), expected)


def test_custom_adapter_runs_alongside_builtin_adapters(spark, report):
    reader = XmlReader("rule", {"name": ("title",), "status": ("result/@state",)})
    custom_adapter = Adapter(
        "policy_xml",
        "Compliance",
        (reader,),
        ConformRules(CHECK, defaults={"host": "fleet"}),
    )
    custom_path = report(
        "own.xml",
        '<audit><rule><title>Lockout</title><result state="passed"/></rule></audit>',
    )
    issue = "<issue><name>&n;</name><severity>Low</severity></issue>"
    web_path = report(
        "web.xml", f'<!DOCTYPE issues [<!ENTITY n "XSS">]><issues>{issue}</issues>'
    )
    uploads_df = files_as_uploads(spark, custom_path, custom_adapter.name).union(
        files_as_uploads(spark, web_path, WEB_XML.name)
    )
    records_df = (
        Ingest([custom_adapter, WEB_XML, VULN_CSV])
        .run(uploads_df)
        .where("record_no > 0")
    )
    expected = [
        ("checks", "fleet", "Lockout", None, "PASSED"),
        ("findings", "", "XSS", "LOW", None),
    ]
    assert_rows(records_df.select("table", "host", "name", "risk", "status"), expected)
