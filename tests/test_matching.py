"""Tests for cross-tool finding matching against hand-labelled matches. The findings are synthetic."""

from __future__ import annotations

from collections import defaultdict

from riskloom.plans import matching
from tests.helpers import read_rows

FINDING_SCHEMA = """tool string, source_id string, record_no bigint, product string, host string, port bigint,
    cve string, name string, evidence string, risk string"""


def make_host_finding(tool, host, cve, name, risk="High"):
    return {"tool": tool, "host": host, "cve": cve, "name": name, "risk": risk}


def make_code_finding(tool, name, path, line, product="shop"):
    evidence = (
        f"Line {line} - 99 in file : {path}"
        if tool == "code_json"
        else f"File: {path}\r<br/>Line: {line}"
    )
    return {
        "tool": tool,
        "product": product,
        "name": name,
        "port": line,
        "evidence": evidence,
        "risk": "MEDIUM",
    }


def make_package_finding(tool, package, cve):
    return {
        "tool": tool,
        "product": "shop",
        "host": f"target of {tool}",
        "name": package,
        "cve": cve,
        "risk": "LOW",
    }


# Each inner list is an expected match group: findings for the same vulnerability on the same asset.
LABELLED = [
    [
        make_host_finding(
            "web", "https://shop.example:8443", None, "SQL Injection", "Critical"
        ),
        make_host_finding(
            "network", " Shop.Example ", "cve-2099-1000", "SQL injection"
        ),
        make_host_finding(
            "bounty", "*.shop.example", "#12", "SQL injection at /cart/7", "LOW"
        ),
        make_host_finding("agent", "10.0.0.1", "CVE-2099-1000", "Another wording"),
    ],
    *(
        [make_host_finding("network", host, "CVE-2099-1000", "SQL injection")]
        for host in (
            *(
                "db_01.example",
                "web_01.example",
                "müller.example",
                "möller.example",
                "10.0.0.2",
                "unknown",
                None,
            ),
            *(
                "http://alpha/index.html",
                "http://beta/index.html",
                "2001:db8::1",
                "2001:db8::2",
            ),
        )
    ),
    [make_host_finding("network", "db.example", "CVE-2099-3000", "Several flaws")],
    [make_host_finding("network", "db.example", "CVE-2099-3001", "Several flaws")],
    [
        make_host_finding("web", "db.example", None, "Several flaws"),
        make_host_finding("agent", "db.example", "", "several flaws"),
    ],
    *(
        [make_host_finding(tool, "shop.example", None, "Unknown Vulnerability")]
        for tool in ("network", "web")
    ),
    [
        make_code_finding("code_csv", "Path traversal in the uploader", "a.py", 7),
        make_code_finding("code_json", "rules.x.path-traversal", "a.py", 7),
    ],
    [make_code_finding("code_json", "rules.x.path-traversal", "a.py", 8)],
    [make_code_finding("code_json", "rules.x.path-traversal", "b.py", 7)],
    [
        make_code_finding(
            "code_json", "rules.x.path-traversal", "a.py", 7, product="blog"
        )
    ],
    [make_code_finding("code_json", "rules.x.open-redirect", "a.py", 7)],
    [
        make_package_finding("container_json", "libx", "CVE-2099-2000"),
        make_package_finding("dependency_json", "libx", "CVE-2099-2000"),
    ],
    [make_package_finding("dependency_json", "liby", "CVE-2099-2000")],
    [make_package_finding("dependency_json", "libx", "")],
]


def test_matches_equal_labelled_groups_despite_duplicate_findings(spark):
    findings = [
        {**finding, "source_id": str(group_id), "record_no": record_no}
        for group_id, group in enumerate(LABELLED)
        for record_no, finding in enumerate(group)
    ]
    info_finding = {
        **make_host_finding("web", "shop.example", None, "Banner", "Information"),
        "source_id": "x",
        "record_no": 1,
    }
    host_ips = [
        ("https://shop.example", "10.0.0.1"),
        ("https://shop.example", "10.0.0.2"),
        ("b.example", "10.0.0.2"),
    ]
    aliases = matching.build_address_aliases(
        spark.createDataFrame(host_ips, "host string, host_ip string")
    )
    input_df = spark.createDataFrame(
        [*findings, *findings[::2], info_finding], FINDING_SCHEMA
    )

    matches = defaultdict(list)
    for row in (
        matching.match_findings(input_df, aliases).orderBy("record_no").collect()
    ):
        matches[row.match_id].append(
            (int(row.source_id), row.record_no, row.finding_count, row.is_primary)
        )
    expected = [
        [(group_id, i, len(group), i == 0) for i in range(len(group))]
        for group_id, group in enumerate(LABELLED)
    ]
    for actual_rows, expected_rows in zip(
        sorted(matches.values()), expected, strict=True
    ):
        assert [row[:3] for row in actual_rows] == [row[:3] for row in expected_rows]
    assert expected[0] in matches.values()


def test_every_source_finding_appears_once_and_every_match_has_one_primary(
    spark, sample_dir
):
    findings = matching.cross_tool_finding_match(spark, sample_dir).toPandas()
    assert not findings.duplicated(list(matching.IDENTITY_COLUMNS)).any()
    expected_keys = {
        (str(row["scan_id"]), row["record_no"])
        for row in read_rows(sample_dir, "vuln_rows")
        if (row["risk"] or "").upper() in ("CRITICAL", "HIGH", "MEDIUM", "LOW")
    }
    network_findings = findings[findings.tool == "network_scan"]
    assert (
        set(zip(network_findings.source_id, network_findings.record_no))
        == expected_keys
    )

    matches = findings.groupby("match_id")
    assert (matches.is_primary.sum() == 1).all()
    assert (
        matches.tool.nunique() == matches.tool_count.max()
    ).all() and findings.tool_count.max() > 1
