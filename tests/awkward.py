"""Small synthetic tables that cover edge cases. Much of the data is deliberately malformed.

Values are sampled from small pools, so ties, duplicates and hot keys are common.
"""

from __future__ import annotations

import csv
import io
import json
from random import Random
from xml.sax.saxutils import escape

from riskloom.sources.tables import SCHEMAS
from tests.helpers import at

RISKS = [
    "Critical",
    "HIGH",
    "high",
    "Medium",
    "MEDIUM",
    "low",
    "LOW",
    "CRITICAL",
    "None",
    "High ",
    "Note",
    "",
    None,
]
STATUSES = [
    "PASSED",
    "FAILED",
    "WARNING",
    "failed",
    "Passed",
    "FAILED",
    "ERROR",
    "None",
    "",
    None,
]
HOT_HOST = "gateway.edge-shared.example"
HOSTS = [
    *[HOT_HOST] * 4,
    "a.example",
    "A.example",
    "10.0.0.1",
    " pad ",
    "é",
    "😀",
    "\uffee",
    "",
    None,
]
PORTS = [
    "443",
    "443",
    " 22 ",
    "+22",
    "0022",
    "-1",
    "70000",
    "443.0",
    "22\n",
    "\t22",
    "٤٤٣",
    "9" * 20,
    "n/a",
    "",
    None,
]
NAMES = [
    "Weak cipher",
    "Weak cipher",
    "weak cipher",
    "Open redirect",
    "😀 flood",
    "\uffee",
    "",
    None,
]
CVES = [
    *(f"CVE-2099-{n}" for n in range(1000, 1012)),
    " cve-2099-1000 ",
    "CVE-2099-1001\n",
    "CVE-99-1",
    "",
    None,
]
SCORES = ["7.5", "10", "0", "3.25", "11.5", "7,5", "N/A", ".5", "5.", "5\n", "", None]
VERSIONS = [
    "1.9.4",
    "1.10.0",
    "1.10",
    "1.010",
    "1.10.2-r2",
    "1.9.4, 2.0.1",
    f"1.{'9' * 25}",
    "latest",
    "",
    None,
]
TEXTS = [
    "plain",
    "two\nlines",
    "crlf\r\nline\r\n",
    "lone\rreturn",
    'say "hi", twice ""',
    '"',
    "back\\slash\\",
    '\\"',
    "  padded\u00a0",
    "<b>ü&amp;😀</b>",
    "#hash",
    "\u2028\x85",
    " \t\r\n",
    "",
    None,
]
AUDIT_TEXTS = [
    *["Root login: [PASSED]\n\nWhy.\nMore.\n\nActual Value:\nyes\n"] * 3,
    "Root login: [x]",
    "Two: [a]: [b] tail: [\n\nText Actual Value: inline\nActual Value: \u00a0\r\n\n \u00a0v\nActual Value:\nw\u2003",
    "Crlf\r: [x]\r\n\r\nText\r\nActual Value:\r\nv\r\n",
    "Early: [x]\nActual Value:\nv\nActual Value:\nw",
    ": []\n\n",
    "No tag\n\nActual Value:\n",
    "Open: [tag\n]\nbody",
    "",
    None,
]
EVIDENCE = [
    "File: a.py\nLine: 18\nCode: x\n---\nFile: b.py\nLine: 25\n---",
    " File:\t c d.py \t\r\nLine: x\n\tLine:  7b\r\n --- \r\nLine: 3\nFile:\nFile: late.py",
    f"Line:\n\u00a09\nFile: e.py\nLine: {'9' * 20}\n----\nFile: f.py\n---\n---\nFile: g.py\nLine: 0",
    "Code: File: no\rFile: no Line: 4",
    *(f"File: {name}.py\nLine: {line}" for name in "abhijk" for line in (1, 2)),
    "line: 5",
    None,
]
URLS = [
    "https://a.example:8443/x",
    "a.example/y?t=1:30",
    "HTTP://A.example",
    f"b:{'9' * 20}",
    "http://",
    "",
    None,
]
SCOPES = [
    *URLS,
    " https:\\/\\/c.example\\/ ",
    "*.a.example",
    "App für d.example (beta)",
    "htthttps://p://e.example",
]
NON_OBJECT_BODIES = [
    None,
    "",
    " \n",
    "[]",
    "7",
    '"text"',
    "null",
    '{"cut": "of',
    '{"a": 1} x',
    '{"a": 1}]',
    "{}, {}",
]

EXPORT_HEADERS = [
    "CVE",
    "Risk",
    "Host",
    "Port",
    "Name",
    "Description",
    "Solution",
    "Plugin Output",
    "VPR Score",
]
FIELDS = [
    "cve",
    "risk",
    "host",
    "port",
    "name",
    "description",
    "remediation",
    "evidence",
    "vpr_score",
]
VALUE_POOLS = [CVES, RISKS, HOSTS, PORTS, NAMES, TEXTS, TEXTS, TEXTS, SCORES]

BUILT_IN_ADAPTERS = {
    "vuln_csv": "VA",
    "compliance_csv": "Compliance",
    "container_json": "VA",
    "dependency_json": "SCA",
    "code_json": "SAST",
    "code_csv": "SAST",
    "web_xml": "DAST",
    "bounty_csv": "BugBounty",
    "benchmark_csv": "Compliance",
    "multi_format": "VA",
}
CUSTOM_HEADERS = {
    "risk": "Level",
    "host": "End-Point",
    "name": 'A "b", c',
    "description": "Is (x)",
    "remediation": "a.b",
}
MAPPED_ADAPTERS = {
    "mapped full/1": (
        "DAST",
        {
            **CUSTOM_HEADERS,
            "cve": "Id",
            "port": "Port",
            "evidence": "Is (x)",
            "vpr_score": "Pts",
        },
    ),
    "mapped_short": ("VA", {**CUSTOM_HEADERS, "name": None}),
    "mapped_policy": (
        "Compliance",
        {**CUSTOM_HEADERS, "port": "Port", "status": "State"},
    ),
}

# Value pools for each tool's CSV columns, keyed by header.
EXPORT_COLUMNS = dict(zip(EXPORT_HEADERS, VALUE_POOLS))
CSV_COLUMNS = {
    "vuln_csv": EXPORT_COLUMNS,
    "bounty_csv": EXPORT_COLUMNS,
    "code_csv": {**EXPORT_COLUMNS, "Plugin Output": EVIDENCE},
    "compliance_csv": {**EXPORT_COLUMNS, "Risk": STATUSES, "Description": AUDIT_TEXTS},
    "benchmark_csv": {
        "Benchmark": [
            "Base (a) (db01)",
            "Base (a) x",
            "(x))",
            "()",
            "Base (db\n01)",
            "Base (a)\n",
            None,
        ],
        "Rule Title": NAMES,
        "Result": ["Pass", "Fail", "Manual", "pass", None],
        "Severity": RISKS,
    },
    "multi_format": dict(zip([*FIELDS[:-1], "VPR-Score"], VALUE_POOLS)),
}
MAPPED_COLUMNS = dict(zip(CUSTOM_HEADERS.values(), [RISKS, HOSTS, NAMES, TEXTS, TEXTS]))
MAPPED_COLUMNS |= {"Id": CVES, "Port": PORTS, "Pts": SCORES, "State": STATUSES}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = EdgeCaseGenerator(seed)
    return {name: getattr(generator, name)() for name in SCHEMAS}


class EdgeCaseGenerator(Random):
    def draw(self, **pools) -> dict:
        return {name: self.choice(pool) for name, pool in pools.items()}

    def some(self, **pools) -> dict:
        """Sample one value per field, as `draw` does, then randomly omit some fields."""
        return {
            name: value
            for name, value in self.draw(**pools).items()
            if self.random() < 0.85
        }

    def mostly(self, value):
        return value if self.random() < 0.9 else None

    def several(self, factory) -> list | None:
        size = self.choice([None, 0, 1, 2, 4, 6, 8])
        return None if size is None else [factory() for _ in range(size)]

    def tool_samples(self) -> list[dict]:
        return [
            {"sample_id": row["upload_id"], "tool": row["adapter"], "body": row["body"]}
            for row in self.uploads()
        ]

    def tool_reports(self) -> list[dict]:
        """Generate nested JSON and XML reports, plus CSV, empty and malformed files.

        Field names come from a small set so that the mapping paths exercise every node type.
        """
        values = [
            "h",
            "MED",
            "Low",
            "High ",
            "info",
            "Pass",
            "FAILED",
            "manual",
            "https://a:1/x",
            " 22 ",
            "x\ny",
            "",
        ]

        def make_json_node(depth):
            if depth == 0 or self.random() < 0.2:
                return self.choice([*values, None, True, 443, 7.5])
            if self.random() < 0.35:
                return [make_json_node(depth - 1) for _ in range(self.randrange(4))]
            return {
                key: make_json_node(depth - 1)
                for key in self.sample(["a", "b", "c", "d/e", ""], 4)
            }

        def make_xml_element(tag, depth):
            children = [
                make_xml_element(self.choice("abc"), depth - 1)
                for _ in range(self.randrange(5) if depth else 0)
            ]
            attribute = self.choice(["", f' c="{self.choice(values)}"'])
            return f"<{tag}{attribute}>{self.choice(values)}{''.join(children)}</{tag}>"

        bodies = [
            *(
                json.dumps(
                    self.choice(
                        [
                            [make_json_node(4), make_json_node(3)],
                            {"a": make_json_node(5), "b": make_json_node(1)},
                        ]
                    )
                )
                for _ in range(120)
            ),
            *(make_xml_element("a", 3) for _ in range(80)),
            *(
                self.csv_file(dict.fromkeys(["a", "b", "a/b", "a/c"], values))
                for _ in range(30)
            ),
            *(None, "", "[", "{} junk", "<a>", '"cut', "[]", "<a/>"),
        ]
        return [
            {"file_id": n, "tool": f"tool-{self.randrange(31)}", "body": body}
            for n, body in enumerate(bodies)
        ]

    def tool_mappings(self) -> list[dict]:
        paths = [
            None,
            "",
            *"a b a/a a/b a/c a/@c a/b/c a/b/@c a/b/a/c a/d/e a/d/e/c /a".split(),
        ]

        def make_mapping(mapping_id):
            return {
                "mapping_id": mapping_id,
                "tool": f"tool-{mapping_id % 30}",
                "plugin_type": self.choice(
                    [*["VAPT", "Compliance"] * 5, "SBOM", "vapt"]
                ),
                "record_path": self.choice(["", "a", "a/b", "a/b", "a/b/a", "a/d/e"]),
                "source_paths": self.mostly(
                    self.draw(**dict.fromkeys([*FIELDS, "status"], paths))
                ),
            }

        return [make_mapping(mapping_id) for mapping_id in self.sample(range(45), 45)]

    def day(self):
        return at(
            days=self.randrange(0, 100, 7), seconds=self.choice([0, 0, -1, 86400])
        )

    def minute(self):
        return at(minutes=30 * self.randrange(60), microseconds=self.choice([0, 0, 1]))

    def redelivered(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 10) + rows[:1] * 20
        return self.sample(rows, len(rows))

    def records(self, count: int, **pools) -> list[dict]:
        rows = [
            {"scan_id": self.randrange(42), "record_no": i, **self.draw(**pools)}
            for i in range(count)
        ]
        return self.redelivered(rows)

    def adapters(self):
        configs = {
            **{name: (category, None) for name, category in BUILT_IN_ADAPTERS.items()},
            **MAPPED_ADAPTERS,
        }
        return [
            {
                "adapter": name,
                "plugin_type": "Compliance" if category == "Compliance" else "VAPT",
                "category": category,
                "source_headers": headers,
            }
            for name, (category, headers) in configs.items()
        ]

    def scans(self):
        def make_scan(scan_id):
            schedule = self.draw(
                site="xxyz",
                scan_kind="vw",
                cadence=["daily", "weekly", "monthly", "Daily", None],
            )
            return {
                "scan_id": scan_id,
                "scanned_at": self.day(),
                "received_at": self.day(),
                **schedule,
            }

        return [
            *map(make_scan, range(40)),
            {**make_scan(99), "scanned_at": at(days=105)},
        ]

    def vuln_rows(self):
        pools = dict(
            zip([*FIELDS[:6], "solution", "plugin_output", "vpr_score"], VALUE_POOLS)
        )
        pools["host"] = [*HOSTS * 10, *(f"seldom{i}.example" for i in range(30))]
        return self.records(
            1500, check_id=[*map(str, range(400)), *[None] * 40], cvss=SCORES, **pools
        )

    def audit_rows(self):
        return self.records(
            900,
            host=HOSTS,
            port=PORTS,
            risk=STATUSES,
            description=AUDIT_TEXTS,
            solution=TEXTS,
        )

    def web_rows(self):
        text_pools = {
            f"{prefix}_{suffix}": TEXTS
            for prefix in ("issue", "remediation")
            for suffix in ("background", "detail")
        }
        hosts = [*SCOPES, *(f"https://w{n}.example" for n in range(90))]
        host_ips = [None, "", *(f"10.1.0.{n}" for n in range(90))]
        return self.records(
            120,
            name=NAMES,
            severity=RISKS,
            host=hosts,
            host_ip=host_ips,
            request=TEXTS,
            **text_pools,
        )

    def package_reports(self):
        def make_vulnerability():
            fields = self.draw(
                vulnerability_id=CVES[9:],
                pkg_name=NAMES,
                fixed_version=VERSIONS,
                severity=RISKS,
            )
            return self.mostly(fields | self.draw(title=NAMES, description=TEXTS))

        def make_result():
            return self.mostly(
                {
                    "target": self.choice(HOSTS),
                    "vulnerabilities": self.several(make_vulnerability),
                }
            )

        def make_report(report_id):
            timestamps = {"scanned_at": self.day(), "received_at": self.day()}
            metadata = self.draw(product="ppppqrst", category="AB")
            return {
                "report_id": report_id,
                "results": self.several(make_result),
                **timestamps,
                **metadata,
            }

        return self.redelivered([make_report(report_id) for report_id in range(70)])

    def exemptions(self):
        def make_exemption(exemption_id):
            validity_period = {
                "valid_from": self.day(),
                "valid_until": self.choice([None, self.day(), self.day()]),
            }
            scope = self.draw(
                product="ppq",
                vulnerability_id=CVES[9:-1],
                pkg_name=[None, None, *NAMES],
            )
            return {"exemption_id": exemption_id, **scope, **validity_period}

        return [make_exemption(exemption_id) for exemption_id in range(50)]

    def feed_lines(self):
        severities = [
            "c",
            "C",
            "Critical",
            "h",
            "MED",
            "low",
            " h",
            "info",
            "Informational",
            "note",
            "",
            None,
        ]
        descriptions = [
            "N: d\nEvidence: e\nx",
            "N: d Evidence:\n\u00a0 e\r\n",
            "no colon\nlater: Evidence:",
            ":",
            "",
            None,
        ]

        def make_payload():
            data = self.some(
                cve=CVES, score=SCORES, fix=[self.some(advice=TEXTS), "text", None]
            )
            scan_types = [
                "vulnerability",
                "vulnerability",
                "compliance",
                "Compliance",
                None,
            ]
            message = self.some(
                scan_type=scan_types,
                severity=severities,
                url=URLS,
                description=descriptions,
                data=[data, data, 5],
            )
            return (
                json.dumps(message)
                if self.random() < 0.85
                else self.choice(NON_OBJECT_BODIES)
            )

        def make_line(line_id):
            timestamps = {"emitted_at": self.minute(), "received_at": self.minute()}
            return {
                "line_id": line_id,
                "agent": self.choice("aaabcde"),
                "payload": make_payload(),
                **timestamps,
            }

        return self.redelivered([make_line(line_id) for line_id in range(300)])

    def bounty_report(self) -> dict:
        states = ["accepted", "Accepted", "ACCEPTED", "closed", "", None]
        severities = ["c", " High\u00a0", "M", "low", "med", "info", "", None]
        descriptions = [*TEXTS, '\0"\0', "😀\n" * 900, "x" * 5000]
        return self.some(
            id=[*range(25), 0, "", None],
            local_id=["#1", "#2", "7", "", None],
            title=TEXTS,
            scope=SCOPES,
            criticity=severities,
            cvss=[self.some(criticity=severities), 7.5],
            description=descriptions,
            description_html=descriptions,
            remediation_link=TEXTS[-4:],
            bug_type=[self.some(remediation_link=TEXTS), "xss"],
            workflow_state=states,
            status=[self.some(workflow_state=states), "accepted"],
            workflow=[self.some(state=states)],
            ask_for_fix_verification_status=["PENDING"] * 6 + ["pending", None],
        )

    def answer(self, payload) -> str | None:
        return (
            json.dumps(payload)
            if self.random() < 0.85
            else self.choice([*NON_OBJECT_BODIES, "{}", "{ }"])
        )

    def bounty_pages(self):
        def make_page(request_id):
            items = self.several(lambda: self.mostly(self.bounty_report()))
            body = self.answer(
                self.some(
                    items=[items],
                    pagination=[self.some(total=[0, 5, 12, 40, 40, 40, None])],
                )
            )
            page_key = self.draw(
                program_slug="aaaabcdefghijklm",
                page_offset=[0, 0, 0, 100, 100, 200, 300, 50, -100],
            )
            return {
                "request_id": request_id,
                "fetched_at": self.minute(),
                "body": body,
                **page_key,
            }

        return [make_page(request_id) for request_id in range(150)]

    def bounty_details(self):
        def make_detail(fetch_id):
            request = {
                "report_key": self.choice([*map(str, range(20)), "#1", ""]),
                "fetched_at": self.minute(),
            }
            return {
                "fetch_id": fetch_id,
                "body": self.answer(self.bounty_report()),
                **request,
            }

        return [make_detail(fetch_id) for fetch_id in range(90)]

    def uploads(self):
        def make_upload(upload_id):
            adapter = self.choice(
                [*BUILT_IN_ADAPTERS, *MAPPED_ADAPTERS, "unheard_of", "mapped_findings"]
            )
            media_types, body = self.report_file(adapter)
            if self.random() < 0.15:
                body = self.choice(
                    [
                        body[: len(body) // 2].rstrip("\r"),
                        body + " junk",
                        "\u00a0\n",
                        *NON_OBJECT_BODIES[:7],
                    ]
                )
            media_type = self.choice(
                self.mostly(media_types)
                or ["TEXT/CSV", "csv", "json", "text/xml", None]
            )
            file_fields = {
                "file_name": "report",
                "media_type": media_type,
                "body": body,
                "received_at": self.day(),
            }
            return {
                "upload_id": upload_id,
                "adapter": adapter,
                "product": self.choice("ppq"),
                **file_fields,
            }

        return [make_upload(upload_id) for upload_id in range(500)]

    def report_file(self, adapter: str) -> tuple[list[str], str]:
        if adapter == "web_xml":
            return ["text/xml", "XML", "Application/X-Xml"], self.xml_file()
        if adapter.endswith("_json") or (
            adapter == "multi_format" and self.random() < 0.6
        ):
            json_options = self.draw(indent=[None, 1], ensure_ascii=[True, False])
            return ["application/json", "json"], json.dumps(
                self.json_report(adapter), **json_options
            )
        return ["text/csv"], self.csv_file(CSV_COLUMNS.get(adapter, MAPPED_COLUMNS))

    def csv_file(self, pools: dict[str, list]) -> str:
        columns = self.sample(list(pools.items()), len(pools) - (self.random() < 0.15))
        extra_headers = self.choice(
            [[], ["Extra"], ["", columns[0][0], "extra", "Extra"]]
        )
        columns += [(name, TEXTS) for name in extra_headers]
        format_header = self.choice([str] * 7 + [str.upper, " {}\u00a0".format])
        rows = [[format_header(name) for name, _ in columns]]
        for record in (
            self.several(lambda: [self.choice(pool) for _, pool in columns]) or []
        ):
            rows += self.choice(
                [[record]] * 5
                + [[record[:3]], [[*record, "surplus"]], [[], record, record], [[None]]]
            )
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_terminator = self.choice(["\n", "\r\n"])
        lines = []
        for row in rows:
            buffer = io.StringIO()
            csv.writer(buffer, quoting=quoting).writerow(row)
            lines.append(buffer.getvalue().removesuffix("\r\n"))
        return (
            self.choice(["", "", "\ufeff", "\n"])
            + line_terminator.join(lines)
            + self.choice([line_terminator, line_terminator * 2])
        )

    def json_report(self, adapter: str):
        def make_generic_finding():
            return self.some(
                **{**dict(zip(FIELDS, VALUE_POOLS)), "port": [*PORTS, 80, 10**20]}
            )

        def make_code_finding():
            bounds = {
                bound: [self.some(line=[1, 2, 70000, 0, -3, None]), None]
                for bound in ("start", "end")
            }
            extra = [self.some(message=TEXTS, fix=TEXTS), "x"]
            return self.some(
                check_id=NAMES, path=["a.py", "b\n.py", "", None], extra=extra, **bounds
            )

        def make_vulnerability():
            location = self.some(
                image=HOSTS, dependency=[{"package": self.some(name=NAMES)}, None, "x"]
            )
            fields = (
                self.some(
                    VulnerabilityID=CVES[-4:],
                    id=CVES[-3:],
                    cve=CVES,
                    Severity=RISKS,
                    severity=RISKS,
                )
                | self.some(
                    PkgName=NAMES[-3:],
                    name=NAMES[-3:],
                    message=NAMES[-3:],
                    location=[location],
                )
                | self.some(Title=TEXTS, Description=TEXTS[-4:], description=TEXTS)
                | self.some(
                    FixedVersion=["1.2\n", "", None],
                    solution=["No solution provided", *TEXTS[-3:]],
                )
            )
            return self.mostly(fields) or self.choice([None, "text"])

        if adapter == "multi_format":
            return self.choice(
                [
                    self.several(make_generic_finding),
                    {"items": self.several(make_generic_finding)},
                    {"items": {}},
                    {"entries": []},
                ]
            )
        if adapter == "code_json":
            return self.some(results=[self.several(make_code_finding)])
        targets = self.several(
            lambda: self.mostly(
                self.some(
                    Target=HOSTS, Vulnerabilities=[self.several(make_vulnerability)]
                )
            )
        )
        modern_report = {"Results": targets}
        legacy_report = {"vulnerabilities": self.several(make_vulnerability)}
        return self.choice(
            [
                modern_report,
                modern_report,
                legacy_report,
                {**modern_report, **legacy_report},
                {"results": []},
            ]
        )

    def xml_file(self) -> str:
        def make_element(tag, text, attributes=""):
            if text is None:
                return ""
            escaped = escape(text)
            content = self.choice(
                [
                    escaped,
                    f"<![CDATA[{text}]]>",
                    f"{escaped}<b>child</b>tail",
                    f"<!--c-->{escaped}",
                ]
            )
            return f"<{tag}{attributes}>{content}</{tag}>"

        def make_issue():
            text_pools = {
                prefix + suffix: TEXTS
                for prefix in ("issue", "remediation")
                for suffix in ("Background", "Detail")
            }
            children = [
                make_element(*item)
                for item in self.draw(severity=RISKS, name=NAMES, **text_pools).items()
            ]
            children.append(
                make_element(
                    "host", self.choice(HOSTS[-4:]), self.choice(["", ' ip="10.0.0.9"'])
                )
            )
            for _ in range(self.randrange(3)):
                children.append(
                    f"<requestresponse>{make_element('request', self.choice(TEXTS))}</requestresponse>"
                )
            return f"<issue>{''.join(children)}{self.choice(['', '<name>second</name>'])}</issue>"

        doctype = "<!DOCTYPE issues [<!ELEMENT issues ANY>]>"
        prolog = self.choice(["", '<?xml version="1.0" encoding="UTF-8"?>\n', doctype])
        return f"{prolog}<issues>{''.join(self.several(make_issue) or [])}<old>{make_issue()}</old></issues>"
