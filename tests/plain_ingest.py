"""Pure-Python reference implementation of the ingest rules, applied per file to validate the Spark output."""

from __future__ import annotations

import csv
import io
import json
import re
from dataclasses import dataclass, field
from functools import cache
from xml.etree import ElementTree

from tests.helpers import read_rows

csv.field_size_limit(2**31 - 1)

RISKS = ("CRITICAL", "HIGH", "MEDIUM", "LOW")
STATUSES = ("PASSED", "FAILED", "WARNING")
FINDING_FIELDS = (
    "cve",
    "risk",
    "host",
    "port",
    "name",
    "description",
    "remediation",
    "evidence",
    "vpr_score",
)
CHECK_FIELDS = (
    "risk",
    "host",
    "port",
    "name",
    "description",
    "remediation",
    "evidence",
    "status",
)
EXPORT_HEADERS = (
    "cve",
    "risk",
    "host",
    "port",
    "name",
    "description",
    "solution",
    "plugin_output",
    "vpr_score",
)
DEFAULTS = {
    "cve": "",
    "host": "unknown",
    "name": "Unknown Vulnerability",
    "description": "No description available",
    "remediation": "No remediation available",
    "evidence": "",
    "vpr_score": "",
}


class UploadRejectedError(Exception):
    pass


@dataclass
class LoadResult:
    upload_id: int
    adapter: str
    product: str
    received_at: object
    category: str | None
    verdict: str = "accepted"
    layout: str | None = None
    findings: list[tuple] = field(default_factory=list)
    checks: list[tuple] = field(default_factory=list)
    kept: list[dict] = field(default_factory=list)
    dropped_labels: list[str | None] = field(default_factory=list)


@cache
def load_all(data_dir: str) -> list[LoadResult]:
    catalog = {entry["adapter"]: entry for entry in read_rows(data_dir, "adapters")}
    return [
        load(upload, catalog.get(upload["adapter"]))
        for upload in read_rows(data_dir, "uploads")
    ]


def load(upload: dict, entry: dict | None) -> LoadResult:
    adapter = upload["adapter"]
    result = LoadResult(
        upload["upload_id"],
        adapter,
        upload["product"],
        upload["received_at"],
        entry and entry["category"],
    )
    try:
        if entry is None:
            raise UploadRejectedError("unknown_adapter")
        result.layout, records = get_reader(adapter, upload["media_type"] or "")(
            upload["body"] or "", entry
        )
    except UploadRejectedError as error:
        result.verdict = str(error)
        return result
    is_check = entry["plugin_type"] == "Compliance"
    for record in records:
        label = record.get("status" if is_check else "risk")
        normalized_label = normalize_label(label, entry)
        if normalized_label not in (STATUSES if is_check else RISKS):
            result.dropped_labels.append(label or None)
            continue
        row = clean_record(record, adapter)
        result.kept.append(record)
        if is_check:
            row.update(
                status=normalized_label,
                risk=record.get("risk") and record["risk"].upper(),
            )
            result.checks.append(tuple(row[name] for name in CHECK_FIELDS))
        else:
            result.findings.append(
                tuple(
                    {**row, "risk": normalized_label}[name] for name in FINDING_FIELDS
                )
            )
    return result


def get_reader(adapter: str, media_type: str):
    if adapter == "web_xml":
        readers = dict.fromkeys(
            ["xml", "application/xml", "text/xml", "application/x-xml"], xml_records
        )
        media_type = media_type.lower()
    else:
        readers = {} if adapter.endswith("_json") else {"text/csv": csv_records}
    if adapter in ("code_csv", "bounty_csv"):
        readers["csv"] = csv_records
    if adapter.endswith("_json") or adapter == "multi_format":
        readers.update({"json": json_records, "application/json": json_records})
    if media_type not in readers:
        raise UploadRejectedError("media_type")
    return readers[media_type]


def normalize_label(label: str | None, entry: dict) -> str | None:
    if entry["adapter"] == "bounty_csv":
        return label
    if entry["adapter"] == "benchmark_csv":
        return {"Pass": "PASSED", "Fail": "FAILED", "Manual": "WARNING"}.get(label)
    if label is None:
        return "MEDIUM" if entry["source_headers"] else None
    return label.upper()


def parse_bigint(text: str | None) -> int:
    number = int(text) if re.fullmatch(r" *[+-]?[0-9]+ *", text or "") else 0
    return number if -(2**63) <= number < 2**63 else 0


def clean_record(record: dict, adapter: str) -> dict:
    defaults = DEFAULTS | {
        "bounty_csv": {"cve": "UNKNOWN"},
        "code_csv": {"vpr_score": "0"},
    }.get(adapter, {})
    row = {
        name: default if record.get(name) is None else record[name]
        for name, default in defaults.items()
    }
    for name in ("description", "remediation", "evidence"):
        row[name] = row[name].replace(
            "\n", " <br/> " if adapter == "vuln_csv" else "<br/>"
        )
    return {**row, "port": parse_bigint(record.get("port"))}


def parse_csv_rows(body: str | None) -> list[list[str]] | None:
    text = (body or "").removeprefix("\ufeff")
    if not text.strip() or text.count('"') % 2:
        return None
    return [row for row in csv.reader(io.StringIO(text, newline="")) if row]


def normalize_header(header: str, adapter: str) -> str:
    if adapter not in ("vuln_csv", "bounty_csv", "code_csv", "multi_format"):
        return header
    header = (
        (header.strip() if adapter == "code_csv" else header).lower().replace(" ", "_")
    )
    return header.replace("-", "_") if adapter == "multi_format" else header


def get_csv_header_mapping(entry: dict) -> tuple[dict, tuple]:
    """Return the field-to-header mapping and the fields whose headers are required."""
    adapter = entry["adapter"]
    source_headers = entry["source_headers"]
    if source_headers and entry["plugin_type"] == "Compliance":
        return {**source_headers, "port": None}, (
            "host",
            "name",
            "description",
            "remediation",
            "status",
        )
    if source_headers:
        return source_headers, ("risk", "host", "name", "description", "remediation")
    if adapter == "multi_format":
        return dict(zip(FINDING_FIELDS, FINDING_FIELDS)), ("risk",)
    if adapter == "compliance_csv":
        mapping = {name: name.title() for name in ("host", "port", "description")}
        mapping |= {"status": "Risk", "remediation": "Solution"}
    elif adapter == "benchmark_csv":
        mapping = {
            "host": "Benchmark",
            "name": "Rule Title",
            "status": "Result",
            "risk": "Severity",
        }
    else:
        mapping = {
            name: header
            for name, header in zip(FINDING_FIELDS, EXPORT_HEADERS)
            if (adapter, name) != ("code_csv", "port")
        }
    return mapping, tuple(mapping)


def csv_records(body: str, entry: dict):
    adapter = entry["adapter"]
    rows = parse_csv_rows(body)
    if rows is None:
        raise UploadRejectedError("broken")
    header = [normalize_header(name, adapter) for name in rows[0]]
    mapping, required_fields = get_csv_header_mapping(entry)
    if any(mapping[name] not in header for name in required_fields):
        raise UploadRejectedError("missing_columns")
    column_indexes = {
        name: header.index(source)
        for name, source in mapping.items()
        if source in header
    }
    records = [
        {
            name: row[index] or None
            for name, index in column_indexes.items()
            if index < len(row)
        }
        for row in rows[1:]
    ]
    for record in records:
        if adapter == "compliance_csv":
            record.update(parse_control_text(record.get("description") or ""))
        elif adapter == "benchmark_csv":
            label = record.get("host") or ""
            record["host"] = (
                label[label.rindex("(") + 1 : -1]
                if "(" in label and label.endswith(")")
                else None
            )
        elif adapter == "code_csv":
            record["port"] = next(
                iter(re.findall(r"Line:\s*([0-9]+)", record.get("evidence") or "")),
                None,
            )
    return "csv", records


def parse_control_text(text: str) -> dict:
    title, *rest = text.split("\n", 2)
    name, separator, _ = title[: title.rfind("]") + 1].rpartition(": [")
    marker = re.compile(r"Actual Value:\s*\n")
    actual_value = marker.split(text, maxsplit=1)[1:]
    return {
        "name": name if separator else None,
        "description": marker.split(rest[1])[0] if len(rest) == 2 else None,
        "evidence": (
            actual_value[0].replace("\n", "<br/>").strip() if actual_value else None
        ),
    }


def get_nested_value(node, path: str):
    for key in path.split("."):
        node = node.get(key) if isinstance(node, dict) else None
    return node


def first_non_empty(node, paths: str) -> str:
    return next(
        (value for path in paths.split() if (value := get_nested_value(node, path))), ""
    )


def extract_fields(node, field_paths: dict) -> dict:
    return {name: first_non_empty(node, paths) for name, paths in field_paths.items()}


def json_records(body: str, entry: dict):
    try:
        report = json.loads(body)
    except ValueError:
        raise UploadRejectedError("broken") from None
    match entry["adapter"], report:
        case "multi_format", list(items) | {"items": list(items)}:
            records = [
                {name: str(value) for name, value in item.items() if value is not None}
                for item in items
            ]
            return "named", records
        case "code_json", dict():
            return "results", [
                parse_code_match(node) for node in report.get("results") or []
            ]
        case "container_json" | "dependency_json", {"vulnerabilities": nodes}:
            return "legacy", [parse_flat_entry(node) for node in nodes or []]
        case "container_json" | "dependency_json", {"Results": targets}:
            pairs = [
                (target, node)
                for target in targets or []
                for node in get_nested_value(target, "Vulnerabilities") or []
            ]
            return "modern", [parse_nested_entry(*pair) for pair in pairs]
    raise UploadRejectedError("unknown_layout")


def parse_code_match(node) -> dict:
    start_line = get_nested_value(node, "start.line") or 0
    end_line = get_nested_value(node, "end.line") or 0
    path = first_non_empty(node, "path")
    field_paths = {
        "name": "check_id",
        "description": "extra.message",
        "remediation": "extra.fix",
        "path": "path",
    }
    extra_fields = {
        "risk": "MEDIUM",
        "host": "semgrep",
        "evidence": f"Line {start_line} - {end_line} in file : {path}",
    }
    return extract_fields(node, field_paths) | extra_fields | {"port": str(start_line)}


def parse_flat_entry(node) -> dict:
    field_paths = {
        "cve": "VulnerabilityID id cve",
        "risk": "Severity severity",
        "host": "location.image",
        "name": "location.dependency.package.name PkgName name message VulnerabilityID id cve",
        "description": "Description description",
    }
    remediation = re.sub(
        r"\A(No solution provided)?\Z",
        "No fix available",
        first_non_empty(node, "FixedVersion solution"),
    )
    return extract_fields(node, field_paths) | {"remediation": remediation}


def parse_nested_entry(target, node) -> dict:
    field_paths = {
        "cve": "VulnerabilityID",
        "risk": "Severity",
        "name": "PkgName",
        "description": "Description Title",
    }
    remediation = (
        "Upgrade to version " + version
        if (version := first_non_empty(node, "FixedVersion"))
        else "No fix available"
    )
    return extract_fields(node, field_paths) | {
        "host": first_non_empty(target, "Target"),
        "remediation": remediation,
    }


def xml_records(body: str, entry: dict):
    try:
        root = ElementTree.fromstring(body.encode())
    except ElementTree.ParseError:
        raise UploadRejectedError("broken") from None

    def as_dict(element):
        return {
            **{child.tag: as_dict(child) for child in reversed(element)},
            **element.attrib,
            "text": element.text,
        }

    field_paths = {
        "risk": "severity.text",
        "host": "host.text host.ip",
        "name": "name.text",
        "description": "issueBackground.text issueDetail.text",
        "remediation": "remediationBackground.text remediationDetail.text",
        "evidence": "requestresponse.request.text",
    }
    issues = [as_dict(element) for element in root if element.tag == "issue"]
    return "xml", [extract_fields(issue, field_paths) for issue in issues]
