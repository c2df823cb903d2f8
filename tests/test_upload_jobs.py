"""Test each upload job against a plain Python reference implementation that reads one file at a time."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from riskloom.adapters import BY_NAME
from riskloom.ingest.core import ACCEPTED, REJECTION_REASONS
from riskloom.plans import code, headers, screening, store_loads, tool_loads
from riskloom.storage.workspace import new_output_path
from riskloom.streaming.uploads import stream_upload_ingest
from tests.helpers import assert_rows, at, read_rows, write_tables
from tests.plain_ingest import (
    EXPORT_HEADERS,
    parse_csv_rows,
    parse_bigint,
    load_all,
    normalize_header,
)


def test_edge_case_uploads_cover_every_verdict_and_adapter(awkward_dir):
    files = load_all(awkward_dir)
    # The too_large verdict needs a 128 MiB file, so it is covered separately in the large report tests.
    assert {file.verdict for file in files} == {ACCEPTED, *REJECTION_REASONS} - {
        "too_large"
    }
    assert {file.adapter for file in files if file.kept} > set(BY_NAME)


@pytest.mark.parametrize(
    ("job", "adapter"),
    [
        (tool_loads.vuln_csv_ingest, "vuln_csv"),
        (tool_loads.compliance_csv_ingest, "compliance_csv"),
        (tool_loads.benchmark_csv_ingest, "benchmark_csv"),
        (tool_loads.code_json_ingest, "code_json"),
        (tool_loads.code_csv_ingest, "code_csv"),
        (tool_loads.web_xml_ingest, "web_xml"),
        (tool_loads.bounty_csv_ingest, "bounty_csv"),
        (tool_loads.multi_format_ingest, "multi_format"),
    ],
)
def test_single_adapter_ingest_matches_reference(spark, data_dir, job, adapter):
    files = [file for file in load_all(data_dir) if file.adapter == adapter]
    assert_rows(
        job(spark, data_dir),
        [
            (file.upload_id, *row)
            for file in files
            for row in file.findings + file.checks
        ],
    )


@pytest.mark.parametrize(
    ("job", "layout"),
    [
        (tool_loads.container_json_ingest, "modern"),
        (tool_loads.container_legacy_json_ingest, "legacy"),
    ],
)
def test_container_ingest_matches_reference_for_each_layout(
    spark, data_dir, job, layout
):
    files = [
        file
        for file in load_all(data_dir)
        if (file.adapter, file.layout) == ("container_json", layout)
    ]
    assert_rows(
        job(spark, data_dir),
        [(file.upload_id, *row) for file in files for row in file.findings],
    )


def test_dependency_ingest_includes_report_layout(spark, data_dir):
    files = [file for file in load_all(data_dir) if file.adapter == "dependency_json"]
    expected = [
        (file.upload_id, file.layout, *row) for file in files for row in file.findings
    ]
    assert_rows(tool_loads.dependency_json_ingest(spark, data_dir), expected)


def test_catalog_mappings(spark, data_dir):
    files = [file for file in load_all(data_dir) if file.adapter.startswith("mapped")]
    findings = [
        (file.upload_id, file.adapter, *row) for file in files for row in file.findings
    ]
    checks = [
        (file.upload_id, file.adapter, *row) for file in files for row in file.checks
    ]
    assert_rows(tool_loads.mapped_vuln_csv_ingest(spark, data_dir), findings)
    assert_rows(tool_loads.mapped_compliance_csv_ingest(spark, data_dir), checks)


def test_findings_store_load_is_idempotent(spark, data_dir):
    expected = [
        (f.upload_id, f.adapter, f.category, f.product, *row)
        for f in load_all(data_dir)
        for row in f.findings
    ]
    store_dir = new_output_path(spark, "test")
    for _ in range(2):
        assert_rows(
            store_loads.findings_store_load(spark, data_dir, store_dir), expected
        )


def test_compliance_store_defaults_null_risk_to_medium(spark, data_dir):
    expected = [
        (
            file.upload_id,
            file.adapter,
            file.product,
            risk or "MEDIUM",
            *rest,
            risk is None,
        )
        for file in load_all(data_dir)
        for risk, *rest in file.checks
    ]
    assert_rows(store_loads.compliance_store_load(spark, data_dir), expected)


def test_incremental_load_resumes_after_interruption(spark, data_dir):
    expected = [
        (
            file.upload_id,
            file.verdict,
            len(file.findings),
            sum(row[1] in ("CRITICAL", "HIGH") for row in file.findings),
        )
        for file in load_all(data_dir)
    ]
    assert_rows(store_loads.store_incremental_load(spark, data_dir), expected)


def test_reupload_merge_keeps_latest_accepted_report(spark, data_dir):
    sorted_files = sorted(
        load_all(data_dir), key=lambda file: (file.received_at, file.upload_id)
    )
    latest_by_key = {
        (file.product, file.adapter): file
        for file in sorted_files
        if file.verdict == "accepted"
    }
    expected = [
        (*key, file.upload_id, *row)
        for key, file in latest_by_key.items()
        for row in file.findings
    ]
    assert_rows(store_loads.reupload_replace_merge(spark, data_dir), expected)


def test_streaming_ingest_populates_all_stores(spark, data_dir):
    upload_ids_by_key = defaultdict(list)
    for file in load_all(data_dir):
        labels = [("findings", row[1]) for row in file.findings] + [
            ("compliance", row[-1]) for row in file.checks
        ]
        for store, label in (
            labels if file.verdict == "accepted" else [("quarantine", file.verdict)]
        ):
            upload_ids_by_key[store, file.adapter, label].append(file.upload_id)
    expected = [
        (*key, len(ids), len(set(ids))) for key, ids in upload_ids_by_key.items()
    ]
    store_dir = new_output_path(spark, "test")
    stream_upload_ingest(spark, data_dir, store_dir)
    assert_rows(stream_upload_ingest(spark, data_dir, store_dir, batches=1), expected)


def test_duplicate_detection_considers_only_accepted_uploads(spark, data_dir):
    bodies = {
        upload["upload_id"]: upload["body"] for upload in read_rows(data_dir, "uploads")
    }
    original_ids, expected = {}, []
    for file in sorted(
        load_all(data_dir), key=lambda file: (file.received_at, file.upload_id)
    ):
        if file.verdict == "accepted":
            original_id = original_ids.setdefault(
                (file.product, file.adapter, bodies[file.upload_id]), file.upload_id
            )
            expected += [(file.upload_id, file.product, file.adapter, original_id)] * (
                original_id != file.upload_id
            )
    assert_rows(screening.duplicate_uploads(spark, data_dir), expected)


def test_reupload_of_rejected_file_is_not_a_duplicate(spark, tmp_path):
    common_fields = {"adapter": "code_json", "product": "shop", "body": "{}"}
    uploads = [
        {
            **common_fields,
            "upload_id": day,
            "received_at": at(days=day),
            "media_type": media_type,
        }
        for day, media_type in enumerate(["text/plain", "json", "json"])
    ]
    data_dir = write_tables(
        tmp_path,
        uploads=uploads,
        adapters=[{"adapter": "code_json", "plugin_type": "VAPT"}],
    )
    assert_rows(
        screening.duplicate_uploads(spark, data_dir), [(2, "shop", "code_json", 1)]
    )


def test_screening(spark, data_dir):
    expected = [
        (file.upload_id, file.adapter, file.verdict) for file in load_all(data_dir)
    ]
    assert_rows(screening.upload_screening(spark, data_dir), expected)


def test_rejected_records(spark, data_dir):
    def get_drop_reason(label):
        if label is None:
            return "missing"
        return (
            "informational"
            if re.fullmatch("none|note|info(rmation(al)?)?", label.lower())
            else "invalid"
        )

    files = load_all(data_dir)
    expected = [
        (file.upload_id, file.adapter, label, get_drop_reason(label))
        for file in files
        for label in file.dropped_labels
    ]
    assert_rows(screening.rejected_records(spark, data_dir), expected)


def test_reconciliation(spark, data_dir):
    expected = []
    for file in load_all(data_dir):
        kept_count = len(file.kept)
        dropped_count = len(file.dropped_labels)
        outcome = (
            "loaded" if kept_count else "all_dropped" if dropped_count else "empty"
        )
        if file.verdict == "accepted":
            expected.append(
                (
                    file.upload_id,
                    file.adapter,
                    kept_count + dropped_count,
                    kept_count,
                    dropped_count,
                    outcome,
                )
            )
    assert_rows(screening.ingest_reconciliation(spark, data_dir), expected)


def rows_by_adapter(data_dir, record_type):
    grouped_rows = defaultdict(list)
    for file in load_all(data_dir):
        grouped_rows[file.adapter] += getattr(file, record_type)
    return {adapter: rows for adapter, rows in grouped_rows.items() if rows}


def test_findings_validation(spark, data_dir):
    expected = []
    for adapter, rows in rows_by_adapter(data_dir, "findings").items():
        bad_cves = sum(
            not re.fullmatch(r"(CVE-[0-9]{4}-[0-9]{4,})?", row[0])
            for row in rows
            if adapter != "bounty_csv"
        )
        bad_ports = sum(
            not 0 <= row[3] <= 65535 for row in rows if not adapter.startswith("code_")
        )
        bad_scores = sum(
            not re.fullmatch(r"([0-9]+(\.[0-9]+)?)?", row[8]) for row in rows
        )
        expected.append(
            (
                adapter,
                len(rows),
                0,
                0,
                bad_cves,
                bad_ports,
                0,
                bad_scores,
                bad_cves + bad_ports + bad_scores == 0,
            )
        )
    assert_rows(screening.findings_contract_validation(spark, data_dir), expected)


def test_compliance_validation(spark, data_dir):
    expected = []
    for adapter, rows in rows_by_adapter(data_dir, "checks").items():
        bad_risks = sum(row[0] not in ("HIGH", "MEDIUM", "LOW", None) for row in rows)
        bad_ports = sum(not 0 <= row[2] <= 65535 for row in rows)
        info_metrics = sum(row[2] != 0 for row in rows), ",".join(
            sorted({row[-1] for row in rows})
        )
        expected.append(
            (
                adapter,
                len(rows),
                0,
                0,
                bad_risks,
                bad_ports,
                0,
                *info_metrics,
                bad_risks + bad_ports == 0,
            )
        )
    assert_rows(screening.compliance_contract_validation(spark, data_dir), expected)


def test_header_check(spark, data_dir):
    expected = []
    for upload in read_rows(data_dir, "uploads"):
        if upload["adapter"] in ("vuln_csv", "code_csv", "bounty_csv") and (
            rows := parse_csv_rows(upload["body"])
        ):
            names = [normalize_header(name, upload["adapter"]) for name in rows[0]]
            missing = ",".join(name for name in EXPORT_HEADERS if name not in names)
            extra = ",".join(name for name in names if name not in EXPORT_HEADERS)
            expected.append(
                (
                    upload["upload_id"],
                    upload["adapter"],
                    len(names),
                    missing,
                    extra,
                    names == list(EXPORT_HEADERS),
                )
            )
    assert_rows(headers.csv_header_check(spark, data_dir), expected)


def test_header_inventory(spark, data_dir):
    upload_counts = Counter()
    received_times = defaultdict(dict)
    spellings = defaultdict(set)
    for upload in read_rows(data_dir, "uploads"):
        if upload["media_type"] in ("text/csv", "csv") and (
            rows := parse_csv_rows(upload["body"])
        ):
            upload_counts[upload["adapter"]] += 1
            for name in filter(None, rows[0]):
                key = upload["adapter"], normalize_header(name, "multi_format")
                received_times[key][upload["upload_id"]] = upload["received_at"]
                spellings[key].add(name)
    expected = [
        (
            *key,
            len(times),
            len(spellings[key]),
            min(times.values()),
            max(times.values()),
            len(times) == upload_counts[key[0]],
        )
        for key, times in received_times.items()
    ]
    assert_rows(headers.csv_header_inventory(spark, data_dir), expected)


def parse_evidence_locations(evidence):
    lines = [line.strip(" \t\r") for line in (evidence or "").split("\n")]
    for _, block in groupby(lines, lambda line: line == "---"):
        block = list(block)
        paths = [
            line.removeprefix("File:").lstrip(" \t")
            for line in block
            if line.startswith("File:")
        ]
        line_numbers = [
            match[1]
            for line in block
            if (match := re.match(r"Line:[ \t]*([0-9]+)", line))
        ]
        if paths:
            yield paths[0], parse_bigint(line_numbers[0] if line_numbers else None)


def test_code_evidence_locations(spark, data_dir):
    expected = [
        (
            file.upload_id,
            record.get("name") or "Unknown Vulnerability",
            position,
            *location,
        )
        for file in load_all(data_dir)
        if file.adapter == "code_csv"
        for record in file.kept
        for position, location in enumerate(
            parse_evidence_locations(record.get("evidence")), 1
        )
    ]
    assert_rows(code.code_evidence_locations(spark, data_dir), expected)


def test_hotspots(spark, data_dir):
    flagged_lines = defaultdict(lambda: defaultdict(set))
    for file in load_all(data_dir):
        for record in file.kept if file.adapter.startswith("code_") else []:
            is_json = file.adapter == "code_json"
            locations = (
                [(record["path"], int(record["port"]))]
                if is_json
                else parse_evidence_locations(record.get("evidence"))
            )
            for path, line in locations:
                if path and line >= 1:
                    flagged_lines[file.product][path].add((line, file.adapter))
    expected = []
    for product, hits_by_path in flagged_lines.items():
        file_stats = [
            (path, *(len(set(values)) for values in zip(*hits)))
            for path, hits in hits_by_path.items()
        ]
        file_stats.sort(key=lambda entry: (-entry[1], entry[0]))
        expected += [
            (product, rank, *entry) for rank, entry in enumerate(file_stats[:5], 1)
        ]
    assert_rows(code.code_hotspots(spark, data_dir), expected)
