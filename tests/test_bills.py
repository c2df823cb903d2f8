"""Test matching of SBOM components to advisories against a pure-Python reference implementation."""

from __future__ import annotations

import json
from collections import defaultdict
from contextlib import suppress

from riskloom.plans.bills import get_current_components, sbom_component_exposure
from riskloom.schemas import RISKS
from riskloom.sources.tables import read_table
from tests.helpers import assert_rows, at, read_rows, write_tables


def reference_exposure(data_dir):
    latest_sboms = {}
    advisories = defaultdict(lambda: defaultdict(list))
    for upload in sorted(
        read_rows(data_dir, "uploads"),
        key=lambda row: (row["received_at"], row["upload_id"]),
    ):
        if upload["adapter"] == "sbom_json" and upload["media_type"] in (
            "application/json",
            "json",
        ):
            with suppress(ValueError, TypeError, KeyError):
                if isinstance(
                    components := json.loads(upload["body"])["components"], list
                ):
                    names = {
                        component.get("name")
                        for component in components
                        if isinstance(component, dict)
                    }
                    latest_sboms[upload["product"]] = upload["upload_id"], names
    for report in read_rows(data_dir, "package_reports"):
        for target in filter(None, report["results"] or []):
            for entry in filter(None, target["vulnerabilities"] or []):
                package = entry["pkg_name"]
                advisory = entry["vulnerability_id"]
                risk = str(entry["severity"]).upper()
                if package and advisory and risk in RISKS:
                    advisories[package][advisory].append(
                        (risk, entry["fixed_version"], report["product"])
                    )
    for product, (upload_id, names) in latest_sboms.items():
        for name in names:
            for vulnerability_id, occurrences in advisories[name].items():
                risks, fixed_versions, products = zip(*occurrences)
                highest_risk = min(risks, key=RISKS.index)
                yield product, name, vulnerability_id, upload_id, highest_risk, any(
                    fixed_versions
                ), product in products


def test_exposure_matches_reference(spark, data_dir):
    assert_rows(sbom_component_exposure(spark, data_dir), reference_exposure(data_dir))


def test_only_valid_sbom_supersedes_previous_version(spark, tmp_path):
    initial_body = '{"components": [{"name": "libx"}, {"name": "libx"}]}'
    updates = {
        "emptied": '{"components": []}',
        "cut": '{"components": [',
        "null": '{"components": null}',
        "bare": "[]",
    }
    base_upload = {"adapter": "sbom_json", "media_type": "json"}
    uploads = [
        {
            **base_upload,
            "upload_id": day,
            "product": product,
            "received_at": at(days=day),
            "body": body,
        }
        for product, updated_body in updates.items()
        for day, body in enumerate([initial_body, updated_body])
    ]
    components_df = get_current_components(
        read_table(spark, write_tables(tmp_path, uploads=uploads), "uploads")
    )
    assert_rows(
        components_df, [(product, "libx", 0) for product in ("cut", "null", "bare")]
    )
