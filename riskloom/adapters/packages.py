"""Adapters for container and dependency scanners, which share two JSON layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.adapters.spec import Adapter, JsonLayout, JsonReader
from riskloom.functions.text import first_non_empty, or_default, or_empty
from riskloom.operators.conform import Fields, ConformRules
from riskloom.schemas import FINDING
from riskloom.sources.json_text import RecordLayout, coalesce_text_fields, get_text_at

# Remediation messages. The first two are output values; the third is a placeholder found in legacy reports.
UPGRADE_TO = "Upgrade to version "
NO_FIX = "No fix available"
NO_SOLUTION = "No solution provided"

# JSON paths for each field per layout, in priority order.
MODERN_PATHS = {
    "cve": ("VulnerabilityID",),
    "risk": ("Severity",),
    "name": ("PkgName",),
    "description": ("Description", "Title"),
}
LEGACY_ID_PATHS = ("VulnerabilityID", "id", "cve")
LEGACY_PATHS = {
    "cve": LEGACY_ID_PATHS,
    "risk": ("Severity", "severity"),
    "host": ("location.image",),
    "name": (
        "location.dependency.package.name",
        "PkgName",
        "name",
        "message",
        *LEGACY_ID_PATHS,
    ),
    "description": ("Description", "description"),
    "remediation": ("FixedVersion", "solution"),
}


def _modern_fields(node: Column, target: Column) -> Fields:
    upgrade_message = F.concat(
        F.lit(UPGRADE_TO), first_non_empty(get_text_at(node, "FixedVersion"))
    )
    return {
        **coalesce_text_fields(node, MODERN_PATHS),
        "host": or_empty(target),
        "remediation": or_default(upgrade_message, NO_FIX),
    }


def _legacy_fields(node: Column, parent: Column) -> Fields:
    fields = coalesce_text_fields(node, LEGACY_PATHS)
    solution = fields["remediation"]
    return {
        **fields,
        "remediation": F.when(solution.isin("", NO_SOLUTION), NO_FIX).otherwise(
            solution
        ),
    }


LEGACY = JsonLayout(
    "legacy", RecordLayout("vulnerabilities", needs="key"), _legacy_fields
)
MODERN = JsonLayout(
    "modern",
    RecordLayout("Results", "Vulnerabilities", inherit="Target", needs="key"),
    _modern_fields,
)

PACKAGE_REPORT = JsonReader(layouts=(LEGACY, MODERN))

CONTAINER_JSON = Adapter(
    "container_json", "VA", (PACKAGE_REPORT,), ConformRules(FINDING)
)
DEPENDENCY_JSON = Adapter(
    "dependency_json", "SCA", (PACKAGE_REPORT,), ConformRules(FINDING)
)
