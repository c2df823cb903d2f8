"""Adapter definitions, one per tool. `riskloom.ingest.core` runs any set of them in a single pass."""

from __future__ import annotations

from riskloom.adapters.bounty import BOUNTY_CSV
from riskloom.adapters.code import CODE_CSV, CODE_JSON
from riskloom.adapters.compliance import BENCHMARK_CSV, COMPLIANCE_CSV
from riskloom.adapters.generic import MAPPED_CHECKS, MAPPED_FINDINGS, MULTI_FORMAT
from riskloom.adapters.network import VULN_CSV
from riskloom.adapters.packages import CONTAINER_JSON, DEPENDENCY_JSON
from riskloom.adapters.web import WEB_XML

FINDING_ADAPTERS = (
    VULN_CSV,
    CONTAINER_JSON,
    DEPENDENCY_JSON,
    CODE_JSON,
    CODE_CSV,
    WEB_XML,
    BOUNTY_CSV,
    MULTI_FORMAT,
    MAPPED_FINDINGS,
)
CHECK_ADAPTERS = (COMPLIANCE_CSV, BENCHMARK_CSV, MAPPED_CHECKS)
ALL_ADAPTERS = FINDING_ADAPTERS + CHECK_ADAPTERS

BY_NAME = {
    adapter.name: adapter for adapter in ALL_ADAPTERS if not adapter.from_catalog
}

# Exempt from two acceptance checks: tools whose `cve` is a report number, and tools whose `port` is a source line.
FREE_FORM_IDS = (BOUNTY_CSV.name,)
SOURCE_LINE_PORTS = (CODE_JSON.name, CODE_CSV.name)
