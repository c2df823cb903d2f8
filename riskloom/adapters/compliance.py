"""Adapters for compliance scanners and benchmark audits."""

from __future__ import annotations

from riskloom.adapters.spec import Adapter, CsvReader
from riskloom.functions.evidence import (
    control_explanation,
    control_title,
    control_value,
)
from riskloom.functions.labels import result_status
from riskloom.functions.network import bracketed_host
from riskloom.operators.conform import Fields, ConformRules
from riskloom.schemas import CHECK

# Compliance scans report the status in the Risk column and provide no risk rating.
AUDIT_HEADERS = {
    "host": "Host",
    "port": "Port",
    "status": "Risk",
    "description": "Description",
    "remediation": "Solution",
}

# Benchmark audits include the host only as part of the benchmark label.
BENCHMARK_HEADERS = {
    "host": "Benchmark",
    "name": "Rule Title",
    "status": "Result",
    "risk": "Severity",
}


def split_description(cells: Fields) -> Fields:
    """Split a compliance scan's description into the `name`, `description` and `evidence` fields."""
    description = cells["description"]
    return {
        "name": control_title(description),
        "description": control_explanation(description),
        "evidence": control_value(description),
    }


def _derive_host_from_label(cells: Fields) -> Fields:
    return {"host": bracketed_host(cells["host"])}


COMPLIANCE_CSV = Adapter(
    name="compliance_csv",
    category="Compliance",
    readers=(CsvReader(AUDIT_HEADERS, derive=split_description),),
    rules=ConformRules(CHECK),
)

BENCHMARK_CSV = Adapter(
    name="benchmark_csv",
    category="Compliance",
    readers=(CsvReader(BENCHMARK_HEADERS, derive=_derive_host_from_label),),
    rules=ConformRules(CHECK, read_label=result_status),
)
