"""Adapter for network vulnerability scanners."""

from __future__ import annotations

from riskloom.adapters.spec import Adapter, CsvReader
from riskloom.operators.conform import ConformRules
from riskloom.schemas import FINDING
from riskloom.sources.csv_text import snake_name

# Maps each field to its normalised header in the nine-column export format shared by several tools.
EXPORT_HEADERS = {
    "cve": "cve",
    "risk": "risk",
    "host": "host",
    "port": "port",
    "name": "name",
    "description": "description",
    "remediation": "solution",
    "evidence": "plugin_output",
    "vpr_score": "vpr_score",
}

VULN_CSV = Adapter(
    name="vuln_csv",
    category="VA",
    readers=(CsvReader(EXPORT_HEADERS, header_style=snake_name),),
    rules=ConformRules(FINDING, line_break=" <br/> "),
)
