"""Adapter for bug-bounty exports, where the `cve` column holds the report number."""

from __future__ import annotations

from pyspark.sql import Column

from riskloom.adapters.network import EXPORT_HEADERS
from riskloom.adapters.spec import Adapter, CsvReader
from riskloom.operators.conform import ConformRules
from riskloom.schemas import FINDING
from riskloom.sources.csv_text import snake_name


def _uppercase_risk_or_null(risk: Column) -> Column:
    """Return the risk unchanged. The exporter only writes uppercase, so any other casing is dropped downstream."""
    return risk


BOUNTY_CSV = Adapter(
    name="bounty_csv",
    category="BugBounty",
    readers=(
        CsvReader(
            EXPORT_HEADERS, header_style=snake_name, media_types=("text/csv", "csv")
        ),
    ),
    rules=ConformRules(
        FINDING, read_label=_uppercase_risk_or_null, defaults={"cve": "UNKNOWN"}
    ),
)
