"""Tool-agnostic adapters for catalog-driven CSV and for exports that use the canonical field names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.adapters.spec import Adapter, CsvReader, JsonLayout, JsonReader
from riskloom.functions.text import or_default
from riskloom.operators.conform import Fields, ConformRules
from riskloom.schemas import CHECK, FINDING, UNRATED_RISK
from riskloom.sources.csv_text import dashless_snake_name
from riskloom.sources.json_text import RecordLayout, get_text_at


def _risk_or_unrated(risk: Column) -> Column:
    return or_default(F.upper(risk), UNRATED_RISK)


def _derive_default_port(cells: Fields) -> Fields:
    return {"port": F.lit("0")}


def _named_fields(node: Column, parent: Column) -> Fields:
    return {field: get_text_at(node, field) for field in FINDING.columns}


MAPPED_FINDINGS = Adapter(
    name="mapped_findings",
    category=None,
    readers=(
        CsvReader(headers=None, optional=("cve", "port", "evidence", "vpr_score")),
    ),
    rules=ConformRules(FINDING, read_label=_risk_or_unrated),
)

MAPPED_CHECKS = Adapter(
    name="mapped_checks",
    category=None,
    readers=(
        CsvReader(
            headers=None,
            optional=("risk", "port", "evidence"),
            derive=_derive_default_port,
        ),
    ),
    rules=ConformRules(CHECK),
)

MULTI_FORMAT = Adapter(
    name="multi_format",
    category="VA",
    readers=(
        CsvReader(
            {field: field for field in FINDING.columns},
            optional=tuple(field for field in FINDING.columns if field != "risk"),
            header_style=dashless_snake_name,
        ),
        JsonReader(
            layouts=(
                JsonLayout("array", RecordLayout(), _named_fields),
                JsonLayout("items", RecordLayout("items"), _named_fields),
            )
        ),
    ),
    rules=ConformRules(FINDING),
)
