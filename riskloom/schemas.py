"""Canonical schemas for the two record types that all tool output is normalized to."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

Columns = Mapping[str, str]

# Both are ordered from most to least severe.
RISKS = ("CRITICAL", "HIGH", "MEDIUM", "LOW")
STATUSES = ("FAILED", "WARNING", "PASSED")

URGENT_RISKS = ("CRITICAL", "HIGH")
CHECK_RISKS = ("HIGH", "MEDIUM", "LOW")
UNRATED_RISK = "MEDIUM"
MAX_PORT = 65535

# Defaults for null text fields. Empty strings are valid values and are not replaced.
NULL_DEFAULTS = {
    "cve": "",
    "host": "unknown",
    "name": "Unknown Vulnerability",
    "description": "No description available",
    "remediation": "No remediation available",
    "evidence": "",
    "vpr_score": "",
}

# These fields are rendered as HTML, so their line feeds are replaced with a marker.
FREE_TEXT_FIELDS = ("description", "remediation", "evidence")


@dataclass(frozen=True)
class RecordSchema:
    """Schema of a normalized record type: its columns and the label field used to filter records."""

    table: str
    plugin_type: str
    columns: Columns
    label_field: str
    labels: tuple[str, ...]


FINDING = RecordSchema(
    table="findings",
    plugin_type="VAPT",
    columns={
        "cve": "string",
        "risk": "string",
        "host": "string",
        "port": "bigint",
        "name": "string",
        "description": "string",
        "remediation": "string",
        "evidence": "string",
        "vpr_score": "string",
    },
    label_field="risk",
    labels=RISKS,
)

CHECK = RecordSchema(
    table="checks",
    plugin_type="Compliance",
    columns={
        "risk": "string",
        "host": "string",
        "port": "bigint",
        "name": "string",
        "description": "string",
        "remediation": "string",
        "evidence": "string",
        "status": "string",
    },
    label_field="status",
    labels=STATUSES,
)

# All fields a reader can populate, across both record types.
SOURCE_FIELDS = tuple({**FINDING.columns, **CHECK.columns})


class SchemaError(ValueError):
    """Raised when a DataFrame or file does not have the required columns."""


def to_ddl(columns: Columns) -> str:
    """Return the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def require_columns(actual: Sequence[tuple[str, str]], expected: Columns) -> None:
    """Raise `SchemaError` unless a DataFrame's `dtypes` have exactly the expected names, order and types."""
    if list(actual) != list(expected.items()):
        raise SchemaError(
            f"expected the columns ({to_ddl(expected)}) but found ({to_ddl(dict(actual))})"
        )
