"""Normalise and rank tool-specific risk levels and check statuses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.text import ColumnOrName, strip, translate_value
from riskloom.schemas import RISKS, STATUSES

# Criticality codes and labels used in bug-bounty reports.
CRITICALITY_RISKS = {
    "c": "CRITICAL",
    "critical": "CRITICAL",
    "h": "HIGH",
    "high": "HIGH",
    "m": "MEDIUM",
    "medium": "MEDIUM",
    "l": "LOW",
    "low": "LOW",
}

# Severity labels used by scanning agents, which include one extra abbreviation.
SEVERITY_RISKS = {**CRITICALITY_RISKS, "med": "MEDIUM"}

# Result labels used in benchmark audits.
RESULT_STATUSES = {"Pass": "PASSED", "Fail": "FAILED", "Manual": "WARNING"}

# Lowercase status labels for tools that are ingested through a mapping.
STATUS_WORDS = {
    "pass": "PASSED",
    "passed": "PASSED",
    "fail": "FAILED",
    "failed": "FAILED",
    "manual": "WARNING",
    "warning": "WARNING",
}

# Labels that mark a record as informational rather than a finding.
INFORMATIONAL_LABELS = ("none", "info", "information", "informational", "note")


def is_risk(label: ColumnOrName) -> Column:
    """Check whether the label is a valid risk level, ignoring case. Whitespace is not trimmed."""
    return F.upper(label).isin(*RISKS)


def risk_rank(label: ColumnOrName) -> Column:
    """Rank a risk from 1 (CRITICAL) to 4 (LOW), ignoring case; null if unrecognised. `min` selects the worst."""
    return _rank(label, RISKS)


def risk_name(rank: ColumnOrName) -> Column:
    return F.try_element_at(F.lit(list(RISKS)), rank)


def status_rank(label: ColumnOrName) -> Column:
    """Rank a status from 1 (FAILED) to 3 (PASSED), ignoring case; null if unrecognised. `min` selects the worst."""
    return _rank(label, STATUSES)


def status_name(rank: ColumnOrName) -> Column:
    return F.try_element_at(F.lit(list(STATUSES)), rank)


def criticality_risk(criticality: ColumnOrName) -> Column:
    """Map a manually entered bounty criticality to a risk level, or null if unrecognised."""
    return translate_value(strip(F.lower(criticality)), CRITICALITY_RISKS)


def severity_risk(severity: ColumnOrName) -> Column:
    """Map an agent's severity label to a risk level, or null if unrecognised."""
    return translate_value(F.lower(severity), SEVERITY_RISKS)


def result_status(result: ColumnOrName) -> Column:
    """Map a benchmark result label to a status, or null if unrecognised."""
    return translate_value(result, RESULT_STATUSES)


def parse_status(label: ColumnOrName) -> Column:
    """Map a case-insensitive label to a status, or null if unrecognised."""
    return translate_value(F.lower(label), STATUS_WORDS)


def drop_reason(label: Column) -> Column:
    """Return the drop reason for a record with an unusable label: 'missing', 'informational' or 'invalid'."""
    return (
        F.when(F.isnull(label) | (label == ""), "missing")
        .when(F.lower(label).isin(*INFORMATIONAL_LABELS), "informational")
        .otherwise("invalid")
    )


def _rank(label: ColumnOrName, severity_order: tuple[str, ...]) -> Column:
    return translate_value(
        F.upper(label), {name: rank for rank, name in enumerate(severity_order, 1)}
    )
