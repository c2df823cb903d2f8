"""Adapter for web application scanners."""

from __future__ import annotations

from riskloom.adapters.spec import Adapter, XmlReader
from riskloom.operators.conform import ConformRules
from riskloom.schemas import FINDING

# Paths for each field within an issue element, in priority order.
ISSUE_PATHS = {
    "risk": ("severity",),
    "host": ("host", "host/@ip"),
    "name": ("name",),
    "description": ("issueBackground", "issueDetail"),
    "remediation": ("remediationBackground", "remediationDetail"),
    "evidence": ("requestresponse/request",),
}

WEB_XML = Adapter(
    "web_xml", "DAST", (XmlReader("issue", ISSUE_PATHS),), ConformRules(FINDING)
)
