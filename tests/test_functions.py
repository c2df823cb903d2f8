"""Test the column functions against hand-computed expected values."""

from __future__ import annotations

from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from riskloom.functions import evidence, identifiers, labels, network, text, times
from riskloom.sources import csv_text, json_text
from tests.helpers import at

AUDIT = "1.1 Root login: [a]: [FAILED]\n\nWhy.\nMore.\n\nActual Value:\n\n  yes\n"

CASES = {
    text.strip: {"\u00a0 a b\t\r\n": "a b", " ": "", None: None},
    text.mark_line_breaks: {"a\r\nb\n": "a\r<br/>b<br/>"},
    partial(text.shorten, limit=3): {"abc": "abc", "😀😀😀😀": "😀😀😀...", "": ""},
    partial(text.matches, pattern="a|b"): {"a": True, "ab": False, "a\n": False},
    partial(text.capture, pattern="<(.*)>"): {"<a>": "a", "<>": "", "a": None},
    network.port_number: {
        " 22 ": 22,
        "+7": 7,
        "-1": -1,
        "443.0": 0,
        "22\n": 0,
        "٢٢": 0,
        "9" * 20: 0,
        None: 0,
    },
    network.url_host: {
        "https://a.example:8443/x": "a.example",
        "a.example/x": "a.example",
        "HTTP://a": "HTTP",
    },
    network.url_port: {
        "https://a.example:8443/x": 8443,
        "http://a.example": 443,
        "a/?t=1:30": 30,
        None: 443,
    },
    network.scope_host: {
        "https://a.example:8443/v2": "a.example",
        " https:\\/\\/app.example\\/ ": "app.example",
        "*.a.example": ".a.example",
        "HTTPS://a.example": "HTTPS",
    },
    network.bracketed_host: {
        "Base (v4) (db01)": "db01",
        "Base (db01) ": None,
        "()": "",
    },
    labels.risk_rank: {"critical": 1, "LOW": 4, "High ": None, "None": None},
    labels.criticality_risk: {
        "c": "CRITICAL",
        " High ": "HIGH",
        "med": None,
        "info": None,
    },
    labels.severity_risk: {"MED": "MEDIUM", " h": None},
    labels.result_status: {"Manual": "WARNING", "pass": None},
    labels.drop_reason: {
        None: "missing",
        "": "missing",
        "Note": "informational",
        "None ": "invalid",
    },
    identifiers.canonical_cve: {
        " cve-2099-12345 ": "CVE-2099-12345",
        "CVE-2099-123": None,
        "CVE-2099-1234\n": None,
    },
    identifiers.score_on_scale: {
        "7.5": 7.5,
        "10": 10.0,
        "10.1": None,
        "7,5": None,
        "1e0": None,
    },
    evidence.control_title: {AUDIT: "1.1 Root login: [a]", "No tag\nx: [y]": None},
    evidence.control_explanation: {
        AUDIT: "Why.\nMore.\n\n",
        "a\nb": None,
        "a\n\nActual Value: 1": "Actual Value: 1",
    },
    evidence.control_value: {AUDIT: "yes<br/>", "Actual Value: inline": None},
    evidence.first_cited_line: {
        "File: a\nLine: 18\n---\nLine: 25": 18,
        "line: 3": 0,
        None: 0,
    },
    csv_text.is_broken: {'a,"b"': False, 'a,"b': True, "\ufeff \n": True, None: True},
    csv_text.header: {'\ufeff\r\n"a\nb",,c\r\nd': ["a\nb", "", "c"]},
    csv_text.lines: {'h\r\n\n"a\n\nb",c\n \nlast': ["h", '"a\n\nb",c', "last"]},
    csv_text.cells: {
        ',"",a\\,"x,""y""", b ,5" disk': [None, None, "a\\", 'x,"y"', " b ", '5" disk']
    },
    partial(json_text.document, schema="map<string, int>"): {
        ' {"a": 1}\n': {"a": 1},
        '{"a": 1, "a": 2}': {"a": 2},
        '{"a": 1} x': None,
        '{"a": 1}]': None,
        '{"a": 1}, "0"': None,
        '{"a": 1,}': None,
        "": None,
    },
}


@pytest.mark.parametrize(
    "function", CASES, ids=lambda function: getattr(function, "func", function).__name__
)
def test_column_function_returns_expected_values(spark, function):
    input_df = spark.range(1).select(
        F.explode(F.lit(list(CASES[function]))).alias("text")
    )
    assert (
        dict(input_df.select("text", function(F.col("text"))).collect())
        == CASES[function]
    )


def test_versions_sort_numerically(spark):
    expected_order = [
        "latest",
        "1",
        "1.0",
        "1.9.4",
        "1.010",
        "1.10.0",
        "1.10.2-r2",
        f"1.{'9' * 30}",
        "2",
    ]
    versions_df = spark.range(1).select(
        F.explode(F.lit(expected_order[::-1])).alias("version")
    )
    assert [
        row.version
        for row in versions_df.orderBy(
            identifiers.version_sort_key("version")
        ).collect()
    ] == expected_order


def test_date_truncation_uses_utc_regardless_of_session_timezone(spark):
    def get_period_starts(timestamp):
        functions = (times.utc_date, times.utc_week, times.utc_month)
        return tuple(
            spark.range(1)
            .select(*(function(F.lit(timestamp)) for function in functions))
            .first()
        )

    assert get_period_starts(at(days=26)) == (
        date(2025, 2, 1),
        date(2025, 1, 27),
        date(2025, 2, 1),
    )
    assert get_period_starts(at(microseconds=-1)) == (
        date(2025, 1, 5),
        date(2024, 12, 30),
        date(2025, 1, 1),
    )
    assert get_period_starts(at(days=-20094, seconds=-1))[0] == date(1969, 12, 31)
