"""Adapters for static analysis tools. Their findings have no network port, so `port` holds the source line number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.adapters.network import EXPORT_HEADERS
from riskloom.adapters.spec import Adapter, CsvReader, JsonLayout, JsonReader
from riskloom.functions.evidence import first_cited_line
from riskloom.functions.text import or_default, or_empty
from riskloom.operators.conform import Fields, ConformRules
from riskloom.schemas import FINDING, UNRATED_RISK
from riskloom.sources.csv_text import stripped_snake_name
from riskloom.sources.json_text import RecordLayout, coalesce_text_fields, get_text_at

# JSON results have no host, so the analyser name is used instead. The evidence is the formatted source location.
ANALYSER_HOST = "semgrep"
LOCATION_FORMAT = "Line %s - %s in file : %s"

# JSON paths for each text field of a result.
RESULT_PATHS = {
    "name": ("check_id",),
    "description": ("extra.message",),
    "remediation": ("extra.fix",),
}


def _result_fields(node: Column, parent: Column) -> Fields:
    start_line, end_line = (
        or_default(get_text_at(node, f"{bound}.line"), "0")
        for bound in ("start", "end")
    )
    return {
        **coalesce_text_fields(node, RESULT_PATHS),
        "risk": F.lit(UNRATED_RISK),
        "host": F.lit(ANALYSER_HOST),
        "port": start_line,
        "evidence": F.format_string(
            LOCATION_FORMAT, start_line, end_line, or_empty(get_text_at(node, "path"))
        ),
    }


def _derive_port_from_line(cells: Fields) -> Fields:
    return {"port": first_cited_line(cells["evidence"]).cast("string")}


RESULTS = JsonLayout("results", RecordLayout("results", needs="object"), _result_fields)

CODE_JSON = Adapter(
    "code_json", "SAST", (JsonReader(layouts=(RESULTS,)),), ConformRules(FINDING)
)

CODE_CSV = Adapter(
    name="code_csv",
    category="SAST",
    readers=(
        CsvReader(
            EXPORT_HEADERS,
            optional=("port",),
            header_style=stripped_snake_name,
            derive=_derive_port_from_line,
            media_types=("text/csv", "csv"),
        ),
    ),
    rules=ConformRules(FINDING, defaults={"vpr_score": "0"}),
)
