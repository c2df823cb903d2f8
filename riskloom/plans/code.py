"""Extract source code locations and hotspots from static-analysis findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.adapters import CODE_CSV, CODE_JSON
from riskloom.adapters.spec import Adapter
from riskloom.functions.evidence import (
    extract_block_file_path,
    extract_block_line_number,
    extract_file_blocks,
)
from riskloom.functions.labels import is_risk
from riskloom.functions.network import port_number
from riskloom.functions.text import or_default
from riskloom.ingest.core import Ingest, raw_fields
from riskloom.operators.ordered import top_n_per_group
from riskloom.plans.tool_loads import filter_by_adapter
from riskloom.schemas import NULL_DEFAULTS
from riskloom.sources.json_text import get_text_at
from riskloom.sources.tables import read_table


def extract_evidence_locations(uploads: DataFrame) -> DataFrame:
    """Extract every file path and line number from the CSV tool's evidence, numbered within each finding."""
    fields = raw_fields()
    findings = _parse_records(uploads, CODE_CSV).where(is_risk(fields["risk"]))
    blocks = findings.select(
        "*",
        F.posexplode(extract_file_blocks(fields["evidence"])).alias("place", "block"),
    )
    return blocks.select(
        "upload_id",
        "product",
        or_default(fields["name"], NULL_DEFAULTS["name"]).alias("name"),
        F.expr("place + 1 AS location_no"),
        extract_block_file_path("block").alias("file_path"),
        extract_block_line_number("block").alias("line_no"),
    )


def code_evidence_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all source locations for each finding, since its `port` holds only the first line number."""
    return extract_evidence_locations(read_table(spark, data_dir, "uploads")).drop(
        "product"
    )


def extract_match_locations(uploads: DataFrame) -> DataFrame:
    """Extract the file path and start line of each result from the JSON tool."""
    return _parse_records(uploads, CODE_JSON).select(
        "product",
        get_text_at("record.json.node", "path").alias("file_path"),
        port_number(get_text_at("record.json.node", "start.line")).alias("line_no"),
    )


def find_hotspots(uploads: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each product's `top_n` files by distinct flagged lines, with the number of tools flagging each file."""
    columns = ("product", "file_path", "line_no")
    csv_locations = extract_evidence_locations(uploads).select(
        *columns, F.lit(CODE_CSV.name).alias("tool")
    )
    json_locations = extract_match_locations(uploads).select(
        *columns, F.lit(CODE_JSON.name).alias("tool")
    )
    valid_locations = csv_locations.union(json_locations).where(
        "file_path != '' AND line_no >= 1"
    )
    counts_by_file = valid_locations.groupBy("product", "file_path").agg(
        F.expr("count(DISTINCT line_no) AS line_count"),
        F.expr("int(count(DISTINCT tool)) AS tool_count"),
    )
    top_files = top_n_per_group(
        counts_by_file,
        ["product"],
        [F.desc("line_count"), "file_path"],
        top_n,
        "hotspot_no",
    )
    return top_files.select(
        "product", "hotspot_no", "file_path", "line_count", "tool_count"
    )


def code_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's five most flagged source files across both static-analysis tools."""
    return find_hotspots(read_table(spark, data_dir, "uploads"))


def _parse_records(uploads: DataFrame, adapter: Adapter) -> DataFrame:
    return (
        Ingest([adapter])
        .split(filter_by_adapter(uploads, adapter))
        .where("record_no > 0")
    )
