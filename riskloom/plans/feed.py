"""Jobs for the scanning agents' NDJSON feed, which has at-least-once delivery and mixes both scan types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.expressions import evaluate_once
from riskloom.functions.labels import severity_risk
from riskloom.functions.network import url_host, url_port
from riskloom.functions.text import capture
from riskloom.operators.conform import ConformRules, conform
from riskloom.operators.sizing import repartition_for_parallelism
from riskloom.schemas import FINDING
from riskloom.sources import json_text
from riskloom.sources.tables import read_table
from riskloom.storage.store import Store, Table, stored

MESSAGE_SCHEMA = """struct<
    scan_type string, severity string, url string, description string,
    data struct<cve string, score string, fix struct<advice string>>>"""

# Severity labels that agents use for informational messages.
INFORMATIONAL_SEVERITIES = ("info", "informational")

FEED_FINDINGS = Table("feed_findings", {"line_id": "bigint", **FINDING.columns})
FEED_REJECTS = Table(
    "feed_rejects",
    {"line_id": "bigint", "label": "string", "reason": "string", "payload": "string"},
)
FEED_ROUTES = Table(
    "feed_routes",
    {
        "line_id": "bigint",
        "route": "string",
        "status": "string",
        "url": "string",
        "payload": "string",
    },
    partition_by=("route",),
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's parsed `message` and its `route`: 'unreadable', 'compliance' or 'vulnerability'."""
    route_expr = """CASE
        WHEN message IS NULL THEN 'unreadable'
        WHEN message.scan_type = 'compliance' THEN 'compliance'
        ELSE 'vulnerability' END"""
    parsed_lines = evaluate_once(
        lines, message=json_text.document("payload", MESSAGE_SCHEMA)
    )
    return parsed_lines.withColumn("route", F.expr(route_expr))


def conform_messages(
    parsed_lines: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Conform parsed lines to the finding schema.

    Descriptions have the format `Name: details` and may include an `Evidence:` line.
    """
    fields = {
        "cve": F.col("message.data.cve"),
        "risk": F.col("message.severity"),
        "host": url_host("message.url"),
        "port": url_port("message.url").cast("string"),
        "name": capture("message.description", r"\A([^\n:]*+):"),
        "description": F.col("message.description"),
        "remediation": F.col("message.data.fix.advice"),
        "evidence": capture("message.description", r"(?U)Evidence:\s*+([^\n]*)"),
        "vpr_score": F.col("message.data.score"),
    }
    return conform(
        parsed_lines,
        fields,
        ConformRules(FINDING, read_label=severity_risk),
        passthrough_columns,
    )


def feed_ndjson_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write and return the deduplicated feed findings. Malformed and rejected lines go to `FEED_REJECTS`."""
    lines = (
        read_table(spark, data_dir, "feed_lines")
        .select("line_id", "payload")
        .dropDuplicates(["line_id"])
    )
    conformed = conform_messages(
        parse_lines(lines).where("route != 'compliance'"),
        ["line_id", "payload", "route"],
    )
    conformed = conformed.withColumn(
        "reason", F.expr("IF(route = 'unreadable', route, reason)")
    )
    conformed = conformed.withColumn(
        "table",
        F.when(F.isnull("reason"), FEED_FINDINGS.name).otherwise(FEED_REJECTS.name),
    )
    store = Store(spark, store_dir)
    with store.begin() as commit:
        commit.write_together([FEED_FINDINGS, FEED_REJECTS], conformed, gather=False)
        commit.supersede(FEED_FINDINGS, FEED_REJECTS)
    return store.read(FEED_FINDINGS)


def route_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines and assign a route and status (the severity for compliance, 'NEW' for vulnerabilities)."""
    return parse_lines(
        lines.select("line_id", "payload").dropDuplicates(["line_id"])
    ).selectExpr(
        "line_id",
        "route",
        "CASE route WHEN 'compliance' THEN message.severity WHEN 'vulnerability' THEN 'NEW' END AS status",
        "message.url AS url",
        "payload",
    )


def feed_status_routing(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write feed lines partitioned by route and return each line's routing result."""
    return stored(
        spark,
        store_dir,
        FEED_ROUTES,
        route_lines(read_table(spark, data_dir, "feed_lines")),
    ).drop("payload")


def summarize_severity_labels(lines: DataFrame) -> DataFrame:
    """Count each agent's severity labels and map them to risk levels. Unknown labels pass through."""
    vulnerabilities = parse_lines(repartition_for_parallelism(lines, "line_id")).where(
        "route = 'vulnerability'"
    )
    labels = vulnerabilities.selectExpr(
        "line_id", "agent", "lower(message.severity) AS label"
    ).distinct()
    mapped_risk = severity_risk("label")
    is_informational = F.col("label").isin(*INFORMATIONAL_SEVERITIES)
    outcome = (
        F.when(F.isnull("label"), "missing")
        .when(is_informational, "informational")
        .when(F.isnull(mapped_risk), "unmapped")
        .otherwise("mapped")
    )
    return labels.groupBy("agent", "label").agg(
        F.when(~is_informational, F.coalesce(mapped_risk, "label")).alias("risk"),
        outcome.alias("outcome"),
        F.count("*").alias("line_count"),
    )


def severity_label_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which agent severity labels map to risk levels and which are unmapped."""
    return summarize_severity_labels(read_table(spark, data_dir, "feed_lines"))
