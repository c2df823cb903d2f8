"""Reports computed directly from network scan records, without the history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.adapters import VULN_CSV
from riskloom.adapters.network import EXPORT_HEADERS
from riskloom.functions.labels import is_risk, risk_name, risk_rank
from riskloom.functions.network import port_number
from riskloom.functions.text import translate_value
from riskloom.functions.times import DAY, elapsed_micros, utc_month, to_whole_units
from riskloom.operators.conform import conform, kept
from riskloom.operators.ordered import (
    with_window_measures,
    top_n_per_group,
    next_value,
    number_rows,
)
from riskloom.schemas import NULL_DEFAULTS, URGENT_RISKS
from riskloom.sources.tables import read_table, read_tables

SCAN_ORDER = ("scanned_at", "scan_id")

# Maximum number of days allowed between consecutive scans for each cadence.
CADENCE_DAYS = {"daily": 1, "weekly": 7, "monthly": 31}

SHARED_GATEWAY = "gateway.edge-shared.example"


def filter_rated_records(records: DataFrame) -> DataFrame:
    """Filter to records with a valid risk level, uppercase `risk`, add `risk_rank` and parse `port` as a number."""
    return records.where(is_risk("risk")).withColumns(
        {
            "risk": F.upper("risk"),
            "risk_rank": risk_rank("risk"),
            "port": port_number("port"),
        }
    )


def number_by_severity(records: DataFrame) -> DataFrame:
    """Deduplicate rated records and assign row numbers by severity (CRITICAL to LOW), then by export order."""
    sort_cols = ["risk_rank", "scan_id", "record_no"]
    numbered = number_rows(
        filter_rated_records(records).select(*sort_cols, "host", "name").distinct(),
        sort_cols,
        "sort_no",
    )
    return numbered.select(
        "sort_no",
        "scan_id",
        "record_no",
        risk_name("risk_rank").alias("risk"),
        "host",
        "name",
    )


def severity_ordered_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all network findings a deterministic sort order for pagination and export."""
    return number_by_severity(read_table(spark, data_dir, "vuln_rows"))


def get_host_findings(records: DataFrame, host: str) -> DataFrame:
    """Return conformed findings across all scans for an exact host match. The filter is pushed down to Parquet."""
    fields = {field: F.col(column) for field, column in EXPORT_HEADERS.items()}
    host_records = records.where(F.col("host") == host)
    return kept(
        conform(host_records, fields, VULN_CSV.rules, ["scan_id", "record_no"])
    ).distinct()


def host_findings_lookup(
    spark: SparkSession, data_dir: str, host: str = SHARED_GATEWAY
) -> DataFrame:
    """Fetch the full finding history of one host."""
    return get_host_findings(read_table(spark, data_dir, "vuln_rows"), host)


def preview_scans(records: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first `limit` findings of each scan, with the scan's total finding count."""
    findings = (
        filter_rated_records(records)
        .select("scan_id", "record_no", "risk", "host", "name")
        .distinct()
    )
    totals = findings.groupBy("scan_id").agg(F.count("*").alias("finding_count"))
    preview = top_n_per_group(
        findings, ["scan_id"], ["record_no"], limit, "place"
    ).drop("place")
    return preview.join(totals, "scan_id").fillna(
        {name: NULL_DEFAULTS[name] for name in ("host", "name")}
    )


def scan_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five findings of each network scan."""
    return preview_scans(read_table(spark, data_dir, "vuln_rows"))


def find_exposed_services(records: DataFrame) -> DataFrame:
    """Return each critical or high finding on a nonzero port, with a ticket label and its distinct scan count."""
    urgent = (
        filter_rated_records(records)
        .where(F.col("risk").isin(*URGENT_RISKS))
        .where("name IS NOT NULL AND port > 0")
    )
    return urgent.groupBy("host", "port", "name").agg(
        F.concat("host", F.lit(" - "), "name").alias("label"),
        risk_name(F.min("risk_rank")).alias("risk"),
        F.count_distinct("scan_id").alias("scan_count"),
    )


def urgent_exposed_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """List urgent findings on network-exposed services."""
    return find_exposed_services(read_table(spark, data_dir, "vuln_rows"))


def build_risk_cube(records: DataFrame, scans: DataFrame) -> DataFrame:
    """Build a cube of record counts and exact distinct host counts by site, month and risk; null means all values."""
    findings = (
        filter_rated_records(records)
        .select("scan_id", "record_no", "risk", "host")
        .distinct()
    )
    enriched = findings.join(
        scans.select("scan_id", "site", utc_month("scanned_at").alias("scan_month")),
        "scan_id",
    )
    # Pre-aggregate by host, because the cube expands each input row into eight grouping sets.
    host_counts = enriched.groupBy("site", "scan_month", "risk", "host").count()
    return host_counts.cube("site", "scan_month", "risk").agg(
        F.sum("count").alias("record_count"),
        F.count_distinct("host").alias("host_count"),
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the aggregates for a findings dashboard."""
    return build_risk_cube(*read_tables(spark, data_dir, "vuln_rows", "scans"))


def find_cadence_gaps(scans: DataFrame) -> DataFrame:
    """Return scans where the gap to the next scan of the same site and kind exceeds the cadence.

    The gap after a site's last scan is flagged as `ongoing` and ends at the latest scan time across all sites.
    """
    max_scanned_at = scans.select(F.max("scanned_at")).scalar()
    gaps = with_window_measures(
        scans,
        ["site", "scan_kind"],
        SCAN_ORDER,
        scans.count(),
        next_at=next_value("scanned_at"),
    )
    gaps = gaps.withColumns(
        {
            "gap_start": F.col("scanned_at"),
            "gap_end": F.coalesce("next_at", max_scanned_at),
        }
    )
    gap_micros = elapsed_micros("gap_start", "gap_end")
    return gaps.where(
        gap_micros > translate_value("cadence", CADENCE_DAYS) * DAY
    ).select(
        *("scan_id", "site", "scan_kind", "cadence", "gap_start", "gap_end"),
        to_whole_units(gap_micros, DAY).alias("gap_days"),
        F.isnull("next_at").alias("ongoing"),
    )


def scan_cadence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missed scans, and sites that stopped scanning."""
    return find_cadence_gaps(read_table(spark, data_dir, "scans"))
