"""CVE exposure reports and a patch plan that prioritizes the fixes with the greatest coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.expressions import evaluate_once
from riskloom.functions.identifiers import canonical_cve
from riskloom.functions.labels import risk_name
from riskloom.operators.components import add_component_id
from riskloom.operators.joins import lookup
from riskloom.operators.set_cover import greedy_set_cover
from riskloom.plans.lifecycle import get_latest_records
from riskloom.plans.network import filter_rated_records
from riskloom.plans.packages import rated_entries
from riskloom.sources.tables import read_package_reports, read_table, read_tables
from riskloom.storage.workspace import materialize


def filter_valid_cves(df: DataFrame) -> DataFrame:
    """Keep rows whose `cve` is a valid CVE ID and normalize it to canonical form."""
    normalized = evaluate_once(
        df.withColumnRenamed("cve", "written_id"), cve=canonical_cve("written_id")
    )
    return normalized.where("cve IS NOT NULL").drop("written_id")


def compute_cve_reach(records: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each CVE's distinct host, product and package counts, worst risk, and the scan types reporting it."""
    network_findings = filter_rated_records(records).selectExpr(
        "cve", "risk_rank", "'host' AS kind", "host AS place"
    )
    package_findings = rated_entries(reports).selectExpr(
        "vulnerability_id",
        "risk_rank",
        "stack(2, 'product', product, 'package', pkg_name)",
    )
    cve_findings = filter_valid_cves(network_findings.union(package_findings))
    affected_assets = cve_findings.groupBy("cve", "kind", "place").agg(
        F.min("risk_rank").alias("rank")
    )
    return affected_assets.groupBy("cve").agg(
        F.expr("count(place) FILTER (WHERE kind = 'host') AS host_count"),
        F.expr("count(place) FILTER (WHERE kind = 'product') AS product_count"),
        F.expr("count(place) FILTER (WHERE kind = 'package') AS package_count"),
        risk_name(F.min("rank")).alias("worst_risk"),
        F.expr(
            "CASE WHEN every(kind = 'host') THEN 'network' WHEN any(kind = 'host') THEN 'both' ELSE 'packages' END"
        ).alias("seen_by"),
    )


def cve_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CVE's exposure across network hosts and built products."""
    reports = read_package_reports(spark, data_dir, "vulnerability_id", "pkg_name")
    return compute_cve_reach(read_table(spark, data_dir, "vuln_rows"), reports)


def group_checks_by_cve(records: DataFrame) -> DataFrame:
    """Assign each check to a family (a connected component over shared CVEs) and add the family's counts."""
    rated = filter_rated_records(records).where("check_id IS NOT NULL")
    detections = materialize(
        rated.select("check_id", canonical_cve("cve").alias("cve"), "host").distinct()
    )
    components = add_component_id(
        detections, member="check_id", link="cve", name="family_id"
    )
    family_sizes = components.groupBy("family_id").agg(
        F.count_distinct("check_id").alias("check_count"),
        F.count_distinct("cve").alias("cve_count"),
        F.count_distinct("host").alias("host_count"),
    )
    checks = components.select("check_id", "family_id").distinct()
    return lookup(checks, family_sizes, ["family_id"]).select(
        "check_id", *family_sizes.columns
    )


def advisory_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group scanner checks with overlapping CVEs so that a chain of cumulative updates counts as one issue."""
    return group_checks_by_cve(read_table(spark, data_dir, "vuln_rows"))


def build_patch_plan(
    records: DataFrame, scans: DataFrame, max_steps: int = 25
) -> DataFrame:
    """Greedily select up to `max_steps` solutions, each covering the most remaining (host, CVE) pairs."""
    fixable = filter_rated_records(get_latest_records(records, scans)).where(
        "solution != ''"
    )
    return greedy_set_cover(
        filter_valid_cves(fixable).select("host", "cve", "solution"),
        "solution",
        max_steps,
    )


def greedy_patch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 25 fixes to roll out first, based on each host's latest scan."""
    return build_patch_plan(*read_tables(spark, data_dir, "vuln_rows", "scans"))
