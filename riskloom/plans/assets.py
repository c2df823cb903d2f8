"""Asset identity resolution, host similarity, and scanner versus bug-bounty coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.labels import is_risk
from riskloom.functions.network import scope_host, url_host
from riskloom.functions.text import first_non_empty
from riskloom.operators.components import add_component_id
from riskloom.operators.joins import lookup
from riskloom.operators.similarity import find_similar_pairs
from riskloom.plans.bounty_export import triage_reports
from riskloom.plans.network import filter_rated_records
from riskloom.sources.tables import read_table, read_tables
from riskloom.storage.workspace import materialize


def group_hosts_by_address(web_records_df: DataFrame) -> DataFrame:
    """Return each web host's connected component and its size, linking hosts that share an IP address."""
    edges_df = web_records_df.select(
        url_host(F.lower("host")).alias("host"),
        first_non_empty("host_ip").alias("address"),
    )
    components_df = add_component_id(
        materialize(edges_df.where("host != ''").distinct()),
        "host",
        "address",
        "group_host",
    )
    sizes_df = components_df.groupBy("group_host").agg(
        F.count_distinct("host").alias("host_count"),
        F.count_distinct("address").alias("address_count"),
    )
    hosts_df = components_df.select("host", "group_host").distinct()
    return lookup(hosts_df, sizes_df, ["group_host"]).select("host", *sizes_df.columns)


def asset_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group web hosts that have shared an IP address, since scanners identify assets by hostname or IP."""
    return group_hosts_by_address(read_table(spark, data_dir, "web_rows"))


def find_similar_hosts(
    records_df: DataFrame, threshold: float = 0.8, min_findings: int = 5
) -> DataFrame:
    """Find host pairs whose sets of finding names have a Jaccard similarity of at least `threshold`."""
    memberships_df = (
        filter_rated_records(records_df)
        .selectExpr("host AS owner", "name AS item")
        .dropna()
    )
    return find_similar_pairs(memberships_df, threshold, min_findings).toDF(
        "host_a", "host_b", "shared_count", "similarity"
    )


def similar_host_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts with near-identical findings, which likely share a base image that can be patched once."""
    return find_similar_hosts(read_table(spark, data_dir, "vuln_rows"))


def web_coverage(
    web_records_df: DataFrame, pages_df: DataFrame, details_df: DataFrame
) -> DataFrame:
    """Count distinct scanner issues and bounty reports per web host, and label which sources cover it."""
    issues_df = web_records_df.select(
        "host", F.when(is_risk("severity"), F.col("name")).alias("item")
    ).distinct()
    scanner_df = issues_df.select(
        F.lower(scope_host("host")).alias("host"),
        "item",
        F.lit(True).alias("by_scanner"),
    )
    reports_df = triage_reports(pages_df, details_df, only_pending=False).where(
        "outcome = 'exported'"
    )
    bounty_df = reports_df.select(F.lower("host"), first_non_empty("cve"), F.lit(False))
    return (
        scanner_df.union(bounty_df)
        .distinct()
        .where("host != ''")
        .groupBy("host")
        .agg(
            F.expr("count(item) FILTER (WHERE by_scanner) AS scanner_issues"),
            F.expr("count(item) FILTER (WHERE NOT by_scanner) AS bounty_reports"),
            F.expr(
                "CASE WHEN every(by_scanner) THEN 'scanner_only' WHEN any(by_scanner) THEN 'both' ELSE 'bounty_only' END"
            ).alias("coverage"),
        )
    )


def web_bounty_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare web scanner findings with bug-bounty reports to identify coverage gaps."""
    return web_coverage(
        *read_tables(spark, data_dir, "web_rows", "bounty_pages", "bounty_details")
    )
