"""Match software bills of materials (SBOMs) against the advisories reported in any product's builds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.adapters.spec import JsonReader
from riskloom.functions.expressions import evaluate_once
from riskloom.functions.labels import risk_name, risk_rank
from riskloom.operators.ordered import latest_per_group
from riskloom.plans.packages import all_entries
from riskloom.sources.json_text import RecordLayout, report, get_text_at
from riskloom.sources.tables import read_package_reports, read_table
from riskloom.storage.workspace import materialize

SBOM_ADAPTER = "sbom_json"


def get_current_components(uploads_df: DataFrame) -> DataFrame:
    """Return the components and `upload_id` of each product's latest parseable SBOM. An empty SBOM can be the latest."""
    sbom_files_df = uploads_df.where(
        (F.col("adapter") == SBOM_ADAPTER)
        & F.col("media_type").isin(*JsonReader.media_types)
    )
    sboms_df = evaluate_once(
        sbom_files_df, bill=report("body", {"bill": RecordLayout("components")})
    ).where("bill.layout IS NOT NULL")
    component_names = F.array_distinct(
        F.transform("bill.records", lambda record: get_text_at(record["node"], "name"))
    )
    sboms_df = sboms_df.select(
        "product", "upload_id", "received_at", component_names.alias("names")
    )
    latest_df = latest_per_group(sboms_df, ["product"], ["received_at", "upload_id"])
    return latest_df.select(
        "product", F.explode("names").alias("component"), "upload_id"
    )


def find_vulnerable_components(
    components_df: DataFrame, reports_df: DataFrame
) -> DataFrame:
    """Join components to rated advisories by package name, with the highest `risk`, `fix_known` and `in_own_scans`."""
    entries_df = reports_df.select("product", F.inline(all_entries())).withColumn(
        "rank", risk_rank("severity")
    )
    rated_df = entries_df.where(
        "pkg_name != '' AND vulnerability_id != '' AND rank IS NOT NULL"
    )
    advisory_keys = ["component", "vulnerability_id"]
    detections_df = (
        rated_df.withColumnRenamed("pkg_name", "component")
        .groupBy("product", *advisory_keys)
        .agg(
            F.min("rank").alias("rank"),
            F.expr("count_if(fixed_version != '') > 0 AS fix_known"),
        )
    )
    detections_df = materialize(detections_df)
    advisories_df = detections_df.groupBy(advisory_keys).agg(
        F.min("rank").alias("rank"), F.max("fix_known").alias("fix_known")
    )
    own_scans_df = detections_df.selectExpr("product", *advisory_keys, "true AS is_own")
    vulnerable_df = components_df.join(advisories_df, "component").join(
        own_scans_df, ["product", *advisory_keys], "left"
    )
    return vulnerable_df.select(
        *("product", *advisory_keys, "upload_id"),
        risk_name("rank").alias("risk"),
        "fix_known",
        F.isnotnull("is_own").alias("in_own_scans"),
    )


def sbom_component_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's vulnerable components, including those its own scans never reported.

    The SBOMs contain no versions, so components are matched by name only.
    """
    reports_df = read_package_reports(
        spark, data_dir, "vulnerability_id", "pkg_name", "fixed_version"
    )
    return find_vulnerable_components(
        get_current_components(read_table(spark, data_dir, "uploads")), reports_df
    )
