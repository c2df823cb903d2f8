"""Package vulnerability jobs over container and dependency build reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.identifiers import version_sort_key
from riskloom.functions.labels import is_risk, risk_name, risk_rank
from riskloom.operators.ordered import with_window_measures, position
from riskloom.sources.tables import read_package_reports, read_table

BUILD_ORDER = ("scanned_at", "report_id")


def all_entries() -> Column:
    """Flatten a report's entries across all targets into a single non-null array."""
    return F.coalesce(F.flatten(F.array_compact("results.vulnerabilities")), F.array())


def rated_entries(reports: DataFrame) -> DataFrame:
    """Explode reports to one row per rated entry, with report columns, `entry_no`, entry fields and `risk_rank`."""
    entries = reports.select(
        "*", F.posexplode(all_entries()).alias("entry_no", "entry")
    ).select("*", "entry.*")
    return (
        entries.where(is_risk("severity"))
        .withColumn("risk_rank", risk_rank("severity"))
        .drop("results", "entry")
    )


def unnest_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate reports and explode them to one row per raw entry, with 1-based target and entry positions."""
    targets = reports.select("report_id", "product", "results").distinct()
    targets = targets.selectExpr(
        "report_id", "product", "posexplode(results) AS (target_index, result)"
    )
    entries = targets.selectExpr(
        "*",
        "result.target",
        "posexplode(result.vulnerabilities) AS (entry_index, entry)",
    )
    return entries.selectExpr(
        "report_id",
        "target_index + 1 AS target_no",
        "entry_index + 1 AS entry_no",
        "product",
        "target",
        "entry.*",
    )


def package_report_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested build reports to one row per package vulnerability."""
    return unnest_reports(read_table(spark, data_dir, "package_reports"))


def rank_upgrades(reports: DataFrame) -> DataFrame:
    """Rank the fixable packages in each product's latest reports by highest risk, then by number of fixes.

    `upgrade_to` is the package's highest fixed version, so upgrading to it resolves all its fixable vulnerabilities.
    """
    latest_report_id = F.max_by("report_id", F.struct(*BUILD_ORDER))
    latest_reports = reports.groupBy("product", "category").agg(
        latest_report_id.alias("report_id")
    )
    fixable_entries = rated_entries(
        reports.join(latest_reports, "report_id", "left_semi")
    ).where("pkg_name != '' AND vulnerability_id != '' AND fixed_version != ''")
    upgrades = fixable_entries.groupBy("product", "pkg_name").agg(
        F.max(F.struct(version_sort_key("fixed_version"), "fixed_version"))[
            "fixed_version"
        ].alias("upgrade_to"),
        F.count_distinct("vulnerability_id").alias("fix_count"),
        F.min("risk_rank").alias("risk_rank"),
    )
    upgrades = upgrades.withColumn("most_fixes_first", -F.col("fix_count"))
    ranked = with_window_measures(
        upgrades,
        ["product"],
        ["risk_rank", "most_fixes_first", "pkg_name"],
        priority_no=position(),
    )
    return ranked.select(
        *("product", "pkg_name", "upgrade_to", "fix_count"),
        risk_name("risk_rank").alias("worst_risk"),
        F.expr("int(priority_no) AS priority_no"),
    )


def upgrade_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prioritized package upgrades and their target versions for each product."""
    return rank_upgrades(
        read_package_reports(
            spark, data_dir, "vulnerability_id", "pkg_name", "fixed_version"
        )
    )
