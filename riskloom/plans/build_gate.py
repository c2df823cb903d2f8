"""Evaluate the build gate and track the exemptions (accepted risks) that exclude findings from it.

An exemption covers a scope (a product, a vulnerability, and one package or any) from `valid_from`
(inclusive) to `valid_until` (exclusive). Joining entries to exemptions would pair every build with every
renewal in a scope. Instead, builds and interval boundaries are combined into one timeline per scope and
processed in a single sweep-line pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.text import ColumnOrName
from riskloom.operators.joins import lookup
from riskloom.operators.ordered import (
    Measure,
    with_window_measures,
    running_max,
    running_total,
)
from riskloom.plans.packages import all_entries, rated_entries
from riskloom.schemas import RISKS, URGENT_RISKS
from riskloom.sources.tables import read_package_reports, read_table

END_OF_TIME = 2**63 - 1

# Struct fields are compared null-safely, so "any package" (a null `pkg_name`) matches like any other scope.
SCOPE = "struct(product, vulnerability_id, pkg_name)"
ANY_PACKAGE_SCOPE = "struct(product, vulnerability_id, string(NULL) AS pkg_name)"


def evaluate_build_gate(reports: DataFrame, exemptions: DataFrame) -> DataFrame:
    """Return each report's blocking, warning and exempt entry counts, and its verdict: 'block', 'warn' or 'pass'."""
    scoped_entries = _rows_in_exemption_scope(
        reports,
        exemptions,
        "entry_no",
        F.upper("severity").isin(*URGENT_RISKS).alias("urgent"),
    )
    exempt_entries = _sweep_timeline(
        scoped_entries, exemptions, in_force=running_total("step")
    ).where("is_use AND in_force > 0")
    exempt_counts = (
        exempt_entries.select("report_id", "entry_no", "urgent")
        .distinct()
        .groupBy("report_id")
        .agg(
            F.expr("count_if(urgent) AS exempt_urgent"),
            F.expr("count(*) AS exempt_count"),
        )
    )

    def count_entries(risks: tuple[str, ...]) -> Column:
        return F.size(
            F.filter(
                all_entries()["severity"],
                lambda severity: F.upper(severity).isin(*risks),
            )
        )

    totals = reports.select(
        "report_id",
        "product",
        count_entries(URGENT_RISKS).alias("urgent"),
        count_entries(RISKS).alias("rated"),
    )
    counts = (
        totals.distinct()
        .join(exempt_counts, "report_id", "left")
        .fillna(0)
        .selectExpr(
            "report_id",
            "product",
            "urgent - exempt_urgent AS blocking_count",
            "(rated - urgent) - (exempt_count - exempt_urgent) AS warning_count",
            "exempt_count",
        )
    )
    verdict = "CASE WHEN blocking_count > 0 THEN 'block' WHEN warning_count > 0 THEN 'warn' ELSE 'pass' END"
    return counts.withColumn("verdict", F.expr(verdict))


def build_gate_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block builds on critical or high vulnerabilities and warn on the rest, unless they are exempt."""
    reports = read_package_reports(spark, data_dir, "vulnerability_id", "pkg_name")
    return evaluate_build_gate(reports, read_table(spark, data_dir, "exemptions"))


def summarize_exemption_usage(reports: DataFrame, exemptions: DataFrame) -> DataFrame:
    """Return each exemption's report count, last-used time and state as of the latest report."""
    timeline = _sweep_timeline(
        _rows_in_exemption_scope(reports, exemptions),
        exemptions,
        uses_so_far=running_total(F.expr("int(is_use)")),
        last_use=running_max("scanned_at"),
    )
    usage = (
        timeline.where("NOT is_use")
        .groupBy("exemption_id")
        .agg(
            F.expr("max(uses_so_far) - min(uses_so_far) AS report_count"),
            F.expr("max(last_use) AS last_use"),
        )
    )
    latest_scan_time = reports.select(F.max("scanned_at")).scalar()
    state = (
        F.when(F.expr("valid_until <= valid_from"), "invalid")
        .when(F.col("valid_from") > latest_scan_time, "future")
        .when(F.col("valid_until") <= latest_scan_time, "expired")
        .otherwise("active")
    )
    return exemptions.join(usage, "exemption_id", "left").select(
        "exemption_id",
        F.expr("coalesce(report_count, 0) AS report_count"),
        F.expr("IF(report_count > 0, last_use, NULL) AS last_used_at"),
        state.alias("state"),
    )


def exemption_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exemption usage so that unused and expired exemptions can be removed."""
    reports = read_package_reports(spark, data_dir, "vulnerability_id", "pkg_name")
    return summarize_exemption_usage(reports, read_table(spark, data_dir, "exemptions"))


def _rows_in_exemption_scope(
    reports: DataFrame, exemptions: DataFrame, *entry_columns: ColumnOrName
) -> DataFrame:
    """Return the distinct reports in each scope that has an exemption. Pass `entry_columns` for entry-level rows."""
    scoped_entries = rated_entries(reports).withColumn(
        "scope", F.expr(f"explode(array({SCOPE}, {ANY_PACKAGE_SCOPE}))")
    )
    matched_entries = lookup(
        scoped_entries,
        exemptions.selectExpr(f"{SCOPE} AS scope").distinct(),
        ["scope"],
        "left_semi",
    )
    return matched_entries.select(
        "scope", "report_id", "scanned_at", *entry_columns
    ).distinct()


def _sweep_timeline(
    usage_events: DataFrame, exemptions: DataFrame, **measures: Measure
) -> DataFrame:
    """Compute window measures over each scope's timeline. `step` is 1 at an exemption's start and -1 at its end."""
    end_micros = f"coalesce(unix_micros(valid_until), {END_OF_TIME})"
    boundary_events = exemptions.where(
        "valid_until IS NULL OR valid_until > valid_from"
    ).selectExpr(
        f"{SCOPE} AS scope",
        "exemption_id",
        f"stack(2, unix_micros(valid_from), 1, {end_micros}, -1) AS (instant, step)",
        "false AS is_use",
    )
    usage_events = usage_events.selectExpr(
        "*", "unix_micros(scanned_at) AS instant", "0 AS step", "true AS is_use"
    )
    # Boundaries sort before usage events with the same timestamp, making the start inclusive and the end exclusive.
    return with_window_measures(
        usage_events.unionByName(boundary_events, allowMissingColumns=True),
        ["scope"],
        ["instant", "is_use"],
        **measures,
    )
