"""Approximate dashboard metrics using mergeable sketches, whose size stays bounded as history grows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.expressions import evaluate_once
from riskloom.functions.identifiers import score_on_scale
from riskloom.functions.times import utc_month
from riskloom.plans.exposure import filter_valid_cves
from riskloom.plans.network import filter_rated_records
from riskloom.sources.tables import read_table, read_tables

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
RANK_ERROR = 0.001


def estimate_hosts_per_cve(records: DataFrame, scans: DataFrame) -> DataFrame:
    """Estimate distinct hosts per CVE and month. Rows with a null `scan_month` hold the all-time estimate.

    A theta sketch is exact up to 4,096 hosts and has a standard error of 1.6% above that. Row order and
    duplicates do not affect it. The all-time estimate comes from the union of the monthly sketches.
    """
    cve_records = filter_valid_cves(
        filter_rated_records(records).where("host IS NOT NULL")
    )
    records_with_month = cve_records.join(
        scans.select("scan_id", utc_month("scanned_at").alias("scan_month")), "scan_id"
    )
    # Hash first so that an empty host name is counted; the sketch skips empty strings.
    monthly_sketches = records_with_month.groupBy("cve", "scan_month").agg(
        F.theta_sketch_agg(F.xxhash64("host")).alias("hosts")
    )
    grouped_sketches = monthly_sketches.groupingSets(
        [["cve", "scan_month"], ["cve"]], "cve", "scan_month"
    )
    return grouped_sketches.agg(
        F.theta_sketch_estimate(F.theta_union_agg("hosts")).alias("host_estimate")
    )


def approx_hosts_per_cve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many hosts each CVE affects."""
    return estimate_hosts_per_cve(*read_tables(spark, data_dir, "vuln_rows", "scans"))


def estimate_score_quantiles(records: DataFrame, scans: DataFrame) -> DataFrame:
    """Count scored findings per site and risk, and estimate their score `QUANTILES` to within `RANK_ERROR`."""
    scored_records = evaluate_once(
        filter_rated_records(records), score=score_on_scale("vpr_score")
    ).where("score IS NOT NULL")
    scored_records = (
        scored_records.select("scan_id", "record_no", "risk", "score")
        .distinct()
        .join(scans, "scan_id")
    )
    quantiles = F.percentile_approx(
        "score", list(QUANTILES.values()), round(1 / RANK_ERROR)
    )
    return scored_records.groupBy("site", "risk").agg(
        F.count("*").alias("score_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of priority scores."""
    return estimate_score_quantiles(*read_tables(spark, data_dir, "vuln_rows", "scans"))


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.005
) -> DataFrame:
    """Find the values in each string column whose relative frequency is at least `min_support`.

    Less frequent values may also be returned, but none below half of `min_support`.

    A single pass builds a frequent-items sketch per column, so only sketches are shuffled, regardless of
    cardinality. They are sized to keep the frequency error below a tenth of `min_support`.
    """
    top_k = round(2 / min_support)
    max_items_tracked = round(50 / min_support)
    sketches = df.selectExpr(
        "count(*) AS total",
        *(
            f"approx_top_k({name}, {top_k}, {max_items_tracked}) AS {name}"
            for name in columns
        ),
    )
    value_counts = sketches.unpivot(
        "total", list(columns), "column_name", "top"
    ).selectExpr("total", "column_name", "inline(top) AS (cell, row_estimate)")
    return value_counts.where(
        F.isnotnull("cell")
        & (F.col("row_estimate") >= 0.75 * min_support * F.col("total"))
    ).drop("total")


def approx_noisiest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent hosts, findings and CVEs in the scan results."""
    return find_frequent_values(
        read_table(spark, data_dir, "vuln_rows"), ["host", "name", "cve"]
    )
