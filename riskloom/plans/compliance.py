"""Track the status of compliance controls on each host over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.evidence import control_title
from riskloom.functions.expressions import evaluate_once
from riskloom.functions.labels import status_name, status_rank
from riskloom.functions.times import utc_month
from riskloom.operators.joins import lookup
from riskloom.operators.ordered import (
    with_window_measures,
    next_value,
    number_rows,
    previous,
    running_total,
)
from riskloom.plans.lifecycle import get_latest_records, max_scans_per_host, sightings
from riskloom.plans.network import SCAN_ORDER
from riskloom.schemas import RISKS
from riskloom.sources.tables import read_tables
from riskloom.storage.store import Table, stored

CONTROL_KEY = ("host", "control")

CONTROL_HISTORY = Table(
    "control_history",
    {
        "host": "string",
        "control": "string",
        "period_no": "int",
        "status": "string",
        "previous_status": "string",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "scan_count": "bigint",
    },
)


def control_records(records: DataFrame) -> DataFrame:
    """Return the audit records that have a host, a control and a status, encoded as `status_rank`."""
    parsed_records = evaluate_once(
        records.where("host IS NOT NULL"),
        control=control_title("description"),
        status_rank=status_rank("risk"),
    )
    return parsed_records.select(*CONTROL_KEY, "scan_id", "status_rank").dropna()


def control_results(records: DataFrame, scans: DataFrame) -> DataFrame:
    """Return one row per control, host and known scan, with the `rank` of its worst status in that scan."""
    results = (
        control_records(records)
        .groupBy(*CONTROL_KEY, "scan_id")
        .agg(F.min("status_rank").alias("rank"))
    )
    return results.join(scans.select(*SCAN_ORDER), "scan_id")


def get_latest_results(
    records: DataFrame, scans: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the latest scan, its worst `status` and the last failure time for each host and control.

    `within` lists additional grouping columns from `scans`. All aggregates are maxima, so `records` may be
    a stream and may contain out-of-order or duplicate rows.
    """
    scan_records = control_records(records).join(
        scans.select(*SCAN_ORDER, *within), "scan_id"
    )
    latest = scan_records.groupBy(*within, *CONTROL_KEY).agg(
        F.max(F.struct(*SCAN_ORDER, F.expr("-status_rank AS badness"))).alias("last"),
        F.max(
            F.when(status_name("status_rank") == "FAILED", F.col("scanned_at"))
        ).alias("last_failed_at"),
    )
    status = status_name(F.expr("-last.badness")).alias("status")
    return latest.select(
        *within,
        *CONTROL_KEY,
        status,
        "last.scan_id",
        "last.scanned_at",
        "last_failed_at",
    )


def build_status_periods(records: DataFrame, scans: DataFrame) -> DataFrame:
    """Collapse consecutive scans with the same status into validity periods (SCD Type 2) per host and control."""
    window_args = {
        "keys": CONTROL_KEY,
        "order": SCAN_ORDER,
        "longest": max_scans_per_host(records, scans),
    }
    results = control_results(records, scans)
    results = with_window_measures(
        results,
        **window_args,
        rank_before=previous("rank"),
        next_at=next_value("scanned_at"),
    )
    results = with_window_measures(
        results,
        **window_args,
        period_no=running_total(F.expr("int(NOT rank <=> rank_before)")),
    )
    return results.groupBy(*CONTROL_KEY, F.expr("int(period_no) AS period_no")).agg(
        status_name(F.min("rank")).alias("status"),
        status_name(F.expr("min(nullif(rank_before, rank))")).alias("previous_status"),
        F.expr("min(scanned_at) AS valid_from"),
        F.expr("IF(count(next_at) = count(*), max(next_at), NULL) AS valid_to"),
        F.expr("count(*) AS scan_count"),
    )


def control_status_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write and return the validity periods of every control's status; `valid_to` is null for the current period."""
    periods = build_status_periods(*read_tables(spark, data_dir, "audit_rows", "scans"))
    return stored(spark, store_dir, CONTROL_HISTORY, periods)


def get_current_statuses(records: DataFrame, scans: DataFrame) -> DataFrame:
    """Return the current `status` for each host and control, and the `previous_status` it changed from.

    Ordering the statuses by their latest occurrence gives both without sorting the full history.
    """
    latest_per_status = (
        control_results(records, scans)
        .groupBy(*CONTROL_KEY, "rank")
        .agg(F.max(F.struct(*SCAN_ORDER)).alias("last"))
    )
    # The collected list has at most three elements, one per status.
    ranks_newest_first = F.sort_array(
        F.collect_list(F.struct("last", "rank")), asc=False
    )["rank"]
    return latest_per_status.groupBy(*CONTROL_KEY).agg(
        status_name(F.get(ranks_newest_first, 0)).alias("status"),
        status_name(F.get(ranks_newest_first, 1)).alias("previous_status"),
    )


def compute_pass_rates(records: DataFrame, scans: DataFrame) -> DataFrame:
    """Compute each site's monthly pass rate from the month's latest control results, along with the previous rate."""
    scans = scans.withColumn("scan_month", utc_month("scanned_at"))
    latest_results = get_latest_results(records, scans, within=["site", "scan_month"])
    monthly_rates = latest_results.groupBy("site", "scan_month").agg(
        F.expr("count_if(status = 'PASSED') AS passed_count"),
        F.expr("count_if(status = 'FAILED') AS failed_count"),
        F.expr("count_if(status = 'WARNING') AS warning_count"),
        F.expr("count_if(status = 'PASSED') / count(*) AS pass_rate"),
    )
    # Each site's window partition has one row per calendar month, regardless of the number of results.
    return monthly_rates.withColumn(
        "previous_rate",
        F.lag("pass_rate").over(Window.partitionBy("site").orderBy("scan_month")),
    )


def compliance_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each site's monthly pass rate. Warnings count as not passed."""
    return compute_pass_rates(*read_tables(spark, data_dir, "audit_rows", "scans"))


def rank_controls(statuses: DataFrame) -> DataFrame:
    """Rank controls by their number of currently failing hosts; ties share a rank.

    A host counts as regressed if its status changed from PASSED to FAILED.
    """
    control_stats = statuses.groupBy("control").agg(
        F.expr("count(*) AS host_count"),
        F.expr("count_if(status = 'FAILED') AS failing_hosts"),
        F.expr(
            "count_if(status = 'FAILED' AND previous_status = 'PASSED') AS regressed_hosts"
        ),
        F.expr("count_if(status = 'FAILED') / count(*) AS fail_rate"),
    )
    numbered_controls = number_rows(
        control_stats, [F.desc("failing_hosts"), "control"], "place_no"
    )
    ranks = numbered_controls.groupBy("failing_hosts").agg(
        F.expr("int(min(place_no)) AS fail_rank")
    )
    return lookup(numbered_controls, ranks, ["failing_hosts"]).select(
        *control_stats.columns, "fail_rank"
    )


def worst_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which controls fail on the most hosts."""
    return rank_controls(
        get_current_statuses(*read_tables(spark, data_dir, "audit_rows", "scans"))
    )


def build_scorecards(
    network_records: DataFrame, audit_records: DataFrame, scans: DataFrame
) -> DataFrame:
    """Return each scanned host's latest site, first and last scan times, open findings by risk and control counts."""
    scanned_hosts = network_records.select("host", "scan_id").union(
        audit_records.select("host", "scan_id")
    )
    hosts = (
        scanned_hosts.dropna()
        .distinct()
        .join(scans, "scan_id")
        .groupBy("host")
        .agg(
            F.max_by("site", F.struct(*SCAN_ORDER)).alias("site"),
            F.min("scanned_at").alias("first_seen"),
            F.max("scanned_at").alias("last_seen"),
        )
    )
    finding_counts = (
        sightings(get_latest_records(network_records, scans))
        .groupBy("host")
        .agg(
            *(
                F.expr(f"count_if(risk_rank = {rank}) AS open_{risk.lower()}")
                for rank, risk in enumerate(RISKS, 1)
            )
        )
    )
    control_counts = (
        get_latest_results(audit_records, scans)
        .groupBy("host")
        .agg(
            F.expr("count(*) AS control_count"),
            F.expr("count_if(status = 'FAILED') AS failed_controls"),
        )
    )
    return (
        hosts.join(finding_counts, "host", "left")
        .join(control_counts, "host", "left")
        .fillna(0)
    )


def host_posture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one vulnerability and compliance scorecard per host, including hosts with no findings."""
    return build_scorecards(
        *read_tables(spark, data_dir, "vuln_rows", "audit_rows", "scans")
    )
