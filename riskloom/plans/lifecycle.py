"""Lifecycle tracking for network findings across repeated scans.

A finding is keyed by host, port and name. A host's scans are those with any record for it, including
informational records, ordered by `SCAN_ORDER`. A finding counts as fixed only when a later scan of that host
no longer reports it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.identifiers import parse_score
from riskloom.functions.labels import risk_name
from riskloom.functions.text import translate_value
from riskloom.functions.times import (
    DAY,
    elapsed_micros,
    add_micros,
    utc_month,
    utc_week,
    to_whole_units,
)
from riskloom.operators.ordered import (
    with_window_measures,
    top_n_per_group,
    next_value,
    position,
    previous,
    running_total,
)
from riskloom.plans.network import SCAN_ORDER, filter_rated_records
from riskloom.schemas import RISKS
from riskloom.session import rows_per_task
from riskloom.sources.tables import read_tables
from riskloom.storage.workspace import materialize

FINDING_KEY = ("host", "port", "name")

# Remediation SLA in days by risk level. Low-risk findings have no deadline.
DEADLINE_DAYS = {"CRITICAL": 0, "HIGH": 7, "MEDIUM": 30}


def host_scans(records: DataFrame, scans: DataFrame) -> DataFrame:
    """Return one row per host and known scan that covered it."""
    host_scan_ids = (
        records.where("host IS NOT NULL").select("host", "scan_id").distinct()
    )
    return host_scan_ids.join(scans, "scan_id").select("host", "scan_id", "scanned_at")


def host_scans_with_bound(
    records: DataFrame, scans: DataFrame
) -> tuple[DataFrame, int]:
    """Return `host_scans` and an upper bound on scans per host, which also bounds each finding's history length.

    The total scan count is cheap to compute and usually small enough. Otherwise, scans are counted per host,
    and `host_scans` is materialized to avoid reading the records again.
    """
    scan_history = host_scans(records, scans)
    scan_count = scans.count()
    if scan_count <= rows_per_task(scans.sparkSession):
        return scan_history, scan_count
    scan_history = materialize(scan_history)
    return (
        scan_history,
        scan_history.groupBy("host").count().agg(F.max("count")).first()[0] or 0,
    )


def max_scans_per_host(records: DataFrame, scans: DataFrame) -> int:
    return host_scans_with_bound(records, scans)[1]


def get_latest_scans(scan_history: DataFrame) -> DataFrame:
    """Return the latest scan per host from the output of `host_scans`."""
    return (
        scan_history.groupBy("host")
        .agg(F.max(F.struct(*SCAN_ORDER)).alias("last"))
        .select("host", "last.*")
    )


def get_latest_records(records: DataFrame, scans: DataFrame) -> DataFrame:
    """Return the records from each host's latest scan."""
    return records.join(
        get_latest_scans(host_scans(records, scans)), ["host", "scan_id"], "left_semi"
    )


def sightings(records: DataFrame) -> DataFrame:
    """Aggregate records to one row per finding and scan, with the worst `risk_rank` and highest `score`."""
    valid_records = filter_rated_records(records).where(
        "host IS NOT NULL AND name IS NOT NULL"
    )
    return valid_records.groupBy(*FINDING_KEY, "scan_id").agg(
        F.min("risk_rank").alias("risk_rank"),
        F.max(parse_score("vpr_score")).alias("score"),
    )


def dated_sightings(records: DataFrame, scans: DataFrame) -> DataFrame:
    """Join `sightings` to known scans, adding the scan timestamp and dropping the score."""
    return sightings(records).drop("score").join(scans.select(*SCAN_ORDER), "scan_id")


def build_episodes(
    records: DataFrame, scans: DataFrame, numbered: bool = False
) -> DataFrame:
    """Return one row per episode: a run of consecutive scans of a host that report the same finding.

    `risk` is the risk level in the opening scan, `first_scan_id`. `closed_at` is the timestamp of the host's next
    scan, or null while the episode is open. `numbered` adds `episode_no`, where values above 1 mean the finding
    was reopened.
    """
    scan_history, max_scans = host_scans_with_bound(records, scans)
    scan_history = with_window_measures(
        scan_history,
        ["host"],
        SCAN_ORDER,
        max_scans,
        visit_no=position(),
        next_at=next_value("scanned_at"),
    )
    detections = (
        sightings(records).drop("score").join(scan_history, ["host", "scan_id"])
    )
    detections = with_window_measures(
        detections, FINDING_KEY, ["visit_no"], max_scans, sighting_no=position()
    )
    # Gaps and islands: the count of scans without the finding is constant within an episode and grows between them.
    episodes = detections.groupBy(
        *FINDING_KEY, F.expr("visit_no - sighting_no AS misses")
    ).agg(
        risk_name(F.min_by("risk_rank", "visit_no")).alias("risk"),
        F.expr("min(scanned_at) AS opened_at"),
        F.expr("max(scanned_at) AS last_seen"),
        F.expr("max_by(next_at, visit_no) AS closed_at"),
        F.expr("count(*) AS scan_count"),
        F.expr("min_by(scan_id, visit_no) AS first_scan_id"),
    )
    if numbered:
        episodes = with_window_measures(
            episodes, FINDING_KEY, ["misses"], max_scans, episode_no=position()
        )
        episodes = episodes.withColumn("episode_no", F.expr("int(episode_no)"))
    return episodes.drop("misses")


def finding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct when each finding was opened, verified as fixed and reopened."""
    episodes = build_episodes(
        *read_tables(spark, data_dir, "vuln_rows", "scans"), numbered=True
    )
    return episodes.select(
        *FINDING_KEY,
        "episode_no",
        "risk",
        "opened_at",
        "last_seen",
        "closed_at",
        "scan_count",
    )


def compute_scan_changes(records: DataFrame, scans: DataFrame) -> DataFrame:
    """Count new, fixed and persisting findings in each scan of a host, relative to its previous scan."""
    scan_history, max_scans = host_scans_with_bound(records, scans)
    window_kwargs = {"order": SCAN_ORDER, "longest": max_scans}
    detections = with_window_measures(
        dated_sightings(records, scans),
        FINDING_KEY,
        **window_kwargs,
        last_held_by=previous("scan_id"),
    )
    counts_by_prior_scan = detections.groupBy("host", "scan_id", "last_held_by").count()
    scan_history = with_window_measures(
        scan_history, ["host"], **window_kwargs, previous_scan_id=previous("scan_id")
    )
    counts = (
        scan_history.join(counts_by_prior_scan, ["host", "scan_id"], "left")
        .groupBy(*scan_history.columns)
        .agg(
            F.expr("coalesce(sum(count), 0) AS held"),
            F.expr(
                "coalesce(sum(count) FILTER (WHERE last_held_by = previous_scan_id), 0) AS persisting_count"
            ),
        )
    )
    return with_window_measures(
        counts, ["host"], **window_kwargs, held_before=previous("held")
    ).selectExpr(
        *("host", "scan_id", "previous_scan_id"),
        "held - persisting_count AS new_count",
        "coalesce(held_before, 0) - persisting_count AS fixed_count",
        "persisting_count",
    )


def scan_to_scan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify patching by comparing each scan of a host with its previous scan."""
    return compute_scan_changes(*read_tables(spark, data_dir, "vuln_rows", "scans"))


def find_risk_changes(records: DataFrame, scans: DataFrame) -> DataFrame:
    """Return risk level changes between successive detections of a finding, flagging escalations."""
    detections = dated_sightings(records, scans)
    detections = with_window_measures(
        detections,
        FINDING_KEY,
        SCAN_ORDER,
        max_scans_per_host(records, scans),
        previous_rank=previous("risk_rank"),
    )
    return detections.where("risk_rank != previous_rank").select(
        *FINDING_KEY,
        "scan_id",
        "scanned_at",
        risk_name("previous_rank").alias("previous_risk"),
        risk_name("risk_rank").alias("risk"),
        F.expr("risk_rank < previous_rank AS escalated"),
    )


def risk_reratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List changes to each finding's risk. Deadlines and episodes use the opening risk, so they do not show these."""
    return find_risk_changes(*read_tables(spark, data_dir, "vuln_rows", "scans"))


def find_overdue_episodes(records: DataFrame, scans: DataFrame) -> DataFrame:
    """Return open episodes that are overdue as of the latest scan. Reopening a finding resets its deadline."""
    latest_scan_at = scans.select(F.max("scanned_at")).scalar()
    due_at = add_micros("opened_at", translate_value("risk", DEADLINE_DAYS) * DAY)
    open_episodes = build_episodes(records, scans).where("closed_at IS NULL")
    overdue = open_episodes.select(
        *FINDING_KEY, "risk", "opened_at", due_at.alias("due_at")
    ).where(F.col("due_at") < latest_scan_at)
    return overdue.withColumn(
        "days_overdue", to_whole_units(elapsed_micros("due_at", latest_scan_at), DAY)
    )


def overdue_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the open findings that are past the deadline for their risk level."""
    return find_overdue_episodes(*read_tables(spark, data_dir, "vuln_rows", "scans"))


def compute_fix_times(episodes: DataFrame) -> DataFrame:
    """Count closed and open episodes by risk and opening month, with exact mean, median and p90 days to close."""
    group_keys = ["risk", "opened_month"]
    durations = episodes.groupBy(
        "risk",
        utc_month("opened_at").alias("opened_month"),
        (elapsed_micros("opened_at", "closed_at") / DAY).alias("days"),
    ).agg(
        F.expr("count(closed_at) AS closed"),
        F.expr("count_if(closed_at IS NULL) AS open"),
    )
    # Derive quantiles from cumulative counts, since an exact percentile aggregate holds its whole group in memory.
    cumulative = with_window_measures(
        durations, group_keys, ["days"], reached=running_total("closed")
    )
    totals = cumulative.groupBy(*group_keys).agg(
        F.expr("sum(closed) AS closed_count"), F.expr("sum(open) AS open_count")
    )
    # The totals are small enough to broadcast: at most four rows per calendar month.
    return (
        cumulative.join(F.broadcast(totals), group_keys)
        .groupBy(*totals.columns)
        .agg(
            F.expr("try_divide(sum(days * closed), closed_count) AS mean_days"),
            F.expr(
                "min(days) FILTER (WHERE 2 * reached >= closed_count) AS median_days"
            ),
            F.expr(
                "min(days) FILTER (WHERE 10 * reached >= 9 * closed_count) AS p90_days"
            ),
        )
    )


def time_to_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long findings stay open."""
    return compute_fix_times(
        build_episodes(*read_tables(spark, data_dir, "vuln_rows", "scans"))
    )


def compute_weekly_backlog(episodes: DataFrame, scans: DataFrame) -> DataFrame:
    """Count opened, closed and still-open episodes per risk level for every week in the scan date range."""
    week_starts = F.sequence(
        utc_week(F.min("scanned_at")),
        utc_week(F.max("scanned_at")),
        F.expr("INTERVAL 7 DAYS"),
    )
    date_spine = scans.agg(week_starts.alias("mondays")).select(
        F.explode("mondays").alias("week_start")
    )
    date_spine = date_spine.withColumn(
        "risk", F.explode(F.lit(list(RISKS)))
    ).selectExpr("*", "0 AS opened", "0 AS closed")
    events = episodes.selectExpr(
        "risk",
        "stack(2, opened_at, 1, 0, closed_at, 0, 1) AS (moved_at, opened, closed)",
    )
    events = events.where("moved_at IS NOT NULL").select(
        utc_week("moved_at"), "risk", "opened", "closed"
    )
    weekly_counts = (
        date_spine.union(events)
        .groupBy("week_start", "risk")
        .agg(
            F.sum("opened").alias("opened_count"), F.sum("closed").alias("closed_count")
        )
    )
    # Each window partition has only one row per calendar week, regardless of the number of findings.
    cumulative_window = Window.partitionBy("risk").orderBy("week_start")
    return weekly_counts.withColumn(
        "backlog", F.expr("sum(opened_count - closed_count)").over(cumulative_window)
    )


def weekly_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weekly trend in the backlog of open findings."""
    records, scans = read_tables(spark, data_dir, "vuln_rows", "scans")
    return compute_weekly_backlog(build_episodes(records, scans), scans)


def top_urgent_findings(
    records: DataFrame, scans: DataFrame, limit: int = 3
) -> DataFrame:
    """Return the top `limit` open findings per host, ranked by risk, descending score, name and port."""
    order_by = ["risk_rank", F.desc_nulls_last("score"), "name", "port"]
    top_findings = top_n_per_group(
        sightings(get_latest_records(records, scans)),
        ["host"],
        order_by,
        limit,
        "priority_no",
    )
    return top_findings.select(
        "host",
        "priority_no",
        "port",
        "name",
        risk_name("risk_rank").alias("risk"),
        "score",
    )


def top_findings_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three most urgent open findings for each host."""
    return top_urgent_findings(*read_tables(spark, data_dir, "vuln_rows", "scans"))
