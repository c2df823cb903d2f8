"""Incrementally maintain a table with one row per network finding. Scans may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.labels import risk_name
from riskloom.operators.joins import lookup
from riskloom.operators.sizing import broadcast_if_few_rows
from riskloom.plans.lifecycle import (
    FINDING_KEY,
    host_scans,
    get_latest_scans,
    sightings,
)
from riskloom.sources.arrivals import split_by_arrival_time, build_min_max_filter
from riskloom.sources.tables import read_tables
from riskloom.storage.buckets import HashBuckets
from riskloom.storage.store import Store, Table

HOST_BUCKETS = HashBuckets(("host",))
HOST_SCAN_COLUMNS = {"host": "string", "scan_id": "bigint", "scanned_at": "timestamp"}

# Track which (host, scan) pairs have been merged, and the latest merged scan for each host.
MERGED_SCANS = Table("merged_scans", HOST_SCAN_COLUMNS)
NEWEST_SCANS = Table(
    "newest_scans", HOST_SCAN_COLUMNS, key=("host",), buckets=HOST_BUCKETS
)

CURRENT_FINDINGS = Table(
    "current_findings",
    {
        "host": "string",
        "port": "bigint",
        "name": "string",
        "risk": "string",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
        "scan_count": "bigint",
        "is_open": "boolean",
        "last_scan_id": "bigint",
    },
    key=FINDING_KEY,
    buckets=HOST_BUCKETS,
)


def merge_scans(store: Store, records: DataFrame, scans: DataFrame) -> None:
    """Upsert the findings from `scans` and close any that are missing from their host's latest scan.

    Only the scanned hosts' buckets are read, and only changed findings are written. Findings are committed together
    with the log of merged scans, so replaying a batch is idempotent, even after an interrupted run.
    """
    scan_id_filter = build_min_max_filter(scans, "scan_id")
    scans = broadcast_if_few_rows(scans)
    records = records.where(scan_id_filter).join(scans, "scan_id", "left_semi")
    merged_scans = store.read(MERGED_SCANS).where(scan_id_filter)
    unmerged_scans = host_scans(records, scans).join(
        merged_scans, ["host", "scan_id"], "left_anti"
    )
    with store.begin() as commit:
        commit.write(MERGED_SCANS, unmerged_scans)
        new_host_scans = commit.read(MERGED_SCANS)
        hosts = new_host_scans.select("host").distinct()
        stored_scans, stored_findings = (
            lookup(
                store.read(table, touching=new_host_scans), hosts, ["host"], "left_semi"
            )
            for table in (NEWEST_SCANS, CURRENT_FINDINGS)
        )
        commit.write(
            NEWEST_SCANS,
            get_latest_scans(stored_scans.unionByName(new_host_scans)).select(
                *HOST_SCAN_COLUMNS
            ),
        )
        incoming_findings = sightings(records).join(new_host_scans, ["host", "scan_id"])
        commit.write(
            CURRENT_FINDINGS,
            _changed_findings(
                stored_findings, incoming_findings, commit.read(NEWEST_SCANS)
            ),
        )


def current_findings_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge network scans in batches by arrival time and return the stored findings."""
    records, scans = read_tables(spark, data_dir, "vuln_rows", "scans")
    store = Store(spark, store_dir)
    for batch in split_by_arrival_time(scans, batches):
        merge_scans(store, records, batch)
    return store.read(CURRENT_FINDINGS).drop("last_scan_id")


def _changed_findings(
    stored_findings: DataFrame, incoming_findings: DataFrame, latest_scans: DataFrame
) -> DataFrame:
    incoming_findings = incoming_findings.withColumn(
        "risk", risk_name("risk_rank")
    ).selectExpr(
        *FINDING_KEY,
        "risk",
        "scanned_at AS first_seen",
        "scanned_at AS last_seen",
        "1L AS scan_count",
        "scan_id AS last_scan_id",
    )
    merged_findings = (
        stored_findings.unionByName(incoming_findings, allowMissingColumns=True)
        .groupBy(*FINDING_KEY)
        .agg(
            F.expr("min(first_seen) AS first_seen"),
            F.expr("max(struct(last_seen, last_scan_id, risk)) AS last"),
            F.expr("sum(scan_count) AS scan_count"),
            F.expr("bool_or(is_open) AS was_open"),
            F.expr("bool_or(is_open IS NULL) AS sighted"),
        )
    )
    findings_with_status = lookup(merged_findings, latest_scans, ["host"]).selectExpr(
        "*", "last.*", "last.last_scan_id = scan_id AS is_open"
    )
    return findings_with_status.where("sighted OR is_open != was_open").select(
        *CURRENT_FINDINGS.columns
    )
