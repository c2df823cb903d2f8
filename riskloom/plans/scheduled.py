"""History tables for scheduled scans, whose records arrive parsed into columns with at-least-once delivery."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.adapters import COMPLIANCE_CSV, VULN_CSV
from riskloom.adapters.compliance import AUDIT_HEADERS
from riskloom.adapters.network import EXPORT_HEADERS
from riskloom.adapters.spec import Adapter
from riskloom.functions.labels import is_risk
from riskloom.functions.text import first_non_empty, join_paragraphs, or_default
from riskloom.functions.times import utc_date
from riskloom.operators.conform import ConformRules, conform, kept
from riskloom.operators.ordered import top_n_per_group
from riskloom.schemas import FINDING, UNRATED_RISK
from riskloom.session import rows_per_task
from riskloom.sources.arrivals import (
    split_by_arrival_time,
    split_by_id_range,
    build_min_max_filter,
)
from riskloom.sources.tables import read_table, read_tables
from riskloom.storage.clustering import ClusteredTable
from riskloom.storage.store import Store, Table, stored

RECORD_KEY = {"scan_id": "bigint", "record_no": "bigint"}

WEB_FINDINGS = Table("web_findings", {**RECORD_KEY, **FINDING.columns})


@dataclass(frozen=True)
class ScanHistory:
    """History table for one scan type, conformed using the rules of that scanner's file adapter.

    `cells` maps each field to its source column in the raw records.
    """

    name: str
    adapter: Adapter
    cells: Mapping[str, str]

    @property
    def table(self) -> Table:
        columns = {
            **RECORD_KEY,
            "site": "string",
            "scan_date": "date",
            **self.adapter.rules.kind.columns,
        }
        return Table(self.name, columns, partition_by=("scan_date",))

    @property
    def by_host(self) -> ClusteredTable:
        """The full history: loads are partitioned by scan date, then compacted into files clustered by host."""
        return ClusteredTable(self.table, ("host", *RECORD_KEY))

    @property
    def rejects(self) -> Table:
        """Table of records rejected because of their label."""
        return Table(
            f"{self.name}_rejects",
            {**RECORD_KEY, "label": "string", "reason": "string", "content": "string"},
        )

    @property
    def unmatched(self) -> Table:
        """Table of records with no matching scan; they are loaded if the scan arrives later."""
        return Table(
            f"{self.name}_unmatched",
            {**RECORD_KEY, "reason": "string", "content": "string"},
        )

    def read(self, store: Store) -> DataFrame:
        return self.by_host.read(store)

    def load(self, store: Store, records: DataFrame, scans: DataFrame) -> None:
        """Append the records of `scans` that are not already stored, partitioned by scan date.

        Scans are processed in chunks small enough to broadcast, so the records' text columns are shuffled only once.
        """
        num_chunks = math.ceil(scans.count() / rows_per_task(store.spark))
        for scan_chunk in split_by_id_range(scans, "scan_id", num_chunks):
            with store.begin() as commit:
                commit.write_together(
                    [self.table, self.rejects],
                    self.new_rows(store, records, scan_chunk),
                    gather=False,
                )

    def new_rows(
        self, store: Store, records: DataFrame, scan_chunk: DataFrame
    ) -> DataFrame:
        """Return the records of `scan_chunk` that are not yet stored, deduplicated, conformed and sorted by date."""
        in_id_range = build_min_max_filter(scan_chunk, "scan_id")
        scans = F.broadcast(scan_chunk)
        scan_dates = scans.select(
            "scan_id", "site", utc_date("scanned_at").alias("scan_date")
        )
        existing_keys = (
            self.read(store)
            .select(*RECORD_KEY)
            .union(store.read(self.rejects).select(*RECORD_KEY))
        )
        # Existing keys are unioned in and sort first, so deduplication drops stored records without an anti join.
        combined = records.withColumn("is_new", F.lit(True)).unionByName(
            existing_keys, allowMissingColumns=True
        )
        dedup_keys = ["scan_date", *RECORD_KEY]
        partitioned = (
            combined.where(in_id_range)
            .join(scan_dates, "scan_id")
            .repartitionByRange(*dedup_keys)
        )
        return self._conform(
            top_n_per_group(partitioned, dedup_keys, ["is_new"], 1, "copy").where(
                "is_new"
            ),
            _non_key_struct(records),
        )

    def set_aside_unmatched(
        self, store: Store, records: DataFrame, scans: DataFrame
    ) -> None:
        """Overwrite the `unmatched` table. Scan IDs are checked first, which usually avoids reading full records."""
        unknown_ids = (
            records.select("scan_id").distinct().join(scans, "scan_id", "left_anti")
        )
        unmatched_records = (
            records.where(build_min_max_filter(unknown_ids, "scan_id"))
            .join(scans, "scan_id", "left_anti")
            .withColumns(
                {
                    "reason": F.lit("unknown_scan"),
                    "content": F.to_json(_non_key_struct(records)),
                }
            )
        )
        store.replace(
            self.unmatched, unmatched_records.select(*self.unmatched.columns).distinct()
        )

    def _conform(self, records: DataFrame, raw_struct: Column) -> DataFrame:
        source_cols = {field: F.col(column) for field, column in self.cells.items()}
        records = records.withColumn("cells", raw_struct)
        passthrough_cols = [*RECORD_KEY, "site", "scan_date", "cells"]
        return conform(
            records,
            self.adapter.readers[0].fields(source_cols),
            self.adapter.rules,
            passthrough_cols,
        ).withColumns(
            {
                "risk": or_default("risk", UNRATED_RISK),
                "content": F.to_json("cells"),
                "table": F.when(F.isnull("reason"), self.table.name).otherwise(
                    self.rejects.name
                ),
            }
        )


def _non_key_struct(records: DataFrame) -> Column:
    return F.struct(*(column for column in records.columns if column not in RECORD_KEY))


FINDING_HISTORY = ScanHistory("finding_history", VULN_CSV, EXPORT_HEADERS)
CHECK_HISTORY = ScanHistory(
    "check_history",
    COMPLIANCE_CSV,
    {field: header.lower() for field, header in AUDIT_HEADERS.items()},
)


def scheduled_scan_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Load network scans in batches by arrival time and return the finding history."""
    records, scans = read_tables(spark, data_dir, "vuln_rows", "scans")
    store = Store(spark, store_dir)
    for batch in split_by_arrival_time(scans, batches):
        FINDING_HISTORY.load(store, records, batch)
    FINDING_HISTORY.set_aside_unmatched(store, records, scans)
    return FINDING_HISTORY.read(store)


def scheduled_audit_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load compliance scans and return the check history. All checks are stored with MEDIUM risk."""
    records, scans = read_tables(spark, data_dir, "audit_rows", "scans")
    store = Store(spark, store_dir)
    CHECK_HISTORY.load(store, records, scans)
    CHECK_HISTORY.set_aside_unmatched(store, records, scans)
    return CHECK_HISTORY.read(store)


def conform_web_records(records: DataFrame) -> DataFrame:
    """Conform web scan records to deduplicated findings, concatenating background and detail as the description."""
    fields = {
        "risk": F.col("severity"),
        "host": first_non_empty("host", "host_ip"),
        "name": F.col("name"),
        "description": join_paragraphs("issue_background", "issue_detail"),
        "remediation": first_non_empty("remediation_background", "remediation_detail"),
        "evidence": F.col("request"),
    }
    return kept(
        conform(
            records.where(is_risk("severity")),
            fields,
            ConformRules(FINDING),
            list(RECORD_KEY),
        )
    ).distinct()


def web_csv_conform(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write and return the findings of all scheduled web scans."""
    return stored(
        spark,
        store_dir,
        WEB_FINDINGS,
        conform_web_records(read_table(spark, data_dir, "web_rows")),
    )
