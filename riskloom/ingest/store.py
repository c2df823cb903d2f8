"""Table definitions and incremental loading for uploaded reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.text import or_default
from riskloom.ingest.core import REJECTION_REASONS, Ingest
from riskloom.operators.joins import unseen
from riskloom.schemas import CHECK, FINDING, UNRATED_RISK
from riskloom.sources.arrivals import build_min_max_filter
from riskloom.storage.store import Commit, Store, Table

log = logging.getLogger(__name__)

_FILE = {
    "upload_id": "bigint",
    "adapter": "string",
    "category": "string",
    "product": "string",
}
_RECORD = {**_FILE, "layout": "string", "record_no": "int"}
_PARTITION_COLUMNS = ("category", "adapter")

FINDINGS = Table("findings", {**_RECORD, **FINDING.columns}, _PARTITION_COLUMNS)
CHECKS = Table(
    "checks",
    {**_RECORD, **CHECK.columns, "risk_assigned": "boolean"},
    _PARTITION_COLUMNS,
)
REJECTS = Table(
    "rejects",
    {**_RECORD, "label": "string", "reason": "string", "content": "string"},
    _PARTITION_COLUMNS,
)
RECEIPTS = Table(
    "receipts",
    {
        "upload_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp",
        "verdict": "string",
    },
)
# Not partitioned by adapter, because uploaders can supply arbitrary adapter names.
QUARANTINE = Table(
    "quarantine",
    {
        **RECEIPTS.columns,
        "refusal": "string",
        "declared_adapter": "string",
        "product": "string",
        "media_type": "string",
        "body": "string",
    },
)


class UploadStore(Store):
    """Store for findings, checks, rejected records, and one receipt or quarantine row per processed file."""

    def load(self, uploads: DataFrame, ingest: Ingest) -> None:
        """Load uploads that are not yet recorded. Expects one row per id; rejected files are quarantined for `retry`."""
        commit = self.stage(uploads, ingest)
        if commit is None:
            log.info("no new uploads for %s", self.root)
        else:
            commit.publish()
            log.info(
                "published commit %d of %s; refused files are in its quarantine",
                commit.number,
                self.root,
            )

    def stage(self, uploads: DataFrame, ingest: Ingest) -> Commit | None:
        """Write new uploads to a commit that can be inspected before publishing. Return None if nothing is new."""
        uploads = self._new(uploads)
        return (
            None
            if uploads is None
            else self._staged(_build_output_rows(uploads, ingest), ingest)
        )

    def retry(
        self, ingest: Ingest, verdicts: Sequence[str] = tuple(REJECTION_REASONS)
    ) -> None:
        """Reprocess quarantined files with these verdicts from their stored bodies, e.g. after adding an adapter.

        Files that are now accepted are loaded and removed from quarantine in a single commit.
        """
        quarantined = self.read(QUARANTINE)
        should_retry = F.col("verdict").isin(*verdicts) & F.isnotnull("body")
        uploads = (
            quarantined.where(should_retry)
            .drop("verdict", "refusal")
            .withColumnRenamed("declared_adapter", "adapter")
        )
        remaining = quarantined.where(~should_retry).withColumn(
            "table", F.lit(QUARANTINE.name)
        )
        rows = _build_output_rows(uploads, ingest).unionByName(
            remaining, allowMissingColumns=True
        )
        with self._staged(rows, ingest) as commit:
            commit.supersede(QUARANTINE)

    def verdicts(self) -> DataFrame:
        """Return the persisted load history: one row per processed upload, accepted or rejected."""
        return self.read(RECEIPTS).union(
            self.read(QUARANTINE).select(*RECEIPTS.columns)
        )

    def _staged(self, rows: DataFrame, ingest: Ingest) -> Commit:
        target_names = {adapter.rules.kind.table for adapter in ingest.adapters}
        tables = [
            *(table for table in (FINDINGS, CHECKS) if table.name in target_names),
            REJECTS,
            RECEIPTS,
            QUARANTINE,
        ]
        commit = self.begin()
        self._write(commit, tables, rows, gather=len(ingest.adapters) > 1)
        return commit

    def _write(
        self, commit: Commit, tables: Sequence[Table], rows: DataFrame, gather: bool
    ) -> None:
        commit.write_together(tables, rows, gather)

    def _new(self, uploads: DataFrame) -> DataFrame | None:
        if not self.published_commits():
            return uploads
        # On-disk files have hashed ids, so only the timestamp range can prune the scan for them.
        history = self.verdicts().where(
            build_min_max_filter(uploads, "upload_id", "received_at")
        )
        new_uploads = unseen(
            uploads, history.join(uploads, "upload_id", "left_semi"), ["upload_id"]
        )
        return None if new_uploads.select("upload_id").isEmpty() else new_uploads


def _build_output_rows(uploads: DataFrame, ingest: Ingest) -> DataFrame:
    return ingest.run(uploads).withColumns(
        {
            "declared_adapter": F.col("adapter"),
            "risk": or_default("risk", UNRATED_RISK),
            "risk_assigned": F.isnull("risk"),
        }
    )
