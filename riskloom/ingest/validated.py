"""A store that runs data quality checks on write and publishes each upload in full or not at all."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from riskloom.adapters import FREE_FORM_IDS, SOURCE_LINE_PORTS
from riskloom.functions.expressions import is_one_of
from riskloom.functions.text import null_text
from riskloom.ingest.store import (
    CHECKS,
    FINDINGS,
    QUARANTINE,
    RECEIPTS,
    REJECTS,
    UploadStore,
)
from riskloom.operators.joins import lookup
from riskloom.operators.sizing import broadcast_if_few_rows
from riskloom.operators.validation import (
    broken_rules,
    check_violations,
    finding_violations,
)
from riskloom.schemas import SOURCE_FIELDS
from riskloom.storage.store import Commit, Table
from riskloom.storage.workspace import materialize

log = logging.getLogger(__name__)

# All findings or checks from uploads with at least one invalid row, along with each row's rule violations.
HELD = Table(
    "held", {**FINDINGS.columns, **CHECKS.columns, "broken_rules": "array<string>"}
)
# Receipts in this store also include per-file record counts.
COUNTS = {"records_in": "bigint", "records_kept": "bigint", "bad_rows": "bigint"}
COUNTED_RECEIPTS = Table(
    RECEIPTS.name, {**RECEIPTS.columns, "declared_adapter": "string", **COUNTS}
)

PUBLISHED_TABLES = (FINDINGS.name, CHECKS.name)
RECORD_TABLES = (*PUBLISHED_TABLES, HELD.name, REJECTS.name)


class LoadValidationError(RuntimeError):
    """Raised when a load fails post-write reconciliation. Nothing from the load is published."""


class ValidatedStore(UploadStore):
    """An `UploadStore` that only publishes findings and checks that pass the data quality rules.

    Records are conformed and validated in one scan of the files. If any row violates a rule, all findings or checks
    of that upload go to `HELD`. Each task writes its own rows, so a file read in parts is also written in parts.
    The commit is published only if the metrics observed during the write pass validation.
    """

    def outcomes(self) -> DataFrame:
        """Return each upload's `outcome` ('published', 'held' or 'refused'), `COUNTS` and `published_rows`."""
        accepted = self.read(COUNTED_RECEIPTS).withColumn(
            "outcome", F.expr("IF(bad_rows > 0, 'held', 'published')")
        )
        rejected = self.read(QUARANTINE).selectExpr(
            "upload_id", "declared_adapter", "'refused' AS outcome"
        )
        uploads = accepted.unionByName(rejected, allowMissingColumns=True).selectExpr(
            "upload_id", "declared_adapter AS adapter", "outcome", *COUNTS
        )
        published = (
            self.read(FINDINGS)
            .select("upload_id")
            .union(self.read(CHECKS).select("upload_id"))
        )
        counts = published.groupBy("upload_id").agg(
            F.count("*").alias("published_rows")
        )
        return uploads.join(counts, "upload_id", "left").fillna(0)

    def _write(
        self, commit: Commit, tables: Sequence[Table], rows: DataFrame, gather: bool
    ) -> None:
        tables = [
            *(COUNTED_RECEIPTS if table is RECEIPTS else table for table in tables),
            HELD,
        ]
        metrics = Observation()
        # Observe in the final stage, where Spark counts each task once even if it is retried.
        observed = apply_quality_checks(rows).observe(metrics, *_metrics())
        commit.write_together(tables, observed, gather=False)
        log.info("commit %d of %s: %s", commit.number, self.root, metrics.get)
        _validate_load_metrics(
            metrics.get,
            _count_written_rows(
                commit, [table for table in tables if table.name in RECORD_TABLES]
            ),
        )


def apply_quality_checks(rows: DataFrame) -> DataFrame:
    """Add `broken_rules` and per-upload `records_kept` and `bad_rows`, and route failing uploads' rows to `HELD`."""
    rows = rows.withColumns(
        {name: null_text() for name in SOURCE_FIELDS if name not in rows.columns}
    )
    finding_rules = finding_violations(
        is_one_of("adapter", FREE_FORM_IDS), is_one_of("adapter", SOURCE_LINE_PORTS)
    )
    table = F.col("table")
    violations = F.when(table == FINDINGS.name, broken_rules(finding_rules))
    validation_cols = {
        "broken_rules": violations.when(
            table == CHECKS.name, broken_rules(check_violations())
        ),
        "content": F.when(table == REJECTS.name, F.col("content")),
        "records_in": F.col("records_in").cast("bigint"),
    }
    validated = materialize(rows.withColumns(validation_cols))
    upload_counts = validated.groupBy("upload_id").agg(
        F.count("broken_rules").alias("records_kept"),
        F.count_if(F.size("broken_rules") > 0).alias("bad_rows"),
    )
    with_counts = lookup(
        validated,
        broadcast_if_few_rows(materialize(upload_counts)),
        ["upload_id"],
        "left",
    )
    is_held = F.isnotnull("broken_rules") & (F.col("bad_rows") > 0)
    return with_counts.withColumn("table", F.when(is_held, HELD.name).otherwise(table))


def _metrics() -> list[Column]:
    return [
        F.expr(
            f"zeroifnull(sum(IF(table = '{RECEIPTS.name}', records_in, 0))) AS records_read"
        ),
        F.count_if(
            is_one_of("table", PUBLISHED_TABLES) & (F.size("broken_rules") > 0)
        ).alias("bad_rows_let_through"),
        *(F.count_if(F.col("table") == name).alias(name) for name in RECORD_TABLES),
    ]


def _count_written_rows(commit: Commit, tables: Sequence[Table]) -> dict[str, int]:
    """Count the rows written to each table. Only the Parquet footers need to be read."""
    table_dfs = (
        commit.read(table).select(F.lit(table.name).alias("table")) for table in tables
    )
    return dict(reduce(DataFrame.union, table_dfs).groupBy("table").count().collect())


def _validate_load_metrics(
    metrics: Mapping[str, int], written_counts: Mapping[str, int]
) -> None:
    routed_counts = {name: metrics[name] for name in RECORD_TABLES if metrics[name]}
    if metrics["records_read"] != sum(routed_counts.values()):
        raise LoadValidationError(
            f"{metrics['records_read']} records were read, but the rows made of them are {routed_counts}"
        )
    if routed_counts != written_counts:
        raise LoadValidationError(
            f"the rows to be written were {routed_counts}, but the files hold {written_counts}"
        )
    if metrics["bad_rows_let_through"]:
        raise LoadValidationError(
            f"{metrics['bad_rows_let_through']} rows that fail the acceptance checks were not held"
        )
