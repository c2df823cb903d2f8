"""Reports on ingestion outcomes and rejection reasons for uploads and their records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.adapters import (
    CHECK_ADAPTERS,
    FINDING_ADAPTERS,
    FREE_FORM_IDS,
    SOURCE_LINE_PORTS,
)
from riskloom.ingest.core import ACCEPTED, Ingest
from riskloom.ingest.store import QUARANTINE, REJECTS
from riskloom.operators.joins import lookup
from riskloom.operators.validation import validate_checks, validate_findings
from riskloom.schemas import CHECK, FINDING
from riskloom.sources.tables import read_tables
from riskloom.storage.store import Table, stored
from riskloom.storage.workspace import materialize

# Each run overwrites these tables, so they are separate from the tables that loads append to.
QUARANTINED_FILES = Table("screening_quarantine", QUARANTINE.columns)
REJECTED_RECORDS = Table("screening_rejects", REJECTS.columns)


def admitted_media_types(uploads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count files for each declared (adapter, media type) pair and flag whether the pair is accepted."""
    file_counts = uploads.groupBy("adapter", "media_type").agg(
        F.count("*").alias("file_count")
    )
    return (
        Ingest(catalog=catalog)
        .route(file_counts)
        .selectExpr(*file_counts.columns, "format IS NOT NULL AS admitted")
    )


def media_type_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which media types each adapter accepts or rejects, without reading file bodies."""
    return admitted_media_types(*read_tables(spark, data_dir, "uploads", "adapters"))


def upload_screening(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return a verdict for every upload without loading it, and write rejected uploads to a quarantine table."""
    uploads, catalog = read_tables(spark, data_dir, "uploads", "adapters")
    is_rejected = F.col("verdict") != ACCEPTED
    screened = (
        Ingest(catalog=catalog)
        .screen(uploads)
        .withColumns(
            {
                "declared_adapter": F.col("adapter"),
                "body": F.when(is_rejected, F.col("body")),
            }
        )
    )
    screened = materialize(screened.select(*QUARANTINED_FILES.columns))
    stored(spark, store_dir, QUARANTINED_FILES, screened.where(is_rejected))
    return screened.selectExpr("upload_id", "declared_adapter AS adapter", "verdict")


def find_duplicate_files(uploads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return duplicates among the accepted uploads of each product and adapter, with the earliest upload's ID.

    Files are compared by SHA-256 digest to avoid shuffling their bodies. Rejected files were never stored, so they
    count as neither duplicates nor originals.
    """
    dedup_keys = ["product", "adapter", "digest"]
    accepted = (
        Ingest(catalog=catalog).screen(uploads).where(F.col("verdict") == ACCEPTED)
    )
    files = accepted.withColumn("digest", F.sha2("body", 256))
    files = materialize(files.select(*dedup_keys, "upload_id", "received_at"))
    originals = files.groupBy(*dedup_keys).agg(
        F.expr("min(struct(received_at, upload_id)) AS original")
    )
    return (
        lookup(files, originals, dedup_keys)
        .where("upload_id != original.upload_id")
        .selectExpr(
            "upload_id",
            "product",
            "adapter",
            "original.upload_id AS original_upload_id",
        )
    )


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports that were re-uploaded under a new ID, which duplicates their findings in the store."""
    return find_duplicate_files(*read_tables(spark, data_dir, "uploads", "adapters"))


def rejected_records(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write records dropped from accepted files to a reject table and return their labels and rejection reasons."""
    uploads, catalog = read_tables(spark, data_dir, "uploads", "adapters")
    rejects = (
        Ingest(catalog=catalog)
        .run(uploads)
        .where("table = 'rejects'")
        .select(*REJECTED_RECORDS.columns)
    )
    return stored(spark, store_dir, REJECTED_RECORDS, rejects).select(
        "upload_id", "adapter", "label", "reason"
    )


def reconcile_record_counts(ingested: DataFrame) -> DataFrame:
    """Count the records read, kept and dropped for each accepted file, and classify its load outcome."""
    accepted = ingested.where(F.col("verdict") == ACCEPTED)
    counts = accepted.groupBy("upload_id", "adapter").agg(
        F.expr("bigint(max(record_no)) AS records_in"),
        F.expr("count_if(table IN ('findings', 'checks')) AS records_kept"),
        F.expr("count_if(table = 'rejects') AS records_dropped"),
    )
    outcome_sql = "CASE WHEN records_in = 0 THEN 'empty' WHEN records_kept = 0 THEN 'all_dropped' ELSE 'loaded' END"
    return counts.withColumn("outcome", F.expr(outcome_sql))


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile input and output record counts for every accepted file."""
    uploads, catalog = read_tables(spark, data_dir, "uploads", "adapters")
    return reconcile_record_counts(Ingest(catalog=catalog).run(uploads))


def findings_contract_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each adapter's findings against the data contract."""
    uploads, catalog = read_tables(spark, data_dir, "uploads", "adapters")
    findings = (
        Ingest(FINDING_ADAPTERS, catalog, registered_only=False)
        .run(uploads)
        .where("table = 'findings'")
    )
    return validate_findings(
        findings.select("adapter", *FINDING.columns),
        by=["adapter"],
        free_form_id=F.col("adapter").isin(*FREE_FORM_IDS),
        port_is_line=F.col("adapter").isin(*SOURCE_LINE_PORTS),
    )


def compliance_contract_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each adapter's compliance checks against the data contract."""
    uploads, catalog = read_tables(spark, data_dir, "uploads", "adapters")
    checks = (
        Ingest(CHECK_ADAPTERS, catalog, registered_only=False)
        .run(uploads)
        .where("table = 'checks'")
    )
    return validate_checks(checks.select("adapter", *CHECK.columns), by=["adapter"])
