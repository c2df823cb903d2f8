"""Load jobs for uploads from multiple tools, routing each file to its declared adapter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.adapters import ALL_ADAPTERS, FINDING_ADAPTERS
from riskloom.ingest.core import ACCEPTED, Ingest
from riskloom.ingest.store import CHECKS, FINDINGS, UploadStore
from riskloom.ingest.validated import ValidatedStore
from riskloom.operators.ordered import latest_per_group
from riskloom.operators.sizing import broadcast_if_few_rows, broadcast_if_small
from riskloom.schemas import CHECK, FINDING, URGENT_RISKS, RecordSchema
from riskloom.sources.arrivals import split_by_arrival_time
from riskloom.sources.tables import read_tables
from riskloom.storage.buckets import HashBuckets
from riskloom.storage.store import Store, Table
from riskloom.storage.workspace import materialize

# The current report for each product and tool: its findings, plus a marker row with record_no 0
# so that reports with no findings are still tracked.
CURRENT_REPORTS = Table(
    "current_reports",
    {
        "product": "string",
        "adapter": "string",
        "upload_id": "bigint",
        "received_at": "timestamp",
        "record_no": "int",
        **FINDING.columns,
    },
    key=("product", "adapter"),
    buckets=HashBuckets(("product",)),
)


def load_kind(
    store: UploadStore, uploads: DataFrame, catalog: DataFrame, schema: RecordSchema
) -> None:
    """Load new uploads from all tools that produce `schema` records, and quarantine uploads from unknown tools.

    Files of the other record type are left for a separate load, which may use the same store. Rows are stored by
    category, so even built-in adapters must be registered in the catalog.
    """
    adapters = [adapter for adapter in ALL_ADAPTERS if adapter.rules.kind is schema]
    excluded_adapters = broadcast_if_small(catalog).where(
        F.col("plugin_type") != schema.plugin_type
    )
    uploads = uploads.join(excluded_adapters, "adapter", "left_anti")
    store.load(uploads, Ingest(adapters, catalog))


def findings_store_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load all vulnerability reports and return the stored findings of every tool, with lineage columns."""
    store = UploadStore(spark, store_dir)
    load_kind(store, *read_tables(spark, data_dir, "uploads", "adapters"), FINDING)
    return store.read(FINDINGS).select(
        "upload_id", "adapter", "category", "product", *FINDING.columns
    )


def compliance_store_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load all compliance reports and return the stored checks. Unrated checks default to MEDIUM risk."""
    store = UploadStore(spark, store_dir)
    load_kind(store, *read_tables(spark, data_dir, "uploads", "adapters"), CHECK)
    return store.read(CHECKS).select(
        "upload_id", "adapter", "product", *CHECK.columns, "risk_assigned"
    )


def summarize_uploads(store: UploadStore) -> DataFrame:
    """Return each processed upload's recorded verdict, with its counts of stored and urgent findings."""
    counts = (
        store.read(FINDINGS)
        .groupBy("upload_id")
        .agg(
            F.count("*").alias("stored_findings"),
            F.count_if(F.col("risk").isin(*URGENT_RISKS)).alias("urgent_findings"),
        )
    )
    return (
        store.verdicts()
        .select("upload_id", "verdict")
        .join(counts, "upload_id", "left")
        .fillna(0)
    )


def store_incremental_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Backfill the store in arrival order and return the result of `summarize_uploads`.

    To exercise crash recovery, the last batch is staged without being committed, then retried.
    """
    uploads, catalog = read_tables(spark, data_dir, "uploads", "adapters")
    store = UploadStore(spark, store_dir)
    ingest = Ingest(catalog=catalog)
    *earlier_batches, last_batch = split_by_arrival_time(uploads, batches)
    for batch in earlier_batches:
        store.load(batch, ingest)
    store.stage(last_batch, ingest)

    restarted_store = UploadStore(spark, store.root)
    restarted_store.load(last_batch, ingest)
    return summarize_uploads(restarted_store)


def validated_store_publish(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Publish only the uploads whose rows all pass validation, and return each upload's outcome.

    To exercise crash recovery, the last batch is staged without being published, then retried.
    """
    uploads, catalog = read_tables(spark, data_dir, "uploads", "adapters")
    store = ValidatedStore(spark, store_dir)
    ingest = Ingest(catalog=catalog)
    *earlier_batches, last_batch = split_by_arrival_time(uploads, batches)
    for batch in earlier_batches:
        store.load(batch, ingest)
    store.stage(last_batch, ingest)

    restarted_store = ValidatedStore(spark, store.root)
    restarted_store.load(last_batch, ingest)
    return restarted_store.outcomes()


def merge_current_reports(store: Store, uploads: DataFrame, ingest: Ingest) -> None:
    """Upsert the latest accepted upload for each product and tool, if it is newer than the stored report.

    The latest uploads are selected using one metadata row per file, so superseded reports are never exploded into
    records. Only changed keys are written, and their previous findings are removed in the same commit.
    """
    report_cols = [*CURRENT_REPORTS.key, "upload_id", "received_at"]
    incoming = (
        ingest.screen(uploads)
        .where(F.col("verdict") == ACCEPTED)
        .selectExpr(*report_cols, "false AS stored")
    )
    existing = store.read(CURRENT_REPORTS, touching=uploads).where("record_no = 0")
    existing = existing.selectExpr(*report_cols, "true AS stored")
    latest = latest_per_group(
        incoming.union(existing),
        CURRENT_REPORTS.key,
        ["received_at", "upload_id", "stored"],
    )
    upsert_ids = broadcast_if_few_rows(
        materialize(latest.where("NOT stored").select("upload_id"))
    )
    rows = ingest.run(uploads.join(upsert_ids, "upload_id", "left_semi")).where(
        "table IN ('receipts', 'findings')"
    )
    store.write(CURRENT_REPORTS, rows.select(*CURRENT_REPORTS.columns))


def current_report_findings(store: Store) -> DataFrame:
    return (
        store.read(CURRENT_REPORTS)
        .where("record_no > 0")
        .drop("received_at", "record_no")
    )


def reupload_replace_merge(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge the uploads batch by batch and return the findings of each product's latest report per tool."""
    uploads, catalog = read_tables(spark, data_dir, "uploads", "adapters")
    store = Store(spark, store_dir)
    for batch in split_by_arrival_time(uploads, batches):
        merge_current_reports(store, batch, Ingest(FINDING_ADAPTERS, catalog))
    return current_report_findings(store)
