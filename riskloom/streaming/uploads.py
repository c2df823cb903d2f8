"""Streaming ingestion of uploaded report files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.ingest.core import Ingest
from riskloom.ingest.store import CHECKS, FINDINGS, QUARANTINE, UploadStore
from riskloom.sources.arrivals import compute_arrival_bounds, arrived_within
from riskloom.sources.tables import read_tables, stream_table
from riskloom.streaming.runner import start_foreach_batch


def start_upload_ingest(
    uploads: DataFrame,
    ingest: Ingest,
    store: UploadStore,
    every: str | None = None,
    name: str = "uploads",
) -> StreamingQuery:
    """Load each micro-batch in one commit. The store skips already processed uploads to prevent duplicates."""
    return start_foreach_batch(
        uploads, lambda batch: store.load(batch, ingest), store, name, every
    )


def summarize_store(store: UploadStore) -> DataFrame:
    """Count each table's rows and uploads by adapter and label (finding risk, check status or quarantine verdict)."""
    rows = (
        store.read(FINDINGS)
        .selectExpr("'findings' AS store", "adapter", "risk AS label", "upload_id")
        .union(
            store.read(CHECKS).selectExpr(
                "'compliance'", "adapter", "status", "upload_id"
            )
        )
        .union(
            store.read(QUARANTINE).selectExpr(
                "'quarantine'", "declared_adapter", "verdict", "upload_id"
            )
        )
    )
    return rows.groupBy("store", "adapter", "label").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("upload_id").alias("upload_count"),
    )


def stream_upload_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Process the upload backlog in place, oldest first, and return the result of `summarize_store`.

    One query runs to completion for each arrival-time range in turn. Each range has its own checkpoint, so a later
    call resumes. If the table has grown and the ranges have changed, the store skips already processed uploads.
    """
    uploads, catalog = read_tables(spark, data_dir, "uploads", "adapters")
    store = UploadStore(spark, store_dir)
    ingest = Ingest(catalog=catalog)
    for after, until in compute_arrival_bounds(uploads, batches):
        upload_stream = stream_table(spark, data_dir, "uploads").where(
            arrived_within(after, until)
        )
        start_upload_ingest(
            upload_stream, ingest, store, name=f"uploads-{after}-{until}"
        ).awaitTermination()
    return summarize_store(store)
