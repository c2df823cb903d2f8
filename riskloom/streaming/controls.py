"""Track the current status of every compliance control on every host."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.plans.compliance import CONTROL_KEY, get_latest_results
from riskloom.sources.tables import read_table, stream_table
from riskloom.storage.buckets import HashBuckets
from riskloom.storage.store import Store, Table
from riskloom.streaming.runner import start_upserts

CONTROL_STATE = Table(
    "control_state",
    {
        "host": "string",
        "control": "string",
        "status": "string",
        "scan_id": "bigint",
        "scanned_at": "timestamp",
        "last_failed_at": "timestamp",
    },
    key=CONTROL_KEY,
    buckets=HashBuckets(("host",)),
)


def start_control_state(
    records: DataFrame, scans: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert each control's latest result. A late-arriving scan never overwrites a newer one."""
    return start_upserts(
        get_latest_results(records, scans), store, CONTROL_STATE, every
    )


def stream_control_state(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update and return the control state table."""
    store = Store(spark, store_dir)
    records = stream_table(spark, data_dir, "audit_rows")
    start_control_state(
        records, read_table(spark, data_dir, "scans"), store
    ).awaitTermination()
    return store.read(CONTROL_STATE)
