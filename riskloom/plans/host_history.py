"""Network finding history, stored in files clustered by host."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.plans.scheduled import FINDING_HISTORY
from riskloom.schemas import FREE_TEXT_FIELDS, URGENT_RISKS
from riskloom.sources.arrivals import split_by_arrival_time
from riskloom.sources.tables import read_tables
from riskloom.storage.store import Store


def read_host_history(store: Store, host: str) -> DataFrame:
    """Read all stored findings for a host. After compaction, only row groups containing that host are read."""
    return FINDING_HISTORY.by_host.lookup(store, host)


def host_totals(history: DataFrame) -> DataFrame:
    """Return each host's finding, urgent finding and scan counts, scan date range, and total free-text length."""
    return history.groupBy("host").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("risk").isin(*URGENT_RISKS)).alias("urgent_count"),
        F.count_distinct("scan_id").alias("scan_count"),
        F.min("scan_date").alias("first_date"),
        F.max("scan_date").alias("last_date"),
        F.sum(sum(F.length(name).cast("bigint") for name in FREE_TEXT_FIELDS)).alias(
            "text_chars"
        ),
    )


def history_compaction(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, batches: int = 4
) -> DataFrame:
    """Load network scans in arrival order, compact by host before and after the last batch, and return `host_totals`."""
    records, scans = read_tables(spark, data_dir, "vuln_rows", "scans")
    store = Store(spark, store_dir)
    *earlier_batches, last_batch = split_by_arrival_time(scans, batches)
    for batch_group in (earlier_batches, [last_batch]):
        for batch in batch_group:
            FINDING_HISTORY.load(store, records, batch)
        FINDING_HISTORY.by_host.compact(store)
    return host_totals(FINDING_HISTORY.read(store))
