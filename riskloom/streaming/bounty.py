"""Join bug-bounty list pages to the report details fetched shortly after them.

Either side can arrive arbitrarily late, so a stream-stream join would need unbounded state. Instead, join keys
and timestamps are stored in tables partitioned by week, and each micro-batch reads only the weeks it can match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.times import HOUR, SECOND, elapsed_micros, to_whole_units
from riskloom.operators.joins import unseen
from riskloom.plans.bounty import listed_reports, parse_valid_details
from riskloom.sources.tables import stream_table
from riskloom.storage.buckets import RangeBuckets
from riskloom.storage.store import Store, Table
from riskloom.storage.workspace import materialize
from riskloom.streaming.runner import start_foreach_batch

MAX_DETAIL_WAIT = HOUR
WEEK = 7 * 24 * HOUR

REPORT_COLUMNS = {"request_id": "bigint", "item_no": "int", "report_key": "string"}
FETCH_COLUMNS = {"fetched_at": "timestamp", "week": "bigint"}

LISTED_REPORTS = Table(
    "listed_reports", {**REPORT_COLUMNS, **FETCH_COLUMNS}, partition_by=("week",)
)
FETCHED_DETAILS = Table(
    "fetched_details",
    {"fetch_id": "bigint", "report_key": "string", **FETCH_COLUMNS},
    ("week",),
)
DETAIL_MATCHES = Table(
    "detail_matches",
    {
        **REPORT_COLUMNS,
        "fetch_id": "bigint",
        "wait_seconds": "bigint",
        "week": "bigint",
    },
    key=("week", "request_id", "item_no"),
    buckets=RangeBuckets("week", 4),
)


def start_detail_join(
    pages: DataFrame, details: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain `DETAIL_MATCHES`, a left join of listed reports to details fetched within `MAX_DETAIL_WAIT`."""
    reports = listed_reports(pages).select(*REPORT_COLUMNS, "fetched_at")
    valid_details = parse_valid_details(details).select(
        "fetch_id", "report_key", "fetched_at"
    )
    events = reports.unionByName(valid_details, allowMissingColumns=True).withColumn(
        "week", _time_bucket(WEEK)
    )
    return start_foreach_batch(
        events,
        lambda batch: _process_batch(store, batch),
        store,
        DETAIL_MATCHES.name,
        every,
    )


def stream_bounty_detail_join(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Process all available pages and details, and return the matches."""
    store = Store(spark, store_dir)
    pages, details = (
        stream_table(spark, data_dir, name)
        for name in ("bounty_pages", "bounty_details")
    )
    start_detail_join(pages, details, store).awaitTermination()
    return store.read(DETAIL_MATCHES).drop("week")


def _process_batch(store: Store, batch: DataFrame) -> None:
    """Append new rows and recompute matches for reports that are new or have a new detail. Idempotent on replay."""
    batch = materialize(batch)
    candidate_weeks = F.explode(
        F.array(
            _time_bucket(WEEK, -MAX_DETAIL_WAIT), _time_bucket(WEEK, MAX_DETAIL_WAIT)
        )
    )
    partition_filter = F.col("week").isin(
        [week for (week,) in batch.select(candidate_weeks).distinct().collect()]
    )
    reports, details = (
        store.read(table).where(partition_filter)
        for table in (LISTED_REPORTS, FETCHED_DETAILS)
    )
    new_reports = unseen(
        batch.where("fetch_id IS NULL").select(reports.columns), reports, ["request_id"]
    )
    new_details = unseen(
        batch.where("fetch_id IS NOT NULL").select(details.columns),
        details,
        ["fetch_id"],
    )

    affected_reports = new_reports.union(
        _join_details(reports, new_details, "left_semi")
    )
    matches = _join_details(
        affected_reports, details.union(new_details), "left"
    ).select(
        *REPORT_COLUMNS,
        "fetch_id",
        to_whole_units(elapsed_micros("fetched_at", "answered_at"), SECOND).alias(
            "wait_seconds"
        ),
        "week",
    )
    with store.begin() as commit:
        commit.write(LISTED_REPORTS, new_reports)
        commit.write(FETCHED_DETAILS, new_details)
        commit.write(DETAIL_MATCHES, matches)


def _join_details(reports: DataFrame, details: DataFrame, how: str) -> DataFrame:
    # Add the time bucket to the join key to reduce skew: a frequently listed report is spread across tasks,
    # and each listing is compared only with the details from two time buckets.
    time_buckets = F.explode(
        F.array(_time_bucket(MAX_DETAIL_WAIT), _time_bucket(MAX_DETAIL_WAIT) - 1)
    )
    candidates = details.select("fetch_id", "report_key", "fetched_at", time_buckets)
    candidates = candidates.toDF("fetch_id", "answered_key", "answered_at", "period")
    same_key = (F.col("report_key") == F.col("answered_key")) & (
        _time_bucket(MAX_DETAIL_WAIT) == F.col("period")
    )
    return reports.join(
        candidates,
        same_key
        & elapsed_micros("fetched_at", "answered_at").between(0, MAX_DETAIL_WAIT),
        how,
    )


def _time_bucket(width_micros: int, offset_micros: int = 0) -> Column:
    return to_whole_units(F.unix_micros("fetched_at") + offset_micros, width_micros)
