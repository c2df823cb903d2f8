"""Incremental summaries of the agent feed. Each line is counted exactly once, even if late or redelivered.

The stream is stateless. Lines are deduplicated against a stored table of processed IDs, which each micro-batch
reads only for its own ID range. New lines are parsed once, and their IDs and all summary updates are committed
atomically. A micro-batch reads and writes only the summary buckets for its own weeks or hosts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    elapsed_micros,
    period_start,
)
from riskloom.operators.joins import unseen
from riskloom.plans.feed import conform_messages, parse_lines
from riskloom.sources.arrivals import build_min_max_filter
from riskloom.sources.tables import stream_table
from riskloom.storage.buckets import HashBuckets, RangeBuckets
from riskloom.storage.store import Store, Table
from riskloom.storage.workspace import materialize
from riskloom.streaming.runner import start_foreach_batch

LATENESS_THRESHOLD = HOUR
RUN_GAP = 30 * MINUTE
BUCKET_SECONDS = 28 * DAY // SECOND

SEEN_LINES = Table("seen_lines", {"line_id": "bigint"})

HOURLY_COUNTS = Table(
    "hourly_counts",
    {
        "hour_start": "timestamp",
        "risk": "string",
        "line_count": "bigint",
        "late_count": "bigint",
    },
    key=("hour_start", "risk"),
    buckets=RangeBuckets("hour_start", BUCKET_SECONDS),
)

CRITICAL_ALERTS = Table(
    "critical_alerts",
    {
        "host": "string",
        "port": "bigint",
        "name": "string",
        "first_line_id": "bigint",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
        "sightings": "bigint",
    },
    key=("host", "port", "name"),
    buckets=HashBuckets(("host",)),
)

AGENT_ACTIVITY = Table(
    "agent_activity",
    {
        "agent": "string",
        "slot": "timestamp",
        "first_at": "timestamp",
        "last_at": "timestamp",
        "line_count": "bigint",
        "unreadable_count": "bigint",
    },
    key=("agent", "slot"),
    buckets=RangeBuckets("slot", BUCKET_SECONDS),
)


def start_feed_summaries(
    lines: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Keep `HOURLY_COUNTS`, `CRITICAL_ALERTS` and `AGENT_ACTIVITY` up to date."""
    return start_foreach_batch(
        lines,
        lambda batch: merge_new_lines(store, batch),
        store,
        SEEN_LINES.name,
        every,
    )


def merge_new_lines(store: Store, lines: DataFrame) -> None:
    """Record unprocessed lines in `SEEN_LINES` and merge them into all summaries. Idempotent on replay."""
    seen_ids = store.read(SEEN_LINES).where(build_min_max_filter(lines, "line_id"))
    parsed = parse_lines(
        unseen(lines.dropDuplicates(["line_id"]), seen_ids, ["line_id"])
    )
    metadata_cols = ["line_id", "agent", "emitted_at", "received_at", "route"]
    new_lines = materialize(
        conform_messages(parsed, metadata_cols).select(
            *metadata_cols, "reason", "risk", *CRITICAL_ALERTS.key
        )
    )
    findings = new_lines.where("route = 'vulnerability' AND reason IS NULL")
    with store.begin() as commit:
        commit.write(
            SEEN_LINES, new_lines.select("line_id").sortWithinPartitions("line_id")
        )
        commit.write(HOURLY_COUNTS, _merge_hourly_counts(store, findings))
        commit.write(CRITICAL_ALERTS, _merge_critical_alerts(store, findings))
        commit.write(AGENT_ACTIVITY, _merge_agent_activity(store, new_lines))


def stream_hourly_risk_counts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update the summaries and return finding counts by hour and risk, with the number over an hour late."""
    return _process_backlog(spark, data_dir, store_dir).read(HOURLY_COUNTS)


def stream_first_critical_alerts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update the summaries and return one alert per critical finding. Late events only update the existing alert."""
    return _process_backlog(spark, data_dir, store_dir).read(CRITICAL_ALERTS)


def stream_agent_runs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update the summaries and return each agent's scan runs."""
    return sessionize_agent_activity(
        _process_backlog(spark, data_dir, store_dir).read(AGENT_ACTIVITY)
    )


def sessionize_agent_activity(activity: DataFrame) -> DataFrame:
    """Sessionize each agent's time slots into runs, splitting on inactivity gaps longer than `RUN_GAP`."""
    # Window partitions stay small: an agent has at most 48 slots per day, regardless of line volume.
    agent_window = Window.partitionBy("agent").orderBy("slot")
    exceeds_gap = (
        elapsed_micros(F.lag("last_at").over(agent_window), "first_at") > RUN_GAP
    )
    slots = activity.withColumn("starts_run", exceeds_gap).withColumn(
        "run", F.count_if("starts_run").over(agent_window)
    )
    return (
        slots.groupBy("agent", "run")
        .agg(
            F.expr("min(first_at) AS run_start"),
            F.expr("max(last_at) AS run_end"),
            F.expr("sum(line_count) AS line_count"),
            F.expr("sum(unreadable_count) AS unreadable_count"),
        )
        .drop("run")
    )


def _process_backlog(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> Store:
    store = Store(spark, store_dir)
    start_feed_summaries(
        stream_table(spark, data_dir, "feed_lines"), store
    ).awaitTermination()
    return store


def _merge_hourly_counts(store: Store, findings: DataFrame) -> DataFrame:
    is_late = elapsed_micros("emitted_at", "received_at") > LATENESS_THRESHOLD
    rows = findings.select(
        period_start("emitted_at", HOUR), "risk", F.lit(1), is_late.cast("int")
    )
    return _merge_aggregates(
        store, HOURLY_COUNTS, rows, "sum(line_count)", "sum(late_count)"
    )


def _merge_critical_alerts(store: Store, findings: DataFrame) -> DataFrame:
    critical = findings.where("risk = 'CRITICAL'")
    rows = critical.select(
        *CRITICAL_ALERTS.key, "line_id", "emitted_at", "emitted_at", F.lit(1)
    )
    first_line = "min(struct(first_seen, first_line_id)).first_line_id"
    return _merge_aggregates(
        store,
        CRITICAL_ALERTS,
        rows,
        first_line,
        "min(first_seen)",
        "max(last_seen)",
        "sum(sightings)",
    )


def _merge_agent_activity(store: Store, lines: DataFrame) -> DataFrame:
    """Aggregate each agent's lines into tumbling windows of length `RUN_GAP`, which cannot span two runs.

    Unlike a session window, this spreads a high-volume agent across tasks and never requires retractions.
    """
    slot = period_start("emitted_at", RUN_GAP)
    unreadable = F.expr("int(route = 'unreadable')")
    rows = lines.select("agent", slot, "emitted_at", "emitted_at", F.lit(1), unreadable)
    count_exprs = ("sum(line_count)", "sum(unreadable_count)")
    return _merge_aggregates(
        store, AGENT_ACTIVITY, rows, "min(first_at)", "max(last_at)", *count_exprs
    )


def _merge_aggregates(
    store: Store, table: Table, rows: DataFrame, *agg_exprs: str
) -> DataFrame:
    """Return updated aggregates for the keys in `rows`. `agg_exprs` combine rows that have the table's schema."""

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*table.key).agg(*map(F.expr, agg_exprs)).toDF(*table.columns)

    rows = rows.toDF(*table.columns)
    incoming = aggregate(rows)
    return aggregate(
        incoming.union(
            store.read(table, touching=rows).join(
                incoming, list(table.key), "left_semi"
            )
        )
    )
