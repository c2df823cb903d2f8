"""Tests for streaming jobs with out-of-order input, restarts and replay of the last micro-batch."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pytest

from riskloom.sources.tables import stream_table
from riskloom.storage.store import Store
from riskloom.streaming import bounty, builds, controls, feed, results_sql
from tests.helpers import assert_matches_sql, assert_rows, at, read_rows, write_rows

STREAMS = {
    feed.stream_hourly_risk_counts: (results_sql.HOURLY_COUNTS, ["feed_lines"]),
    feed.stream_first_critical_alerts: (results_sql.CRITICAL_ALERTS, ["feed_lines"]),
    feed.stream_agent_runs: (results_sql.AGENT_RUNS, ["feed_lines"]),
    controls.stream_control_state: (results_sql.CONTROL_STATE, ["audit_rows"]),
    builds.stream_dependency_monitor: (
        results_sql.BUILD_COMPARISONS,
        ["package_reports"],
    ),
    bounty.stream_bounty_detail_join: (
        results_sql.DETAIL_MATCHES,
        ["bounty_pages", "bounty_details"],
    ),
}


def simulate_crash_before_commit(store_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the sink write but before Spark commits the batch."""
    latest_commit = max(
        store_dir.glob("_progress/*/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    for path in latest_commit.parent.iterdir():
        if path.name.lstrip(".").split(".")[0] == latest_commit.name:
            path.unlink()


@pytest.mark.parametrize("job", STREAMS)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, job
):
    expected_sql, tables = STREAMS[job]
    landing_dir = tmp_path / "landing"
    store_dir = tmp_path / "store"
    write_rows(landing_dir / "scans.parquet", "scans", read_rows(awkward_dir, "scans"))
    for run_index in range(2):
        if run_index:
            simulate_crash_before_commit(store_dir)
        for table in tables:
            rows = read_rows(awkward_dir, table)
            Random(0).shuffle(rows)
            write_rows(
                landing_dir / f"{table}.parquet" / f"{run_index}.parquet",
                table,
                rows[run_index::2],
            )
        result_df = job(spark, str(landing_dir), str(store_dir))
    assert_matches_sql(result_df, awkward_dir, expected_sql)


def test_hourly_counts_include_late_lines_and_ignore_duplicates(spark, tmp_path):
    common_fields = {
        "agent": "a",
        "received_at": at(days=9),
        "payload": '{"severity": "low"}',
    }
    for run_index, days in enumerate([[9], [9, 0]]):
        lines = [
            {"line_id": day, "emitted_at": at(days=day), **common_fields}
            for day in days
        ]
        write_rows(
            tmp_path / "feed_lines.parquet" / f"{run_index}.parquet",
            "feed_lines",
            lines,
        )
        counts_df = feed.stream_hourly_risk_counts(
            spark, str(tmp_path), str(tmp_path / "store")
        )
    assert_rows(counts_df, [(at(days=9), "LOW", 1, 0), (at(), "LOW", 1, 1)])


def test_late_line_merges_two_sessions_in_running_stream(spark, tmp_path):
    def ingest_and_sessionize(*minutes):
        lines = [
            {"line_id": n, "agent": "a", "emitted_at": at(minutes=n), "payload": "{}"}
            for n in minutes
        ]
        write_rows(tmp_path / "incoming.parquet", "feed_lines", lines)
        (tmp_path / "incoming.parquet").rename(
            tmp_path / "feed_lines.parquet" / f"{minutes[0]}.parquet"
        )
        query.processAllAvailable()
        return feed.sessionize_agent_activity(store.read(feed.AGENT_ACTIVITY))

    (tmp_path / "feed_lines.parquet").mkdir()
    store = Store(spark)
    query = feed.start_feed_summaries(
        stream_table(spark, str(tmp_path), "feed_lines"),
        store,
        every="100 milliseconds",
    )
    try:
        assert ingest_and_sessionize(0, 60).count() == 2
        assert_rows(ingest_and_sessionize(30), [("a", at(), at(minutes=60), 3, 0)])
    finally:
        query.stop()
