"""Test the incremental bug-bounty export's stored tables, idempotent replay and join plans."""

from __future__ import annotations

import pytest

from riskloom.plans import bounty_sql
from riskloom.plans.bounty import listed_reports
from riskloom.plans.bounty_sync import (
    CHANGES,
    DETAILS,
    EXPORT,
    LISTED_REPORTS,
    find_new_listings,
    read_rows_by_key,
    sync_batch,
)
from riskloom.sources.arrivals import build_day_range_filters
from riskloom.sources.tables import read_tables
from riskloom.storage.store import Store
from tests.helpers import assert_matches_sql, plan_nodes, collect_rows, run_sql


@pytest.fixture(scope="module")
def synced(spark, sample_dir):
    pages_df, details_df = read_tables(
        spark, sample_dir, "bounty_pages", "bounty_details"
    )
    store = Store(spark)
    batches = [
        (pages_df.where(date_filter), details_df.where(date_filter))
        for date_filter in build_day_range_filters(details_df, "fetched_at", 2)
    ]
    for batch in batches:
        sync_batch(store, *batch)
    return store, batches


def test_incremental_export_matches_full_refresh(synced, sample_dir):
    store, _ = synced
    assert set(collect_rows(store.read(EXPORT).drop("report_key"))) == set(
        run_sql(sample_dir, bounty_sql.PENDING_EXPORT)[1]
    )
    assert store.read(EXPORT).groupBy(*EXPORT.key).count().where("count > 1").isEmpty()


def test_batch_replay_is_idempotent(synced, sample_dir):
    store, batches = synced
    commits = store.published_commits()
    for batch in batches:
        sync_batch(store, *batch)
    assert store.published_commits() == commits
    assert_matches_sql(store.read(CHANGES), sample_dir, bounty_sql.EXPORT_CHANGES)


def test_stored_tables_are_not_shuffled_before_join(synced):
    store, ((pages_df, _), _) = synced
    keys_df = listed_reports(pages_df)
    for df in (
        read_rows_by_key(store, DETAILS, keys_df),
        read_rows_by_key(store, LISTED_REPORTS, keys_df),
        find_new_listings(store, pages_df),
    ):
        (ancestors,) = [
            ancestors
            for node, ancestors in plan_nodes(df)
            if "riskloom_bounty" in node.nodeName()
        ]
        assert "Join" in next(
            name for name in reversed(ancestors) if "Join" in name or "Exchange" in name
        )
