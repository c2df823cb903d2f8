"""Incrementally update the bug-bounty export from newly fetched pages and details.

Stored tables are bucketed by report key. Each run parses only its own batch and shuffles it to match the buckets,
so stored rows are never reparsed or shuffled. Only changed rows are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.times import utc_date
from riskloom.plans.bounty import (
    listed_reports,
    extract_report_fields,
    parse_valid_details,
)
from riskloom.plans.bounty_export import CSV_HEADERS, REPORT_PATHS, with_export_columns
from riskloom.sources.arrivals import build_day_range_filters
from riskloom.sources.tables import read_tables
from riskloom.storage.buckets import HashBuckets
from riskloom.storage.store import Store, Table
from riskloom.storage.workspace import materialize

_REPORT_KEY_BUCKETS = HashBuckets(("report_key",), for_joins=True)
_REPORT_KEY_COLUMNS = {"program_slug": "string", "report_key": "string"}
# Schema of a report's export row. The struct is null if the report is not exported.
_EXPORTED_SCHEMA = f"struct<{','.join(f'{name}:string' for name in CSV_HEADERS)}>"

LISTED_REPORTS = Table(
    "bounty_listed",
    {**_REPORT_KEY_COLUMNS, "listed_on": "date"},
    buckets=_REPORT_KEY_BUCKETS,
)
DETAILS = Table(
    "bounty_current_details",
    {"report_key": "string", "fetch_id": "bigint", "exported": _EXPORTED_SCHEMA},
    key=("report_key",),
    buckets=_REPORT_KEY_BUCKETS,
)
EXPORT = Table(
    "bounty_current_export",
    {**_REPORT_KEY_COLUMNS, **dict.fromkeys(CSV_HEADERS, "string")},
    key=tuple(_REPORT_KEY_COLUMNS),
    buckets=HashBuckets(("report_key",)),
    removed_if="risk IS NULL",
)
CHANGES = Table(
    "bounty_export_changes",
    {
        **_REPORT_KEY_COLUMNS,
        "change_date": "date",
        "change": "string",
        "fetch_id": "bigint",
        **dict.fromkeys(["risk", "host", "name"], "string"),
    },
)


def sync_batch(store: Store, pages: DataFrame, details: DataFrame) -> None:
    """Apply a batch of pages and details covering whole UTC days, which must not precede an earlier batch's days.

    All four tables are updated in one commit. Replaying a batch is idempotent: listings that are already stored
    and details that are no newer than the stored version are ignored.
    """
    listings = materialize(find_new_listings(store, pages))
    versions = materialize(build_detail_versions(store, details, listings))
    changes = materialize(compute_export_changes(store, listings, versions))
    if listings.isEmpty() and versions.isEmpty():
        return
    latest_exports = changes.groupBy(*_REPORT_KEY_COLUMNS).agg(
        F.max_by("exported", "change_date").alias("exported")
    )
    change_log = changes.withColumn("shown", F.coalesce("exported", "before")).select(
        "*", "shown.*"
    )
    with store.begin() as commit:
        commit.write(LISTED_REPORTS, listings)
        commit.write(
            DETAILS,
            versions.where("since IS NOT NULL AND until IS NULL").select(
                *DETAILS.columns
            ),
        )
        commit.write(EXPORT, latest_exports.select(*_REPORT_KEY_COLUMNS, "exported.*"))
        commit.write(CHANGES, change_log.select(*CHANGES.columns).hint("rebalance"))


def find_new_listings(store: Store, pages: DataFrame) -> DataFrame:
    """Return the reports in `pages` that are new to their program, with the date each was first listed."""
    listings = (
        listed_reports(pages)
        .groupBy(*_REPORT_KEY_COLUMNS)
        .agg(F.min(utc_date("fetched_at")).alias("listed_on"))
    )
    # Match the program with BETWEEN: equality would make it a join key, and the stored table is not bucketed by it.
    stored_listings = store.read(LISTED_REPORTS).selectExpr(
        "report_key AS known_key", "program_slug AS known_program"
    )
    join_condition = F.expr(
        "report_key = known_key AND program_slug BETWEEN known_program AND known_program"
    )
    return listings.join(stored_listings.hint("merge"), join_condition, "left_anti")


def build_detail_versions(
    store: Store, details: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return the batch's new detail versions, plus the stored versions needed by new listings.

    `since` and `until` are the validity dates. `since` is null for the stored version and `until` is null for the
    current one. `before` holds the previous version's `exported` value.
    """
    parsed_details = parse_valid_details(details).withColumns(
        extract_report_fields("answer", REPORT_PATHS)
    )
    export_row = F.when(F.col("outcome") == "exported", F.struct(*CSV_HEADERS))
    fetched_details = with_export_columns(parsed_details, only_pending=True).withColumn(
        "since", utc_date("fetched_at")
    )
    daily_latest = fetched_details.groupBy("report_key", "since").agg(
        F.max("fetch_id").alias("fetch_id"),
        F.max_by(export_row, "fetch_id").alias("exported"),
    )
    daily_latest = materialize(daily_latest)
    keys = daily_latest.select("report_key").union(listings.select("report_key"))
    all_versions = daily_latest.unionByName(
        read_rows_by_key(store, DETAILS, keys), allowMissingColumns=True
    )

    # Each window partition has at most one row per day, however often the report was fetched.
    report_window = Window.partitionBy("report_key").orderBy("since")
    max_prior_fetch_id = F.max("fetch_id").over(
        report_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    valid_versions = all_versions.withColumn(
        "outdated", F.col("fetch_id") <= max_prior_fetch_id
    ).where("outdated IS NOT TRUE")
    versions = valid_versions.withColumns(
        {
            "until": F.lead("since").over(report_window),
            "before": F.lag("exported").over(report_window),
        }
    )
    stored_versions = versions.where("since IS NULL").join(
        listings, "report_key", "left_semi"
    )
    return (
        versions.where("since IS NOT NULL")
        .unionByName(stored_versions)
        .drop("outdated")
    )


def compute_export_changes(
    store: Store, listings: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return one row per report and day on which `exported` differs from its previous value, `before`."""
    reports = listings.unionByName(
        read_rows_by_key(store, LISTED_REPORTS, versions).drop("listed_on"),
        allowMissingColumns=True,
    )
    states = (
        reports.join(versions, "report_key")
        .where("(listed_on >= until) IS NOT TRUE")
        .withColumns(
            {
                "change_date": F.greatest("since", "listed_on"),
                "before": F.expr(
                    "IF(listed_on IS NULL OR since > listed_on, before, NULL)"
                ),
            }
        )
    )
    change_type = "CASE WHEN before IS NULL THEN 'entered' WHEN exported IS NULL THEN 'left' ELSE 'updated' END"
    return states.where(
        "change_date IS NOT NULL AND NOT exported <=> before"
    ).withColumn("change", F.expr(change_type))


def read_rows_by_key(store: Store, table: Table, keys: DataFrame) -> DataFrame:
    """Read the stored rows for the given report keys, scanning only their buckets and shuffling only the keys."""
    distinct_keys = keys.select("report_key").distinct()
    return store.read(table, touching=keys).join(
        distinct_keys.hint("shuffle_hash"), "report_key", "left_semi"
    )


def bounty_incremental_sync(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Update the export in batches and return the change log of added, updated and removed reports."""
    pages, details = read_tables(spark, data_dir, "bounty_pages", "bounty_details")
    store = Store(spark, store_dir)
    for batch_filter in build_day_range_filters(
        pages.select("fetched_at").union(details.select("fetched_at")),
        "fetched_at",
        batches,
    ):
        sync_batch(store, pages.where(batch_filter), details.where(batch_filter))
    return store.read(CHANGES)
