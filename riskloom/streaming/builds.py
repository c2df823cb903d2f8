"""Track the vulnerabilities introduced or resolved by each product's latest build."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.labels import is_risk
from riskloom.operators.joins import lookup
from riskloom.operators.ordered import top_n_per_group
from riskloom.plans.packages import BUILD_ORDER, all_entries
from riskloom.sources.tables import package_report_schema, stream_table
from riskloom.storage.buckets import HashBuckets
from riskloom.storage.store import Store, Table
from riskloom.streaming.runner import start_foreach_batch

# `builds` holds the two compared reports, newest first. This is the only state that later merges need.
BUILD_COMPARISONS = Table(
    "build_comparisons",
    {
        "product": "string",
        "category": "string",
        "report_id": "bigint",
        "previous_report_id": "bigint",
        "open_count": "bigint",
        "introduced_count": "bigint",
        "resolved_count": "bigint",
        "builds": "array<struct<scanned_at:timestamp,report_id:bigint,ids:array<string>>>",
    },
    key=("product", "category"),
    buckets=HashBuckets(("product",)),
)


def merge_reports(store: Store, reports: DataFrame) -> None:
    """Upsert a comparison of the two latest reports, stored or incoming, for each key in `reports`."""
    key = list(BUILD_COMPARISONS.key)
    rated = F.filter(
        all_entries(),
        lambda entry: is_risk(entry["severity"]) & (entry["vulnerability_id"] != ""),
    )
    incoming = reports.select(
        *key, *BUILD_ORDER, F.array_distinct(rated["vulnerability_id"]).alias("ids")
    )
    candidates = store.read(BUILD_COMPARISONS, touching=reports)
    affected = lookup(candidates, reports.select(*key).distinct(), key, "left_semi")
    existing = affected.select(*key, F.inline("builds"))
    latest = top_n_per_group(
        incoming.union(existing).distinct(),
        key,
        [F.desc(name) for name in BUILD_ORDER],
        2,
        "recency",
    )
    builds = F.sort_array(F.collect_list(F.struct(*BUILD_ORDER, "ids")), asc=False)
    build_pairs = latest.groupBy(*key).agg(builds.alias("builds"))
    id_sets = build_pairs.selectExpr(
        "*", "builds[0].ids AS now", "coalesce(get(builds, 1).ids, array()) AS before"
    )
    comparisons = id_sets.selectExpr(
        *key,
        "builds[0].report_id AS report_id",
        "get(builds, 1).report_id AS previous_report_id",
        "bigint(size(now)) AS open_count",
        "bigint(size(array_except(now, before))) AS introduced_count",
        "bigint(size(array_except(before, now))) AS resolved_count",
        "builds",
    )
    store.write(BUILD_COMPARISONS, comparisons)


def start_dependency_monitor(
    reports: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of reports. Duplicates and reports older than both stored builds have no effect."""
    return start_foreach_batch(
        reports, partial(merge_reports, store), store, BUILD_COMPARISONS.name, every
    )


def stream_dependency_monitor(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update and return the comparisons of each product's two latest builds."""
    store = Store(spark, store_dir)
    reports = stream_table(
        spark,
        data_dir,
        "package_reports",
        package_report_schema("vulnerability_id", "severity"),
    )
    start_dependency_monitor(reports, store).awaitTermination()
    return store.read(BUILD_COMPARISONS).drop("builds")
