"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from riskloom.adapters import CONTAINER_JSON, VULN_CSV
from riskloom.ingest.core import Ingest
from riskloom.operators.joins import lookup
from riskloom.plans import build_gate, lifecycle, network, screening
from riskloom.plans.scheduled import FINDING_HISTORY
from riskloom.sources.tables import read_tables
from riskloom.storage.store import Store


@pytest.fixture
def plan_of(capsys, with_settings):
    with_settings(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_csv_and_json_share_one_scan_without_python_udfs(spark, sample_dir, plan_of):
    uploads, catalog = read_tables(spark, sample_dir, "uploads", "adapters")
    ingested = Ingest(catalog=catalog).run(uploads)
    plan = plan_of(ingested.where("table = 'findings' AND risk = 'HIGH'"))
    non_xml, xml = plan.split("ArrowEvalPython")
    assert (
        non_xml.count("uploads.parquet") == xml.count("uploads.parquet") == 1
        and "EqualTo(adapter,web_xml)" in xml
    )
    assert plan.count("from_json") == plan_of(ingested).count("from_json")
    assert not re.search(r"\bExchange", plan)


def test_incremental_history_load_shuffles_once(spark, sample_dir, plan_of):
    records, scans = read_tables(spark, sample_dir, "vuln_rows", "scans")
    store = Store(spark)
    FINDING_HISTORY.load(store, records, scans.where("scan_id % 2 = 0"))
    assert (
        len(
            re.findall(
                r"\bExchange", plan_of(FINDING_HISTORY.new_rows(store, records, scans))
            )
        )
        == 1
    )
    assert (
        store.read(FINDING_HISTORY.rejects)
        .where("content LIKE '%check_id%protocol%'")
        .count()
        > 0
    )


def test_only_xml_requires_python_udfs(spark, sample_dir, plan_of):
    (uploads,) = read_tables(spark, sample_dir, "uploads")
    assert "Python" not in plan_of(Ingest([VULN_CSV, CONTAINER_JSON]).run(uploads))


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir, plan_of):
    assert "body" not in plan_of(screening.media_type_gate(spark, sample_dir))
    assert "description" not in plan_of(lifecycle.finding_episodes(spark, sample_dir))
    assert "description" not in plan_of(
        build_gate.build_gate_verdicts(spark, sample_dir)
    )
    assert "EqualTo(host,db01)" in plan_of(
        network.host_findings_lookup(spark, sample_dir, "db01")
    )


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan_of(lifecycle.top_findings_per_host(spark, sample_dir)),
    )


def test_lookup_allows_adaptive_skew_join(spark, with_settings, plan_of):
    with_settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    joined = lookup(df, df.groupBy("key").count(), ["key"]).agg(
        F.count("count"), F.max("text")
    )
    assert joined.collect()[0][0] == 60_000
    assert "skew=true" in plan_of(joined)
