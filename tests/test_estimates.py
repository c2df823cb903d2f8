"""Check that sketch estimates are within their documented error bounds of the exact results."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from riskloom.plans import estimates
from riskloom.plans.estimates_sql import HOSTS_PER_CVE, SORTED_SCORES, VALUE_COUNTS
from tests.helpers import assert_matches_sql, at, collect_rows, run_sql


def test_host_counts_are_exact_for_small_groups(spark, data_dir):
    assert_matches_sql(
        estimates.approx_hosts_per_cve(spark, data_dir), data_dir, HOSTS_PER_CVE
    )


def test_large_host_counts_are_within_tolerance_and_ignore_duplicates(spark):
    records_df = spark.range(90_000).selectExpr(
        "id % 2 AS scan_id",
        "string(id) AS host",
        "'CVE-2099-1000' AS cve",
        "'Low' AS risk",
        "'0' AS port",
    )
    scans_df = spark.createDataFrame(
        [(0, at()), (1, at(days=40))], "scan_id bigint, scanned_at timestamp"
    )
    baseline = set(collect_rows(estimates.estimate_hosts_per_cve(records_df, scans_df)))
    assert sorted(row[-1] for row in baseline) == pytest.approx(
        [45_000, 45_000, 90_000], rel=0.05
    )
    assert (
        set(
            collect_rows(
                estimates.estimate_hosts_per_cve(
                    records_df.union(records_df).repartition(3), scans_df
                )
            )
        )
        == baseline
    )


def test_quantiles_are_within_rank_error(spark, data_dir):
    scores_by_group = {
        (site, risk): scores
        for site, risk, scores in run_sql(data_dir, SORTED_SCORES)[1]
    }
    actual_rows = collect_rows(estimates.approx_score_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in actual_rows) == sorted(
        (*key, len(scores)) for key, scores in scores_by_group.items()
    )
    for site, risk, count, *quantiles in actual_rows:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.002) * count), 1)
            max_rank = math.ceil((probability + 0.002) * count)
            assert value in scores_by_group[site, risk][min_rank - 1 : max_rank]


def test_heavy_hitter_counts_are_within_error_bounds(spark, data_dir):
    approx_counts = {
        (column, value): count
        for column, value, count in collect_rows(
            estimates.approx_noisiest_values(spark, data_dir)
        )
    }
    for column, value, count, total in run_sql(data_dir, VALUE_COUNTS)[1]:
        if (estimate := approx_counts.pop((column, value), None)) is None:
            assert count < 0.005 * total
        else:
            assert count >= 0.0025 * total
            assert abs(estimate - count) <= 0.0005 * total
    assert not approx_counts


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    host_expr = "CASE WHEN id % 200 = 0 THEN 'loud' WHEN id % 401 = 1 THEN 'quiet' WHEN id % 3 != 0 THEN string(id) END"
    frequent_df = estimates.find_frequent_values(
        spark.range(300_000).select(F.expr(host_expr).alias("host")), ["host"]
    )
    assert collect_rows(frequent_df) == [("host", "loud", pytest.approx(1500, abs=150))]
