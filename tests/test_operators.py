"""Tests for the generic operators against brute-force reference implementations."""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate, combinations, pairwise, product
from random import Random

import pytest
from pyspark.sql import functions as F

from riskloom.operators import ordered, set_cover, similarity
from riskloom.operators.components import connected_components
from riskloom.operators.joins import expand_group_pairs
from riskloom.operators.similarity import find_similar_pairs
from riskloom.operators.validation import validate_checks, validate_findings
from riskloom.plans.assets import similar_host_pairs
from riskloom.plans.assets_sql import HOST_FINDING_NAMES
from riskloom.plans.exposure import greedy_patch_plan
from riskloom.plans.exposure_sql import SOLVABLE_EXPOSURES
from riskloom.schemas import CHECK, FINDING, SchemaError, to_ddl
from tests.helpers import assert_rows, collect_rows, run_sql


def test_window_measures_span_range_partitions_of_hot_key(spark, tiny_tasks):
    rng = Random(0)
    sizes = {"hot": 80, None: 25, **{f"cold {i}": i for i in range(1, 6)}}
    groups = {
        key: [rng.randrange(-9, 99) for _ in range(size)] for key, size in sizes.items()
    }
    expected = [
        (key, position, *measures)
        for key, values in groups.items()
        for position, measures in enumerate(
            zip(
                values,
                [None, *values],
                [*values[1:], None],
                accumulate(values),
                accumulate(values, max),
            )
        )
    ]
    shuffled = [row[:3] for row in rng.sample(expected, len(expected))]
    df = spark.createDataFrame(shuffled, "key string, place int, n int")
    measures = {
        "before": ordered.previous("n"),
        "after": ordered.next_value("n"),
        "total": ordered.running_total("n"),
        "peak": ordered.running_max("n"),
    }
    assert_rows(
        ordered.with_window_measures(df, ["key"], ["place"], **measures), expected
    )


def test_row_numbers_are_contiguous_across_range_partitions(spark, with_settings):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered = ordered.number_rows(spark.range(1000), [F.desc("id")], "number")
    assert_rows(numbered, [(1000 - value, value) for value in range(1000)])


def test_connected_components_of_long_chain_and_star(spark):
    chain = Random(0).sample(range(120), 120)
    star = range(400, 440)
    edges = [
        *pairwise(chain),
        *((star[-1], leaf) for leaf in star),
        (900, 900),
        (801, 800),
        (800, 801),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, [800, 801])
        for node in component
    ]
    assert_rows(
        connected_components(spark.createDataFrame(edges, "node bigint, other bigint")),
        expected,
    )


def test_expand_group_pairs_emits_each_pair_once(spark, tiny_tasks):
    members = spark.range(25).selectExpr(
        "IF(id < 20, 'large', 'small') AS group", "id AS member"
    )
    group_pairs = spark.createDataFrame(
        [("large", "large"), ("small", "large")], "group_a string, group_b string"
    )
    assert_rows(
        expand_group_pairs(group_pairs, members),
        [*combinations(range(20), 2), *product(range(20), range(20, 25))],
    )


def group_into_sets(pairs):
    sets = defaultdict(set)
    for key, *item in pairs:
        sets[key].add(tuple(item))
    return sets


def reference_greedy_cover(pairs, max_steps):
    sets = group_into_sets(pairs)
    uncovered = set().union(*sets.values())
    for step in range(1, max_steps + 1):
        if uncovered:
            best = min(
                sets,
                key=lambda candidate: (-len(sets[candidate] & uncovered), candidate),
            )
            yield step, best, len(sets[best] & uncovered), len(uncovered - sets[best])
            uncovered -= sets[best]


def test_set_cover_matches_greedy_reference_with_overlaps_and_ties(spark, monkeypatch):
    monkeypatch.setattr(set_cover, "SHORTLIST", 4)
    rng = Random(0)
    pairs = [
        (rng.choice("abcdefghijk😀\uffee'"), rng.randrange(40)) for _ in range(110)
    ]
    plan = set_cover.greedy_set_cover(
        spark.createDataFrame(pairs, "fix string, item int"), "fix", steps=25
    )
    assert_rows(plan, reference_greedy_cover(pairs, 25))


def test_patch_plan_matches_greedy_reference(spark, data_dir):
    assert_rows(
        greedy_patch_plan(spark, data_dir),
        reference_greedy_cover(run_sql(data_dir, SOLVABLE_EXPOSURES)[1], 25),
    )


def reference_similar_pairs(pairs, threshold, min_size):
    sets = sorted(
        (key, items)
        for key, items in group_into_sets(pairs).items()
        if len(items) >= min_size
    )
    scored_pairs = (
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sets, 2)
    )
    return {pair for pair in scored_pairs if pair[-1] >= threshold}


def test_similar_pairs_with_many_duplicate_sets(spark, tiny_tasks):
    sets = {f"copy {i}": range(10) for i in range(12)}
    sets |= {
        "at the threshold": range(8),
        "below": range(3, 11),
        "small": range(4),
        "small too": range(4),
    }
    pairs = [(key, item) for key, items in sets.items() for item in items] * 2
    actual = find_similar_pairs(
        spark.createDataFrame(pairs, "owner string, item int"), 0.8, min_size=5
    )
    assert_rows(actual, reference_similar_pairs(pairs, 0.8, 5))


def test_sets_sharing_only_frequent_items_are_not_candidate_pairs(spark, monkeypatch):
    candidates = []
    original = similarity.candidate_pairs
    monkeypatch.setattr(
        similarity,
        "candidate_pairs",
        lambda *args: candidates.append(original(*args)) or candidates[0],
    )
    sets = {f"host {i}": [*range(9), 1000 + i, 2000 + i, 3000 + i] for i in range(900)}
    sets["relative"] = [*sets["host 7"], 10, 11, 12]
    pairs = [(key, item) for key, items in sets.items() for item in items]
    actual = find_similar_pairs(
        spark.createDataFrame(pairs, "owner string, item int"), 0.8
    )
    assert_rows(actual, [("host 7", "relative", 12, 0.8)])
    assert candidates[0].count() == 1


def test_similar_hosts_have_high_recall_and_no_false_positives(spark, data_dir):
    _, pairs = run_sql(data_dir, HOST_FINDING_NAMES)
    expected = reference_similar_pairs(pairs, 0.8, 5)
    actual = collect_rows(similar_host_pairs(spark, data_dir))
    assert len(actual) == len(set(actual)) >= 0.99 * len(expected)
    assert {pair for pair in expected if pair[-1] == 1} <= set(actual) <= expected


def test_validation_counts_each_violation(spark):
    rows = [
        ("", "LOW", "h", 65535, "n", "d", "r", "", "7.5"),
        ("CVE-2099-1234\n", "low", None, 65536, "n", "d", "r", "a\nb", "7,5"),
        ("", None, "h", 0, "n", "d", "r", "", ""),
    ]
    findings = spark.createDataFrame(rows, to_ddl(FINDING.columns))
    assert_rows(validate_findings(findings), [(3, 2, 2, 1, 1, 1, 1, False)])
    assert_rows(
        validate_findings(findings, free_form_id=True, port_is_line=True),
        [(3, 2, 2, 0, 0, 1, 1, False)],
    )
    assert_rows(
        validate_findings(findings.where("risk = 'LOW'")), [(1, 0, 0, 0, 0, 0, 0, True)]
    )

    rows = [
        (None, "h", 22, "n", "d", "r", "", "PASSED"),
        ("CRITICAL", "h", -1, None, "a\n", "r", "", "ERROR"),
    ]
    checks = spark.createDataFrame(rows, to_ddl(CHECK.columns))
    assert_rows(validate_checks(checks), [(2, 1, 1, 1, 1, 1, 2, "ERROR,PASSED", False)])


def test_validation_raises_on_schema_mismatch(spark):
    findings = spark.createDataFrame([], to_ddl(FINDING.columns))
    for invalid_df in (
        findings.withColumn("port", F.lit(0)),
        findings.select(*reversed(findings.columns)),
    ):
        with pytest.raises(SchemaError):
            validate_findings(invalid_df)
    with pytest.raises(SchemaError):
        validate_checks(findings)
