"""Tests for model quality on the holdout set and model behaviour on small or edge-case datasets."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from riskloom.learning import (
    adapter_detection,
    fix_forecast,
    host_profiles,
    labels_sql,
    scores,
    severity,
)
from riskloom.plans import common_sql as sql
from riskloom.sources.tables import read_table, read_tables
from tests.helpers import assert_rows, at, collect_rows, run_sql, write_tables


def get_holdout_predictions(result) -> pd.DataFrame:
    return result.predictions.where("split = 'test'").toPandas()


def test_severity_model_beats_majority_class_baseline(spark, large_dir):
    result = severity.predict_severities(
        read_table(spark, large_dir, "package_reports")
    )
    holdout = get_holdout_predictions(result)
    assert result.metrics["accuracy"] == pytest.approx(
        (holdout.known == holdout.predicted).mean()
    )
    assert result.metrics["accuracy"] > result.metrics["baseline_accuracy"] + 0.2


def test_score_model_beats_mean_baseline(spark, large_dir):
    result = scores.predict_scores(read_table(spark, large_dir, "vuln_rows"))
    holdout = get_holdout_predictions(result)
    assert result.metrics["rmse"] == pytest.approx(
        np.sqrt(((holdout.known_score - holdout.predicted_score) ** 2).mean())
    )
    assert result.metrics["rmse"] < 0.5 * result.metrics["baseline_rmse"]


def test_fix_forecast_ranks_fixed_findings_higher(spark, large_dir):
    result = fix_forecast.forecast_fixes(
        *read_tables(spark, large_dir, "vuln_rows", "scans")
    )
    holdout = get_holdout_predictions(result)
    fixed, unfixed = (
        holdout.fix_probability[holdout.fixed_in_time == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(fixed[:, None] - unfixed).mean() + 1) / 2
    assert result.metrics["roc_auc"] == pytest.approx(auc, abs=0.005)
    assert auc > 0.6


def test_adapter_detection_is_accurate_and_ignores_holdout_labels(spark, sample_dir):
    uploads, catalog = read_tables(spark, sample_dir, "uploads", "adapters")
    result = adapter_detection.detect_adapters(uploads, catalog)
    assert result.metrics["accuracy"] > 0.9
    relabelled = uploads.withColumn(
        "adapter", F.expr("IF(upload_id % 5 = 0, 'web_xml', adapter)")
    ).repartition(3)
    rerun = adapter_detection.detect_adapters(relabelled, catalog).predictions
    assert_rows(
        rerun.select("upload_id", "predicted"),
        result.predictions.select("upload_id", "predicted").collect(),
    )


def test_holdout_scores_do_not_leak_into_training(spark, sample_dir):
    records = read_table(spark, sample_dir, "vuln_rows")
    altered = records.withColumn(
        "vpr_score", F.expr("IF(right(check_id, 1) IN ('0', '1'), '10', vpr_score)")
    )
    expected, actual = (
        scores.predict_scores(df).predictions for df in (records, altered)
    )
    assert_rows(
        actual.select("check_id", "predicted_score"),
        expected.select("check_id", "predicted_score").collect(),
    )


def test_every_vulnerability_has_expected_label_and_valid_prediction(spark, data_dir):
    predictions = severity.learn_missing_severity(spark, data_dir).where(
        f"predicted_risk IN {sql.RISK_LEVELS}"
    )
    assert_rows(
        predictions.drop("predicted_risk"), run_sql(data_dir, labels_sql.KNOWN_RISKS)[1]
    )


def test_every_check_has_expected_label_and_valid_prediction(spark, data_dir):
    predictions = scores.learn_missing_score(spark, data_dir).where(
        "predicted_score BETWEEN 0 AND 10"
    )
    assert_rows(
        predictions.drop("predicted_score"),
        run_sql(data_dir, labels_sql.KNOWN_SCORES)[1],
    )


def test_every_file_has_expected_label_and_valid_prediction(spark, data_dir):
    predictions = adapter_detection.learn_adapter_detection(spark, data_dir).where(
        "predicted_adapter IS NOT NULL"
    )
    assert_rows(
        predictions.drop("predicted_adapter"),
        run_sql(data_dir, labels_sql.KNOWN_ADAPTERS)[1],
    )


def test_every_episode_has_expected_label_and_valid_prediction(spark, data_dir):
    forecast = fix_forecast.learn_fix_within_month(spark, data_dir).where(
        "fix_probability BETWEEN 0 AND 1"
    )
    assert_rows(
        forecast.drop("fix_probability"), run_sql(data_dir, labels_sql.KNOWN_FIXES)[1]
    )


def test_fix_forecast_runs_in_session_with_observed_metrics(spark, sample_dir):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    forecast = fix_forecast.learn_fix_within_month(spark, sample_dir).where(
        "fix_probability BETWEEN 0 AND 1"
    )
    assert_rows(
        forecast.drop("fix_probability"), run_sql(sample_dir, labels_sql.KNOWN_FIXES)[1]
    )


def clustered_vectors(spark, data_dir):
    columns, rows = run_sql(data_dir, labels_sql.CURRENT_FAILURES)
    current_failures = pd.DataFrame(rows, columns=columns).astype({"failed": float})
    vectors = current_failures.pivot(
        index="host", columns="control", values="failed"
    ).fillna(0)
    clusters = (
        host_profiles.host_profile_clusters(spark, data_dir)
        .toPandas()
        .set_index("host")
        .sort_index()
    )
    return vectors, clusters


def test_distances_are_measured_to_cluster_centroids(spark, data_dir):
    vectors, clusters = clustered_vectors(spark, data_dir)
    assert list(clusters.index) == list(vectors.index)
    assert list(clusters.failed_controls) == list(vectors.sum(axis=1))
    assert set(clusters.cluster_id) <= set(range(8))
    for _, members in vectors.groupby(clusters.cluster_id):
        distances = ((members - members.mean()) ** 2).sum(axis=1)
        assert list(clusters.squared_distance[members.index]) == pytest.approx(
            list(distances), abs=1e-9
        )


@pytest.mark.parametrize("profiles", [1, 2, 5, 8, 9])
def test_one_cluster_per_distinct_profile_up_to_limit(spark, profiles):
    statuses = spark.range(300).selectExpr(
        "string(id) AS host",
        f"string(IF(id < {profiles}, id, 0)) AS control",
        "'FAILED' AS status",
    )
    assert host_profiles.cluster_hosts(statuses).select(
        "cluster_id"
    ).distinct().count() == min(profiles, 8)


@pytest.mark.parametrize("size", [1, 2, 3])
def test_models_handle_tiny_datasets_with_uninformative_features(spark, tmp_path, size):
    levels = ["Low", "High", None][:size]
    entries = [
        {"vulnerability_id": f"id-{2 + n}", "severity": level}
        for n, level in enumerate(levels)
    ]
    record = {"scan_id": 1, "host": "h", "name": "n", "risk": "Low"}
    data_dir = write_tables(
        tmp_path,
        package_reports=[{"report_id": 1, "results": [{"vulnerabilities": entries}]}],
        scans=[
            {"scan_id": n, "site": "s", "scanned_at": at(days=20 * n)}
            for n in (1, 2, 3)
        ],
        vuln_rows=[
            *(
                {**record, "check_id": str(2 + n), "port": str(n), "vpr_score": str(n)}
                for n in range(size)
            ),
            *({**record, "scan_id": n} for n in (2, 3)),
        ],
        adapters=[{"adapter": "a"}, {"adapter": "b"}],
        uploads=[
            {"upload_id": 1 + n, "adapter": "abc"[n], "body": "1"} for n in range(size)
        ],
    )
    for job, valid_condition in {
        severity.learn_missing_severity: "predicted_risk IN ('LOW', 'HIGH')",
        scores.learn_missing_score: "predicted_score BETWEEN 0 AND 2",
        fix_forecast.learn_fix_within_month: "fix_probability BETWEEN 0 AND 1",
        adapter_detection.learn_adapter_detection: "predicted_adapter IN ('a', 'b')",
    }.items():
        assert job(spark, data_dir).where(valid_condition).count() == size


def test_clusters_explain_variance_and_are_deterministic(
    spark, large_dir, with_settings
):
    vectors, clusters = clustered_vectors(spark, large_dir)
    assert (
        clusters.squared_distance.sum()
        < 0.55 * ((vectors - vectors.mean()) ** 2).to_numpy().sum()
    )
    with_settings({"spark.sql.shuffle.partitions": "7"})
    rerun = host_profiles.host_profile_clusters(spark, large_dir).select(
        "host", "cluster_id"
    )
    assert dict(collect_rows(rerun)) == clusters.cluster_id.to_dict()
