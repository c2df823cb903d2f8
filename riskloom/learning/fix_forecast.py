"""Predict, at the time a finding opens, the probability that it is fixed within 30 days."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.text import or_default
from riskloom.functions.times import DAY, elapsed_micros
from riskloom.learning.common import Outcome, fit_classifier, in_fixed_order, split_of
from riskloom.operators.joins import lookup
from riskloom.plans.lifecycle import (
    FINDING_KEY,
    build_episodes,
    host_scans,
    get_latest_scans,
)
from riskloom.sources.tables import read_tables
from riskloom.storage.workspace import materialize

HORIZON = 30 * DAY

# All features are known when an episode opens, so they do not leak the label.
FEATURE_COLUMNS = ("risk", "site", "cadence", "reopened")
NUM_HASHED_FEATURES = 2**15


def label_episodes(records: DataFrame, scans: DataFrame) -> DataFrame:
    """Return episodes with their `FEATURE_COLUMNS` and the `fixed_in_time` label.

    The label is null until the host has been observed for at least `HORIZON` after the episode opened.
    """
    latest_scans = get_latest_scans(host_scans(records, scans)).selectExpr(
        "host", "scanned_at AS watched_until"
    )
    opening_scans = scans.selectExpr("scan_id AS first_scan_id", "site", "cadence")
    df = lookup(
        build_episodes(records, scans, numbered=True), latest_scans, ["host"]
    ).join(opening_scans, "first_scan_id")
    is_fixed = or_default(elapsed_micros("opened_at", "closed_at") <= HORIZON, False)
    df = df.withColumn(
        "fixed_in_time",
        F.when(elapsed_micros("opened_at", "watched_until") >= HORIZON, is_fixed),
    )
    df = df.withColumns(
        {
            "reopened": F.expr("episode_no > 1"),
            "split": split_of("fixed_in_time", F.expr("first_scan_id % 5 = 0")),
        }
    )
    return df.select(
        *FINDING_KEY, "episode_no", "split", "fixed_in_time", *FEATURE_COLUMNS
    )


def forecast_fixes(records: DataFrame, scans: DataFrame) -> Outcome:
    """Predict each episode's `fix_probability` using logistic regression on `FEATURE_COLUMNS`."""
    labelled = materialize(label_episodes(records, scans))
    hasher = FeatureHasher(
        inputCols=list(FEATURE_COLUMNS),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    # Aggregate episodes with the same features and label into one weighted example, so iterations scan fewer rows.
    examples = labelled.groupBy(
        "split", *FEATURE_COLUMNS, F.expr("double(fixed_in_time) AS label")
    ).count()
    examples = materialize(hasher.transform(examples))
    train, test = (examples.where(F.col("split") == name) for name in ("train", "test"))

    train_size, num_classes, max_label = train.agg(
        F.count("*"), F.count_distinct("label"), F.max("label")
    ).first()
    if num_classes < 2:
        constant = F.lit(max_label if train_size else 0.5)
        return Outcome(
            labelled.drop(*FEATURE_COLUMNS).withColumn("fix_probability", constant),
            {"roc_auc": None},
        )

    estimator = LogisticRegression(
        weightCol="count", regParam=0.001, standardization=False, maxIter=20
    )
    model = fit_classifier(
        estimator, in_fixed_order(train, train_size, *FEATURE_COLUMNS, "label")
    )
    probability = F.round(vector_to_array("probability")[1], 4).alias("fix_probability")
    predictions = model.transform(hasher.transform(labelled)).select(
        *labelled.drop(*FEATURE_COLUMNS).columns, probability
    )
    auc = (
        None
        if test.isEmpty()
        else BinaryClassificationEvaluator(weightCol="count").evaluate(
            model.transform(test)
        )
    )
    return Outcome(predictions, {"roc_auc": auc})


def learn_fix_within_month(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Predict the fix probability of every finding episode and store the ROC AUC."""
    return forecast_fixes(*read_tables(spark, data_dir, "vuln_rows", "scans")).reported(
        "fix forecast", store_dir
    )
