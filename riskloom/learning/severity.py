"""Predict risk levels from advisory text for vulnerabilities with a missing or invalid severity."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.labels import risk_name, risk_rank
from riskloom.learning.common import (
    Outcome,
    classify,
    presence_vector,
    split_of,
    term_slot,
    words,
)
from riskloom.plans.packages import all_entries
from riskloom.schemas import UNRATED_RISK
from riskloom.sources.tables import read_package_reports

NUM_WORD_FEATURES = 2**13


def predict_severities(reports: DataFrame) -> Outcome:
    """Predict each vulnerability's risk from bag-of-words features of all its titles and descriptions.

    The label is its most frequently reported risk level, with ties broken by the higher severity.
    """
    entries = reports.select(
        "report_id", F.posexplode(all_entries()).alias("entry_no", "entry")
    )
    entries = entries.select("report_id", "entry_no", "entry.*").where(
        "vulnerability_id != ''"
    )

    ratings = entries.select(
        "report_id", "entry_no", "vulnerability_id", risk_rank("severity").alias("rank")
    )
    counts = ratings.dropna().distinct().groupBy("vulnerability_id", "rank").count()
    labels = counts.groupBy("vulnerability_id").agg(
        risk_name(F.expr("min(struct(-count, rank)).rank")).alias("known")
    )

    texts = entries.select(
        "vulnerability_id", F.concat_ws(" ", "title", "description").alias("text")
    ).distinct()
    terms = texts.select(
        "vulnerability_id", F.explode_outer(words("text")).alias("word")
    )
    term_sets = terms.groupBy("vulnerability_id").agg(
        F.collect_set(term_slot("word", 8 * NUM_WORD_FEATURES)).alias("terms")
    )

    examples = presence_vector(term_sets, "terms", NUM_WORD_FEATURES).join(
        labels, "vulnerability_id", "left"
    )
    examples = examples.withColumn(
        "split", split_of("known", F.expr("right(vulnerability_id, 1) IN ('0', '1')"))
    )
    estimator = LogisticRegression(regParam=0.01, standardization=False, maxIter=20)
    return classify(examples, "vulnerability_id", estimator, fallback=UNRATED_RISK)


def learn_missing_severity(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Predict the risk of every vulnerability in the build reports, and store the model and baseline accuracy."""
    reports = read_package_reports(
        spark, data_dir, "vulnerability_id", "title", "description"
    )
    predictions = predict_severities(reports).reported("severity model", store_dir)
    return predictions.toDF("vulnerability_id", "split", "known_risk", "predicted_risk")
