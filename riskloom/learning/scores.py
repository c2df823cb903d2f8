"""Impute missing priority scores for scanner checks."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.identifiers import MAX_SCORE, score_on_scale
from riskloom.learning.common import (
    Outcome,
    in_fixed_order,
    indexed_vectors,
    split_of,
    words,
)
from riskloom.plans.network import filter_rated_records
from riskloom.schemas import RISKS
from riskloom.sources.tables import read_table
from riskloom.storage.workspace import materialize

NUMERIC_FEATURES = ("cvss", "lacks_cvss", *(f"share_{risk}" for risk in RISKS))


def build_check_features(records: DataFrame) -> DataFrame:
    """Return one row per check with its mean `known_score`, its `split` and its `features` vector."""
    rated_records = filter_rated_records(records).where("check_id IS NOT NULL")
    scores = rated_records.select(
        *("scan_id", "record_no", "check_id", "risk"),
        score_on_scale("vpr_score").alias("score"),
        score_on_scale("cvss").alias("cvss"),
    )
    check_stats = (
        scores.distinct()
        .groupBy("check_id")
        .agg(
            F.expr("avg(score) AS known_score"),
            F.expr("coalesce(avg(cvss), 0) AS cvss"),
            F.expr("double(count(cvss) = 0) AS lacks_cvss"),
            *(F.expr(f"avg(int(risk = '{risk}')) AS share_{risk}") for risk in RISKS),
        )
    )
    texts = rated_records.select("check_id", "name", "description").distinct()
    terms = texts.select(
        "check_id",
        F.explode_outer(words(F.concat_ws(" ", "name", "description"))).alias("word"),
    )
    checks = check_stats.join(
        indexed_vectors(materialize(terms.distinct()), "check_id", "word", "words"),
        "check_id",
    )
    checks = VectorAssembler(
        inputCols=[*NUMERIC_FEATURES, "words"], outputCol="features"
    ).transform(checks)
    split = split_of("known_score", F.expr("right(check_id, 1) IN ('0', '1')"))
    return checks.select("check_id", split.alias("split"), "known_score", "features")


def predict_scores(records: DataFrame) -> Outcome:
    """Predict each check's score using ridge regression on risk levels, CVSS base score and bag-of-words features."""
    checks = materialize(build_check_features(records))
    train = checks.where("split = 'train'")
    train_size, mean, stddev = train.agg(
        F.count("*"), F.avg("known_score"), F.stddev_pop("known_score")
    ).first()
    if stddev:
        estimator = LinearRegression(
            labelCol="known_score",
            regParam=0.1,
            standardization=False,
            solver="l-bfgs",
            maxIter=40,
        )
        scored = estimator.fit(in_fixed_order(train, train_size, "check_id")).transform(
            checks
        )
    else:
        scored = checks.withColumn(
            "prediction", F.lit(mean if train_size else MAX_SCORE / 2)
        )
    predictions = scored.selectExpr(
        "check_id",
        "split",
        "known_score",
        f"round(least(greatest(prediction, 0), {MAX_SCORE}), 4) AS predicted_score",
    )
    metrics = predictions.where("split = 'test'").agg(
        F.count("*").alias("test_rows"),
        F.expr("sqrt(avg(pow(known_score - predicted_score, 2))) AS rmse"),
        F.sqrt(F.avg(F.pow(F.col("known_score") - F.lit(mean), 2))).alias(
            "baseline_rmse"
        ),
    )
    return Outcome(predictions, metrics.first().asDict())


def learn_missing_score(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Predict a score for every check, and store the RMSE of the model and of a baseline that predicts the mean."""
    return predict_scores(read_table(spark, data_dir, "vuln_rows")).reported(
        "score model", store_dir
    )
