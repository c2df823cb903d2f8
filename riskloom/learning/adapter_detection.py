"""Predict which adapter a file needs from its content alone."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.adapters import CONTAINER_JSON, DEPENDENCY_JSON
from riskloom.learning.common import Outcome, classify, presence_vector, split_of
from riskloom.operators.sizing import broadcast_if_small, repartition_for_parallelism
from riskloom.sources.tables import read_tables

NUM_TOKEN_FEATURES = 2**16

# Match a word and its trailing punctuation, which distinguishes JSON keys, XML tags, CSV headers and prose.
TOKEN_PATTERN = r'[A-Za-z_]++[":>,=]{0,2}'


def detect_adapters(uploads: DataFrame, catalog: DataFrame) -> Outcome:
    """Predict the adapter for each non-empty file, using the registered adapters declared by uploaders as labels.

    Container and dependency scans share a format, so they are treated as one class.
    """
    label = F.when(
        F.col("adapter") == DEPENDENCY_JSON.name, CONTAINER_JSON.name
    ).otherwise(F.col("adapter"))
    files = repartition_for_parallelism(uploads.where("body != ''"), "upload_id")
    labelled = files.join(
        broadcast_if_small(catalog).select("adapter", label.alias("known")),
        "adapter",
        "left",
    )
    examples = labelled.select(
        "upload_id",
        "known",
        split_of("known", F.expr("upload_id % 5 = 0")).alias("split"),
        F.regexp_extract_all("body", F.lit(TOKEN_PATTERN), 0).alias("tokens"),
    )
    return classify(
        presence_vector(examples, "tokens", NUM_TOKEN_FEATURES),
        "upload_id",
        NaiveBayes(smoothing=0.01),
    )


def learn_adapter_detection(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Suggest an adapter for every upload, to route files and flag mislabelled ones, and store the model's accuracy."""
    outcome = detect_adapters(*read_tables(spark, data_dir, "uploads", "adapters"))
    predictions = outcome.reported("adapter detection", store_dir)
    return predictions.toDF("upload_id", "split", "known_adapter", "predicted_adapter")
