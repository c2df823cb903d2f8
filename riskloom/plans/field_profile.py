"""Field profiling for tools without an adapter yet, showing the types and edge cases an adapter must handle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.text import matches
from riskloom.operators.joins import lookup
from riskloom.sources.leaves import field_values
from riskloom.sources.tables import read_table
from riskloom.storage.workspace import materialize

NUMBER_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?"


def profile_fields(samples: DataFrame) -> DataFrame:
    """Compute file counts and value statistics per `tool` and `path` across the readable files.

    Values are not trimmed. `top_value` is the most frequent non-empty value, with ties broken by the smallest
    value. `value_type` is 'empty', 'number', 'text' or 'mixed'.
    """
    field_keys = ["tool", "path"]
    # Grouping sets count each field by value and by file in a single pass.
    counts = field_values(samples, ["tool", "sample_id"]).groupingSets(
        [[*field_keys, "value"], [*field_keys, "sample_id"]],
        *field_keys,
        "value",
        "sample_id",
    )
    counts = materialize(counts.agg(F.count("*").alias("uses")))
    by_file = counts.where("sample_id IS NOT NULL")
    by_value = counts.where("sample_id IS NULL")

    tool_totals = by_file.groupBy("tool").agg(
        F.count_distinct("sample_id").alias("readable_files")
    )
    file_counts = lookup(
        by_file.groupBy(*field_keys).agg(F.count("*").alias("file_count")),
        tool_totals,
        ["tool"],
    )
    value_stats = (
        by_value.withColumn("is_number", matches("value", NUMBER_PATTERN))
        .groupBy(*field_keys)
        .agg(
            F.expr("sum(uses) AS value_count"),
            F.expr("sum(IF(value IS NULL, uses, 0)) AS empty_count"),
            F.expr(r"sum(IF(contains(value, '\n'), uses, 0)) AS multiline_count"),
            F.expr("sum(IF(is_number, uses, 0)) AS numeric_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr(
                "min_by(value, IF(value IS NULL, NULL, struct(-uses, value))) AS top_value"
            ),
        )
    )
    value_type_expr = """CASE
        WHEN empty_count = value_count THEN 'empty'
        WHEN numeric_count = value_count - empty_count THEN 'number'
        WHEN numeric_count = 0 THEN 'text'
        ELSE 'mixed' END AS value_type"""
    return file_counts.join(value_stats, field_keys).selectExpr(
        *field_keys,
        "file_count",
        "file_count = readable_files AS in_every_file",
        *value_stats.columns[len(field_keys) :],
        value_type_expr,
    )


def tool_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field in the CSV, JSON and XML samples of the tools without an adapter."""
    return profile_fields(read_table(spark, data_dir, "tool_samples"))
