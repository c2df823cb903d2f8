"""Header validation and schema drift monitoring for uploaded CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.adapters import BOUNTY_CSV, CODE_CSV, VULN_CSV
from riskloom.adapters.network import EXPORT_HEADERS
from riskloom.functions.expressions import build_case_expression, evaluate_once
from riskloom.sources import csv_text
from riskloom.sources.tables import read_table
from riskloom.storage.workspace import materialize

CSV_MEDIA_TYPES = ("text/csv", "csv")


def compare_headers(uploads: DataFrame) -> DataFrame:
    """Report missing and extra columns in each readable nine-column export, and whether its header matches exactly."""
    header_styles = {
        adapter.name: adapter.readers[0].header_style
        for adapter in (VULN_CSV, CODE_CSV, BOUNTY_CSV)
    }
    valid_uploads = uploads.where(
        F.col("adapter").isin(*header_styles) & ~csv_text.is_broken("body")
    )
    header = F.transform(
        csv_text.header("body"),
        lambda name: build_case_expression(
            "adapter", header_styles, lambda style: style(name)
        ),
    )
    expected_columns = list(EXPORT_HEADERS.values())
    return evaluate_once(valid_uploads, header=header).select(
        "upload_id",
        "adapter",
        F.size("header").alias("column_count"),
        F.array_join(F.array_except(F.lit(expected_columns), "header"), ",").alias(
            "missing_columns"
        ),
        F.array_join(
            F.filter("header", lambda name: ~name.isin(expected_columns)), ","
        ).alias("extra_columns"),
        (F.col("header") == F.lit(expected_columns)).alias("exact_match"),
    )


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each nine-column export against the expected header, regardless of media type."""
    return compare_headers(read_table(spark, data_dir, "uploads"))


def build_header_inventory(uploads: DataFrame) -> DataFrame:
    """Count files and spelling variants per adapter and normalized column name, with first and last seen times."""
    valid_uploads = uploads.where(
        F.col("media_type").isin(*CSV_MEDIA_TYPES) & ~csv_text.is_broken("body")
    )
    # Prepend an empty column name to every header as a sentinel; its file count is the adapter's total.
    headers = evaluate_once(
        valid_uploads, written=F.array_prepend(csv_text.header("body"), "")
    )
    headers = evaluate_once(
        headers, names=F.transform("written", csv_text.dashless_snake_name)
    )
    exploded = headers.selectExpr(
        "adapter", "received_at", "names", "posexplode(written) AS (place, spelling)"
    ).selectExpr(
        "*",
        "names[place] AS column_name",
        "array_position(names, names[place]) = place + 1 AS first_in_file",
    )
    column_stats = exploded.groupBy("adapter", "column_name").agg(
        F.count_if("first_in_file").alias("file_count"),
        F.count_distinct("spelling").alias("spellings"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
    column_stats = materialize(column_stats)
    adapter_totals = column_stats.where("column_name = ''").selectExpr(
        "adapter", "file_count AS all_files"
    )
    inventory = column_stats.where("column_name != ''").join(adapter_totals, "adapter")
    return inventory.selectExpr(
        *column_stats.columns, "file_count = all_files AS in_every_file"
    )


def csv_header_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns observed in each tool's CSV exports."""
    return build_header_inventory(read_table(spark, data_dir, "uploads"))
