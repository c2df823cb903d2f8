"""Read conformed records directly from report files, without a store."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.adapters.spec import Adapter, CsvReader
from riskloom.functions.expressions import evaluate_once
from riskloom.functions.text import null_text, strip
from riskloom.ingest.in_parts import FileIngest
from riskloom.operators.conform import ConformRules, conform
from riskloom.schemas import SchemaError
from riskloom.session import apply_job_settings
from riskloom.sources import json_text
from riskloom.sources.files import CSV_DIALECT, Paths, as_uploads, list_files


def read_reports(
    spark: SparkSession, paths: Paths, adapter: Adapter, media_type: str | None = None
) -> DataFrame:
    """Read the findings or checks from one tool's report files, which may be of any size.

    This reader is strict: a rejected file fails the job with the file name and reason, whereas
    `UploadStore.load` would quarantine it and continue.
    """
    kind = adapter.rules.kind
    rows = FileIngest([adapter]).run(
        as_uploads(list_files(spark, paths), adapter.name, media_type=media_type)
    )
    error_expr = F.raise_error(F.concat_ws(": ", "file_name", "refusal"))
    predicate = F.when(F.col("table") == "quarantine", error_expr).otherwise(
        F.col("table") == kind.table
    )
    return rows.where(predicate).select(*kind.columns)


def read_csv_export(
    spark: SparkSession, paths: Paths, adapter: Adapter, line_end: str | None = None
) -> DataFrame:
    """Read CSV files that share the same header and apply `conform` to their records.

    Intended for Spark output directories with many small files, each streamed by one task. Use
    `riskloom.ingest.exports` to split a single large file across tasks. Raises `SchemaError` if required columns
    are missing. If `line_end` is omitted, it is auto-detected and CRLF inside cells is read as LF.
    """
    reader = next(
        reader
        for reader in adapter.readers
        if isinstance(reader, CsvReader) and reader.headers
    )
    records = spark.read.csv(
        paths, multiLine=True, enforceSchema=False, lineSep=line_end, **CSV_DIALECT
    )
    headers = (
        spark.range(1)
        .select(F.transform(F.lit(records.columns), reader.header_style))
        .first()[0]
    )
    required = (
        header
        for field, header in reader.headers.items()
        if field not in reader.optional
    )
    missing = [header for header in required if header not in headers]
    if missing:
        raise SchemaError(
            f"required columns are missing from {paths}: {', '.join(missing)}"
        )
    records = records.toDF(*(f"cell_{index}" for index in range(len(headers))))
    cells = {
        field: (
            F.col(f"cell_{headers.index(header)}") if header in headers else null_text()
        )
        for field, header in reader.headers.items()
    }
    return conform(records, reader.fields(cells), adapter.rules)


def read_json_lines(
    spark: SparkSession,
    paths: Paths,
    field_paths: Mapping[str, str],
    rules: ConformRules,
) -> DataFrame:
    """Read JSON Lines files and apply `conform` to their records.

    `field_paths` maps each field to its dotted JSON path. The format is splittable, so Spark reads a large file
    in parallel. Lines that are not JSON objects are rejected with the reason 'unreadable'.
    """
    lines = apply_job_settings(spark).read.text(paths).where(strip("value") != "")
    nodes = evaluate_once(lines, node=json_text.document("value"))
    fields = {
        field: json_text.get_text_at("node", path)
        for field, path in field_paths.items()
    }
    reason = F.when(json_text.is_object("node"), F.col("reason")).otherwise(
        "unreadable"
    )
    return (
        conform(nodes, fields, rules, ["node"])
        .withColumn("reason", reason)
        .drop("node")
    )
