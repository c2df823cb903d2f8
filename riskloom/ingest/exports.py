"""Load bulk CSV exports: single files of any size with key columns in addition to the adapter's columns."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskloom.adapters.spec import Adapter, CsvReader
from riskloom.functions.expressions import evaluate_once
from riskloom.ingest.core import REJECTION_REASONS, RejectedFileError
from riskloom.operators.conform import conform
from riskloom.sources import csv_text
from riskloom.sources.csv_parts import split_csv_files
from riskloom.sources.files import Paths, list_files
from riskloom.sources.parts import read_parts
from riskloom.storage.store import Store, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportLoad:
    """Result of an export load: the stored rows and the `read`, `stored` and `dropped` record counts."""

    rows: DataFrame
    counts: dict[str, int]


def load_csv_export(
    store: Store, paths: Paths, adapter: Adapter, keys: Mapping[str, str]
) -> ExportLoad:
    """Load an export, overwriting the store's `export_findings` or `export_checks` table and its rejects table.

    `keys` maps the header of each extra column to keep, in the adapter's header style, to its data type. A rejected
    file raises `RejectedFileError` before anything is written. Record counts are collected during the write.
    """
    kind = adapter.rules.kind
    target = Table(f"export_{kind.table}", {**keys, **kind.columns})
    rejects = Table(
        f"{target.name}_rejects",
        {**keys, "label": "string", "reason": "string", "content": "string"},
    )
    counts = Observation()
    rows = read_export_records(store.spark, paths, adapter, keys).observe(
        counts,
        *map(
            F.expr,
            (
                "count(*) AS read",
                "count_if(reason IS NULL) AS stored",
                "count(reason) AS dropped",
            ),
        ),
    )
    rows = rows.withColumn(
        "table", F.when(F.isnull("reason"), target.name).otherwise(rejects.name)
    )
    with store.begin() as commit:
        commit.write_together([target, rejects], rows, gather=False)
        commit.supersede(target, rejects)
    log.info("records of %s: %s", paths, counts.get)
    return ExportLoad(store.read(target), counts.get)


def read_export_records(
    spark: SparkSession, paths: Paths, adapter: Adapter, keys: Mapping[str, str]
) -> DataFrame:
    """Return each record's `keys`, raw `content` and `conform` output. Each task reads a few file parts."""
    reader = next(
        reader
        for reader in adapter.readers
        if isinstance(reader, CsvReader) and reader.headers
    )
    parts = split_csv_files(
        list_files(spark, paths).selectExpr(
            "file_id AS upload_id", "path", "size_bytes"
        )
    )
    _validate_readable(parts.where("is_first"), reader)

    headers = {**reader.headers, **{key: key for key in keys}}
    indices = F.transform(
        F.lit(list(headers.values())),
        lambda header: F.array_position("names", header).cast("int") - 1,
    )
    lines = (
        _read_parts_with_headers(parts, reader)
        .withColumn("places", indices)
        .select("places", F.posexplode(csv_text.lines("body")))
    )
    records = lines.toDF("places", "line_no", "content").where("line_no > 0")
    records = evaluate_once(records, cells=csv_text.get_fields_at("content", "places"))
    cells = {name: F.get("cells", index) for index, name in enumerate(headers)}
    records = records.withColumns(
        {key: cells[key].try_cast(data_type) for key, data_type in keys.items()}
    )
    return conform(records, reader.fields(cells), adapter.rules, [*keys, "content"])


def _read_parts_with_headers(parts: DataFrame, reader: CsvReader) -> DataFrame:
    return evaluate_once(
        read_parts(parts),
        names=F.transform(csv_text.header("body"), reader.header_style),
    )


def _validate_readable(first_parts: DataFrame, reader: CsvReader) -> None:
    required = [
        header
        for field, header in reader.headers.items()
        if field not in reader.optional
    ]
    missing = F.nullif(
        F.array_join(F.array_except(F.lit(required), "names"), ", "), F.lit("")
    )
    reason = F.when(
        csv_text.is_broken(csv_text.balance_quotes("body")), REJECTION_REASONS["broken"]
    ).otherwise(F.concat(F.lit(f"{REJECTION_REASONS['missing_columns']}: "), missing))
    (error_message,) = (
        _read_parts_with_headers(first_parts, reader)
        .agg(F.min(F.concat("path", F.lit(": "), reason)))
        .first()
    )
    if error_message:
        raise RejectedFileError(error_message)
