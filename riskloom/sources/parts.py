"""Represent a large report as smaller parts in the same format, with each record in exactly one part.

A part is a narrow metadata row. Its body consists of `head`, the file's bytes from `start` up to `stop`, and `tail`,
and is assembled only in the task that parses it. If the file was split, `records_before` counts the records in its
preceding parts and `file_records` is the total. `is_first` is true for exactly one part per file. A malformed file has
a single part with an empty body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.sources.files import read_ranges

PART_COLUMNS = (
    "start",
    "stop",
    "head",
    "tail",
    "records_before",
    "file_records",
    "is_first",
)


def single_parts(files_df: DataFrame, stop: Column) -> DataFrame:
    """Represent each file as a single part ending at `stop`."""
    values = (
        F.lit(0),
        stop,
        F.lit(""),
        F.lit(""),
        F.lit(0),
        F.expr("bigint(NULL)"),
        F.lit(True),
    )
    return files_df.withColumns(dict(zip(PART_COLUMNS, values)))


def read_parts(parts_df: DataFrame) -> DataFrame:
    """Read each part's byte range, assemble its `body` and drop the columns used to build it."""
    bodies_df = read_ranges(parts_df).withColumn(
        "body", F.concat("head", "text", "tail")
    )
    return bodies_df.drop("start", "stop", "head", "text", "tail")


def file_window(order_by: str, *keys: str) -> WindowSpec:
    """Return a per-file window. Each block or part is one narrow row, so a million rows cover terabytes."""
    return Window.partitionBy("upload_id", *keys).orderBy(order_by)


def preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_preceding(value: Column | str, window: WindowSpec) -> Column:
    return F.coalesce(F.sum(value).over(preceding_rows(window)), F.lit(0))
