"""Split CSV files of any size into `parts`, with support for multiline quoted fields.

Each block starts after a line feed, so it begins either at a record boundary or inside a quoted field. Blocks are
parsed speculatively for both cases. A prefix scan then resolves each block's quote state and first record offset.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.expressions import evaluate_once, with_value
from riskloom.sources import csv_text
from riskloom.sources.file_access import read_block
from riskloom.sources.files import decode_utf8, map_blocks, read_ranges
from riskloom.sources.parts import (
    PART_COLUMNS,
    preceding_rows,
    file_window,
    sum_preceding,
)
from riskloom.storage.workspace import materialize


def split_csv_files(files_df: DataFrame) -> DataFrame:
    """Split files (`upload_id`, `path`, `size_bytes`) into parts that each start with the file's header.

    Apply `csv_text.balance_quotes` to the part bodies, since only the whole file must have an even quote count.
    """
    by_file = Window.partitionBy("upload_id")
    offset_window = file_window("offset")
    blocks_df = _resolve_quote_state(_outline_blocks(files_df)).withColumns(
        {
            "broken": F.bool_or(F.isnull("quotes")).over(by_file)
            | (F.sum("quotes").over(by_file) % 2 == 1),
            "lines_before": sum_preceding("records", offset_window),
            "start": F.col("offset") + F.col("skipped"),
            "is_first": F.col("offset") == 0,
        }
    )
    splits_df = blocks_df.where(
        "is_first OR (start IS NOT NULL AND lines_before > 0 AND NOT broken)"
    ).withColumns(
        {
            "stop": F.when(F.col("broken"), 0).otherwise(
                F.coalesce(F.lead("start").over(offset_window), "size_bytes")
            ),
            "records_before": F.greatest(F.col("lines_before") - 1, F.lit(0)),
        }
    )
    splits_df = materialize(
        splits_df.select(
            *files_df.columns,
            "start",
            "stop",
            "lines_before",
            "records_before",
            "is_first",
        )
    )
    head_and_tail = {
        "head": F.expr(r"IF(is_first, '', header || '\r\n')"),
        "tail": F.lit(""),
    }
    return materialize(
        splits_df.join(_ends(splits_df), "upload_id")
        .withColumns(head_and_tail)
        .select(*files_df.columns, *PART_COLUMNS)
    )


def _ends(splits_df: DataFrame) -> DataFrame:
    """Read each file's `header` from its first split and compute `file_records` from its last.

    An unclosed quote can only occur in the last split. It is treated as a literal, so subsequent lines are records.
    """
    line_count = F.col("lines_before") + F.size(
        csv_text.lines(F.expr(r"IF(is_first, '', '\n') || text"))
    )
    return (
        read_ranges(splits_df.where("is_first OR stop = size_bytes"))
        .groupBy("upload_id")
        .agg(
            F.max(
                F.when(F.col("is_first"), csv_text.extract_header_line("text"))
            ).alias("header"),
            F.max(F.when(F.col("stop") == F.col("size_bytes"), line_count - 1)).alias(
                "file_records"
            ),
        )
    )


def _outline_blocks(files_df: DataFrame) -> DataFrame:
    """Return each block's `offset`, its count of `quotes`, and outlines for starting `outside` and `inside` quotes."""
    blocks_df = decode_utf8(
        map_blocks(
            files_df, partial(read_block, delimiter=b"\n"), "offset bigint, text binary"
        )
    )
    return evaluate_once(
        blocks_df,
        quotes=csv_text.quote_count("text"),
        outside=_outline_block(
            F.expr(r"IF(offset = 0, '', '\n') || text"), continued=False
        ),
        inside=_outline_block(F.concat(F.lit('"'), "text"), continued=True),
    ).drop("text")


def _outline_block(text: Column, continued: bool) -> Column:
    """Return how many `records` start in a block, the bytes `skipped` to reach them, and if it `ends_inside` quotes."""

    def build_outline(lines: Column) -> Column:
        ends_inside = F.try_element_at(lines, F.lit(-1)).endswith("\n").eqNullSafe(True)
        skipped_bytes = F.when(
            (F.size(lines) > 1) | ~ends_inside, F.octet_length(F.get(lines, 0)) - 1
        )
        return F.struct(
            (F.size(lines) - int(continued)).alias("records"),
            (skipped_bytes if continued else F.lit(0)).alias("skipped"),
            ends_inside.cast("int").alias("ends_inside"),
        )

    return with_value(csv_text.split_partial_lines(text), build_outline)


def _resolve_quote_state(blocks_df: DataFrame) -> DataFrame:
    """Resolve each block's initial quote state and add the fields of the matching outline.

    A block preserves the state, flips it, or resets it to a value independent of its initial state. The current state
    is therefore the value of the most recent reset with all subsequent flips applied.
    """
    offset_window = file_window("offset")
    flip_count = sum_preceding(
        F.expr("int(outside.ends_inside > inside.ends_inside)"), offset_window
    )
    reset_state = F.expr(
        "IF(outside.ends_inside = inside.ends_inside, outside.ends_inside - flips, NULL)"
    )
    state = F.coalesce(
        F.last(reset_state, ignorenulls=True).over(preceding_rows(offset_window)),
        F.lit(0),
    ) + F.col("flips")
    state_df = blocks_df.withColumn("flips", flip_count).withColumn("state", state)
    return state_df.withColumn(
        "outline", F.expr("IF(state % 2 = 0, outside, inside)")
    ).select("*", "outline.*")
