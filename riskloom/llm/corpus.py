"""Utilities for reading corpus tables, processing text in small Arrow batches, and filtering documents by id."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.arrays import run_slices
from riskloom.operators.ordered import top_n_per_group
from riskloom.operators.sizing import broadcast_if_few_rows
from riskloom.session import with_arrow_batch_limit
from riskloom.sources.tables import read_table
from riskloom.storage.workspace import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# Sized so that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 256 * 1024


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return read_table(spark, data_dir, name, SCHEMAS[name])


def text_or_empty(column: str = "text") -> Column:
    """Cast `column` to string, replacing null with '' and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_with_doc_id(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `doc_id` as a bigint plus `columns`, dropping rows with a null `doc_id`."""
    return docs.where(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("bigint"), *columns
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return select_with_doc_id(docs, text_or_empty().alias("text"))


def deduplicate_by_key(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Keep the first row per `key`, ordered by the other columns. Only keys are shuffled if there are no duplicates."""
    duplicate_keys = df.groupBy(key).count().where("count > 1").select(key)
    if duplicate_keys.isEmpty():
        return df
    duplicate_keys = broadcast_if_few_rows(materialize(duplicate_keys))
    first_rows = top_n_per_group(
        df.join(duplicate_keys, key, "left_semi"), [key], df.columns, 1, "version"
    ).drop("version")
    return df.join(duplicate_keys, key, "left_anti").union(first_rows)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the rows whose text sorts first for their `doc_id`, including ties. Retained rows are unchanged."""
    duplicate_ids = (
        select_with_doc_id(docs)
        .groupBy("doc_id")
        .count()
        .where("count > 1")
        .select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicates = select_id_and_text(docs).join(
        broadcast_if_few_rows(materialize(duplicate_ids)), "doc_id", "left_semi"
    )
    min_text_digests = duplicates.groupBy("doc_id").agg(
        F.sha2(F.min("text"), 256).alias("digest")
    )
    min_text_digests = broadcast_if_few_rows(materialize(min_text_digests))
    has_different_text = (docs["doc_id"] == min_text_digests["doc_id"]) & (
        F.sha2(text_or_empty(), 256) != min_text_digests["digest"]
    )
    return docs.join(min_text_digests, has_different_text, "left_anti")


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split rows into contiguous slices of about `slice_bytes` bytes without splitting any individual text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + 16
    return run_slices((np.cumsum(lengths) - lengths) // slice_bytes)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to Arrow batches containing about `slice_bytes` bytes of `text`, which must not be null."""

    def map_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], slice_bytes):
                yield func(batch[row_slice])

    return with_arrow_batch_limit(df).mapInArrow(map_slices, schema)


def exclude_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join `docs` with `ids` on `doc_id`. Texts are shuffled only if there are too many ids to broadcast."""
    excluded_ids = broadcast_if_few_rows(materialize(ids.select("doc_id")))
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
