"""List, read and hash report files on the executors, without collecting file listings to the driver."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.functions.text import translate_value
from riskloom.session import apply_job_settings, part_bytes
from riskloom.sources.file_access import entries, entry, read_range, sha256
from riskloom.storage.workspace import materialize

MEDIA_TYPES = {"csv": "text/csv", "json": "application/json", "xml": "application/xml"}

# RFC 4180 options for Spark's CSV reader and writer: quotes are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Target input size per task, estimated cost of opening a file, and target output batch size.
TASK_BYTES = 128 * 1024**2
FILE_OPEN_COST_BYTES = 64 * 1024
BATCH_BYTES = 4 * 1024**2

LISTING_SCHEMA = (
    "path string, name string, is_folder boolean, size_bytes bigint, modified bigint"
)

Paths = str | Sequence[str]


def list_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Recursively list the `path`, `relative_path`, `size_bytes`, `modified_at` and `file_id` of each file in `paths`.

    Empty files and names starting with `_` or `.` are included, and globs are not expanded. One job lists all
    directories at a given depth in parallel. The ID is a hash of path, size and modification time, so a modified file
    is treated as new.
    """
    roots = [
        entry(qualify_path(spark, path))
        for path in ([paths] if isinstance(paths, str) else paths)
    ]
    roots_table = pa.Table.from_struct_array(
        pa.array(roots, pa.struct(to_arrow_schema(StructType.fromDDL(LISTING_SCHEMA))))
    )
    roots_df = apply_job_settings(spark).createDataFrame(roots_table)
    levels = [roots_df.withColumn("relative_path", F.expr("IF(is_folder, NULL, name)"))]
    while not (
        folders_df := levels[-1]
        .where("is_folder")
        .selectExpr("path folder", "relative_path above")
    ).isEmpty():
        children_df = map_files(
            repartition_by_size(folders_df, F.lit(0)),
            ["folder"],
            entries,
            LISTING_SCHEMA,
        )
        children_df = children_df.withColumn(
            "relative_path", F.concat_ws("/", "above", "name")
        )
        levels.append(materialize(children_df.drop("folder", "above")))
    files_df = reduce(DataFrame.union, levels).where("NOT is_folder")
    return files_df.withColumn(
        "modified_at", F.timestamp_millis("modified")
    ).selectExpr(
        "path",
        "relative_path",
        "size_bytes",
        "modified_at",
        "xxhash64(path, size_bytes, modified_at) AS file_id",
    )


def as_uploads(
    files_df: DataFrame, adapter: str, product: str = "", media_type: str | None = None
) -> DataFrame:
    """Convert a file listing to `uploads` rows, with `path` and `size_bytes` in place of a body.

    If `media_type` is omitted, it is inferred from the file extension. The upload ID is the `file_id`, so reloading a
    directory only adds new or modified files.
    """
    inferred_media_type = translate_value(
        F.lower(F.substring_index("path", ".", -1)), MEDIA_TYPES
    )
    return files_df.select(
        F.col("file_id").alias("upload_id"),
        F.lit(adapter).alias("adapter"),
        F.lit(product).alias("product"),
        F.col("path").alias("file_name"),
        (F.lit(media_type) if media_type else inferred_media_type).alias("media_type"),
        F.col("modified_at").alias("received_at"),
        *("path", "size_bytes"),
    )


def files_as_uploads(
    spark: SparkSession,
    paths: Paths,
    adapter: str,
    product: str = "",
    media_type: str | None = None,
) -> DataFrame:
    """Recursively load each file in `paths` as an `uploads` row, including its body."""
    return read_whole_files(
        as_uploads(list_files(spark, paths), adapter, product, media_type)
    ).drop("path", "size_bytes")


def read_whole_files(files_df: DataFrame) -> DataFrame:
    """Add each file's `body`, which is null if the file is not valid UTF-8."""
    partitioned_df = repartition_by_size(files_df, F.col("size_bytes"))
    binary_df = map_files(
        partitioned_df,
        ["path", "size_bytes"],
        lambda path, size: [(read_range(path, 0, size),)],
        "body binary",
    )
    return decode_utf8(binary_df, "body")


def read_ranges(ranges_df: DataFrame) -> DataFrame:
    """Read the byte range [`start`, `stop`) of each `path` into `text`, which is null for invalid UTF-8.

    Rows are repartitioned before reading, so file contents are never shuffled.
    """
    partitioned_df = repartition_by_size(ranges_df, F.col("stop") - F.col("start"))
    return decode_utf8(
        map_files(
            partitioned_df,
            ["path", "start", "stop"],
            lambda *args: [(read_range(*args),)],
            "text binary",
        )
    )


def with_sha256(files_df: DataFrame) -> DataFrame:
    """Add each file's `sha256` hex digest. Files are streamed in chunks rather than loaded into memory."""
    return map_files(
        repartition_by_size(files_df, F.col("size_bytes")),
        ["path"],
        lambda path: [(sha256(path),)],
        "sha256 string",
    )


def map_blocks(
    files_df: DataFrame,
    func: Callable[[str, int, int], Iterable[tuple]],
    result_ddl: str,
) -> DataFrame:
    """Split each file into ranges of `part_bytes` and add the `result_ddl` columns from `func(path, start, stop)`."""
    block_size = part_bytes(files_df.sparkSession)
    start_offsets = F.explode(
        F.sequence(
            F.lit(0), F.greatest(F.col("size_bytes") - 1, F.lit(0)), F.lit(block_size)
        )
    )
    ranges_df = files_df.withColumn("start", start_offsets).withColumn(
        "stop", F.least(F.col("start") + block_size, "size_bytes")
    )
    partitioned_df = repartition_by_size(ranges_df, F.col("stop") - F.col("start"))
    return map_files(partitioned_df, ["path", "start", "stop"], func, result_ddl).drop(
        "start", "stop"
    )


def map_files(
    df: DataFrame,
    input_columns: Sequence[str],
    func: Callable[..., Iterable],
    result_ddl: str,
) -> DataFrame:
    """Flat-map `func` over `input_columns`, appending each result tuple to its input row as `result_ddl` columns."""
    result_schema = StructType.fromDDL(result_ddl)
    result_type = pa.struct(to_arrow_schema(result_schema))

    def build_output_batch(
        batch: pa.RecordBatch, row_indices: list[int], results: list[tuple]
    ) -> pa.RecordBatch:
        arrays = [
            *batch.take(row_indices).columns,
            *pa.array(results, result_type).flatten(),
        ]
        return pa.record_batch(arrays, [*batch.schema.names, *result_schema.names])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, results, buffered_bytes = [], [], 0
            for row_index, args in enumerate(
                zip(*(batch[name].to_pylist() for name in input_columns))
            ):
                for result in func(*args):
                    row_indices.append(row_index)
                    results.append(result)
                    buffered_bytes += sum(
                        len(value) for value in result if isinstance(value, bytes | str)
                    )
                    if buffered_bytes >= BATCH_BYTES:
                        yield build_output_batch(batch, row_indices, results)
                        row_indices, results, buffered_bytes = [], [], 0
            if results:
                yield build_output_batch(batch, row_indices, results)

    return df.mapInArrow(
        process_partition, StructType([*df.schema, *result_schema]).toNullable()
    )


def decode_utf8(df: DataFrame, column: str = "text") -> DataFrame:
    return df.withColumn(column, F.expr(f"try_validate_utf8(string({column}))"))


def repartition_by_size(df: DataFrame, size_bytes: Column) -> DataFrame:
    """Repartition metadata rows by the total bytes they reference, using all cores if there are enough rows."""
    if len(df.select().take(2)) < 2:
        return df
    row_count, total_bytes = df.agg(
        F.count("*"), F.sum(size_bytes + FILE_OPEN_COST_BYTES)
    ).first()
    num_partitions = max(
        math.ceil(total_bytes / TASK_BYTES),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.repartition(min(num_partitions, row_count))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and authority that Spark would resolve it to."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )
