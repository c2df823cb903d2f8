"""Table bucketing strategies that let a batch read and write only the buckets containing its rows."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.times import to_whole_units
from riskloom.schemas import Columns, to_ddl

# A table's hash bucket count is fixed from its first write until it is compacted or replaced.
HASH_BUCKETS = "spark.riskloom.hashBuckets"
DEFAULT_HASH_BUCKETS = "16"


@dataclass(frozen=True)
class RangeBuckets:
    """Range bucketing by `width` consecutive IDs or seconds. A batch of recent rows touches only the last bucket."""

    column: str
    width: int
    for_joins: ClassVar[bool] = False

    def number(self, num_buckets: int) -> Column:
        return F.zeroifnull(
            to_whole_units(F.col(self.column).cast("bigint"), self.width)
        )


@dataclass(frozen=True)
class HashBuckets:
    """Hash bucketing that matches Spark's own hash partitioning.

    With `for_joins`, the buckets are also registered as a bucketed table in the session catalog. Joins, aggregations
    and windows on these columns then avoid shuffling the stored rows and run one task per bucket.
    """

    columns: tuple[str, ...]
    for_joins: bool = False

    def number(self, num_buckets: int) -> Column:
        return F.pmod(F.hash(*self.columns), F.lit(num_buckets)).cast("bigint")

    def write_for_joins(
        self, df: DataFrame, num_buckets: int, path: str, options: Mapping[str, object]
    ) -> None:
        """Write bucketed files. `bucketBy` requires a table, so use an external one, whose files survive the drop."""
        temp_table = f"riskloom_write_{uuid.uuid4().hex}"
        bucketed_df = df.repartition(num_buckets, *self.columns).withColumn(
            "bucket", self.number(num_buckets)
        )
        writer = (
            bucketed_df.write.partitionBy("bucket")
            .bucketBy(num_buckets, *self.columns)
            .sortBy(*self.columns)
        )
        writer.options(path=path, **options).saveAsTable(temp_table, "parquet")
        df.sparkSession.sql(f"DROP TABLE {temp_table}")

    def scan_for_joins(
        self,
        spark: SparkSession,
        root: str,
        table: str,
        columns: Columns,
        num_buckets: int,
        paths: Mapping[tuple, str],
    ) -> DataFrame:
        """Register `paths`, keyed by (commit, bucket), as partitions of the catalog table and read them."""
        catalog_table = f"riskloom_{table}_{hashlib.sha256(f'{root} {num_buckets} {to_ddl(columns)}'.encode()).hexdigest()[:16]}"
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {catalog_table} ({to_ddl(columns)}, commit bigint, bucket bigint) USING parquet
            PARTITIONED BY (commit, bucket) CLUSTERED BY ({", ".join(self.columns)}) INTO {num_buckets} BUCKETS
            LOCATION {_quote_sql_string(root)}"""
        )
        partitions = (
            f"PARTITION (commit = {c}, bucket = {b}) LOCATION {_quote_sql_string(path)}"
            for (c, b), path in paths.items()
        )
        spark.sql(
            f"ALTER TABLE {catalog_table} ADD IF NOT EXISTS {' '.join(partitions)}"
        )
        partition_ids = ", ".join(
            str(commit * num_buckets + bucket) for commit, bucket in paths
        )
        return spark.table(catalog_table).where(
            f"commit * {num_buckets} + bucket IN ({partition_ids})"
        )


def get_bucket_count(spark: SparkSession) -> int:
    """Return the `HASH_BUCKETS` setting, falling back to an explicit shuffle partition count, then the default."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(spark.conf.get(HASH_BUCKETS, shuffle_partitions or DEFAULT_HASH_BUCKETS))


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
