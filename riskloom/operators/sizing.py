"""Size-based repartitioning and broadcast hints. A table's size is estimated from its files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import rows_per_task

MEGABYTE = 1024**2
MAX_BROADCAST_BYTES = 64 * MEGABYTE


def repartition_for_parallelism(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition documents across all cores if scanning them would leave most cores idle.

    Spark assigns at least 4 MB to a scan task, and reports compress about 10x. Inputs that are streaming,
    large enough to saturate the cluster, or too small to justify a shuffle are returned unchanged.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, partition_key)
        if MEGABYTE / 2 < _estimate_size_bytes(df) < 2 * MEGABYTE * num_cores
        else df
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size is at most 1 MB; larger tables use a shuffle join."""
    return F.broadcast(df) if _estimate_size_bytes(df) <= MEGABYTE else df


def broadcast_if_few_rows(df: DataFrame) -> DataFrame:
    """Count the rows and add a broadcast hint if they fit in one task. Intended for narrow rows.

    Spark would otherwise estimate a small batch's size from the large table it was filtered from.
    """
    return F.broadcast(df) if df.count() <= rows_per_task(df.sparkSession) else df


def broadcast_if_few_bytes(df: DataFrame) -> DataFrame:
    """Measure the JSON size of free-text rows and add a broadcast hint if it is at most `MAX_BROADCAST_BYTES`."""
    (size_bytes,) = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return F.broadcast(df) if (size_bytes or 0) <= MAX_BROADCAST_BYTES else df


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
