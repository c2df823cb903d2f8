"""Spark session setup and the configuration that the jobs rely on."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = "spark.riskloom.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000
PART_BYTES = "spark.riskloom.partBytes"
DEFAULT_PART_BYTES = 4 * 1024**2
WHOLE_FILE_BYTES = "spark.riskloom.wholeFileBytes"
DEFAULT_WHOLE_FILE_BYTES = 32 * 1024**2
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 1024**2

JOB_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle to the downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, which makes whole-stage codegen slower than its fallback.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The first use of ICU case mappings builds a table of all code points, which takes several seconds per JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Duplicate keys are valid in a JSON object; the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The streaming queries accept arbitrarily late data, so their state must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for the jobs. If `master` is omitted, defer to spark-submit."""
    builder = SparkSession.builder.appName("riskloom").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_job_settings(builder.getOrCreate())


def apply_job_settings(spark: SparkSession) -> SparkSession:
    """Apply `JOB_SETTINGS` to a running session without overriding explicitly set values."""
    for name, value in JOB_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def with_arrow_batch_limit(df: DataFrame) -> DataFrame:
    """Set the session's byte limit for Arrow batches sent to Python, unless one is already configured."""
    conf = df.sparkSession.conf
    if conf.get(ARROW_BATCH_SETTING, None) is None:
        conf.set(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))
    return df


def enforce_arrow_batch_limit(df: DataFrame) -> DataFrame:
    """Like `with_arrow_batch_limit`, but also lower a higher limit, for steps that need many times a batch's memory."""
    conf = df.sparkSession.conf
    number, unit = re.match(
        r"(\d+)([kmgtp]?)", conf.get(ARROW_BATCH_SETTING).strip().lower()
    ).groups()
    if int(number) * 1024 ** "bkmgtp".index(unit or "b") > ARROW_BATCH_BYTES:
        conf.set(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))
    return df


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows in a group before an operator splits it across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))


def part_bytes(spark: SparkSession) -> int:
    """Return the target split size in bytes for CSV and JSON files."""
    return int(spark.conf.get(PART_BYTES, str(DEFAULT_PART_BYTES)))


def whole_file_bytes(spark: SparkSession) -> int:
    """Return the size limit for reading a report file in a single task, which is faster than finding split points."""
    return int(spark.conf.get(WHOLE_FILE_BYTES, str(DEFAULT_WHOLE_FILE_BYTES)))
