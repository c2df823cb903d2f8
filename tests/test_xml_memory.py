"""Test that Python memory usage for XML parsing does not grow with the file count. All test files are synthetic."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.adapters import WEB_XML
from riskloom.ingest.core import Ingest
from riskloom.plans.screening import reconcile_record_counts
from riskloom.session import ARROW_BATCH_SETTING
from riskloom.sources import xml_text
from tests.helpers import assert_rows

MEGABYTE = 1024**2
FILES, NAME_LENGTH = 200, 100_000


@pytest.fixture
def files(spark, with_settings):
    """Return 20 MB of XML in one partition, using Spark's default Arrow batch size. Reads fail if a batch exceeds 5 MiB."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with_settings({config_key: spark.conf.get(config_key)})
    spark.conf.unset(config_key)

    @F.arrow_udf("string")
    def check_batch_size(bodies: pa.Array) -> pa.Array:
        if bodies.nbytes > 5 * MEGABYTE:
            raise ValueError(f"a batch of {bodies.nbytes} bytes")
        return bodies

    name = F.rpad(F.col("id").cast("string"), NAME_LENGTH, "x")
    body = F.format_string(
        "<issues><issue><severity>High</severity><name>%s</name></issue></issues>", name
    )
    return spark.range(FILES, numPartitions=1).withColumn(
        "body", check_batch_size(body)
    )


def test_worker_keeps_one_parsed_file_in_memory_at_a_time(spark):
    @F.arrow_udf("binary")
    def start_tracing(bodies: pa.Array) -> pa.Array:
        # Arrow imports pandas on its first conversion; trigger that now to exclude it from the measurement.
        pa.array([0])
        tracemalloc.start()
        return bodies

    @F.arrow_udf("struct<nodes: int, peak: bigint>")
    def measure_peak_memory(nodes: pa.Array) -> pa.Array:
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return pa.StructArray.from_arrays(
            [nodes.value_lengths(), pa.repeat(peak_bytes, len(nodes))],
            ["nodes", "peak"],
        )

    body = F.format_string(
        f"<scan id='%d'>{'<port>443</port>' * 300}</scan>", "id"
    ).cast("binary")
    rows = (
        spark.range(400, numPartitions=1)
        .select(measure_peak_memory(xml_text.nodes(start_tracing(body))))
        .collect()
    )
    assert [node_count for ((node_count, _),) in rows] == [302] * 400
    assert 0 < max(peak_bytes for ((_, peak_bytes),) in rows) < 2 * MEGABYTE


@pytest.fixture
def uploads(files):
    return files.selectExpr(
        "id AS upload_id", "'web_xml' AS adapter", "'text/xml' AS media_type", "body"
    )


def test_reconciliation_uses_small_batches(uploads):
    assert_rows(
        reconcile_record_counts(Ingest().run(uploads)),
        [(upload_id, "web_xml", 1, 1, 0, "loaded") for upload_id in range(FILES)],
    )


def test_web_xml_only_ingest_uses_small_batches(uploads):
    findings_df = (
        Ingest([WEB_XML])
        .run(uploads)
        .where("table = 'findings'")
        .select("upload_id", "risk", F.length("name"))
    )
    assert_rows(
        findings_df, [(upload_id, "HIGH", NAME_LENGTH) for upload_id in range(FILES)]
    )


def test_reconciliation_uses_small_batches_despite_large_session_limit(
    uploads, with_settings
):
    with_settings({ARROW_BATCH_SETTING: "64m"})
    assert_rows(
        reconcile_record_counts(Ingest().run(uploads)),
        [(upload_id, "web_xml", 1, 1, 0, "loaded") for upload_id in range(FILES)],
    )


def test_arrow_batch_limit_is_lowered_only_when_above_cap(
    spark, uploads, with_settings
):
    unchanged_limits = {size: size for size in ("1000", "65536b", "512K", "4mb")}
    capped_limits = dict.fromkeys(
        ("4194305", "4097k", " 256MB ", "1g"), str(4 * MEGABYTE)
    )
    for configured, expected in (unchanged_limits | capped_limits).items():
        with_settings({ARROW_BATCH_SETTING: configured})
        Ingest([WEB_XML]).screen(uploads)
        assert spark.conf.get(ARROW_BATCH_SETTING) == expected


def test_web_xml_ingest_uses_small_batches_despite_large_session_limit(
    uploads, with_settings
):
    with_settings({ARROW_BATCH_SETTING: "64m"})
    findings_df = (
        Ingest([WEB_XML])
        .run(uploads)
        .where("table = 'findings'")
        .select("upload_id", "risk", F.length("name"))
    )
    assert_rows(
        findings_df, [(upload_id, "HIGH", NAME_LENGTH) for upload_id in range(FILES)]
    )
