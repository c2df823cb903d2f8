"""Tests for WARC I/O and the content-addressed archive, using synthetic pages and some deliberately corrupt files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql import functions as F

from riskloom.llm import archive as archiving
from riskloom.llm.archive import HEADERS, PAYLOADS, Archive, PayloadError
from riskloom.llm.results_sql import ARCHIVED_PAGES
from riskloom.llm.warc import (
    describe_records,
    build_response_records,
    read_warc,
    write_warc,
)
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpora import make_docs_df, make_edge_case_rows, prose, texts_by_id

WARC_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
)
ROWS = [
    *make_edge_case_rows(),
    *(
        (page_id, "<p>Not found</p>" if page_id % 3 else prose(40, seed=page_id % 50))
        for page_id in range(300)
    ),
    (300, WARC_LIKE_PAYLOAD),
]


def pages(spark, rows):
    urls = [
        None,
        "",
        "https://shop.example/é",
        "https://shop.example/a b\r\nWARC-Type: forged",
    ]
    rows_with_urls = [
        (page_id, html, urls[(page_id or 0) % len(urls)]) for page_id, html in rows
    ]
    return make_docs_df(spark, rows_with_urls, "url").selectExpr(
        "*", "doc_id page_id", "text html", "1 header", "2 payload"
    )


def build_expected_records(rows, min_bytes=0):
    canonical_ids, expected = {}, []
    for page_id, html in sorted(texts_by_id(rows).items()):
        payload = html.encode()
        canonical_id = (
            canonical_ids.setdefault(payload, page_id)
            if len(payload) >= min_bytes
            else page_id
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_reference, True))
    return expected


@pytest.fixture(scope="module")
def archive(spark):
    populated_archive = Archive(spark)
    populated_archive.add(build_response_records(pages(spark, ROWS)))
    return populated_archive


@pytest.mark.parametrize("min_bytes", [0, 17])
def test_duplicate_payloads_become_revisits_of_lowest_page_id(
    spark, tmp_path, archive, min_bytes
):
    write_warc(
        archive.deduplicated(min_bytes, copies_per_task=20),
        str(tmp_path / "warc"),
        file_bytes=20_000,
    )
    assert_rows(
        describe_records(read_warc(spark, str(tmp_path / "warc"))),
        build_expected_records(ROWS, min_bytes),
    )


def test_restores_exact_records_from_deduplicated_payloads(spark, archive):
    assert archive.store.read(PAYLOADS).count() == len(set(texts_by_id(ROWS).values()))
    restored_df = archive.restored(copies_per_task=20)
    assert_rows(restored_df, collect_rows(build_response_records(pages(spark, ROWS))))
    hot_key_partitions_df = restored_df.select(
        "payload", F.spark_partition_id().alias("task")
    ).where("string(payload) LIKE '%Not found%'")
    assert hot_key_partitions_df.distinct().count() > 1


def test_restore_does_not_shuffle_stored_payloads(archive, capsys):
    archive.restored().explain()
    plan_lines = capsys.readouterr().out.splitlines()
    scan_indices = [
        i
        for i, line in enumerate(plan_lines)
        if "FileScan" in line and "riskloom_payloads" in line
    ]
    assert scan_indices and all(
        "Bucketed: true" in plan_lines[i] and "Exchange" not in plan_lines[i - 1]
        for i in scan_indices
    )


def test_record_matches_warc_format(spark, tmp_path):
    write_warc(
        build_response_records(pages(spark, [(3, "é")]), date="2025-01-06T00:00:00Z"),
        str(tmp_path / "warc"),
    )
    warc_text = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "warc").glob("part-*")
    ).decode()
    assert re.sub(
        r"<urn:uuid:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}>", "<id>", warc_text
    ).split("\r\n") == [
        "WARC/1.1",
        "WARC-Type: response",
        "WARC-Record-ID: <id>",
        "WARC-Date: 2025-01-06T00:00:00Z",
        "WARC-Target-URI: https://shop.example/a%20b%0D%0AWARC-Type:%20forged",
        "WARC-Page-ID: 3",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1('é'.encode()).digest()).decode()}",
        "Content-Type: application/http;msgtype=response",
        "Content-Length: 80",
        "",
        *(
            "HTTP/1.1 200 OK",
            "Content-Type: text/html; charset=utf-8",
            "Content-Length: 2",
            "",
            "é",
            "",
            "",
        ),
    ]


def test_files_respect_size_limit_with_one_gzip_member_per_record(spark, tmp_path):
    records_df = build_response_records(
        pages(spark, [(i, prose(i % 300, seed=i)) for i in range(900)])
    )
    write_warc(records_df.coalesce(1), str(tmp_path / "warc"), file_bytes=200_000)
    file_contents = [path.read_bytes() for path in (tmp_path / "warc").glob("part-*")]
    members = []
    assert len(file_contents) > 2 and max(map(len, file_contents)) <= 200_000
    for remaining in file_contents:
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert_rows(
        records_df.select(F.concat("header", "payload", F.lit(b"\r\n\r\n"))),
        zip(members),
    )


def test_reads_record_spanning_multiple_gzip_members(spark, tmp_path):
    html = "<br>" * 4_194_305
    page_df = spark.range(1, numPartitions=1).selectExpr(
        "id page_id", "'' url", "repeat('<br>', int(id) + 4194305) html"
    )
    write_warc(build_response_records(page_df), str(tmp_path / "warc"))
    assert_rows(
        describe_records(read_warc(spark, str(tmp_path / "warc"))),
        build_expected_records([(0, html)]),
    )


def test_incremental_load_adds_only_new_records_and_payloads(spark, tmp_path):
    Archive(spark, str(tmp_path)).add(
        build_response_records(pages(spark, [(5, "old"), (6, "kept")]))
    )
    reopened = Archive(spark, str(tmp_path))
    reopened.add(
        build_response_records(pages(spark, [(6, "ignored"), (2, "old"), (7, "new")]))
    )
    assert_rows(
        reopened.store.read(PAYLOADS).select("payload"),
        [(b"old",), (b"kept",), (b"new",)],
    )
    assert_rows(
        describe_records(reopened.deduplicated()),
        build_expected_records([(2, "old"), (5, "old"), (6, "kept"), (7, "new")]),
    )


def test_third_party_warc_files_round_trip(spark, tmp_path):
    def make_record(
        record_id: int, record_type: str, content_type: str, block: bytes
    ) -> bytes:
        headers = f"warc-type: {record_type}\r\nWARC-Record-ID: <urn:x:{record_id}>\r\ncontent-type:{content_type}"
        return (
            f"WARC/1.0\r\n{headers}\r\ncontent-length:  {len(block)}\r\n\r\n".encode()
            + block
        )

    image_response = b"HTTP/1.0 200 \xe9\r\n\r\n\x89PNG\xff\x00\r\n\r\n"
    record_specs = [
        ("warcinfo", "text/plain", b"a\r\n\r\nb"),
        *[("response", "application/http", image_response)] * 2,
    ]
    record_specs += [("request", "application/http", b"GET / HTTP/1.0\r\n\r\n")] * 2
    records = [
        make_record(record_id, *spec) for record_id, spec in enumerate(record_specs)
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(gzip.compress(record + b"\r\n\r\n") for record in records[:3])
    )
    (tmp_path / "b.warc").write_bytes(
        b"".join(record + b"\r\n\r\n" for record in records[3:])
    )

    imported_archive = Archive(spark)
    imported_archive.add(read_warc(spark, str(tmp_path)))
    write_warc(imported_archive.restored(), str(tmp_path / "again"))
    assert_rows(
        read_warc(spark, str(tmp_path / "again")).select(F.concat("header", "payload")),
        zip(records),
    )
    sizes_df = describe_records(imported_archive.deduplicated()).select(
        "record_type", "payload_bytes"
    )
    assert_rows(
        sizes_df,
        [
            ("warcinfo", 6),
            ("response", 10),
            ("revisit", 10),
            ("request", 0),
            ("request", 0),
        ],
    )


@pytest.mark.parametrize(
    "content",
    [
        b"WARC/1.1\r\nContent-Length: 30\r\n\r\nshort\r\n\r\n",
        gzip.compress(b"WARC/1.1\r\nContent-Length: 5\r\n\r\nwhole\r\n\r\n")[:-9],
    ],
    ids=["record", "gzip member"],
)
def test_truncated_file_error_includes_file_name(spark, tmp_path, content):
    (tmp_path / "cut.warc").write_bytes(content)
    with pytest.raises(
        PythonException, match="cut.warc has a damaged or cut-off record"
    ):
        read_warc(spark, str(tmp_path)).collect()


def test_rejects_payload_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(archiving, "_address", lambda: F.substring("payload", 1, 1))
    collision_archive = Archive(spark)
    with pytest.raises(PayloadError):
        collision_archive.add(
            build_response_records(pages(spark, [(1, "one"), (2, "odd")]))
        )
    assert collision_archive.store.read(HEADERS).isEmpty()


def test_restore_detects_corrupt_payload(spark, tmp_path):
    corrupt_archive = Archive(spark, str(tmp_path))
    corrupt_archive.add(build_response_records(pages(spark, [(41, "as it was")])))
    (path,) = Path(tmp_path).glob("*/table=payloads/*/*.parquet")
    pq.write_table(
        pq.ParquetFile(path).read().set_column(1, "payload", pa.array([b"as it is"])),
        path,
    )
    path.with_name(f".{path.name}.crc").unlink()
    with pytest.raises(SparkRuntimeException, match="lost or altered for page 41"):
        corrupt_archive.restored().collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    empty_archive = Archive(spark)
    empty_archive.add(build_response_records(pages(spark, [])))
    write_warc(empty_archive.deduplicated(), str(tmp_path / "warc"))
    assert_rows(describe_records(read_warc(spark, str(tmp_path / "warc"))), [])
