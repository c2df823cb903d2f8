"""Build, read and write WARC 1.1 records as DataFrame rows.

Each row has a `page_id`, a `header` and a `payload`. The header is every byte before the payload: the WARC fields
and, for an HTTP message, its status line and headers. Concatenating the two gives the record's exact bytes.
"""

from __future__ import annotations

import gzip
import io
import re
import string
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.expressions import evaluate_once, with_value
from riskloom.functions.text import ColumnOrName, replace_all
from riskloom.llm.corpus import deduplicate_by_key, text_or_empty
from riskloom.session import ARROW_BATCH_BYTES, with_arrow_batch_limit
from riskloom.storage.workspace import materialize

LINE_END = "\r\n"
# Terminates each header block and each record.
BLANK_LINE = LINE_END * 2
HTTP_RESPONSE = "application/http;msgtype=response"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNDATED = "1970-01-01T00:00:00Z"

# The base 32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
CONV_DIGITS = string.digits + string.ascii_uppercase[:22]
BASE32_DIGITS = string.ascii_uppercase + "234567"

# A task loads a whole file into memory to read it. Each file is written in up to PIECES_PER_FILE chunks.
TARGET_FILE_BYTES = 32 * 1024**2
PIECES_PER_FILE = 64
GZIP_LEVEL = 3
# A gzip member ends with the high byte of its uncompressed size, which is zero for sizes under 16 MiB.
MAX_GZIP_MEMBER_BYTES = 2**24 - 1


def build_response_records(
    pages: DataFrame, crawl_id: str = "crawl", date: str = UNDATED
) -> DataFrame:
    """Build a response record for each page (`page_id`, `url`, `html`), with the UTF-8 encoded HTML as its payload.

    Null HTML becomes an empty payload, and a missing URL becomes a URN. Whitespace in URLs is percent-encoded to
    prevent header injection. Rows with a null `page_id` are dropped, and duplicates resolve to the row that sorts
    first. Record IDs are derived from `crawl_id` and `page_id`, so a retried task writes identical bytes.
    """
    pages = pages.where(F.isnotnull("page_id")).select(
        F.col("page_id").cast("bigint"),
        text_or_empty("url").alias("url"),
        text_or_empty("html").alias("html"),
    )
    uri = F.coalesce(
        F.nullif("url", F.lit("")), F.concat(F.lit("urn:page:"), "page_id")
    )
    for char in string.whitespace:
        uri = replace_all(uri, char, f"%{ord(char):02X}")
    name_hash = F.md5(F.concat(F.lit(f"{crawl_id}/"), "page_id"))
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.octet_length("html"),
    }
    http_header = _format_header_block("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": F.regexp_replace(
            name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32_sha1("html")),
        "Content-Type": HTTP_RESPONSE,
        "Content-Length": F.octet_length(http_header)
        + F.octet_length("html").cast("bigint"),
    }
    header = F.concat(_format_header_block("WARC/1.1", warc_fields), http_header).cast(
        "binary"
    )
    payload = F.col("html").cast("binary")
    return deduplicate_by_key(pages, "page_id").select(
        "page_id", header.alias("header"), payload.alias("payload")
    )


def build_revisit_header(header: ColumnOrName, original_header: ColumnOrName) -> Column:
    """Convert a response header to a revisit header that refers to the `original_header` record for its payload."""
    header_text = _decode_latin1(header)
    warc_header = F.substring_index(header_text, BLANK_LINE, 1)
    http_header = F.substr(header_text, F.length(warc_header) + len(BLANK_LINE) + 1)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD,
        "WARC-Refers-To": get_header_field(original_header, "WARC-Record-ID"),
        "WARC-Refers-To-Target-URI": get_header_field(
            original_header, "WARC-Target-URI"
        ),
        "WARC-Refers-To-Date": get_header_field(original_header, "WARC-Date"),
        "Content-Length": F.length(http_header),
    }
    base_header = F.regexp_replace(
        warc_header,
        r"(?i)\r\n(?:WARC-Type|WARC-Block-Digest|Content-Length):[^\r]*",
        "",
    )
    return F.encode(
        F.concat(_format_header_block(base_header, revisit_fields), http_header),
        "ISO-8859-1",
    )


def get_header_field(header: ColumnOrName, name: str) -> Column:
    """Return the value of a WARC field decoded as Latin-1, or null if the field is missing."""
    warc_header = F.substring_index(_decode_latin1(header), BLANK_LINE, 1)
    return F.get(
        F.regexp_extract_all(warc_header, F.lit(rf"(?i)\r\n{name}:[ \t]*+([^\r]*)")), 0
    )


def base32_sha1(content: ColumnOrName) -> Column:
    """Compute the base 32 SHA-1 digest used for WARC payloads. Every ten hex digits map to eight base 32 digits."""

    def hex_to_base32(digest: Column) -> Column:
        return F.concat(
            *(
                F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0")
                for start in (1, 11, 21, 31)
            )
        )

    return F.translate(
        with_value(F.sha1(content), hex_to_base32), CONV_DIGITS, BASE32_DIGITS
    )


def write_warc(
    records: DataFrame, output_dir: str, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Write records to gzipped WARC files in a new directory, with each record in its own gzip member.

    The standard recommends per-record compression to allow random access. Files are at most `file_bytes` in size,
    unless individual records exceed the chunk size. Spark's text writer passes the bytes through unchanged and
    commits only one attempt per task; it also gives the files a `.txt` extension.
    """

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[bytearray]:
        chunk = bytearray()
        for compressed in (
            _gzip_record(record.as_py())
            for batch in batches
            for record in batch["record"]
        ):
            if chunk and len(chunk) + len(compressed) > file_bytes // PIECES_PER_FILE:
                yield chunk
                chunk = bytearray()
            chunk += compressed
        if chunk:
            yield chunk

    # The text writer requires a line separator, so strip each chunk's trailing zero byte and let `lineSep` restore it.
    def encode_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"line": [bytes(chunk[:-1])]})
            for chunk in iter_chunks(batches)
        )

    record_bytes = F.concat(
        "header", F.coalesce("payload", F.lit(b"")), F.lit(BLANK_LINE.encode())
    )
    lines_df = with_arrow_batch_limit(
        records.select(record_bytes.alias("record"))
    ).mapInArrow(encode_lines, "line binary")
    lines_df.select(F.col("line").cast("string")).write.option(
        "maxRecordsPerFile", PIECES_PER_FILE
    ).text(output_dir, compression="none", lineSep="\0")


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all plain or gzipped WARC files in a directory. A corrupt file fails the job with its path in the error.

    If a record has no valid `WARC-Page-ID`, its `page_id` falls back to a hash of its record ID.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for path, content in (
            file for batch in batches for file in zip(*batch.columns)
        ):
            for header, payload in _parse_warc_file(path.as_py(), content.as_py()):
                buffer.append({"header": header, "payload": payload})
                buffered_bytes += len(header) + len(payload)
                if buffered_bytes > ARROW_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    files_df = with_arrow_batch_limit(
        spark.read.format("binaryFile").load(input_dir).select("path", "content")
    )
    header_page_id = get_header_field("header", "WARC-Page-ID").try_cast("bigint")
    page_id = F.coalesce(
        header_page_id, F.xxhash64(get_header_field("header", "WARC-Record-ID"))
    )
    return files_df.mapInArrow(read_files, "header binary, payload binary").select(
        page_id.alias("page_id"), "*"
    )


def describe_records(records: DataFrame) -> DataFrame:
    """Return each record's `payload_bytes`, `payload_digest`, `record_type` and, for a revisit, the page it `refers_to`.

    Size and digest are computed from the payload. Revisits use the referenced record's payload, and get nulls if
    that record is missing. `intact` is true if the computed digest matches the one in the record's header.
    """
    header_fields = {
        "record_id": "WARC-Record-ID",
        "record_type": "WARC-Type",
        "named": "WARC-Refers-To",
    }
    metadata_df = evaluate_once(
        records,
        payload_bytes=F.length("payload").cast("bigint"),
        payload_digest=base32_sha1("payload"),
        stated_digest=get_header_field("header", "WARC-Payload-Digest"),
        **{
            column: get_header_field("header", name)
            for column, name in header_fields.items()
        },
    )
    metadata_df = materialize(metadata_df.drop("header", "payload"))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    payload_cols = ["payload_bytes", "payload_digest"]
    originals_df = metadata_df.where(~is_revisit).selectExpr(
        "record_id AS named", "page_id AS refers_to", *payload_cols
    )
    revisits_df = (
        metadata_df.where(is_revisit)
        .drop(*payload_cols)
        .join(originals_df, "named", "left")
    )
    resolved_df = revisits_df.unionByName(
        metadata_df.where(~is_revisit), allowMissingColumns=True
    )
    intact_expr = "(stated_digest = 'sha1:' || payload_digest) IS TRUE AS intact"
    return resolved_df.selectExpr(
        "page_id", *payload_cols, "record_type", "refers_to", intact_expr
    )


def _format_header_block(
    first_line: Column | str, fields: dict[str, Column | str]
) -> Column:
    """Format a header block, omitting fields with null values."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    )
    return F.concat(F.concat_ws(LINE_END, F.lit(first_line), *lines), F.lit(BLANK_LINE))


def _decode_latin1(header: ColumnOrName) -> Column:
    return F.decode(header, "ISO-8859-1")


def _gzip_record(record: bytes) -> bytes:
    starts = range(0, len(record), MAX_GZIP_MEMBER_BYTES)
    return b"".join(
        gzip.compress(
            record[start : start + MAX_GZIP_MEMBER_BYTES], GZIP_LEVEL, mtime=0
        )
        for start in starts
    )


def _parse_warc_file(path: str, content: bytes) -> Iterator[tuple[bytes, bytes]]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    try:
        yield from _split_records(stream)
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
        raise ValueError(f"{path} has a damaged or cut-off record: {exc}") from exc


def _split_records(stream: io.BufferedIOBase) -> Iterator[tuple[bytes, bytes]]:
    """Yield (header, payload) pairs, splitting by Content-Length because a payload may itself look like WARC records."""
    blank_line = BLANK_LINE.encode()
    while warc_header := stream.readline():
        while not warc_header.endswith(blank_line) and (line := stream.readline()):
            warc_header += line
        length_match = warc_header.startswith(b"WARC/") and re.search(
            rb"(?i)\nContent-Length:[ \t]*([0-9]+)", warc_header
        )
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(blank_line)) != blank_line:
            raise ValueError(f"no record ends at byte {stream.tell()}")
        is_http = re.search(rb"(?i)\nContent-Type:[ \t]*application/http", warc_header)
        payload = block.partition(blank_line)[2] if is_http else block
        yield warc_header + block[: len(block) - len(payload)], payload
