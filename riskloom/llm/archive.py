"""A content-addressed web archive: payloads are deduplicated by SHA-256, and record headers are stored verbatim.

Payloads are bucketed by address and shuffled only once, on write. Records are restored by joining the headers to the
bucketed payloads. Skewed addresses are salted, which replicates a heavily shared payload across multiple tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.warc import get_header_field, build_revisit_header
from riskloom.operators.joins import lookup, unseen
from riskloom.operators.ordered import top_n_per_group
from riskloom.storage.buckets import HashBuckets
from riskloom.storage.store import Store, Table

# `size` and `checksum` describe the record's own payload, independently of its address.
HEADERS = Table(
    "headers",
    {
        "page_id": "bigint",
        "header": "binary",
        "address": "binary",
        "size": "int",
        "checksum": "bigint",
    },
)
PAYLOADS = Table(
    "payloads",
    {"address": "binary", "payload": "binary"},
    buckets=HashBuckets(("address",), for_joins=True),
)

# Approximate maximum number of records with the same payload that one task restores.
COPIES_PER_TASK = 2_000


class PayloadError(ValueError):
    """Raised when the content stored at a record's address does not match its payload."""


class Archive:
    """A web archive stored under `root`, which defaults to a new directory in the shared working directory.

    Records follow the `riskloom.llm.warc` schema and must have a unique `page_id`.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.store = Store(spark, root)

    def add(self, records: DataFrame) -> None:
        """Insert records with a new `page_id`, skipping payloads already stored. Null payloads are treated as empty.

        The write is validated before commit: every new record must have a stored payload that matches its size,
        checksum and SHA-256 address. Otherwise `PayloadError` is raised and nothing is committed.
        """
        records = records.select(
            "page_id", "header", F.coalesce("payload", F.lit(b"")).alias("payload")
        )
        new_records = _with_payload_metadata(
            unseen(records, self.store.read(HEADERS), ["page_id"])
        )
        # Deduplicate map-side, so each task shuffles at most one copy of a payload.
        distinct_payloads = top_n_per_group(
            new_records.select(*PAYLOADS.columns), ["address"], ["address"], 1, "copy"
        ).drop("copy")
        existing_payloads = self.store.read(PAYLOADS)
        with self.store.begin() as commit:
            commit.write(
                HEADERS, new_records.select(*HEADERS.columns), compression="zstd"
            )
            commit.write(
                PAYLOADS,
                unseen(distinct_payloads, existing_payloads, ["address"]),
                compression="zstd",
            )
            expected = (
                commit.read(HEADERS)
                .groupBy("address", "size", "checksum")
                .agg(F.min("page_id").alias("page_id"))
            )
            actual = _with_payload_metadata(
                commit.read(PAYLOADS).union(
                    existing_payloads.join(expected, "address", "left_semi")
                )
            )
            if missing := expected.join(
                actual, ["address", "size", "checksum"], "left_anti"
            ).first():
                raise PayloadError(
                    f"address {missing.address.hex()} does not hold the payload of {missing.page_id}"
                )

    def restored(self, copies_per_task: int = COPIES_PER_TASK) -> DataFrame:
        """Return all records, byte for byte as they were added. A missing or corrupt payload fails the job."""
        return self._with_payloads(self._headers(), copies_per_task)

    def deduplicated(
        self, min_bytes: int = 0, copies_per_task: int = COPIES_PER_TASK
    ) -> DataFrame:
        """Return all records, replacing responses that have a duplicate payload with WARC revisit records.

        The response with the lowest `page_id` keeps the payload, and the revisits refer to it. Payloads smaller than
        `min_bytes` stay inline, since a reference would save too little.
        """
        headers = self._headers()
        is_duplicate = _is_response() & F.expr(
            f"page_id != original.page_id AND size >= {min_bytes}"
        )
        revisits = headers.where(is_duplicate).select(
            "page_id", build_revisit_header("header", "original.header"), F.lit(b"")
        )
        return self._with_payloads(
            headers.where(~is_duplicate.eqNullSafe(True)), copies_per_task
        ).union(revisits)

    def _headers(self) -> DataFrame:
        """Return headers with their address's record count (`copies`) and, if it is shared, its `original` response."""
        headers = self.store.read(HEADERS)
        address_stats = headers.groupBy("address").agg(
            F.count("*").alias("copies"),
            F.min(F.when(_is_response(), F.struct("page_id", "header"))).alias(
                "original"
            ),
        )
        return lookup(
            headers, address_stats.where("copies > 1"), ["address"], "left"
        ).fillna({"copies": 1})

    def _with_payloads(self, headers: DataFrame, copies_per_task: int) -> DataFrame:
        payloads = self.store.read(PAYLOADS)
        headers = headers.selectExpr(
            "page_id", "header", "address", f"ceil(copies / {copies_per_task}) AS tasks"
        )
        unskewed_records = headers.where("tasks = 1").join(
            payloads.hint("merge"), "address", "left"
        )

        salted_headers = headers.where("tasks > 1").withColumn(
            "task", F.expr("pmod(xxhash64(page_id), tasks)")
        )
        salted_payloads = (
            salted_headers.select("address", "task")
            .distinct()
            .join(payloads.hint("merge"), "address")
        )
        # Repartition explicitly: AQE sizes partitions by their input, which does not reflect this join's output size.
        num_partitions = int(self.store.spark.conf.get("spark.sql.shuffle.partitions"))
        skewed_records = salted_headers.repartition(
            num_partitions, "address", "task"
        ).join(salted_payloads, ["address", "task"], "left")

        integrity_error = F.raise_error(
            F.concat(
                F.lit("the stored payload is lost or altered for page "), "page_id"
            )
        )
        verified = F.when(_address() == F.col("address"), F.col("payload")).otherwise(
            integrity_error
        )
        return unskewed_records.unionByName(skewed_records.drop("task")).select(
            "page_id", "header", verified.alias("payload")
        )


def _address() -> Column:
    return F.unhex(F.sha2("payload", 256))


def _is_response() -> Column:
    return get_header_field("header", "WARC-Type") == "response"


def _with_payload_metadata(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "address": _address(),
            "size": F.length("payload"),
            "checksum": F.xxhash64("payload"),
        }
    )
