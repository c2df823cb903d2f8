"""Efficient shuffling of many small records, and corpus-wide count aggregation built on top of it.

There is an n-gram or a minimizer for every few bytes of text. As Spark rows they would be many times larger than the
corpus, so each task serializes all of its records for one receiver into a single compressed row, a shuffle block.

Documents are hash-partitioned by id into *bundles* of bounded size. Each bundle pre-aggregates its key counts and
shuffles them to *buckets* by key hash; each bucket sums the partial counts and returns the totals to every bundle.
Even for a hot key, the bucket receives only one record per bundle. Every step depends only on the set of input rows,
not on their order, so Spark can safely recompute any of them after losing an executor.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from riskloom.llm.arrays import RaggedArray, mix64, factorize, run_slices, run_starts
from riskloom.session import with_arrow_batch_limit

# A task needs about 40 times this much memory. Larger bundles produce fewer, larger shuffle blocks.
BUNDLE_BYTES = 4 * 1024**2
# With more receivers than this, a sender's shuffle blocks would be nearly empty.
MOST_DIRECT_RECEIVERS = 2048
MAX_TASKS = 100_000

SHUFFLE_BLOCK_SCHEMA = "destination int, origin int, records binary, contents binary"


class ReceivedRecords(NamedTuple):
    """Records and their `contents`, sorted by sender with each sender's original order preserved."""

    senders: np.ndarray
    records: np.ndarray
    contents: RaggedArray | None


class ShuffleExchange:
    """Shuffles NumPy records between `count` partitions. An optional `length` field is a record's payload size in bytes.

    With many receivers, blocks pass through one relay partition, which connects `span` senders to `span` receivers.
    Each task then writes only about sqrt(`count`) blocks, which avoids tiny blocks.
    """

    def __init__(self, num_partitions: int):
        self.count = num_partitions
        self.span = (
            1
            if num_partitions <= MOST_DIRECT_RECEIVERS
            else math.isqrt(num_partitions - 1) + 1
        )

    @classmethod
    def for_bundles_of(
        cls, docs: DataFrame, size: Column, bundle_bytes: int = BUNDLE_BYTES
    ) -> ShuffleExchange:
        """Create an exchange with enough partitions for documents of `size` bytes each."""
        return cls(estimate_group_count(docs, size + 64, bundle_bytes))

    def deal(self, docs: DataFrame) -> GroupedData:
        """Hash-partition documents into bundles. All steps of a query that use the result reuse the same shuffle."""
        bundled_df = docs.withColumn(
            "bundle", F.pmod(F.xxhash64("doc_id"), F.lit(self.count)).cast("int")
        )
        return group_by_index(bundled_df, "bundle", self.count)

    def pack(
        self,
        sender: int,
        receivers: np.ndarray,
        records: np.ndarray,
        contents: bytes = b"",
    ) -> pa.Table:
        """Serialize records, already sorted by receiver, and their concatenated payloads into shuffle blocks."""
        if self.span == 1:
            return _serialize_blocks(
                sender, receivers, records, _split_by_length(contents, records)
            )
        routed = np.empty(len(records), _with_routing_fields(records.dtype))
        routed[list(records.dtype.names)], routed["sender"], routed["receiver"] = (
            records,
            sender,
            receivers,
        )
        relay_ids = sender - sender % self.span + routed["receiver"] // self.span
        return _serialize_blocks(
            sender, relay_ids, routed, _split_by_length(contents, records)
        )

    def delivered(self, blocks_df: DataFrame, dtype: np.dtype) -> GroupedData:
        """Group blocks of `dtype` records by receiver, co-partitioned with the bundles from `deal`."""
        return group_by_index(self.relayed(blocks_df, dtype), "destination", self.count)

    def relayed(self, blocks_df: DataFrame, dtype: np.dtype) -> DataFrame:
        """Route blocks of `dtype` records through the relay stage, if any, so `destination` is the final receiver."""

        def relay(key: tuple[pa.Scalar], blocks: pa.Table) -> pa.Table:
            _, routed, contents = _deserialize_blocks(
                blocks, _with_routing_fields(dtype)
            )
            order = np.argsort(routed["receiver"], kind="stable")
            return _serialize_blocks(
                key[0].as_py(),
                routed["receiver"][order],
                routed[order],
                contents and contents.take(order),
            )

        if self.span > 1:
            blocks_df = group_by_index(
                blocks_df, "destination", self.span**2
            ).applyInArrow(relay, SHUFFLE_BLOCK_SCHEMA)
        return blocks_df

    def unpack(self, blocks: pa.Table, dtype: np.dtype) -> ReceivedRecords:
        if self.span == 1:
            return _deserialize_blocks(blocks, dtype)
        _, routed, contents = _deserialize_blocks(blocks, _with_routing_fields(dtype))
        return ReceivedRecords(routed["sender"], routed[list(dtype.names)], contents)


class DistributedCounter:
    """Computes corpus-wide totals of the named `counts` for the 64-bit keys in each bundle.

    With a narrower `key_type`, keys in the same bucket collide if their low bits match, and share their totals. Use
    this only where overcounting affects performance but not correctness.
    """

    def __init__(
        self,
        exchange: ShuffleExchange,
        counts: tuple[str, ...],
        key_type: type = np.uint64,
    ):
        self.post = exchange
        self.question = np.dtype(
            [("key", key_type), *((name, np.uint32) for name in counts)]
        )
        self.answer = np.dtype([(name, np.int64) for name in counts])

    def ask(self, bundle_id: int, keys: np.ndarray, **counts: np.ndarray) -> pa.Table:
        """Build the request blocks containing a bundle's partial counts for its distinct `keys`."""
        receivers = hash_to_bucket(keys, self.post.count)
        order = np.argsort(receivers, kind="stable")
        records = np.empty(len(keys), self.question)
        for name, values in {"key": keys, **counts}.items():
            records[name] = values[order]
        return self.post.pack(bundle_id, receivers[order], records)

    def totals(self, responses: pa.Table, keys: np.ndarray) -> np.ndarray:
        """Return the totals for the `keys` that the bundle requested, in the same order."""
        totals = np.empty(len(keys), self.answer)
        order = np.argsort(hash_to_bucket(keys, self.post.count), kind="stable")
        totals[order] = self.post.unpack(responses, self.answer).records
        return totals

    def apply(
        self,
        bundles: GroupedData,
        count_fn: Callable[[int, pa.Table], pa.Table],
        process_fn: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """For each bundle, request totals with `count_fn(id, rows)`, then call `process_fn(id, rows, responses)`."""
        requests_df = bundles.applyInArrow(
            lambda key, rows: count_fn(key[0].as_py(), rows), SHUFFLE_BLOCK_SCHEMA
        )
        cogrouped = bundles.cogroup(
            self.post.delivered(self.answers(requests_df), self.answer)
        )
        return cogrouped.applyInArrow(
            lambda key, rows, responses: process_fn(key[0].as_py(), rows, responses),
            schema,
        )

    def answers(self, requests_df: DataFrame) -> DataFrame:
        """Aggregate the request blocks from `ask` per bucket and return the totals as response blocks."""
        buckets = self.post.delivered(requests_df, self.question)
        return buckets.applyInArrow(
            lambda key, rows: self._add_up(key[0].as_py(), rows), SHUFFLE_BLOCK_SCHEMA
        )

    def _add_up(self, bucket: int, blocks: pa.Table) -> pa.Table:
        senders, records, _ = self.post.unpack(blocks, self.question)
        _, key_codes = factorize(records["key"].astype(np.uint64))
        totals = np.empty(len(records), self.answer)
        for name in self.answer.names:
            totals[name] = np.bincount(key_codes, records[name])[key_codes]
        return self.post.pack(bucket, senders, totals)


def estimate_group_count(df: DataFrame, weight: Column, group_weight: int) -> int:
    """Return the number of groups of about `group_weight` needed, and at least `spark.sql.shuffle.partitions`."""
    total = df.agg(F.sum(weight)).first()[0] or 0
    return max(
        math.ceil(total / group_weight),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def group_by_index(df: DataFrame, index_col: str, num_groups: int) -> GroupedData:
    """Group by an index in [0, `num_groups`). Groups go to tasks round-robin, which balances better than hashing."""
    return (
        with_arrow_batch_limit(df)
        .repartitionById(min(num_groups, MAX_TASKS), index_col)
        .groupBy(index_col)
    )


def deduplicate_bundle(bundle: pa.Table, tie_break_col: str) -> pa.Table:
    """Sort and deduplicate a bundle by `doc_id`, keeping the row with the smallest `tie_break_col`."""
    sorted_rows = bundle.sort_by(
        [("doc_id", "ascending"), (tie_break_col, "ascending")]
    )
    return sorted_rows.filter(
        run_starts(sorted_rows["doc_id"].to_numpy())
    ).combine_chunks()


def hash_to_bucket(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    return (mix64(keys) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )


def _with_routing_fields(record_dtype: np.dtype) -> np.dtype:
    return np.dtype([*record_dtype.descr, ("sender", np.int32), ("receiver", np.int32)])


def _split_by_length(contents: bytes, records: np.ndarray) -> RaggedArray | None:
    if "length" not in records.dtype.names:
        return None
    return RaggedArray.of_lengths(np.frombuffer(contents, np.uint8), records["length"])


def _serialize_blocks(
    origin: int,
    destinations: np.ndarray,
    records: np.ndarray,
    contents: RaggedArray | None,
) -> pa.Table:
    """Build one block per run of equal `destinations`. Records are transposed into byte planes to compress better."""
    compress = zstandard.ZstdCompressor(level=1).compress
    byte_planes = records.view(np.uint8).reshape(len(records), records.itemsize).T
    runs = run_slices(destinations)

    def compress_contents(run: slice) -> bytes | None:
        return contents and compress(
            contents.values[contents.bounds[run.start] : contents.bounds[run.stop]]
        )

    return pa.table(
        {
            "destination": pa.array(
                [destinations[run.start] for run in runs], pa.int32()
            ),
            "origin": pa.array([origin] * len(runs), pa.int32()),
            "records": pa.array(
                (compress(byte_planes[:, run].copy()) for run in runs), pa.binary()
            ),
            "contents": pa.array(map(compress_contents, runs), pa.binary()),
        }
    )


def _deserialize_blocks(blocks: pa.Table, dtype: np.dtype) -> ReceivedRecords:
    """Decode the records in all shuffle blocks, using each block's `origin` as their sender."""
    blocks, decompress = (
        blocks.sort_by("origin"),
        zstandard.ZstdDecompressor().decompress,
    )
    decoded_blocks = [
        np.frombuffer(decompress(compressed), np.uint8).reshape(dtype.itemsize, -1).T
        for compressed in blocks["records"].to_pylist()
    ]
    origins = np.repeat(
        blocks["origin"].to_numpy(), np.fromiter(map(len, decoded_blocks), np.int64)
    )
    record_bytes = np.ascontiguousarray(
        np.concatenate([np.empty((0, dtype.itemsize), np.uint8), *decoded_blocks])
    )
    records = record_bytes.reshape(-1).view(dtype)
    contents = b"".join(map(decompress, blocks["contents"].drop_null().to_pylist()))
    return ReceivedRecords(origins, records, _split_by_length(contents, records))
