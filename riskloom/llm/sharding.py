"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring. A document is assigned to the first node clockwise from its key
whose shard has spare capacity. Documents are assigned in ring order, so the algorithm only needs the document count
between adjacent nodes, and produces ranges of consecutive ranks that each map to one shard.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.corpus import select_with_doc_id
from riskloom.operators.ordered import top_n_per_group, number_rows
from riskloom.storage.workspace import materialize


def assign_shards(
    docs: DataFrame,
    shards: int,
    key: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Assign each `doc_id` a `shard` and a `slot` within it. Both are zero-based, and slots are contiguous.

    Shard size is capped at `1 + slack` times the mean document count, rounded up; with no slack, sizes differ by at
    most one. More slack means fewer documents are reassigned when shards or documents are added. Documents with the
    same `key`, including null, get adjacent slots in `doc_id` order and are split only when their shard is full.

    Rows with the same `doc_id` get one assignment, based on their minimum key hash. Null `doc_id`s are dropped.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack must not be negative"
        )
    node_hashes, node_shards = build_hash_ring(shards, virtual_nodes)

    @F.arrow_udf("bigint")
    def find_next_node(positions: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(node_hashes, positions.to_numpy()))

    positions_df = select_with_doc_id(docs, F.xxhash64(key).alias("position"))
    positions_df = materialize(
        positions_df.groupBy("doc_id").agg(F.min("position").alias("position"))
    )
    # Collects at most one row per virtual node, plus one for documents that hash past the last node.
    node_counts = sorted(
        positions_df.groupBy(find_next_node("position")).count().collect()
    )
    start_ranks, range_shards, start_slots = _assign_bounded_loads(
        node_counts, node_shards, shards, slack
    ).T

    @F.arrow_udf("struct<shard: int, slot: bigint>")
    def get_shard_and_slot(ranks: pa.Array) -> pa.Array:
        range_idx = np.searchsorted(start_ranks, ranks.to_numpy(), "right") - 1
        slots = start_slots[range_idx] + ranks.to_numpy() - start_ranks[range_idx]
        return pa.StructArray.from_arrays(
            [range_shards[range_idx].astype(np.int32), slots], ["shard", "slot"]
        )

    ranked_df = number_rows(positions_df, ["position", "doc_id"], "rank")
    return ranked_df.select("doc_id", get_shard_and_slot("rank").alias("place")).select(
        "doc_id", "place.*"
    )


def shard_documents(docs: DataFrame, shards: int, **ring_options) -> DataFrame:
    """Deduplicate `docs` by `doc_id`, keeping the text that sorts first, and add or replace `shard` and `slot`."""
    assignments_df = assign_shards(docs, shards, **ring_options)
    joined_df = select_with_doc_id(
        docs.drop("shard", "slot"), F.struct("*").alias("row")
    ).join(assignments_df, "doc_id")
    return top_n_per_group(joined_df, ["doc_id"], ["row.text"], 1, "copy").select(
        "row.*", "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write one Parquet partition `shard=N` per shard, sorted by slot when its files are read in name order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def build_hash_ring(shards: int, virtual_nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted virtual node hashes and each node's shard. Adding a shard never moves existing nodes."""
    node_names = (
        f"{shard}/{node}".encode()
        for shard in range(shards)
        for node in range(virtual_nodes)
    )
    node_hashes = np.fromiter(map(xxhash.xxh64_intdigest, node_names), np.uint64).view(
        np.int64
    )
    order = np.argsort(node_hashes)
    return node_hashes[order], order // virtual_nodes


def _assign_bounded_loads(
    node_counts: list[tuple[int, int]],
    node_shards: np.ndarray,
    shards: int,
    slack: float,
) -> np.ndarray:
    """Convert per-node document counts to (start rank, shard, start slot) ranges that respect shard capacity."""
    base_capacity, remainder = divmod(
        math.ceil((1 + slack) * sum(count for _, count in node_counts)), shards
    )
    loads, ranges, rank = [0] * shards, [], 1
    for node, unassigned in node_counts:
        while unassigned:
            shard = int(node_shards[node % len(node_shards)])
            if assigned := min(
                unassigned, base_capacity + (shard < remainder) - loads[shard]
            ):
                ranges.append((rank, shard, loads[shard]))
                loads[shard] += assigned
                rank += assigned
                unassigned -= assigned
            node += 1
    return np.array(ranges, np.int64).reshape(-1, 3)
