"""Test sharding against a sequential reference implementation of consistent hashing with bounded loads."""

import math
from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
import pytest
from riskloom.llm.sharding import (
    assign_shards,
    build_hash_ring,
    shard_documents,
    write_shards,
)
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpora import make_docs_df, make_edge_case_rows, texts_by_id


def assign_shards_sequentially(positions, num_shards, slack):
    ring_hashes, ring_shards = (
        values.tolist() for values in build_hash_ring(num_shards, 256)
    )
    base_capacity, remainder = divmod(
        math.ceil((1 + slack) * len(positions)), num_shards
    )
    shard_sizes = Counter()
    for position, doc_id in sorted(positions):
        start = bisect_left(ring_hashes, position)
        shard = next(
            s
            for s in ring_shards[start:] + ring_shards[:start]
            if shard_sizes[s] < base_capacity + (s < remainder)
        )
        yield doc_id, shard, shard_sizes[shard]
        shard_sizes[shard] += 1


@pytest.mark.parametrize("key, slack", [("doc_id", 0.0), ("text", 0.0), ("text", 0.25)])
def test_assigns_documents_to_first_shard_with_capacity(spark, key, slack):
    rows = [
        (doc_id, "a third of all" if doc_id % 3 == 0 else f"text {doc_id // 4}")
        for doc_id in range(900)
    ]
    docs_df = make_docs_df(spark, rows + make_edge_case_rows())
    positions = collect_rows(
        docs_df.where("doc_id IS NOT NULL")
        .selectExpr(f"xxhash64({key})", "doc_id")
        .distinct()
    )
    assert_rows(
        assign_shards(docs_df, 7, key, slack=slack),
        assign_shards_sequentially(positions, 7, slack),
    )


def test_adding_a_shard_reassigns_few_documents(spark):
    docs_df = spark.range(20_000).toDF("doc_id")
    before, after = (
        dict(collect_rows(assign_shards(docs_df, num_shards)["doc_id", "shard"]))
        for num_shards in (40, 41)
    )
    assert sum(before[doc_id] != after[doc_id] for doc_id in before) < 0.1 * len(before)


def test_writes_deduplicated_shards_in_slot_order(spark, tmp_path):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(50)] + make_edge_case_rows()
    docs_df = make_docs_df(spark, [*rows, (3, "text 3, but another")])
    sharded_df = shard_documents(docs_df, 4)
    assert set(sharded_df.columns) == set(docs_df.columns)
    write_shards(sharded_df, str(tmp_path / "shards"))
    shards = [
        pq.read_table(sorted(tmp_path.glob(f"shards/shard={n}/*.parquet"))).to_pydict()
        for n in range(4)
    ]
    assert all(shard["slot"] == list(range(len(shard["slot"]))) for shard in shards)
    written_rows = [
        (doc_id, text or "")
        for shard in shards
        for doc_id, text in zip(shard["doc_id"], shard["text"])
    ]
    assert sorted(written_rows) == sorted(texts_by_id(rows).items())


def test_handles_fewer_documents_than_shards_and_empty_input(spark):
    assert collect_rows(
        assign_shards(make_docs_df(spark, [(1, None), (2, None)]), 5, "text").select(
            "slot"
        )
    ) == [(0,), (0,)]
    assert collect_rows(assign_shards(make_docs_df(spark, []), 5)) == []
