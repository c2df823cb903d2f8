"""Tests that source mixing weights and schedules meet their configured targets."""

import math
import struct
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from riskloom.llm.mixing import MixConfig, mix_documents, mix_schedule, source_weights
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpora import make_docs_df, make_edge_case_rows, texts_by_id

TOKENS = {"web": 900_000, "books": 90_000, "code": 9_000, None: 1_000}


def weights_for(spark, config):
    sizes_df = spark.createDataFrame(TOKENS.items(), "source string, n_tokens bigint")
    return source_weights(sizes_df, config).collect()


def normalized_entropy(weights):
    return -sum(row.weight * math.log(row.weight) for row in weights) / math.log(
        len(weights)
    )


def skewed_docs(spark):
    sources = ["web"] * 16 + ["books"] * 3 + [None]
    return make_docs_df(
        spark,
        [
            (doc_id, "word " * (doc_id % 19), sources[doc_id % 20])
            for doc_id in range(3_000)
        ],
        "source",
    )


def test_exponent_meets_entropy_target(spark):
    weights = weights_for(spark, MixConfig(target_entropy=0.8, max_epochs=1_000))
    assert normalized_entropy(weights) == pytest.approx(0.8, abs=1e-5)
    raw_weights = [row.tokens**row.exponent for row in weights]
    assert [row.weight for row in weights] == pytest.approx(
        [value / sum(raw_weights) for value in raw_weights]
    )


def test_max_epochs_takes_precedence_over_entropy_target(spark):
    weights = weights_for(
        spark, MixConfig(target_entropy=0.8, max_epochs=3, budget_share=0.5)
    )
    assert 3 - 1e-4 < max(row.budget / row.tokens for row in weights) <= 3
    assert normalized_entropy(weights) < 0.8 and sum(
        row.budget for row in weights
    ) == pytest.approx(500_000)


def test_sources_meeting_entropy_target_are_not_reweighted(spark):
    assert {
        row.exponent for row in weights_for(spark, MixConfig(target_entropy=0.1))
    } == {1}


def test_schedule_spreads_each_source_budget_evenly_in_epoch_order(spark):
    schedule = mix_schedule(skewed_docs(spark), MixConfig(block_tokens=200)).collect()
    total_tokens = sum(doc_id % 19 + 1 for doc_id in range(3_000))
    by_source = defaultdict(list)
    for row in sorted(schedule, key=lambda row: row.progress):
        by_source[row.source].append(row)

    for source, n_docs in {"web": 2_400, "books": 450, None: 150}.items():
        rows = by_source[source]
        for fraction in (0.3, 1):
            tokens_read = sum(row.n_tokens for row in rows if row.progress < fraction)
            assert tokens_read == pytest.approx(
                fraction * total_tokens * rows[0].weight, abs=10
            )
        assert [row.epoch for row in rows] == [
            position // n_docs for position in range(len(rows))
        ]
        assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)

    block_order = list(dict.fromkeys((row.epoch, row.block) for row in by_source[None]))
    first_order, second_order = (
        [block for epoch, block in block_order if epoch == target_epoch]
        for target_epoch in (0, 1)
    )
    assert first_order != second_order and sorted(first_order) == sorted(second_order)
    assert len(by_source["web"]) < 2_400 and by_source[None][-1].epoch == 3


def reference_xxhash64(*values):
    """Compute Spark's `xxhash64` over byte-encoded values."""
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value, state)
    return state - (state >> 63 << 64)


def reference_reads(source, doc_sizes, budget, config):
    """Yield one source's documents in read order, by epoch and block, until its token budget is exhausted."""
    seed, next_seed = (struct.pack("<i", config.seed + offset) for offset in (0, 1))
    n_blocks = math.ceil(sum(doc_sizes.values()) / config.block_tokens)
    blocks = defaultdict(list)
    for doc_id in sorted(
        doc_sizes,
        key=lambda doc_id: reference_xxhash64(struct.pack("<q", doc_id), next_seed),
    ):
        blocks[reference_xxhash64(struct.pack("<q", doc_id), seed) % n_blocks].append(
            doc_id
        )

    def block_sort_key(block, epoch):
        source_key = [source.encode()] if source else []
        shuffle_key = reference_xxhash64(
            *source_key, struct.pack("<q", block), struct.pack("<i", epoch), seed
        )
        return epoch, shuffle_key % math.ceil(math.sqrt(n_blocks)), shuffle_key, block

    token_offset = 0
    for epoch, *_, block in sorted(
        block_sort_key(block, epoch) for block in blocks for epoch in range(10)
    ):
        for doc_id in blocks[block]:
            if token_offset + doc_sizes[doc_id] / 2 < budget:
                yield doc_id, epoch, block
            token_offset += doc_sizes[doc_id]


@pytest.mark.parametrize(
    "target_entropy", [0.7, 0.99], ids=["entropy binds", "repetition binds"]
)
def test_schedule_matches_grid_search_and_sequential_reader(spark, target_entropy):
    config = MixConfig(target_entropy, block_tokens=300, seed=3)
    sizes = defaultdict(dict)
    for doc_id, text, source in collect_rows(
        skewed_docs(spark)["doc_id", "text", "source"]
    ):
        sizes[source][doc_id] = len(text.split()) + 1
    tokens = np.array([sum(doc_sizes.values()) for doc_sizes in sizes.values()])
    exponents = np.arange(1, 2**21 + 1) / 2**21
    weights = tokens ** exponents[:, None]
    weights /= weights.sum(axis=1, keepdims=True)
    feasible = -(weights * np.log(weights)).sum(axis=1) <= target_entropy * math.log(
        len(tokens)
    )
    feasible &= (weights * tokens.sum() / tokens).max(axis=1) <= config.max_epochs

    schedule = mix_schedule(skewed_docs(spark), config).orderBy("progress").collect()
    assert {row.exponent for row in schedule} == {exponents[feasible][0]}
    for source, budget in zip(sizes, weights[feasible][0] * tokens.sum()):
        reads = [
            (row.doc_id, row.epoch, row.block)
            for row in schedule
            if row.source == source
        ]
        assert reads == list(reference_reads(source, sizes[source], budget, config))


def test_document_counts_match_schedule_regardless_of_partitioning(spark):
    config = MixConfig(block_tokens=1_000)
    expected = Counter(
        doc_id
        for (doc_id,) in collect_rows(
            mix_schedule(skewed_docs(spark), config).select("doc_id")
        )
    )
    mixed_df = mix_documents(skewed_docs(spark).repartition(5, "text"), config)
    assert mixed_df.columns == skewed_docs(spark).columns
    assert (
        Counter(doc_id for (doc_id,) in collect_rows(mixed_df.select("doc_id")))
        == expected
    )


def test_single_source_of_edge_case_rows_is_read_once(spark):
    rows = [(*row, None) for row in make_edge_case_rows()]
    expected = [
        (doc_id, len(text.encode().split()) + 1, 1.0, 0)
        for doc_id, text in texts_by_id(rows).items()
    ]
    assert_rows(
        mix_schedule(make_docs_df(spark, rows, "source"))[
            "doc_id", "n_tokens", "weight", "epoch"
        ],
        expected,
    )


def test_empty_input(spark):
    assert collect_rows(mix_documents(make_docs_df(spark, [], "source"))) == []


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError):
        MixConfig(max_epochs=1, budget_share=2)
