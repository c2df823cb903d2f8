"""Tests for ranked search against brute-force BM25 scoring of every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from riskloom.llm.postings import CorpusStats, Segment, build_posting_lists
from riskloom.llm.results_sql import BENCHMARK_RANKING
from riskloom.llm.search import SearchIndex, build_index, search_shard
from tests.helpers import assert_rows
from tests.llm.corpora import make_docs_df, make_edge_case_rows, prose, texts_by_id


def terms(text: str) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())


def brute_force_search(
    texts: dict[int, str], queries: dict[int, str], top_k: int
) -> list[tuple]:
    term_freqs = {
        doc_id: Counter(terms(text)) for doc_id, text in texts.items() if terms(text)
    }
    total_terms = sum(map(Counter.total, term_freqs.values()))
    doc_freqs = Counter(term for doc_tf in term_freqs.values() for term in doc_tf)
    idf = {
        term: math.floor(
            1000 * math.log((2 * len(term_freqs) + 2) / (2 * doc_freq + 1))
        )
        for term, doc_freq in doc_freqs.items()
    }

    def score(query_tf: Counter, doc_tf: Counter) -> int:
        norm = 75 + 25 * doc_tf.total() * len(term_freqs) // total_terms
        return sum(
            query_tf[term] * idf[term] * (10**9 * tf // (1000 * tf + 12 * norm))
            for term, tf in doc_tf.items()
        )

    hits = []
    for item_id, text in queries.items():
        query_tf = Counter(terms(text))
        top_docs = sorted(
            (-score(query_tf, doc_tf), doc_id) for doc_id, doc_tf in term_freqs.items()
        )[:top_k]
        hits += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_docs, 1)
            if neg_score
        ]
    return hits


def make_queries_df(spark, rows):
    return make_docs_df(spark, rows).selectExpr(
        "*", "doc_id AS item_id", "'mine' AS term"
    )


@pytest.mark.parametrize(
    ("segment_bytes", "top", "terms_per_block"), [(4096, 20, 500), (2**24, 3, 10**6)]
)
def test_ranking_matches_brute_force(
    spark, tmp_path, segment_bytes, top, terms_per_block
):
    rows = [(i, f"all {prose(3 + i % 60, seed=i)}") for i in range(1200)]
    rows += [(-i, "all TIED alike") for i in range(1, 90)]
    rows += [
        (5000, "ÉCOLE école x_y 4k"),
        (5001, "ba " * 20_000),
        *make_edge_case_rows(),
    ]
    random.Random(1).shuffle(rows)
    queries = [(i, prose(1 + i, seed=7 * i)) for i in range(25)]
    queries += [
        (30, "tied, Tied!"),
        (31, "ÉCOLE"),
        (32, "all"),
        (33, "absent"),
        (34, "?!"),
        *make_edge_case_rows(),
    ]

    build_index(make_docs_df(spark, rows), str(tmp_path), segment_bytes)
    hits_df = SearchIndex(spark, str(tmp_path)).search(
        make_queries_df(spark, queries), top, terms_per_block
    )
    assert_rows(
        hits_df, brute_force_search(texts_by_id(rows), texts_by_id(queries), top)
    )


def test_incremental_index_ranks_the_same_as_full_build(spark, tmp_path):
    """Appending long texts raises the mean length twentyfold, so the impacts stored in the initial segments are too low."""
    short_rows = [(i, prose(2 + i % 9, seed=i)) for i in range(900)] + [(2000, "--")]
    long_rows = [(i, prose(400 + i % 50, seed=i)) for i in range(2000, 2400)]
    build_index(make_docs_df(spark, short_rows), str(tmp_path), 4096)
    initial_files = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    for _ in range(2):
        index = build_index(
            make_docs_df(spark, [*long_rows, (5, "indexed before")]), str(tmp_path)
        )

    queries = [(i, prose(1 + i, seed=3 * i) + " before") for i in range(30)]
    assert_rows(
        index.search(make_queries_df(spark, queries), 3),
        brute_force_search(dict(short_rows + long_rows), dict(queries), 3),
    )
    assert initial_files and all(
        path.read_bytes() == content for path, content in initial_files.items()
    )


@settings(deadline=None)
@given(
    counts=st.lists(
        st.tuples(st.integers(1, 40), st.integers(0, 300)), min_size=1, max_size=5
    ),
    documents=st.integers(5, 10**11),
    mean_length=st.floats(1, 5000),
)
def test_block_maxima_bound_impacts_for_any_corpus(counts, documents, mean_length):
    texts = ["a " * tf + "b " * n_other_terms for tf, n_other_terms in counts]
    posting_lists = pa.Table.from_batches(
        build_posting_lists(
            [pa.record_batch({"doc_id": np.arange(len(texts)), "text": texts})]
        )
    )
    segment = Segment(
        posting_lists, CorpusStats(documents, int(documents * mean_length))
    )
    blocks, maxima = segment.blocks_of(0, np.arange(len(texts)))
    assert (segment.decode(blocks[:1])[1] <= maxima).all()


def test_duplicate_id_resolves_to_min_text(spark):
    index = build_index(make_docs_df(spark, [(1, "pear"), (1, "apple"), (2, "plum")]))
    hits_df = index.search(
        make_queries_df(spark, [(8, "pear"), (9, "plum"), (9, "apple")])
    )
    assert_rows(hits_df, brute_force_search({1: "apple", 2: "plum"}, {9: "apple"}, 20))


@pytest.mark.parametrize(
    ("rows", "queries"),
    [([], [(1, "a")]), ([(1, "a"), (2, "b")], []), ([(1, "--")], [(1, "a")])],
)
def test_empty_index_or_queries_return_no_rows(spark, rows, queries):
    hits_df = build_index(make_docs_df(spark, rows)).search(
        make_queries_df(spark, queries)
    )
    assert hits_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows(hits_df, [])


def test_block_maxima_prune_candidates_before_decoding(monkeypatch):
    """The rare term is essential and matches every 50th document, but only the common term's first block needs decoding."""
    texts = [
        ("rare " if n % 50 == 0 else "") + "common " * (9 if n == 0 else 1)
        for n in range(64_000)
    ]
    texts = [text + "filler " * (10 - len(text.split())) for text in texts]
    batch = pa.record_batch({"doc_id": np.arange(len(texts)), "text": texts})
    posting_lists = pa.Table.from_batches(build_posting_lists([batch]))
    bounds = dict(
        zip(posting_lists["term"].to_pylist(), posting_lists["max_impact"].to_pylist())
    )
    weights = {"rare": 9, "common": 2}
    plans = [
        {"item_id": 1, "term": t, "weight": w, "bound": w * bounds[t]}
        for t, w in weights.items()
    ]

    decoded, decode = [], Segment.decode
    monkeypatch.setattr(
        Segment,
        "decode",
        lambda segment, blocks: decoded.extend(blocks) or decode(segment, blocks),
    )
    corpus_stats = CorpusStats(len(texts), 10 * len(texts))
    assert search_shard(
        posting_lists, pa.Table.from_pylist(plans), corpus_stats, top=1
    )["doc_id"].to_pylist() == [0]
    n_rare_blocks = 64_000 // 50 // 64
    assert len(set(decoded)) == n_rare_blocks + 1
