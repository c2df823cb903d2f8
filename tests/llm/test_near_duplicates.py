"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.bottom_k import (
    SimilarityConfig,
    link_tile,
    build_parity_bitmaps,
    find_tile_candidates,
)
from riskloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.helpers import assert_rows
from tests.llm.corpora import (
    edited,
    make_docs_df,
    ngrams,
    make_edge_case_rows,
    prose,
    texts_by_id,
)


def brute_force_near_duplicates(texts):
    words = {doc_id: text.encode().lower().split() for doc_id, text in texts.items()}
    shingles = {
        doc_id: ngrams(doc_words, min(len(doc_words), 5))
        for doc_id, doc_words in words.items()
    }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id in combinations(
        sorted(
            filter(shingles.get, shingles), key=lambda doc_id: len(shingles[doc_id])
        ),
        2,
    ):
        small = shingles[left_id]
        large = shingles[right_id]
        if 4 * len(small) >= 3 * len(large) and 7 * len(small & large) >= 3 * (
            len(small) + len(large)
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def make_near_duplicate_rows():
    base_text = prose(150, seed=1)
    long_text = prose(3_000, seed=2)
    boilerplate = prose(90, seed=3)
    # Copies above and below the similarity threshold, some of which are only linked transitively.
    texts = [edited(base_text, 1 + seed % 7, seed) for seed in range(90)] + [
        base_text
    ] * 30
    texts += [
        edited(long_text, n_edits, seed=n_edits)
        for n_edits in (0, 80, 88, 90, 92, 100, 200)
    ]
    # Boilerplate-heavy texts, a transitive chain with disjoint endpoints, and pairs at and just under 0.75 similarity.
    texts += [f"{boilerplate} {prose(5 + seed % 25, seed)}" for seed in range(100, 160)]
    words = [f"w{i}" for i in range(400)]
    texts += [" ".join(words[start : start + 80]) for start in range(0, 300, 10)]
    texts += [
        " ".join(f"{letter}{n}" for n in range(size))
        for letter in "pq"
        for size in (104, 79 - (letter == "q"))
    ]
    texts += [
        "Two  Words",
        "two\nwords",
        "twowords",
        "ÉCOLE",
        "école",
        "a b c d e",
        "a b c d",
        "a b",
        "a b",
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize(
    "options",
    [{}, {"tile_shingles": 2_500, "rule": SimilarityConfig(sketch_size=64)}],
    ids=len,
)
def test_groups_match_brute_force(spark, options):
    rows = make_near_duplicate_rows()
    assert_rows(
        near_duplicate_groups(make_docs_df(spark, rows), **options),
        brute_force_near_duplicates(texts_by_id(rows)),
    )


@pytest.mark.parametrize("threshold", [0.2, 0.75])
def test_candidate_filter_keeps_all_matches_and_prunes_most_other_pairs(threshold):
    config = SimilarityConfig(threshold=threshold)
    words = prose(600, seed=4).split()
    texts = [text for _, text in make_near_duplicate_rows() if text and text.strip()]
    texts += [" ".join(words[:size]) for size in range(5, 600, 9)]
    shingles = config.sets(pa.array(texts * 2))
    n_docs = len(texts)
    doc_indices = np.tile(np.arange(n_docs), 2)
    is_probe = np.arange(2 * n_docs) < n_docs
    candidates = find_tile_candidates(
        shingles.lengths,
        build_parity_bitmaps(shingles, config),
        shingles,
        doc_indices,
        is_probe,
        config,
    )
    candidate_pairs = {
        (probe_row, build_row - n_docs)
        for probe_row, build_rows in candidates
        for build_row in build_rows
    }

    reference_sets = list(
        enumerate(set(shingles.row(row).tolist()) for row in range(n_docs))
    )
    overlaps = (
        (a, b, len(x & y), len(x) + len(y))
        for (a, x), (b, y) in combinations(reference_sets, 2)
    )
    true_pairs = {
        (a, b)
        for a, b, overlap, total_size in overlaps
        if overlap / (total_size - overlap) >= threshold
    }
    assert true_pairs | {(b, a) for a, b in true_pairs} <= candidate_pairs
    assert len(candidate_pairs) - 2 * len(true_pairs) < 0.1 * n_docs**2


def test_near_misses_are_shuffled_to_about_one_tile_each(spark, monkeypatch):
    # Synthetic form letters: each differs from the template in six words, and a few have a near duplicate.
    texts = [edited(prose(200, seed=1), 6, seed) for seed in range(600)]
    rows = list(enumerate(texts + [f"{text} regards" for text in texts[::40]]))
    tile_row_count = spark.sparkContext.accumulator(0)

    def link_tile_spy(shingles, *args):
        tile_row_count.add(len(shingles.lengths))
        return link_tile(shingles, *args)

    monkeypatch.setattr("riskloom.llm.near_duplicates.link_tile", link_tile_spy)
    assert_rows(
        near_duplicate_groups(make_docs_df(spark, rows), tile_shingles=10_000),
        brute_force_near_duplicates(texts_by_id(rows)),
    )
    assert len(rows) <= tile_row_count.value < 2 * len(rows)


def test_deduplication_keeps_lowest_id_per_group_and_all_columns(spark):
    text = prose(80, seed=5)
    docs_df = make_docs_df(
        spark,
        [(3, text), (2, text.replace("a", "A")), (4, None), (5, ""), (None, text)],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(deduped_df.select("doc_id"), [(2,), (4,), (5,), (None,)])


def test_empty_input(spark):
    assert near_duplicate_groups(make_docs_df(spark, [])).count() == 0
