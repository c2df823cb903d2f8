"""Tests for repeated-passage removal against a brute-force set of substrings from earlier documents."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import parcels, repeats
from riskloom.llm.repeats import remove_repeats
from riskloom.llm.suffix_order import longest_previous_factors, sort_suffixes
from tests.helpers import collect_rows
from tests.llm.corpora import (
    edited,
    make_docs_df,
    make_edge_case_rows,
    prose,
    texts_by_id,
)


def brute_force_repeats(texts, min_length):
    """Return each document's size in bytes, removed spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        content = text.encode()
        substrings = [
            content[start : start + min_length]
            for start in range(len(content) - min_length + 1)
        ]
        repeat_mask = bytearray(len(content))
        for start, substring in enumerate(substrings):
            if substring in seen:
                repeat_mask[start : start + min_length] = b"\1" * min_length
        seen.update(substrings)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", repeat_mask)
        ]
        results[doc_id] = (
            len(content),
            spans,
            bytes(
                byte for byte, is_repeat in zip(content, repeat_mask) if not is_repeat
            ),
        )
    return results


def make_rows_with_repeats():
    passage = prose(30, seed=1)
    original = prose(200, seed=2)
    digits = "".join(random.Random(3).choices("0123456789", k=50))
    texts = [
        original,
        original,
        edited(original, 6, seed=4),
        f"{passage} {passage}",
        "a" * 300,
        "a" * 49,
    ]
    texts += [f"{prose(9, seed)} {passage} {prose(9, -seed)}" for seed in range(10, 60)]
    texts += [
        f"<{digits}>",
        f"[{digits}]",
        f"({digits[:49]})",
        digits[:25],
        digits[25:],
    ]
    texts += [digits, digits * 2, f"{digits}|{digits}"]
    # The common prefix ends in the middle of a multi-byte character.
    texts += [f"{'z' * 30}{'y' * 19}é", f"{'z' * 30}{'y' * 19}è"]
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"crowd_size": 3, "bundle_bytes": 50_000},
        {"min_length": 7},
        {"min_length": 130},
    ],
    ids=str,
)
def test_removes_exactly_the_substrings_seen_in_earlier_documents(
    spark, monkeypatch, options
):
    # Lower the fan-out limit so that the small-bundle case exercises hub routing.
    monkeypatch.setattr(parcels, "MOST_DIRECT_RECEIVERS", 5)
    rows = make_rows_with_repeats()
    actual = collect_rows(remove_repeats(make_docs_df(spark, rows), **options))
    expected = brute_force_repeats(texts_by_id(rows), options.get("min_length", 50))
    assert len(actual) == len(expected)
    assert {doc_id: tuple(rest) for doc_id, *rest in actual} == expected


def test_frequent_passage_is_kept_only_in_first_document(spark):
    # About 100 bundles with several copies each, so that a segment and its individual suffixes go to different buckets.
    passage = prose(40, seed=1)
    rows = [
        (n, f"{prose(3, n)} {passage}" if n % 4 == 3 else passage) for n in range(600)
    ]
    bundle_bytes = sum(len(text.encode()) + 64 for _, text in rows) // 100
    actual = collect_rows(
        remove_repeats(
            make_docs_df(spark, rows), crowd_size=3, bundle_bytes=bundle_bytes
        )
    )
    assert {doc_id: tuple(rest) for doc_id, *rest in actual} == brute_force_repeats(
        texts_by_id(rows), 50
    )


def test_bucket_size_stays_bounded_for_long_repetitive_runs(spark, monkeypatch):
    rows = [
        (n, f"{prose(20, n)} {'-' * (50_000 if n < 8 else 60)}") for n in range(300)
    ]
    rows += [(-2, "ab" * 20 + "c" * 30), (-1, f"{'ab' * 200}{'c' * 200}" * 3)]
    rows += [(n, "abc" * 99) for n in range(300, 310)]
    match_bucket = repeats._match_bucket

    def match_bucket_with_limit(segments, contents, min_length):
        if len(contents.values) > 100_000:
            raise MemoryError(f"a bucket got {len(contents.values)} bytes")
        return match_bucket(segments, contents, min_length)

    monkeypatch.setattr(repeats, "_match_bucket", match_bucket_with_limit)
    actual = collect_rows(
        remove_repeats(make_docs_df(spark, rows), crowd_size=1, bundle_bytes=50_000)
    )
    assert {doc_id: tuple(rest) for doc_id, *rest in actual} == brute_force_repeats(
        texts_by_id(rows), 50
    )


def test_duplicate_id_resolves_to_min_text(spark):
    assert collect_rows(remove_repeats(make_docs_df(spark, [(1, "b"), (1, "a")]))) == [
        (1, 1, [], b"a")
    ]


def test_empty_input(spark):
    assert remove_repeats(make_docs_df(spark, [])).count() == 0


@settings(deadline=None)
@given(st.text("ab\0", min_size=20, max_size=90), st.integers(1, 20), st.integers(1, 4))
def test_longest_previous_factors_match_brute_force(text, depth, suffixes_per_position):
    content = text.encode()
    starts = np.arange(len(content) - depth + 1)
    suffixes = [content[start : start + depth] for start in starts]
    positions = starts // suffixes_per_position
    order, lcp = sort_suffixes(np.frombuffer(content, np.uint8), starts, depth)
    assert [suffixes[start] for start in order] == sorted(suffixes)

    def brute_force_lpf(start):
        earlier = starts[positions < positions[start]]
        return max(
            (
                len(os.path.commonprefix([suffixes[start], suffixes[other]]))
                for other in earlier
            ),
            default=0,
        )

    assert longest_previous_factors(positions[order], lcp).tolist() == list(
        map(brute_force_lpf, order)
    )
