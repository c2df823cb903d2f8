"""Tests for fingerprint feature selection and similarity scoring against reference implementations."""

import base64
import math
from collections import Counter

import numpy as np
import pyarrow as pa

from riskloom.llm import fingerprints
from riskloom.llm.arrays import RaggedArray, hash_spans, mix64
from riskloom.llm.fingerprints import (
    ENTROPY_CLASSES,
    add_fingerprints,
    rank_entropy_classes,
    fingerprint_similarity,
)
from tests.helpers import collect_rows
from tests.llm.corpora import edited, make_docs_df, make_edge_case_rows, prose

RARITY = np.random.default_rng(0).permutation(ENTROPY_CLASSES)


def entropy_classes(text):
    return [
        entropy
        for entropy in fingerprints._entropy_classes(
            RaggedArray.of_bytes(pa.array([text]))
        )
        if entropy <= 1000
    ]


def test_entropy_classes_are_thousandths_of_max_entropy():
    text = "a" * 70 + prose(100, seed=1) + "".join(map(chr, range(32, 127)))
    content = text.encode()
    counts = (
        Counter(content[start : start + 64]).values()
        for start in range(len(content) - 63)
    )
    expected = [
        -sum(count / 64 * math.log2(count / 64) for count in window) / 6 * 1000
        for window in counts
    ]
    assert np.allclose(entropy_classes(text), expected, atol=1.01)


def test_batched_feature_selection_matches_per_text_reference():
    def reference_features(text):
        ranked = [
            (RARITY[entropy], start)
            for start, entropy in enumerate(entropy_classes(text))
        ]
        popularity = Counter(
            min(ranked[max(offset, 0) : offset + 64])[1]
            for offset in range(-63, len(ranked))
        )
        starts = np.array(
            sorted(start for start, count in popularity.items() if count >= 16)
        )
        hashes = mix64(
            hash_spans(
                np.frombuffer(text.encode(), np.uint8), starts, np.full(len(starts), 64)
            )
        )
        return list(dict.fromkeys(hashes.tolist()))

    texts = [
        "b" * 64,
        prose(20, seed=1),
        "ab" * 300,
        prose(400, seed=2) * 2,
        prose(15, seed=3),
    ]
    features = fingerprints._extract_features(
        RaggedArray.of_bytes(pa.array(texts)), RARITY
    )
    assert [features.row(row).tolist() for row in range(len(texts))] == list(
        map(reference_features, texts)
    )


def test_entropy_classes_are_ranked_by_corpus_frequency(spark):
    texts = [prose(300, seed=1), "a" * 500, None, "short"]
    counts = Counter(
        entropy for text in texts for entropy in entropy_classes(text or "")
    )
    rarity = rank_entropy_classes(make_docs_df(spark, list(enumerate(texts))))
    rarest_first = sorted(
        range(ENTROPY_CLASSES), key=lambda entropy: (counts[entropy], -entropy)
    )
    assert np.argsort(rarity).tolist() == rarest_first


def test_similarity_reflects_text_overlap(spark):
    text = prose(6_000, seed=1)
    other = prose(6_000, seed=2)
    variants = [
        text,
        text[9_000:11_000],
        edited(text, 40, seed=3),
        text[:20_000] + other[20_000:],
        other,
        "tiny",
        None,
    ]
    docs_df = make_docs_df(
        spark,
        [(doc_id, text, variant) for doc_id, variant in enumerate(variants)],
        "variant",
    )
    result_df = add_fingerprints(
        docs_df, rank_entropy_classes(docs_df), others=["variant"]
    ).orderBy("doc_id")
    scores, swapped_scores = zip(
        *collect_rows(
            result_df.select(
                "near_variant",
                fingerprint_similarity("variant_fingerprint", "fingerprint"),
            )
        )
    )
    identical, excerpt, lightly_edited, half_shared, *unrelated = scores
    assert scores == swapped_scores
    assert (
        identical == 1
        and excerpt > 0.4
        and 1 > lightly_edited > 0.7 > half_shared > 0.2
        and unrelated == [0, 0, 0]
    )


def reference_filter_chain(text):
    """Return a text's Bloom filters as sets of bit positions, with five 11-bit hashes per feature and 160 features per filter."""
    features = fingerprints._extract_features(
        RaggedArray.of_bytes(pa.array([text])), RARITY
    ).values.tolist()
    chunks = (features[start : start + 160] for start in range(0, len(features), 160))
    return [
        {
            feature >> 11 * hash_index & 2047
            for feature in chunk
            for hash_index in range(5)
        }
        for chunk in chunks
    ]


def reference_similarity(left_chain, right_chain):
    def overlap_score(bits, other_bits):
        max_overlap = min(len(bits), len(other_bits))
        expected = len(bits) * len(other_bits) / 2048
        cutoff = expected + max(0.3 * (max_overlap - expected), 3 * math.sqrt(expected))
        return max(len(bits & other_bits) - cutoff, 0) / (max_overlap - cutoff)

    smaller, larger = sorted(
        [left_chain, right_chain], key=lambda chain: sum(map(len, chain))
    )
    return sum(
        len(bits) * max(overlap_score(bits, other_bits) for other_bits in larger)
        for bits in smaller
    ) / sum(map(len, smaller))


def test_filter_chains_and_similarity_match_reference(spark):
    text = prose(6_000, seed=1)
    other = prose(5_000, seed=2)
    variants = [
        text[:300],
        text[9_000:21_000],
        edited(text, 90, seed=3),
        other + text[:9_000],
        other,
        "tiny",
    ]
    docs_df = make_docs_df(
        spark,
        [(doc_id, text, variant) for doc_id, variant in enumerate(variants)],
        "variant",
    )
    result_df = add_fingerprints(docs_df, RARITY, others=["variant"])[
        "variant", "variant_fingerprint", "near_variant"
    ]
    assert len(reference_filter_chain(text)) > 2
    for variant, fingerprint, similarity in collect_rows(result_df):
        filters = np.unpackbits(
            np.frombuffer(base64.b64decode(fingerprint), np.uint8)
        ).reshape(-1, 2048)
        assert [
            set(np.flatnonzero(bits).tolist()) for bits in filters
        ] == reference_filter_chain(variant)
        assert math.isclose(
            similarity,
            reference_similarity(
                reference_filter_chain(text), reference_filter_chain(variant)
            ),
        )


def test_every_row_gets_the_fingerprint_of_its_text(spark):
    docs_df = make_docs_df(spark, make_edge_case_rows() * 2).selectExpr(
        "*", "0 AS fingerprint"
    )
    rows = collect_rows(
        add_fingerprints(docs_df, RARITY).selectExpr(
            "coalesce(text, '')", "fingerprint"
        )
    )
    fingerprint_by_text = dict(rows)
    assert len(rows) == docs_df.count() and len(set(rows)) == len(
        fingerprint_by_text
    ) == len(set(fingerprint_by_text.values()))
    assert (
        fingerprint_by_text[""] == ""
        and len(base64.b64decode(fingerprint_by_text["x"])) == 256
    )
    assert (
        len(base64.b64decode(fingerprint_by_text[max(fingerprint_by_text, key=len)]))
        > 20 * 256
    )


def test_empty_input(spark):
    docs_df = make_docs_df(spark, [])
    assert collect_rows(add_fingerprints(docs_df, rank_entropy_classes(docs_df))) == []
