"""Tests for cross-entropy difference scoring against Counter-based reference n-gram models."""

import math
from collections import Counter

import pytest

from riskloom.llm import parcels
from riskloom.llm.cross_entropy import cross_entropy_difference
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_rows,
    reference_tokenize,
    prose,
    texts_by_id,
)


def brute_force_cross_entropy(texts, target_ids, order, prior, min_count):
    words = {doc_id: reference_tokenize(text) for doc_id, text in texts.items()}
    word_counts = Counter(word for doc_id in target_ids for word in words[doc_id])
    vocabulary = {word for word, count in word_counts.items() if count >= min_count}

    ngrams = {}
    for doc_id, doc_words in words.items():
        padded = [word if word in vocabulary else "<unknown>" for word in doc_words] + [
            "<end>"
        ] * max(order - 1, 1)
        ngrams[doc_id] = [
            [
                tuple(
                    padded[(end - offset) % len(padded)]
                    for offset in reversed(range(size))
                )
                for size in range(order + 1)
            ]
            for end in range(len(padded))
        ]
    counts = {
        doc_id: Counter(ngram for suffixes in doc_ngrams for ngram in suffixes)
        for doc_id, doc_ngrams in ngrams.items()
    }
    totals = [
        sum((counts[doc_id] for doc_id in ids), Counter())
        for ids in (target_ids, texts)
    ]

    for doc_id in texts:
        models = [
            totals[0] - counts[doc_id] if doc_id in target_ids else totals[0],
            totals[1] - counts[doc_id],
        ]
        scored_ngrams = ngrams[doc_id][: len(words[doc_id]) + 1]
        losses = []
        for model in models:
            scale, bits = models[0][()] / max(model[()], 1), 0
            for suffixes in scored_ngrams:
                prob = 1 / (len(vocabulary) + 2)
                weight = len(vocabulary) + 2
                for ngram in suffixes[1:]:
                    prob = (scale * model[ngram] + weight * prob) / (
                        scale * model[ngram[:-1]] + weight
                    )
                    weight = prior
                bits -= math.log2(prob)
            losses.append(bits / len(scored_ngrams))
        yield doc_id, doc_id in target_ids, len(scored_ngrams), *losses, losses[
            0
        ] - losses[1]


def make_ids_df(spark, ids):
    return make_docs_df(spark, [(doc_id, None) for doc_id in ids])


@pytest.mark.parametrize("order", [1, 2, 3])
def test_losses_match_reference_models(spark, order):
    rows = [
        (doc_id, prose(20 + 7 * doc_id, seed=doc_id % 25)) for doc_id in range(30)
    ] + make_edge_case_rows()
    target_ids = [*range(0, 30, 3), 1_000_000, 1_000_007]
    texts = texts_by_id(rows)
    min_count = math.ceil(
        0.002 * sum(len(reference_tokenize(texts[doc_id])) for doc_id in target_ids)
    )
    scores_df = cross_entropy_difference(
        make_docs_df(spark, rows),
        make_ids_df(spark, [*target_ids, 0, None, 777]),
        order,
        min_count,
        prior=20,
        bundle_bytes=100_000,
    )
    assert_rows(
        scores_df,
        brute_force_cross_entropy(
            texts, target_ids, order, prior=20, min_count=min_count
        ),
    )


def test_word_seen_twice_stays_in_vocabulary_of_large_target(spark):
    rows = [(1, "a " * 2_100_000), (2, "rare rare"), (3, "rare"), (4, "unseen")]
    scores_df = cross_entropy_difference(
        make_docs_df(spark, rows), make_ids_df(spark, [1, 2]), order=1
    )
    # The target has 2,100,004 tokens, and smoothing adds one for each of the four token types.
    rare_loss, unseen_loss, end_loss = (
        -math.log2((count + 1) / 2_100_008) for count in (2, 0, 2)
    )
    assert_rows(
        scores_df.where("doc_id > 2")["doc_id", "target_loss"],
        [(3, (rare_loss + end_loss) / 2), (4, (unseen_loss + end_loss) / 2)],
    )


def test_losses_match_reference_with_hub_routing(spark, monkeypatch):
    monkeypatch.setattr(parcels, "MOST_DIRECT_RECEIVERS", 2)
    rows = [(doc_id, prose(80, seed=doc_id)) for doc_id in range(20)]
    target_ids = range(0, 20, 2)
    scores_df = cross_entropy_difference(
        make_docs_df(spark, rows),
        make_ids_df(spark, target_ids),
        prior=20,
        bundle_bytes=2_000,
    )
    assert_rows(
        scores_df,
        brute_force_cross_entropy(
            texts_by_id(rows), target_ids, 2, prior=20, min_count=2
        ),
    )


def test_unlabelled_in_domain_documents_score_lowest(spark):
    rows = [
        (n, prose(300, seed=n).translate({} if n % 2 else str.maketrans("ao", "yu")))
        for n in range(80)
    ]
    scores_df = cross_entropy_difference(
        make_docs_df(spark, rows), make_ids_df(spark, range(1, 40, 2))
    )
    scores = dict(collect_rows(scores_df["doc_id", "score"]))
    assert max(scores[n] for n in range(41, 80, 2)) < min(
        scores[n] for n in range(0, 80, 2)
    )


def test_empty_target_gives_zero_scores(spark):
    scores_df = cross_entropy_difference(
        make_docs_df(spark, [(1, "a b a"), (2, None)]), make_ids_df(spark, [])
    )
    assert_rows(scores_df["doc_id", "n_tokens", "score"], [(1, 4, 0.0), (2, 1, 0.0)])


def test_empty_input(spark):
    assert (
        cross_entropy_difference(
            make_docs_df(spark, []), make_ids_df(spark, [1])
        ).count()
        == 0
    )
