"""Test toxicity scoring accuracy on documents with held-out labels."""

import random
from riskloom.llm.toxicity import drop_toxic, score_toxicity
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpora import make_docs_df, make_edge_case_rows, prose, texts_by_id

# Synthetic placeholders for abusive terms.
INSULTS = ["xuxwit", "frobnick{}", "jyx", "wrzgl"]


def inject_insults(text, seed):
    rng, words = random.Random(seed), text.split()
    for insult in rng.sample(INSULTS, 2):
        words.insert(
            rng.randrange(len(words)), insult.format(rng.choice(["er", "ed", "s"]))
        )
    return " ".join(words)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


def test_learns_rare_terms_and_detects_them_at_any_position(spark):
    rows = [
        (n, inject_insults(prose(80, n), n) if n % 5 == 0 else prose(80, n))
        for n in range(400)
    ]
    rows += [
        (500, f"{prose(50_000, seed=1)} XUXWIT, jyx!"),
        (505, "those frobnicking frobnickeries"),
        *make_edge_case_rows(),
    ]
    rows += [(n, rows[n - 600][1].replace(" ", "")) for n in range(900, 920)]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 1),
        (301, None),
        (None, 1),
        (9_999, 1),
    ]
    scores = collect_rows(
        score_toxicity(
            make_docs_df(spark, rows), make_labels_df(spark, labels), sample_rows=250
        )
    )
    assert sorted(doc_id for doc_id, *_ in scores) == sorted(texts_by_id(rows))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, score, predicted in scores
    )
    toxic_ids = {*range(0, 400, 5), 500, 505, *range(900, 920, 5)}
    assert {doc_id for doc_id, _, predicted in scores if predicted} == toxic_ids


def test_keeps_all_documents_when_labels_are_empty(spark):
    docs_df = make_docs_df(spark, [(1, "xuxwit"), (2, None), (None, "jyx")])
    assert_rows(drop_toxic(docs_df, make_labels_df(spark, [])), collect_rows(docs_df))


def test_empty_input_returns_no_scores(spark):
    assert (
        score_toxicity(make_docs_df(spark, []), make_labels_df(spark, [(1, 1)])).count()
        == 0
    )
