"""Tests comparing contamination detection with brute-force n-gram containment over all document-item pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm.bloom import BloomFilter
from riskloom.llm.contamination import find_contamination
from tests.helpers import assert_rows
from tests.llm.corpora import (
    edited,
    make_docs_df,
    ngrams,
    make_edge_case_rows,
    reference_tokenize,
    prose,
    texts_by_id,
)


def brute_force_contamination(texts, items):
    item_tokens = {
        item_id: tokens
        for item_id, text in items.items()
        if (tokens := reference_tokenize(text))
    }
    item_ngram_sets = [
        (item_id, n := min(len(tokens), 5), ngrams(tokens, n))
        for item_id, tokens in item_tokens.items()
    ]
    for doc_id, text in texts.items():
        doc_ngrams = {
            n: ngrams(reference_tokenize(text), n)
            for n in {n for _, n, _ in item_ngram_sets}
        }
        for item_id, n, item_ngrams in item_ngram_sets:
            if 2 * len(item_ngrams & doc_ngrams[n]) >= len(item_ngrams):
                yield doc_id, item_id, len(item_ngrams & doc_ngrams[n]) / len(
                    item_ngrams
                )


def make_items_df(spark, rows):
    return make_docs_df(spark, rows).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    "options", [{}, {"filter_bytes": 8}], ids=["roomy filter", "full filter"]
)
def test_matches_brute_force_across_item_lengths_and_overlaps(spark, options):
    items = [
        prose(num_words, seed=num_words)
        for num_words in (1, 2, 3, 4, 5, 6, 9, 14, 24, 40, 64, 130, 700)
    ]
    texts = []
    for item_id, item in enumerate(items):
        words = item.split()
        filler = prose(2_000, seed=1_000 + item_id)
        midpoint = len(words) // 2
        texts += [
            item,
            f"{filler} {item} {filler}",
            f"{filler}\n{', '.join(words).replace('a', 'A')}!",
            f"{edited(item, len(words) // 14, seed=1)} {filler}",
            f"{' '.join(words[:midpoint])} {filler} {' '.join(words[midpoint:])}",
            f"{filler} {' '.join(words[: midpoint + 2])}",
            f"{filler} {' '.join(words[: midpoint + 1])}",
        ]
    doc_rows = [*enumerate(texts), *make_edge_case_rows(), (1, texts[1])]
    item_rows = [
        *enumerate(items),
        (20, items[3]),
        (20, items[3]),
        (21, None),
        (22, ""),
        (23, "x"),
        (None, items[0]),
    ]
    expected = list(
        brute_force_contamination(texts_by_id(doc_rows), texts_by_id(item_rows))
    )
    assert any(containment == 0.5 for *_, containment in expected)
    assert_rows(
        find_contamination(
            make_docs_df(spark, doc_rows), make_items_df(spark, item_rows), **options
        ),
        expected,
    )


def test_short_item_requires_contiguous_match(spark):
    docs_df = make_docs_df(
        spark,
        [
            (1, 'The quiz asked: "Who wrote Moby Dick?" Nobody knew.'),
            (2, "Who wrote to Moby Dick?"),
        ],
    )
    assert_rows(
        find_contamination(
            docs_df, make_items_df(spark, [(7, "Who wrote Moby Dick?")])
        ),
        [(1, 7, 1.0)],
    )


def test_scans_documents_once_when_benchmark_is_too_large_to_broadcast(
    spark, tiny_tasks, with_settings
):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    items = {
        item_id: prose(20 + item_id % 50, seed=item_id) for item_id in range(2_000)
    }
    texts = {
        doc_id: f"{prose(100, seed=5_000 + doc_id)} {items[doc_id * 31]}"
        for doc_id in range(60)
    }
    rows_read = spark.sparkContext.accumulator(0)
    count_reads_udf = F.udf(lambda text: rows_read.add(1) or text).asNondeterministic()
    docs_df = make_docs_df(spark, list(texts.items())).withColumn(
        "text", count_reads_udf("text")
    )
    matches_df = find_contamination(
        docs_df, make_items_df(spark, list(items.items())), filter_bytes=64 * 1024
    )
    assert_rows(matches_df, list(brute_force_contamination(texts, items)))
    assert rows_read.value == len(texts)


def test_texts_with_duplicate_ids_are_scored_separately(spark):
    words = [f"w{i}" for i in range(44)]
    docs_df = make_docs_df(
        spark, [(1, " ".join(words[:24])), (1, " ".join(words[14:]))]
    )
    items_df = make_items_df(spark, [(7, " ".join(words)), (7, prose(30, seed=1))])
    assert_rows(find_contamination(docs_df, items_df), [(1, 7, 26 / 40)])


def test_bloom_filter_meets_accuracy_and_size_bounds(spark):
    hashes_df = spark.range(200_000).select("id", F.xxhash64("id").alias("hash"))
    hashes = hashes_df.orderBy("id").toArrow()["hash"].to_numpy().view(np.uint64)
    bloom_filter = BloomFilter.of(
        hashes_df.where("id < 50000").select("hash"), max_bytes=150_000
    )
    match_mask = bloom_filter.may_hold(hashes)
    assert match_mask[:50_000].all() and match_mask[50_000:].mean() < 0.005
    assert bloom_filter.words.value.nbytes <= 150_000


def test_empty_documents_or_items_produce_no_matches(spark):
    rows = [(1, prose(30, seed=1))]
    assert (
        find_contamination(make_docs_df(spark, []), make_items_df(spark, rows)).count()
        == 0
    )
    assert (
        find_contamination(make_docs_df(spark, rows), make_items_df(spark, [])).count()
        == 0
    )
