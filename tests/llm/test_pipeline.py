"""Tests for the corpus pipeline, stage by stage and end to end."""

import re

import pytest

import corpus_pipeline
from riskloom.llm.contamination import find_contamination
from riskloom.llm.corpus import SCHEMAS, read_corpus_table
from riskloom.storage.workspace import materialize
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpora import make_docs_df, make_edge_case_rows, prose, texts_by_id
from tests.llm.test_near_duplicates import brute_force_near_duplicates


def write_corpus(spark, corpus_dir, **tables):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_takes_effect_without_modifying_row_values(spark, sample_dir):
    results = [read_corpus_table(spark, sample_dir)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], sample_dir)))
    raw, non_toxic, deduped, decontaminated, mixed, sharded = (
        collect_rows(df.orderBy("doc_id")) for df in results
    )

    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    assert set(raw) > set(non_toxic) > set(deduped) > set(decontaminated)
    assert [row[0] for row in deduped] == [
        doc_id
        for doc_id, *_, is_kept in brute_force_near_duplicates(texts_by_id(non_toxic))
        if is_kept
    ]
    contaminated_df = find_contamination(
        results[2], read_corpus_table(spark, sample_dir, "benchmark")
    )
    assert {row[0] for row in set(deduped) - set(decontaminated)} == {
        row[0] for row in collect_rows(contaminated_df)
    }
    # The sources are already balanced enough, so mixing is a no-op.
    assert mixed == decontaminated
    assert [row[:-2] for row in sharded] == mixed and len(
        {row[-2:] for row in sharded}
    ) == len(mixed)


@pytest.mark.parametrize(
    "small, large, kept", [(100, 110, 110), (100, 200, 171), (1, 400, 320)]
)
def test_mixing_downsamples_only_as_much_as_weights_require(spark, small, large, kept):
    # Two sources reach a normalized entropy of 0.95 at a ratio of 100:171.
    rows = [
        (doc_id, "one two three", "small" if doc_id < small else "large")
        for doc_id in range(small + large)
    ]
    mixed_df = corpus_pipeline.mix_sources(
        spark, make_docs_df(spark, rows, "source"), ""
    )
    assert dict(collect_rows(mixed_df.groupBy("source").count())) == {
        "small": small,
        "large": kept,
    }


def test_runs_on_edge_case_rows_without_labels_or_benchmark(spark, tmp_path):
    rows = [(*row, None, None, None) for row in make_edge_case_rows()]
    result_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, documents=rows)
    )
    doc_ids = [doc_id for (doc_id,) in collect_rows(result_df.select("doc_id"))]
    assert doc_ids and len(doc_ids) == len(set(doc_ids) & set(texts_by_id(rows)))


def test_duplicate_id_keeps_only_the_text_used_for_deduplication(spark):
    shared_text = f"m {prose(30, seed=0)}"
    rows = [(0, shared_text), (None, "no id"), (None, "none either")]
    rows += [
        (n, text)
        for n in range(1, 9)
        for text in (shared_text, f"{'az'[n % 2]} {prose(30, seed=n)}")
    ]
    deduped_df = corpus_pipeline.remove_near_duplicates(
        spark, make_docs_df(spark, rows), ""
    )
    assert_rows(
        deduped_df,
        collect_rows(
            make_docs_df(
                spark, [*rows[:3], *(row for row in rows if row[1].startswith("a "))]
            )
        ),
    )


def test_decontamination_preserves_other_columns(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, benchmark=[(1, prose(12, seed=1))])
    docs_df = make_docs_df(
        spark, [(1, f"see {prose(12, seed=1)}"), (2, None)]
    ).selectExpr("*", "7 item_id", "0 containment")
    assert_rows(
        corpus_pipeline.remove_benchmark_leaks(spark, docs_df, corpus_dir),
        collect_rows(docs_df.where("doc_id = 2")),
    )


def test_runs_on_empty_tables(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path))
    assert (
        result_df.columns
        == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
        and result_df.isEmpty()
    )
