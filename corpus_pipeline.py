"""Build training shards from raw documents: filter toxicity, deduplicate, decontaminate, mix and shard.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last return
rows of `docs` unchanged; the last adds `shard` and `slot`. Null text is treated as empty. The three filters operate on
`doc_id`, so rows that share an id are kept or dropped together. If an id has several distinct texts, only the minimum
is passed on to deduplication and the output. Mixing keeps one row per id and drops rows with a null id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.contamination import drop_contaminated
from riskloom.llm.corpus import deduplicate_by_doc_id, read_corpus_table
from riskloom.llm.jobs import SHARDS, training_labels
from riskloom.llm.mixing import MixConfig, mix_documents
from riskloom.llm.near_duplicates import drop_near_duplicates
from riskloom.llm.sharding import shard_documents
from riskloom.llm.toxicity import drop_toxic
from riskloom.storage.workspace import new_output_path

# Upsampling would reintroduce duplicates, so the target weights are met by downsampling the large sources.
# Drop only as much as the weights require, up to 20% of all tokens; a balanced corpus is left unchanged.
SINGLE_EPOCH = MixConfig(max_epochs=1.0, budget_share=0.8, largest_budget=True)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in `sf_dir`. No-op if there are no labels."""
    return drop_toxic(docs, training_labels(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts with no words are never treated as duplicates."""
    return drop_near_duplicates(deduplicate_by_doc_id(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of any benchmark item in `sf_dir`. Empty texts never match."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources according to their weights. A null source is treated as its own group."""
    return mix_documents(docs, SINGLE_EPOCH)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a `shard` and a `slot` within it. Shard row counts differ by at most one."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each stage's output is written to shared storage and read back for the next."""
    docs = read_corpus_table(spark, sf_dir)
    output_dir = new_output_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs
