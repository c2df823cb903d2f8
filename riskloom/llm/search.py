"""Exact BM25 search using Block-Max MaxScore over a document-partitioned inverted index.

Each task indexes its input in segments of bounded size, so no text is shuffled and no posting list grows with the
corpus, even for frequent terms. A search hash-partitions the segments into shards and sends each shard only the
posting lists for the query terms. Each shard keeps a top-k heap per query, and Spark merges the results.

Segments are independent, so texts are read only once and new documents can be appended without rewriting the index.
"""

from __future__ import annotations

import heapq
import math
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.arrays import find_sorted, run_slices, run_starts
from riskloom.llm.corpus import (
    select_id_and_text,
    deduplicate_by_key,
    text_or_empty,
    text_slices,
    exclude_doc_ids,
)
from riskloom.llm.parcels import group_by_index
from riskloom.llm.postings import (
    MIN_NORM_RATIO,
    LIST_COLUMNS,
    CorpusStats,
    Segment,
    impact_bound,
    build_posting_lists,
)
from riskloom.operators.ordered import top_n_per_group
from riskloom.operators.sizing import broadcast_if_few_rows
from riskloom.schemas import to_ddl
from riskloom.session import with_arrow_batch_limit
from riskloom.storage.store import Store, Table
from riskloom.storage.workspace import materialize

# A term is a run of ASCII alphanumeric or non-ASCII characters. Only A-Z are lowercased.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# A task needs about 10 times this much memory.
SEGMENT_BYTES = 16 * 1024**2
SEGMENTS_PER_SHARD = 4
# Approximate number of terms in each block of queries that is searched together.
TERMS_PER_QUERY_BLOCK = 100_000
# A shard first scores this many documents per heap slot exhaustively. Later windows span 4x the documents seen so far.
INITIAL_WINDOW_SIZE = 16

POSTING_LISTS = Table("lists", LIST_COLUMNS)
HIT_SCHEMA = "item_id bigint, doc_id bigint, score bigint"


def build_index(
    docs: DataFrame, folder: str | None = None, segment_bytes: int = SEGMENT_BYTES
) -> SearchIndex:
    """Open or create the index in `folder` and add the documents to it."""
    index = SearchIndex(docs.sparkSession, folder)
    index.add(docs, segment_bytes)
    return index


class SearchIndex:
    """An inverted index stored in `folder`, which defaults to a new directory in the shared working directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.store = Store(spark, folder)

    def add(self, docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> None:
        """Index all terms of the documents with new ids in a single commit. This operation is idempotent.

        Texts without terms are excluded from the document count and never match. For duplicate ids, the text that
        sorts first is kept. Scores do not depend on how the documents were batched across calls.
        """

        def index_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer, buffered_bytes = [], 0
            for chunk in (
                batch[row_slice]
                for batch in batches
                for row_slice in text_slices(batch["text"], segment_bytes // 64)
            ):
                buffer.append(chunk)
                buffered_bytes += chunk.nbytes
                if buffered_bytes >= segment_bytes:
                    yield from build_posting_lists(buffer)
                    buffer, buffered_bytes = [], 0
            yield from build_posting_lists(buffer)

        texts_df = deduplicate_by_key(select_id_and_text(docs))
        if self.store.published_commits():
            indexed_ids_df = self._segments().select(
                F.explode("doc_ids").alias("doc_id")
            )
            texts_df = exclude_doc_ids(
                texts_df, indexed_ids_df.join(texts_df, "doc_id", "left_semi")
            )
        postings_df = with_arrow_batch_limit(texts_df).mapInArrow(
            index_segments, to_ddl(LIST_COLUMNS)
        )
        with self.store.begin() as commit:
            commit.write(POSTING_LISTS, postings_df, compression="zstd")

    def search(
        self,
        queries: DataFrame,
        top: int = 20,
        terms_per_block: int = TERMS_PER_QUERY_BLOCK,
    ) -> DataFrame:
        """Return `item_id`, 1-based `rank`, `doc_id` and `score` for each query's `top` documents with a positive score.

        Queries have an `item_id` and a `text`, in which every occurrence of a term counts. Ties are broken by ascending
        `doc_id`. Queries with a null id or no terms return no rows. For duplicate ids, the text that sorts first is kept.
        """
        query_terms_df, segments_df = materialize(
            _count_query_terms(queries)
        ), materialize(self._segments())
        stat_exprs = (
            "count(*)",
            "sum(size(doc_ids))",
            "sum(aggregate(lengths, 0L, (total, length) -> total + length))",
        )
        num_segments, num_docs, total_length = (
            value or 0 for value in segments_df.selectExpr(*stat_exprs).first()
        )
        corpus_stats = CorpusStats(num_docs, total_length)
        num_blocks = max(math.ceil(query_terms_df.count() / terms_per_block), 1)
        num_shards = max(math.ceil(num_segments / SEGMENTS_PER_SHARD), 1)
        query_terms_df = query_terms_df.withColumn(
            "block", F.pmod(F.hash("item_id"), F.lit(num_blocks))
        )

        postings_df = self.store.read(POSTING_LISTS).join(
            broadcast_if_few_rows(query_terms_df.select("term", "block").distinct()),
            "term",
        )
        norm_ratio = F.greatest(
            corpus_stats.mean_length / F.col("mean_length"), F.lit(MIN_NORM_RATIO)
        )
        max_impact = F.max(
            F.floor(impact_bound(F.col("max_impact"), norm_ratio))
        ).alias("max_impact")
        term_stats_df = postings_df.groupBy("term", "block").agg(
            F.sum("df").alias("df"), max_impact
        )
        weight = F.expr(
            f"repeats * floor(1000 * ln({2 * num_docs + 2}D / (2 * df + 1)))"
        )
        weighted_terms_df = (
            query_terms_df.join(term_stats_df, ["term", "block"])
            .withColumn("weight", weight)
            .where("weight > 0")
        )
        weighted_terms_df = weighted_terms_df.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
        )

        segments_df = segments_df.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        sharded_df = postings_df.unionByName(segments_df).withColumn(
            "shard", F.pmod(F.hash("segment"), F.lit(num_shards))
        )
        task = F.expr(f"block * {num_shards} + shard AS task")
        sharded_df = sharded_df.select(
            task, "segment", "term", "blocks", "postings", "doc_ids", "lengths"
        )
        weighted_terms_df = weighted_terms_df.select(
            task, "item_id", "term", "weight", F.expr("weight * max_impact AS bound")
        )
        postings_by_task, terms_by_task = (
            group_by_index(df, "task", num_blocks * num_shards)
            for df in (sharded_df, weighted_terms_df)
        )
        cogrouped = postings_by_task.cogroup(terms_by_task)
        hits_df = cogrouped.applyInArrow(
            lambda postings, query_terms: search_shard(
                postings, query_terms, corpus_stats, top
            ),
            HIT_SCHEMA,
        )
        ranked_df = top_n_per_group(
            hits_df, ["item_id"], [F.desc("score"), "doc_id"], top, "rank"
        )
        return ranked_df.select("item_id", "rank", "doc_id", "score")

    def _segments(self) -> DataFrame:
        return self.store.read(POSTING_LISTS).where("term IS NULL")


class _QueryPostingLists(NamedTuple):
    """A query's posting lists in one segment, sorted by the corpus-wide upper bound on their score contribution."""

    lists: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray


def search_shard(
    postings: pa.Table, query_terms: pa.Table, corpus_stats: CorpusStats, top: int
) -> pa.Table:
    """Return a shard's top hits (`HIT_SCHEMA`) for queries given as rows of `item_id`, `term`, `weight` and `bound`."""
    postings = postings.sort_by("segment")
    query_terms = query_terms.sort_by(
        [("item_id", "ascending"), ("bound", "ascending")]
    )
    item_ids, weights, bounds = (
        query_terms[name].to_numpy() for name in ("item_id", "weight", "bound")
    )
    heaps = [(query_slice, []) for query_slice in run_slices(item_ids)]
    docs_searched = 0
    for segment_slice in run_slices(postings["segment"].to_numpy()):
        segment = Segment(postings[segment_slice], corpus_stats)
        list_ids = (
            pc.index_in(query_terms["term"], segment.terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        remaining = range(len(segment.doc_ids))
        while remaining:
            window_size = max(INITIAL_WINDOW_SIZE * top, 4 * docs_searched)
            window = remaining[:window_size]
            remaining = remaining[window_size:]
            docs_searched += len(window)
            for query_slice, heap in heaps:
                term_rows = query_slice.start + np.flatnonzero(
                    list_ids[query_slice] >= 0
                )
                threshold = heap[0][0] if len(heap) == top else 1
                local_ids, scores = _search_max_score(
                    segment,
                    _QueryPostingLists(
                        list_ids[term_rows], weights[term_rows], bounds[term_rows]
                    ),
                    window,
                    threshold,
                )
                _update_top_k(heap, top, segment.doc_ids[local_ids], scores)
    hits = np.array(
        [
            (item_ids[query_slice.start], ~tie_breaker, score)
            for query_slice, heap in heaps
            for score, tie_breaker in heap
        ],
        np.int64,
    )
    return pa.table(list(hits.reshape(-1, 3).T), ["item_id", "doc_id", "score"])


def _search_max_score(
    segment: Segment, terms: _QueryPostingLists, window: range, threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the local ids and scores of the documents in `window` that score at least `threshold`.

    The leading posting lists, whose upper bounds sum to less than the threshold, are non-essential: only the other
    lists can produce candidates. A block of a non-essential list is decoded only if a candidate in it could still
    reach the threshold, given its block maxima in all remaining lists.
    """
    first_essential = np.cumsum(terms.bounds).searchsorted(threshold)
    essential_blocks = segment.blocks_within(terms.lists[first_essential:], window)
    local_ids, impacts = segment.decode(essential_blocks.values)
    contributions = impacts * np.repeat(
        np.repeat(terms.weights[first_essential:], essential_blocks.lengths),
        local_ids.lengths,
    )
    partial_scores = np.zeros(len(segment.doc_ids), np.int64)
    np.add.at(partial_scores, local_ids.values, contributions)
    candidates = window.start + np.flatnonzero(
        partial_scores[window.start : window.stop]
    )

    # A candidate's upper bound tightens to its exact score as each block maximum is replaced by the actual impact.
    non_essential = list(
        zip(
            terms.lists[:first_essential].tolist(),
            terms.weights[:first_essential].tolist(),
        )
    )
    upper_bounds = partial_scores[candidates]
    for list_id, weight in non_essential:
        upper_bounds += weight * segment.blocks_of(list_id, candidates)[1]
    while True:
        is_competitive = upper_bounds >= threshold
        candidates = candidates[is_competitive]
        upper_bounds = upper_bounds[is_competitive]
        if not non_essential or not len(candidates):
            return candidates, upper_bounds
        list_id, weight = non_essential.pop()
        block_ids, block_maxima = segment.blocks_of(list_id, candidates)
        local_ids, impacts = segment.decode(block_ids[run_starts(block_ids)])
        positions, has_term = find_sorted(local_ids.values, candidates)
        upper_bounds += weight * (
            impacts.take(positions, mode="clip") * has_term - block_maxima
        )


def _update_top_k(
    heap: list[tuple[int, int]], top: int, doc_ids: np.ndarray, scores: np.ndarray
) -> None:
    """Merge hits into a top-k min-heap. Entries are `(score, ~doc_id)`, so the lowest-ranked hit is evicted first."""
    top_indices = np.lexsort((doc_ids, -scores))[:top]
    for entry in zip(scores[top_indices].tolist(), (~doc_ids[top_indices]).tolist()):
        (heapq.heappush if len(heap) < top else heapq.heappushpop)(heap, entry)


def _count_query_terms(queries: DataFrame) -> DataFrame:
    texts_df = queries.where(F.isnotnull("item_id")).select(
        F.col("item_id").cast("bigint"), text_or_empty().alias("text")
    )
    terms = F.regexp_extract_all(
        F.translate("text", string.ascii_uppercase, string.ascii_lowercase),
        F.lit(TERM_PATTERN),
        0,
    )
    tokens_df = deduplicate_by_key(texts_df, "item_id").select(
        "item_id", F.explode(terms).alias("term")
    )
    return tokens_df.groupBy("item_id", "term").agg(F.count("*").alias("repeats"))
