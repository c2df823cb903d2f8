"""Detect benchmark contamination with size-partitioned MinHash containment search.

A short item has near-zero Jaccard similarity with a long document that contains it, so their MinHashes rarely
collide. Items are therefore partitioned by size (as in Zhu et al., "LSH Ensemble", 2016), and for each partition the
documents are split into blocks of about that size. If a document contains a fraction `t` of an item's `q` shingles, a
single hash function gives the item and some block of `w` shingles the same MinHash with probability at least
`t q / (q + w)`, regardless of where those shingles occur. This bound determines the number of hash functions.

Item signatures are kept in a DataFrame, so a benchmark of any size needs only one corpus scan. The scan keeps only
the MinHashes and shingles that pass a Bloom filter built from the items. A join on MinHash then generates candidate
pairs, and a join on shingle computes their exact containment.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    RaggedArray,
    sorted_unique_per_row,
    mix64,
    tokenize_unicode,
    concat_ranges,
    run_starts,
    shingles,
)
from riskloom.llm.bloom import BloomFilter
from riskloom.llm.corpus import (
    select_id_and_text,
    map_texts,
    text_or_empty,
    exclude_doc_ids,
)
from riskloom.operators.sizing import broadcast_if_few_rows
from riskloom.schemas import to_ddl
from riskloom.storage.workspace import materialize

HASH_COLUMNS = {"shingles": "array<bigint>", "minima": "array<bigint>"}
# The version is a text hash that distinguishes different texts with the same id.
ITEM = ["item_id", "item_version"]
DOC = ["doc_id", "version"]
ITEM_SIGNATURE_COLUMNS = {
    **dict.fromkeys([*ITEM, "shingle_size", "width"], "bigint"),
    **HASH_COLUMNS,
}
CANDIDATE_COLUMNS = {**dict.fromkeys(DOC, "bigint"), **HASH_COLUMNS}


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.5,
    miss_rate: float = 1e-6,
    filter_bytes: int = 64 * 1024**2,
) -> DataFrame:
    """Return one row per (`doc_id`, `item_id`) pair whose `containment` is at least `threshold`.

    Containment is the fraction of the item's distinct word shingles that occur in the document, ignoring case and
    punctuation. The false negative probability is at most `miss_rate` at the threshold, and lower above it.

    The corpus is scanned once and its texts are never shuffled. Each task receives a Bloom filter of at most
    `filter_bytes`. Below about two bytes per item word, more hashes are shuffled, but the result is unchanged.

    An item shorter than `shingle_size` words is treated as a single shingle, so it matches wherever it occurs in full.
    Null texts and texts without words never match. Duplicate ids are reported with their maximum containment, and
    rows with a null id are dropped.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("need 0 < threshold <= 1 and 0 < miss_rate < 1")
    # Blocks are no wider than the items in their partition, so each hash collides with probability >= threshold / 2.
    num_hashes = math.ceil(math.log(miss_rate) / math.log1p(-threshold / 2))
    item_signatures = materialize(
        _compute_item_signatures(items, shingle_size, num_hashes)
    )
    candidate_docs = materialize(
        _find_candidate_docs(docs, item_signatures, num_hashes, threshold, filter_bytes)
    )

    item_minhashes = item_signatures.selectExpr(
        *ITEM, "size(shingles) AS size", "explode(minima) AS minimum"
    )
    doc_minhashes = candidate_docs.selectExpr(
        *DOC, "size(shingles) AS held", "explode(minima) AS minimum"
    )
    collisions = doc_minhashes.join(
        broadcast_if_few_rows(item_minhashes), "minimum"
    ).where(F.col("held") / F.col("size") >= threshold)
    candidate_pairs = collisions.select(*DOC, *ITEM).distinct()

    item_shingles = broadcast_if_few_rows(
        item_signatures.selectExpr(
            *ITEM, "size(shingles) AS size", "explode(shingles) AS shingle"
        )
    )
    doc_shingles = candidate_docs.selectExpr(*DOC, "explode(shingles) AS shingle")
    shared_shingles = candidate_pairs.join(item_shingles, ITEM).join(
        doc_shingles.hint("merge"), [*DOC, "shingle"], "left_semi"
    )
    scored_pairs = shared_shingles.groupBy(*DOC, *ITEM).agg(
        (F.count("*") / F.max("size")).alias("containment")
    )
    matches = scored_pairs.where(F.col("containment") >= threshold)
    return matches.groupBy("doc_id", "item_id").agg(
        F.max("containment").alias("containment")
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **search_options) -> DataFrame:
    """Drop the rows of `docs` whose `doc_id` is flagged by `find_contamination`."""
    return exclude_doc_ids(docs, find_contamination(docs, items, **search_options))


def _compute_item_signatures(
    items: DataFrame, shingle_size: int, num_hashes: int
) -> DataFrame:
    """Compute the signature and size partition (`shingle_size`, block `width`) of each distinct item that has words."""

    def compute_signatures_for_size(
        ids: pa.RecordBatch, words: RaggedArray, size: int
    ) -> pa.RecordBatch:
        row_indices = np.flatnonzero(np.minimum(words.lengths, shingle_size) == size)
        shingle_sets = sorted_unique_per_row(shingles(words.take(row_indices), size))
        widths = 2 ** np.log2(shingle_sets.lengths).astype(np.int64)
        minhashes = []
        for width in np.unique(widths).tolist():
            partition_rows = np.flatnonzero(widths == width)
            minhashes.append(
                _compute_minhashes(
                    shingle_sets.take(partition_rows), partition_rows, width, num_hashes
                )
            )
        hash_columns = map(
            _to_list_array, (shingle_sets, _group_by_owner(minhashes, len(row_indices)))
        )
        return pa.record_batch(
            [
                *ids.take(row_indices).columns,
                np.full(len(row_indices), size),
                widths,
                *hash_columns,
            ],
            list(ITEM_SIGNATURE_COLUMNS),
        )

    def compute_signatures(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = tokenize_unicode(batch["text"]).hashes()
        return pa.concat_batches(
            [
                compute_signatures_for_size(batch.select(ITEM), words, size + 1)
                for size in range(shingle_size)
            ]
        )

    texts = items.where(F.isnotnull("item_id")).select(
        F.col("item_id").cast("bigint"), text_or_empty().alias("text")
    )
    return map_texts(
        texts.distinct().withColumn("item_version", F.xxhash64("text")),
        compute_signatures,
        to_ddl(ITEM_SIGNATURE_COLUMNS),
    )


def _find_candidate_docs(
    docs: DataFrame,
    item_signatures: DataFrame,
    num_hashes: int,
    threshold: float,
    filter_bytes: int,
) -> DataFrame:
    """Return documents with a block MinHash that passes the item Bloom filter, and their passing MinHashes and shingles."""
    # Widths are powers of two, so this collects at most a few dozen values.
    widths = dict(
        item_signatures.groupBy("shingle_size").agg(F.collect_set("width")).collect()
    )
    bloom_filter = BloomFilter.of(
        item_signatures.selectExpr("explode(concat(shingles, minima))"), filter_bytes
    )

    def scan_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = tokenize_unicode(batch["text"]).hashes()
        shingle_hits = []
        minhash_hits = []
        for shingle_size in widths:
            doc_shingles = shingles(words, shingle_size, whole_if_short=False)
            positions = np.flatnonzero(bloom_filter.may_hold(doc_shingles.values))
            row_indices = np.searchsorted(doc_shingles.bounds, positions, "right") - 1
            shingle_hits.append((row_indices, doc_shingles.values[positions]))
            for width in widths[shingle_size]:
                eligible = np.bincount(row_indices)[row_indices] / width >= threshold
                minhash_rows, minhashes = _compute_minhashes(
                    *_get_blocks_containing(
                        doc_shingles, row_indices[eligible], positions[eligible], width
                    ),
                    width,
                    num_hashes,
                )
                is_hit = bloom_filter.may_hold(minhashes)
                minhash_hits.append((minhash_rows[is_hit], minhashes[is_hit]))
        shingle_sets, minhash_sets = (
            _group_by_owner(pairs, batch.num_rows)
            for pairs in (shingle_hits, minhash_hits)
        )
        columns = [
            *batch.select(DOC).columns,
            _to_list_array(shingle_sets),
            _to_list_array(minhash_sets),
        ]
        return pa.record_batch(columns, list(CANDIDATE_COLUMNS)).filter(
            minhash_sets.lengths > 0
        )

    texts = (
        select_id_and_text(docs)
        .where(F.lit(bool(widths)))
        .withColumn("version", F.xxhash64("text"))
    )
    return map_texts(texts, scan_batch, to_ddl(CANDIDATE_COLUMNS))


def _get_blocks_containing(
    doc_shingles: RaggedArray,
    row_indices: np.ndarray,
    positions: np.ndarray,
    width: int,
) -> tuple[RaggedArray, np.ndarray]:
    """Return the blocks that contain `positions`, which must be sorted ascending, and their row indices.

    No other block can share a MinHash with an item.
    """
    starts = positions - (positions - doc_shingles.bounds[row_indices]) % width
    is_first = run_starts(starts)
    starts = starts[is_first]
    row_indices = row_indices[is_first]
    lengths = np.minimum(doc_shingles.bounds[row_indices + 1] - starts, width)
    return (
        RaggedArray.of_lengths(
            doc_shingles.values[concat_ranges(starts, lengths)], lengths
        ),
        row_indices,
    )


def _compute_minhashes(
    sets: RaggedArray, row_indices: np.ndarray, width: int, num_hashes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and bit-mixed MinHash of each set under each hash function of a size partition."""
    # A single-shingle block has the same minimum element under every hash function, so one function is enough.
    seeds = np.arange(
        num_hashes if width > 1 and len(row_indices) else 1, dtype=np.uint64
    )
    multipliers = mix64(seeds + np.uint64(width << 32)) | np.uint64(1)
    minhashes = [
        np.minimum.reduceat(sets.values * multiplier, sets.bounds[:-1])
        for multiplier in multipliers
    ]
    return np.tile(row_indices, len(multipliers)), mix64(np.concatenate(minhashes))


def _group_by_owner(
    pairs: list[tuple[np.ndarray, np.ndarray]], num_rows: int
) -> RaggedArray:
    """Group (row indices, values) array pairs into a sorted set of values for each of `num_rows` rows."""
    row_indices, values = map(
        np.concatenate, zip((np.empty(0, np.int64), np.empty(0, np.uint64)), *pairs)
    )
    return sorted_unique_per_row(
        RaggedArray.of_lengths(
            values[np.argsort(row_indices, kind="stable")],
            np.bincount(row_indices, minlength=num_rows),
        )
    )


def _to_list_array(sets: RaggedArray) -> pa.Array:
    return pa.ListArray.from_arrays(
        sets.bounds.astype(np.int32), sets.values.view(np.int64)
    )
