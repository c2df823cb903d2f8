"""Exact substring deduplication across documents, using longest previous factor (LPF) arrays.

Only matches of `min_length` bytes matter, so the corpus's suffix array can be built in independent buckets, as long
as suffixes with a common prefix of that length share a bucket. The partition key is the suffix's *minimizer* (anchor):
the minimum hash of the shorter substrings within that prefix. Consecutive suffixes usually have the same minimizer
and are shuffled together as one *segment* of text.

1. Compute each minimizer's document frequency. A suffix whose minimizer is unique to its document matches no other.
2. Shuffle the remaining segments by minimizer. To avoid skew, suffixes of a hot minimizer are partitioned individually
   by a hash of the whole prefix. A segment found in an earlier document of its bundle is resolved locally as a match.
   One repeated within its own document is a *back-reference*: it stays local and reuses the first occurrence's result.
3. In each bucket, sort the suffixes and find their longest previous factors. This compares bytes, not hashes.
4. Shuffle the matches back to their source bundles and remove them from the documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import parcels
from riskloom.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    RaggedArray,
    hash_spans,
    sliding_uint64,
    concat_ranges,
    run_starts,
    sliding_min,
)
from riskloom.llm.corpus import select_id_and_text
from riskloom.llm.suffix_order import longest_previous_factors, sort_suffixes

# A segment's match bitmask has one bit per suffix, set if that suffix has an earlier match.
SEGMENT_SUFFIXES = 32
# `echo` is the back-reference distance in bytes to an identical segment in the same document, or 0 if there is none.
POSITION_FIELDS = [("doc_id", np.int64), ("offset", np.uint32), ("echo", np.uint32)]
SEGMENT_DTYPE = np.dtype(
    [*POSITION_FIELDS, ("suffixes", np.uint8), ("length", np.uint32)]
)
MATCH_DTYPE = np.dtype([*POSITION_FIELDS, ("bits", "<u4")])

HASH_BLOCK_SIZE = 32 * 1024

RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeats(
    docs: DataFrame,
    min_length: int = 50,
    crowd_size: int = 20_000,
    bundle_bytes: int = parcels.BUNDLE_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that also occurs in a document with a smaller id.

    Returns one row per document: `doc_id`, `n_bytes`, the maximal `removed` byte ranges (end exclusive) and the `kept`
    bytes. `kept` is binary because a range boundary can split a UTF-8 character. Matches are computed on the original
    input and never span documents. Text repeated only within one document is retained.

    Nothing is removed from null, empty or short texts. Rows are deduplicated by `doc_id`, keeping the text that sorts
    first, and rows with a null id are dropped. `crowd_size` (the document frequency above which a minimizer is split
    as a hot key) and `bundle_bytes` limit the work per task and never change the result.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    exchange = parcels.ShuffleExchange.for_bundles_of(
        select_id_and_text(docs), F.octet_length("text"), bundle_bytes
    )
    bundles = exchange.deal(select_id_and_text(docs))
    counter = parcels.DistributedCounter(exchange, ("documents",), np.uint32)

    def count_minimizers(bundle_id: int, rows: pa.Table) -> pa.Table:
        _, texts = _extract_ids_and_texts(rows)
        starts, _, minimizers = _anchored_runs(texts, min_length)
        keys, key_codes = np.unique(minimizers, return_inverse=True)
        key_doc_pairs = np.sort(key_codes << 32 | _row_at(texts, starts))
        return counter.ask(
            bundle_id,
            keys,
            documents=np.bincount(key_doc_pairs[run_starts(key_doc_pairs)] >> 32),
        )

    def partition_segments(
        bundle_id: int, rows: pa.Table, responses: pa.Table
    ) -> pa.Table:
        doc_ids, texts = _extract_ids_and_texts(rows)
        starts, lengths, minimizers = _anchored_runs(texts, min_length)
        keys, key_codes = np.unique(minimizers, return_inverse=True)
        doc_freqs = counter.totals(responses, keys)["documents"][key_codes]

        shared = np.flatnonzero(doc_freqs > 1)
        starts, suffix_counts, run_ids = _split_runs(
            starts[shared], lengths[shared], np.full(len(shared), SEGMENT_SUFFIXES)
        )
        is_hot = doc_freqs[shared[run_ids]] > crowd_size
        distances = np.zeros(len(starts), np.int64)
        distances[is_hot] = _find_back_references(
            texts, starts[is_hot], suffix_counts[is_hot] + min_length - 1
        )[0]
        is_hot &= distances == 0
        starts, suffix_counts, parent_ids = _split_runs(
            starts, suffix_counts, np.where(is_hot, 1, SEGMENT_SUFFIXES)
        )
        partition_keys = minimizers[shared[run_ids[parent_ids]]]
        lengths = suffix_counts + min_length - 1
        for block in _split_into_blocks(np.flatnonzero(is_hot[parent_ids])):
            partition_keys[block] = hash_spans(
                texts.values, starts[block], lengths[block]
            )

        # Only a segment's first occurrence is shuffled with its payload; duplicates would skew the minimizer's bucket.
        split_distances, contents = _find_back_references(texts, starts, lengths)
        # A hot segment's first occurrence is now split and no longer equals its duplicates, so reuse their distances.
        distances = np.where(
            distances[parent_ids] > 0, distances[parent_ids], split_distances
        )
        unresolved = distances == 0
        buckets = np.where(
            unresolved,
            parcels.hash_to_bucket(partition_keys, exchange.count),
            bundle_id,
        )
        order = np.argsort(buckets, kind="stable")
        records = _as_records(doc_ids, texts, starts)
        records["suffixes"], records["length"] = suffix_counts, lengths * unresolved
        records["echo"] = np.where(distances <= records["offset"], distances, 0)
        payloads = RaggedArray.of_bytes(contents.take(order[unresolved[order]]))
        return exchange.pack(
            bundle_id, buckets[order], records[order], payloads.values.tobytes()
        )

    def find_matches(key: tuple[pa.Scalar], blocks: pa.Table) -> pa.Table:
        senders, segments, contents = exchange.unpack(blocks, SEGMENT_DTYPE)
        matches = _match_bucket(segments, contents, min_length)
        has_match = matches["bits"] > 0
        return exchange.pack(key[0].as_py(), senders[has_match], matches[has_match])

    def remove_matches(rows: pa.Table, blocks: pa.Table) -> pa.Table:
        return _remove_matched_spans(
            *_extract_ids_and_texts(rows),
            exchange.unpack(blocks, MATCH_DTYPE).records,
            min_length,
        )

    segments_df = counter.apply(
        bundles, count_minimizers, partition_segments, parcels.SHUFFLE_BLOCK_SCHEMA
    )
    matches_df = exchange.delivered(segments_df, SEGMENT_DTYPE).applyInArrow(
        find_matches, parcels.SHUFFLE_BLOCK_SCHEMA
    )
    return bundles.cogroup(exchange.delivered(matches_df, MATCH_DTYPE)).applyInArrow(
        remove_matches, RESULT_SCHEMA
    )


def _extract_ids_and_texts(bundle: pa.Table) -> tuple[np.ndarray, RaggedArray]:
    rows = parcels.deduplicate_bundle(bundle, "text")
    return rows["doc_id"].to_numpy(), RaggedArray.of_bytes(rows["text"])


def _row_at(texts: RaggedArray, places: np.ndarray) -> np.ndarray:
    return np.searchsorted(texts.bounds, places, "right") - 1


def _split_into_blocks(places: np.ndarray) -> list[np.ndarray]:
    return np.array_split(places, len(places) // HASH_BLOCK_SIZE + 1)


def _anchored_runs(
    texts: RaggedArray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, length and shared minimizer of each run of suffixes, skipping suffixes under `min_length` bytes."""
    suffix_count = max(len(texts.values) - min_length + 1, 0)
    ends = np.maximum(texts.bounds[1:] - min_length + 1, texts.bounds[:-1])
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[texts.bounds] = is_boundary[ends] = True

    starts = [np.empty(0, np.int64)]
    minimizers = [np.empty(0, np.uint64)]
    for offset in range(0, suffix_count, HASH_BLOCK_SIZE):
        block_minimizers = _compute_anchors(
            texts.values[offset : offset + HASH_BLOCK_SIZE + min_length - 1], min_length
        )
        changes = np.flatnonzero(
            run_starts(block_minimizers)
            | is_boundary[offset : offset + len(block_minimizers)]
        )
        starts.append(offset + changes)
        minimizers.append(block_minimizers[changes])
    starts = np.concatenate(starts)
    minimizers = np.concatenate(minimizers)
    in_bounds = starts < ends[_row_at(texts, starts)]
    return (
        starts[in_bounds],
        np.diff(starts, append=suffix_count)[in_bounds],
        minimizers[in_bounds],
    )


def _compute_anchors(content: np.ndarray, min_length: int) -> np.ndarray:
    """Return the minimizer of each window of `min_length` bytes: the minimum hash of its half-length substrings."""
    ngram_length = min_length // 2 + 1
    hashed_length = min(ngram_length, 8)
    hashes = (
        sliding_uint64(content)[: len(content) - hashed_length + 1]
        & LOW_BYTE_MASKS[hashed_length]
    ) * GOLDEN_RATIO_64
    while hashed_length < ngram_length:
        step = min(hashed_length, ngram_length - hashed_length)
        hashes ^= hashes >> np.uint64(32)
        hashes = hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:]
        hashed_length += step
    return sliding_min(hashes, min_length - ngram_length + 1)


def _split_runs(
    starts: np.ndarray, lengths: np.ndarray, steps: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split runs into chunks of at most `steps` suffixes, and return each chunk's start, length and run index."""
    chunk_counts = -(-lengths // steps)
    run_ids = np.repeat(np.arange(len(starts)), chunk_counts)
    offsets = concat_ranges(0, chunk_counts) * steps[run_ids]
    return (
        starts[run_ids] + offsets,
        np.minimum(lengths[run_ids] - offsets, steps[run_ids]),
        run_ids,
    )


def _find_back_references(
    texts: RaggedArray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return each segment's byte distance from its first occurrence in the bundle, and its contents."""
    contents = pa.concat_arrays(
        [
            RaggedArray.of_lengths(
                texts.values[concat_ranges(starts[block], lengths[block])],
                lengths[block],
            ).to_binary()
            for block in _split_into_blocks(np.arange(len(starts)))
        ]
    )
    _, codes, first_starts = _deduplicate_segments(contents, starts)
    return starts - first_starts[codes], contents


def _as_records(
    doc_ids: np.ndarray, texts: RaggedArray, starts: np.ndarray
) -> np.ndarray:
    rows = _row_at(texts, starts)
    records = np.empty(len(starts), SEGMENT_DTYPE)
    records["doc_id"], records["offset"] = doc_ids[rows], starts - texts.bounds[rows]
    return records


def _deduplicate_segments(
    content: pa.Array, positions: np.ndarray
) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Return the distinct segments, each input's dictionary code, and the minimum position of each distinct segment."""
    encoded = content.dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_positions = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_positions, codes, positions)
    return RaggedArray.of_bytes(encoded.dictionary), codes, min_positions


def _match_bucket(
    segments: np.ndarray, contents: RaggedArray, min_length: int
) -> np.ndarray:
    """Flag each segment's suffixes with a previous factor of `min_length` bytes, or all if it was resolved locally."""
    unresolved = np.flatnonzero(contents.lengths)
    doc_ids = segments["doc_id"][unresolved]
    distinct, codes, first_ids = _deduplicate_segments(
        contents.to_binary().take(unresolved), doc_ids
    )

    # Use the document id as the suffix position so that a document cannot match itself.
    suffix_counts = distinct.lengths - min_length + 1
    segment_ids = np.repeat(np.arange(len(first_ids)), suffix_counts)
    offsets = concat_ranges(0, suffix_counts)
    order, lcp = sort_suffixes(
        distinct.values, distinct.bounds[segment_ids] + offsets, min_length
    )
    matched = order[
        longest_previous_factors(first_ids[segment_ids[order]], lcp, min_length)
        >= min_length
    ]
    bitmasks = np.bincount(segment_ids[matched], 1 << offsets[matched], len(first_ids))

    matches = np.empty(len(segments), MATCH_DTYPE)
    for name, _ in POSITION_FIELDS:
        matches[name] = segments[name]
    matches["bits"] = (1 << segments["suffixes"].astype(np.int64)) - 1
    is_first = doc_ids == first_ids[codes]
    matches["bits"][unresolved[is_first]] = bitmasks[codes[is_first]]
    return matches


def _get_matched_positions(
    segment_starts: np.ndarray, matches: np.ndarray
) -> np.ndarray:
    """Return the sorted positions of matched suffixes, given each segment's start offset."""
    set_bits = np.flatnonzero(
        np.unpackbits(matches["bits"].copy().view(np.uint8), bitorder="little")
    )
    segment_ids, offsets = np.divmod(set_bits, SEGMENT_SUFFIXES)
    positions = segment_starts[segment_ids] + offsets
    distances = matches["echo"][segment_ids]
    matched = np.zeros(positions.max(initial=0) + 1, bool)
    matched[positions] = distances == 0
    positions = positions[distances > 0]
    distances = distances[distances > 0]
    # Two passes: a back-reference can point to a segment split into suffixes that are themselves back-references.
    for _ in range(2):
        matched[positions] = matched[positions - distances]
    return np.flatnonzero(matched)


def _remove_matched_spans(
    doc_ids: np.ndarray, texts: RaggedArray, matches: np.ndarray, min_length: int
) -> pa.Table:
    # Pad the offsets by one after each text so that ranges in adjacent texts are not merged.
    padded = RaggedArray(texts.values, texts.bounds + np.arange(len(texts.bounds)))
    positions = _get_matched_positions(
        padded.bounds[np.searchsorted(doc_ids, matches["doc_id"])] + matches["offset"],
        matches,
    )

    is_span_start = np.diff(positions, prepend=-min_length - 1) > min_length
    starts = positions[is_span_start]
    ends = positions[np.roll(is_span_start, -1)] + min_length
    rows = _row_at(padded, starts)
    coverage_deltas = np.zeros(len(texts.values) + 1, np.int8)
    coverage_deltas[starts - rows] += 1
    coverage_deltas[ends - rows] -= 1
    kept_bytes = texts.values[np.cumsum(coverage_deltas[:-1], dtype=np.int8) == 0]
    kept_lengths = texts.lengths - np.bincount(
        rows, ends - starts, len(doc_ids)
    ).astype(np.int64)

    spans = pa.StructArray.from_arrays(
        [starts - padded.bounds[rows], ends - padded.bounds[rows]], ["start", "end"]
    )
    span_bounds = np.searchsorted(rows, np.arange(len(doc_ids) + 1)).astype(np.int32)
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_bytes": texts.lengths,
            "removed": pa.ListArray.from_arrays(span_bounds, spans),
            "kept": RaggedArray.of_lengths(kept_bytes, kept_lengths).to_binary(),
        }
    )
