"""Posting lists for one index segment, stored in compressed blocks that each record their maximum impact.

Documents have segment-local ids starting at 0. For each document containing a term, the posting list stores the id
delta from the previous posting and the term frequency, both as varints. Delta encoding restarts at every block, so
blocks can be decoded independently.

Impacts depend on the corpus's mean document length, which changes as documents are added. Maximum impacts are therefore
computed from the segment's own mean, and converted to upper bounds for the whole corpus at query time.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskloom.llm.arrays import (
    SPACE,
    RaggedArray,
    tokenize_on_ascii_separators,
    concat_ranges,
    run_starts,
)

BLOCK_POSTINGS = 64

BLOCK_DTYPE = np.dtype([("last", "<i4"), ("size", "<i4"), ("max_impact", "<i4")])

# A segment's id is its minimum doc_id. It has one row per term, plus a null-term row holding document metadata.
LIST_COLUMNS = {
    "segment": "bigint",
    "mean_length": "double",
    "term": "string",
    "df": "int",
    "max_impact": "int",
    "blocks": "binary",
    "postings": "binary",
    "doc_ids": "array<bigint>",
    "lengths": "array<bigint>",
}

# A length norm is at least 75, so rounding it down shrinks it by less than this factor.
MIN_NORM_RATIO = 75 / 74


class CorpusStats(NamedTuple):
    """Document count and total token count across all segments."""

    documents: int
    total_length: int

    @property
    def mean_length(self) -> float:
        return self.total_length / max(self.documents, 1)

    def length_norms(self, lengths: np.ndarray) -> np.ndarray:
        """Return BM25 length norms for b = 0.25, scaled by 100. Uses Python ints to avoid intermediate overflow."""
        distinct, inverse = np.unique(lengths, return_inverse=True)
        return np.array(
            [
                75 + 25 * length * self.documents // self.total_length
                for length in distinct.tolist()
            ]
        )[inverse]


def bm25_impact(frequency: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """Return BM25's saturated term frequency for k1 = 1.2, scaled by 1e6. Integers keep sums order-independent."""
    return 1_000_000_000 * frequency // (1000 * frequency + 12 * norm)


def impact_bound(max_impact, norm_ratio):
    """Return an upper bound on a stored impact if length norms shrink by up to `norm_ratio`. Takes arrays or Columns."""
    rounded_up = max_impact + 1
    return 1e6 * norm_ratio * rounded_up / (1e6 + (norm_ratio - 1) * rounded_up) + 1


def build_posting_lists(batches: Sequence[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """Build a segment's `LIST_COLUMNS` rows from batches of `doc_id` and `text`. Texts without terms are skipped."""
    token_arrays, lengths, doc_ids = [], [], []
    for batch in batches:
        tokens = tokenize_on_ascii_separators(batch["text"])
        token_arrays.append(
            RaggedArray.of_lengths(
                tokens.content[tokens.content != SPACE], tokens.lengths
            ).to_binary()
        )
        has_terms = tokens.starts.lengths > 0
        lengths += tokens.starts.lengths[has_terms].tolist()
        doc_ids += batch["doc_id"].to_numpy()[has_terms].tolist()
    if not doc_ids:
        return []
    segment_stats = CorpusStats(len(doc_ids), sum(lengths))

    vocabulary = pa.concat_arrays(token_arrays).dictionary_encode()
    term_ids, local_ids, frequencies = _count_term_frequencies(
        vocabulary.indices.to_numpy(), lengths
    )
    posting_lists = _packed(
        term_ids,
        local_ids,
        frequencies,
        bm25_impact(
            frequencies, segment_stats.length_norms(np.array(lengths))[local_ids]
        ),
    )
    rows = [
        {"term": vocabulary.dictionary.cast(pa.string()), **posting_lists},
        {"doc_ids": [doc_ids], "lengths": [lengths]},
    ]
    table = pa.concat_tables(map(pa.table, rows), promote_options="default")
    table = table.add_column(
        0, "mean_length", [np.full(len(table), segment_stats.mean_length)]
    )
    return table.add_column(
        0, "segment", [np.full(len(table), min(doc_ids))]
    ).to_batches(50_000)


class Segment:
    """A subset of one segment's posting lists. Blocks stay compressed until they are read with `decode`.

    List ids follow the order of `terms`, and block ids run consecutively across all lists.
    """

    def __init__(self, rows: pa.Table, corpus_stats: CorpusStats):
        self.doc_ids, lengths = (
            rows[name].drop_null()[0].values.to_numpy()
            for name in ("doc_ids", "lengths")
        )
        self._norms = corpus_stats.length_norms(lengths)
        posting_lists = rows.filter(rows["term"].is_valid())
        self.terms = posting_lists["term"].combine_chunks()
        blocks = RaggedArray.of_bytes(posting_lists["blocks"], BLOCK_DTYPE)
        self._list_bounds = blocks.bounds
        self._lasts = blocks.values["last"].astype(np.int64)
        self._ends = (blocks.rows << 32) | self._lasts
        norm_ratio = max(corpus_stats.mean_length / lengths.mean(), MIN_NORM_RATIO)
        self._max_impacts = impact_bound(
            blocks.values["max_impact"], norm_ratio
        ).astype(np.int64)
        self._packed = RaggedArray.of_lengths(
            RaggedArray.of_bytes(posting_lists["postings"]).values,
            blocks.values["size"],
        )

    def blocks_within(self, list_ids: np.ndarray, window: range) -> RaggedArray:
        """Return, for each given posting list, the blocks that may contain documents in `window`."""
        first, last = (
            np.searchsorted(self._ends, (list_ids << 32) | endpoint)
            for endpoint in (window[0], window[-1])
        )
        counts = np.minimum(last + 1, self._list_bounds[list_ids + 1]) - first
        return RaggedArray.of_lengths(concat_ranges(first, counts), counts)

    def blocks_of(
        self, list_id: int, local_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the block of a posting list that would contain each document, and an upper bound on its impact."""
        first = self._list_bounds[list_id]
        stop = self._list_bounds[list_id + 1]
        block_ids = first + self._lasts[first : stop - 1].searchsorted(local_ids)
        return block_ids, self._max_impacts[block_ids] * (
            local_ids <= self._lasts[stop - 1]
        )

    def decode(self, block_ids: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
        """Return the local document ids in each block, and a flat array of their impacts."""
        decoded = _from_varints(self._packed.take(block_ids))
        deltas = RaggedArray(decoded.values[0::2], decoded.bounds // 2)
        prefix_sums = np.cumsum(deltas.values)
        starts = deltas.bounds[:-1]
        local_ids = prefix_sums - np.repeat(
            prefix_sums[starts] - deltas.values[starts], deltas.lengths
        )
        return RaggedArray(local_ids, deltas.bounds), bm25_impact(
            decoded.values[1::2], self._norms[local_ids]
        )


def _count_term_frequencies(
    term_ids: np.ndarray, lengths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term id, local document id and frequency of each posting, sorted by term and document."""
    term_doc_keys = term_ids.astype(np.int64) << 32
    term_doc_keys |= np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    term_doc_keys.sort()
    starts = np.flatnonzero(run_starts(term_doc_keys))
    distinct = term_doc_keys[starts]
    return (
        (distinct >> 32).astype(np.int32),
        distinct.astype(np.int32),
        np.diff(starts, append=len(term_doc_keys)),
    )


def _packed(
    term_ids: np.ndarray,
    local_ids: np.ndarray,
    frequencies: np.ndarray,
    impacts: np.ndarray,
) -> dict:
    postings = RaggedArray.of_lengths(local_ids, np.bincount(term_ids))
    block_counts = -(-postings.lengths // BLOCK_POSTINGS)
    starts = np.repeat(
        postings.bounds[:-1], block_counts
    ) + BLOCK_POSTINGS * concat_ranges(0, block_counts)
    delta_tf_pairs = np.empty((len(local_ids), 2), np.uint32)
    delta_tf_pairs[1:, 0], delta_tf_pairs[:, 1] = np.diff(local_ids), frequencies
    delta_tf_pairs[starts, 0] = local_ids[starts]
    encoded = _to_varints(delta_tf_pairs.reshape(-1))

    blocks = RaggedArray.of_lengths(np.empty(len(starts), BLOCK_DTYPE), block_counts)
    block_bounds = np.append(starts, len(local_ids))
    blocks.values["last"] = local_ids[block_bounds[1:] - 1]
    blocks.values["size"] = np.diff(encoded.bounds[2 * block_bounds])
    blocks.values["max_impact"] = np.maximum.reduceat(impacts, starts)
    return {
        "df": postings.lengths.astype(np.int32),
        "max_impact": np.maximum.reduceat(
            blocks.values["max_impact"], blocks.bounds[:-1]
        ),
        "blocks": blocks.to_binary(),
        "postings": RaggedArray(
            encoded.values, encoded.bounds[2 * postings.bounds]
        ).to_binary(),
    }


def _to_varints(numbers: np.ndarray) -> RaggedArray:
    """Encode integers as big-endian base-128 varints. Every byte but a number's last has the continuation bit set."""
    sizes = np.ones(len(numbers), np.uint8)
    for bits in range(7, 32, 7):
        sizes += numbers >= 1 << bits
    encoded = RaggedArray.of_lengths(np.empty(sizes.sum(), np.uint8), sizes)
    encoded.values[encoded.bounds[1:] - 1] = numbers & 127
    for digit in range(1, sizes.max()):
        pending = np.flatnonzero(sizes > digit)
        encoded.values[encoded.bounds[pending + 1] - 1 - digit] = (
            numbers[pending] >> 7 * digit
        ) & 127 | 128
    return encoded


def _from_varints(encoded: RaggedArray) -> RaggedArray:
    ends = np.flatnonzero(encoded.values < 128)
    numbers = encoded.values[ends].astype(np.int64)
    pending = np.flatnonzero(encoded.values[ends - 1] >= 128)
    digit = 1
    while len(pending):
        numbers[pending] |= (
            encoded.values[ends[pending] - digit].astype(np.int64) & 127
        ) << 7 * digit
        digit += 1
        pending = pending[encoded.values[ends[pending] - digit] >= 128]
    return RaggedArray(numbers, ends.searchsorted(encoded.bounds))
