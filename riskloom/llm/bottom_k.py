"""Bottom-k sketches of shingle sets: minimum overlap bounds, and candidate filtering and linking within a tile."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from riskloom.llm.arrays import (
    RaggedArray,
    sorted_unique_per_row,
    find_sorted,
    concat_ranges,
    shingles,
    tokenize_on_whitespace,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose word shingles have a Jaccard similarity of at least `threshold`.

    A sketch holds a set's `sketch_size` smallest hashes. The sketch of a union is a sample without replacement, so
    Serfling's inequality bounds how far it can underestimate the similarity. All filters allow for that margin: the
    false negative probability per link is below `miss_rate`, and zero if the union fits in one sketch.
    """

    shingle_size: int = 5
    threshold: float = 0.75
    sketch_size: int = 256
    miss_rate: float = 1e-9

    def __post_init__(self):
        if not (
            self.shingle_size > 0
            and self.sketch_size > 0
            and 0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "sizes must be positive, 0 < threshold <= 1 and 0 < miss_rate < 1"
            )

    def sets(self, texts: pa.Array) -> RaggedArray:
        return sorted_unique_per_row(
            shingles(tokenize_on_whitespace(texts).hashes(), self.shingle_size)
        )

    def sketches(self, sets: RaggedArray) -> RaggedArray:
        lengths = np.minimum(sets.lengths, self.sketch_size)
        return RaggedArray.of_lengths(
            sets.values[concat_ranges(sets.bounds[:-1], lengths)], lengths
        )

    def shared_with_any(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum sketch overlap between a set of each size and any set linked to it."""
        return self._least_shared(self.threshold * sizes, sizes / self.threshold)

    def shared_by_pair(self, size_sums: np.ndarray) -> np.ndarray:
        """Return the minimum overlap of two linked sets within the sketch of their union."""
        max_union = size_sums / (1 + self.threshold)
        return self._least_shared(self.threshold * max_union, max_union)

    def reached(self, intersections: np.ndarray, unions: np.ndarray) -> np.ndarray:
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return intersections * ratio.denominator >= unions * ratio.numerator

    def _least_shared(
        self, min_intersection: np.ndarray, max_union: np.ndarray
    ) -> np.ndarray:
        unsampled_fraction = np.maximum(
            1 - (self.sketch_size - 1) / np.maximum(max_union, 1), 0
        )
        error = np.sqrt(
            -math.log(self.miss_rate) * unsampled_fraction / (2 * self.sketch_size)
        )
        min_overlap = np.minimum(
            min_intersection, self.sketch_size * (self.threshold - error)
        )
        return np.maximum(np.ceil(min_overlap - 1e-9), 1).astype(np.int64)


def link_tile(
    sets: RaggedArray,
    prefixes: RaggedArray,
    groups: np.ndarray,
    probe_order: np.ndarray,
    config: SimilarityConfig,
) -> np.ndarray:
    """Merge the `groups` of linked documents into connected components, and return each document's new group.

    `prefixes` holds each document's rarest sketch values. Documents probe for matches in `probe_order`, skipping
    candidates that are already in the same group.
    """
    sizes = sets.lengths
    sketches = config.sketches(sets)
    suffix_lengths = config.shared_with_any(sizes) - 1
    postings, doc_terms = _build_inverted_index(prefixes)

    groups = groups.copy()
    is_pending = np.ones(len(sizes), bool)
    for doc in probe_order:
        is_pending[doc] = False
        overlaps = np.bincount(
            postings.take(doc_terms.row(doc)).values, minlength=len(sizes)
        )
        candidates = np.flatnonzero(
            (overlaps > 0) & is_pending & (groups != groups[doc])
        )
        if not len(candidates):
            continue
        min_overlap = config.shared_by_pair(sizes[candidates] + sizes[doc])
        mask = (
            overlaps[candidates]
            + np.maximum(suffix_lengths[candidates], suffix_lengths[doc])
            >= min_overlap
        )
        mask &= config.reached(
            np.minimum(sizes[candidates], sizes[doc]),
            np.maximum(sizes[candidates], sizes[doc]),
        )
        candidates = candidates[mask]
        min_overlap = min_overlap[mask]
        candidates = candidates[
            _count_shared_in_union_sketch(
                sketches.row(doc), sketches.take(candidates), config.sketch_size
            )
            >= min_overlap
        ]

        candidate_sets = sets.take(candidates)
        intersections = candidate_sets.where(
            find_sorted(sets.row(doc), candidate_sets.values)[1]
        ).lengths
        matches = candidates[
            config.reached(
                intersections, sizes[candidates] + sizes[doc] - intersections
            )
        ]
        if len(matches):
            groups[np.isin(groups, groups[matches])] = groups[doc]
    return groups


def build_parity_bitmaps(sets: RaggedArray, config: SimilarityConfig) -> RaggedArray:
    """Encode each set as a bitmap in which a bit is set if an odd number of values map to it.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference (Sandes
    et al., "Bitmap Filter", 2020). Widths are a power of two of 64-bit words, and XORing a bitmap's halves gives the
    bitmap of half the width. A lower threshold allows more differences, so it needs more bits to keep them from
    cancelling out: two to four bits per value at 0.75.
    """
    bits_per_value = min(1.5 / config.threshold, 32)
    widths = 2 ** np.ceil(
        np.log2(np.maximum(sets.lengths * bits_per_value / 64, 1))
    ).astype(np.int64)
    starts, masks = (
        np.repeat(per_set, sets.lengths)
        for per_set in (64 * (np.cumsum(widths) - widths), 64 * widths - 1)
    )
    counts = np.bincount(
        starts + (sets.values.view(np.int64) & masks), minlength=64 * widths.sum()
    )
    return RaggedArray.of_lengths(np.packbits(counts & 1).view(np.uint64), widths)


def find_tile_candidates(
    sizes: np.ndarray,
    bitmaps: RaggedArray,
    prefixes: RaggedArray,
    groups: np.ndarray,
    is_probe: np.ndarray,
    config: SimilarityConfig,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield probe documents, each with its candidate matches among the indexed documents of other groups.

    Candidates must pass the prefix, size and bitmap filters (see `build_parity_bitmaps`). This step adds no false
    negatives.
    """
    widths = bitmaps.lengths
    for width in np.unique(widths):
        # Compare each pair at the bitmap width of its smaller set.
        docs = np.flatnonzero(
            (widths >= width) & config.reached(sizes[widths == width].max(), sizes)
        )
        unfolded = bitmaps.take(docs)
        folded = np.bitwise_xor.reduceat(
            unfolded.values.reshape(-1, width), unfolded.bounds[:-1] // width
        )
        doc_sizes = sizes[docs]
        doc_groups = groups[docs]
        has_width = widths[docs] == width
        is_indexed = ~is_probe[docs]
        indexed_docs = np.flatnonzero(is_indexed)
        postings, doc_terms = _build_inverted_index(prefixes.take(docs))
        postings = postings.where(is_indexed[postings.values])
        posting_counts = np.bincount(
            doc_terms.rows, postings.lengths[doc_terms.values], len(docs)
        )
        for probe in np.flatnonzero(~is_indexed & (posting_counts > 0)):
            # Scanning all indexed documents is faster than merging posting lists that cover most of them.
            candidates = (
                indexed_docs
                if posting_counts[probe] > len(indexed_docs)
                else np.unique(postings.take(doc_terms.row(probe)).values)
            )
            candidates = candidates[
                (doc_groups[candidates] != doc_groups[probe])
                & (has_width[candidates] | has_width[probe])
            ]
            hamming = np.bitwise_count(
                folded.take(candidates, axis=0) ^ folded[probe]
            ).sum(axis=1, dtype=np.int64)
            min_diffs = np.maximum(
                hamming, abs(doc_sizes[candidates] - doc_sizes[probe])
            )
            size_sums = doc_sizes[candidates] + doc_sizes[probe]
            if len(
                filtered := candidates[
                    config.reached(size_sums - min_diffs, size_sums + min_diffs)
                ]
            ):
                yield docs[probe], docs[filtered]


def _build_inverted_index(prefixes: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
    """Return the posting list of each term (distinct prefix value) and the term IDs of each document."""
    _, term_ids = np.unique(prefixes.values, return_inverse=True)
    return RaggedArray.of_lengths(
        prefixes.rows[np.argsort(term_ids)], np.bincount(term_ids)
    ), RaggedArray(term_ids, prefixes.bounds)


def _count_shared_in_union_sketch(
    sketch: np.ndarray, candidates: RaggedArray, sketch_size: int
) -> np.ndarray:
    """Count the values each candidate shares with `sketch` among the `sketch_size` smallest values of their union."""
    sketch_ranks, is_shared = find_sorted(sketch, candidates.values)
    rank_sums = RaggedArray(
        concat_ranges(0, candidates.lengths) + sketch_ranks, candidates.bounds
    ).where(is_shared)
    union_ranks = rank_sums.values - concat_ranges(0, rank_sums.lengths)
    return rank_sums.where(union_ranks < sketch_size).lengths
