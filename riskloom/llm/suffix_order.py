"""Suffix array, longest common prefix (LCP) array and longest previous factor (LPF) array for one suffix bucket."""

from __future__ import annotations

import numpy as np

from riskloom.llm.arrays import sliding_uint64, stable_argsort

BYTE_THRESHOLDS = np.array([1 << 8 * count for count in range(8)], np.uint64)


def sort_suffixes(
    content: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes. Each must be at least `depth` bytes long.

    Returns the sort order and each suffix's LCP length with its predecessor, capped at `depth`. Ties are broken
    eight bytes at a time, and each pass only processes the suffixes that are still tied.
    """
    blocks = sliding_uint64(content, ">u8")
    order = np.arange(len(starts))
    lcp = np.full(len(starts), depth, np.int32)
    lcp[:1] = 0
    active_idx = np.arange(len(starts))
    for offset in range(0, depth, 8):
        matches_prev = lcp[active_idx] == depth
        is_tied = matches_prev | np.roll(matches_prev, -1)
        active_idx = active_idx[is_tied]
        matches_prev = matches_prev[is_tied]
        keys = blocks[starts[order[active_idx]] + offset].astype(np.uint64)
        if excess_bytes := max(0, offset + 8 - depth):
            keys &= ~(BYTE_THRESHOLDS[excess_bytes] - np.uint64(1))
        key_order = stable_argsort(keys)
        permutation = (
            key_order[stable_argsort(np.cumsum(~matches_prev)[key_order])]
            if offset
            else key_order
        )
        order[active_idx], keys = order[active_idx[permutation]], keys[permutation]
        mismatch_idx = np.flatnonzero(matches_prev[1:] & (keys[1:] != keys[:-1]))
        unmatched_bytes = np.searchsorted(
            BYTE_THRESHOLDS, keys[mismatch_idx] ^ keys[mismatch_idx + 1], "right"
        )
        lcp[active_idx[mismatch_idx + 1]] = offset + 8 - unmatched_bytes
    return order, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return, in suffix order, each suffix's longest match length at an earlier position, or 0 if below `min_length`.

    The longest match is with the previous or next smaller position in the suffix array (Crochemore and Ilie,
    "Computing longest previous factor in linear time and applications", 2008).
    """
    prev_lengths = _match_with_previous_smaller(positions, lcp, min_length)
    next_lengths = _match_with_previous_smaller(
        positions[::-1].copy(), np.roll(lcp[::-1], 1), min_length
    )
    return np.maximum(prev_lengths, next_lengths[::-1])


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Match each suffix to the previous smaller position by vectorised pointer jumping, tracking the minimum LCP."""
    pointers = np.arange(len(positions)) - 1
    match_lengths = np.where(lcp >= min_length, lcp, 0)
    active_idx = np.flatnonzero(match_lengths)
    while len(
        active_idx := active_idx[
            positions[pointers[active_idx]] >= positions[active_idx]
        ]
    ):
        skipped_idx = pointers[active_idx]
        match_lengths[active_idx] = np.minimum(
            match_lengths[active_idx], match_lengths[skipped_idx]
        )
        pointers[active_idx] = pointers[skipped_idx]
        active_idx = active_idx[match_lengths[active_idx] > 0]
    return match_lengths
