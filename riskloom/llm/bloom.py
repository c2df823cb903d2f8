"""A blocked Bloom filter of 64-bit hashes, built with Spark and probed with NumPy.

All bits for a hash are in one word, so a probe costs one memory access (Putze et al., "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007). The high 32 bits of the hash select the word, and the low 32 the bits within it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BIT_SHIFTS = (0, 6, 12, 18, 24)
# A filter of this size fits in the CPU cache, so a smaller one would be no faster.
MIN_WORDS = 1 << 15


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as a broadcast array of 64-bit words, whose length is a power of two."""

    words: Broadcast[np.ndarray]

    @classmethod
    def of(cls, hashes: DataFrame, max_bytes: int) -> BloomFilter:
        """Build a filter from a single column of uniformly distributed bigint hashes.

        Allocates at least four bytes per hash, up to a total of `max_bytes`.
        """
        target_words = max(hashes.count(), MIN_WORDS)
        num_words = 1 << max(min(target_words, max_bytes // 8), 1).bit_length() - 1
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in BIT_SHIFTS
        )
        word_index = F.expr(f"shiftrightunsigned(hash, 32) & {num_words - 1} AS place")
        nonzero_words = (
            hashes.toDF("hash")
            .groupBy(word_index)
            .agg(F.expr(f"bit_or({bitmask_sql}) AS word"))
            .toArrow()
        )
        words = np.zeros(num_words, np.uint64)
        words[nonzero_words["place"].to_numpy()] = (
            nonzero_words["word"].to_numpy().view(np.uint64)
        )
        return cls(hashes.sparkSession.sparkContext.broadcast(words))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible, but false negatives are not."""
        words = self.words.value
        probed_words = words.take((hashes >> 32).view(np.int64) & (len(words) - 1))
        all_bits_set = np.ones(len(hashes), np.uint64)
        for shift in BIT_SHIFTS:
            all_bits_set &= probed_words >> (hashes >> shift & 63)
        return all_bits_set.astype(bool)
