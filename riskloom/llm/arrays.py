"""NumPy helpers for tokenizing a concatenated batch of texts and hashing its bytes, words and shingles to 64 bits."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

SPACE = ord(" ")
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """Variable-length rows stored in a flat array: row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> RaggedArray:
        """View the bytes of a string or binary column as `dtype`. The column must not contain nulls."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, content = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def take(self, indices: np.ndarray) -> RaggedArray:
        lengths = self.bounds[indices + 1] - self.bounds[indices]
        return RaggedArray.of_lengths(
            self.values[concat_ranges(self.bounds[indices], lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.bounds) - 1, buffers
        ).cast(pa.binary())


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    lengths = lengths.astype(np.int64, copy=False)
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_slices(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of equal values."""
    starts = np.flatnonzero(run_starts(values)).tolist()
    return list(map(slice, starts, [*starts[1:], len(values)]))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable `argsort` of non-negative 64-bit keys.

    NumPy's `sort` is many times faster than `argsort`, so each key (or radix digit, for wide keys) is packed with its
    index and sorted by value.
    """
    keys, index_bits = keys.view(np.uint64), len(keys).bit_length()
    order = indices = np.arange(len(keys))
    for shift in range(0, int(keys.max(initial=0)).bit_length(), 64 - index_bits):
        packed = (keys[order] >> shift if shift else keys) << index_bits
        packed |= indices.view(np.uint64)
        packed.sort()
        packed &= (1 << index_bits) - 1
        order = order[packed.view(np.int64)] if shift else packed.view(np.int64)
    return order


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and each key's index into them. Keys must be non-negative 64-bit integers."""
    order = stable_argsort(keys)
    sorted_keys = keys[order]
    codes = np.empty(len(keys), np.int64)
    is_new = run_starts(sorted_keys)
    codes[order] = np.cumsum(is_new) - 1
    return sorted_keys[is_new], codes


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `window_size` values."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64(content: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Read a 64-bit integer at every byte offset, zero-padding past the end."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    return np.ndarray(len(content) + 1, dtype, padded, strides=(1,))


def hash_spans(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    windows = sliding_uint64(content)
    hashes = (
        mix64(windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        chunk_counts = (lengths[long_spans] - 1) // 8
        offsets = 8 * concat_ranges(1, chunk_counts)
        span_ids = np.repeat(long_spans, chunk_counts)
        chunks = (
            windows[starts[span_ids] + offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        chunks = mix64(mix64(chunks) + offsets.astype(np.uint64))
        hashes[long_spans] += np.add.reduceat(
            chunks, np.cumsum(chunk_counts) - chunk_counts
        )
    return hashes


class Words(NamedTuple):
    """The words of each text, as spans of its case-folded bytes."""

    content: np.ndarray
    starts: RaggedArray
    lengths: np.ndarray

    def hashes(self) -> RaggedArray:
        return RaggedArray(
            hash_spans(self.content, self.starts.values, self.lengths),
            self.starts.bounds,
        )


def tokenize_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and lowercase A-Z."""
    return _tokenize(texts, string.whitespace)


def tokenize_on_ascii_separators(texts: pa.Array) -> Words:
    """Split texts on non-alphanumeric ASCII characters and lowercase A-Z. Non-ASCII characters are preserved."""
    return _tokenize(
        texts, "".join(char for char in map(chr, range(128)) if not char.isalnum())
    )


def tokenize_unicode(texts: pa.Array) -> Words:
    """Split texts into lowercase tokens of Unicode letters, marks and digits."""
    return tokenize_on_ascii_separators(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " ")
    )


def shingles(words: RaggedArray, size: int, whole_if_short: bool = True) -> RaggedArray:
    """Hash each shingle of `size` consecutive words, in order.

    A non-empty text with fewer words yields one shingle of all its words if `whole_if_short` is set, otherwise none.
    """
    word_counts = words.lengths
    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    starts = words.bounds[:-1] + size * np.arange(len(word_counts))
    padded = np.zeros(len(words.values) + size * (len(word_counts) + 1), np.uint64)
    padded[concat_ranges(starts, word_counts)] = words.values
    hashes = padded[:-size].copy()
    for shift in range(1, size):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[shift : shift - size]
    shingle_counts = np.maximum(
        word_counts - size + 1, np.minimum(word_counts, int(whole_if_short))
    )
    return RaggedArray.of_lengths(
        mix64(hashes[concat_ranges(starts, shingle_counts)]), shingle_counts
    )


def sorted_unique_per_row(rows: RaggedArray) -> RaggedArray:
    """Return each row's distinct values in ascending order."""
    sorted_rows = RaggedArray(rows.values.copy(), rows.bounds)
    for index in np.flatnonzero(rows.lengths > 1):
        sorted_rows.row(index).sort()
    is_first = run_starts(sorted_rows.values)
    is_first[rows.bounds[:-1][rows.lengths > 0]] = True
    return sorted_rows.where(is_first)


def find_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search `sorted_values`, returning each query's left insertion index and whether it was found."""
    indices = np.searchsorted(sorted_values, queries)
    found = (
        sorted_values.take(indices, mode="clip") == queries
        if len(sorted_values)
        else np.zeros(queries.shape, bool)
    )
    return indices, found


def _tokenize(texts: pa.Array, separators: str) -> Words:
    raw = RaggedArray.of_bytes(texts)
    translation_table = bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )
    content = np.frombuffer(raw.values.tobytes().translate(translation_table), np.uint8)
    in_token = content != SPACE
    continues_token = np.zeros(len(content) + 1, bool)
    continues_token[1:-1] = in_token[1:] & in_token[:-1]
    continues_token[raw.bounds] = False
    starts = np.flatnonzero(in_token & ~continues_token[:-1])
    ends = np.flatnonzero(in_token & ~continues_token[1:]) + 1
    return Words(
        content, RaggedArray(starts, np.searchsorted(starts, raw.bounds)), ends - starts
    )
