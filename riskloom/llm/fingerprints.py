"""Similarity digests from statistically improbable features (Roussev, "Data fingerprinting with similarity digests").

Each 64-byte window of a text is ranked by the rarity of its entropy class. A window is selected as a feature if it is
the rarest in enough of the surrounding neighbourhoods, so edits elsewhere in the text do not affect its selection.
Features are inserted into a chain of small Bloom filters, and two chains are compared by how many more bits they
share than expected by chance.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    RaggedArray,
    hash_spans,
    mix64,
    concat_ranges,
    run_starts,
    sliding_min,
)
from riskloom.llm.corpus import map_texts, text_or_empty, text_slices
from riskloom.session import with_arrow_batch_limit

# Digest parameters from the paper.
WINDOW = 64
ENTROPY_CLASSES = 1001
MIN_POPULARITY = 16
FILTER_BYTES = 256
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5
CHANCE_MARGIN = 0.3

FILTER_BITS = 8 * FILTER_BYTES
# Increase in sum(c log c) when a byte's count in a window goes from c to c + 1, in units of 1/1024 of an entropy class.
_COUNTS = np.arange(WINDOW + 1)
_C_LOG_C = _COUNTS * np.log2(np.maximum(_COUNTS, 1))
ENTROPY_STEPS = np.diff(
    np.rint(_C_LOG_C / _C_LOG_C[-1] * (ENTROPY_CLASSES - 1) * 1024)
).astype(np.int32)


def rank_entropy_classes(docs: DataFrame) -> np.ndarray:
    """Rank entropy classes by frequency across all windows in `docs`. Rank 0 is the rarest; higher entropy breaks ties.

    Fingerprints are comparable only if computed with the same ranks, so store the ranks alongside them.
    """

    def count_classes(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = np.bincount(_entropy_classes(RaggedArray.of_bytes(batch["text"])))[
            :ENTROPY_CLASSES
        ]
        return pa.record_batch(
            {"entropy": np.flatnonzero(counts), "windows": counts[counts > 0]}
        )

    partial_counts = map_texts(
        docs.select(text_or_empty().alias("text")),
        count_classes,
        "entropy bigint, windows bigint",
    )
    totals = dict(partial_counts.groupBy("entropy").sum("windows").collect())
    return np.argsort(
        sorted(
            range(ENTROPY_CLASSES),
            key=lambda entropy: (totals.get(entropy, 0), -entropy),
        )
    )


def add_fingerprints(
    df: DataFrame,
    entropy_ranks: np.ndarray,
    text_column: str = "text",
    others: Sequence[str] = (),
) -> DataFrame:
    """Add or replace `fingerprint`, the base64 digest of `text_column`, for all rows, including those without an id.

    For each text column in `others`, also add `<other>_fingerprint` and `near_<other>`, its `fingerprint_similarity`
    to `text_column`. Identical texts have identical fingerprints. A null or empty text yields '', and a text shorter
    than one window is treated as a single feature. Fingerprint size grows at about 4% of the text size.
    """
    field_names = [
        "fingerprint",
        *(f"{other}_fingerprint" for other in others),
        *(f"near_{other}" for other in others),
    ]
    field_types = ["string"] * (len(others) + 1) + ["double"] * len(others)

    @F.arrow_udf(
        ", ".join(
            f"`{name}` {field_type}"
            for name, field_type in zip(field_names, field_types)
        )
    )
    def compute_fingerprints(*columns: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays(columns).dictionary_encode()
        dictionary_digests = [
            digest
            for row_slice in text_slices(encoded.dictionary)
            for digest in _compute_digests(encoded.dictionary[row_slice], entropy_ranks)
        ]
        indices_by_column = encoded.indices.to_numpy().reshape(len(columns), -1)
        text_digests, *other_digests = (
            [dictionary_digests[index] for index in indices]
            for indices in indices_by_column
        )
        fingerprints = [
            pa.array(map(base64.b64encode, digests), pa.string())
            for digests in (text_digests, *other_digests)
        ]
        similarities = [
            pa.array(map(_compare_digests, text_digests, digests), pa.float64())
            for digests in other_digests
        ]
        return pa.StructArray.from_arrays(fingerprints + similarities, field_names)

    results = compute_fingerprints(*map(text_or_empty, (text_column, *others)))
    return with_arrow_batch_limit(df).withColumns(
        {name: results[name] for name in field_names}
    )


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the containment of the smaller fingerprint in the larger, from 0 to 1.

    Identical fingerprints score 1, and null is treated as ''.
    """

    @F.arrow_udf("double")
    def compare(*columns: pa.Array) -> pa.Array:
        digests = (
            [base64.b64decode(fingerprint or "") for fingerprint in column.to_pylist()]
            for column in columns
        )
        return pa.array(map(_compare_digests, *digests), pa.float64())

    return compare(first, second)


def _entropy_classes(texts: RaggedArray) -> np.ndarray:
    """Return the entropy class of the window starting at each byte, or `ENTROPY_CLASSES` if it overruns its text."""
    content = texts.values
    equal_ahead, equal_behind = np.zeros((2, len(content)), np.uint8)
    for distance in range(1, WINDOW):
        equal = (content[distance:] == content[:-distance]).view(np.uint8)
        equal_ahead[:-distance] += equal
        equal_behind[distance:] += equal
    deltas = ENTROPY_STEPS.take(equal_behind)
    deltas[WINDOW:] -= ENTROPY_STEPS.take(equal_ahead[:-WINDOW])

    classes = np.empty(len(content), np.int32)
    classes[: 1 - WINDOW] = (
        ENTROPY_CLASSES - 1 - (np.cumsum(deltas, dtype=np.int32)[WINDOW - 1 :] >> 10)
    )
    tail_lengths = np.minimum(texts.lengths, WINDOW - 1)
    classes[concat_ranges(texts.bounds[1:] - tail_lengths, tail_lengths)] = (
        ENTROPY_CLASSES
    )
    return classes


def _extract_features(texts: RaggedArray, entropy_ranks: np.ndarray) -> RaggedArray:
    """Return the distinct feature hashes of each text, in order of first occurrence."""
    unranked = ENTROPY_CLASSES << 32
    # Each text's unranked tail spans a neighbourhood, so feature selection is independent of adjacent texts.
    rank_keys = np.append(entropy_ranks.astype(np.int64) << 32, unranked).take(
        _entropy_classes(texts)
    )
    rank_keys += np.arange(len(rank_keys))
    local_minima = sliding_min(
        np.concatenate([np.full(WINDOW - 1, unranked), rank_keys]), WINDOW
    )
    run_offsets = np.flatnonzero(run_starts(local_minima))
    selected_keys = local_minima[
        run_offsets[np.diff(run_offsets, append=len(local_minima)) >= MIN_POPULARITY]
    ]

    short_text_starts = texts.bounds[:-1][
        (texts.lengths > 0) & (texts.lengths < WINDOW)
    ]
    starts = np.sort(
        np.concatenate(
            [selected_keys[selected_keys < unranked] & 0xFFFFFFFF, short_text_starts]
        )
    )
    bounds = np.searchsorted(starts, texts.bounds)
    row_indices = RaggedArray(starts, bounds).rows
    hashes = mix64(
        hash_spans(texts.values, starts, np.minimum(texts.lengths[row_indices], WINDOW))
    )
    is_first = np.zeros(len(hashes), bool)
    is_first[
        np.unique(hashes + row_indices.astype(np.uint64), return_index=True)[1]
    ] = True
    return RaggedArray(hashes, bounds).where(is_first)


def _compute_digests(texts: pa.Array, entropy_ranks: np.ndarray) -> list[bytes]:
    features = _extract_features(RaggedArray.of_bytes(texts), entropy_ranks)
    filter_counts = -(-features.lengths // FEATURES_PER_FILTER)
    filter_offsets = np.cumsum(filter_counts) - filter_counts
    filter_indices = (
        filter_offsets[features.rows]
        + concat_ranges(0, features.lengths) // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_counts.sum(), FILTER_BITS), bool)
    for hash_index in range(BITS_PER_FEATURE):
        bits[
            filter_indices,
            features.values
            // np.uint64(FILTER_BITS**hash_index)
            % np.uint64(FILTER_BITS),
        ] = True
    return (
        RaggedArray.of_lengths(np.packbits(bits), filter_counts * FILTER_BYTES)
        .to_binary()
        .to_pylist()
    )


def _compare_digests(first: bytes, second: bytes) -> float:
    """Score each filter in the smaller digest by its best overlap in the larger; return the mean weighted by set bits."""
    if first == second or not first or not second:
        return float(first == second)
    (total_set_bits, smaller), (_, larger) = sorted(
        map(_parse_filters, (first, second))
    )
    return (
        sum(
            bloom_filter[1]
            * max(_normalised_overlap(*bloom_filter, *other) for other in larger)
            for bloom_filter in smaller
        )
        / total_set_bits
    )


def _parse_filters(chain: bytes) -> tuple[int, list[tuple[int, int]]]:
    """Parse a Bloom filter chain into its total popcount and a (bitmask, popcount) pair per filter."""
    bitmasks = (
        int.from_bytes(chain[start : start + FILTER_BYTES])
        for start in range(0, len(chain), FILTER_BYTES)
    )
    filters = [(bits, bits.bit_count()) for bits in bitmasks]
    return sum(count for _, count in filters), filters


def _normalised_overlap(
    bits: int, count: int, other_bits: int, other_count: int
) -> float:
    """Normalise the shared bit count so that chance-level overlap is 0 and the maximum possible overlap is 1."""
    max_overlap = min(count, other_count)
    expected = count * other_count / FILTER_BITS
    cutoff = expected + max(
        CHANCE_MARGIN * (max_overlap - expected), 3 * math.sqrt(expected)
    )
    overlap = (bits & other_bits).bit_count()
    return (overlap - cutoff) / (max_overlap - cutoff) if overlap > cutoff else 0.0
