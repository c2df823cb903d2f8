"""Toxicity scoring by compression distance: compare how well two zstandard dictionaries compress text windows.

Abuse is often a word or two in a long, otherwise non-toxic text, so the windows are short: each word and its stems.
Each dictionary is trained on windows typical of its class. The toxic dictionary contains the windows that distinguish
toxic documents, and the ordinary (non-toxic) dictionary contains the most frequent windows in the other documents.

A word is a *hit* if one of its windows compresses better with the toxic dictionary than with the ordinary one, and its
compressed length is within a threshold. A text's *strength* is its hit count times its hit rate per word. The threshold
and the mapping from strength to score are calibrated on all labelled rows. Tokens too long to be a single word are
scanned with overlapping windows at every byte offset, and every few bytes count as one word.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    LOW_BYTE_MASKS,
    RaggedArray,
    Words,
    find_sorted,
    hash_spans,
    factorize,
    sliding_uint64,
    tokenize_unicode,
    concat_ranges,
    run_starts,
    shingles,
)
from riskloom.llm.corpus import (
    select_id_and_text,
    select_with_doc_id,
    map_texts,
    exclude_doc_ids,
)
from riskloom.operators.ordered import top_n_per_group
from riskloom.schemas import to_ddl
from riskloom.session import ARROW_BATCH_BYTES
from riskloom.storage.workspace import materialize

TOXICITY_THRESHOLD = 0.3

# Prefix lengths in bytes. Stems let a dictionary match word forms not seen in training.
STEM_LENGTHS = (4, 5, 6, 7, 8)
WINDOWS_PER_WORD = len(STEM_LENGTHS) + 1
WINDOW_CACHE_SIZE = 2_000_000
# zstandard stores very short inputs raw. Padding makes any window long enough to match and anchors word boundaries.
WINDOW_TEMPLATE = b"<([{%s}])>|#+="
# Minimum number of bytes the toxic dictionary must save over the ordinary one.
MARGIN = 2
# A window in the dictionary compresses to about 16 bytes regardless of its size; this length or more is a miss.
NO_HIT_LENGTH = 22
MAX_ENTRY_LENGTH = 64
# Longer tokens are treated as unspaced words of about UNSPACED_WORD_LENGTH bytes each.
MAX_WORD_LENGTH = 20
UNSPACED_WORD_LENGTH = 6
# Windows inside these tokens have no word boundary to confirm them, so they must compress as well as an exact match.
INNER_WINDOW_SIZES = np.arange(3, MAX_WORD_LENGTH + 1)
HELD_LENGTH = 16
# Training weights: the penalty in nats for a hit in a non-toxic document, and the decay factor per earlier hit.
FALSE_POSITIVE_COST = 3.0
REPEAT_HIT_WEIGHT = 0.85

FEATURE_COLUMNS = {"doc_id": "bigint", "words": "bigint", "hits": "array<int>"}
OCCURRENCE_COLUMNS = {
    "doc_id": "bigint",
    "toxic": "boolean",
    "word": "bigint",
    "uses": "bigint",
    "window": "bigint",
}


@dataclass(frozen=True)
class Dictionaries:
    """The raw content of the two zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes


@dataclass(frozen=True)
class Calibration:
    """The maximum compressed length of a hit, the no-hit score, and the score per strength from `least_strength` up."""

    max_length: int
    base_score: float
    least_strength: int
    scores: tuple[float, ...]

    def score(self) -> Column:
        """Score a row from `compute_hit_features`, clamping its strength to the range seen in the labelled data."""
        hits = F.get("hits", self.max_length)
        index = F.least(
            F.greatest(_hit_strength(hits) - self.least_strength, F.lit(0)),
            F.lit(len(self.scores) - 1),
        )
        return F.when(hits > 0, F.get(F.lit(list(self.scores)), index)).otherwise(
            self.base_score
        )


def score_toxicity(docs: DataFrame, labels: DataFrame, **training_options) -> DataFrame:
    """Return each `doc_id`'s toxicity probability (`score`) and `predicted`, which is 1 at or above `TOXICITY_THRESHOLD`.

    `labels` has `doc_id` and `toxic` (0 or 1) for the training documents. Null labels are ignored, and conflicting
    labels resolve to toxic. Scores depend only on the text. Null or empty text gets the no-hit score, and all scores
    are 0 if there are no labels. Rows with the same `doc_id` get their maximum score. Null `doc_id`s are dropped.
    """
    labels = select_with_doc_id(
        labels.where(F.isnotnull("toxic")),
        (F.col("toxic").cast("int") > 0).alias("toxic"),
    )
    labels = materialize(labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    features_df = materialize(
        compute_hit_features(docs, train_dictionaries(docs, labels, **training_options))
    )
    score = calibrate(features_df.join(labels, "doc_id")).score()
    scores_df = features_df.groupBy("doc_id").agg(F.max(score).alias("score"))
    return scores_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, **training_options) -> DataFrame:
    """Drop the rows of `docs` whose `doc_id` is predicted to be toxic by `score_toxicity`."""
    return exclude_doc_ids(
        docs, score_toxicity(docs, labels, **training_options).where("predicted = 1")
    )


def train_dictionaries(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    dictionary_windows: int = 4_000,
) -> Dictionaries:
    """Train both dictionaries on up to `sample_rows` documents with a boolean `toxic` label.

    Each dictionary contains at most `dictionary_windows` windows.
    """
    sample_labels_df = (
        labels.select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_rows)
    )
    sample_df = materialize(
        _drop_near_duplicates(
            select_id_and_text(docs).join(F.broadcast(sample_labels_df), "doc_id")
        )
    )
    counts_df = materialize(_window_counts(sample_df).where("toxic + ordinary > 1"))

    ordinary = _top_windows(
        counts_df.where("toxic < ordinary"), F.col("ordinary"), dictionary_windows
    )
    candidates_df = counts_df.where("toxic >= greatest(ordinary, 2)")
    candidates = _top_windows(
        candidates_df, F.expr("toxic - ordinary"), 5 * dictionary_windows
    )
    # Correct for multiple comparisons: no window is expected to reach this gain by chance alone.
    min_gain = math.log(counts_df.count() + 1)
    toxic = _select_covering_windows(
        sample_df,
        sorted(candidates, key=len, reverse=True),
        min_gain,
        dictionary_windows,
    )
    # Put the best windows last, because matches near the end of a dictionary are cheaper to encode.
    return Dictionaries(
        *(
            b"".join(WINDOW_TEMPLATE % window for window in reversed(ranked))
            for ranked in (toxic, ordinary)
        )
    )


def compute_hit_features(docs: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Return each row's `doc_id`, word count (`words`) and hit counts indexed by length threshold from 0 (`hits`)."""
    compressor = _WindowCompressor(dictionaries)

    def compute_batch_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = tokenize_unicode(batch["text"])
        words, *spans = _window_spans(tokens)
        lengths = (
            compressor.winning_lengths(*spans)
            .reshape(WINDOWS_PER_WORD, -1)
            .min(axis=0)[words.values]
        )
        unspaced = _score_unspaced_words(tokens, compressor)
        histogram = 0
        for matches in (
            arr.where(arr.values < NO_HIT_LENGTH)
            for arr in (RaggedArray(lengths, words.bounds), unspaced)
        ):
            histogram += np.bincount(
                matches.rows * NO_HIT_LENGTH + matches.values,
                minlength=batch.num_rows * NO_HIT_LENGTH,
            )
        hits = pa.FixedSizeListArray.from_arrays(
            histogram.reshape(-1, NO_HIT_LENGTH).cumsum(axis=1).ravel(), NO_HIT_LENGTH
        )
        word_counts = words.lengths + unspaced.lengths
        return pa.record_batch(
            [batch["doc_id"], word_counts, hits.cast(pa.list_(pa.int32()))],
            list(FEATURE_COLUMNS),
        )

    return map_texts(
        select_id_and_text(docs),
        compute_batch_features,
        to_ddl(FEATURE_COLUMNS),
        ARROW_BATCH_BYTES,
    )


def calibrate(labelled_df: DataFrame) -> Calibration:
    """Select the length threshold with the best F1 score and fit the toxic rate for each strength.

    `labelled_df` has the output columns of `compute_hit_features` and a boolean `toxic` label.
    """
    exploded_df = labelled_df.select(
        "toxic", "words", F.posexplode("hits").alias("max_length", "hits")
    )
    # Strengths are bucketed on a log scale, so the result stays small regardless of corpus size.
    buckets = exploded_df.groupBy(
        "max_length", _hit_strength(F.col("hits")).alias("strength")
    ).agg(F.count_if("toxic").alias("toxic"), F.count("*").alias("rows"))
    buckets = (
        buckets.toArrow()
        .to_pandas()
        .sort_values("strength", ascending=False, na_position="last")
    )
    if buckets.empty:
        return Calibration(0, 0.0, 0, (0.0,))

    def compute_best_f1(stats: pd.DataFrame) -> float:
        f1_scores = 2 * stats.toxic.cumsum() / (stats.rows.cumsum() + stats.toxic.sum())
        return max(f1_scores[stats.strength.notna()], default=0)

    max_length, stats = max(
        buckets.groupby("max_length"), key=lambda group: compute_best_f1(group[1])
    )
    stats = stats[::-1].assign(
        score=lambda pdf: _isotonic_regression(pdf.toxic, pdf.rows)
    )
    base_score = float(stats.score[stats.strength.isna()].sum())
    hit_stats = stats.dropna()
    if hit_stats.empty:
        return Calibration(max_length, base_score, 0, (base_score,))
    strengths = np.arange(hit_stats.strength.min(), hit_stats.strength.max() + 1)
    scores = np.interp(strengths, hit_stats.strength, hit_stats.score)
    return Calibration(
        max_length, base_score, int(strengths[0]), tuple(scores.tolist())
    )


def _hit_strength(hits: Column) -> Column:
    """Return the log2 bucket of `hits**2 / words`, or null if there are no hits."""
    return F.floor(F.log2(F.try_divide(F.pow(hits, 2), F.col("words")))).cast("int")


def _isotonic_regression(
    toxic_counts: Iterable[int], row_counts: Iterable[int]
) -> list[float]:
    """Fit non-decreasing toxic rates with the pool adjacent violators algorithm."""
    pools = []
    for pool in zip(toxic_counts, row_counts, repeat(1)):
        while pools and pools[-1][0] / pools[-1][1] > pool[0] / pool[1]:
            pool = tuple(map(sum, zip(pool, pools.pop())))
        pools.append(pool)
    return [
        positives / total
        for positives, total, pool_size in pools
        for _ in range(pool_size)
    ]


class _WindowCompressor:
    """Compresses windows with both dictionaries. Most recur across batches, so each task caches results by hash."""

    def __init__(self, dictionaries: Dictionaries):
        self.dictionaries = dictionaries
        self.hashes = np.empty(0, np.uint64)
        self.lengths = np.empty(0, np.uint8)

    def winning_lengths(
        self, content: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return compressed lengths where the toxic dictionary saves at least `MARGIN` bytes, else `NO_HIT_LENGTH`."""
        hashes, codes = factorize(hash_spans(content, starts, sizes))
        cache_idx, is_cached = find_sorted(self.hashes, hashes)
        span_idx = np.empty(len(hashes), np.int64)
        lengths = np.empty(len(hashes), np.uint8)
        span_idx[codes] = np.arange(len(codes))
        lengths[is_cached] = self.lengths[cache_idx[is_cached]]
        lengths[~is_cached] = self.pack(
            _slice_bytes(
                content, starts[span_idx[~is_cached]], sizes[span_idx[~is_cached]]
            )
        )
        if len(self.hashes) < WINDOW_CACHE_SIZE:
            self.hashes = np.insert(
                self.hashes, cache_idx[~is_cached], hashes[~is_cached]
            )
            self.lengths = np.insert(
                self.lengths, cache_idx[~is_cached], lengths[~is_cached]
            )
        return lengths[codes]

    def pack(self, windows: pa.Array) -> np.ndarray:
        """Compute the same lengths as `winning_lengths` for distinct windows, bypassing the cache."""
        padded = [
            WINDOW_TEMPLATE % window
            for window in windows.to_numpy(zero_copy_only=False)
        ]
        toxic_lengths = np.minimum(
            _compressed_lengths(padded, self.dictionaries.toxic), NO_HIT_LENGTH
        )
        candidate_idx = np.flatnonzero(toxic_lengths < NO_HIT_LENGTH)
        ordinary_lengths = _compressed_lengths(
            [padded[i] for i in candidate_idx], self.dictionaries.ordinary
        )
        toxic_lengths[
            candidate_idx[ordinary_lengths - toxic_lengths[candidate_idx] < MARGIN]
        ] = NO_HIT_LENGTH
        return toxic_lengths


def _score_unspaced_words(tokens: Words, compressor: _WindowCompressor) -> RaggedArray:
    """Split overlong tokens into chunks and return, per text, the minimum compressed length of hits starting in each."""
    chunk_counts = np.where(
        tokens.lengths > MAX_WORD_LENGTH, -(-tokens.lengths // UNSPACED_WORD_LENGTH), 0
    )
    chunks = RaggedArray.of_lengths(
        np.full(chunk_counts.sum(), NO_HIT_LENGTH, np.uint8), chunk_counts
    )
    long_idx = np.flatnonzero(chunk_counts)
    token_idx = np.repeat(long_idx, tokens.lengths[long_idx] - 1)
    offsets = concat_ranges(1, tokens.lengths[long_idx] - 1)

    # A window can only be in the dictionary if its three-byte prefix is, so skip compressing the rest.
    trigrams = (
        sliding_uint64(np.frombuffer(compressor.dictionaries.toxic, np.uint8))
        & LOW_BYTE_MASKS[3]
    )
    is_candidate = np.isin(
        sliding_uint64(tokens.content)[tokens.starts.values[token_idx] + offsets]
        & LOW_BYTE_MASKS[3],
        trigrams,
    )
    token_idx = token_idx[is_candidate]
    offsets = offsets[is_candidate]
    for size in INNER_WINDOW_SIZES if len(token_idx) else ():
        sizes = np.minimum(tokens.lengths[token_idx] - offsets, size)
        windows = _slice_bytes(
            tokens.content, tokens.starts.values[token_idx] + offsets, sizes
        ).dictionary_encode()
        lengths = compressor.pack(windows.dictionary)[
            windows.indices.to_numpy()
        ].astype(np.uint8)
        is_hit = lengths <= HELD_LENGTH
        np.minimum.at(
            chunks.values,
            chunks.bounds[token_idx[is_hit]] + offsets[is_hit] // UNSPACED_WORD_LENGTH,
            lengths[is_hit],
        )
    return RaggedArray(chunks.values, chunks.bounds[tokens.starts.bounds])


def _window_spans(
    words: Words,
) -> tuple[RaggedArray, np.ndarray, np.ndarray, np.ndarray]:
    """Return word IDs per text, the byte buffer, and the starts and sizes of each distinct word's windows.

    Spans are grouped by window type: whole words first, then each stem length.
    """
    word_ids = pa.array(words.hashes().values).dictionary_encode().indices.to_numpy()
    first_idx = np.flatnonzero(run_starts(np.maximum.accumulate(word_ids)))
    starts = np.tile(words.starts.values[first_idx], WINDOWS_PER_WORD)
    word_lengths = words.lengths[first_idx]
    sizes = np.concatenate(
        [
            word_lengths,
            *(np.minimum(word_lengths, stem_length) for stem_length in STEM_LENGTHS),
        ]
    )
    return RaggedArray(word_ids, words.starts.bounds), words.content, starts, sizes


def _extract_windows(texts: pa.Array) -> tuple[RaggedArray, np.ndarray, pa.Array]:
    """Return word IDs per text, window IDs indexed by (window type, word ID), and the distinct windows."""
    words, *spans = _window_spans(tokenize_unicode(texts))
    windows = _slice_bytes(*spans).dictionary_encode()
    return (
        words,
        windows.indices.to_numpy().reshape(WINDOWS_PER_WORD, -1),
        windows.dictionary,
    )


def _slice_bytes(
    content: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    return RaggedArray.of_lengths(
        content[concat_ranges(starts, sizes)], sizes
    ).to_binary()


def _compressed_lengths(windows: list[bytes], dict_bytes: bytes) -> np.ndarray:
    # Faster strategies take the first match they find, which masks the length differences being measured.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_BTLAZY2,
        window_log=20,
        hash_log=17,
        chain_log=19,
        search_log=8,
        min_match=6,
    )
    dictionary = zstandard.ZstdCompressionDict(
        WINDOW_TEMPLATE % b"" + dict_bytes, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    )
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int32, len(windows)
    )


def _drop_near_duplicates(sample_df: DataFrame) -> DataFrame:
    """Keep one document per label and MinHash, so that rare words in heavily duplicated text do not look predictive."""

    def add_minhash(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes = shingles(tokenize_unicode(batch["text"]).hashes(), 5)
        min_hashes = np.full(batch.num_rows, np.iinfo(np.int64).max)
        np.minimum.at(min_hashes, hashes.rows, hashes.values.view(np.int64))
        return batch.append_column("least", pa.array(min_hashes))

    hashed_df = map_texts(
        sample_df,
        add_minhash,
        "doc_id bigint, text string, toxic boolean, least bigint",
    )
    return top_n_per_group(
        hashed_df, ["least", "toxic"], ["doc_id", "text"], 1, "copy"
    ).select(sample_df.columns)


def _window_counts(sample_df: DataFrame) -> DataFrame:
    """Count the `toxic` and `ordinary` documents that contain each `window`."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, word_windows, windows = _extract_windows(batch["text"])
        pairs = np.sort(
            (word_windows[:, words.values].astype(np.int64) << 32 | words.rows).ravel()
        )
        window_ids, rows = np.divmod(pairs[run_starts(pairs)], 1 << 32)
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
        toxic, ordinary = (
            np.bincount(window_ids[mask], minlength=len(windows))
            for mask in (is_toxic, ~is_toxic)
        )
        return pa.record_batch(
            {"window": windows, "toxic": toxic, "ordinary": ordinary}
        )

    counts_df = map_texts(
        sample_df,
        count_batch,
        "window binary, toxic bigint, ordinary bigint",
        ARROW_BATCH_BYTES,
    )
    return counts_df.groupBy("window").agg(
        F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")
    )


def _select_covering_windows(
    sample_df: DataFrame, candidates: list[bytes], min_gain: float, limit: int
) -> list[bytes]:
    """Greedily select the candidates that best cover the toxic documents, breaking ties by candidate order.

    A document's first hit gains weight as fewer documents remain uncovered, and further hits have diminishing returns.
    This excludes harmless words in toxic documents while still capturing abuse in underrepresented languages.
    """
    if not candidates:
        return []
    doc_ids, is_toxic, word_ids, term_freqs, window_ids = (
        col.to_numpy() for col in _occurrences(sample_df, candidates).columns
    )
    num_docs, num_toxic = sample_df.agg(F.count("*"), F.count_if("toxic")).first()
    _, first_idx, rows = np.unique(doc_ids, return_index=True, return_inverse=True)
    pairs, pair_ids = np.unique(window_ids << 32 | rows, return_inverse=True)
    pair_windows, pair_rows = np.divmod(pairs, 1 << 32)
    word_ids = rows << 32 | word_ids
    is_toxic = is_toxic[first_idx]

    selected, hits = [], np.zeros(len(first_idx))
    while len(selected) < limit:
        group_sizes = np.where(
            hits > 0, num_toxic, num_toxic - np.count_nonzero(hits[is_toxic])
        )
        weights = np.where(
            is_toxic,
            np.log(num_docs / np.maximum(group_sizes, 1)) * REPEAT_HIT_WEIGHT**hits,
            -FALSE_POSITIVE_COST,
        )
        tf_weights = 2 - 0.5 ** (np.bincount(pair_ids, term_freqs) - 1)
        gains = np.bincount(pair_windows, weights[pair_rows] * tf_weights).round(9)
        if gains.max() <= min_gain:
            break
        selected.append(candidates[gains.argmax()])
        is_covered = window_ids == gains.argmax()
        hits += np.bincount(rows[is_covered], term_freqs[is_covered], len(hits))
        term_freqs = np.where(np.isin(word_ids, word_ids[is_covered]), 0, term_freqs)
    return selected


def _occurrences(sample_df: DataFrame, candidates: list[bytes]) -> pa.Table:
    """Return one row per candidate window of each distinct word in each sampled document."""
    candidate_array = pa.array(candidates, pa.binary())

    def find_occurrences(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, word_windows, windows = _extract_windows(batch["text"])
        pairs, term_freqs = np.unique(
            words.rows << 32 | words.values, return_counts=True
        )
        rows, word_ids = np.divmod(pairs, 1 << 32)
        matches = (
            pc.index_in(windows, candidate_array)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)[word_windows[:, word_ids]]
        )
        type_idx, pair_idx = np.nonzero(matches >= 0)
        labels = batch.select(["doc_id", "toxic"]).take(rows[pair_idx]).columns
        return pa.record_batch(
            [
                *labels,
                word_ids[pair_idx],
                term_freqs[pair_idx],
                matches[type_idx, pair_idx],
            ],
            list(OCCURRENCE_COLUMNS),
        )

    return map_texts(sample_df, find_occurrences, to_ddl(OCCURRENCE_COLUMNS)).toArrow()


def _top_windows(counts_df: DataFrame, score: Column, limit: int) -> list[bytes]:
    top_rows = (
        counts_df.where(F.length("window") <= MAX_ENTRY_LENGTH)
        .orderBy(score.desc(), "window")
        .take(limit)
    )
    return [bytes(row.window) for row in top_rows]
