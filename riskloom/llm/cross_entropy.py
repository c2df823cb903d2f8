"""Score documents by cross-entropy difference between a target language model and a whole-corpus background model.

See Moore and Lewis, "Intelligent selection of language model training data", 2010.

The vocabulary and n-gram counts grow with the corpus, so they are never collected to the driver. Each bundle of
documents looks up token ids for only its own words, then global counts for only its own n-grams; see `parcels`.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import parcels
from riskloom.llm.arrays import (
    RaggedArray,
    find_sorted,
    factorize,
    tokenize_unicode,
    concat_ranges,
    run_slices,
)
from riskloom.llm.corpus import select_id_and_text, select_with_doc_id
from riskloom.operators.sizing import broadcast_if_few_rows
from riskloom.storage.workspace import materialize

BOUNDARY, UNKNOWN, FIRST_WORD = 1, 2, 3
# Sized so that the arrays for one slice of tokens fit in the CPU cache.
TOKENS_PER_SLICE = 16_384

WORD_DTYPE = np.dtype([("word", np.uint64)])
TOKEN_DTYPE = np.dtype([("token", np.uint64)])

LOSS_SCHEMA = "doc_id bigint, in_target boolean, n_tokens bigint, target_loss double, background_loss double"


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    order: int = 2,
    min_count: int = 2,
    prior: float = 5_000.0,
    bundle_bytes: int = parcels.BUNDLE_BYTES,
) -> DataFrame:
    """Return `in_target`, `n_tokens`, both models' losses in bits per token, and their difference `score` per `doc_id`.

    A lower score means the document is more similar to the target documents listed in `target_ids`.

    Tokens are lowercased words plus an end-of-document token. Both models share an uncapped vocabulary of the words
    that occur at least `min_count` times in the target, plus one out-of-vocabulary token.
    They use the same `order` and the same smoothing, which weights the next lower order as `prior` pseudo-counts.
    Background counts are scaled to the target total so that the models also match in size. Scoring is leave-one-out:
    a document's own counts are excluded from both models, so target membership gives it no advantage.

    A null or empty text has only the end-of-document token. With no target text, both models are uniform and all
    scores are 0. For duplicate `doc_id`s, the text that sorts first is used. Rows with a null `doc_id` are dropped.
    """
    if order < 1 or min_count < 1 or prior <= 0:
        raise ValueError("order, min_count and prior must be positive")
    target_flags = broadcast_if_few_rows(
        materialize(
            select_with_doc_id(target_ids, F.lit(True).alias("in_target")).distinct()
        )
    )
    texts = (
        select_id_and_text(docs)
        .join(target_flags, "doc_id", "left")
        .fillna({"in_target": False})
    )
    exchange = parcels.ShuffleExchange.for_bundles_of(
        texts, F.octet_length("text"), bundle_bytes
    )
    bundles = exchange.deal(texts)
    counter = parcels.DistributedCounter(exchange, ("background", "target"))

    vocabulary = _build_vocabulary(
        texts.where("in_target"), min_count, exchange.count, bundle_bytes
    )
    num_words, max_bucket_size = (
        vocabulary.groupBy("bucket").count().agg(F.sum("count"), F.max("count")).first()
    )
    vocab_size = (num_words or 0) + FIRST_WORD - 1
    token_limit = (max_bucket_size or 0) * exchange.count + FIRST_WORD

    def request_token_ids(key: tuple[pa.Scalar], bundle: pa.Table) -> pa.Table:
        words = pa.array(_hash_bundle_words(bundle)[1].values).unique().to_numpy()
        words = words[_get_shuffle_order(words, exchange.count)]
        return exchange.pack(
            key[0].as_py(),
            parcels.hash_to_bucket(words, exchange.count),
            words.view(WORD_DTYPE),
        )

    def look_up_token_ids(
        key: tuple[pa.Scalar], received: pa.Table, vocab_entries: pa.Table
    ) -> pa.Table:
        bucket, (senders, requests, _) = key[0].as_py(), exchange.unpack(
            received, WORD_DTYPE
        )
        positions, in_vocab = find_sorted(
            np.sort(vocab_entries["word"].to_numpy().view(np.uint64)), requests["word"]
        )
        # Assign token ids round-robin across buckets. Small ids pack far better than hashes.
        token_ids = np.where(
            in_vocab, positions * exchange.count + bucket + FIRST_WORD, UNKNOWN
        )
        return exchange.pack(
            bucket, senders, token_ids.astype(np.uint64).view(TOKEN_DTYPE)
        )

    def build_ngrams(bundle: pa.Table, received: pa.Table) -> NGrams:
        bundle_docs, words = _hash_bundle_words(bundle)
        encoded = pa.array(words.values).dictionary_encode()
        token_ids = np.empty(len(encoded.dictionary), np.uint64)
        token_ids[_get_shuffle_order(encoded.dictionary.to_numpy(), exchange.count)] = (
            exchange.unpack(received, TOKEN_DTYPE).records["token"]
        )
        return NGrams.of(
            bundle_docs,
            RaggedArray(token_ids[encoded.indices.to_numpy()], words.bounds),
            token_limit,
            order,
        )

    def count_ngrams(
        key: tuple[pa.Scalar], bundle: pa.Table, received: pa.Table
    ) -> pa.Table:
        ngrams = build_ngrams(bundle, received)
        background_counts = np.bincount(ngrams.numbers.ravel())
        target_counts = np.bincount(
            ngrams.numbers[:, ngrams.in_target].ravel(), minlength=len(ngrams.keys)
        )
        return counter.ask(
            key[0].as_py(),
            ngrams.keys,
            background=background_counts,
            target=target_counts,
        )

    def score_bundle(bundle: pa.Table, received: pa.Table) -> pa.Table:
        has_tokens = received["has_tokens"].to_numpy()
        ngrams = build_ngrams(bundle, received.filter(has_tokens))
        return ngrams.losses(
            counter.totals(received.filter(~has_tokens), ngrams.keys), vocab_size, prior
        )

    buckets = exchange.delivered(
        bundles.applyInArrow(request_token_ids, parcels.SHUFFLE_BLOCK_SCHEMA),
        WORD_DTYPE,
    )
    buckets = buckets.cogroup(
        parcels.group_by_index(vocabulary, "bucket", exchange.count)
    )
    tokens = buckets.applyInArrow(look_up_token_ids, parcels.SHUFFLE_BLOCK_SCHEMA)
    totals = counter.answers(
        bundles.cogroup(exchange.delivered(tokens, TOKEN_DTYPE)).applyInArrow(
            count_ngrams, parcels.SHUFFLE_BLOCK_SCHEMA
        )
    )
    responses = exchange.relayed(tokens, TOKEN_DTYPE).withColumn(
        "has_tokens", F.lit(True)
    )
    responses = responses.union(
        exchange.relayed(totals, counter.answer).withColumn("has_tokens", F.lit(False))
    )
    bundles_with_responses = bundles.cogroup(
        parcels.group_by_index(responses, "destination", exchange.count)
    )

    # Rebalance to avoid small files and tiny tasks: each bundle produces only a few kilobytes of scores.
    losses = bundles_with_responses.applyInArrow(score_bundle, LOSS_SCHEMA).hint(
        "rebalance"
    )
    return losses.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def _hash_bundle_words(bundle: pa.Table) -> tuple[pa.Table, RaggedArray]:
    """Return a bundle's deduplicated documents and their word hashes."""
    docs = parcels.deduplicate_bundle(bundle, "text")
    return docs, tokenize_unicode(docs["text"]).hashes()


def _get_shuffle_order(words: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return the order in which a bundle sends its distinct words and receives their token ids."""
    return np.lexsort((words, parcels.hash_to_bucket(words, num_buckets)))


def _build_vocabulary(
    target_docs: DataFrame, min_count: int, num_buckets: int, bundle_bytes: int
) -> DataFrame:
    """Return the `word` hash and assigned `bucket` of each word that occurs at least `min_count` times."""

    def count_words(bundle: pa.Table) -> pa.Table:
        words, frequencies = np.unique(
            _hash_bundle_words(bundle)[1].values, return_counts=True
        )
        bucket_ids = parcels.hash_to_bucket(words, num_buckets).astype(np.int32)
        return pa.table(
            {"word": words.view(np.int64), "bucket": bucket_ids, "uses": frequencies}
        )

    bundles = parcels.ShuffleExchange.for_bundles_of(
        target_docs, F.octet_length("text"), bundle_bytes
    ).deal(target_docs)
    counts = bundles.applyInArrow(count_words, "word bigint, bucket int, uses bigint")
    counts = counts.groupBy("word", "bucket").agg(F.sum("uses").alias("uses"))
    return materialize(counts.where(F.col("uses") >= min_count).drop("uses"))


class NGrams(NamedTuple):
    """The n-grams of a bundle. `keys[numbers[n, i]]` is the n-gram of length `n` (0 or more) ending at token `i`.

    Each document is padded with boundary tokens and treated as circular, so its first word also has a full context.
    """

    docs: pa.Table
    tokens: RaggedArray
    word_counts: np.ndarray
    previous: np.ndarray
    keys: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(
        cls, docs: pa.Table, token_ids: RaggedArray, token_limit: int, order: int
    ) -> NGrams:
        """Build n-grams from each document's `token_ids`, which must all be less than `token_limit`."""
        lengths = token_ids.lengths + max(order - 1, 1)
        tokens = RaggedArray.of_lengths(
            np.full(lengths.sum(), BOUNDARY, np.uint64), lengths
        )
        tokens.values[concat_ranges(tokens.bounds[:-1], token_ids.lengths)] = (
            token_ids.values
        )
        prev_indices = np.arange(len(tokens.values)) - 1
        prev_indices[tokens.bounds[:-1]] = tokens.bounds[1:] - 1

        base = np.uint64(token_limit | 1)
        ngrams = np.zeros_like(tokens.values)
        keys = [np.zeros(1, np.uint64)]
        key_indices = np.zeros((order + 1, len(ngrams)), np.int32)
        for length in range(1, order + 1):
            ngrams = ngrams[prev_indices] * base + tokens.values
            unique_ngrams, key_indices[length] = factorize(ngrams)
            key_indices[length] += sum(map(len, keys))
            keys.append(unique_ngrams)
        return cls(
            docs,
            tokens,
            token_ids.lengths,
            prev_indices,
            np.concatenate(keys),
            key_indices,
        )

    @property
    def in_target(self) -> np.ndarray:
        return np.repeat(self.docs["in_target"].to_numpy(), self.tokens.lengths)

    def losses(self, totals: np.ndarray, vocab_size: int, prior: float) -> pa.Table:
        """Compute each document's mean loss under both models, given the corpus-wide counts for `keys`."""
        doc_slices = run_slices(self.tokens.bounds[:-1] // TOKENS_PER_SLICE)
        target_loss, background_loss = np.hstack(
            [
                self._mean_losses(doc_slice, totals, vocab_size, prior)
                for doc_slice in doc_slices
            ]
        )
        return pa.table(
            {
                "doc_id": self.docs["doc_id"],
                "in_target": self.docs["in_target"],
                "n_tokens": self.word_counts + 1,
                "target_loss": target_loss,
                "background_loss": background_loss,
            }
        )

    def _mean_losses(
        self, doc_slice: slice, totals: np.ndarray, vocab_size: int, prior: float
    ) -> np.ndarray:
        start = self.tokens.bounds[doc_slice.start]
        end = self.tokens.bounds[doc_slice.stop]
        prev_indices = RaggedArray(
            self.previous[start:end] - start,
            self.tokens.bounds[doc_slice.start : doc_slice.stop + 1] - start,
        )
        row_indices = prev_indices.rows
        in_target = self.docs["in_target"][doc_slice].to_numpy()[row_indices]

        def get_leave_one_out_counts(
            key_indices: np.ndarray, doc_counts: np.ndarray
        ) -> np.ndarray:
            corpus_counts = totals.take(key_indices)
            return np.array(
                [
                    corpus_counts["target"] - doc_counts * in_target,
                    corpus_counts["background"] - doc_counts,
                ],
                float,
            )

        context_counts = get_leave_one_out_counts(
            self.numbers[0, start:end], prev_indices.lengths[row_indices]
        )
        scale = context_counts[0] / np.maximum(context_counts[1], 1)
        context_counts[1] *= scale
        probs, weight = 1 / vocab_size, vocab_size
        for key_indices in self.numbers[1:, start:end]:
            _, doc_ngram_ids = factorize(row_indices << 32 | key_indices)
            counts = get_leave_one_out_counts(
                key_indices, np.bincount(doc_ngram_ids)[doc_ngram_ids]
            )
            counts[1] *= scale
            probs = (counts + weight * probs) / (context_counts + weight)
            context_counts = counts.take(prev_indices.values, axis=1)
            weight = prior

        token_counts = self.word_counts[doc_slice] + 1
        token_losses = -np.log2(
            probs.take(concat_ranges(prev_indices.bounds[:-1], token_counts), axis=1)
        )
        return (
            np.add.reduceat(
                token_losses, np.cumsum(token_counts) - token_counts, axis=1
            )
            / token_counts
        )
