"""Temperature-based source mixing, implemented with DataFrame operations only.

A source with a fraction `p` of all tokens gets a weight proportional to `p ** exponent`. An exponent of 1 keeps the
original proportions and 0 makes them uniform. Lowering it increases the weights' entropy and upsamples small sources.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.llm.corpus import select_with_doc_id
from riskloom.operators.ordered import top_n_per_group
from riskloom.operators.sizing import broadcast_if_few_rows
from riskloom.storage.workspace import materialize

# Bisection steps per pass. A single aggregation evaluates every midpoint these steps could visit.
HALVINGS_PER_PASS = 7
BISECTION_PASSES = 3


@dataclass(frozen=True)
class MixConfig:
    """Targets and limits for source mixing.

    The exponent is lowered until the weights reach `target_entropy`, a fraction of the entropy of uniform weights, or
    until a source would be read more than `max_epochs` times. Proportions that already meet the target are unchanged.
    The token budget is `budget_share` times the corpus's token count, split into blocks of about `block_tokens`.

    With `largest_budget`, `budget_share` is a lower bound: once the weights are fixed, the budget grows until a source
    is read `max_epochs` times. The lower bound prevents a tiny source from downsampling all others to its own size.
    """

    target_entropy: float = 0.95
    max_epochs: float = 4.0
    budget_share: float = 1.0
    block_tokens: int = 8192
    seed: int = 0
    largest_budget: bool = False

    def __post_init__(self):
        if not (
            0 <= self.target_entropy <= 1
            and 0 < self.budget_share <= self.max_epochs
            and self.block_tokens > 0
        ):
            raise ValueError(
                "need 0 <= target_entropy <= 1, 0 < budget_share <= max_epochs and block_tokens > 0"
            )


def mix_schedule(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Build the sampling schedule, with one row for each time a document is read.

    The columns are `doc_id`, `source`, `n_tokens`, `exponent`, the source's `weight`, a zero-based `epoch`, `block`,
    and `progress` from 0 to 1. When sorted by `progress`, any contiguous range of the mix follows the target weights.

    Each source's documents are hashed into blocks. The blocks are reshuffled every epoch and read until the source's
    budget is met to within half a document, so no document repeats until its whole source has been read.

    The token count is the number of whitespace-delimited words plus one separator, so null or empty text counts as one.
    A null source is treated as its own source. Rows are deduplicated by `doc_id`, keeping the minimum (source, size);
    rows with a null `doc_id` are dropped.
    """
    sizes = materialize(_document_sizes(docs))
    weights = source_weights(sizes, config).withColumn(
        "blocks", F.ceil(F.col("tokens") / config.block_tokens)
    )
    # Wrap the join key in a struct to make the join null-safe.
    weights = broadcast_if_few_rows(
        materialize(weights.withColumn("source", F.struct("source")))
    )

    block = F.pmod(F.xxhash64("doc_id", F.lit(config.seed)), F.col("blocks")).alias(
        "block"
    )
    doc_blocks = sizes.withColumn("source", F.struct("source")).join(weights, "source")
    doc_blocks = doc_blocks.select("doc_id", "source", "n_tokens", block)

    blocks = (
        doc_blocks.groupBy("source", "block")
        .agg(F.sum("n_tokens").alias("size"))
        .join(weights, "source")
    )
    block_schedule = _shuffle_blocks_per_epoch(
        blocks.withColumn(
            "epoch", F.expr("explode(sequence(0, int(budget / tokens)))")
        ),
        config.seed,
    )

    block_window = Window.partitionBy("source", "block").orderBy(
        F.xxhash64("doc_id", F.lit(config.seed + 1)), "doc_id"
    )
    doc_blocks = doc_blocks.withColumn(
        "middle", F.sum("n_tokens").over(block_window) - F.col("n_tokens") / 2
    )
    schedule = doc_blocks.join(block_schedule, ["source", "block"]).withColumn(
        "progress", F.expr("(spent + middle) / budget")
    )
    return schedule.where("progress < 1").select(
        "doc_id",
        "source.source",
        "n_tokens",
        "exponent",
        "weight",
        "epoch",
        "block",
        "progress",
    )


def mix_documents(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Resample `docs` according to `mix_schedule`. For duplicate ids, use the row whose text sorts first."""
    read_counts = mix_schedule(docs, config).groupBy("doc_id").count()
    sampled = select_with_doc_id(docs, F.struct("*").alias("row")).join(
        read_counts, "doc_id"
    )
    sampled = top_n_per_group(sampled, ["doc_id"], ["row.text"], 1, "copy")
    return sampled.select("row", F.expr("explode(sequence(1, count))")).select("row.*")


def source_weights(sizes: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Compute total `tokens`, `exponent`, `weight` and token `budget` per `source`. `n_tokens` must be positive."""
    sources = materialize(
        sizes.groupBy("source").agg(F.sum("n_tokens").alias("tokens"))
    )
    exponent = _bisect_exponent(sources, config)
    raw_weight = F.pow("tokens", F.lit(exponent))
    totals = sources.agg(
        F.sum(raw_weight), F.sum("tokens"), F.min(F.col("tokens") / raw_weight)
    )
    total_raw_weight, total_tokens, min_tokens_per_weight = totals.first()
    weight = raw_weight / F.lit(total_raw_weight)
    if config.largest_budget:
        budget = raw_weight * config.max_epochs * F.lit(min_tokens_per_weight)
    else:
        budget = weight * config.budget_share * F.lit(total_tokens)
    return sources.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "budget": budget}
    )


def _shuffle_blocks_per_epoch(blocks: DataFrame, seed: int) -> DataFrame:
    """Shuffle each source's blocks per epoch and keep those whose starting token offset (`spent`) is within budget.

    Offsets use a two-level prefix sum: n blocks are hashed into about sqrt(n) buckets (`lap`), so each window
    partition sums only about sqrt(n) blocks.
    """
    blocks = blocks.withColumn(
        "turn", F.xxhash64("source", "block", "epoch", F.lit(seed))
    )
    blocks = materialize(
        blocks.withColumn("lap", F.expr("pmod(turn, ceil(sqrt(blocks)))"))
    )
    bucket_keys = ["source", "epoch", "lap"]

    def sum_preceding_sizes(window: WindowSpec) -> Column:
        return F.sum("size").over(window) - F.col("size")

    buckets = blocks.groupBy(bucket_keys).agg(F.sum("size").alias("size"))
    buckets = buckets.select(
        *bucket_keys,
        sum_preceding_sizes(Window.partitionBy("source").orderBy("epoch", "lap")).alias(
            "lap_start"
        ),
    )
    token_offset = F.col("lap_start") + sum_preceding_sizes(
        Window.partitionBy(bucket_keys).orderBy("turn", "block")
    )
    return (
        blocks.join(buckets, bucket_keys)
        .withColumn("spent", token_offset)
        .where("spent < budget")
    )


def _document_sizes(docs: DataFrame) -> DataFrame:
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(r"\S+")))
    sizes = select_with_doc_id(
        docs,
        F.struct("source", (word_count.cast("bigint") + 1).alias("n_tokens")).alias(
            "size"
        ),
    )
    return (
        sizes.groupBy("doc_id")
        .agg(F.min("size").alias("size"))
        .select("doc_id", "size.*")
    )


def _bisect_exponent(sources: DataFrame, config: MixConfig) -> float:
    """Find the smallest exponent that stays within `target_entropy` and `max_epochs`, or return 1 if there is none.

    Bisection applies because entropy and epoch count both decrease as the exponent grows.
    """
    high = step_size = 1.0
    for _ in range(BISECTION_PASSES):
        step_size /= 2**HALVINGS_PER_PASS
        steps = F.explode(F.sequence(F.lit(1), F.lit(2**HALVINGS_PER_PASS - 1)))
        candidates = sources.withColumn("step", steps).withColumn(
            "raised", F.pow("tokens", high - F.col("step") * step_size)
        )
        metrics = candidates.groupBy("step").agg(
            F.count("*").alias("sources"),
            F.expr(
                "ln(sum(raised)) - sum(raised * ln(raised)) / sum(raised) AS entropy"
            ),
            (
                F.expr("max(raised / tokens) / sum(raised) * sum(tokens)")
                * config.budget_share
            ).alias("epochs"),
        )
        feasible_steps = [
            row.step
            for row in metrics.collect()
            if row.sources > 1
            and row.entropy <= config.target_entropy * math.log(row.sources) + 1e-12
            and row.epochs <= config.max_epochs
        ]
        high -= max(feasible_steps, default=0) * step_size
    return high
