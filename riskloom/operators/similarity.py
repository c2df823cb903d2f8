"""Set similarity self-join that finds owners with near-duplicate item sets.

Identical sets are deduplicated first, so they always match and need no comparison. MinHash LSH banding
generates candidate pairs among the distinct sets, and every candidate is verified exactly. Sets are only
aggregated or joined, never collected into a single row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import lookup, expand_group_pairs
from riskloom.operators.ordered import with_window_measures, position
from riskloom.storage.workspace import materialize

HASHES_PER_BAND = 8

# Probability of missing a pair exactly at the similarity threshold. It drops sharply above the threshold.
FALSE_NEGATIVE_RATE = 0.002

# If any bucket holds more sets than this, buckets are split further before pairs are generated.
LARGE_BUCKET_THRESHOLD = 100


def find_similar_pairs(
    memberships_df: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Find owner pairs with a Jaccard similarity of at least `threshold`, given (`owner`, `item`) rows.

    Returns `owner_a` < `owner_b`, their `shared_count` and `similarity`. Owners with fewer than
    `min_size` items are excluded.
    """
    memberships_df = materialize(memberships_df.select("owner", "item").distinct())
    fingerprint = "struct(count(*) AS size, bit_xor(xxhash64(item)) AS low, bit_xor(xxhash64(1, item)) AS high)"
    owners_df = memberships_df.groupBy("owner").agg(F.expr(f"{fingerprint} AS set_id"))
    owners_df = materialize(owners_df.where(F.col("set_id.size") >= min_size))
    items = materialize(
        memberships_df.join(owners_df, "owner").select("set_id", "item").distinct()
    )

    candidates_df = candidate_pairs(items, threshold).where(
        F.expr("set_a.size / set_b.size") >= threshold
    )
    overlaps_df = (
        candidates_df.join(items.toDF("set_a", "item"), "set_a")
        .join(items.toDF("set_b", "item"), ["set_b", "item"])
        .groupBy("set_a", "set_b")
        .agg(F.count("*").alias("shared_count"))
    )
    duplicate_sets_df = (
        owners_df.groupBy("set_id")
        .count()
        .where("count > 1")
        .select("set_id", "set_id", "set_id.size")
    )
    scored_df = overlaps_df.union(duplicate_sets_df).selectExpr(
        "set_a AS group_a",
        "set_b AS group_b",
        "shared_count",
        "shared_count / (set_a.size + set_b.size - shared_count) AS similarity",
    )
    pairs_df = expand_group_pairs(
        scored_df.where(F.col("similarity") >= threshold),
        owners_df.toDF("member", "group"),
    )
    return pairs_df.toDF("owner_a", "owner_b", "shared_count", "similarity")


def candidate_pairs(items: DataFrame, threshold: float) -> DataFrame:
    """Return set pairs that share an LSH bucket, smaller set first, given (`set_id`, `item`) rows."""
    band_match_prob = threshold**HASHES_PER_BAND
    num_bands = (
        math.ceil(math.log(FALSE_NEGATIVE_RATE) / math.log1p(-band_match_prob))
        if band_match_prob < 1
        else 1
    )
    hashed_df = items.selectExpr(
        "set_id", "xxhash64(item) AS item", f"explode(sequence(1, {num_bands})) AS band"
    )
    min_hashes = (
        F.min(F.xxhash64("item", "band", F.lit(hash_index)))
        for hash_index in range(HASHES_PER_BAND)
    )
    buckets_df = (
        hashed_df.groupBy("set_id", "band").agg(F.xxhash64(*min_hashes)).drop("band")
    )
    buckets_df = materialize(buckets_df.toDF("member", "group"))
    if (
        not buckets_df.groupBy("group")
        .count()
        .where(F.col("count") > LARGE_BUCKET_THRESHOLD)
        .isEmpty()
    ):
        bucket_prefixes_df = buckets_df.join(
            _prefix_filter_items(items, threshold).toDF("member", "item"), "member"
        )
        buckets_df = materialize(
            bucket_prefixes_df.selectExpr("member", "xxhash64(group, item) AS group")
        )
    collisions_df = (
        buckets_df.groupBy("group")
        .count()
        .where("count > 1")
        .selectExpr("group AS group_a", "group AS group_b")
    )
    return (
        expand_group_pairs(collisions_df, buckets_df).toDF("set_a", "set_b").distinct()
    )


def _prefix_filter_items(items: DataFrame, threshold: float) -> DataFrame:
    """Return each set's prefix: enough of its least frequent items that any two similar sets must share one.

    Splitting buckets by prefix item loses no similar pairs and separates sets that share only frequent items.
    """
    counted_df = lookup(items, items.groupBy("item").count(), ["item"])
    ranked_df = with_window_measures(
        counted_df, ["set_id"], ["count", "item"], rarity=position()
    )
    set_size = F.col("set_id.size")
    return ranked_df.where(
        (set_size - F.col("rarity") + 1) / set_size >= threshold
    ).select("set_id", "item")
