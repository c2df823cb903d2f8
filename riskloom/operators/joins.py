"""Join helpers that preserve parallelism when join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import rows_per_task


def lookup(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `agg_df`, which was aggregated by the same join keys.

    A plain join would reuse the aggregate's partitioning, but adaptive query execution (AQE) only splits
    skewed partitions when both sides come directly from a shuffle. Also joining on a hash of the keys
    forces that shuffle.
    """
    key_hash = F.hash(*keys)
    left, right = (side.withColumn("key_hash", key_hash) for side in (df, agg_df))
    return left.join(right, [*keys, "key_hash"], how).drop("key_hash")


def unseen(df: DataFrame, existing_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti-join `df` against `existing_df` on `keys`, skipping the shuffle in the common case that it is empty."""
    return (
        df
        if existing_df.isEmpty()
        else df.join(existing_df.select(*keys), list(keys), "left_anti")
    )


def expand_group_pairs(group_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand pairs of groups (`group_a`, `group_b`) to pairs of their `members` (`group`, `member`).

    Each pair is returned once, with `member_a` < `member_b`; a group may be paired with itself. Large groups
    are salted into buckets (`tile`) to spread their pairs across many tasks.
    """
    spark = members.sparkSession
    tile_size = math.isqrt(rows_per_task(spark))
    tile_counts_df = members.groupBy("group").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    salted_df = lookup(members, tile_counts_df, ["group"]).selectExpr(
        "group AS group_b", "pmod(xxhash64(member), tiles) AS tile", "member AS second"
    )
    left_df = group_pairs.join(
        members.selectExpr("group AS group_a", "member AS first"), "group_a"
    )
    replicated_df = lookup(
        left_df, tile_counts_df.withColumnRenamed("group", "group_b"), ["group_b"]
    )
    replicated_df = replicated_df.withColumn(
        "tile", F.expr("explode(sequence(0, tiles - 1))")
    )
    # Repartition explicitly: AQE sizes partitions by their input, which does not reflect this join's output size.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs_df = replicated_df.repartition(num_partitions, "group_b", "tile").join(
        salted_df, ["group_b", "tile"]
    )
    return pairs_df.where("group_a != group_b OR first < second").selectExpr(
        "least(first, second) AS member_a",
        "greatest(first, second) AS member_b",
        *(name for name in group_pairs.columns if name not in ("group_a", "group_b")),
    )
