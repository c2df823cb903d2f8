"""Ordered window computations that stay parallel under data skew.

A window function sorts each group in a single task. These operators use one directly only when the
groups are known to be small. Otherwise they range-partition the rows, compute within each partition,
and propagate a one-row summary across partitions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.functions.text import ColumnOrName
from riskloom.session import rows_per_task
from riskloom.storage.workspace import materialize


@dataclass(frozen=True)
class Measure:
    """A window function decomposed into steps so it can be computed per range partition."""

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, str], Column]


def previous(value: ColumnOrName) -> Measure:
    """Build a lag measure, which is null on a group's first row. `value` must not be null."""
    return Measure(
        within=lambda row_window: F.lag(value).over(row_window),
        summary=lambda sort_key: F.max_by(value, sort_key),
        carry=lambda summary_col, summary_window: F.lag(summary_col).over(
            summary_window
        ),
        combine=F.coalesce,
    )


def next_value(value: ColumnOrName) -> Measure:
    """Build a lead measure, which is null on a group's last row. `value` must not be null."""
    return Measure(
        within=lambda row_window: F.lead(value).over(row_window),
        summary=lambda sort_key: F.min_by(value, sort_key),
        carry=lambda summary_col, summary_window: F.lead(summary_col).over(
            summary_window
        ),
        combine=F.coalesce,
    )


def running_total(value: ColumnOrName) -> Measure:
    """Build a cumulative sum measure that includes the current row. `value` must not be null."""
    return _running_aggregate(
        F.sum, value, lambda total, carry_col: total + F.zeroifnull(carry_col)
    )


def running_max(value: ColumnOrName) -> Measure:
    """Build a cumulative maximum measure that includes the current row and ignores nulls."""
    return _running_aggregate(F.max, value, F.greatest)


def position() -> Measure:
    """Build a measure for the 1-based row number within each group."""
    return running_total(F.lit(1))


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    longest: int | None = None,
    **measures: Measure,
) -> DataFrame:
    """Add a column per measure, computed within each group of `keys` in ascending `order`.

    `longest` is an upper bound on the row count of any group. If it is missing or exceeds the per-task
    limit, the input is materialized to shared storage and checked for oversized groups.
    """
    max_rows_per_task = rows_per_task(df.sparkSession)
    if longest is None or longest > max_rows_per_task:
        df = materialize(df)
        row_count = df.count()
        if (
            row_count > max_rows_per_task
            and not df.groupBy(*keys)
            .count()
            .where(F.col("count") > max_rows_per_task)
            .isEmpty()
        ):
            return _with_range_partitioned_measures(
                df, keys, order, math.ceil(row_count / max_rows_per_task), measures
            )
    group_window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {name: measure.within(group_window) for name, measure in measures.items()}
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `rank_col`.

    Spark applies the limit in every task before the shuffle, so no task receives a large group in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def latest_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the last row in ascending `order`."""
    return top_n_per_group(
        df, keys, [F.desc(column) for column in order], 1, "recency"
    ).drop("recency")


def number_rows(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Assign consecutive 1-based row numbers using a distributed sort and per-partition offsets."""
    indexed_df = df.orderBy(*order).selectExpr(
        "*",
        "spark_partition_id() AS range_no",
        "monotonically_increasing_id() AS place",
    )
    # Range boundaries are sampled, so materialize the IDs before computing offsets from them.
    indexed_df = materialize(indexed_df)
    partition_stats = sorted(
        indexed_df.groupBy("range_no").agg(F.min("place"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1].range_no + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - min_row_id
        next_row_number += row_count
    row_number = F.expr(f"place + array({', '.join(map(str, offsets))})[range_no]")
    return indexed_df.select(row_number.alias(output_col), *df.columns)


def _running_aggregate(
    agg_func: Callable, value: ColumnOrName, combine: Callable[[Column, str], Column]
) -> Measure:
    return Measure(
        within=lambda row_window: agg_func(value).over(
            row_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda sort_key: agg_func(value),
        carry=lambda summary_col, summary_window: agg_func(summary_col).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=combine,
    )


def _with_range_partitioned_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    num_partitions: int,
    measures: dict[str, Measure],
) -> DataFrame:
    # Wrap the join keys in a struct to make the join null-safe.
    segment_cols = {"group_key": F.struct(*keys), "range_no": F.spark_partition_id()}
    partitioned_df = materialize(
        df.repartitionByRange(num_partitions, *keys, *order).withColumns(segment_cols)
    )

    summaries_df = partitioned_df.groupBy(*segment_cols).agg(
        *(
            measure.summary(F.struct(*order)).alias(name)
            for name, measure in measures.items()
        )
    )
    group_window = Window.partitionBy("group_key")
    summary_window = group_window.orderBy("range_no")
    carry_df = summaries_df.select(
        *segment_cols,
        F.count("*").over(group_window).alias("piece_count"),
        *(
            measure.carry(name, summary_window).alias(f"carried_{name}")
            for name, measure in measures.items()
        ),
    )
    # Only a partition's first and last groups can span partitions, so this broadcasts at most two rows per partition.
    boundary_df = F.broadcast(carry_df.where("piece_count > 1"))

    row_window = Window.partitionBy(*segment_cols).orderBy(*order)
    return partitioned_df.join(boundary_df, list(segment_cols), "left").select(
        *df.columns,
        *(
            measure.combine(measure.within(row_window), f"carried_{name}").alias(name)
            for name, measure in measures.items()
        ),
    )
