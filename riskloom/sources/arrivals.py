"""Backfill helpers that split an archived table into batches in arrival order."""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.times import DAY, period_start

# (exclusive lower bound, inclusive upper bound); None means unbounded on that side.
Bounds = tuple[int | None, int | None]


def split_by_arrival_time(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split `df` into `num_batches` consecutive, similarly sized `received_at` ranges that cover each row exactly once.

    Each batch is a range filter, so a table stored in arrival order is scanned only once in total.
    """
    return [
        df.where(arrived_within(*bounds))
        for bounds in compute_arrival_bounds(df, num_batches)
    ]


def compute_arrival_bounds(df: DataFrame, num_batches: int) -> list[Bounds]:
    """Return the batch bounds for `split_by_arrival_time` in epoch microseconds."""
    return _compute_quantile_bounds(df, F.unix_micros("received_at"), num_batches)


def arrived_within(after: int | None, until: int | None) -> Column:
    return _in_bounds(
        F.col("received_at"),
        (after, until),
        lambda micros: F.timestamp_micros(F.lit(micros)),
    )


def build_day_range_filters(
    df: DataFrame, column: str, num_ranges: int
) -> list[Column]:
    """Build filters for `num_ranges` consecutive ranges of whole UTC days with roughly equal row counts."""
    day_bounds = _compute_quantile_bounds(
        df, F.unix_micros(period_start(column, DAY)) + (DAY - 1), num_ranges
    )
    return [
        _in_bounds(
            F.col(column), bounds, lambda micros: F.timestamp_micros(F.lit(micros))
        )
        for bounds in day_bounds
    ]


def split_by_id_range(df: DataFrame, column: str, num_batches: int) -> list[DataFrame]:
    """Like `split_by_arrival_time`, but split on the IDs in `column`."""
    return [
        df.where(_in_bounds(F.col(column), bounds, F.lit))
        for bounds in _compute_quantile_bounds(df, F.col(column), num_batches)
    ]


def build_min_max_filter(batch_df: DataFrame, *columns: str) -> Column:
    """Build a filter requiring each column to be null or within its min/max range in `batch_df`.

    IDs and arrival times increase over time, so Parquet can skip most of a large table when looking up a batch.
    """
    min_max_df = batch_df.agg(
        *(F.array(F.min(column), F.max(column)).alias(column) for column in columns)
    )
    # Arrow returns timezone-aware timestamps, whereas the naive local times in a Row can be ambiguous.
    (ranges,) = min_max_df.toArrow().to_pylist()
    predicates = (
        F.isnull(column) | F.col(column).between(*map(F.lit, min_max))
        for column, min_max in ranges.items()
    )
    return reduce(operator.and_, predicates)


def _compute_quantile_bounds(
    df: DataFrame, value: Column, num_ranges: int
) -> list[Bounds]:
    percentiles = [i / num_ranges for i in range(1, num_ranges)]
    split_points = (
        df.agg(
            F.percentile_approx(value, percentiles, max(10_000, 100 * num_ranges))
        ).first()[0]
        if percentiles
        else []
    )
    return list(pairwise([None, *(split_points or [0] * len(percentiles)), None]))


def _in_bounds(
    value: Column, bounds: Bounds, to_column: Callable[[int], Column]
) -> Column:
    lower, upper = bounds
    above_lower = F.lit(True) if lower is None else value > to_column(lower)
    return above_lower if upper is None else above_lower & (value <= to_column(upper))
