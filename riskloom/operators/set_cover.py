"""Greedy set cover that makes several exact greedy selections per pass over the data.

Each pass shortlists the candidates with the highest coverage and counts the items for each combination
of them. The result has at most 2^SHORTLIST rows regardless of input size, and gives each shortlisted
candidate's marginal gain after any selections. Marginal gains never increase, so the selections match
standard greedy as long as they outrank the best candidate outside the shortlist.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.text import translate_value
from riskloom.storage.workspace import materialize

SHORTLIST = 16


def greedy_set_cover(
    coverage_df: DataFrame, candidate_col: str, steps: int
) -> DataFrame:
    """Select up to `steps` values of the string column `candidate_col`, each covering the most remaining items.

    The other columns of `coverage_df` identify an item. Ties go to the candidate that sorts first. Returns
    `step_no`, the selected candidate, its `cleared_count` and the `remaining_count` after that step.
    """
    item_cols = [name for name in coverage_df.columns if name != candidate_col]
    coverage_df = materialize(coverage_df.distinct())
    remaining_count = coverage_df.select(*item_cols).distinct().count()
    selections = []
    while remaining_count and len(selections) < steps:
        if selections:
            covered_df = coverage_df.where(
                F.col(candidate_col).isin(
                    [candidate for _, candidate, _, _ in selections]
                )
            )
            coverage_df = materialize(
                coverage_df.join(covered_df.select(*item_cols), item_cols, "left_anti")
            )
        top_candidates = (
            coverage_df.groupBy(candidate_col)
            .count()
            .orderBy(F.desc("count"), candidate_col)
            .take(SHORTLIST + 1)
        )
        candidate_bits = {
            name: 1 << index
            for index, (name, _) in enumerate(top_candidates[:SHORTLIST])
        }
        shortlisted_df = coverage_df.withColumn(
            "bit", translate_value(candidate_col, candidate_bits)
        ).where("bit IS NOT NULL")
        mask_counts_df = (
            shortlisted_df.groupBy(*item_cols)
            .agg(F.bit_or("bit").alias("bits"))
            .groupBy("bits")
            .count()
        )
        picks = _guaranteed_picks(
            candidate_bits, dict(mask_counts_df.collect()), top_candidates[SHORTLIST:]
        )
        for candidate, gain in islice(picks, steps - len(selections)):
            remaining_count -= gain
            selections.append((len(selections) + 1, candidate, gain, remaining_count))
    column_types = {
        "step_no": pa.int32(),
        candidate_col: pa.string(),
        "cleared_count": pa.int64(),
        "remaining_count": pa.int64(),
    }
    table = pa.Table.from_pylist(
        [dict(zip(column_types, step)) for step in selections], pa.schema(column_types)
    )
    return coverage_df.sparkSession.createDataFrame(table)


def _guaranteed_picks(
    candidate_bits: Mapping[str, int],
    mask_counts: dict[int, int],
    excluded_candidates: Sequence[tuple[str, int]],
) -> Iterator[tuple[str, int]]:
    while mask_counts:
        gains = {
            name: sum(count for mask, count in mask_counts.items() if mask & bit)
            for name, bit in candidate_bits.items()
        }
        best, gain = min(
            [*gains.items(), *excluded_candidates],
            key=lambda entry: (-entry[1], entry[0]),
        )
        if best not in candidate_bits:
            return
        yield best, gain
        mask_counts = {
            mask: count
            for mask, count in mask_counts.items()
            if not mask & candidate_bits[best]
        }
