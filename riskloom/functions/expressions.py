"""Helpers for large expressions: building CASE branches and avoiding repeated evaluation of expensive values."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Option = TypeVar("Option")


def is_one_of(expression: str, names: Iterable[str]) -> Column:
    """Build a SQL IN predicate over names defined in code. Unlike `isin`, this makes a single JVM call."""
    in_list = ", ".join(map(repr, names))
    return F.expr(f"{expression} IN ({in_list})" if in_list else "false")


def group_names_by_option(
    options: Mapping[str, Option],
) -> list[tuple[list[str], Option]]:
    """Return a `(names, option)` pair for each distinct option."""
    groups: list[tuple[list[str], Option]] = []
    for name, option in options.items():
        group_names = next(
            (names for names, other in groups if other is option or other == option),
            None,
        )
        if group_names is None:
            groups.append(([name], option))
        else:
            group_names.append(name)
    return groups


def build_case_expression(
    selector: str,
    options: Mapping[str, Option],
    build: Callable[[Option], Column] = F.lit,
) -> Column:
    """Build a CASE expression that returns `build(option)` for the option named by the `selector` column.

    Equal options share a branch, so no CASE is generated for a single distinct option. The result is undefined
    for rows whose selector is not in `options`.
    """
    *other_groups, (_, most_common_option) = sorted(
        group_names_by_option(options), key=lambda group: len(group[0])
    )
    case_expr = build(most_common_option)
    for names, option in other_groups:
        case_expr = F.when(is_one_of(selector, names), build(option)).otherwise(
            case_expr
        )
    return case_expr


def with_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once regardless of how often `func` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def group_entries_by_key(entries: Column) -> Column:
    """Sort an array of structs and split it into one array per key. The first struct field must be `key`."""

    def split_by_key(sorted_arr: Column) -> Column:
        def start_or_null(entry: Column, index: Column) -> Column:
            return F.when(
                ~entry["key"].eqNullSafe(F.get(sorted_arr, index - 1)["key"]), index
            )

        # Avoid `slice`, which would read the whole array for each group.
        def get_group(start: Column, stop: Column) -> Column:
            return F.transform(
                F.sequence(start, F.coalesce(stop, F.size(sorted_arr)) - 1),
                lambda i: F.get(sorted_arr, i),
            )

        starts = F.array_compact(F.transform(sorted_arr, start_or_null))
        return with_value(
            starts,
            lambda arr: F.transform(
                arr, lambda start, i: get_group(start, F.get(arr, i + 1))
            ),
        )

    return with_value(F.sort_array(entries), split_by_key)


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Predicate pushdown inlines projected expressions into downstream filters, which would re-parse a document
    for each condition. A generator acts as an optimization barrier, as these filters are not pushed below it.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline_outer(F.array(values)))
