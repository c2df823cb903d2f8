"""General-purpose text cleaning functions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

LINE_BREAK = "<br/>"


def null_text() -> Column:
    return F.expr("CAST(NULL AS STRING)")


def or_default(value: ColumnOrName, default: object) -> Column:
    return F.coalesce(value, F.lit(default))


def or_empty(text: ColumnOrName) -> Column:
    return or_default(text, "")


def first_non_empty(*texts: ColumnOrName, default: str | None = None) -> Column:
    """Return the first value that is neither null nor empty, or `default` if there is none."""
    empty = F.lit("")
    *leading, last = texts
    # If the default is empty, `nullif` on the last value is redundant; skipping it avoids evaluating the value twice.
    last = last if default == "" else F.nullif(last, empty)
    return F.coalesce(
        *(F.nullif(text, empty) for text in leading), last, F.lit(default)
    )


def replace_all(text: ColumnOrName, old: str, new: str | Column) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def mark_line_breaks(text: ColumnOrName, marker: str | Column = LINE_BREAK) -> Column:
    """Replace every line feed with `marker`. Carriage returns are preserved."""
    return replace_all(text, "\n", marker)


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace, unlike `trim`, which only removes spaces."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def first_line(text: ColumnOrName) -> Column:
    return F.substring_index(text, "\n", 1)


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`. Unlike with `$`, a trailing line feed is not ignored."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def capture(text: ColumnOrName, pattern: str) -> Column:
    """Extract group 1 of the first match. Return null if there is no match, to distinguish it from an empty capture."""
    return F.when(
        F.regexp_like(text, F.lit(pattern)), F.regexp_extract(text, pattern, 1)
    )


def shorten(text: ColumnOrName, limit: int) -> Column:
    """Truncate text to `limit` code points, appending '...' if it was truncated."""
    # Counting code points scans the whole string, so check the byte length first to short-circuit most rows.
    too_long = (F.octet_length(text) > limit) & (F.length(text) > limit)
    return F.coalesce(
        F.when(too_long, F.concat(F.left(text, F.lit(limit)), F.lit("..."))), text
    )


def join_paragraphs(*texts: ColumnOrName) -> Column:
    """Join strings with two HTML line breaks. Nulls are treated as empty, so the separator is always included."""
    return F.concat_ws(LINE_BREAK * 2, *(or_empty(text) for text in texts))


def translate_value(key: ColumnOrName, mapping: Mapping[object, object]) -> Column:
    """Look up `key` in a small constant mapping. Return null for unknown keys."""
    entries = (F.lit(item) for pair in mapping.items() for item in pair)
    return F.try_element_at(F.create_map(*entries), key)
