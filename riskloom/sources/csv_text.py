"""Parse CSV files stored in a string column.

`from_csv` parses a single record with a known field count, and the CSV data source assumes one header for all files.
Each upload has its own header and any number of records, so two regular expressions split records and fields
instead. All repetition in them is possessive, so they run in linear time and constant stack depth.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.expressions import with_value
from riskloom.functions.text import ColumnOrName, or_empty, replace_all, strip

# The optional quoted part of a field. An opening quote is only recognized at the start of the field.
_QUOTED_FIELD = r'(?:"(?:[^"]++|"")*+")?+'
# A complete field. A carriage return is treated as data unless it is part of a CRLF line ending.
_FIELD = rf"{_QUOTED_FIELD}(?:[^,\r\n]++|\r(?!\n))*+"
# An optional byte-order mark and blank lines before a record. Only matches if non-blank content follows.
_LEADING_BLANKS = r"(?:\A\x{FEFF})?+(?U:[^\S\n]*+\n)*+(?!(?U)\s*+\z)"
_RECORD = rf"{_LEADING_BLANKS}({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
# Variant of `_RECORD` for a file chunk, which may end before the closing quote.
_PARTIAL_RECORD = _RECORD.replace(_QUOTED_FIELD, r'(?:"(?:[^"]++|"")*+"?+)?+')


def is_broken(body: ColumnOrName) -> Column:
    """Check whether a file body is null, blank or truncated inside a quoted field (odd quote count)."""
    return (
        F.isnull(body)
        | F.regexp_like(body, F.lit(r"(?U)\A\x{FEFF}?\s*+\z"))
        | (quote_count(body) % 2 == 1)
    )


def quote_count(text: ColumnOrName) -> Column:
    return F.octet_length(text) - F.octet_length(replace_all(text, '"', ""))


def balance_quotes(part: ColumnOrName) -> Column:
    """Append a dummy header field containing a quote if the part has an odd quote count.

    This can happen even in a valid file when unquoted fields contain literal quotes.
    """
    balanced = F.regexp_replace(
        part, rf"\A{_LEADING_BLANKS}{_FIELD}(?:,{_FIELD})*+", '$0,_"'
    )
    return F.coalesce(F.when(quote_count(part) % 2 == 1, balanced), part)


def lines(body: ColumnOrName) -> Column:
    """Split a file body into raw records, header first, skipping the byte-order mark and blank lines."""
    return F.regexp_extract_all(body, F.lit(rf"\G{_RECORD}"))


def split_partial_lines(chunk: ColumnOrName) -> Column:
    """Like `lines`, but the chunk may end inside a quoted field. Only then does the last line end with a line feed."""
    return F.regexp_extract_all(chunk, F.lit(rf"\G{_PARTIAL_RECORD}"))


def cells(record: ColumnOrName) -> Column:
    """Parse a record into field values. Empty fields become null, whether quoted or not."""
    return F.transform(_split_raw_fields(record), _unquote_field)


def get_fields_at(record: ColumnOrName, indices: ColumnOrName) -> Column:
    """Return the field values at an array of zero-based indices, with null for missing fields."""

    def select_fields(raw_fields: Column) -> Column:
        return F.transform(indices, lambda index: F.get(raw_fields, index))

    return F.transform(
        with_value(_split_raw_fields(record), select_fields), _unquote_field
    )


def header(body: ColumnOrName) -> Column:
    """Return the column names without normalization, using '' for empty names."""
    return F.transform(cells(extract_header_line(body)), or_empty)


def extract_header_line(body: ColumnOrName) -> Column:
    return F.regexp_extract(body, rf"\A{_RECORD}", 1)


def _split_raw_fields(record: ColumnOrName) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"({_QUOTED_FIELD}[^,]*+),")
    )


def _unquote_field(cell: Column) -> Column:
    unquoted = F.substr(cell, F.lit(2), F.length(cell) - 2)
    return (
        F.when(cell.isin("", '""'), None)
        .when(
            cell.startswith('"') & cell.endswith('"'), replace_all(unquoted, '""', '"')
        )
        .otherwise(cell)
    )


def exact_name(name: Column) -> Column:
    """Return a header name unchanged, for exact matching."""
    return name


def snake_name(name: Column) -> Column:
    """Lowercase a header name and replace spaces with underscores."""
    return replace_all(F.lower(name), " ", "_")


def stripped_snake_name(name: Column) -> Column:
    """Trim surrounding whitespace from a header name, then apply `snake_name`."""
    return snake_name(strip(name))


def dashless_snake_name(name: Column) -> Column:
    """Apply `snake_name` to a header name and also replace dashes with underscores."""
    return replace_all(snake_name(name), "-", "_")
