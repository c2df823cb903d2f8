"""Parse hosts and ports from free-form tool output and user input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.text import ColumnOrName, capture, or_default, replace_all

HTTPS_PORT = 443


def extract_integer(text: ColumnOrName, pattern: str, default: int) -> Column:
    """Extract the first capture of `pattern` as a bigint. Return `default` if there is no match or it overflows."""
    return or_default(capture(text, pattern).try_cast("bigint"), default)


def port_number(cell: ColumnOrName) -> Column:
    """Parse an optionally signed integer, ignoring surrounding spaces. Return 0 (no port) for any other value."""
    return extract_integer(cell, r"\A *+([+-]?[0-9]++) *+\z", 0)


def url_host(url: ColumnOrName) -> Column:
    """Extract the host: the text before the first '/' or ':', after an optional HTTP(S) scheme."""
    return F.regexp_extract(url, r"\A(?:https?://)?+([^/:]*)", 1)


def url_port(url: ColumnOrName) -> Column:
    """Extract the first number that follows a colon, defaulting to the HTTPS port."""
    return extract_integer(url, r":([0-9]+)", HTTPS_PORT)


def scope_host(scope: ColumnOrName) -> Column:
    """Extract the hostname from a free-form bounty scope, which may contain escapes, wildcards or prose."""
    unescaped = replace_all(scope, "\\/", "/")
    without_scheme = replace_all(replace_all(unescaped, "https://", ""), "http://", "")
    return F.regexp_replace(without_scheme, r"(?s)[/:].*|[^a-zA-Z0-9.\-]", "")


def bracketed_host(label: ColumnOrName) -> Column:
    """Extract the host from the trailing parentheses of a label such as 'Baseline v4 (db01)', or null if absent."""
    return capture(label, r"\(([^(]*)\)\z")
