"""Extract structured fields from compliance descriptions and static-analysis evidence.

A compliance description consists of `Title: [tag]`, a blank line, an explanation, `Actual Value:` and the observed
value. Static-analysis evidence consists of blocks of `File:`, `Line:` and `Code:` lines, delimited by `---` lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.network import extract_integer
from riskloom.functions.text import (
    ColumnOrName,
    capture,
    first_line,
    mark_line_breaks,
    strip,
)

# Matches the marker only at the end of a line.
VALUE_MARKER = r"Actual Value:\s*\n"

# Matches the start of a line and any leading whitespace. Only a line feed counts as a line terminator.
LINE_START = r"(?<![^\n])[ \t\r]*+"


def control_title(description: ColumnOrName) -> Column:
    """Return the first line up to its last `: [tag]`, or null if it has no tag."""
    return capture(first_line(description), r"(?s)\A(.*): \[.*\]")


def control_explanation(description: ColumnOrName) -> Column:
    """Return the text from the third line up to the value marker, or null if there is no third line."""
    return capture(description, rf"(?sU)\A[^\n]*+\n[^\n]*+\n(.*?)(?:{VALUE_MARKER}|\z)")


def control_value(description: ColumnOrName) -> Column:
    """Return the text after the value marker with line feeds replaced by `<br/>`, or null if there is no marker."""
    return strip(mark_line_breaks(capture(description, rf"(?sU){VALUE_MARKER}(.*)")))


def first_cited_line(evidence: ColumnOrName) -> Column:
    """Return the first `Line:` number anywhere in the evidence, or 0 if there is none."""
    return extract_integer(evidence, r"(?U)Line:\s*+([0-9]+)", 0)


def extract_file_blocks(evidence: ColumnOrName) -> Column:
    """Return the evidence blocks that contain a `File:` line, in their original order."""
    blocks = F.split(evidence, rf"{LINE_START}---[ \t\r]*+(?:\n|\z)")
    return F.filter(blocks, lambda block: block.rlike(f"{LINE_START}File:"))


def extract_block_file_path(block: ColumnOrName) -> Column:
    """Return the path from the first `File:` line of a block."""
    return F.rtrim(capture(block, rf"{LINE_START}File:[ \t]*+([^\n]*)"), F.lit(" \t\r"))


def extract_block_line_number(block: ColumnOrName) -> Column:
    """Return the number from the first numeric `Line:` line of a block, or 0 if there is none."""
    return extract_integer(block, rf"{LINE_START}Line:[ \t]*+([0-9]+)", 0)
