"""Parse CVE ids, priority scores and package versions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.text import ColumnOrName, capture

CVE_PATTERN = r"CVE-[0-9]{4}-[0-9]{4,}"
SCORE_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
MAX_SCORE = 10.0


def canonical_cve(text: ColumnOrName) -> Column:
    """Return the trimmed, uppercase CVE id, or null if the text is not a valid CVE id."""
    return capture(F.upper(text), rf"\A *+({CVE_PATTERN}) *+\z")


def parse_score(text: ColumnOrName) -> Column:
    """Parse a plain decimal number as a double. Return null for values such as 'N/A' or '7,5'."""
    return capture(text, rf"\A({SCORE_PATTERN})\z").try_cast("double")


def score_on_scale(text: ColumnOrName) -> Column:
    """Parse a score with `parse_score`, returning null if it is outside the 0 to 10 range."""
    value = parse_score(text)
    return F.when(value <= MAX_SCORE, value)


def version_sort_key(version: ColumnOrName) -> Column:
    """Build a sort key that orders versions by their numeric components, so 1.10.0 sorts after 1.9.4.

    Components are compared by length and then lexicographically, which works for arbitrarily large numbers.
    """
    parts = F.regexp_extract_all(version, F.lit(r"0*([0-9]+)"))
    return F.transform(
        parts, lambda part: F.struct(F.length(part).alias("size"), part.alias("digits"))
    )
