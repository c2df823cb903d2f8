"""Detect secrets and link related credential parts using only DataFrame operations.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong (high-confidence) matches are
reported on their own. Weak matches, such as a username, an address or a random-looking string, are reported only near
a complementary part.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.corpus import select_id_and_text
from riskloom.storage.workspace import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    """Detection rule for one kind of credential part. Group 1 of `pattern` captures the part and must end the match."""

    kind: str
    role: str
    pattern: str
    strong: bool = False
    min_length: int = 1


ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
# Forty mixed-case base64 characters, the format of a cloud secret key.
RANDOM_KEY_PATTERN = r"(?<![\w+/])(?=[A-Za-z0-9+/]{40}(?![\w+/]))(?=[^A-Z]{0,39}[A-Z])(?=[^a-z]{0,39}[a-z])(.{40})"

CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        True,
        6,
    ),
    CredentialPattern("access", IDENTIFIER, r"(AKIA[A-Z0-9]{16,})", True),
    CredentialPattern("hex", SECRET, r"([0-9a-f]{24,})", True),
    CredentialPattern(
        "login",
        IDENTIFIER,
        rf"(?i:user_?name|user|login|(?:client|account|key)_?id){ASSIGNMENT_PATTERN}([\w.@+-]{{3,}})",
    ),
    CredentialPattern(
        "short_password",
        SECRET,
        rf"(?i:password|passwd|pwd){ASSIGNMENT_PATTERN}([\w!@#$%^&*+/.=-]{{3,}})",
    ),
    CredentialPattern(
        "url_password", SECRET, r"://[\w.%+-]{1,64}:([^\s@/]{3,128})(?=@)"
    ),
    CredentialPattern("random_key", SECRET, RANDOM_KEY_PATTERN),
    CredentialPattern(
        "url_host", ENDPOINT, r"://(?:[^\s@/]{1,200}@)?([\w-][\w.-]*\w(?::[0-9]{1,5})?)"
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        rf"(?i:host|server|endpoint){ASSIGNMENT_PATTERN}([\w-]++\.[\w.-]*\w(?::[0-9]{{1,5}})?)",
    ),
)

# A blank line or a section header in a configuration file.
SCOPE_BREAK = CredentialPattern(
    "scope_break", "", r"\n([\x20\t\r]*\n|\[[\w\x20.-]{1,80}\])"
)


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    max_gap: int = 256,
) -> DataFrame:
    """Return one row per finding: `doc_id`, `kind`, `role`, `start`, `end`, `strong`, `linked` and `match_start`.

    Matches of each kind are leftmost and non-overlapping; those shorter than its `min_length` are then dropped. A part
    is `linked` if a complementary part precedes or follows it within `max_gap` code points in the same scope. Secrets
    complement identifiers and endpoints, and vice versa. Strong parts are always reported. Weak parts are reported
    only if they are linked and do not overlap a strong part.

    `start` and `end` are zero-based code point offsets. `match_start` is the offset of the full match, including any
    prefix such as the variable name in an assignment.

    Null or empty texts and rows with a null `doc_id` produce no findings. Findings for duplicate ids are merged.
    """
    candidates = materialize(_find_candidates(select_id_and_text(docs), patterns))

    # Run the range join as a binned equi-join: each bin has few matches, however many the document contains.
    bin_size = max(max_gap, 1)
    join_keys = ["doc_id", "version", "scope", "cell"]
    search_ranges = candidates.withColumn(
        "cell",
        _explode_range_bins(F.col("start") - max_gap, F.col("end") + max_gap, bin_size),
    )
    neighbours = candidates.withColumn(
        "cell", _explode_range_bins(F.col("start"), F.col("end"), bin_size)
    )
    neighbours = neighbours.select(
        *join_keys, F.struct("role", "start", "end", "strong").alias("other")
    )

    gap = F.expr("greatest(other.start - end, start - other.end)")
    is_complementary = (F.col("role") == SECRET) != (F.col("other.role") == SECRET)
    annotated = (
        search_ranges.join(neighbours, join_keys)
        .groupBy("doc_id", "kind", "role", "start", "end", "strong")
        .agg(
            F.bool_or(is_complementary & gap.between(0, max_gap)).alias("linked"),
            F.bool_or(F.col("other.strong") & (gap < 0)).alias("covered"),
            F.min("match_start").alias("match_start"),
        )
    )
    return annotated.where("strong OR (linked AND NOT covered)").drop("covered")


def _find_candidates(
    texts: DataFrame, patterns: Sequence[CredentialPattern]
) -> DataFrame:
    """Return all matches that meet `min_length`, with offsets and scope. `version` distinguishes texts with the same id."""
    relative_offsets = F.inline(
        F.concat(*map(_relative_match_offsets, (*patterns, SCOPE_BREAK)))
    )
    matches = texts.select(
        "doc_id", F.xxhash64("text").alias("version"), "text"
    ).select("doc_id", "version", relative_offsets)
    matches = matches.repartition("doc_id").distinct()

    kind_window = Window.partitionBy("doc_id", "version", "kind").orderBy("number")
    doc_window = Window.partitionBy("doc_id", "version").orderBy("start")
    is_break = F.col("kind") == SCOPE_BREAK.kind
    return (
        matches.withColumn("end", F.sum("advance").over(kind_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("match_start", F.col("end") - F.col("match_length"))
        .withColumn("scope", F.count_if(is_break).over(doc_window))
        .where(~is_break & F.col("long_enough"))
        .select(
            "doc_id",
            "version",
            "scope",
            "kind",
            "role",
            "start",
            "end",
            "strong",
            "match_start",
        )
    )


def _relative_match_offsets(part: CredentialPattern) -> Column:
    """Return each match's full length, captured length, and end offset relative to the end of the previous match."""
    gaps = F.split("text", part.pattern)
    matches, values = (
        F.regexp_extract_all("text", F.lit(part.pattern), group) for group in (0, 1)
    )
    segments = F.arrays_zip(
        gaps.alias("gap"), matches.alias("match"), values.alias("value")
    )

    def build_match_struct(segment: Column, index: Column) -> Column:
        return F.struct(
            *(
                F.lit(getattr(part, name)).alias(name)
                for name in ("kind", "role", "strong")
            ),
            index.alias("number"),
            (F.length(segment["gap"]) + F.length(segment["match"])).alias("advance"),
            F.length(segment["match"]).alias("match_length"),
            F.length(segment["value"]).alias("length"),
            (F.length(segment["value"]) >= part.min_length).alias("long_enough"),
        )

    relative_offsets = F.transform(
        F.filter(segments, lambda segment: segment["match"].isNotNull()),
        build_match_struct,
    )
    return F.when(F.col("text").rlike(part.pattern), relative_offsets).otherwise(
        F.array()
    )


def _explode_range_bins(start: Column, end: Column, bin_size: int) -> Column:
    return F.explode(F.sequence(F.floor(start / bin_size), F.floor(end / bin_size)))
