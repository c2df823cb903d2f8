"""Licence detection using the Dice coefficient of word bigrams, implemented with DataFrame operations only."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.expressions import evaluate_once, with_value
from riskloom.llm.corpus import select_id_and_text, select_with_doc_id
from riskloom.llm.licence_templates import LICENCE_TEMPLATES, PROPRIETARY

Templates = Mapping[str, Sequence[str]]

# Matches "Copyright 2020" or "(c) 2019-2021". Excludes the holder's name, which has no reliable boundary with the notice.
COPYRIGHT_STATEMENT = (
    r"(?:copyright|©|\(c\))(?:\x20*(?:©|\(c\)))?\x20*[0-9]{4}(?:[-,\x20]+[0-9]{4})*+"
)
WORD = r"[\p{L}\p{N}]+"
# Line, paragraph and sentence boundaries, matched between words. A line with only comment markers counts as blank.
BREAKS = (r"\n", r"\n[^\n]*\n", r"[.!?][^\s.!?]*+\s|\n[^\n]*\n")
# Block size for overlap checks: matches are compared only if they intersect the same block of a text.
BLOCK_WORDS = 256


def licence_matches(
    docs: DataFrame, templates: Templates = LICENCE_TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """Return one row per document and detected licence: `doc_id`, `licence` and the highest `dice` coefficient.

    Candidate passages are each sentence, line and paragraph, plus the whole text. Template-length windows that start or
    end with a run of the template's bigrams are also scored, so notices embedded in other text are detected. Matching
    ignores case, punctuation, line wrapping, copyright years and the "licence"/"license" spelling.

    A passage matches a template if the coefficient is at least `threshold`. When two matches overlap by more than half
    of the longer one's words, the higher-scoring one is kept, with ties going to the first licence by name.

    Null texts and texts with fewer than two words never match. Matches from rows that share a `doc_id` are combined.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    # Dice <= 2 * shared / (shared + template size), which gives the minimum number of shared bigrams (`needed`).
    min_overlap = F.greatest(
        F.ceil(F.size("wording") * (threshold / (2 - threshold)) - 1e-9), F.lit(1)
    ).cast("int")
    template_bigrams = _build_template_bigrams(docs.sparkSession, templates).withColumn(
        "needed", min_overlap
    )
    texts = select_id_and_text(docs).select(
        "doc_id", _normalise_text(F.col("text")).alias("text")
    )

    def score_span(span: Column) -> Column:
        passage = F.array_distinct(
            F.slice("bigrams", span["start"] + 1, span["end"] - span["start"])
        )
        return span.withField(
            "dice",
            with_value(
                passage, lambda bigrams: _dice_coefficient(bigrams, F.col("wording"))
            ),
        )

    spans = F.filter(
        F.concat("passages", _window_spans()),
        lambda span: span["end"] - span["start"] >= F.col("needed"),
    )
    matching_spans = F.filter(
        F.transform(spans, score_span), lambda match: match["dice"] >= threshold
    )
    matches = _find_candidates(texts, template_bigrams).select(
        "doc_id", "version", "licence", F.inline_outer(matching_spans)
    )
    return (
        _suppress_overlapping_matches(matches.where("dice IS NOT NULL"))
        .groupBy("doc_id", "licence")
        .agg(F.max("dice").alias("dice"))
    )


def scan_licences(
    docs: DataFrame, templates: Templates = LICENCE_TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """Return one row per `doc_id`: the best `licence` and its `dice` (both null if none match), and all `licences`.

    "All rights reserved" also appears in many open licences, so `PROPRIETARY` is reported only if it is the sole match.
    """
    ranked = F.sort_array(
        F.collect_list(F.struct((-F.col("dice")).alias("loss"), "licence"))
    )
    applicable = F.filter(
        "ranked",
        lambda match: (match["licence"] != PROPRIETARY) | (F.size("ranked") == 1),
    )
    detected = (
        licence_matches(docs, templates, threshold)
        .groupBy("doc_id")
        .agg(ranked.alias("ranked"))
    )
    detected = detected.withColumn("granted", applicable).selectExpr(
        "doc_id",
        "granted[0].licence AS licence",
        "-granted[0].loss AS dice",
        "sort_array(granted.licence) AS licences",
    )
    scanned = select_with_doc_id(docs).distinct().join(detected, "doc_id", "left")
    return scanned.withColumn("licences", F.coalesce("licences", F.array()))


def _normalise_text(text: Column) -> Column:
    return F.replace(
        F.regexp_replace(F.lower(text), COPYRIGHT_STATEMENT, ""),
        F.lit("licenc"),
        F.lit("licens"),
    )


def _dice_coefficient(left: Column, right: Column) -> Column:
    return 2 * F.size(F.array_intersect(left, right)) / (F.size(left) + F.size(right))


def _combine_adjacent(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Apply `combine` to each pair of adjacent array elements."""

    def combine_pairs(array: Column) -> Column:
        pair_count = F.greatest(F.size(array) - 1, F.lit(0))
        return F.zip_with(
            F.slice(array, 1, pair_count), F.slice(array, 2, pair_count), combine
        )

    return with_value(values, combine_pairs)


def _bigrams(text: Column) -> Column:
    """Return the hashes of a text's word bigrams, in order."""
    return _combine_adjacent(
        F.regexp_extract_all(text, F.lit(WORD), 0),
        lambda left, right: F.xxhash64(left, right),
    )


def _span(start: Column, end: Column) -> Column:
    """Build a zero-based span. `end` is inclusive as a word index and exclusive as a bigram index."""
    return F.struct(start.alias("start"), end.alias("end"))


def _find_positions(values: Column, predicate: Callable[[Column], Column]) -> Column:
    return F.array_compact(
        F.transform(values, lambda value, index: F.when(predicate(value), index))
    )


def _build_template_bigrams(spark: SparkSession, templates: Templates) -> DataFrame:
    """Return one row per `template` index with its `licence`, bigram count (`length`) and distinct bigrams (`wording`)."""
    licences = F.lit(
        [licence for licence, texts in templates.items() for _ in texts]
    ).cast("array<string>")
    texts = F.lit([text for texts in templates.values() for text in texts]).cast(
        "array<string>"
    )
    bigrams = F.posexplode(
        F.transform(texts, lambda text: _bigrams(_normalise_text(text)))
    ).alias("template", "bigrams")
    df = spark.range(1, numPartitions=1).select(bigrams).where("size(bigrams) > 0")
    df = df.selectExpr(
        "template", "size(bigrams) AS length", "array_distinct(bigrams) AS wording"
    )
    return df.withColumn("licence", F.get(licences, F.col("template")))


def _find_candidates(texts: DataFrame, template_bigrams: DataFrame) -> DataFrame:
    """Pair each text with the templates it shares at least `needed` bigrams with, adding `bigrams` and `passages`.

    Only template data is collected to the driver and broadcast.
    """
    template_rows = template_bigrams.collect()
    bigram_literals = ", ".join(
        f"{bigram}L"
        for bigram in sorted(
            {bigram for row in template_rows for bigram in row.wording}
        )
    )
    texts = evaluate_once(texts, bigrams=_bigrams(F.col("text")))
    known_bigrams = F.expr(
        f"array_distinct(filter(bigrams, bigram -> bigram IN ({bigram_literals or 'NULL'})))"
    )
    texts = evaluate_once(texts, known=known_bigrams).where("size(known) > 0")

    min_overlaps = F.array(
        *(
            F.expr(f"struct({row.template} AS template, {row.needed} AS needed)")
            for row in template_rows
        )
    )
    min_overlaps = min_overlaps.cast("array<struct<template int, needed int>>")
    candidate_templates = F.filter(
        min_overlaps, lambda entry: entry["needed"] <= F.size("known")
    )["template"]
    pairs = texts.withColumn("template", F.explode(candidate_templates)).join(
        F.broadcast(template_bigrams), "template"
    )
    pairs = evaluate_once(pairs, shared=F.array_intersect("wording", "known")).where(
        "size(shared) >= needed"
    )
    return pairs.withColumns(
        {"version": F.xxhash64("text"), "passages": _passage_spans(F.col("text"))}
    )


def _passage_spans(text: Column) -> Column:
    """Return spans for the whole text and for each line, paragraph and sentence."""

    def build_spans(separators: Column) -> Column:
        def split_on(pattern: str) -> Column:
            split_points = _find_positions(
                separators,
                lambda separator: (separator != " ") & separator.rlike(pattern),
            )
            boundaries = F.concat(
                F.array(F.lit(0)), split_points, F.array(F.size(separators) - 1)
            )
            return _combine_adjacent(
                boundaries, lambda start, next_start: _span(start, next_start - 1)
            )

        return F.concat(
            F.array(_span(F.lit(0), F.size(separators) - 2)), *map(split_on, BREAKS)
        )

    return with_value(F.split(text, WORD), build_spans)


def _window_spans() -> Column:
    """Return a candidate's windows of the template's `length` that start or end with a run of `shared` bigrams.

    Out-of-bounds windows are shifted to fit the text. Windows with fewer than `needed` hits cannot match.
    """
    length = F.col("length")
    min_overlap = F.col("needed")
    last_start = F.size("bigrams") - F.col("length")

    def find_window_starts(hits: Column) -> Column:
        def get_starts_for_hit(hit: Column, index: Column) -> Column:
            can_start, can_end = (
                ~F.get(hits, index + step).eqNullSafe(hit + step) for step in (-1, 1)
            )
            can_start &= (F.get(hits, index + min_overlap - 1) < hit + length) | (
                hit > last_start
            )
            can_end &= (F.get(hits, index - min_overlap + 1) > hit - length) | (
                hit < length
            )
            forward_start = F.least(hit, last_start)
            backward_start = F.greatest(hit + 1 - length, F.lit(0))
            return F.array(
                F.when(can_start, forward_start), F.when(can_end, backward_start)
            )

        return F.array_distinct(
            F.array_compact(F.flatten(F.transform(hits, get_starts_for_hit)))
        )

    hits = _find_positions(
        F.col("bigrams"),
        lambda bigram: (last_start > 0) & F.array_contains("shared", bigram),
    )
    return F.transform(
        with_value(hits, find_window_starts), lambda start: _span(start, start + length)
    )


def _suppress_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Drop matches that overlap a better match by more than half of the longer span.

    The better match must cover the dropped match's midpoint, so only the block containing the midpoint is checked.
    """

    def is_suppressed_by(other: Column) -> Column:
        overlap = F.least(other["end"], "end") - F.greatest(other["start"], "start") + 1
        max_length = (
            F.greatest(other["end"] - other["start"], F.col("end") - F.col("start")) + 1
        )
        wins_tie = (other["dice"] == F.col("dice")) & (
            other["licence"] < F.col("licence")
        )
        return (2 * overlap > max_length) & ((other["dice"] > F.col("dice")) | wins_tie)

    def get_block(position: Column) -> Column:
        return F.floor(position / BLOCK_WORDS)

    by_block = matches.withColumn(
        "block",
        F.explode(F.sequence(get_block(F.col("start")), get_block(F.col("end")))),
    )
    block_window = Window.partitionBy("doc_id", "version", "block")
    by_block = by_block.withColumn(
        "rivals",
        F.collect_set(F.struct("start", "end", "licence", "dice")).over(block_window),
    )
    return by_block.where(
        (F.col("block") == get_block((F.col("start") + F.col("end")) / 2))
        & ~F.exists("rivals", is_suppressed_by)
    )
