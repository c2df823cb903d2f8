"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re

import pytest

from riskloom.llm.credentials import CREDENTIAL_PATTERNS, SECRET, find_secrets
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpora import make_docs_df, make_edge_case_rows, texts_by_id

ACCESS_ID = "AKIA" + "MADEUP00" * 2
RANDOM_KEY = "MadeUpKey/" * 4
HEX = "0123456789abcdef" * 2

STRONG_PATTERNS = {
    "assign": (
        r"""(?ia)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


def find_strong_spans(text, group=1):
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, min_length) in STRONG_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_strong_findings_match_reference_regexes(spark):
    fragments = [
        *'=: "\n🙂é',
        "token",
        "PassWord",
        "api_key",
        "\n\n",
        "abc",
        "AKIA",
        ACCESS_ID,
        HEX,
        HEX[:23],
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=40)) for seed in range(300)
    ]
    texts += ["token:token: abcdefg", f"{HEX} " * 5_000, "ſecret=abcdefgh"]
    rows = [*enumerate(texts), (0, texts[0]), *make_edge_case_rows()]
    expected = [
        (doc_id, *span)
        for doc_id, text in texts_by_id(rows).items()
        for span in find_strong_spans(text)
    ]
    assert_rows(
        find_secrets(make_docs_df(spark, rows)).where("strong")[
            "doc_id", "kind", "start", "end"
        ],
        expected,
    )


def test_weak_findings_require_nearby_complementary_match(spark):
    expected = {
        f"🙂 {ACCESS_ID} and {RANDOM_KEY}": {
            ("access", ACCESS_ID, True),
            ("random_key", RANDOM_KEY, True),
        },
        RANDOM_KEY: set(),
        "user=maria at https://db.example": set(),
        "user=maria\npwd=x1!": {
            ("login", "maria", True),
            ("short_password", "x1!", True),
        },
        "user=maria\n \npwd=x1!": set(),
        "[one]\nuser=maria\n[two]\npwd=x1!": set(),
        f"user=maria{' ' * 252}pwd=x1!": {
            ("login", "maria", True),
            ("short_password", "x1!", True),
        },
        f"user=maria{' ' * 253}pwd=x1!": set(),
        "host: db.example:5432, password=sesame": {
            ("host", "db.example:5432", True),
            ("assign", "sesame", True),
        },
        "sql://maria:s3c@db.example/shop": {
            ("url_password", "s3c", True),
            ("url_host", "db.example", True),
        },
        f"{ACCESS_ID} user=maria": {("access", ACCESS_ID, False)},
    }
    texts = list(expected)
    actual = {text: set() for text in texts}
    findings_df = find_secrets(make_docs_df(spark, list(enumerate(texts))))
    for doc_id, kind, start, end, linked in collect_rows(
        findings_df["doc_id", "kind", "start", "end", "linked"]
    ):
        actual[texts[doc_id]].add((kind, texts[doc_id][start:end], linked))
    assert actual == expected


def brute_force_linked_spans(text, max_gap):
    section_starts = [
        match.start() + 1
        for match in re.finditer(r"(?a)\n(?:[ \t\r]*\n|\[[\w .-]{1,80}\])", text)
    ]
    spans = [
        (
            rule,
            *match.span(1),
            sum(offset <= match.start(1) for offset in section_starts),
        )
        for rule in CREDENTIAL_PATTERNS
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[1]) >= rule.min_length
    ]
    for rule, start, end, section in spans:
        candidates = [
            (other_rule, max(other_start - end, start - other_end))
            for other_rule, other_start, other_end, other_section in spans
            if other_section == section
        ]
        linked = any(
            (other_rule.role == SECRET) != (rule.role == SECRET) and 0 <= gap <= max_gap
            for other_rule, gap in candidates
        )
        if rule.strong or (
            linked
            and not any(other_rule.strong and gap < 0 for other_rule, gap in candidates)
        ):
            yield rule.kind, start, end, linked


@pytest.mark.parametrize("max_gap", [7, 256])
def test_linked_findings_match_brute_force(spark, max_gap):
    fragments = [
        "user=maria",
        "pwd=x1!",
        "password=sesame",
        "host: db.example",
        "sql://maria:s3c@db.example/shop",
    ]
    fragments += [
        ACCESS_ID,
        RANDOM_KEY,
        HEX,
        "\n\n",
        "\n[part]",
        "🙂",
        "." * 120,
        "." * 250,
    ]
    texts = [
        " ".join(random.Random(seed).choices(fragments, k=25)) for seed in range(300)
    ]
    expected = [
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in brute_force_linked_spans(text, max_gap)
    ]
    assert {kind for _, kind, *_ in expected} == {
        rule.kind for rule in CREDENTIAL_PATTERNS
    }
    findings_df = find_secrets(
        make_docs_df(spark, list(enumerate(texts))), max_gap=max_gap
    )
    assert_rows(findings_df["doc_id", "kind", "start", "end", "linked"], expected)


def test_does_not_link_across_texts_with_duplicate_ids(spark):
    findings_df = find_secrets(
        make_docs_df(spark, [(1, "user=maria"), (1, f"{' ' * 12}{HEX}")])
    )
    assert_rows(findings_df["kind", "start", "linked"], [("hex", 12, False)])


def test_empty_input_produces_no_findings(spark):
    assert find_secrets(make_docs_df(spark, [])).count() == 0
