"""Tests for licence detection against a brute-force comparison of every passage with every template."""

import re
import textwrap
from itertools import accumulate, pairwise
from riskloom.llm.licence_templates import FULL_TEXTS, LICENCE_TEMPLATES
from riskloom.llm.licences import licence_matches, scan_licences
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpora import (
    edited,
    make_docs_df,
    make_edge_case_rows,
    reference_tokenize,
    prose,
    texts_by_id,
)

WORDINGS = [
    (licence, " ".join(text.split()))
    for licence, texts in LICENCE_TEMPLATES.items()
    for text in texts
]


def normalize_text(text):
    copyright_pattern = r"(copyright|©|\(c\)) *(©|\(c\))? *[0-9]{4}([-, ]+[0-9]{4})*"
    return re.sub(copyright_pattern, "", text.lower()).replace("licenc", "licens")


def find_all_matches(text, templates, threshold):
    bigrams = list(pairwise(reference_tokenize(text)))
    passages = {(0, len(bigrams))}
    for pattern in (r"\n", r"\n[^\w\n]*\n", r"[.!?][^\w\s]*\s|\n[^\w\n]*\n"):
        boundaries = accumulate(
            (len(reference_tokenize(segment)) for segment in re.split(pattern, text)),
            initial=0,
        )
        passages |= {
            (start, next_start - 1)
            for start, next_start in pairwise(boundaries)
            if next_start > start
        }
    passages = [(start, end, set(bigrams[start:end])) for start, end in passages]
    distinct_bigrams = set(bigrams)
    for licence, length, template_bigrams in templates:
        hits = distinct_bigrams & template_bigrams and {
            position
            for position, bigram in enumerate(bigrams)
            if bigram in template_bigrams
        }
        starts = [hit for hit in hits if hit - 1 not in hits]
        starts += [hit + 1 - length for hit in hits if hit + 1 not in hits]
        starts = {
            max(min(start, len(bigrams) - length), 0)
            for start in starts
            if len(bigrams) > length
        }
        windows = (
            (start, start + length, set(bigrams[start : start + length]))
            for start in starts
        )
        for spans in (passages, windows) if hits else ():
            for start, end, span_bigrams in spans:
                if (
                    dice := 2
                    * len(span_bigrams & template_bigrams)
                    / (len(span_bigrams) + len(template_bigrams))
                ) >= threshold:
                    yield -dice, licence, start, end + 1


def brute_force_licence_matches(texts, threshold):
    templates = [
        (licence, list(pairwise(reference_tokenize(normalize_text(text)))))
        for licence, text in WORDINGS
    ]
    templates = [
        (licence, len(bigrams), set(bigrams)) for licence, bigrams in templates
    ]
    best_scores = {}
    for doc_id, text in texts.items():
        matches = sorted(find_all_matches(normalize_text(text), templates, threshold))
        for rank, (neg_dice, licence, start, end) in enumerate(matches):
            if not any(
                2 * (min(end, b) - max(start, a)) > max(end - start, b - a)
                for *_, a, b in matches[:rank]
            ):
                best_scores.setdefault((doc_id, licence), -neg_dice)
    return [(*key, dice) for key, dice in best_scores.items()]


def test_size_pruning_drops_no_matches(spark):
    texts = []
    for seed, (_, template) in enumerate(WORDINGS):
        words = template.split()
        texts += [template, edited(template, len(words) // 8, seed)]
        texts += [" ".join(words[: len(words) * tenths // 10]) for tenths in (4, 5, 7)]
        texts += [
            f"{template} {prose(len(words) * tenths // 10, seed)}"
            for tenths in (4, 12, 14)
        ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    assert_rows(
        licence_matches(make_docs_df(spark, rows), threshold=0.6),
        brute_force_licence_matches(texts_by_id(rows), 0.6),
    )


def test_detects_notices_in_long_texts_regardless_of_formatting(spark):
    filler = prose(5_000, seed=1)
    comment = textwrap.indent(
        textwrap.fill(" ".join(LICENCE_TEMPLATES["ISC"][0].split()), 40), " * "
    )
    cases = [
        (f"{filler}\nRELEASED under the *MIT* licence\n{filler}", "MIT", ["MIT"]),
        (
            f"/*\n * Copyright (c) 2020 Made Up Ltd\n *\n{comment}\n */\n{filler}",
            "ISC",
            ["ISC"],
        ),
        (
            "Copyright 2021 Made Up Ltd. All rights reserved.",
            "LicenseRef-Proprietary",
            ["LicenseRef-Proprietary"],
        ),
        (
            "Licensed under the MIT License.\r\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            ["CC-BY-NC-4.0", "MIT"],
        ),
        ("She lost her driving license under the bridge.", None, []),
        (None, None, []),
        ("", None, []),
    ]
    rows = [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
    scanned_df = scan_licences(
        make_docs_df(spark, [*rows, rows[0], (None, cases[0][0])])
    ).orderBy("doc_id")
    assert collect_rows(scanned_df["licence", "licences"]) == [
        case[1:] for case in cases
    ]


def test_common_headers_match_only_the_exact_licence_variant(spark):
    cc_notice = "This work is licensed under a Creative Commons Attribution-{} 4.0 International License."
    cases = {
        "Copyright 2020 Acme, licensed under the MIT License.": "MIT",
        "(c) 2019 Jo Bloggs | Released under the MIT License": "MIT",
        "Copyright (c) 2018-2020 Acme. All rights reserved.\nLicensed under the MIT License.": "MIT",
        f"Copyright (c) 2020, Acme\nAll rights reserved.\n\n{FULL_TEXTS['BSD-3-Clause']}": "BSD-3-Clause",
        cc_notice.format("NoDerivatives"): "CC-BY-ND-4.0",
        cc_notice.format("NonCommercial-ShareAlike"): "CC-BY-NC-SA-4.0",
        "Photos are licensed under CC BY-NC-ND 4.0": "CC-BY-NC-ND-4.0",
        "This file is licensed under the GNU Lesser General Public License version 2.1": "LGPL-2.1",
        "// SPDX-License-Identifier: GPL-3.0-only": "GPL-3.0",
        "# SPDX-License-Identifier: LGPL-3.0-or-later": "LGPL-3.0",
        "SPDX-License-Identifier: CC0-1.0": "CC0-1.0",
    }
    scanned_df = scan_licences(make_docs_df(spark, list(enumerate(cases)))).orderBy(
        "doc_id"
    )
    assert collect_rows(scanned_df["licence", "licences"]) == [
        (licence, [licence]) for licence in cases.values()
    ]


def test_detects_inline_notices(spark):
    cases = [
        ("Thanks for reading this. Released under the MIT License.", "MIT"),
        (
            "Licensed under the Apache License, Version 2.0. See the LICENSE file for details.",
            "Apache-2.0",
        ),
        *(
            (f"{prose(150, seed=1)} {template} {prose(150, seed=2)}", licence)
            for licence, template in WORDINGS
        ),
    ]
    matches_df = licence_matches(
        make_docs_df(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    )
    assert_rows(
        matches_df,
        [(doc_id, licence, 1.0) for doc_id, (_, licence) in enumerate(cases)],
    )


def test_detects_full_texts_without_notices_or_blank_lines(spark):
    end_markers = dict.fromkeys(
        ["Apache-2.0", "GPL-2.0", "GPL-3.0"], "END OF TERMS"
    ) | {"MPL-2.0": "Exhibit A -"}
    terms = [
        re.sub(r"\n\s*\n", "\n", FULL_TEXTS[licence].partition(marker)[0])
        for licence, marker in end_markers.items()
    ]
    assert_rows(
        licence_matches(make_docs_df(spark, list(enumerate(terms))))[
            "doc_id", "licence"
        ],
        list(enumerate(end_markers)),
    )


def test_empty_input_or_templates(spark):
    assert scan_licences(make_docs_df(spark, [])).count() == 0
    assert collect_rows(
        scan_licences(make_docs_df(spark, [(1, "All rights reserved.")]), {})
    ) == [(1, None, None, [])]
