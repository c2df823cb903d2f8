"""Tests for the Merkle manifest against full reference trees built in pure Python."""

from __future__ import annotations

import hashlib
from itertools import groupby
from pathlib import Path

import pytest
from riskloom.llm.manifest import Manifest, build_manifest
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpora import make_docs_df, make_edge_case_rows, prose

# Covers a single-leaf partition, sizes around powers of two, and one skewed partition. "é" sorts after "z" bytewise.
SIZES = {None: 3, "": 1, "de": 16, "en": 261, "fr": 17, "z": 2, "é": 15}
LANGS = [lang for lang, size in SIZES.items() for _ in range(size)]
ROWS = [
    (i * 37 % 1009, prose(5, seed=i), lang, "web", str(i))
    for i, lang in enumerate(LANGS)
]
EDGE_CASE_ROWS = [
    (doc_id, text, "en", None, None)
    for doc_id, text in [*make_edge_case_rows(), (7, "one id"), (7, "two texts")]
]


def documents(spark, rows):
    docs_df = make_docs_df(spark, rows, "lang", "source", "n_chars")
    return docs_df.withColumn("n_chars", docs_df.n_chars.cast("bigint")).selectExpr(
        "*", "1 tree", "2 digest", "3 part"
    )


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row
    fields = (doc_id, source, lang, n_chars, text)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def reference_merkle_tree(nodes: list[str]) -> tuple[str, list[list[dict]]]:
    proofs, level = [[] for _ in nodes], 0
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            sibling = (leaf_index >> level) ^ 1
            proof.append(
                {
                    "sibling": nodes[sibling] if sibling < len(nodes) else None,
                    "on_left": sibling % 2 == 0,
                }
            )
        nodes, level = [
            digest(*nodes[left : left + 2]) for left in range(0, len(nodes), 2)
        ], level + 1
    return nodes[0], proofs


def reference_proofs(rows: list[tuple]) -> list[tuple]:
    sorted_rows = sorted(
        rows,
        key=lambda r: (
            r[2] is not None,
            (r[2] or "").encode(),
            r[0] is not None,
            r[0],
            leaf(r),
        ),
    )
    partitions = [
        list(partition) for _, partition in groupby(sorted_rows, lambda row: row[2])
    ]
    trees = [
        reference_merkle_tree(list(map(leaf, partition))) for partition in partitions
    ]
    root, subroot_proofs = reference_merkle_tree([subroot for subroot, _ in trees])
    return [
        (row[0], leaf(row), subroot, root, proof + subroot_proof)
        for partition, (subroot, proofs), subroot_proof in zip(
            partitions, trees, subroot_proofs
        )
        for row, proof in zip(partition, proofs)
    ]


def assert_proofs(actual_df, expected):
    assert sorted(collect_rows(actual_df), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize(
    ("rows", "stride"), [(ROWS + EDGE_CASE_ROWS, 8), (ROWS, 2), (ROWS[:1], 8)]
)
def test_proofs_match_reference_tree(spark, rows, stride):
    assert_proofs(
        build_manifest(documents(spark, rows), stride=stride).proofs(),
        reference_proofs(rows),
    )


def test_manifest_diff_reports_changed_documents(spark):
    altered = ROWS[100]
    moved = ROWS[5]
    removed = ROWS[3]
    duplicated = ROWS[300]
    new_rows = [row for row in ROWS if row not in (altered, moved, removed)]
    new_rows += [
        (altered[0], "edited", *altered[2:]),
        (*moved[:2], "fr", *moved[3:]),
        duplicated,
    ]
    new_rows += [(5000, "new", "it", "web", "3"), (None, None, "z", None, None)]
    old, new, empty = (
        build_manifest(documents(spark, rows), stride=4)
        for rows in (ROWS, new_rows, [])
    )
    expected = {
        altered[0]: "altered",
        moved[0]: "altered",
        removed[0]: "removed",
        duplicated[0]: "added",
    }
    assert_rows(
        new.changes_since(old), [*expected.items(), (5000, "added"), (None, "added")]
    )
    assert_rows(old.changes_since(old), [])
    assert_rows(empty.changes_since(old), [(row[0], "removed") for row in ROWS])


def test_stores_only_stride_levels_and_rebuilds_individual_proofs(spark, tmp_path):
    build_manifest(documents(spark, ROWS), str(tmp_path), stride=4)
    assert {path.name for path in Path(tmp_path, "parts").iterdir()} == {
        "level=0",
        "level=4",
        "level=8",
        "level=12",
    }
    reopened = Manifest(spark, str(tmp_path))
    expected = reference_proofs(ROWS)[::100]
    assert (reopened.root, reopened.leaves) == (expected[0][3], len(ROWS))
    assert_proofs(
        reopened.proofs(make_docs_df(spark, [(row[0], "") for row in expected * 2])),
        expected,
    )


def test_altered_and_unknown_rows_fail_verification(spark):
    rows = ROWS + EDGE_CASE_ROWS
    proofs = {
        leaf_hash: (root, proof)
        for _, leaf_hash, _, root, proof in reference_proofs(rows)
    }
    altered = {
        ROWS[0]: (*ROWS[0][:2], "en", *ROWS[0][3:]),
        ROWS[3]: (*ROWS[3][:4], None),
    }
    altered[ROWS[99]] = (*ROWS[99][:4], "1")

    def reference_verify(row: tuple) -> tuple:
        node, (root, proof) = leaf(altered.get(row, row)), proofs[leaf(row)]
        for step in proof:
            node = (
                digest(step["sibling"], node)
                if step["on_left"]
                else digest(node, step["sibling"] or "")
            )
        assert (node == root) == (row not in altered)
        return row[0], leaf(row), node, node == root

    rows_to_verify = [
        *(altered.get(row, row) for row in rows),
        (5000, "a stranger", "en", "web", "10"),
    ]
    audit_df = build_manifest(documents(spark, rows)).verify(
        documents(spark, rows_to_verify)
    )
    expected = [*map(reference_verify, set(rows)), (5000, None, None, False)]
    assert_rows(audit_df.select("doc_id", "leaf", "folded_root", "verified"), expected)


def test_empty_manifest_has_no_root(spark):
    manifest = build_manifest(documents(spark, []))
    assert (manifest.root, manifest.leaves) == (None, 0)
    assert_rows(
        manifest.verify(documents(spark, ROWS[:1])).select("doc_id", "verified"),
        [(0, False)],
    )
