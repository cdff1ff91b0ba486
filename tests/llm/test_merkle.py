"""The manifest against a tree built in memory."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from reportforge.llm.merkle import FIELDS, merkle_proofs, proof_digest, verify_received
from tests.llm.rows import SCHEMA, EXTRA


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    doc_id, text, lang, source, n_chars = row
    values = (doc_id, source, lang, n_chars, text)
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def grow(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree and each leaf's (before, after) digests."""
    proofs = [[] for _ in leaves]
    under = [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        parents, groups = [], []
        for start in range(0, len(leaves), 8):
            run = leaves[start : start + 8]
            for at in range(len(run)):
                for leaf in under[start + at]:
                    proofs[leaf].append(("".join(run[:at]), "".join(run[at + 1 :])))
            parents.append(digest(*run))
            groups.append([leaf for members in under[start : start + 8] for leaf in members])
        leaves, under = parents, groups
    return leaves[0], proofs


def expected(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf_of(row)))
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    tops = {lang: grow([leaf for *_, leaf in sorted(trees[lang])]) for lang in langs}
    root, above = grow([tops[lang][0] for lang in langs])
    want = []
    for lang, upper in zip(langs, above, strict=True):
        for (has_id, doc_id, leaf), proof in zip(sorted(trees[lang]), tops[lang][1], strict=True):
            want.append((doc_id if has_id else None, leaf, tops[lang][0], root, proof + upper))
    return want


# Sizes around the powers of eight and beyond one block; some rows are odd.
CASES = {
    "one": [(1, "a", "en", "s", 1)],
    "odd": [(1, None, None, None, None), (2, "", "en", "", 0), (3, "é 😀", "é", "s", 3), (None, "x", "en", "s", 1), (2, "", "en", "", 0)],
    "eight": [(i, f"t{i}", "en", "s", i) for i in range(8)] + [(i, f"t{i}", "fr", "s", i) for i in range(10, 19)],
    "languages": [(i, "A" * (i % 5), f"l{i % 11}" if i % 12 else None, "s", 4) for i in range(300)],
    "floors": [(i * 7 % 10_007, f"t{i}", "en" if i % 3 else "fr", "s", i) for i in range(10_007)],
}


@pytest.mark.parametrize("rows", CASES.values(), ids=CASES)
def test_proofs_match_a_tree_in_memory(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({name: F.lit(v) for name, v in EXTRA.items()})
    got = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in merkle_proofs(docs).collect()]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)


def test_changed_texts_lead_elsewhere(spark):
    rows = [(i, f"Text {i}", "en" if i % 2 else "de", "s", i) for i in range(100)] + [(100, None, "en", "s", None)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("arrived", F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")))
    got = {r.doc_id: r for r in verify_received(docs, "arrived").collect()}
    assert {i for i, r in got.items() if not r.verified} == set(range(0, 100, 3))
    assert all((r.folded_root == r.root) == r.verified for r in got.values())
    proofs = merkle_proofs(docs).select("doc_id", proof_digest(F.col("proof")).alias("d")).collect()
    want = {doc_id: digest(*[before + after for before, after in proof]) for doc_id, *_, proof in expected(rows)}
    assert {r.doc_id: r.d for r in proofs} == want == {i: r.proof_sha256 for i, r in got.items()}


def test_empty_table(spark):
    assert merkle_proofs(spark.createDataFrame([], SCHEMA)).count() == 0
    assert set(FIELDS) == set(SCHEMA.replace(",", "").split()[::2])
