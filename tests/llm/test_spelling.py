"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from reportforge.llm import spelling
from reportforge.llm.spelling import _dealt, letter_counts, spelling_variants, upper_planes
from tests.llm.rows import documents


def edits(word, letters):
    """Everything that one edit makes of ``word``."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    made = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (made | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def expected(texts):
    runs = Counter()
    for text in texts:
        runs.update("".join(c.lower() if c.isascii() else c for c in run) for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    n = {word: count for word, count in runs.items() if len(word) >= 7 and count >= 2}
    letters = set("".join(n))
    near = {word: edits(word, letters) & n.keys() for word in n}
    form = {}
    for word, found in near.items():
        best = min(found, key=lambda other: (-n[other], other), default=None)
        form[word] = best if best and n[best] >= 10 * n[word] else None
    rows = []
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n[word], len(near[word]), n.get(form[word])))
    return rows


# Words made up of few letters, so that there are many near ones and anagrams.
def made_up_texts(rng):
    texts = []
    for _ in range(150):
        word = "".join(rng.choice("abcdeéÿ×") for _ in range(rng.randrange(7, 11)))
        texts.append(" ".join([word.title()] * rng.choice([1, 2, 30, 400])))
        for _ in range(rng.randrange(4)):
            other = rng.choice(sorted(edits(word, "abcé")))
            texts.append("-".join([other] * rng.choice([1, 2, 3, 25])))
    return texts


@pytest.mark.parametrize("cell", [40, 20_000])
def test_variants_match_a_comparison_of_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling, "SAMPLE_WORDS", cell)
    monkeypatch.setattr(spelling, "LEAF_WORDS", 5)
    texts = made_up_texts(random.Random(cell)) + [None, "", " 12 ", "x" * 70_000, "x" * 70_000 + " " + "x" * 70_001, "x" * 70_001, "short short"]
    texts += ["Marketing MARKETING marketing ÀMARKETING"] * 50 + ["marketting marketting marketng marketng marketttting"]
    texts += ["honourab " * 2, "honourabl " * 25, "honourable " * 400]
    got = [tuple(r) for r in spelling_variants(documents(spark, list(enumerate(texts)))).collect()]
    want = expected([t for t in texts if not t or len(t) < 70_000])
    long = [r for r in got if len(r[0]) >= 70_000]
    assert sorted((r for r in got if len(r[0]) < 70_000), key=str) == sorted(want, key=str)
    assert sorted((len(r[0]), r[1], r[3], r[4]) for r in long) == [(70_000, None, 2, 1), (70_001, None, 2, 1)]
    assert any(r[1] and r[1] != r[2] for r in want)


def test_every_batch_has_the_same_schema():
    rng = random.Random(1)
    tree = upper_planes(letter_counts(["".join(rng.choice("abcdef") for _ in range(8)) for _ in range(300)]), 4)
    # No edit of this word reaches most cells.
    far = pa.record_batch([pa.array(["zzzzzzzz"]), pa.array([3])], names=["word", "n"])
    batches = list(_dealt({8: tree})(iter([far])))
    assert len({str(batch.schema) for batch in batches}) == 1
    assert sum(batch.column("own").to_pylist().count(True) for batch in batches) == 1


def test_empty_table(spark):
    assert spelling_variants(documents(spark, [])).count() == 0
