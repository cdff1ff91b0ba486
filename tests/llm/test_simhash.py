"""SimHash components against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from reportforge.llm import simhash
from reportforge.llm.simhash import fingerprint, groups_within, near_rows, simhash_components
from tests.llm.rows import documents, sentence


def plain_fingerprint(text, size):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    runs = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(run.encode(), seed=42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints, radius):
    """Smallest position that links reach from each one, by comparing all pairs."""
    found = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, one in enumerate(prints):
            for j, other in enumerate(prints):
                if (one ^ other).bit_count() <= radius and found[i] < found[j]:
                    found[j], changed = found[i], True
    return found


@pytest.mark.parametrize("radius", [1, 3, 4, 7])
def test_blocks_find_every_pair(radius):
    rng = random.Random(radius)
    prints = {rng.getrandbits(64) for _ in range(60)}
    prints |= {p ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 9))) for p in list(prints) for _ in range(2)}
    ordered = sorted(prints)
    near = near_rows(np.array(ordered, dtype=np.uint64), radius)
    for i, one in enumerate(ordered):
        want = sum(1 << j for j, other in enumerate(ordered) if i != j and (one ^ other).bit_count() <= radius)
        assert near.get(i, 0) == want
    first = dict(groups_within(near))
    assert [first.get(i, i) for i in range(len(ordered))] == components(ordered, radius)


def test_components_match_a_comparison_of_all_pairs(spark, monkeypatch):
    rng = random.Random(7)
    rows = []
    for i in range(40):
        words = sentence(rng, 150)
        rows.append((i * 5, " ".join(words)))
        for copy in range(rng.randrange(4)):
            words[rng.randrange(150)] = f"new{i}"
            rows.append((i * 5 + 1 + copy, "  ".join(words).title()))
    rows += [(500, None), (501, ""), (502, " \n"), (503, "Two wörds"), (504, "two\twörds"), (505, "é É"), (None, "two wörds")]
    rows += [(600 + i, "hot copy of one text") for i in range(200)] + [(1, "hot copy of one text"), (900, "long text here " * 60_000)]
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 4)
    prints = [plain_fingerprint(text, 3) for _, text in rows]
    groups: dict[int, list] = {}
    first = components(prints, 3)
    for (doc_id, _), group in zip(rows, first, strict=True):
        groups.setdefault(group, []).append(doc_id)
    want = [(doc_id, f"{p:016x}", min(i for i in groups[g] if i is not None)) for (doc_id, _), p, g in zip(rows, prints, first, strict=True)]
    got = [tuple(r) for r in simhash_components(documents(spark, rows), shingle_words=3).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert len(groups) < len(set(prints))


def test_long_texts_are_counted_in_parts(monkeypatch):
    text = " ".join(sentence(random.Random(3), 2000))
    monkeypatch.setattr(simhash, "COUNTED_SHINGLES", 255)
    assert fingerprint(text, 3) == plain_fingerprint(text, 3)


def test_empty_table(spark):
    assert simhash_components(documents(spark, [])).count() == 0
