"""Near-duplicate components against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from reportforge.llm import near_dedup
from reportforge.llm.near_dedup import join_sets, near_components, range_signatures, shingle_set
from tests.llm.rows import documents, sentence


def brute_components(rows, size, percent):
    sets = {}
    for doc, text in rows:
        words = (text or "").encode().lower().split()
        runs = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
        sets[doc] = runs
    label = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {d: new if x == old else x for d, x in label.items()}
    return {d: (len(s), label[d]) for d, s in sets.items()}


def near_copies(rng, n):
    rows = []
    for _ in range(n):
        if rows and rng.random() < 0.7:
            words = rng.choice(rows)[1].split()
            for _ in range(rng.randrange(5)):
                if words:
                    words[rng.randrange(len(words))] = rng.choice(["x", "Y", "w1 w2"])
            text = " ".join(words)
        else:
            text = " ".join(sentence(rng, rng.choice([0, 1, 2, 6, 9, 14, 25, 60, 200])))
        rows.append((len(rows) * 3, text))
    return rows


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_components_match_all_pairs(spark, size, percent, monkeypatch):
    rows = [*near_copies(random.Random(size), 350), (5000, None), (5001, " \n"), (5002, "ONE two"), (5003, "one\tTWO"), (5004, "É é"), (5005, "é é")]
    got = near_components(documents(spark, rows).repartition(5), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_components(rows, size, percent)
    # Regions larger than a block give the same result.
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 500)
    again = near_components(documents(spark, rows), size, percent).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def test_linked_sets_share_a_signature():
    rng = np.random.default_rng(4)
    for percent in (80, 90):
        for n in [*range(1, 60), 100, 333, 1000]:
            base = np.unique(rng.integers(0, 2**64, n, dtype=np.uint64))
            for _ in range(20):
                # Exchange, drop or add as many shingles as a link allows.
                allowed = len(base) * (100 - percent) // (100 + percent)
                other = np.unique(np.concatenate([rng.permutation(base)[allowed:], rng.integers(0, 2**64, allowed, dtype=np.uint64)]))
                part = rng.permutation(base)[: max(1, -(-len(base) * percent // 100))]
                for near in (other, np.unique(part)):
                    groups = [[(set(n.tolist()), least) for n, least in range_signatures(s, percent)] for s in (base, near)]
                    assert any(len(a & b) >= max(x, y) for a, x in groups[0] for b, y in groups[1])


def test_cells_with_pivots_lose_no_link():
    rng = np.random.default_rng(5)
    centres = [rng.choice(5000, 120, replace=False) for _ in range(12)]
    sets = []
    for i in range(500):
        kept = rng.permutation(centres[i % 12])[: 120 - rng.integers(0, 25)]
        sets.append(np.unique(np.concatenate([kept, rng.choice(5000, rng.integers(0, 12))])).astype(np.uint64))
    got = join_sets(sets, 90)
    label = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            shared = len(np.intersect1d(sets[i], sets[j]))
            if 100 * shared >= 90 * (len(sets[i]) + len(sets[j]) - shared) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    assert got == label


def test_odd_tables(spark):
    assert near_components(documents(spark, [])).count() == 0
    got = near_components(documents(spark, [(None, "a b c"), (None, "a b c"), (4, "a b c"), (4, "a b c"), (7, "a b c")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 0), (4, 4), (4, 4), (7, 4)]
    assert len(shingle_set("word " * 100_000, 3)) == 1
