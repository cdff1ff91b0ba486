"""Mixing: budgets against step-by-step resharing, and documents near them."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from reportforge.llm.mixing import mix_documents
from tests.llm.rows import documents, sentence


def brute_targets(sizes, weights, share, repeats):
    """Give out the budget by weight; what is above a limit goes to the others."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_names = {}, share * sum(sizes.values()), list(names)
    while open_names:
        total = sum(weight[s] for s in open_names)
        full = [s for s in open_names if left * weight[s] / total >= repeats * sizes[s]]
        if not full:
            return target | {s: left * weight[s] / total for s in open_names}
        for s in full:
            target[s] = repeats * sizes[s]
            left -= target[s]
            open_names.remove(s)
    return target


def rows(n=1500):
    rng = random.Random(11)
    names = ["a", "b", "Z", "é", None, "hot", "hot", "hot"]
    made = [(i, " ".join(sentence(rng, rng.choice([0, 5, 20, 60]))), rng.choice(names)) for i in range(n)]
    return [*made, (n, None, "a"), (n + 1, "only words here", "tiny"), (None, "x y", "a"), (3, made[3][1], made[3][2])]


def test_sources_reach_their_targets(spark):
    table = rows()
    got = mix_documents(documents(spark, table)).collect()
    assert len(got) == len(table)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for _, text, source in table:
        sizes[source] += len((text or "").split())
    for r in got:
        assert 0 <= r.copies <= 2 and r.source_size == sizes[r.source]
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    want = brute_targets(sizes, (5, 2, 1), 1.5, 2)
    for source, size in sizes.items():
        assert target[source] == pytest.approx(want[source])
        assert abs(taken[source] - target[source]) <= max(60, 0.02 * size)
    again = mix_documents(documents(spark, table[::-1]).repartition(7)).collect()
    assert sorted((str(r.doc_id), r.copies) for r in again) == sorted((str(r.doc_id), r.copies) for r in got)


def test_larger_budgets_keep_what_smaller_ones_took(spark):
    table = documents(spark, rows(400))
    small, large = ({r.key: r.copies for r in mix_documents(table, share=s).collect()} for s in (0.4, 0.9))
    assert all(large[k] >= n for k, n in small.items()) and sum(large.values()) > sum(small.values())


def test_few_long_documents_end_within_half_a_document(spark):
    rng = random.Random(5)
    sizes = [rng.choice([30, 200, 900]) for _ in range(240)]
    table = [(i, " ".join(sentence(rng, n)), f"s{i % 20}") for i, n in enumerate(sizes)]
    taken, target = defaultdict(int), {}
    for r in mix_documents(documents(spark, table)).collect():
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 450 for s in target)


def test_odd_tables(spark):
    assert mix_documents(documents(spark, [])).count() == 0
    assert [r.target for r in mix_documents(documents(spark, [(1, None), (2, " ")])).collect()] == [0.0, 0.0]
