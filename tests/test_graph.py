"""Graph operators against a worked example and brute-force versions on random graphs."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from reportforge.operators import graph as ops
from reportforge.session import bucketed_table, drop_table_entry
from tests.conftest import assert_same_rows

# A small multigraph with a repeated edge, a self-loop and two components.
EXAMPLE = [(1, 2), (1, 2), (2, 1), (2, 3), (3, 1), (3, 4), (5, 6), (7, 7)]
EXAMPLE_RANKS = {1: 1.249539, 2: 1.360638, 3: 0.876979, 4: 0.671268, 5: 0.298708, 6: 0.552610, 7: 1.990259}


def edges_frame(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def brute_pagerank(pairs, tol=1e-4, reset=0.15):
    verts = sorted({v for e in pairs for v in e})
    out = {v: [d for s, d in pairs if s == v] for v in verts}
    rank = {v: reset for v in verts}
    delta = {v: reset for v in verts}
    while any(delta[v] > tol for v in verts):
        recv = {v: 0.0 for v in verts}
        for v in verts:
            if delta[v] > tol:
                for d in out[v]:
                    recv[d] += delta[v] / len(out[v])
        delta = {v: (1 - reset) * recv[v] for v in verts}
        for v in verts:
            rank[v] += delta[v]
    total = sum(rank.values())
    return {v: rank[v] * len(verts) / total for v in verts}


def brute_components(pairs):
    verts = {v for e in pairs for v in e}
    parent = {v: v for v in verts}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in verts}


def brute_triangles(pairs):
    verts = sorted({v for e in pairs for v in e})
    adj = {frozenset(e) for e in pairs if e[0] != e[1]}
    count = {v: 0 for v in verts}
    for a, b, c in itertools.combinations(verts, 3):
        if {frozenset((a, b)), frozenset((b, c)), frozenset((a, c))} <= adj:
            for v in (a, b, c):
                count[v] += 1
    return count


def random_graph(seed, n=25, m=60):
    rnd = random.Random(seed)
    pairs = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(m)]
    # a few repeated edges and self-loops on purpose
    pairs += pairs[:5] + [(3, 3), (n + 5, n + 5)]
    return pairs


def test_pagerank_example(spark):
    got = {r["id"]: r["rank"] for r in ops.pagerank(edges_frame(spark, EXAMPLE)).collect()}
    assert set(got) == set(EXAMPLE_RANKS)
    for v, want in EXAMPLE_RANKS.items():
        assert got[v] == pytest.approx(want, abs=1e-6)


@pytest.mark.parametrize("seed", [1, 2])
def test_pagerank_matches_brute_force(spark, seed):
    pairs = random_graph(seed)
    got = {r["id"]: r["rank"] for r in ops.pagerank(edges_frame(spark, pairs)).collect()}
    want = brute_pagerank(pairs)
    assert got.keys() == want.keys()
    for v in want:
        assert got[v] == pytest.approx(want[v], abs=1e-9)


def test_pagerank_splits_hub_sources(spark):
    # vertex 0 points at 60 targets, which point back at a few vertices
    pairs = [(0, i) for i in range(1, 61)] + [(i, i % 3) for i in range(1, 61)] + [(0, 5), (7, 7)]
    want = brute_pagerank(pairs)
    for hub_edges in (None, 4):
        got = {r["id"]: r["rank"] for r in ops.pagerank(edges_frame(spark, pairs), hub_edges=hub_edges).collect()}
        assert got.keys() == want.keys()
        for v in want:
            assert got[v] == pytest.approx(want[v], abs=1e-9)


@pytest.fixture
def no_broadcast(spark):
    """Plans as for sides too large to broadcast."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def test_pagerank_round_has_one_shuffle(spark, no_broadcast):
    edges = edges_frame(spark, [(i, (i * 7 + k) % 500) for i in range(500) for k in (1, 2)])
    weighted, hubs, from_hubs = ops._weighted_edges(edges, ops._partitions(edges), None)
    assert from_hubs is None
    start = ops.graph_vertices(edges).selectExpr("id", "0.15D AS rank", "0.15D AS delta")
    state = bucketed_table(start, ["id"], ops._partitions(edges), "state", dealt=True)
    one = ops._pagerank_round(state.rows, weighted.rows, hubs, None, 1e-4, 0.85)
    two = ops._pagerank_round(one, weighted.rows, hubs, None, 1e-4, 0.85)
    for rounds, df in ((1, one), (2, two)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hash") == rounds, plan
    for table in (weighted, state):
        drop_table_entry(spark, table.name)


def test_pagerank_round_cap_raises(spark):
    with pytest.raises(ops.IterationLimitReached):
        ops.pagerank(edges_frame(spark, EXAMPLE), max_iter=2).collect()


def test_pagerank_top_breaks_ties_by_id(spark):
    # every vertex of a 6-cycle has rank 1; the top five are the smallest ids
    cycle = [(i, (i + 1) % 6) for i in range(6)]
    top = ops.top_vertices(ops.pagerank(edges_frame(spark, cycle)), "rank", 5).collect()
    assert [r["id"] for r in top] == [0, 1, 2, 3, 4]


def test_components_example(spark):
    got = {r["id"]: r["component"] for r in ops.connected_components(edges_frame(spark, EXAMPLE)).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 5, 7: 7}


def test_components_resolve_long_chain(spark):
    # a chain numbered so that the smallest id sits in the middle
    order = list(range(200, 100, -1)) + list(range(1, 101))
    chain = [(order[i], order[i + 1]) for i in range(len(order) - 1)]
    got = {r["id"]: r["component"] for r in ops.connected_components(edges_frame(spark, chain)).collect()}
    assert set(got.values()) == {1}
    assert len(got) == 200


@pytest.mark.parametrize("seed", [3, 4, 5])
def test_components_match_union_find(spark, seed):
    pairs = random_graph(seed, n=60, m=45)
    got = {r["id"]: r["component"] for r in ops.connected_components(edges_frame(spark, pairs)).collect()}
    assert got == brute_components(pairs)


def test_triangles_example(spark):
    got = {r["id"]: r["triangles"] for r in ops.triangle_counts(edges_frame(spark, EXAMPLE)).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 0, 5: 0, 6: 0, 7: 0}


@pytest.mark.parametrize("seed,cell_edges", [(6, 1_000_000), (7, 20)])
def test_triangles_match_brute_force(spark, monkeypatch, seed, cell_edges):
    monkeypatch.setattr(ops, "PATHS_AT_ONCE", cell_edges)
    pairs = random_graph(seed, n=15, m=70)
    got = {r["id"]: r["triangles"] for r in ops.triangle_counts(edges_frame(spark, pairs), cell_edges).collect()}
    assert got == brute_triangles(pairs)


def test_no_triangles_without_edges(spark):
    assert ops.triangle_counts(edges_frame(spark, [])).count() == 0
    assert [tuple(r) for r in ops.triangle_counts(edges_frame(spark, [(1, 1)])).collect()] == [(1, 0)]


@pytest.mark.parametrize("groups", [3, 6])
def test_triangle_cells_hold_an_edge_less_than_once_per_group(spark, groups):
    und = spark.createDataFrame(list(itertools.combinations(range(40), 2)), "b bigint, a bigint")
    cells = ops._cells(und, groups)
    assert cells.count() == (groups - 1) * 780
    # One number tells apart every two and every three groups, and goes with the edge alone.
    assert cells.columns == ["a", "b", "copy", "cell"]
    assert cells.select("cell").distinct().count() == math.comb(groups, 2) + math.comb(groups, 3)


def test_triangles_with_missing_ends(spark):
    pairs = [(1, 2), (2, 3), (3, 1), (1, None), (None, None), (4, None)]
    got = {r["id"]: r["triangles"] for r in ops.triangle_counts(edges_frame(spark, pairs)).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 0, None: 0}


def test_triangles_around_a_hub(spark):
    # a wheel: hub 0 joined to a 30-cycle; the hub lies on 30 triangles
    rim = [(i, i % 30 + 1) for i in range(1, 31)]
    spokes = [(0, i) for i in range(1, 31)]
    got = {r["id"]: r["triangles"] for r in ops.triangle_counts(edges_frame(spark, rim + spokes)).collect()}
    assert got[0] == 30
    assert all(got[i] == 2 for i in range(1, 31))


def test_degree_summaries(spark):
    e = edges_frame(spark, EXAMPLE)
    out = ops.degree_summary(e, "out").collect()
    assert [tuple(r) for r in out] == [(1, 2, 8)]
    inn = ops.degree_summary(e, "in").collect()
    assert [tuple(r) for r in inn] == [(1, 2, 8)]
    empty = ops.degree_summary(edges_frame(spark, []), "out").collect()
    assert empty == []


def test_pagerank_reference_sql(spark, tmp_path):
    pairs = random_graph(11, n=12, m=30)
    edges_frame(spark, pairs).write.parquet(str(tmp_path / "links.parquet"))
    got = ops.pagerank(spark.read.parquet(str(tmp_path / "links.parquet")))
    assert_same_rows(got, str(tmp_path), ops.PAGERANK_ALL_SQL)


def test_graph_report_sections(spark, tmp_path):
    from reportforge.plans import graph_reports

    edges_frame(spark, EXAMPLE).write.parquet(str(tmp_path / "links.parquet"))
    rows = graph_reports.graph_report(spark, str(tmp_path)).collect()
    by = {}
    for r in rows:
        by.setdefault(r["section"], []).append(r)
    assert by["vertices"][0]["value"] == 7 and by["edges"][0]["value"] == 8
    assert [(r["position"], r["id"]) for r in sorted(by["pagerank"], key=lambda r: r["position"])] == [
        (1, 7), (2, 2), (3, 1), (4, 3), (5, 4)
    ]
    assert {(r["id"], r["value"]) for r in by["components"]} == {(1, 4.0), (5, 2.0), (7, 1.0)}
    assert by["component_count"][0]["value"] == 3
    assert sorted(r["id"] for r in by["triangles"] if r["value"] == 1) == [1, 2, 3]


def test_link_distances_match_breadth_first_search(spark):
    golden = [(1, 2), (1, 2), (2, 1), (2, 3), (3, 1), (3, 4), (5, 6), (7, 7)]
    chain = [(0, i) for i in range(1, 9)] + [(i, i + 1) for i in range(8, 14)] + [(20, 21)]
    for edges in (golden, chain, []):
        near = {}
        for a, b in edges:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
        degree = {}
        for a, _ in edges:
            degree[a] = degree.get(a, 0) + 1
        want, level = {}, sorted(degree, key=lambda v: (-degree[v], v))[:1]
        while level:
            want |= dict.fromkeys(level, max(want.values(), default=-1) + 1)
            level = {n for v in level for n in near[v]} - set(want)
        df = spark.createDataFrame(edges, "src bigint, dst bigint")
        assert {r["id"]: r["distance"] for r in ops.link_distances(df).collect()} == want
