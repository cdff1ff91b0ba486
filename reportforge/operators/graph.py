"""Link-graph analytics on an edge table ``(src, dst)``.

The graph is a directed multigraph: repeated rows are parallel edges and
``src == dst`` rows are self-loops; the vertices are every id seen as an
endpoint.  Iterative algorithms are driver-side loops over DataFrame rounds;
each round's state is written to the reliable checkpoint folder so a lost
executor costs one round, never the whole lineage.

Plan notes for large graphs:

* Degrees are plain grouped counts with map-side partial aggregation, so a hub
  target costs one partial row per task.
* PageRank keeps the weighted edges bucketed by source and the vertex state
  bucketed by id, so each round shuffles only the messages, which are combined
  per target before the exchange.  The edges of a source with a large share of
  them are spread over all tasks, and its value is broadcast to them.
* Components use the large-star / small-star rounds of Kiveris et al.
  ("Connected Components in MapReduce and Beyond", 2014): the number of
  rounds grows with log(n), not with the diameter, so long chains converge.
* Triangles are found among two or three groups of vertices at a time, so the
  shuffle holds each edge less than once per group instead of every two-edge path.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from reportforge.session import BucketedTable, bucketed_table, drop_table_entry, durable, scratch_path

# PageRank defaults: convergence tolerance on a vertex's change and reset probability.
PAGERANK_TOL = 1e-4
PAGERANK_RESET = 0.15

# PageRank rounds chained into one job between checkpoints of the state.
ROUNDS_PER_JOB = 4

# Salt groups per shuffle partition that a hub's edges may fill: a source
# holding more than 1 / (this * partitions) of the distinct edges is split.
HUB_GROUPS_PER_PARTITION = 4
# Fewer edges than this fit in any task, so their source is no hub.
HUB_LEAST_EDGES = 10_000

# Edges in a cell of three vertex groups, groups at least, and two-edge paths checked at once.
CELL_EDGES = 1_000_000
LEAST_GROUPS = 3
PATHS_AT_ONCE = 4_000_000


class IterationLimitReached(RuntimeError):
    """An iterative graph job hit its round cap before converging."""


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Distinct vertex ids: every id appearing as ``src`` or ``dst``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def vertex_degrees(edges: DataFrame, direction: str = "out") -> DataFrame:
    """In- or out-degree per vertex; parallel edges and loops count each time."""
    key = {"out": "src", "in": "dst"}[direction]
    return edges.groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("degree"))


def degree_summary(edges: DataFrame, direction: str = "out") -> DataFrame:
    """One row: the vertex of highest degree (ties: smallest id) and the degree total."""
    degrees = vertex_degrees(edges, direction)
    best = F.min(F.struct((-F.col("degree")).alias("neg"), F.col("id").alias("id")))
    summary = degrees.agg(best.alias("_best"), F.sum("degree").alias("total"))
    return summary.filter(F.col("_best").isNotNull()).select(
        F.col("_best.id").alias("id"),
        (-F.col("_best.neg")).alias("degree"),
        F.col("total").cast("bigint").alias("total"),
    )


def _partitions(edges: DataFrame) -> int:
    return int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def pagerank(
    edges: DataFrame,
    tol: float = PAGERANK_TOL,
    reset: float = PAGERANK_RESET,
    max_iter: int = 500,
    hub_edges: int | None = None,
) -> DataFrame:
    """Delta PageRank run until no vertex changes by more than ``tol``.

    Every vertex starts with rank = delta = ``reset``.  Each round a vertex whose
    delta exceeds ``tol`` sends ``delta / out_degree`` along each outgoing edge;
    a receiver's new delta is ``(1 - reset)`` times what it received and is
    added to its rank, every other delta becomes 0.  When nothing is sent, the
    ranks are scaled to sum to the number of vertices.  Raises
    ``IterationLimitReached`` after ``max_iter`` rounds.  ``hub_edges`` caps
    the distinct edges of one source that lie in one bucket (see
    ``_weighted_edges``); it changes the work layout, never the ranks.

    Rounds are chained ``ROUNDS_PER_JOB`` at a time into one job, whose
    result is written as a table in the reliable checkpoint folder; that
    truncates the plan and bounds what a lost executor costs to one batch of
    rounds.  Per-round observations keep the exact round count.
    """
    n_part = _partitions(edges)
    weighted, hubs, from_hubs = _weighted_edges(edges, n_part, hub_edges)
    tables = [weighted.name]
    try:
        return _pagerank_rounds(edges, weighted.rows, hubs, from_hubs, n_part, tol, reset, max_iter, tables)
    finally:
        for table in tables:
            drop_table_entry(edges.sparkSession, table)


def _pagerank_rounds(
    edges: DataFrame,
    weighted: DataFrame,
    hubs: DataFrame,
    from_hubs: DataFrame | None,
    n_part: int,
    tol: float,
    reset: float,
    max_iter: int,
    tables: list[str],
) -> DataFrame:
    def stored(state: DataFrame) -> BucketedTable:
        # Both the vertices and every round's sums are grouped by id, so they are dealt by it already.
        table = bucketed_table(state, ["id"], n_part, "pagerank-state", dealt=True)
        tables.append(table.name)
        return table

    obs = Observation()
    first = graph_vertices(edges).select("id", F.lit(reset).alias("rank"), F.lit(reset).alias("delta"))
    state = stored(_observed(first, obs, tol))
    stats = obs.get
    rounds = 0
    while stats["sending"] > 0:
        # Chain a few rounds into one plan and one job; the plan reads each
        # state once, so it grows linearly.  Rounds after convergence change
        # nothing, so a batch may safely run past it.  Hubs need a second look
        # at the state, which is cheap only while it is a stored table.
        batch = []
        current = state.rows
        for _ in range(ROUNDS_PER_JOB if from_hubs is None else 1):
            o = Observation()
            current = _observed(_pagerank_round(current, weighted, hubs, from_hubs, tol, 1.0 - reset), o, tol)
            batch.append(o)
        state = stored(current)
        for o in batch:
            if stats["sending"] == 0:
                break
            if rounds >= max_iter:
                raise IterationLimitReached(f"PageRank did not converge in {max_iter} rounds")
            rounds += 1
            stats = o.get
    # Read from the files, since the table's entry is dropped.
    ranks = edges.sparkSession.read.schema("id bigint, rank double").parquet(state.path)
    # From the stored state: observed sums may count a task twice when Spark repeats it.
    final = ranks.agg(F.count(F.lit(1)).alias("n"), F.sum("rank").alias("total")).first()
    if not final["n"]:
        return ranks
    scale = final["n"] / final["total"]
    return ranks.select("id", (F.col("rank") * F.lit(scale)).alias("rank"))


def _pagerank_round(
    state: DataFrame, weighted: DataFrame, hubs: DataFrame, from_hubs: DataFrame | None, tol: float, damping: float
) -> DataFrame:
    """One delta-PageRank round with one shuffle.

    State and edges lie in the same buckets, so a vertex meets its out-edges in
    place, and only if it is sending (its delta exceeds ``tol``).  Each joined row
    emits the vertex's own rank and one message; one grouped aggregate per vertex
    then takes the rank (all copies are equal) and sums the messages, combining both
    map-side.  A hub's delta goes to its edges instead: ``hubs`` has at most
    HUB_GROUPS_PER_PARTITION * partitions rows, so their deltas can be broadcast.
    """
    joined = state.join(weighted, (F.col("id") == F.col("src")) & (F.col("delta") > F.lit(tol)), "left")
    message = (F.col("w") * F.col("delta")).alias("msg")
    own = F.struct("id", "rank", F.lit(None).cast("double").alias("msg"))
    sent = F.struct(F.col("dst").alias("id"), F.lit(None).cast("double").alias("rank"), message)
    parts = joined.select(F.inline(F.when(F.col("dst").isNull(), F.array(own)).otherwise(F.array(own, sent))))
    if from_hubs is not None:
        deltas = state.join(F.broadcast(hubs), "id", "left_semi").filter(F.col("delta") > tol).select(F.col("id").alias("src"), "delta")
        from_each = from_hubs.join(F.broadcast(deltas), "src")
        parts = parts.unionByName(from_each.select(F.col("dst").alias("id"), F.lit(None).cast("double").alias("rank"), message))
    totals = parts.groupBy("id").agg(F.max("rank").alias("rank"), F.sum("msg").alias("recv"))
    new_delta = F.lit(damping) * F.coalesce(F.col("recv"), F.lit(0.0))
    return totals.select("id", (F.col("rank") + new_delta).alias("rank"), new_delta.alias("delta"))


def _observed(state: DataFrame, obs: Observation, tol: float) -> DataFrame:
    """``state`` reporting the number of vertices still sending to ``obs``."""
    return state.observe(obs, F.count_if(F.col("delta") > tol).alias("sending"))


def _weighted_edges(edges: DataFrame, n_part: int, hub_edges: int | None) -> tuple[BucketedTable, DataFrame, DataFrame | None]:
    """The distinct edges ``(src, dst, w)`` with ``w`` = multiplicity / out-degree, laid out for the rounds.

    Returns ``(weighted, hubs, from_hubs)``.  A source with more than ``hub_edges``
    distinct targets (default: the distinct edge count over
    ``HUB_GROUPS_PER_PARTITION`` times the partition count, at least
    ``HUB_LEAST_EDGES``) is a hub.  Its edges are
    in ``from_hubs``, spread over all tasks by target, so no task holds a hub's whole
    edge list; without hubs that is None.  All other edges are in ``weighted``, a
    table bucketed by source that the rounds never shuffle.  ``hubs(id)`` has at most
    ``HUB_GROUPS_PER_PARTITION * n_part`` rows when ``hub_edges`` is the default,
    since every hub owns more than ``hub_edges`` edges.
    """
    out_degree = vertex_degrees(edges, "out").withColumnRenamed("id", "src")
    obs = Observation()
    pairs = durable(
        edges.groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("mult"))
        .join(out_degree, "src")
        .select("src", "dst", (F.col("mult") / F.col("degree")).alias("w"))
        .observe(obs, F.count(F.lit(1)).alias("m"))
    )
    if hub_edges is None:
        m = int(obs.get["m"] or 0)
        hub_edges = max(HUB_LEAST_EDGES, -(-m // (HUB_GROUPS_PER_PARTITION * n_part)))
    fan = pairs.groupBy("src").agg(F.count(F.lit(1)).alias("fan"))
    hubs = durable(fan.filter(F.col("fan") > hub_edges).select(F.col("src").alias("id")))
    if hubs.isEmpty():
        return bucketed_table(pairs, ["src"], n_part, "pagerank-edges"), hubs, None
    by_source = F.broadcast(hubs.withColumnRenamed("id", "src"))
    weighted = bucketed_table(pairs.join(by_source, "src", "left_anti"), ["src"], n_part, "pagerank-edges")
    return weighted, hubs, durable(pairs.join(by_source, "src", "left_semi").repartition(n_part, "dst"))


def link_distances(edges: DataFrame) -> DataFrame:
    """(id, distance): links between each vertex and the one of highest out-degree, in either direction.

    Breadth-first: each round stores the vertices one link further out.  A
    neighbour of the last level lies in that level, the one before or the next,
    so a round compares against two levels only.  Vertices out of reach have no row.
    """
    spark = edges.sparkSession
    either = durable(_canonical_undirected(edges))
    either = either.unionByName(either.select(F.col("b").alias("a"), F.col("a").alias("b")))
    path = scratch_path(spark, "link-distances")

    def saved(level: DataFrame, distance: int) -> DataFrame:
        folder = f"{path}/distance={distance}"
        level.select("id").write.parquet(folder)
        return spark.read.schema(edges.select(F.col("src").alias("id")).schema).parquet(folder)

    distance = 0
    level = saved(degree_summary(edges, "out"), distance)
    before = level
    while not level.isEmpty():
        distance += 1
        next_to = either.join(level.withColumnRenamed("id", "a"), "a", "left_semi").select(F.col("b").alias("id")).distinct()
        before, level = level, saved(next_to.join(before.unionByName(level), "id", "left_anti"), distance)
    return spark.read.schema("id bigint, distance int").parquet(path)


def _canonical_undirected(edges: DataFrame) -> DataFrame:
    """Distinct undirected edges ``(a, b)`` with ``a > b``; loops dropped."""
    return (
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    # For each vertex u, m(u) is the smallest of u and its neighbours; every
    # larger neighbour v of u is re-linked to m(u).
    mins = e.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("m"))
    linked = e.join(mins, "b", "left").select(
        "a", F.coalesce(F.col("m"), F.col("b")).alias("b")
    )
    return linked.distinct()


def _small_star(e: DataFrame) -> DataFrame:
    # For each vertex u with smaller neighbours, u and those neighbours are all
    # re-linked to the smallest of them.
    mins = e.groupBy("a").agg(F.min("b").alias("m"))
    leaves = e.join(mins, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    centres = mins.select("a", F.col("m").alias("b"))
    return leaves.filter(F.col("a") != F.col("b")).unionByName(centres).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    # A star forest: no vertex links to two smaller ones, and no vertex is
    # both a leaf (larger end) and a centre (smaller end).  One aggregate per
    # vertex answers both, combined map-side, in a single job.
    roles = e.select(F.col("a").alias("v"), F.lit(1).alias("as_a"), F.lit(0).alias("as_b")).unionByName(
        e.select(F.col("b").alias("v"), F.lit(0).alias("as_a"), F.lit(1).alias("as_b"))
    )
    per_vertex = roles.groupBy("v").agg(F.sum("as_a").alias("na"), F.sum("as_b").alias("nb"))
    return per_vertex.filter((F.col("na") > 1) | ((F.col("na") > 0) & (F.col("nb") > 0))).isEmpty()


def connected_components(edges: DataFrame, max_iter: int = 200) -> DataFrame:
    """Weakly connected component per vertex, labelled by its smallest vertex id.

    Alternates large-star and small-star rounds until every component is a
    star around its minimum; raises ``IterationLimitReached`` after
    ``max_iter`` rounds.
    """
    current = durable(_canonical_undirected(edges))
    for _ in range(max_iter):
        if _is_star_forest(current):
            break
        current = durable(_small_star(_large_star(current)))
    else:
        raise IterationLimitReached(f"components did not converge in {max_iter} rounds")
    parent = current.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return graph_vertices(edges).join(parent, "id", "left").select(
        "id", F.coalesce(F.col("component"), F.col("id")).alias("component")
    )


def _cell_triangles(cell: pa.Table) -> pa.Table:
    """(id, triangles) of the triangles among the cell's edges, except those whose edges are all a ``copy``.

    Vertices are ranked by degree and every edge leads to the higher one, so few
    edges leave any vertex; two of them are a triangle if an edge joins their ends.
    """
    first, second = cell.column("a").to_numpy(), cell.column("b").to_numpy()
    ids, ends = np.unique(np.concatenate([first, second]), return_inverse=True)
    rank = np.empty(len(ids), np.int64)
    rank[np.argsort(np.bincount(ends), kind="stable")] = np.arange(len(ids))
    ends = np.sort(rank[ends].reshape(2, -1), axis=0)
    keys = ends[0] * len(ids) + ends[1]
    order = np.argsort(keys)
    keys, copy = keys[order], cell.column("copy").to_numpy()[order]
    low, high = np.divmod(keys, len(ids))
    # How many later edges leave the same vertex, for every edge.
    later = np.searchsorted(low, low, side="right") - np.arange(len(low)) - 1
    paths = np.cumsum(later)
    counts = np.zeros(len(ids), np.int64)
    start = 0
    while start < len(low):
        # A bounded number of two-edge paths at a time.
        end = max(start + 1, int(np.searchsorted(paths, (paths[start - 1] if start else 0) + PATHS_AT_ONCE, side="right")))
        edge = np.repeat(np.arange(start, end), later[start:end])
        step = np.arange(len(edge)) - np.repeat(np.cumsum(later[start:end]) - later[start:end], later[start:end])
        other = edge + step + 1
        closing = high[edge] * len(ids) + high[other]
        at = np.minimum(np.searchsorted(keys, closing), len(keys) - 1)
        # Edges that meet within one group have their third edge there too, so two tell.
        found = (keys[at] == closing) & ~(copy[edge] & copy[other])
        corners = np.stack([low[edge[found]], high[edge[found]], high[other[found]]])
        counts += np.bincount(corners.ravel(), minlength=len(ids))
        start = end
    counts = counts[rank]
    return pa.table({"id": ids[counts > 0], "triangles": counts[counts > 0]})


def _cells(und: DataFrame, groups: int) -> DataFrame:
    """(a, b, copy, cell): every edge once for each of the ``groups`` but that of ``a``.

    Three groups form a cell with the edges between them, two groups one with all
    their edges.  So every triangle lies in one cell, unless its corners share a
    group: that group's own edges are in its cell with each other group, and in
    all of these but one they are marked ``copy``.  ``cell`` is one number, since
    every copy carries it through the shuffle.
    """

    def group(vertex: str) -> Column:
        return F.pmod(F.xxhash64(vertex), F.lit(groups))

    dealt = und.select("a", "b", group("a").alias("ga"), group("b").alias("gb"), F.explode(F.sequence(F.lit(1), F.lit(groups - 1))).alias("step"))
    met = dealt.withColumn("gc", (F.col("ga") + F.col("step")) % groups)
    low, high = F.least("ga", "gb", "gc"), F.greatest("ga", "gb", "gc")
    middle = F.col("ga") + F.col("gb") + F.col("gc") - low - high
    # With two groups only, the middle one is the lower one or the higher one; both mean the same cell.
    middle = F.when(middle == high, low).otherwise(middle)
    copy = (F.col("ga") == F.col("gb")) & (F.col("step") > 1)
    return met.select("a", "b", copy.alias("copy"), ((high * groups + middle) * groups + low).alias("cell"))


def triangle_counts(edges: DataFrame, cell_edges: int = CELL_EDGES) -> DataFrame:
    """Triangles through every vertex, ignoring direction, parallel edges and loops; zeros kept.

    Vertices are dealt into groups, and the triangles are counted in cells of two or
    three groups.  An edge is copied less than once per group, however many paths lead
    through its ends, and a hub's edges are spread over all cells of its group.
    """
    obs = Observation()
    und = durable(_canonical_undirected(edges).observe(obs, F.count(F.lit(1)).alias("m")))
    # A cell holds at most about 6 / groups**2 of all edges.
    groups = max(LEAST_GROUPS, math.ceil(math.sqrt(6 * int(obs.get["m"] or 0) / cell_edges)))
    found = _cells(und, groups).groupBy("cell").applyInArrow(_cell_triangles, "id bigint, triangles bigint")
    per_vertex = found.groupBy("id").agg(F.sum("triangles").alias("triangles"))
    return graph_vertices(edges).join(per_vertex, "id", "left").select(
        "id", F.coalesce(F.col("triangles"), F.lit(0)).cast("bigint").alias("triangles")
    )


def top_vertices(df: DataFrame, value: str, k: int = 5) -> DataFrame:
    """The ``k`` vertices with the largest ``value``; ties by smallest id."""
    return df.orderBy(F.col(value).desc(), F.col("id").asc()).limit(k)


# Reference SQL (DuckDB dialect) over a table named links.
GRAPH_VERTICES_SQL = "SELECT DISTINCT src AS id FROM links UNION SELECT DISTINCT dst FROM links"

OUT_DEGREES_SQL = "SELECT src AS id, COUNT(*) AS degree FROM links GROUP BY src"

IN_DEGREES_SQL = "SELECT dst AS id, COUNT(*) AS degree FROM links GROUP BY dst"

OUT_DEGREE_SUMMARY_SQL = """
WITH d AS (SELECT src AS id, COUNT(*) AS degree FROM links GROUP BY src)
SELECT id, degree, (SELECT CAST(SUM(degree) AS BIGINT) FROM d) AS total
FROM d ORDER BY degree DESC, id ASC LIMIT 1
"""

IN_DEGREE_SUMMARY_SQL = """
WITH d AS (SELECT dst AS id, COUNT(*) AS degree FROM links GROUP BY dst)
SELECT id, degree, (SELECT CAST(SUM(degree) AS BIGINT) FROM d) AS total
FROM d ORDER BY degree DESC, id ASC LIMIT 1
"""

CONNECTED_COMPONENTS_SQL = """
WITH RECURSIVE
e AS (SELECT src AS u, dst AS v FROM links UNION SELECT dst, src FROM links),
vs AS (SELECT src AS id FROM links UNION SELECT dst FROM links),
seeds AS (SELECT id FROM vs WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.u = vs.id AND e.v < vs.id)),
walk(id, label) AS (
  SELECT id, id FROM seeds
  UNION
  SELECT e.v, walk.label FROM walk JOIN e ON e.u = walk.id)
SELECT id, MIN(label) AS component FROM walk GROUP BY id
"""

_TRIANGLES_BODY = """
WITH und AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM links WHERE src <> dst),
tri AS (SELECT e1.a AS x, e1.b AS y, e2.b AS z FROM und e1
        JOIN und e2 ON e2.a = e1.a AND e2.b > e1.b
        JOIN und e3 ON e3.a = e1.b AND e3.b = e2.b),
c AS (SELECT id, COUNT(*) AS n FROM (SELECT x AS id FROM tri UNION ALL SELECT y FROM tri
                                     UNION ALL SELECT z FROM tri) t GROUP BY id),
vs AS (SELECT src AS id FROM links UNION SELECT dst FROM links)
"""

TRIANGLE_COUNTS_ALL_SQL = _TRIANGLES_BODY + """
SELECT vs.id, CAST(COALESCE(c.n, 0) AS BIGINT) AS triangles FROM vs LEFT JOIN c ON c.id = vs.id
"""

TRIANGLE_COUNTS_TOP_SQL = TRIANGLE_COUNTS_ALL_SQL + " ORDER BY triangles DESC, id ASC LIMIT 5"

_PAGERANK_BODY = """
WITH RECURSIVE
od AS (SELECT src, COUNT(*) AS d FROM links GROUP BY src),
w AS (SELECT l.src, l.dst, COUNT(*) / ANY_VALUE(od.d) AS w FROM links l JOIN od ON od.src = l.src
      GROUP BY l.src, l.dst),
vs AS (SELECT src AS id FROM links UNION SELECT dst FROM links),
steps(it, id, delta) AS (
  SELECT 0, id, 0.15::DOUBLE FROM vs
  UNION ALL
  SELECT ANY_VALUE(s.it) + 1, w.dst, 0.85 * SUM(w.w * s.delta)
  FROM steps s JOIN w ON w.src = s.id
  WHERE s.delta > 1e-4
  GROUP BY w.dst),
r AS (SELECT id, SUM(delta) AS rank FROM steps GROUP BY id)
"""

PAGERANK_ALL_SQL = _PAGERANK_BODY + """
SELECT id, rank * (SELECT COUNT(*) FROM r) / (SELECT SUM(rank) FROM r) AS rank FROM r
"""

PAGERANK_TOP_SQL = PAGERANK_ALL_SQL + " ORDER BY rank DESC, id ASC LIMIT 5"
