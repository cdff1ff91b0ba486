"""Link-graph jobs over the ``links`` edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportforge.operators import graph as ops
from reportforge.session import durable, read_table, run_concurrently


def _links(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "links")


def graph_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct vertex ids of the link graph."""
    return ops.graph_vertices(_links(spark, base_dir))


def out_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-degree of every vertex with outgoing edges."""
    return ops.vertex_degrees(_links(spark, base_dir), "out")


def in_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-degree of every vertex with incoming edges."""
    return ops.vertex_degrees(_links(spark, base_dir), "in")


def out_degree_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vertex of highest out-degree and the out-degree total."""
    return ops.degree_summary(_links(spark, base_dir), "out")


def in_degree_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vertex of highest in-degree and the in-degree total."""
    return ops.degree_summary(_links(spark, base_dir), "in")


def pagerank_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of every vertex at tolerance 1e-4."""
    return ops.pagerank(_links(spark, base_dir))


def pagerank_top(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The five vertices of highest PageRank."""
    return ops.top_vertices(ops.pagerank(_links(spark, base_dir)), "rank", k)


def connected_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weakly connected component of every vertex, labelled by its smallest id."""
    return ops.connected_components(_links(spark, base_dir))


def triangle_counts_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Triangles through every vertex."""
    return ops.triangle_counts(_links(spark, base_dir))


def triangle_counts_top(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The five vertices on the most triangles."""
    return ops.top_vertices(ops.triangle_counts(_links(spark, base_dir)), "triangles", k)


def link_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links separating every reachable vertex from the best-connected one."""
    return ops.link_distances(_links(spark, base_dir))


def graph_report(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The whole graph job in one run, as long-form rows ``(section, position, id, value)``.

    Sections: ``vertices`` and ``edges`` (counts), ``out_degree`` and
    ``in_degree`` (leader and total), ``pagerank`` (top ``k``), ``components``
    (the ``k`` largest components by size, labelled by smallest id, plus their
    count) and ``triangles`` (top ``k``).  The edge table is read once and
    materialised in the checkpoint folder, and every section reads that copy.
    """
    edges = durable(_links(spark, base_dir))

    def rows(df: DataFrame, section: str, value: str, order: list) -> DataFrame:
        # The window numbers only the k rows left after the top-k limit.
        ranked = df.orderBy(*order).limit(k)
        return ranked.select(
            F.lit(section).alias("section"),
            F.row_number().over(Window.orderBy(*order)).alias("position"),
            F.col("id").cast("bigint").alias("id"),
            F.col(value).cast("double").alias("value"),
        )

    vertices = ops.graph_vertices(edges)
    counts = vertices.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("vertices").alias("section"), F.lit(1).alias("position"),
        F.lit(None).cast("bigint").alias("id"), F.col("n").cast("double").alias("value"),
    ).unionByName(
        edges.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("edges").alias("section"), F.lit(1).alias("position"),
            F.lit(None).cast("bigint").alias("id"), F.col("n").cast("double").alias("value"),
        )
    )
    parts = [counts]
    for direction in ("out", "in"):
        s = ops.degree_summary(edges, direction)
        parts.append(
            s.select(
                F.lit(f"{direction}_degree").alias("section"), F.lit(1).alias("position"),
                "id", F.col("degree").cast("double").alias("value"),
            ).unionByName(
                s.select(
                    F.lit(f"{direction}_degree_total").alias("section"), F.lit(1).alias("position"),
                    F.lit(None).cast("bigint").alias("id"), F.col("total").cast("double").alias("value"),
                )
            )
        )
    # The two iterative jobs are independent; their rounds run side by side.
    ranks, comps = run_concurrently(
        [lambda: ops.pagerank(edges), lambda: durable(ops.connected_components(edges))]
    )
    parts.append(rows(ranks, "pagerank", "rank", [F.col("rank").desc(), F.col("id")]))
    sizes = comps.groupBy(F.col("component").alias("id")).agg(F.count(F.lit(1)).alias("size"))
    parts.append(rows(sizes, "components", "size", [F.col("size").desc(), F.col("id")]))
    parts.append(
        sizes.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("component_count").alias("section"), F.lit(1).alias("position"),
            F.lit(None).cast("bigint").alias("id"), F.col("n").cast("double").alias("value"),
        )
    )
    tri = ops.triangle_counts(edges)
    parts.append(rows(tri, "triangles", "triangles", [F.col("triangles").desc(), F.col("id")]))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report
