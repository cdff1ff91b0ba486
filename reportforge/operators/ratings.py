"""Profile-rating reports: best-supported profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportforge.operators.relational import top_k


def top_items_with_support(
    ratings: DataFrame, more_than: int = 50, k: int = 10, order: str = "numeric"
) -> DataFrame:
    """The ``k`` best-rated items among those with more than ``more_than`` ratings.

    ``order='numeric'`` ranks by mean (ties by id); ``order='text'`` reproduces
    a ranking on the text ``'<mean> <id>'``, where a mean of 10.0 sorts below 9.5.
    """
    stats = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"))
    stats = stats.filter(F.col("n") > more_than)
    if order == "numeric":
        return top_k(stats, k, F.col("mean").desc(), F.col("item_id").asc())
    if order == "text":
        text = F.concat(F.col("mean").cast("string"), F.lit(" "), F.col("item_id").cast("string"))
        return top_k(stats, k, text.desc())
    raise ValueError(f"unknown order {order!r}")


TOP_PROFILES_WITH_SUPPORT_SQL = """
SELECT item_id, COUNT(*) AS n, AVG(rating) AS mean FROM profile_ratings
GROUP BY item_id HAVING COUNT(*) > 50 ORDER BY mean DESC, item_id ASC LIMIT 10
"""
