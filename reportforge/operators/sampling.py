"""Seeded sampling and deterministic train/test splits.

Both are independent of partitioning: the same input and seed give the same
result on any cluster layout, because every random draw is a hash of the
row's content (and, for repeated rows, of its copy number) and the seed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportforge.functions.splits import hash_unit, pair_key, train_side

# Copies of one distinct row expanded per task when sampling; a group of
# identical rows larger than this is cut into chunks spread over tasks.
SAMPLE_CHUNK = 100_000

_TWO_53 = float(2**53)


def _uniform(*cols: Column) -> Column:
    """A uniform value in [0, 1) from a 64-bit hash of ``cols``."""
    return F.pmod(F.xxhash64(*cols), F.lit(2**53)).cast("double") / F.lit(_TWO_53)


def _poisson_cdf(lam: float) -> list[float]:
    """Cumulative Poisson(lam) probabilities up to where the tail is negligible."""
    out, p, k, acc = [], math.exp(-lam), 0, 0.0
    while True:
        acc += p
        out.append(acc)
        k += 1
        p = p * lam / k
        if acc >= 1.0 - 1e-15 or k > 10 * lam + 50:
            return out


def sample_rows(df: DataFrame, fraction: float = 0.3, replace: bool = True, seed: int = 5) -> DataFrame:
    """A seeded random sample.

    With ``replace``, every input row (each repeated copy on its own) appears a
    Poisson(``fraction``) number of times, drawn independently; without it, each
    row is kept with probability ``fraction``.  Identical rows are first counted
    (map-side combined), then expanded copy by copy in chunks of at most
    ``SAMPLE_CHUNK`` so that even a group of copies holding a large share of
    all rows is spread over many tasks.
    """
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    # Only rows repeated more often than one chunk holds are spread by a second shuffle.
    few = grouped.filter(F.col("_copies") <= SAMPLE_CHUNK).withColumn("_chunk", F.lit(0))
    last_chunk = F.floor((F.col("_copies") - 1) / SAMPLE_CHUNK).cast("int")
    many = grouped.filter(F.col("_copies") > SAMPLE_CHUNK).withColumn("_chunk", F.explode(F.sequence(F.lit(0), last_chunk)))
    n_part = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = few.unionByName(many.repartition(n_part, *cols, "_chunk"))
    size = F.least(F.lit(SAMPLE_CHUNK), F.col("_copies") - F.col("_chunk") * SAMPLE_CHUNK).cast("int")
    copies = chunks.select(*cols, "_chunk", F.explode(F.sequence(F.lit(1), size)).alias("_copy"))
    u = _uniform(*[F.col(c) for c in cols], F.col("_chunk"), F.col("_copy"), F.lit(seed))
    if not replace:
        return copies.filter(u < F.lit(fraction)).select(*cols)
    cdf = F.array(*[F.lit(x) for x in _poisson_cdf(fraction)])
    draws = copies.select(*cols, F.size(F.filter(cdf, lambda t: t < u)).alias("_k"))
    kept = draws.filter(F.col("_k") > 0)
    return kept.select(*cols, F.explode(F.array_repeat(F.lit(0), F.col("_k"))).alias("_r")).select(*cols)


def split_rows(df: DataFrame, key: Column, train_fraction: float = 0.8, seed: int = 5) -> DataFrame:
    """Add ``split`` = 'train' or 'test' from the hashed key (copies of a key share a side)."""
    return df.withColumn(
        "split", F.when(train_side(key, train_fraction, seed), F.lit("train")).otherwise(F.lit("test"))
    )


def weighted_split(df: DataFrame, key: Column, weights, seed: int = 5) -> DataFrame:
    """Add ``split`` = the index of the part each row falls in, for any list of weights.

    Weights are normalised to sum to 1 and laid out in order on [0, 1); a
    row's hashed key picks its part, so copies of a key share a part and a
    zero weight leaves its part empty (``[8, 0, 2]`` fills parts 0 and 2).
    """
    weights = [float(w) for w in weights]
    if not weights or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError("weights must be non-negative with a positive sum")
    total = sum(weights)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    u = hash_unit(key, seed)
    part = F.lit(len(weights) - 1)
    for i in reversed(range(len(bounds))):
        part = F.when(u < F.lit(bounds[i]), F.lit(i)).otherwise(part)
    return df.withColumn("split", part.cast("int"))


def rating_split(ratings: DataFrame, train_fraction: float = 0.8, seed: int = 5) -> DataFrame:
    """Ratings with their side of the 80/20 split keyed by ``user_id:item_id``."""
    return split_rows(ratings, pair_key(F.col("user_id"), F.col("item_id")), train_fraction, seed)


def split_sizes(split: DataFrame) -> DataFrame:
    """(split, n): the size of each side."""
    return split.groupBy("split").agg(F.count(F.lit(1)).alias("n"))


__all__ = ["hash_unit", "sample_rows", "split_rows", "weighted_split", "rating_split", "split_sizes"]

RATING_SPLIT_SQL = """
SELECT user_id, item_id, rating,
  CASE WHEN CAST(('0x' || substr(md5('5:' || CAST(user_id AS VARCHAR) || ':' || CAST(item_id AS VARCHAR)), 1, 8)) AS BIGINT)
            / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS split
FROM profile_ratings
"""
