"""Keyword vectors trained on the lists in which keywords occur together.

Keywords of similar lists should lie close together.  A list's context is the mean
of its keywords' vectors, and a keyword moves to the mean context of its lists.
Repeated from a random start, this multiplies the vectors by the table of
co-occurrences without ever building its pairs; keeping the dimensions apart
between the multiplications turns them into the table's leading factors.

All sums are of integers, so they don't depend on their order: the same lists and
seed give the same vectors on any number of partitions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportforge.session import scratch_path
from reportforge.sources.sinks import stored_table

# Vectors are kept in steps of 1 / VECTOR_UNIT.
VECTOR_UNIT = 1_000_000
# Times that the vectors are multiplied by the table of co-occurrences and kept apart again.
ROUNDS = 2
MULTIPLICATIONS = 2
# Factors followed besides those asked for.  They take up what lies between, so that the strongest settle in few rounds.
SPARE_FACTORS = 6


def _columns(size: int) -> list[str]:
    return [f"_c{i}" for i in range(size)]


def _whole(value: Column) -> Column:
    return F.round(value).cast("bigint")


def _moved(entries: DataFrame, vectors: DataFrame, size: int, prior: int) -> DataFrame:
    """Each keyword at the mean context of its lists, with its number of occurrences as ``n``.

    ``prior`` further occurrences at the origin keep rare keywords from forming
    factors of their own; one further keyword does the same for short lists.
    """
    parts = _columns(size)

    def means(key: str, more: int) -> list[Column]:
        return [_whole(F.sum(c) / (F.count(F.lit(1)) + more)).alias(c) for c in parts]

    contexts = entries.join(vectors.select("keyword", *parts), "keyword").groupBy("list").agg(*means("list", 1))
    return entries.join(contexts, "list").groupBy("keyword").agg(F.count(F.lit(1)).alias("n"), *means("keyword", prior))


def _moments(moved: DataFrame, size: int, prior: int) -> tuple[np.ndarray, np.ndarray]:
    """Weighted mean and covariance of the vectors, in units."""
    parts = [F.col(c).cast("double") for c in _columns(size)]
    weight = F.col("n") + prior
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = moved.agg(
        F.sum(weight),
        *[F.sum(_whole(part * weight)) for part in parts],
        *[F.sum(_whole(parts[i] * parts[j] * weight / VECTOR_UNIT)) for i, j in pairs],
    ).first()
    total = sums[0] or 1
    mean = np.array([(s or 0) / total for s in sums[1 : size + 1]])
    square = np.zeros((size, size))
    for (i, j), s in zip(pairs, sums[size + 1 :], strict=True):
        square[i, j] = square[j, i] = (s or 0) / total * VECTOR_UNIT
    return mean, square - np.outer(mean, mean)


def _turned(moved: DataFrame, mean: np.ndarray, turn: np.ndarray) -> DataFrame:
    """The vectors without their mean, multiplied by ``turn``."""
    parts = _columns(len(mean))
    centred = [F.col(c) - F.lit(float(m)) for c, m in zip(parts, mean, strict=True)]
    turned = []
    for i, name in enumerate(parts):
        total = F.lit(0.0)
        for j, part in enumerate(centred):
            total = total + part * F.lit(float(turn[j, i]))
        turned.append(_whole(total).alias(name))
    return moved.select("keyword", *turned)


def keyword_vectors(lists: DataFrame, size: int = 5, seed: int = 5, rounds: int = ROUNDS) -> DataFrame:
    """(keyword, parts): a trained vector for every keyword of ``lists(..., keywords)``.

    ``parts`` has ``size`` numbers in steps of 1 / ``VECTOR_UNIT``, the strongest
    factor first.  A keyword that a list repeats counts each time; empty lists and
    null keywords count for nothing.
    """
    spark = lists.sparkSession
    # Numbered before they are exploded, so that all keywords of a list have its number.
    numbered = lists.select("keywords", F.monotonically_increasing_id().alias("list")).select("list", F.explode("keywords").alias("keyword"))
    entries = stored_table(numbered.filter(F.col("keyword").isNotNull()), "keyword-entries")
    counts = entries.agg(F.count(F.lit(1)).alias("entries"), F.countDistinct("keyword").alias("keywords")).first()
    prior = -(-counts["entries"] // max(counts["keywords"], 1))

    wide = size + SPARE_FACTORS
    drawn = [
        (F.pmod(F.xxhash64("keyword", F.lit(seed), F.lit(i)), F.lit(2 * VECTOR_UNIT + 1)) - VECTOR_UNIT).alias(c)
        for i, c in enumerate(_columns(wide))
    ]
    vectors = entries.select("keyword").distinct().select("keyword", *drawn)
    path = scratch_path(spark, "keyword-vectors")
    for number in range(rounds):
        for _ in range(MULTIPLICATIONS):
            vectors = _moved(entries, vectors, wide, prior)
        moved = stored_table(vectors, "keyword-vectors", f"{path}-{number}")
        mean, spread = _moments(moved, wide, prior)
        strength, axes = np.linalg.eigh(spread)
        strength, axes = np.maximum(strength[::-1], 0), axes[:, ::-1]
        # Factors at the level of rounding errors are left at zero.
        known = strength > max(strength[0] * 1e-9, 1.0)
        if number + 1 < rounds:
            scale = np.where(known, VECTOR_UNIT / np.sqrt(np.where(known, strength, 1)), 0)
        else:
            # At the end a factor counts by its strength.
            scale = np.where(known, VECTOR_UNIT / np.sqrt(max(strength[0], 1.0)), 0)
        vectors = _turned(moved, mean, axes * scale)
    return vectors.select("keyword", F.array(*_columns(size)).alias("parts"))


def embed(lists: DataFrame, vectors: DataFrame, size: int = 5) -> DataFrame:
    """Mean keyword vector per row as ``array<double>`` (zeros for an empty list).

    The first column of ``lists`` is its key; rows that repeat a key share the
    mean over all their keywords.
    """
    key = lists.columns[0]
    words = lists.select(key, F.explode_outer("keywords").alias("keyword")).join(vectors, "keyword", "left")
    scale = F.greatest(F.count("parts"), F.lit(1)) * float(VECTOR_UNIT)
    means = [F.coalesce(F.sum(F.col("parts")[i]), F.lit(0)) / scale for i in range(size)]
    return words.groupBy(key).agg(F.array(*means).alias("vector"))
