"""Generic relational building blocks: filters, grouped statistics, top-k, summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_text(df: DataFrame, col: str, value: str, mode: str = "contains") -> DataFrame:
    """Keep rows by case-sensitive substring (``contains``), equality or inequality."""
    c = F.col(col)
    if mode == "contains":
        return df.filter(c.contains(value))
    if mode == "equals":
        return df.filter(c == value)
    if mode == "not_equals":
        return df.filter(c != value)
    raise ValueError(f"unknown filter mode {mode!r}")


def rating_stats(df: DataFrame, key: str, value: str) -> DataFrame:
    """Count and mean of non-null ``value`` per ``key``.

    Built-in ``count``/``avg`` aggregate partially on the map side, so a hot key
    is reduced to one partial row per task before the shuffle.
    """
    return (
        df.filter(F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.count(value).alias("n"), F.avg(value).alias("mean"))
    )


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows by ``order``; planned as TakeOrderedAndProject (no global sort)."""
    return df.orderBy(*order).limit(k)


def column_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max for each column.

    One pass over ``df`` per column list: all statistics are computed in one
    aggregate and unpivoted into one row per column.
    """
    aggs = []
    for c in columns:
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__stddev"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__n").alias("n"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__stddev").alias("stddev"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in columns
    ]
    return wide.select(F.inline(F.array(*rows)))


def distinct_pairs(df: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct two-column projection."""
    return df.select(a, b).distinct()
