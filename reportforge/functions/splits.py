"""Deterministic, seedable row splits by hashed key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_unit(key: Column, seed: int = 5) -> Column:
    """A uniform value in [0, 1) from the key and seed.

    It is the first eight hex digits of ``md5('<seed>:<key>')`` read as an
    unsigned 32-bit integer and divided by 2^32, so a key always lands on the
    same side of a split, on any cluster and in any partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def pair_key(a: Column, b: Column) -> Column:
    """The text ``a:b`` of two ids in decimal."""
    return F.concat(a.cast("string"), F.lit(":"), b.cast("string"))


def train_side(key: Column, train_fraction: float = 0.8, seed: int = 5) -> Column:
    """True for rows whose hashed key falls in the training share."""
    return hash_unit(key, seed) < F.lit(train_fraction)
