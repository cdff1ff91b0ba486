"""Parsing expressions for raw text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or more ASCII digits and nothing else (\z: no trailing line break allowed).
ASCII_DIGITS = r"\A[0-9]+\z"


def ascii_long(s: Column) -> Column:
    """The value of an all-ASCII-digit string as a 64-bit integer, else NULL.

    Signs, decimals, blanks, spaces and non-ASCII digits give NULL, and so does a
    value that does not fit in 64 bits.
    """
    return F.when(s.rlike(ASCII_DIGITS), s.try_cast("bigint"))


def keyword_ids_numeric(keywords: Column) -> Column:
    """Keyword ids of an ``id:weight;id;...`` profile, sorted by numeric value.

    The id is the text before the first ``:``; weights are discarded; entries
    whose id is not a decimal integer are dropped; repeats are kept.
    """
    ids = F.transform(F.split(keywords, ";", -1), lambda e: F.substring_index(e, ":", 1))
    valid = F.filter(ids, lambda i: i.rlike(r"\A[0-9]+\z"))
    as_pairs = F.transform(
        valid, lambda i: F.struct(i.try_cast("decimal(38,0)").alias("v"), i.alias("s"))
    )
    return F.transform(F.array_sort(as_pairs), lambda p: p["s"])


def keyword_ids_in_order(keywords: Column) -> Column:
    """Keyword ids of an ``id;id;...`` list, in written order, empty entries dropped."""
    return F.array_remove(F.split(keywords, ";", -1), "")
