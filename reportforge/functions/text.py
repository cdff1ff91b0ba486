"""Text expressions: whitespace tokens, code-point length, palindromes, field splits."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: space, tab, line feed, carriage return and form feed.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def tokens(text: Column) -> Column:
    """Array of whitespace-separated tokens; empty pieces never appear."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def code_points(s: Column) -> Column:
    """Length in Unicode code points (Spark's ``length`` counts code points)."""
    return F.length(s)


def is_palindrome(s: Column) -> Column:
    """True when the string equals its reverse by code points (case-sensitive)."""
    return s == F.reverse(s)


def split_fields(line: Column, sep: str, empties: str = "keep") -> Column:
    """Split ``line`` at every literal ``sep``.

    ``empties`` picks one of three dialects of empty-field handling:
    ``keep`` keeps every field, ``trim`` drops only trailing empty fields,
    ``drop`` removes all empty fields.
    """
    pattern = re.escape(sep)
    if empties == "keep":
        return F.split(line, pattern, -1)
    if empties == "trim":
        trimmed = F.regexp_replace(line, f"(?:{pattern})+$", "")
        return F.when(trimmed == "", F.array()).otherwise(F.split(trimmed, pattern, -1))
    if empties == "drop":
        return F.array_remove(F.split(line, pattern, -1), "")
    raise ValueError(f"unknown empties mode {empties!r}")


def space_pieces(s: Column) -> Column:
    """Pieces of ``s`` between single space characters, empty pieces removed."""
    return F.array_remove(F.split(s, " ", -1), "")
