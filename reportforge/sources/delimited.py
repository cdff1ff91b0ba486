"""Delimited text records with a declared schema.

Records are lines (split at LF, CR or CRLF by Spark's text reader) cut at a
literal separator, with no quoting and no header.  Each declared field is
read by position and cast with ``try_cast``: a line is kept only when its
field count is acceptable and every required field parses; optional fields
become NULL when missing or unparseable.  Malformed lines are dropped, never
failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportforge.functions.text import split_fields
from reportforge.sources.tables import TRIP_COLUMNS


@dataclass(frozen=True)
class Field:
    """One positional field: its name, Spark SQL type and whether a row needs it."""

    name: str
    type: str = "string"
    required: bool = True


def parse_delimited(
    lines: DataFrame,
    fields: Sequence[Field],
    sep: str,
    empties: str = "keep",
    exact_arity: int | None = None,
    min_arity: int | None = None,
    line_col: str = "value",
) -> DataFrame:
    """Parse a DataFrame of text lines into the declared typed columns."""
    parts = lines.select(split_fields(F.col(line_col), sep, empties).alias("_f"))
    cond = F.lit(True)
    if exact_arity is not None:
        cond = cond & (F.size("_f") == exact_arity)
    if min_arity is not None:
        cond = cond & (F.size("_f") >= min_arity)
    typed = []
    for i, f in enumerate(fields):
        raw = F.get(F.col("_f"), i)
        value = raw if f.type == "string" else raw.try_cast(f.type)
        typed.append(value.alias(f.name))
        if f.required:
            cond = cond & value.isNotNull()
    return parts.filter(cond).select(*typed)


def scan_delimited(
    spark: SparkSession,
    path: str,
    fields: Sequence[Field],
    sep: str,
    empties: str = "keep",
    exact_arity: int | None = None,
    min_arity: int | None = None,
) -> DataFrame:
    """Read the text file(s) at ``path`` and parse them as delimited records."""
    return parse_delimited(spark.read.text(path), fields, sep, empties, exact_arity, min_arity)


BUSINESS_FIELDS = (Field("business_id"), Field("full_address"), Field("categories"))
REVIEW_FIELDS = (
    Field("review_id"),
    Field("user_id"),
    Field("business_id"),
    Field("stars", "double"),
)
REC_LOG_FIELDS = (
    Field("user_id", "bigint"),
    Field("item_id", "bigint"),
    Field("result", "double"),
    Field("unix_ts", "bigint", required=False),
)
TRIP_FIELDS = tuple(Field(c) for c in TRIP_COLUMNS)


def scan_business_records(spark: SparkSession, path: str) -> DataFrame:
    """Caret-separated business records: exactly three fields per line."""
    return scan_delimited(spark, path, BUSINESS_FIELDS, "^", "keep", exact_arity=3)


def scan_review_records(spark: SparkSession, path: str) -> DataFrame:
    """Caret-separated review records: exactly four fields, the fourth a number."""
    return scan_delimited(spark, path, REVIEW_FIELDS, "^", "keep", exact_arity=4)


def scan_rec_log(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated recommendation log: user, item, result and an optional timestamp."""
    return scan_delimited(spark, path, REC_LOG_FIELDS, "\t", "keep", min_arity=3)


def scan_trip_csv(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated trip export lines: exactly eleven string fields, no quoting."""
    return scan_delimited(spark, path, TRIP_FIELDS, ",", "keep", exact_arity=11)


def scan_edges(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated ``src dst`` edge lines as 64-bit ids.

    A line whose first tab-separated field contains ``#`` is a comment.  Lines
    without two integer fields are dropped; parallel edges and loops are kept.
    """
    lines = spark.read.text(path)
    body = lines.filter(~F.coalesce(F.split("value", "\t", -1)[0].contains("#"), F.lit(False)))
    fields = (Field("src", "bigint"), Field("dst", "bigint"))
    return parse_delimited(body, fields, "\t", "keep", min_arity=2)
