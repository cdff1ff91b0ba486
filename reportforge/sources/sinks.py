"""Sinks: tab-separated report files and stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportforge.session import durable, scratch_path


def _escaped(text: Column) -> Column:
    """Write backslash, tab, line feed and carriage return as ``\\\\``, ``\\t``, ``\\n`` and ``\\r``."""
    for plain, mark in (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(mark))
    return text


def tsv_lines(df: DataFrame, null_text: str = "") -> DataFrame:
    """One ``value`` string per row: the columns as text, joined by tabs.

    NULL becomes ``null_text`` first, so a missing field keeps its column
    position instead of being skipped by ``concat_ws``.  Tabs, line breaks and
    backslashes inside a field are escaped with a backslash, so a row is always
    one line with one field per column.
    """
    fields = [F.coalesce(_escaped(F.col(c).cast("string")), F.lit(null_text)) for c in df.columns]
    return df.select(F.concat_ws("\t", *fields).alias("value"))


def sink_tsv(df: DataFrame, dest: str, null_text: str = "") -> None:
    """Write ``df`` as tab-separated lines under ``dest``; fail if ``dest`` exists."""
    tsv_lines(df, null_text).write.mode("errorifexists").text(dest)


def report(df: DataFrame, name: str, dest: str | None = None) -> DataFrame:
    """Compute a report once, write it as tab-separated lines and return its rows.

    The lines go to ``dest``, which must not exist, or without one to a new
    folder called after ``name`` under the shared checkpoint folder.
    """
    rows = durable(df)
    sink_tsv(rows, dest or scratch_path(df.sparkSession, name))
    return rows


def stored_table(df: DataFrame, name: str, dest: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table read back.

    ``dest`` and ``name`` work as in :func:`report`.
    """
    path = dest or scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
