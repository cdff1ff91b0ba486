"""Zip archives: the first entry of each archive, as text lines.

Spark lists the archives, and the tasks open them where they lie and read the entry
piece by piece, so an archive may be larger than memory.  Entry names are data:
nothing is ever written under an entry's name.  A damaged archive gives one row
with its error instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportforge.sources.sinks import stored_table

ZIP_LINES_SCHEMA = "archive string, entry string, line string, error string"

# Lines handed back to Spark per Arrow batch.
LINES_PER_BATCH = 50_000
# Bytes read from an entry at a time.
PIECE_BYTES = 1 << 20


def first_entry_reader(lines_per_batch: int = LINES_PER_BATCH, piece_bytes: int = PIECE_BYTES):
    """The executor-side function of ``mapInPandas``: archive paths to text lines.

    It is built as a self-contained closure so that it ships to the Python
    workers by value, with no import of this package on the executors.
    """

    def run(batches):
        import io
        import itertools
        import lzma
        import struct
        import urllib.parse
        import zipfile
        import zlib

        import pandas as pd
        from pyarrow import fs

        # Broken structure or data, and entries that are encrypted or use an unknown method.
        damage = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, struct.error, RuntimeError, OSError, EOFError, KeyError, ValueError)

        def opened(path):
            if path.startswith("file:"):
                return fs.LocalFileSystem().open_input_file("/" + path[len("file:") :].lstrip("/"))
            files, name = fs.FileSystem.from_uri(urllib.parse.quote(path, safe=":/@"))
            return files.open_input_file(name)

        def rows(archive, entry, lines, error=None):
            n = len(lines)
            return pd.DataFrame({"archive": [archive] * n, "entry": [entry] * n, "line": lines, "error": [error] * n})

        for batch in batches:
            for path in batch["path"]:
                archive = path.rsplit("/", 1)[-1]
                try:
                    with opened(path) as stored, zipfile.ZipFile(stored) as zf:
                        infos = zf.infolist()
                        if not infos:
                            raise zipfile.BadZipFile("archive has no entries")
                        # Read once to the end, where the checksum is, since a damaged entry gives no lines at all.
                        with zf.open(infos[0]) as entry:
                            while entry.read(piece_bytes):
                                pass
                        # Lines end at LF, CR or CRLF, as Spark's text reader cuts them.
                        with zf.open(infos[0]) as entry, io.TextIOWrapper(entry, "utf-8", "replace", newline=None) as text:
                            ended = (line.removesuffix("\n") for line in text)
                            while lines := list(itertools.islice(ended, lines_per_batch)):
                                yield rows(archive, infos[0].filename, lines)
                except damage as exc:
                    yield rows(archive, None, [None], f"{type(exc).__name__}: {exc}")

    return run


def read_zip_entries(spark: SparkSession, path: str, pattern: str = "*.zip") -> DataFrame:
    """(archive, entry, line, error) for the first entry of every archive under ``path``.

    A damaged archive gives one row with ``error`` set and no line.
    """
    # Only the paths are asked for, so Spark doesn't load the files; it deals them to tasks by size.
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    return files.select("path").mapInPandas(first_entry_reader(), ZIP_LINES_SCHEMA)


def stored_zip_entries(spark: SparkSession, path: str, pattern: str = "*.zip", dest: str | None = None) -> DataFrame:
    """Read the archives once and store lines and errors in one table at ``dest``.

    ``dest`` must not exist; without it the table goes below the shared checkpoint folder.
    """
    return stored_table(read_zip_entries(spark, path, pattern), "zip-entries", dest)


def entry_lines(entries: DataFrame) -> DataFrame:
    """(archive, entry, line) of every readable archive."""
    return entries.filter(F.col("error").isNull()).select("archive", "entry", "line")


def damaged_archives(entries: DataFrame) -> DataFrame:
    """(archive, error) for every archive that could not be read."""
    return entries.filter(F.col("error").isNotNull()).select("archive", "error")
