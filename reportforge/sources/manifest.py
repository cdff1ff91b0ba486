"""Download the files listed in a URL manifest, and unpack them on the way.

URLs are dealt to tasks.  A task reads a response piece by piece, so a file may be
larger than memory, and stores the pieces as rows of a Parquet table; at the end
of each URL comes a row with its size, MD5 and error, if any.  A failing URL doesn't
stop the others, and a later run over the same table fetches only those that failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportforge.session import folder_exists

# ``part`` numbers a file's pieces from 0; the row that ends a file has no part.
DOWNLOAD_SCHEMA = (
    "url string, attempt int, part int, content binary, "
    "stored_name string, n_bytes bigint, n_lines bigint, md5 string, error string"
)

# Seconds to wait for one URL before recording a timeout.
FETCH_TIMEOUT = 60
# Bytes in a stored piece.
PIECE_BYTES = 8 << 20


def url_fetcher(attempt: int, unpack: bool, timeout: int = FETCH_TIMEOUT, piece_bytes: int = PIECE_BYTES):
    """The executor-side function of ``mapInPandas``: URLs to the pieces of their files.

    A self-contained closure, so it ships to the Python workers by value.
    """

    def run(batches):
        import bz2
        import hashlib
        import struct
        import urllib.request
        import zlib

        import pandas as pd

        def exactly(stream, n):
            data = b""
            while len(data) < n:
                more = stream.read(n - len(data))
                if not more:
                    raise EOFError("archive ends too early")
                data += more
            return data

        def first_entry(stream):
            """Name of a zip archive's first entry, and its content piece by piece.

            Read from the front, since a response can't be searched for the list at the end.
            """
            mark, _, flags, method, _, _, crc, packed, _, name_bytes, extra = struct.unpack("<4s5H3L2H", exactly(stream, 30))
            if mark != b"PK\x03\x04":
                raise ValueError("not a zip archive")
            name = exactly(stream, name_bytes).decode("utf-8" if flags & 0x800 else "cp437")
            fields = exactly(stream, extra)
            if flags & 1 or method not in (0, 8) or (method == 0 and flags & 8):
                raise ValueError("encrypted or packed by an unknown method")
            while packed == 0xFFFFFFFF and fields:
                kind, size = struct.unpack("<2H", fields[:4])
                if kind == 1:  # sizes beyond 4 GB: unpacked, then packed
                    packed = struct.unpack("<Q", fields[12:20])[0]
                fields = fields[4 + size :]

            def content():
                found = 0
                if method == 0:
                    left = packed
                    while left:
                        data = exactly(stream, min(left, piece_bytes))
                        left -= len(data)
                        found = zlib.crc32(data, found)
                        yield data
                    ahead = b""
                else:
                    inflater = zlib.decompressobj(-zlib.MAX_WBITS)
                    while not inflater.eof:
                        data = inflater.unconsumed_tail or stream.read(piece_bytes)
                        if not data:
                            raise EOFError("archive ends too early")
                        data = inflater.decompress(data, piece_bytes)
                        found = zlib.crc32(data, found)
                        yield data
                    ahead = inflater.unused_data
                want = crc
                if flags & 8:  # the checksum follows the data, with or without a mark
                    ahead += exactly(stream, max(0, 8 - len(ahead)))
                    want = struct.unpack("<L", ahead[4:8] if ahead[:4] == b"PK\x07\x08" else ahead[:4])[0]
                if found != want:
                    raise ValueError("checksum differs")

            return name, content()

        def pieces(stream):
            while data := stream.read(piece_bytes):
                yield data

        def row(url, **values):
            names = ("part", "content", "stored_name", "n_bytes", "n_lines", "md5", "error")
            return pd.DataFrame([{"url": url, "attempt": attempt} | dict.fromkeys(names) | values])

        def fetched(url):
            name = url.rstrip("/").rsplit("/", 1)[-1]
            digest, size, breaks, part, last = hashlib.md5(), 0, 0, 0, b""
            with urllib.request.urlopen(url, timeout=timeout) as response:
                content = pieces(response)
                if unpack and name.endswith(".zip"):
                    name, content = first_entry(response)
                elif unpack and name.endswith(".bz2"):
                    name, content = name.removesuffix(".bz2"), pieces(bz2.BZ2File(response))
                for data in content:
                    if not data:
                        continue
                    digest.update(data)
                    size += len(data)
                    # Lines end at LF, CR or CRLF, also where two pieces meet.
                    breaks += data.count(b"\n") + data.count(b"\r") - data.count(b"\r\n") - (last == b"\r" and data[:1] == b"\n")
                    last = data[-1:]
                    yield row(url, part=part, content=data)
                    part += 1
                length = response.headers.get("Content-Length")
                if length and not unpack and size != int(length):
                    raise EOFError(f"{size} of {length} bytes arrived")
            lines = breaks + (last not in (b"", b"\n", b"\r"))
            yield row(url, stored_name=name, n_bytes=size, n_lines=lines, md5=digest.hexdigest())

        for batch in batches:
            for url in batch["url"]:
                try:
                    yield from fetched(url)
                except Exception as exc:  # every failure is recorded per URL
                    yield row(url, error=f"{type(exc).__name__}: {exc}")

    return run


def ingest_manifest(manifest: DataFrame, dest: str, unpack: bool = False, url_col: str = "url") -> DataFrame:
    """Fetch every URL of ``manifest`` into the table at ``dest``; return its :func:`deliveries`.

    A URL that is listed twice, or that an earlier run delivered into the same table,
    is fetched once.  With ``unpack``, ``.bz2`` files and the first entries of ``.zip``
    archives are stored unpacked.
    """
    spark = manifest.sparkSession
    urls = manifest.select(F.col(url_col).alias("url")).filter(F.col("url").isNotNull()).distinct()
    attempt = 0
    if folder_exists(spark, dest):
        before = deliveries(spark, dest)
        attempt = (before.agg(F.max("attempt")).first()[0] or 0) + 1
        urls = urls.join(before.filter(F.col("error").isNull()), "url", "left_anti")
    dealt = urls.repartition(max(1, spark.sparkContext.defaultParallelism), "url")
    dealt.mapInPandas(url_fetcher(attempt, unpack), DOWNLOAD_SCHEMA).write.mode("append").parquet(dest)
    return deliveries(spark, dest)


def deliveries(spark: SparkSession, dest: str) -> DataFrame:
    """(url, file_name, stored_name, n_bytes, n_lines, md5, error, attempt): how the last attempt at each URL ended."""
    ends = spark.read.schema(DOWNLOAD_SCHEMA).parquet(dest).filter(F.col("part").isNull())
    values = F.struct("stored_name", "n_bytes", "n_lines", "md5", "error", "attempt")
    last = ends.groupBy("url").agg(F.max_by(values, "attempt").alias("_end"))
    name = F.substring_index(F.rtrim(F.col("url"), F.lit("/")), "/", -1)
    return last.select("url", name.alias("file_name"), "_end.*")


def stored_pieces(spark: SparkSession, dest: str) -> DataFrame:
    """(url, stored_name, part, content): the delivered files, in pieces numbered from 0."""
    delivered = deliveries(spark, dest).filter(F.col("error").isNull()).select("url", "attempt", "stored_name")
    pieces = spark.read.schema(DOWNLOAD_SCHEMA).parquet(dest).filter(F.col("part").isNotNull())
    return pieces.drop("stored_name").join(delivered, ["url", "attempt"]).select("url", "stored_name", "part", "content")


def read_url_list(spark: SparkSession, path: str) -> DataFrame:
    """A manifest file of one URL per line as a table (blank lines skipped)."""
    lines = spark.read.text(path)
    return lines.select(F.trim("value").alias("url")).filter(F.col("url") != "")
