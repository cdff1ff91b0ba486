"""A stored table that holds one row per key while batches keep arriving.

Each batch is written to a folder of its own.  Once enough of them have come in,
they are merged with the stored rows into a new folder, and readers take that
one and the batches since.  No row waits in streaming state, and no stored file is
ever changed: a failed batch or merge leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Batches that may lie beside the merged rows.
MERGE_EVERY = 16


class MergedTable:
    """The table at ``path``, fed by :meth:`write` as a ``foreachBatch`` function.

    ``merge`` reduces rows to those that count.  Its result must not depend on the
    order of the rows, on repeated rows or on merging some of them first; then a
    batch may be delivered again, in part or in whole.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, merge: Callable[[DataFrame], DataFrame], merge_every: int = MERGE_EVERY
    ) -> None:
        self.spark, self.schema, self.merge, self.merge_every = spark, schema, merge, merge_every
        self.path = path.rstrip("/")
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._as_path = hadoop
        self._files = hadoop(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        # Folders that this object wrote, which it may also remove.
        self._own: set[str] = set()

    def _complete(self, kind: str) -> dict[int, str]:
        """Folders of one kind by batch number; a folder counts once its last file is in place."""
        marks = self._files.globStatus(self._as_path(f"{self.path}/{kind}-*/_SUCCESS")) or []
        folders = [str(mark.getPath().getParent().getName()) for mark in marks]
        return {int(name.rpartition("-")[2]): f"{self.path}/{name}" for name in folders}

    def _parts(self) -> tuple[dict[int, str], dict[int, str]]:
        """The newest merged folder, if any, and the batches since."""
        merged = self._complete("merged")
        newest = max(merged, default=-1)
        since = {number: folder for number, folder in self._complete("batch").items() if number > newest}
        return {n: merged[n] for n in merged if n == newest}, since

    def read(self) -> DataFrame:
        """The current rows."""
        merged, since = self._parts()
        folders = [*merged.values(), *since.values()]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        # Merged even if there is only one folder: a write that was tried again may have left rows twice.
        return self.merge(self.spark.read.schema(self.schema).parquet(*folders))

    def _write(self, rows: DataFrame, folder: str) -> None:
        # What an earlier attempt left here are rows of the same batch, which repeat without harm.
        rows.write.mode("append").parquet(folder)
        self._own.add(folder)

    def write(self, batch: DataFrame, number: int) -> None:
        """Store one batch, and merge if it is due."""
        self._write(self.merge(batch), f"{self.path}/batch-{number}")
        merged, since = self._parts()
        if len(since) < self.merge_every:
            return
        newest = max(since)
        self._write(self.read(), f"{self.path}/merged-{newest}")
        # The last merge and its batches stay until the next one, for readers that started with them.
        before = max(merged, default=-1)
        for kind in ("batch", "merged"):
            for old, folder in self._complete(kind).items():
                if folder in self._own and (old < before or (kind == "batch" and old == before)):
                    self._files.delete(self._as_path(folder), True)
                    self._own.discard(folder)


def run_into(table: MergedTable, frame: DataFrame, checkpoint: str) -> DataFrame:
    """Process everything available in the stream ``frame``, then stop and return the table's rows."""
    query = (
        frame.writeStream.option("checkpointLocation", checkpoint).foreachBatch(table.write).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return table.read()
