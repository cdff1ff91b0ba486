"""An idempotent, keyed result table fed by ``foreachBatch``.

Every micro-batch writes the rows it changed into its own partition
``batch_id=<n>`` of the table folder, replacing that partition if the batch is
re-run after a failure.  Readers take, for each key, the row of the highest
batch id, which is the current value.  Writes never touch earlier batches,
so a failed batch leaves the table exactly as the last committed batch left
it; ``snapshot`` writes the current rows once to a new folder when the
history grows long, for readers that want a plain table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"

# RocksDB keeps per-key streaming state on local disk instead of the JVM heap,
# which large keyed states (one entry per business) need.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Select the RocksDB state store unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def batch_writer(table_path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch into its own partition."""
    root = table_path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/{BATCH_COLUMN}={batch_id}")

    return write


def read_current(spark: SparkSession, table_path: str, keys: Sequence[str]) -> DataFrame:
    """The current table: per key, the row written by the latest batch."""
    history = spark.read.parquet(table_path)
    values = [c for c in history.columns if c not in (*keys, BATCH_COLUMN)]
    latest = history.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_available(
    frame: DataFrame,
    table_path: str,
    checkpoint_path: str,
    output_mode: str = "update",
) -> None:
    """Process everything available in the source, then stop (``availableNow``)."""
    query = (
        frame.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(batch_writer(table_path))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def snapshot(spark: SparkSession, table_path: str, keys: Sequence[str], dest: str) -> DataFrame:
    """Write the table's current rows (one per key) to ``dest`` and read them back.

    ``dest`` must not exist.  The batch folders of ``table_path`` are left as
    they are, so a running stream keeps writing to them.
    """
    read_current(spark, table_path, keys).write.mode("errorifexists").parquet(dest)
    return spark.read.parquet(dest)
