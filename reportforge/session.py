"""Session helpers shared by the jobs: reading tables and durable checkpoints."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple, TypeVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Independent model fits submitted at once from driver threads.
CONCURRENT_FITS = 4


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet`` with its declared schema."""
    from reportforge.sources.tables import SCHEMAS

    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; that setting is always
    honoured.  Only when it is unset (a local session, a test) a fresh folder is
    created and registered, so iterative jobs can still cut their lineage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="reportforge-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique path under the shared checkpoint folder for one run's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex}"


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in whatever store it names."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(at)


def durable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage.

    Used by iterative jobs (graph loops) so a lost executor re-reads the last
    round from shared storage instead of replaying every earlier round.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    return saved


class BucketedTable(NamedTuple):
    """A table written by :func:`bucketed_table`: its rows, catalog name and folder."""

    rows: DataFrame
    name: str
    path: str


def bucketed_table(df: DataFrame, keys: list[str], buckets: int, label: str, dealt: bool = False) -> BucketedTable:
    """Write ``df`` once as a Parquet table bucketed by ``keys`` and read it back.

    The files go to a new folder under the shared checkpoint root.  Unlike a
    checkpoint, a bucketed table tells the planner how it is partitioned, so
    a table joined on ``keys`` in every round of an iterative job is never
    shuffled again.  ``dealt`` says that ``df`` is partitioned by ``keys``
    already.  Pass the table's name to :func:`drop_table_entry` when the job is done.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    name = f"reportforge_{label.replace('-', '_')}_{uuid.uuid4().hex}"
    # Dealt out by the keys first, each task writes one bucket instead of a file for every bucket.
    rows = df if dealt else df.repartition(buckets, *keys)
    rows.write.bucketBy(buckets, *keys).format("parquet").option("path", path).saveAsTable(name)
    return BucketedTable(spark.table(name), name, path)


def drop_table_entry(spark: SparkSession, name: str) -> None:
    """Remove a table written by :func:`bucketed_table` from the catalog.

    The table is external, so its files stay in the checkpoint folder with
    the job's other checkpoints.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def run_concurrently(tasks: Sequence[Callable[[], T]], workers: int = CONCURRENT_FITS) -> list[T]:
    """Run independent Spark jobs (model fits, evaluations) from a few driver threads.

    Spark schedules the jobs side by side, so small fits fill the cluster
    together instead of one after another.  Results come back in task order,
    and each task stays deterministic on its own seed.
    """
    if not tasks:
        return []
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        return list(pool.map(lambda task: task(), tasks))
