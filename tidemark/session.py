"""Session helpers: shared scratch space and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Sides at or under this many rows may be broadcast; larger ones shuffle like any join.
BROADCAST_ROW_LIMIT = 2_000_000
# Rows that a task sorts, about, however large the table.
ROWS_PER_TASK = 1 << 19


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate and published tables below it, so executors on other hosts
    see them and a lost executor does not lose them. When a local session names no folder,
    one is made and registered; on a cluster that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/tidemark/{label}-{uuid.uuid4().hex}"


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; stops counting past the limit."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking that it has at most ``limit`` rows.

    Beyond the limit the side is returned as it is and the planner shuffles both sides.
    """
    if row_count_at_most(df, limit):
        return F.broadcast(df)
    return df


def spread_thin_scan(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-spread a scan that arrived in fewer partitions than the cluster has cores.

    A source stored as a few large row groups gives few map tasks, and the partial
    aggregation after it then runs on a handful of cores. Spreading by a hash of unique
    columns is deterministic, so a retried task rebuilds the same partitions. A scan of
    many files already has enough partitions and is returned as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores * 2, F.xxhash64(*cols))


def deal(df: DataFrame, *cols: str) -> DataFrame:
    """Shuffle ``df`` by a hash of ``cols`` into as many tasks as its rows need.

    The session sets a fixed number of shuffle partitions, and adaptive execution joins small ones but does
    not split large ones, so a task's share would grow with the table. The rows are counted first.
    """
    n_tasks = -(-df.count() // ROWS_PER_TASK)
    if n_tasks <= 1:
        return df.repartition(*cols)
    return df.repartition(max(n_tasks, df.sparkSession.sparkContext.defaultParallelism), *cols)


def reusable(df: DataFrame, label: str = "reuse") -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it from there.

    For a result that a job reads several times: its lineage is cut, so later reads do
    not recompute it, and a lost executor does not lose it. Parquet keeps the write and
    the reads columnar, unlike an RDD checkpoint of serialised rows.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
