"""Session helpers: table loading, shared output folders and size-checked broadcasts."""

from __future__ import annotations

import math
import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(app_name: str = "quire", master: str | None = None) -> SparkSession:
    """A session tuned for the jobs in this package.

    AQE re-plans joins and coalesces shuffle partitions from measured sizes, and the
    session time zone is UTC so review days and timestamps never shift.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster that setting names storage every executor can reach. Only when it is
    unset (a local run or a test) is a folder of our own created and registered with
    ``setCheckpointDir``; an already registered checkpoint folder is used as it is.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if base:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    base = tempfile.mkdtemp(prefix="quire-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh output folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/quire/{name}-{uuid.uuid4().hex[:12]}"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def checked_broadcast(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast ``df`` only when a count proves it holds at most ``max_rows`` rows.

    Beyond the bound the frame is returned as is and the planner (with AQE) picks a
    shuffle join from measured sizes.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the input has fewer splits than cores.

    CPU-heavy per-row work (markup rewriting, tokenising, parsing) otherwise runs in as
    many tasks as the input has splits; a small file with one row group would use one
    core. Large inputs already have many splits and pass through unchanged.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def tasks_for(df: DataFrame, size: Column, task_bytes: int = 8 << 20) -> int:
    """How many tasks ``df`` needs for each to get about ``task_bytes`` of ``size``, at least one per core.

    Split sizes of files and shuffles are measured compressed, so the work and memory of a
    task that unpacks them depends on how well the text compresses. This number does not.
    """
    total = df.agg(F.sum(size.cast("bigint"))).first()[0] or 0
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(total / task_bytes))


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a reliable checkpoint in the shared folder and read it back.

    Used where a costly result feeds two branches of a plan that Spark cannot share, and
    where a fixed partitioning must survive recomputation after a lost executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
