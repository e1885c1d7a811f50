"""Session-level settings the jobs rely on.

Jobs that keep state (stream checkpoints, written tables that cut lineage)
place it under the shared folder named by ``spark.checkpoint.dir``. On a
cluster that folder must be set to shared storage; only a local session
without it gets a private temporary folder.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The most bytes of a table that is sent whole to every executor.
BROADCAST_BYTES = 64 * 2**20


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="farebox-")
        spark.sparkContext.setCheckpointDir(path)
        return path
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for stateful jobs")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint folder for one run's outputs."""
    return posixpath.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made itself, for example with ``work_dir``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def unique_table(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, rows: int, row_bytes: int) -> DataFrame:
    """Mark ``df`` for broadcasting if its counted rows fit the bound; else leave the join to Spark."""
    return F.broadcast(df) if rows * row_bytes <= BROADCAST_BYTES else df
