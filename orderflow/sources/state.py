"""Where jobs keep the tables they maintain between runs.

Jobs that upsert, publish or stream need a shared folder that every executor
and a restarted driver can see. The cluster names it in
``spark.checkpoint.dir``; on a cluster a job never falls back to a
machine-local folder (only a ``local`` master gets a scratch folder when the
setting is absent).
Each call gets a fresh sub-folder, so a job only ever writes (and replaces)
what it created itself.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class MissingCheckpointDir(RuntimeError):
    """Raised when no shared folder is configured for job state."""


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if spark.sparkContext.master.startswith("local"):
        # One machine: its own scratch folder is shared by definition.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderflow-"))
        return spark.sparkContext.getCheckpointDir()
    raise MissingCheckpointDir(
        "set spark.checkpoint.dir to a folder shared by the driver and executors"
    )


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of the named job."""
    return os.path.join(shared_dir(spark), "orderflow", name, uuid.uuid4().hex)


def write_snapshot(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new Parquet snapshot under ``root`` and return its path.

    Snapshots are never written in place, so a reader of the previous snapshot
    is never disturbed; whoever tracks the current table (a catalog entry or
    the caller) moves to the returned path once the write has succeeded.
    """
    path = os.path.join(root, f"snapshot-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    return path
