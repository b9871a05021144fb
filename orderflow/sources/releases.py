"""Datasets that are replaced as a whole, in one step.

Each publish writes a new folder, a release, below the dataset's own. Readers follow
a pointer to the current one, so they see the old dataset or the new one, never a
part, and a publish that fails halfway leaves the old one in place.

The pointer is the last name in a hidden folder: an empty file named by a running
number and the release. Creating it is one step on every storage. Earlier releases
stay, so a reader that has started can finish, and ``switch_to`` can go back.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderflow.sources.files import _fs

POINTERS = "_current"


def _pointers(spark: SparkSession, root: str) -> list[str]:
    fs, folder, _ = _fs(spark, os.path.join(root, POINTERS))
    if not fs.exists(folder):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(folder))


def current_release(spark: SparkSession, root: str) -> str | None:
    """The folder that readers of the dataset should read; None before any publish."""
    names = _pointers(spark, root)
    return os.path.join(root, names[-1].split("-", 1)[1]) if names else None


def switch_to(spark: SparkSession, root: str, release: str) -> None:
    """Make ``release``, a folder of the dataset, the current one."""
    names = _pointers(spark, root)
    number = int(names[-1].split("-", 1)[0]) + 1 if names else 1
    fs, pointer, _ = _fs(spark, os.path.join(root, POINTERS, f"{number:012d}-{os.path.basename(release)}"))
    fs.mkdirs(pointer.getParent())
    if not fs.createNewFile(pointer):
        raise FileExistsError(pointer.toString())


def write_release(df: DataFrame, root: str) -> tuple[str, int]:
    """Write ``df`` as a release that nobody reads yet; its folder and number of rows.

    Rows are counted while they are written.
    """
    release = os.path.join(root, f"release-{uuid.uuid4().hex}")
    written = Observation()
    df.observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(release)
    return release, written.get["rows"]


def publish_release(df: DataFrame, root: str) -> str | None:
    """Replace the dataset at ``root`` by ``df``, unless that has no rows.

    Returns the new current folder, or None if the old dataset was kept.
    """
    release, rows = write_release(df, root)
    if not rows:
        return None
    switch_to(df.sparkSession, root, release)
    return release


def read_current(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame | None:
    """The dataset as last published; None before any publish."""
    release = current_release(spark, root)
    if release is None:
        return None
    return (spark.read.schema(schema) if schema else spark.read).parquet(release)
