"""A landing zone seen as nothing but a folder of files.

Lists the folder with Spark's own parallel file listing and reads headers and
lines in tasks, so that the jobs that expect a ready-made listing can run on files
alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.sources.files import csv_text, file_headers, path_exists, qualified
from orderflow.sources.upload import FEED_HEADERS

OBJECT_SCHEMA = "path string, feed string, modified timestamp, size_bytes bigint, uri string"


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every visible object below ``root``: path, feed, modified, size_bytes and uri.

    ``path`` is relative to ``root``, and ``feed`` is the folder above the seller's.
    Contents are not read. Names starting with ``_`` or ``.`` are hidden, and objects
    without a single byte are passed over: neither can be a batch.
    """
    if not path_exists(spark, root):
        return spark.createDataFrame([], OBJECT_SCHEMA)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    path = F.substring("path", len(qualified(spark, root)) + 2, 1 << 20)
    return files.select(
        path.alias("path"),
        F.nullif(F.regexp_extract(path, "([^/]+)/seller=", 1), F.lit("")).alias("feed"),
        F.col("modificationTime").alias("modified"),
        F.col("length").alias("size_bytes"),
        F.col("_metadata.file_path").alias("uri"),
    )


def with_headers(spark: SparkSession, objects: DataFrame, root: str, paths: list[str] | None = None) -> DataFrame:
    """``objects`` with the ``header`` and the number of ``lines`` of each CSV file.

    With ``paths``, only these files are read; all others have neither.
    """
    if paths is None:
        found = file_headers(spark, root, recursiveFileLookup="true", pathGlobFilter="*.csv")
    elif paths:
        found = file_headers(spark, [os.path.join(root, p) for p in paths])
    else:
        found = spark.createDataFrame([], "uri string, header array<string>, lines bigint")
    return objects.join(found, "uri", "left")


def batch_file_lines(spark: SparkSession, root: str, paths: list[str], headers: DataFrame, feed: str) -> DataFrame:
    """Lines of the named batch files, with the columns of their feed.

    ``headers`` has the files' ``uri``, ``path`` and ``header``. Values belong to the
    column that their file's header names; unknown columns are dropped.
    """
    names = FEED_HEADERS[feed]
    columns = ["file_path", *names]
    if not paths:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in columns))
    chosen = headers.where(F.col("path").isin(paths))
    rows = csv_text(spark, [os.path.join(root, p) for p in paths], chosen.select("uri", "header"), list(names.values()))
    located = rows.join(chosen.select(F.col("uri").alias("_uri"), F.col("path").alias("file_path")), "_uri")
    return located.select("file_path", *[F.col(name).alias(column) for column, name in names.items()])
