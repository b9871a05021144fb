"""Tables with one row per key that are merged into, batch by batch.

Rows lie in folders by a hash of their key. A merge reads and rewrites only the
folders that its rows fall into and change; all other files stay as they are. So a
small batch costs a small part of a large table, and merging a batch again writes
nothing.

Folders are replaced one after another at the end of a merge. If that is cut short,
merging the same batch again completes it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from orderflow.sources.files import path_exists
from orderflow.sources.state import work_dir, write_snapshot

BUCKETS = 32


def read_keyed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table's rows, with the number of their folder in ``bucket``."""
    whole = StructType([*schema.fields, StructField("bucket", IntegerType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], whole)
    return spark.read.schema(whole).parquet(path)


def _replace(rows: DataFrame, path: str) -> None:
    (
        rows.hint("rebalance", "bucket")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(path)
    )


def merge_rows(
    incoming: DataFrame, path: str, key: tuple[str, ...], combine: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS
) -> list[int]:
    """Merge ``incoming`` into the table at ``path``; returns the folders rewritten.

    ``incoming`` has the table's columns. ``combine`` reduces stored and new rows
    together to one row per key; its result must not depend on their order, nor on
    rows that repeat. A table keeps the number of ``buckets`` it began with.
    """
    spark = incoming.sparkSession
    bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int").alias("bucket")
    if not path_exists(spark, path):
        _replace(combine(incoming).select("*", bucket), path)
        return list(range(buckets))
    root = work_dir(spark, "merges")
    again = lambda df: spark.read.schema(df.schema).parquet(write_snapshot(df, root))
    incoming = again(incoming)
    touched = [r.bucket for r in incoming.select(bucket).distinct().collect()]
    stored = read_keyed(spark, path, incoming.schema).where(F.col("bucket").isin(touched))
    # Stored first, as its source is about to be replaced.
    merged = again(combine(stored.drop("bucket").unionByName(incoming)).select(*incoming.columns, bucket))
    state = lambda df: df.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*incoming.columns)).alias("sum"))
    changed = [r.bucket for r in state(merged).join(state(stored), ["bucket", "n", "sum"], "left_anti").collect()]
    if changed:
        _replace(merged.where(F.col("bucket").isin(changed)), path)
    return sorted(changed)
