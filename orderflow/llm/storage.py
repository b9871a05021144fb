"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from orderflow.sources.state import work_dir, write_snapshot


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Cuts the lineage: what follows reads the stored rows, also after an
    executor was lost, and never computes ``df`` again.
    """
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(write_snapshot(df, work_dir(spark, name)))


# A side of a join up to this size is sent to all executors, so that texts stay
# where they are; a larger one is joined by a shuffle.
BROADCAST_BYTES = 32 << 20


def broadcast_if_small(side: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Mark a stored table for broadcasting if its measured size allows it.

    ``row_bytes`` says how large a row is in memory.
    """
    size = side.agg(F.sum(F.lit(row_bytes) if isinstance(row_bytes, int) else row_bytes)).first()[0] or 0
    return F.broadcast(side) if size <= BROADCAST_BYTES else side
