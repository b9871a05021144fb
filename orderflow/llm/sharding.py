"""Sharding documents into near-equal shards by sampled splitters.

Records are ordered by a 64-bit key whose upper half is the checksum of the
text and whose lower half is drawn from the id. Equal texts are neighbours, yet
even a text that a third of all documents share spreads over many keys.

A sample of keys, weighted by size, gives the quantiles that cut the key space
into ranges of similar size. Ranges that turn out overfull are subdivided.
Running sizes within ranges, added to the sizes of the ranges before, then place
every record exactly. Only Spark SQL functions are used, and texts are read once
and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from orderflow.llm.storage import stored
from orderflow.llm.words import text_or_empty
from orderflow.sources.tables import read_table

SHARDS = 16
# Text that a range stands for. A task sorts the range's records, some 50 bytes
# each, without the texts.
RANGE_BYTES = 16 << 30
MIN_RANGES = 64
# Size of the sample, in keys per range.
KEYS_PER_RANGE = 200
# A range over this multiple of the mean is subdivided.
OVERFULL = 2.0


def record_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, size, checksum and ordering key of every document."""
    text = text_or_empty(F.col("text"))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    # The checksum fills the upper half, less its middle so that keys are signed.
    low = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32))
    return sized.withColumn("key", (F.col("text_crc32") - F.lit(1 << 31)) * F.lit(1 << 32) + low)


def splitters(records: DataFrame, total: int, ranges: int) -> list[int]:
    """Keys at the size quantiles of a size-weighted sample.

    A record enters the sample with a probability in proportion to its size;
    the sample's size depends on the number of ranges only.
    """
    rate = ranges * KEYS_PER_RANGE / max(total, 1)
    draw = F.pmod(F.xxhash64("key", F.lit(29)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sample = records.where(draw < F.col("size") * F.lit(rate))
    cuts = sample.agg(
        F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 20 * ranges).alias("cuts")
    ).first()["cuts"]
    return sorted(set(cuts or []))


def range_of(key: Column, cuts: list[int]) -> Column:
    """Number of the key's range: how many splitters are not above it.

    A chain of halving comparisons, so a record costs their logarithm.
    """
    if not cuts:
        return F.lit(0)
    def half(lo: int, hi: int) -> str:
        if lo == hi:
            return str(lo)
        mid = (lo + hi) // 2
        return f"IF(key < {cuts[mid]}, {half(lo, mid)}, {half(mid + 1, hi)})"
    return F.expr(half(0, len(cuts)))


def ranged(records: DataFrame, cuts: list[int], total: int) -> DataFrame:
    """Assign ranges and subdivide the overfull ones by their own quantiles."""
    placed = records.withColumn("range", range_of(F.col("key"), cuts))
    limit = OVERFULL * total / (len(cuts) + 1)
    full = placed.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"),
                                       F.percentile_approx("key", [i / 8 for i in range(1, 8)], 1000).alias("inner"))
    finer = full.where((F.col("bytes") > limit) & (F.col("n") > 1)).select("inner").collect()
    more = sorted({*cuts, *(k for row in finer for k in row["inner"])})
    return records.withColumn("range", range_of(F.col("key"), more)) if finer else placed


def shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Place every document in one of ``shards`` shards of near-equal bytes.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``size`` (UTF-8 bytes of the text plus one), ``text_crc32``, ``shard`` and
    ``slot``, the record's gapless position in its shard from 0. A shard's size
    is off by the size of the record on its boundary at most. Repeated rows and
    null ids each take a slot of their own; an empty table gives no rows.
    """
    records = stored(record_sizes(docs), "sharding")
    total = records.agg(F.sum("size")).first()[0] or 0
    ranges = max(MIN_RANGES, -(-total // RANGE_BYTES))
    placed = ranged(records, splitters(records, total, ranges), total)
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("range").agg(F.sum("size").alias("bytes")).select(
        "range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("start")
    )
    in_range = Window.partitionBy("range").orderBy("key", "doc_id", "size")
    running = placed.withColumn("upto", F.sum("size").over(in_range.rowsBetween(Window.unboundedPreceding, 0)))
    # The middle of a record decides, so boundaries err to either side alike.
    middle = F.col("start") + F.col("upto") - F.col("size") / 2
    located = running.join(F.broadcast(starts), "range").withColumn(
        "shard", F.least(F.lit(shards - 1), F.floor(middle * shards / F.lit(max(total, 1)))).cast("int")
    )
    located = stored(located.select("doc_id", "size", "text_crc32", "key", "range", "shard"), "sharding")
    parts = located.groupBy("shard", "range").agg(F.count("*").alias("n")).select(
        "shard", "range",
        F.coalesce(F.sum("n").over(Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("first"),
    )
    in_part = Window.partitionBy("shard", "range").orderBy("key", "doc_id", "size")
    return (
        located.withColumn("row", F.row_number().over(in_part))
        .join(F.broadcast(parts), ["shard", "range"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("row") - 1).alias("slot"))
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    return shard(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
