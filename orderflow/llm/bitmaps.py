"""Leaving rows where they are when they cannot have a partner in a join.

A bitmap of bounded size holds one bit for the hash of each key that is looked
for. Rows whose bit is not set surely have no partner and need no shuffle; the few
others that are let through by chance are settled by the join itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# At this many bits a key, one row in 16 without a partner is let through.
BITS_PER_KEY = 16
# The bitmap's largest size, 32 MB. With far more keys than this allows for, it
# lets most rows through: they are shuffled in vain, and results stay the same.
MOST_BITS = 1 << 28


def with_possible_partner(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """``rows`` with the boolean ``possible``, true wherever ``keys`` has the
    row's value of column ``name``, and rarely elsewhere.

    ``keys`` should be a stored table, since it is read twice. Null is a value
    like any other.
    """
    bits = min(MOST_BITS, BITS_PER_KEY * max(1, keys.count()))
    place_of = lambda key: F.pmod(F.xxhash64(key), F.lit(bits)) + 1
    # Shuffled before they are put together, so that no task sends a bitmap of its own.
    pages = (
        keys.select(place_of(name).alias("place")).withColumn("page", F.bitmap_bucket_number("place"))
        .repartition("page").groupBy("page")
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bitmap"))
    )
    place = place_of(rows[name])
    position = F.bitmap_bit_position(place)
    byte = F.hex(F.substring(pages["bitmap"], F.shiftright(position, 3).cast("int") + 1, F.lit(1)))
    bit = F.getbit(F.conv(byte, 16, 10).cast("int"), (position % 8).cast("int"))
    found = rows.join(F.broadcast(pages), F.bitmap_bucket_number(place) == pages["page"], "left")
    return found.select(rows["*"], F.coalesce(bit == 1, F.lit(False)).alias("possible"))
