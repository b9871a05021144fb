"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from orderflow.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Links every node's larger neighbours to its smallest."""
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low"))
    low = F.least("a", "low")
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), low.alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Links every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionAll(least.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has the integer columns ``a`` and ``b``; returns ``node`` and
    ``root`` for every node that has a link and is not itself a root. Links are
    rewired towards smaller nodes until each component is a star, which takes a
    number of rounds in the order of the logarithm of its size. Each round is
    stored, and no round holds more links than the one before plus the nodes.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    links = stored(links.where("a <> b").select(high.alias("a"), low.alias("b")).distinct(), "components")
    state = None
    while True:
        seen = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state or not seen[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = seen
        links = stored(_small_star(_large_star(links)), "components")
