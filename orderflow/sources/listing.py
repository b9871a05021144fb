"""The landing-zone listing: which objects are batches, and their lines.

A *batch* is a listed object that a reconciliation run may read: its path
ends in ``.csv``, no path segment starts with ``_`` (staged or temporary
uploads) or ``.`` (hidden files such as checksums), it is not empty and it
has a header row. Everything else in the landing folders is noise that must
never be picked, however new it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions import seller_from_path

FEEDS = ("orders", "returns")


def is_csv(path: Column) -> Column:
    return path.endswith(".csv")


# Plain substring tests rather than regular expressions: Spark infers these
# predicates onto the line tables through the join on the file path, so they
# run once per line.
def has_temporary_segment(path: Column) -> Column:
    return path.startswith("_") | path.contains("/_")


def has_hidden_segment(path: Column) -> Column:
    return path.startswith(".") | path.contains("/.")


def is_batch(listing: DataFrame) -> Column:
    path = listing["path"]
    return (
        is_csv(path)
        & ~has_temporary_segment(path)
        & ~has_hidden_segment(path)
        & (listing["size_bytes"] > 0)
        & listing["header"].isNotNull()
    )


def non_batch_reasons(listing: DataFrame) -> Column:
    """Sorted reasons why an object can never be a batch (empty if it is one)."""
    path = listing["path"]
    reasons = F.array(
        F.when(~is_csv(path), F.lit("not_csv")),
        F.when(has_temporary_segment(path), F.lit("temporary")),
        F.when(has_hidden_segment(path), F.lit("hidden")),
        F.when(listing["size_bytes"] == 0, F.lit("zero_bytes")),
        F.when(listing["header"].isNull(), F.lit("no_header")),
    )
    return F.array_sort(F.filter(reasons, lambda r: r.isNotNull()))


def batches(listing: DataFrame) -> DataFrame:
    """Batch objects with their seller: path, feed, seller_id, modified, header."""
    return listing.filter(is_batch(listing)).select(
        "path",
        "feed",
        seller_from_path(F.col("path")).alias("seller_id"),
        "modified",
        "size_bytes",
        "header",
    )


def batch_lines(lines: DataFrame, listing: DataFrame, feed: str) -> DataFrame:
    """Lines of one feed that come from a batch, with the batch's metadata.

    Adds ``seller_id``, ``batch_modified`` and ``batch_path`` (the line's
    ``file_path``). The join is on the file path; the listing side is one row
    per file, so Spark broadcasts it while it is small and otherwise falls back
    to a sort-merge join, with adaptive execution splitting any file that holds
    an outsized share of the lines.
    """
    meta = batches(listing).filter(F.col("feed") == feed).select(
        F.col("path").alias("file_path"),
        F.col("seller_id"),
        F.col("modified").alias("batch_modified"),
    )
    return lines.join(meta, "file_path", "inner")
