"""Discovery over the landing-zone listing.

These jobs answer the questions a scheduler asks before a reconciliation
run: which batch is newest per seller and feed, is a seller ready, which
objects are junk, how do headers drift, how late do batches land. They read
only the listing (one row per object), never the file contents.

All of them are grouped or windowed by seller and feed, so they scale with
the number of objects and never gather the listing on one machine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions import seller_from_path
from orderflow.sources import tables
from orderflow.sources.listing import FEEDS, batches, non_batch_reasons

# Header names each feed must carry, and those it may carry besides.
REQUIRED_COLUMNS = {
    "orders": ("Order ID", "Customer ID", "Order Date"),
    "returns": ("Order ID", "Return Reason", "Return Date"),
}
OPTIONAL_COLUMNS = {
    "orders": ("Product ID", "Quantity", "Note"),
    "returns": ("Note",),
}


def _per_feed_array(feed: Column, names: dict[str, tuple[str, ...]]) -> Column:
    expr = None
    for name, values in names.items():
        arr = F.array(*[F.lit(v) for v in values])
        expr = F.when(feed == name, arr) if expr is None else expr.when(feed == name, arr)
    return expr


def newest_batches(listing: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Newest batch per seller and feed: greatest modified, then greatest path.

    The file name's time never decides. With ``as_of``, batches modified after
    it are ignored.
    """
    b = batches(listing)
    if as_of is not None:
        b = b.filter(F.col("modified") <= as_of)
    return (
        b.groupBy("seller_id", "feed")
        .agg(F.max(F.struct("modified", "path")).alias("newest"))
        .select("seller_id", "feed", "newest.path", "newest.modified")
    )


def sellers(listing: DataFrame) -> DataFrame:
    """Every seller with any object in the listing."""
    return (
        listing.select(seller_from_path(F.col("path")).alias("seller_id"))
        .filter(F.col("seller_id").isNotNull())
        .distinct()
    )


def readiness(listing: DataFrame) -> DataFrame:
    """Per seller: ready flag, missing feeds and the batches a run would read."""
    newest = newest_batches(listing).groupBy("seller_id").agg(
        F.max(F.when(F.col("feed") == "orders", F.col("path"))).alias("orders_path"),
        F.max(F.when(F.col("feed") == "returns", F.col("path"))).alias("returns_path"),
    )
    out = sellers(listing).join(newest, "seller_id", "left")
    missing = F.array_sort(
        F.filter(
            F.array(
                F.when(F.col("orders_path").isNull(), F.lit("orders")),
                F.when(F.col("returns_path").isNull(), F.lit("returns")),
            ),
            lambda f: f.isNotNull(),
        )
    )
    return out.select(
        "seller_id",
        (F.size(missing) == 0).alias("ready"),
        missing.alias("missing"),
        "orders_path",
        "returns_path",
    )


def header_check(listing: DataFrame) -> DataFrame:
    """Every batch's header against its feed's required and optional names."""
    b = batches(listing)
    required = _per_feed_array(F.col("feed"), REQUIRED_COLUMNS)
    known = _per_feed_array(
        F.col("feed"),
        {f: REQUIRED_COLUMNS[f] + OPTIONAL_COLUMNS[f] for f in REQUIRED_COLUMNS},
    )
    missing = F.array_sort(
        F.filter(required, lambda name: ~F.array_contains(F.col("header"), name))
    )
    extra = F.filter(
        F.col("header"), lambda name: ~F.coalesce(F.array_contains(known, name), F.lit(False))
    )
    return b.select(
        "path",
        "feed",
        "seller_id",
        (F.size(missing) == 0).alias("valid"),
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
    )


def header_layouts(listing: DataFrame) -> DataFrame:
    """Distinct header layouts per feed, with usage counts and time span."""
    return (
        listing.filter(F.col("header").isNotNull())
        .groupBy("feed", "header")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.countDistinct(seller_from_path(F.col("path"))).alias("sellers"),
            F.min("modified").alias("first_seen"),
            F.max("modified").alias("last_seen"),
        )
    )


def junk_objects(listing: DataFrame) -> DataFrame:
    """Objects that can never be a batch, with the sorted reasons."""
    reasons = non_batch_reasons(listing)
    return listing.select(
        "path", "feed", "size_bytes", "modified", reasons.alias("reasons")
    ).filter(F.size("reasons") > 0)


def arrival_gaps(listing: DataFrame) -> DataFrame:
    """Gap to the previous batch of the same seller and feed, and name-order slips."""
    w = Window.partitionBy("seller_id", "feed").orderBy("modified", "path")
    name_time = F.regexp_extract(F.col("path"), r"([0-9]{8}_[0-9]{6})\.csv$", 1)
    b = batches(listing).select(
        "seller_id", "feed", "path", "modified", F.nullif(name_time, F.lit("")).alias("name_time")
    )
    prev_modified = F.lag("modified").over(w)
    prev_name = F.lag("name_time").over(w)
    return b.select(
        "seller_id",
        "feed",
        "path",
        F.lag("path").over(w).alias("previous_path"),
        F.floor(
            (F.unix_micros("modified") - F.unix_micros(prev_modified)) / F.lit(1_000_000)
        )
        .cast("bigint")
        .alias("gap_seconds"),
        F.coalesce(F.col("name_time") < prev_name, F.lit(False)).alias("out_of_order"),
    )


def freshness(listing: DataFrame, as_of: Column) -> DataFrame:
    """Newest batch at ``as_of`` per seller and feed, and its age in hours."""
    grid = sellers(listing).select(
        "seller_id", F.explode(F.array(*[F.lit(f) for f in FEEDS])).alias("feed")
    )
    newest = newest_batches(listing, as_of)
    return grid.join(newest, ["seller_id", "feed"], "left").select(
        "seller_id",
        "feed",
        "path",
        "modified",
        F.floor(
            (F.unix_micros(as_of) - F.unix_micros("modified")) / F.lit(3_600_000_000)
        )
        .cast("bigint")
        .alias("age_hours"),
    )


def as_of_pairs(listing: DataFrame) -> DataFrame:
    """Pair each orders batch with the seller's returns batch newest at its landing.

    Both feeds are merged into one time line per seller; at equal times a
    returns batch sorts before an orders batch (it was already there), and
    returns sort by path so the greatest path wins a tie. A running
    ``last(ignorenulls)`` then carries the newest returns batch forward: an
    as-of join without a range join or pair enumeration.
    """
    b = batches(listing).filter(F.col("feed").isin(*FEEDS))
    is_returns = F.col("feed") == "returns"
    timeline = b.select(
        "seller_id",
        "feed",
        "path",
        "modified",
        F.when(is_returns, 0).otherwise(1).alias("feed_rank"),
        F.when(is_returns, F.struct(F.col("path"), F.col("modified"))).alias("returns_batch"),
    )
    w = (
        Window.partitionBy("seller_id")
        .orderBy("modified", "feed_rank", "path")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = timeline.withColumn(
        "newest_returns", F.last("returns_batch", ignorenulls=True).over(w)
    )
    return carried.filter(F.col("feed") == "orders").select(
        "seller_id",
        F.col("path").alias("orders_path"),
        F.col("modified").alias("orders_modified"),
        F.col("newest_returns.path").alias("returns_path"),
        F.col("newest_returns.modified").alias("returns_modified"),
    )


def successful_inputs(runs: DataFrame) -> DataFrame:
    """(feed, path) of every batch a successful run has read."""
    ok = runs.filter(F.col("state") == "SUCCEEDED")
    return ok.select(F.lit("orders").alias("feed"), F.col("orders_path").alias("path")).unionByName(
        ok.select(F.lit("returns").alias("feed"), F.col("returns_path").alias("path"))
    )


def unprocessed(listing: DataFrame, runs: DataFrame) -> DataFrame:
    """Newest batches per seller and feed that no successful run has read."""
    newest = newest_batches(listing)
    pending = newest.join(successful_inputs(runs), ["feed", "path"], "left_anti")
    last_success = (
        runs.filter(F.col("state") == "SUCCEEDED")
        .groupBy("seller_id")
        .agg(F.max("started_at").alias("last_success"))
    )
    return pending.join(last_success, "seller_id", "left").select(
        "seller_id", "feed", "path", "modified", "last_success"
    )


# Jobs over a tables directory ------------------------------------------------


def _as_of_or_latest(listing: DataFrame, as_of: dt.datetime | None) -> Column:
    if as_of is not None:
        return F.lit(as_of).cast("timestamp")
    return listing.agg(F.max("modified")).scalar()


def latest_batch_per_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest batch file of each seller and feed."""
    return newest_batches(tables.feed_files(spark, tables_dir))


def feeds_ready(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readiness gate per seller: both feeds present, what is missing, what to read."""
    return readiness(tables.feed_files(spark, tables_dir))


def validate_batch_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required names missing from, and unexpected names in, each batch header."""
    return header_check(tables.feed_files(spark, tables_dir))


def header_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct header layouts per feed, with how many files and sellers used each."""
    return header_layouts(tables.feed_files(spark, tables_dir))


def non_batch_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing objects that can never be a batch, with why."""
    return junk_objects(tables.feed_files(spark, tables_dir))


def batch_arrival_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time between consecutive batches and batches landing out of name order."""
    return arrival_gaps(tables.feed_files(spark, tables_dir))


def feed_freshness(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None
) -> DataFrame:
    """Age of each seller's newest batch per feed at ``as_of``.

    Without ``as_of`` the listing's latest modification time is used, so the
    report is relative to the last activity in the landing zone.
    """
    listing = tables.feed_files(spark, tables_dir)
    return freshness(listing, _as_of_or_latest(listing, as_of))


def as_of_batch_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each orders batch, the returns batch that was newest when it landed."""
    return as_of_pairs(tables.feed_files(spark, tables_dir))


def unprocessed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest batches that no successful run has read yet."""
    return unprocessed(
        tables.feed_files(spark, tables_dir), tables.job_runs(spark, tables_dir)
    )
