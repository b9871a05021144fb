"""Landing uploaded batches as CSV files in the landing zone.

An upload becomes ``landing/<feed>/seller=<seller>/<feed>_<yyyyMMdd_HHmmss>.csv``,
named by its upload time in UTC. A name is never reused: when two uploads of
one seller and feed fall in the same second, the earlier one lands and the
other is refused, and a name that already exists on storage is never
overwritten.

All batches are written by one Spark job, each file by a single task under a
hidden name. The task gives it its real name at the end, so a batch becomes
visible only once it is complete, and the driver handles no file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.sources import tables
from orderflow.sources.files import file_names
from orderflow.sources.line_files import write_line_files
from orderflow.sources.listing import batches
from orderflow.sources.state import work_dir, write_snapshot

# CSV header names of each feed, in file order, for the line columns.
FEED_HEADERS = {
    "orders": {
        "order_id": "Order ID",
        "customer_id": "Customer ID",
        "product_id": "Product ID",
        "order_date": "Order Date",
        "quantity": "Quantity",
        "note": "Note",
    },
    "returns": {
        "order_id": "Order ID",
        "return_reason": "Return Reason",
        "return_date": "Return Date",
        "note": "Note",
    },
}


def csv_value(value: Column) -> Column:
    """A value as CSV has it: null is written as nothing, empty text as ``""``."""
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(value.rlike(r"^[^\s\",]+( [^\s\",]+)*\z"), value).otherwise(quoted), F.lit(""))


def csv_line(*values: Column) -> Column:
    return F.concat_ws(",", *map(csv_value, values))


def _file_lines(df: DataFrame, key: str, headers: dict[str, str]) -> DataFrame:
    """Rows as lines of the files that ``key`` names, below the place of the header."""
    return df.select(F.col(key).alias("file"), F.lit(1).alias("place"), csv_line(*[F.col(c) for c in headers]).alias("line"))


def _header_lines(files: DataFrame, headers: dict[str, str]) -> DataFrame:
    return files.select("file", F.lit(0).alias("place"), csv_line(*map(F.lit, headers.values())).alias("line"))


def write_csv_files(df: DataFrame, key: str, root: str, headers: dict[str, str]) -> DataFrame:
    """Write one CSV file per distinct value of ``key``, at ``root/<key>``.

    ``headers`` maps the columns to write to their header names, in order.
    Existing files are never overwritten: a target that already exists is
    left alone and not reported. Returns the relative names written, as ``file``.
    """
    spark = df.sparkSession
    named = df.select(F.col(key).alias("file")).distinct().join(file_names(spark, root), "file", "left_anti")
    new = spark.read.schema("file string").parquet(write_snapshot(named, work_dir(spark, "written_files")))
    lines = _file_lines(df, key, headers).join(new, "file", "left_semi")
    write_line_files(_header_lines(new, headers).unionByName(lines), root)
    return new


def landed_name(feed, seller, modified, session_time_zone: str):
    """``landing/<feed>/seller=<seller>/<feed>_<yyyyMMdd_HHmmss>.csv`` in UTC."""
    stamp = F.date_format(F.to_utc_timestamp(modified, session_time_zone), "yyyyMMdd_HHmmss")
    return F.concat(
        F.lit("landing/"), feed, F.lit("/seller="), seller, F.lit("/"), feed, F.lit("_"), stamp, F.lit(".csv")
    )


def plan_uploads(uploads: DataFrame, session_time_zone: str) -> DataFrame:
    """Name every upload and decide which one wins each name.

    ``uploads`` has source_path, feed, seller_id and modified. Adds
    ``target`` and ``wins`` (earliest modified, then smallest source path).
    """
    named = uploads.withColumn(
        "target", landed_name(F.col("feed"), F.col("seller_id"), F.col("modified"), session_time_zone)
    )
    w = Window.partitionBy("target").orderBy("modified", "source_path")
    return named.withColumn("wins", F.row_number().over(w) == 1)


def land(
    spark: SparkSession, uploads: DataFrame, lines: dict[str, DataFrame], root: str
) -> DataFrame:
    """Land uploads under ``root``; one row per upload with its landed path.

    ``lines`` maps each feed to its lines, keyed by ``file_path`` = the
    upload's source path. Returns source_path, landed_path (null when
    refused) and lines.
    """
    tz = spark.conf.get("spark.sql.session.timeZone")
    taken = file_names(spark, root).select(F.col("file").alias("target"), F.lit(True).alias("taken"))
    plan = plan_uploads(uploads, tz).join(taken, "target", "left").withColumn("lands", F.col("wins") & F.col("taken").isNull()).drop("taken")
    # Stored, as the files that are about to land must not count as taken.
    plan = spark.read.schema(plan.schema).parquet(write_snapshot(plan, work_dir(spark, "uploads")))
    landing = plan.filter("lands").select(F.col("source_path").alias("file_path"), "feed", F.col("target").alias("file"))
    parts, counts = [], []
    for feed, feed_lines in lines.items():
        own = landing.filter(F.col("feed") == feed).drop("feed")
        parts.append(_header_lines(own, FEED_HEADERS[feed]))
        parts.append(_file_lines(feed_lines.join(own, "file_path"), "file", FEED_HEADERS[feed]))
        counts.append(feed_lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines")).withColumn("feed", F.lit(feed)))
    write_line_files(reduce(DataFrame.unionByName, parts), root)
    per_upload = reduce(DataFrame.unionByName, counts).withColumnRenamed("file_path", "source_path")
    return plan.join(per_upload, ["feed", "source_path"], "left").select(
        "source_path",
        F.when(F.col("lands"), F.col("target")).alias("landed_path"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


def land_batches(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land every listed batch's lines as if uploaded at its modification time."""
    listing = tables.feed_files(spark, tables_dir)
    uploads = batches(listing).select(
        F.col("path").alias("source_path"), "feed", "seller_id", "modified"
    )
    return land(
        spark,
        uploads,
        {
            "orders": tables.order_rows(spark, tables_dir),
            "returns": tables.return_rows(spark, tables_dir),
        },
        root or work_dir(spark, "landing"),
    )
