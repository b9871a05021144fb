"""Publishing a seller when files are dropped into a folder.

The folder itself is the trigger: a stream takes each new CSV file once, by name and
time, without notifications or a listing. Each micro-batch reads the new files'
headers, adds them to an idempotent table of all files seen, and rebuilds the sellers
for whom that changes the pair of batches to publish.

That pair is the newest one that was good at its time: both feeds had a batch, both
headers passed and the orders batch had a line. It is found from the times of all of
a seller's files, so neither a later bad upload nor the number of files that appear
between two looks makes a difference.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions import seller_from_path
from orderflow.operators.landing import REQUIRED_COLUMNS
from orderflow.plans.publish import read_published_dataset, replace_sellers
from orderflow.sources.files import qualified
from orderflow.sources.folder import batch_file_lines, with_headers
from orderflow.streaming import changelog
from orderflow.streaming.jobs import MAX_FILE_AGE, run_available_now

# Upper bound on files per micro-batch. A seller is rebuilt at most once in each, however
# many of its files arrived, so a backlog is best taken in few large steps. Their paths
# are held by the driver.
FILES_PER_BATCH = 20_000
# Tasks that look up the files of a micro-batch; by default each file gets one.
LISTING_TASKS = 64

FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("modified", T.TimestampType()),
        T.StructField("uri", T.StringType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("lines", T.LongType()),
    ]
)


def last_good_pairs(files: DataFrame) -> DataFrame:
    """Per seller, the batches that a publisher watching all along would have used last.

    Columns: seller_id, orders_path, returns_path. Sellers that never had a good pair
    are left out.
    """
    until_then = Window.partitionBy("seller_id").orderBy("modified").rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def newest(feed: str):
        complete = F.forall(F.array(*map(F.lit, REQUIRED_COLUMNS[feed])), lambda name: F.array_contains("header", name))
        batch = F.struct("modified", "path", complete.alias("complete"), (F.col("lines") > 0).alias("filled"))
        return F.max(F.when((F.col("feed") == feed) & F.col("header").isNotNull(), batch)).over(until_then)

    moments = files.select("seller_id", "modified", newest("orders").alias("o"), newest("returns").alias("r"))
    good = moments.where("o.complete AND o.filled AND r.complete")
    pair = F.max(F.struct("modified", F.col("o.path").alias("orders_path"), F.col("r.path").alias("returns_path")))
    return good.groupBy("seller_id").agg(pair.alias("pair")).select("seller_id", "pair.orders_path", "pair.returns_path")


@contextmanager
def _few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Streams started inside look up many files in each listing task."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    saved = spark.conf.get(key, None)
    spark.conf.set(key, LISTING_TASKS)
    try:
        yield
    finally:
        if saved is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, saved)


def _rebuild(batch: DataFrame, batch_id: int, root: str, output: str, state: str) -> None:
    spark = batch.sparkSession
    arrived = batch.where("seller_id IS NOT NULL AND feed IS NOT NULL")
    # A micro-batch has a bounded number of files.
    paths = [r.path for r in arrived.select("path").collect()]
    files = with_headers(spark, arrived, root, paths).select(*FILE_SCHEMA.fieldNames())
    changelog.write_updates(files, batch_id, state, ["path"])
    if not paths:
        return
    sellers = arrived.select("seller_id").distinct()
    seen = lambda upto: changelog.latest(spark, state, FILE_SCHEMA, ["path"], upto=upto).join(F.broadcast(sellers), "seller_id", "left_semi")
    now, before = seen(batch_id), seen(batch_id - 1)
    changed = last_good_pairs(now).join(last_good_pairs(before), ["seller_id", "orders_path", "returns_path"], "left_anti").collect()
    if not changed:
        return
    pairs = spark.createDataFrame(changed, "seller_id string, orders_path string, returns_path string")

    def lines(feed: str) -> DataFrame:
        path = f"{feed}_path"
        found = batch_file_lines(spark, root, [r[path] for r in changed], now, feed)
        return found.join(pairs.select("seller_id", F.col(path).alias("file_path")), "file_path")

    replace_sellers(lines("orders"), lines("returns"), F.lit(dt.datetime.now(dt.timezone.utc)), output)


def publish_on_file_drop(spark: SparkSession, root: str, output: str, state: str, checkpoint: str) -> DataFrame | None:
    """Take all files dropped below ``root`` since the last run and publish their sellers.

    Files lie in ``<feed>/seller=<id>/`` folders, appear complete (written under a
    hidden name and renamed) and are never changed. Only rebuilt sellers' folders of
    ``output`` are replaced, each with the time of its rebuild. ``state`` and
    ``checkpoint`` keep what was seen, so a restart goes on where the last run
    stopped. Returns the published dataset, or None while nothing has been published.
    """
    source = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .option("maxFileAge", MAX_FILE_AGE)
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .load(root)
    )
    path = F.substring("path", len(qualified(spark, root)) + 2, 1 << 20)
    files = source.select(
        path.alias("path"),
        seller_from_path(path).alias("seller_id"),
        F.nullif(F.regexp_extract(path, "([^/]+)/seller=", 1), F.lit("")).alias("feed"),
        F.col("modificationTime").alias("modified"),
        F.col("_metadata.file_path").alias("uri"),
    )
    with _few_listing_tasks(spark):
        run_available_now(files.writeStream.foreachBatch(lambda batch, n: _rebuild(batch, n, root, output, state)), checkpoint)
    try:
        return read_published_dataset(spark, output)
    except FileNotFoundError:
        return None
