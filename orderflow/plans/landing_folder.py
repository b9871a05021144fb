"""Publishing from a folder of files alone, with no ready-made listing.

The folder is listed in parallel, each seller's newest batch of both feeds is found
from names, times and sizes, and only these files are opened: first for their
headers, then, if the headers pass, for their lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from orderflow.operators.landing import newest_batches
from orderflow.plans.publish import PublishResult, publish_latest, run_plan
from orderflow.sources.folder import batch_file_lines, list_objects, with_headers
from orderflow.sources.state import work_dir, write_snapshot


def publish_landing_folder(
    spark: SparkSession, root: str, output: str, run_ts: dt.datetime, table: str | None = None
) -> PublishResult:
    """Publish every ready seller's newest batches from the files below ``root``.

    Batches lie in ``<feed>/seller=<id>/`` folders. The newest one has the greatest
    modification time, then the greatest path. Sellers that lack a feed or a required
    column are reported in the result and keep their published data. Names and
    choices reach this process (two for each seller), lines and headers don't.
    """
    objects = list_objects(spark, root)
    objects = spark.read.schema(objects.schema).parquet(write_snapshot(objects, work_dir(spark, "landing_objects")))
    # Any file with content may have a header; those of the newest are read next.
    newest = newest_batches(objects.withColumn("header", F.array().cast("array<string>")))
    listing = with_headers(spark, objects, root, [r.path for r in newest.select("path").collect()])
    ready = run_plan(listing).where("skip_reason IS NULL").select("orders_path", "returns_path").collect()
    return publish_latest(
        spark,
        batch_file_lines(spark, root, [r.orders_path for r in ready], listing, "orders"),
        batch_file_lines(spark, root, [r.returns_path for r in ready], listing, "returns"),
        listing,
        output,
        run_ts,
        table,
    )
