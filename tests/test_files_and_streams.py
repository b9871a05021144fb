"""CSV round trips, landing uploads and exactly-once streams on made-up files."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from orderflow.plans.consume import export_sample_csv
from orderflow.sources.upload import FEED_HEADERS, land
import pytest

# Made-up order lines with awkward text: commas, quotes, line breaks, tabs,
# surrounding spaces, non-ASCII, empty strings and nulls.
TRICKY = [
    ("landing/orders/seller=S1/orders_20240101_000000.csv", "O1", "C1", "P1", "2024-01-01", "1", 'say "hi", then\nleave'),
    ("landing/orders/seller=S1/orders_20240101_000000.csv", " O2\t", "", None, " 2024-01-02 ", "two", "café\r\nnaïve"),
    ("landing/orders/seller=S1/orders_20240101_000000.csv", "O1", "C1", "P1", "2024-01-01", "1", 'say "hi", then\nleave'),
    ("landing/orders/seller=S2/orders_20240102_000000.csv", None, None, None, None, None, None),
    ("landing/orders/seller=S2/orders_20240102_000000.csv", "O3", "C3", "P3", "2024-01-03", "-1", ""),
]
COLUMNS = ("file_path", "order_id", "customer_id", "product_id", "order_date", "quantity", "note")


def tricky_lines(spark):
    return spark.createDataFrame(TRICKY, ", ".join(f"{c} string" for c in COLUMNS))


def test_export_writes_one_file_with_header(spark, scratch):
    df = tricky_lines(spark).drop("file_path")
    target = os.path.join(scratch, "sample.csv")
    back = export_sample_csv(df, target, os.path.join(scratch, "_staging"), n=3,
                             order_by=[F.col(c).asc_nulls_last() for c in df.columns])
    assert os.path.isfile(target)
    with open(target, encoding="utf-8") as fh:
        assert fh.readline().strip() == ",".join(df.columns)
    expected = df.orderBy(*[F.col(c).asc_nulls_last() for c in df.columns]).limit(3).collect()
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, expected), key=repr)


def test_landing_refuses_second_upload_in_same_second(spark, scratch):
    t = dt.datetime(2024, 3, 1, 10, 0, 0, 500000)
    uploads = spark.createDataFrame(
        [("up/a.csv", "orders", "S1", t), ("up/b.csv", "orders", "S1", t.replace(microsecond=900000))],
        "source_path string, feed string, seller_id string, modified timestamp",
    )
    lines = spark.createDataFrame(
        [("up/a.csv", "O1", "C1", None, "2024-01-01", "1", None), ("up/b.csv", "O2", "C2", None, "2024-01-01", "1", None)],
        ", ".join(f"{c} string" for c in COLUMNS),
    )
    uploads = uploads.unionByName(spark.createDataFrame(
        [("up/c.csv", "orders", "S2", t)], "source_path string, feed string, seller_id string, modified timestamp"))
    out = {r.source_path: r for r in land(spark, uploads, {"orders": lines}, scratch).collect()}
    assert out["up/a.csv"].landed_path == "landing/orders/seller=S1/orders_20240301_100000.csv"
    assert out["up/b.csv"].landed_path is None
    assert out["up/a.csv"].lines == 1 and out["up/b.csv"].lines == 1
    # an upload without lines lands as a header-only file
    assert out["up/c.csv"].lines == 0
    with open(os.path.join(scratch, out["up/c.csv"].landed_path), encoding="utf-8") as fh:
        assert fh.read().strip() == ",".join(FEED_HEADERS["orders"].values())
