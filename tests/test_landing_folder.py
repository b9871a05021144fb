"""Publishing from a folder of made-up CSV files, once and as files are dropped."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from orderflow.plans.landing_folder import publish_landing_folder
from orderflow.sources.upload import land
from orderflow.streaming.file_drop import publish_on_file_drop

RUN_TS = dt.datetime(2024, 5, 1)
ORDERS = "Order ID,Customer ID,Order Date\n"
RETURNS = "Order ID,Return Reason,Return Date\n"

# Made-up uploads by day: seller, feed and name, then the text.
UPLOADS = [
    (1, "orders/seller=S1/a.csv", ORDERS + "O1,C1,2024-01-01\nO2,C2,2024-01-01\n"),
    (2, "returns/seller=S1/a.csv", "\ufeffReturn Date,Order ID,Return Reason\n2024-01-05,O1,Other\n"),
    (2, "orders/seller=S2/a.csv", ORDERS + "P1,C1,2024-01-01\n"),
    (3, "orders/seller=S1/b.csv", "Customer ID,Order ID,Order Date\nC1,O3,2024-01-02\n"),
    (4, "orders/seller=S1/c.csv", "Order ID,Customer ID\nO4,C1\n"),  # lacks a column
    (5, "returns/seller=S2/a.csv", RETURNS),
    (6, "orders/seller=S2/b.csv", ORDERS),  # has no line
    (6, "orders/seller=S2/_b.csv", ORDERS + "P9,C9,2024-01-01\n"),
    (7, "orders/seller=S3/a.csv", ORDERS + "Q1,C1,2024-01-01\n"),
    (8, "orders/seller=S2/readme.txt", "hello"),
    (9, "orders/seller=S2/z.csv", ""),
]


def drop(root, uploads):
    for day, name, text in uploads:
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as file:
            file.write(text)
        os.utime(path, (day * 86400, day * 86400))


def ids(df):
    return sorted((r.seller_id, r.order_id, r.return_reason) for r in df.collect())


@pytest.mark.parametrize("looks", [[11], [1, 2, 3, 4, 5, 7, 11], [4, 6, 11]])
def test_dropped_files_give_the_same_however_often_one_looks(spark, scratch, looks):
    root, *places = (os.path.join(scratch, x) for x in ("landing", "out", "state", "checkpoint"))
    os.makedirs(root)
    taken = 0
    for upto in looks:
        drop(root, UPLOADS[taken:upto])
        taken = upto
        found = publish_on_file_drop(spark, root, *places)
        assert upto > 1 or found is None
    rows = found.collect()
    # S1's pair was last good on day 3, S2's on day 5.
    assert ids(found) == [("S1", "O3", None), ("S2", "P1", None)]
    assert len({(r.seller_id, r.processing_timestamp) for r in rows}) == 2
    assert sorted(map(tuple, publish_on_file_drop(spark, root, *places).collect())) == sorted(map(tuple, rows))


def test_a_backlog_rebuilds_its_sellers_once(spark, scratch):
    root, *places = (os.path.join(scratch, x) for x in ("landing", "out", "state", "checkpoint"))
    # Made-up uploads: many corrected orders files of one seller.
    orders = [(2, f"orders/seller=S1/{i:04}.csv", ORDERS + f"O{i},C1,2024-01-01\n") for i in range(1001)]
    drop(root, [(1, "returns/seller=S1/a.csv", RETURNS), *orders])
    assert ids(publish_on_file_drop(spark, root, *places)) == [("S1", "O1000", None)]
    assert [x for x in os.listdir(places[1]) if x.startswith("batch_id=")] == ["batch_id=0"]


def test_landed_batches_can_be_published(spark, scratch):
    day = dt.datetime(2024, 3, 1)
    uploads = spark.createDataFrame(
        [("a", "orders", "S1", day), ("b", "returns", "S1", day)], "source_path string, feed string, seller_id string, modified timestamp"
    )
    orders = spark.createDataFrame([("a", "O1", "C1", None, "2024-01-01", "1", "x,\ny")], "file_path string, order_id string, customer_id string, product_id string, order_date string, quantity string, note string")
    returns = spark.createDataFrame([("b", "O1", "Other", "2024-01-02", None)], "file_path string, order_id string, return_reason string, return_date string, note string")
    root = os.path.join(scratch, "zone")
    landed = land(spark, uploads, {"orders": orders, "returns": returns}, root)
    assert landed.where("landed_path IS NOT NULL").count() == 2
    assert not [name for _, _, names in os.walk(root) for name in names if name.startswith("_")]
    (row,) = publish_landing_folder(spark, root, os.path.join(scratch, "out"), RUN_TS).rows.collect()
    assert (row.order_id, row.order_note, row.return_reason, row.return_date) == ("O1", "x,\ny", "Other", dt.date(2024, 1, 2))
