"""Batch discovery rules on a made-up listing with junk objects and ties."""

from __future__ import annotations

import datetime as dt

from orderflow.operators.landing import header_check, junk_objects, newest_batches, readiness

T = dt.datetime(2024, 6, 1)
H_O = ["Order ID", "Customer ID", "Order Date"]
H_R = ["Order ID", "Return Reason", "Return Date"]


def listing(spark):
    rows = [
        ("landing/orders/seller=S1/orders_20240601_000000.csv", "orders", T, 10, H_O),
        # newer by time but smaller name: time decides
        ("landing/orders/seller=S1/orders_20240501_000000.csv", "orders", T + dt.timedelta(days=1), 10, H_O + ["Coupon Code"]),
        # junk that is newer still
        ("landing/orders/seller=S1/_tmp/orders_20240701_000000.csv.part", "orders", T + dt.timedelta(days=9), 10, None),
        ("landing/orders/seller=S1/.orders_20240701_000000.csv.crc", "orders", T + dt.timedelta(days=9), 10, H_O),
        ("landing/orders/seller=S1/orders_20240702_000000.csv", "orders", T + dt.timedelta(days=9), 0, H_O),
        ("landing/orders/seller=S1/README_orders.txt", "orders", T + dt.timedelta(days=9), 10, None),
        # two returns batches with the same time: the greater path wins; the
        # second header starts with a byte-order mark and misspells a name
        ("landing/returns/seller=S1/returns_a.csv", "returns", T, 10, H_R),
        ("landing/returns/seller=S1/returns_b.csv", "returns", T, 10, ["\ufeffOrder ID", "Return Reason", "Return date"]),
        # a seller with only an orders batch
        ("landing/orders/seller=S2/orders_20240601_000000.csv", "orders", T, 10, H_O),
        # a seller with only junk
        ("landing/returns/seller=S3/_tmp/x.csv", "returns", T, 10, None),
    ]
    return spark.createDataFrame(rows, "path string, feed string, modified timestamp, size_bytes bigint, header array<string>")


def test_newest_batches_ignore_junk_and_names(spark):
    got = {(r.seller_id, r.feed): r.path for r in newest_batches(listing(spark)).collect()}
    assert got == {
        ("S1", "orders"): "landing/orders/seller=S1/orders_20240501_000000.csv",
        ("S1", "returns"): "landing/returns/seller=S1/returns_b.csv",
        ("S2", "orders"): "landing/orders/seller=S2/orders_20240601_000000.csv",
    }


def test_readiness_lists_missing_feeds(spark):
    got = {r.seller_id: (r.ready, r.missing) for r in readiness(listing(spark)).collect()}
    assert got == {"S1": (True, []), "S2": (False, ["returns"]), "S3": (False, ["orders", "returns"])}


def test_header_check_and_junk_reasons(spark):
    lst = listing(spark)
    checks = {r.path: r for r in header_check(lst).collect()}
    bad = checks["landing/returns/seller=S1/returns_b.csv"]
    assert not bad.valid and bad.missing_columns == ["Order ID", "Return Date"]
    assert bad.extra_columns == ["\ufeffOrder ID", "Return date"]
    assert checks["landing/orders/seller=S1/orders_20240501_000000.csv"].extra_columns == ["Coupon Code"]
    reasons = {r.path.rsplit("/", 1)[-1]: r.reasons for r in junk_objects(lst).collect()}
    assert reasons == {
        "orders_20240701_000000.csv.part": ["no_header", "not_csv", "temporary"],
        ".orders_20240701_000000.csv.crc": ["hidden", "not_csv"],
        "orders_20240702_000000.csv": ["zero_bytes"],
        "README_orders.txt": ["no_header", "not_csv"],
        "x.csv": ["no_header", "temporary"],
    }
