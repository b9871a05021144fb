"""Pair counts, as-of pairing and sketches against brute force on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

from orderflow.operators.landing import as_of_pairs
from orderflow.operators.sketches import co_returned_pairs, delay_quantiles, heavy_hitters


def test_co_returned_pairs_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for c in range(40):
        # a few customers return many products, so they share many pairs
        k = 12 if c < 3 else rng.randint(0, 4)
        for p in rng.sample(range(15), k):
            rows.append((f"C{c}", f"P{p:02d}", True))
    rows += [("C1", None, True), (None, "P01", True), ("C5", "P03", False)]
    df = spark.createDataFrame(rows, "customer_id string, product_id string, returned boolean")
    got = {(r.product_a, r.product_b): r.customers for r in co_returned_pairs(df).collect()}

    sets = {}
    for c, p, ret in rows:
        if ret and c is not None and p is not None:
            sets.setdefault(c, set()).add(p)
    counts = Counter(pair for s in sets.values() for pair in itertools.combinations(sorted(s), 2))
    assert got == {pair: n for pair, n in counts.items() if n >= 2}


def test_as_of_pairs_match_brute_force(spark):
    t = dt.datetime(2024, 1, 1)
    listing = [
        ("landing/returns/seller=S1/r1.csv", "returns", t, 5, ["h"]),
        ("landing/returns/seller=S1/r2.csv", "returns", t + dt.timedelta(hours=2), 5, ["h"]),
        ("landing/returns/seller=S1/r3.csv", "returns", t + dt.timedelta(hours=2), 5, ["h"]),
        ("landing/returns/seller=S1/_tmp/r9.csv", "returns", t + dt.timedelta(hours=1), 5, ["h"]),
        ("landing/returns/seller=S2/r1.csv", "returns", t, 5, ["h"]),
        ("landing/orders/seller=S1/o0.csv", "orders", t - dt.timedelta(hours=1), 5, ["h"]),
        ("landing/orders/seller=S1/o1.csv", "orders", t + dt.timedelta(hours=1), 5, ["h"]),
        ("landing/orders/seller=S1/o2.csv", "orders", t + dt.timedelta(hours=2), 5, ["h"]),
        ("landing/orders/seller=S3/o1.csv", "orders", t + dt.timedelta(hours=5), 5, ["h"]),
    ]
    df = spark.createDataFrame(listing, "path string, feed string, modified timestamp, size_bytes bigint, header array<string>")
    got = {r.orders_path: r.returns_path for r in as_of_pairs(df).collect()}
    assert got == {
        "landing/orders/seller=S1/o0.csv": None,
        "landing/orders/seller=S1/o1.csv": "landing/returns/seller=S1/r1.csv",
        "landing/orders/seller=S1/o2.csv": "landing/returns/seller=S1/r3.csv",
        "landing/orders/seller=S3/o1.csv": None,
    }


def test_heavy_hitters_are_exact_at_the_threshold(spark):
    rows = [("HOT",)] * 300 + [("EDGE",)] * 10 + [("LOW",)] * 9 + [(f"C{i}",) for i in range(681)] + [(None,)] * 50
    got = {r.customer_id: r.lines for r in heavy_hitters(spark.createDataFrame(rows, "customer_id string")).collect()}
    assert got == {"HOT": 300, "EDGE": 10}


def test_delay_quantiles_rank_error_is_small(spark):
    rng = random.Random(5)
    days = [rng.randint(-30, 120) for _ in range(5000)]
    base = dt.date(2024, 1, 1)
    rows = [("S1", True, base, base + dt.timedelta(days=d)) for d in days]
    df = spark.createDataFrame(rows, "seller_id string, returned boolean, order_date date, return_date date")
    got = delay_quantiles(df).collect()[0]
    ordered = sorted(days)
    n = len(ordered)
    for q, value in ((0.5, got.p50_days), (0.9, got.p90_days), (0.99, got.p99_days)):
        exact_rank = next(i for i, v in enumerate(ordered, 1) if i >= q * n)
        lo = sum(v < value for v in ordered) + 1
        hi = sum(v <= value for v in ordered)
        assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n
    assert got.returns == n
