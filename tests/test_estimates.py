"""Approximate reports and models against brute force on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from orderflow.operators.sketches import daily_distinct_customers


def test_daily_distinct_customers_within_bounds(spark):
    rng = random.Random(11)
    rows = []
    for day, n in (("2024-01-01", 3000), ("2024-01-02", 40)):
        for _ in range(n * 2):
            rows.append((f"C{rng.randint(0, n - 1):06d}", day))
    rows += [(None, "2024-01-01"), ("C1", "2024-1-1"), ("C2", None)]
    df = spark.createDataFrame(rows, "customer_id string, order_date string")
    got = {r.day.isoformat(): (r.lines, r.customers) for r in daily_distinct_customers(df).collect()}
    for day in ("2024-01-01", "2024-01-02"):
        named = [c for c, d in rows if d == day and c is not None]
        exact = len(set(named))
        lines, estimate = got[day]
        assert lines == len(named)
        assert abs(estimate - exact) <= (0.05 if exact >= 1000 else 0.2) * exact
    assert set(got) == {"2024-01-01", "2024-01-02"}
