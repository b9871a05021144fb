"""Expected returns against what later really came back, on made-up orders."""

from __future__ import annotations

import datetime as dt
import math
import random

from orderflow.operators.outlook import still_to_come

SCHEMA = "seller_id string, order_id string, order_date date, return_date date"
AS_OF = dt.date(2024, 6, 1)


def _orders(count: int) -> list[tuple]:
    rng = random.Random(5)
    rows = []
    for i in range(count):
        day = dt.date(2024, 1, 1) + dt.timedelta(rng.randrange(200))
        back = day + dt.timedelta(int(rng.expovariate(1 / 15))) if rng.random() < 0.2 else None
        rows.append(("S1", f"O{i}", day, back))
    return rows


def _by_month(spark, rows):
    return {r.month: r for r in still_to_come(spark.createDataFrame(rows, SCHEMA), AS_OF).collect()}


def test_estimate_meets_later_returns_without_seeing_them(spark):
    rows = _orders(20_000)
    got = _by_month(spark, rows)
    assert set(got) == {dt.date(2024, m, 1) for m in range(1, 6)}
    for month, r in got.items():
        placed = [x for x in rows if x[2].replace(day=1) == month]
        later = sum(x[3] is not None and x[3] >= AS_OF for x in placed)
        assert r.orders == len(placed)
        assert r.returned_so_far == sum(x[3] is not None and x[3] < AS_OF for x in placed)
        assert abs(r.still_to_come - later) <= 0.1 * later + 3 * math.sqrt(later + 1)
    past = [(s, o, d, b if b and b < AS_OF else None) for s, o, d, b in rows if d < AS_OF]
    again = _by_month(spark, past)
    assert {m: round(r.still_to_come, 6) for m, r in again.items()} == {
        m: round(r.still_to_come, 6) for m, r in got.items()
    }


def test_odd_orders(spark):
    early, late = dt.date(2024, 3, 1), dt.date(2024, 5, 31)
    rows = [
        ("S1", "twice", early, dt.date(2024, 7, 1)),
        ("S1", "twice", early, dt.date(2024, 3, 9)),
        ("S1", "before its order", late, dt.date(2024, 5, 1)),
        ("S1", "waiting", late, None),
        ("S1", "no date", None, dt.date(2024, 3, 1)),
        ("S1", "too new", AS_OF, None),
    ]
    got = _by_month(spark, rows)
    march, may = got[dt.date(2024, 3, 1)], got[dt.date(2024, 5, 1)]
    assert (march.orders, march.returned_so_far, march.still_to_come) == (1, 1, 0)
    assert (may.orders, may.returned_so_far) == (2, 1)
    # One order was seen eight days after its day, and it came back then: 1 of 1 + 1.
    assert abs(may.still_to_come - 0.5) < 1e-9
    assert _by_month(spark, []) == {}
