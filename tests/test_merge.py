"""Merging batches: replay safety, order independence and version history."""

from __future__ import annotations

import datetime as dt
import itertools
import os
from functools import reduce

from pyspark.sql import DataFrame

from orderflow.operators.merge import (
    ORDER_KEY,
    _reduce_current,
    current_orders,
    distinct_returns,
    merge_current_orders,
    merge_distinct_returns,
    merge_order_versions,
    order_versions,
    single_versions,
)
from orderflow.sources.keyed_table import merge_rows, read_keyed

T0 = dt.datetime(2024, 1, 1)


def order_lines(spark, rows):
    return spark.createDataFrame(
        rows,
        "file_path string, batch_modified timestamp, seller_id string, order_id string, "
        "customer_id string, product_id string, order_date string, quantity string, note string",
    )


def return_lines(spark, rows):
    return spark.createDataFrame(
        rows,
        "file_path string, batch_modified timestamp, seller_id string, order_id string, "
        "return_reason string, return_date string, note string",
    )


def batches_of_orders(spark):
    b1 = [("b1", T0, "S1", "O1", "C1", "P1", "2024-01-01", "1", None),
          ("b1", T0, "S1", "O2", "C2", "P2", "2024-01-01", "1", None),
          ("b1", T0, "S1", None, "C9", "P9", "2024-01-01", "1", None)]
    b2 = [("b2", T0 + dt.timedelta(days=1), "S1", "O1", "C1", "P7", "2024-01-01", "2", None),
          ("b2", T0 + dt.timedelta(days=1), "S1", "O1", "C1", None, "2024-01-01", "2", None)]
    b3 = [("b3", T0 + dt.timedelta(days=1), "S1", "O2", "C2", "P2", "2024-01-01", "1", "late fix")]
    return [order_lines(spark, b) for b in (b1, b2, b3)]


def as_set(df):
    return sorted((tuple(r) for r in df.select(sorted(df.columns)).collect()), key=repr)


def test_current_orders_winner_and_any_merge_order(spark):
    parts = batches_of_orders(spark)
    everything = parts[0].unionByName(parts[1]).unionByName(parts[2])
    expected = as_set(current_orders(everything))
    winners = {r.order_id: r for r in current_orders(everything).collect()}
    assert winners["O1"].product_id == "P7"  # newest batch, greatest line (nulls lowest)
    assert winners["O2"].source_path == "b3"  # equal time: greatest path wins
    assert None not in winners
    for order in itertools.permutations(parts):
        state = None
        for part in order:
            state = merge_current_orders(state, part)
        assert as_set(state) == expected
    replayed = merge_current_orders(current_orders(everything), parts[1])
    assert as_set(replayed) == expected


def test_distinct_returns_replay_changes_nothing(spark):
    b1 = return_lines(spark, [("r1", T0, "S1", "O1", "Defective", "2024-01-02", None),
                              ("r1", T0, "S1", "O1", "Defective", "2024-01-02", None),
                              ("r1", T0, "S1", None, "Other", None, None)])
    b2 = return_lines(spark, [("r2", T0 + dt.timedelta(days=1), "S1", "O1", "Defective", "2024-01-02", None),
                              ("r2", T0 + dt.timedelta(days=1), "S1", "O1", "defective", "2024-01-02", None)])
    state = merge_distinct_returns(distinct_returns(b2).unionByName(distinct_returns(b1)))
    once = as_set(state)
    for again in (b2, b1):
        state = merge_distinct_returns(state.unionByName(distinct_returns(again)))
    assert as_set(state) == once
    rows = {(r.order_id, r.return_reason): r for r in state.collect()}
    assert rows[("O1", "Defective")].occurrences == 3
    assert rows[("O1", "Defective")].first_path == "r1"
    assert rows[("O1", "defective")].occurrences == 1
    assert rows[(None, "Other")].occurrences == 1


def test_versions_start_only_on_change(spark):
    lines = order_lines(spark, [
        ("b1", T0, "S1", "O1", "C1", "P1", "2024-01-01", "1", None),
        ("b2", T0 + dt.timedelta(days=1), "S1", "O1", "C1", "P1", "2024-01-01", "1", None),
        ("b3", T0 + dt.timedelta(days=2), "S1", "O1", "C1", "P1", "2024-01-01", "3", None),
        ("b4", T0 + dt.timedelta(days=3), "S1", "O1", "C1", "P1", "2024-01-01", "1", None),
    ])
    rows = order_versions(lines).orderBy("version").collect()
    assert [(r.version, r.quantity, r.is_current) for r in rows] == [(1, "1", False), (2, "3", False), (3, "1", True)]
    assert rows[0].valid_to == rows[1].valid_from == T0 + dt.timedelta(days=2)
    assert rows[2].valid_to is None


def test_versions_sort_the_lines_once(spark):
    versions = order_versions(reduce(DataFrame.unionByName, batches_of_orders(spark)))
    plan = versions._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan


def test_lines_can_be_merged_without_making_versions_first(spark):
    parts = batches_of_orders(spark)
    whole = reduce(DataFrame.unionByName, parts)
    expected = as_set(order_versions(whole))
    assert as_set(merge_order_versions(single_versions(whole))) == expected
    stored = order_versions(parts[1])
    assert as_set(merge_order_versions(stored.unionByName(single_versions(whole)))) == expected


def test_late_batches_take_their_place_in_the_history(spark):
    day = lambda n: T0 + dt.timedelta(days=n)
    # O1 changes and changes back; O2 never changes.
    quantities = {0: "1", 1: "1", 2: "5", 3: "1", 4: "1"}
    parts = [
        order_lines(spark, [(f"b{n}", day(n), "S1", "O1", "C1", "P1", "2024-01-01", q, None), (f"b{n}", day(n), "S1", "O2", "C2", None, None, "2", None)])
        for n, q in quantities.items()
    ]
    whole = order_versions(reduce(DataFrame.unionByName, parts))
    assert sorted((r.order_id, r.version, r.quantity) for r in whole.collect()) == [("O1", 1, "1"), ("O1", 2, "5"), ("O1", 3, "1"), ("O2", 1, "2")]
    expected = as_set(whole)
    for order in [(4, 0, 2, 1, 3), (2, 2, 4, 3, 0, 1)]:
        state = order_versions(parts[order[0]])
        for n in order[1:]:
            state = merge_order_versions(state.unionByName(order_versions(parts[n])))
            state = spark.createDataFrame(state.collect(), state.schema)
        assert as_set(state) == expected


def test_a_merge_rewrites_only_what_it_changes(spark, scratch):
    path = os.path.join(scratch, "orders")
    line = lambda batch, n, i, q: (batch, T0 + dt.timedelta(days=n), "S1", f"O{i}", "C1", "P1", "2024-01-01", q, None)
    first = current_orders(order_lines(spark, [line("b1", 0, i, "1") for i in range(200)]))
    second = current_orders(order_lines(spark, [line("b2", 1, 7, "2"), line("b2", 1, 900, "1")]))
    late = current_orders(order_lines(spark, [line("b0", -1, 7, "9")]))
    merge = lambda rows: merge_rows(rows, path, ORDER_KEY, _reduce_current)
    files = lambda: {os.path.join(at, n): os.stat(os.path.join(at, n)).st_mtime_ns for at, _, names in os.walk(path) for n in names if n.endswith(".parquet")}
    merge(first)
    before = files()
    rewritten = merge(second)
    assert 1 <= len(rewritten) <= 2
    kept = {f for f in before if int(f.split("bucket=")[1].split("/")[0]) not in rewritten}
    assert len(kept) > 20 and all(files().get(f) == before[f] for f in kept)
    after = files()
    for again in (second, first, late):
        assert merge(again) == []
    assert files() == after
    rows = {r.order_id: r.quantity for r in read_keyed(spark, path, first.schema).collect()}
    assert len(rows) == 201 and rows["O7"] == "2"


def test_upsert_jobs_into_named_tables_are_replay_safe(spark, tables_dir):
    from orderflow.operators.merge import current_orders_upsert, distinct_returns_job

    spark.sql("CREATE DATABASE IF NOT EXISTS upsert_check")
    first = as_set(current_orders_upsert(spark, tables_dir, table="upsert_check.current_orders"))
    again = as_set(current_orders_upsert(spark, tables_dir, table="upsert_check.current_orders"))
    assert first == again
    assert as_set(spark.table("upsert_check.current_orders").drop("source_modified", "bucket")) == first
    r1 = as_set(distinct_returns_job(spark, tables_dir, table="upsert_check.distinct_returns"))
    r2 = as_set(distinct_returns_job(spark, tables_dir, table="upsert_check.distinct_returns"))
    assert r1 == r2


def test_diff_counts_keys_against_the_previous_batch(spark):
    from orderflow.operators.merge import snapshot_diff

    days = [T0 + dt.timedelta(days=i) for i in range(3)]
    paths = [f"landing/orders/seller=S1/b{i}.csv" for i in range(3)]
    listing = spark.createDataFrame(
        [(p, "orders", d, 9, ["Order ID"]) for p, d in zip(paths, days)],
        "path string, feed string, modified timestamp, size_bytes bigint, header array<string>",
    )
    held = [(0, "O1", "1"), (0, "O2", "1"), (0, "O2", "1"), (1, "O1", "2"), (1, "O3", "1"), (2, "O2", "1"), (2, "O3", "1")]
    lines = order_lines(spark, [(paths[i], days[i], "S1", o, "C1", "P1", "2024-01-01", q, None) for i, o, q in held])
    rows = {r.path: (r.previous_path, r.added, r.carried, r.changed, r.dropped) for r in snapshot_diff(lines, listing).collect()}
    # O2 is missing from the second batch, so it is new again in the third.
    assert rows == {
        paths[0]: (None, 2, 0, 0, 0),
        paths[1]: (paths[0], 1, 1, 1, 1),
        paths[2]: (paths[1], 1, 1, 0, 1),
    }
