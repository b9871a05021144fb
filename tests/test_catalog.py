"""Catalog registration and ad-hoc SQL with double-quoted names."""

from __future__ import annotations

import os

from orderflow.plans.catalog import register_table, sql_query


def test_register_repoints_and_sql_accepts_quoted_names(spark, scratch):
    first, second = os.path.join(scratch, "v1"), os.path.join(scratch, "v2")
    spark.createDataFrame([("a", 1)], "k string, n int").write.parquet(first)
    spark.createDataFrame([("b", 2), ("c", 3)], "k string, n int").write.parquet(second)
    name = "catalog_check.sample_table"
    register_table(spark, name, first)
    register_table(spark, name, first)  # registering again is not an error
    assert spark.table(name).count() == 1
    register_table(spark, name, second)
    spark.conf.set("spark.sql.ansi.enabled", "false")
    rows = sql_query(spark, 'SELECT * FROM "catalog_check"."sample_table" ORDER BY k LIMIT 10').collect()
    assert [tuple(r) for r in rows] == [("b", 2), ("c", 3)]
    assert spark.conf.get("spark.sql.ansi.enabled") == "false"
    spark.conf.unset("spark.sql.ansi.enabled")


def test_registering_files_with_another_column_shows_it(spark, scratch):
    first, second = os.path.join(scratch, "one"), os.path.join(scratch, "it's two")
    spark.createDataFrame([("a", 1)], "k string, n int").write.parquet(first)
    spark.createDataFrame([("b", 2, "x")], "k string, n int, extra string").write.parquet(second)
    for path in (first, second):
        register_table(spark, "catalog_check.changing", path)
    assert [tuple(r) for r in spark.table("catalog_check.changing").collect()] == [("b", 2, "x")]
    assert spark.read.parquet(first).count() == 1


def test_csv_load_detects_types_over_all_files_and_keeps_text(spark, scratch):
    from orderflow.plans.catalog import load_csv_table

    # Made-up listings: codes with zeros, a line break, quotes, null and empty text.
    files = {
        "a.csv": 'id,code,price,seen,title\n1,007,2,2024-01-01T00:00:00.000001Z,"x, ""y""\n z "\n2,12,,,\n',
        "b.csv": 'id,code,price,seen,title\n3,1,0.5,2024-01-01T00:00:00Z,""\n',
    }
    for name, text in files.items():
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as fh:
            fh.write(text)
    for _ in range(2):
        loaded = load_csv_table(spark, scratch, "loads.listings")
    assert dict(loaded.dtypes) == {"id": "bigint", "code": "string", "price": "double", "seen": "timestamp", "title": "string"}
    rows = {r.id: (r.code, r.price, r.title) for r in loaded.collect()}
    assert loaded.count() == 3
    assert rows == {1: ("007", 2.0, 'x, "y"\n z '), 2: ("12", None, None), 3: ("1", 0.5, "")}
