"""Registering made-up folders of several formats."""

from __future__ import annotations

import os

import pytest

from orderflow.plans.stored_folders import column_profile, register_folders


def test_folders_become_tables_with_all_columns(spark, scratch):
    path = lambda name: os.path.join(scratch, name)
    spark.createDataFrame([(1, "a")], "n long, x string").write.parquet(path("parts"))
    spark.createDataFrame([(2, 0.5)], "n long, price double").write.mode("append").parquet(path("parts"))
    spark.createDataFrame([("", None), ("é", "007")], "name string, code string").write.json(path("notes"))
    spark.createDataFrame([(True,)], "flag boolean").write.option("compression", "zlib").orc(path("flags"))
    os.makedirs(path("rows/deeper"))
    for name, text in {"rows/a.csv": "id,t\n1,x\n", "rows/deeper/b.csv": 't,id\n"",2\n', "rows/readme.txt": "hello"}.items():
        with open(path(name), "w") as file:
            file.write(text)
    for _ in range(2):
        formats = register_folders(spark, scratch, "folder_check")
    assert formats == {"parts": "parquet", "notes": "json", "flags": "orc", "rows": "csv"}
    assert sorted(map(tuple, spark.table("folder_check.parts").select("n", "x", "price").collect())) == [(1, "a", None), (2, None, 0.5)]
    assert sorted(map(tuple, spark.table("folder_check.rows").select("id", "t").collect())) == [(1, "x"), (2, "")]
    profiled = column_profile(spark, "folder_check", formats)
    # No row is repeated for each column.
    assert "Expand" not in profiled._jdf.queryExecution().executedPlan().toString()
    profile = {(r.table_name, r.column_name): tuple(r)[2:] for r in profiled.collect()}
    assert profile[("notes", "name")] == ("json", "string", 2, 2, 2)
    assert profile[("parts", "price")] == ("parquet", "double", 2, 1, 1)
    assert profile[("flags", "flag")] == ("orc", "boolean", 1, 1, 1)

    spark.createDataFrame([(3, "new")], "n long, extra string").write.mode("append").parquet(path("parts"))
    register_folders(spark, scratch, "folder_check")
    assert {r.extra for r in spark.table("folder_check.parts").collect()} == {None, "new"}

    spark.createDataFrame([(3,)], "n long").write.mode("append").json(path("parts"))
    with pytest.raises(ValueError, match="parts"):
        register_folders(spark, scratch, "folder_check")
