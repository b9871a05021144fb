"""The file-to-file job and its steps on small made-up files."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from orderflow.plans.pipeline import left_join, read_csv_text
from orderflow.sources.files import csv_scan

RUN_TS = dt.datetime(2024, 5, 1, 12)


def write(folder, **files):
    os.makedirs(folder)
    for name, text in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8") as file:
            file.write(text)
    return folder


@pytest.fixture
def feeds(scratch):
    """Part files with swapped, missing and extra columns."""
    orders = write(
        os.path.join(scratch, "orders"),
        a="Order ID,Customer ID,Order Date\nO1,C1,2024-01-02\nO2,C2,05/01/2024\n",
        b='\ufeffOrder Date,"Coupon, code",Customer ID,Order ID\n2024-01-03,X,C3,O3\n2024-01-04,,"C ""4""\",\n',
        c="Order ID,Customer ID\nO5,\n",
    )
    returns = write(
        os.path.join(scratch, "returns"),
        a="Order ID,Return Reason,Return Date\nO1,Other,2024-02-01\nO3,,\n",
        b="Return Date,Order ID,Return Reason\n2024-02-02,O1,Defective\n2024-02-02,,Defective\n",
    )
    return orders, returns


def test_every_file_is_read_by_its_own_header(spark, feeds):
    rows = {(r["Order ID"], r["Customer ID"], r["Order Date"], r["Coupon, code"]) for r in read_csv_text(spark, feeds[0]).collect()}
    assert rows == {
        ("O1", "C1", "2024-01-02", None),
        ("O2", "C2", "05/01/2024", None),
        ("O3", "C3", "2024-01-03", "X"),
        (None, 'C "4"', "2024-01-04", None),
        ("O5", None, None, None),
    }
    typed = csv_scan(spark, feeds[1], spark.createDataFrame([], "`Return Date` date, `Order ID` string, extra int").schema)
    assert typed.columns == ["Return Date", "Order ID", "extra"]
    day = dt.date(2024, 2, 2)
    assert sorted(map(tuple, typed.collect()), key=str) == sorted(
        [(dt.date(2024, 2, 1), "O1", None), (None, "O3", None), (day, "O1", None), (day, None, None)], key=str
    )


def test_more_columns_than_usual(spark, scratch):
    names = [f"x{i}" for i in range(90)]
    folder = write(os.path.join(scratch, "wide"), a=",".join([*names, "Order ID"]) + "\n" + "," * 90 + "O1\n", b="Order ID\nO2\n")
    assert sorted(r["Order ID"] for r in read_csv_text(spark, folder).collect()) == ["O1", "O2"]


def test_keys_of_different_types(spark):
    texts = spark.createDataFrame([("7", "x"), ("A7", "y"), (None, "z"), ("8", "w")], "k string, v string")
    numbers = spark.createDataFrame([(7, 1), (None, 2), (9, 3)], "k long, n int")
    joined = left_join(texts, numbers, "k")
    assert dict(joined.dtypes) == {"k": "string", "v": "string", "n": "int"}
    assert sorted(map(tuple, joined.collect()), key=str) == sorted([("7", "x", 1), ("A7", "y", None), (None, "z", None), ("8", "w", None)], key=str)
    joined = left_join(numbers, texts, "k")
    assert dict(joined.dtypes) == {"k": "bigint", "n": "int", "v": "string"}
    assert sorted(map(tuple, joined.collect()), key=str) == sorted([(7, 1, "x"), (None, 2, None), (9, 3, None)], key=str)
    with pytest.raises(ValueError, match="v"):
        left_join(texts, texts, "k")
