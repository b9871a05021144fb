"""Replacing a whole dataset while others read it."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderflow.plans.catalog import register_table
from orderflow.sources.releases import current_release, publish_release, read_current, switch_to


def rows_of(df):
    return sorted(r.n for r in df.collect())


def test_a_publish_that_stops_halfway_changes_nothing_for_readers(spark, scratch):
    root = os.path.join(scratch, "dataset")
    assert read_current(spark, root) is None
    first = publish_release(spark.range(5).select(F.col("id").alias("n")), root)
    reader = read_current(spark, root)
    # Some tasks finish their files before one fails.
    failing = spark.range(0, 100, 1, 20).select(F.when(F.col("id") == 99, F.raise_error("stopped")).otherwise(F.col("id")).cast("long").alias("n"))
    with pytest.raises(Exception, match="stopped"):
        publish_release(failing, root)
    assert rows_of(read_current(spark, root)) == [0, 1, 2, 3, 4]

    second = publish_release(spark.range(7, 9).select(F.col("id").alias("n")), root)
    assert rows_of(read_current(spark, root)) == [7, 8]
    assert rows_of(reader) == [0, 1, 2, 3, 4]  # began before the switch
    assert current_release(spark, root) == second
    switch_to(spark, root, first)
    assert rows_of(read_current(spark, root)) == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("empty", ["a filter", "no rows at all"])
def test_an_empty_result_keeps_the_old_dataset(spark, scratch, empty):
    root = os.path.join(scratch, "dataset")
    publish_release(spark.range(3).select(F.col("id").alias("n")), root)
    nothing = spark.range(3).where("id > 5") if empty == "a filter" else spark.createDataFrame([], "id long")
    assert publish_release(nothing.select(F.col("id").alias("n")), root) is None
    assert rows_of(read_current(spark, root)) == [0, 1, 2]


def test_a_table_follows_the_current_release(spark, scratch):
    root, name = os.path.join(scratch, "it's data"), "release_check.numbers"
    for start in (0, 10):
        register_table(spark, name, publish_release(spark.range(start, start + 2).select(F.col("id").alias("n")), root))
        assert rows_of(spark.table(name)) == [start, start + 1]
