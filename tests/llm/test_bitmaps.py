"""The bitmap in front of a join: no partner is missed, few rows pass in vain."""

import pytest

from orderflow.llm import bitmaps
from orderflow.llm.bitmaps import with_possible_partner


@pytest.mark.parametrize("most_bits", [1 << 28, 50_000, 1])
def test_no_partner_is_missed(spark, monkeypatch, most_bits):
    monkeypatch.setattr(bitmaps, "MOST_BITS", most_bits)
    rows = spark.range(40_000).selectExpr("nullif(id, 7) AS key", "id AS place")
    keys = rows.where("key % 10 = 3 OR key IS NULL").select("key")
    marked = with_possible_partner(rows, keys, "key")
    assert marked.columns == ["key", "place", "possible"]
    got = {r.place: r.possible for r in marked.collect()}
    assert len(got) == 40_000
    assert all(got[i] for i in [7, *range(3, 40_000, 10)])
    if most_bits == 1 << 28:
        assert sum(got.values()) < 4_000 + 36_000 / 10


def test_without_keys_nothing_passes(spark):
    rows = spark.range(100).withColumnRenamed("id", "key")
    assert with_possible_partner(rows, rows.limit(0), "key").where("possible").count() == 0
