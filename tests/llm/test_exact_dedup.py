"""Equal texts against plain grouping, and the fingerprint code's round trip."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from orderflow.llm.exact_dedup import exact_duplicate_documents, exact_duplicates, golomb_decode, golomb_encode
from orderflow.sources.tables import read_table


@pytest.mark.parametrize("size,top", [(1, 1), (1, 1 << 50), (5000, 6000), (3000, 1 << 60)])
def test_golomb_code_round_trip(size, top):
    values = np.unique(np.random.default_rng(3).integers(0, top, size, dtype=np.uint64))
    assert (golomb_decode(len(values), *golomb_encode(values)) == values).all()


def check(rows, texts):
    groups = defaultdict(list)
    for i, t in texts:
        groups[t or ""].append(i)
    want, stays = [], []
    for t, ids in groups.items():
        keep = max((x for x in ids if x is not None), default=None)
        digest = hashlib.sha256(t.encode()).hexdigest()
        want += [(i, keep, len(ids), digest) for i in ids]
        stays.append((keep, digest))
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows), key=str) == sorted(want, key=str)
    assert sorted(((r.doc_id, r.text_sha256) for r in rows if r.kept), key=str) == sorted(stays, key=str)


def test_documents(spark, data_root):
    tables = f"{data_root}/sf0.01"
    texts = [(r.doc_id, r.text) for r in read_table(spark, tables, "documents").collect()]
    check(exact_duplicate_documents(spark, tables).collect(), texts)


def test_odd_rows(spark):
    texts = [(1, None), (2, ""), (3, " "), (4, "é"), (5, "e\u0301"), (5, "e\u0301"), (None, "a"), (6, "a"), (None, "b"), (None, "c"), (None, "c"), (7, "x" * 300_000), (8, "x" * 300_000)]
    texts += [(100 + i, "copy") for i in range(500)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, keep_id int")
    check(exact_duplicates(docs).collect(), texts)
    assert exact_duplicates(docs.limit(0)).count() == 0
