"""Removed bytes against a plain index of all strings."""

import hashlib
import random
from collections import Counter

import pytest

from orderflow.llm import byte_repeats
from orderflow.llm.byte_repeats import documents_without_repeated_bytes, remove_repeated_bytes
from orderflow.llm.suffixes import repeated_starts
from orderflow.sources.tables import read_table


def by_hand(texts, length):
    raws = [(i, (t or "").encode()) for i, t in texts]
    starts = Counter(raw[k : k + length] for _, raw in raws for k in range(len(raw) - length + 1))
    out = []
    for i, raw in raws:
        gone = bytearray(len(raw))
        for k in range(len(raw) - length + 1):
            if starts[raw[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = sum(1 for k, g in enumerate(gone) if g and (not k or not gone[k - 1]))
        out.append((i, len(raw), sum(gone), spans, kept))
    return out


def test_common_prefixes_match_an_index():
    rng = random.Random(1)
    for length in (1, 3, 8, 20):
        for _ in range(20):
            strings = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(60))) for _ in range(6)]
            starts = Counter(s[k : k + length] for s in strings for k in range(len(s) - length + 1))
            want = [[k for k in range(len(s) - length + 1) if starts[s[k : k + length]] > 1] for s in strings]
            assert [x.tolist() for x in repeated_starts(strings, length)] == want


def test_documents(spark, tables_dir):
    texts = [(r.doc_id, r.text) for r in read_table(spark, tables_dir, "documents").collect()]
    want = [(*row[:4], hashlib.sha256(row[4]).hexdigest()) for row in by_hand(texts, 200)]
    assert sorted(map(tuple, documents_without_repeated_bytes(spark, tables_dir).collect())) == sorted(want)
    assert any(row[2] for row in want)


@pytest.mark.parametrize("most", [3, 2000])
def test_passages_in_changing_surroundings(spark, monkeypatch, most):
    monkeypatch.setattr(byte_repeats, "MOST_KINDS", most)
    rng = random.Random(9)
    passages = ["".join(rng.choice("abcdefé ") for _ in range(n)) for n in (38, 40, 41, 55, 120)]
    texts = [(i, "".join("".join(rng.choice("xyzü") for _ in range(rng.randrange(9))) + rng.choice(passages) for _ in range(3))) for i in range(60)]
    texts += [(200, None), (201, ""), (None, texts[0][1]), (3, texts[9][1]), (4, texts[4][1]), (202, "o" * 30_000), (203, "\x00" * 41)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, kept int")
    got = sorted((tuple(r)[:4] + (bytes(r.kept),) for r in remove_repeated_bytes(docs, 40).collect()), key=str)
    assert got == sorted(by_hand(texts, 40), key=str)
    assert remove_repeated_bytes(docs.limit(0), 40).count() == 0
