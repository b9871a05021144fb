"""Matches with a benchmark against a plain comparison of all windows."""

import hashlib
import random
import re

import pytest

from orderflow.llm import decontamination
from orderflow.llm.decontamination import benchmark_matches, contaminated_documents, remove_contaminated, words_covered
from orderflow.sources.tables import read_table


def words_of(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def by_hand(text, items, width):
    """Number of words, number of hit words, and the items found."""
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        item = words_of(item)
        size = min(len(item), width)
        windows = {tuple(item[k : k + size]) for k in range(len(item) - size + 1)} if item else ()
        for k in range(len(words) - size + 1):
            if tuple(words[k : k + size]) in windows:
                hit.update(range(k, k + size))
                found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def longest(words, item, width):
    """All matches that can't be made longer at either end: places and length."""
    size = min(len(item), width)
    out = []
    for i in range(len(item)):
        for j in range(len(words)):
            if item[i] != words[j] or (i and j and item[i - 1] == words[j - 1]):
                continue
            n = 0
            while i + n < len(item) and j + n < len(words) and item[i + n] == words[j + n]:
                n += 1
            if n >= size:
                out.append((i, j, n))
    return sorted(out)


def test_documents(spark, tables_dir):
    items = [tuple(r) for r in read_table(spark, tables_dir, "benchmark").select("item_id", "text").collect()]
    want = {}
    for r in read_table(spark, tables_dir, "documents").collect():
        n, hit, found = by_hand(r.text, items, 10)
        want[r.doc_id] = (n, hit, len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), hit > 0)
    assert {r.doc_id: tuple(r)[1:] for r in contaminated_documents(spark, tables_dir).collect()} == want
    assert any(row[1] for row in want.values())


@pytest.mark.parametrize("block_bytes, most_finds", [(4 << 20, 4 << 20), (60, 20)])
def test_odd_rows_and_matches(spark, monkeypatch, block_bytes, most_finds):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(decontamination, "MOST_FINDS", most_finds)
    rng = random.Random(8)
    say = lambda n: " ".join(rng.choice(["Ab", "ab", "c-d", "É", "é", "7"]) for _ in range(n))
    items = [(i, say(rng.randrange(3, 9))) for i in range(8)] + [(20, "Ab"), (21, "no such word in any text"), (22, None), (23, "?!"), (None, say(5))]
    items.append((24, items[0][1]))
    texts = [(i, say(rng.randrange(12))) for i in range(30)]
    texts += [(40, None), (41, ""), (None, texts[3][1]), (None, "zz"), (2, texts[2][1]), (42, "zz " * 50_000 + items[1][1])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, key string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_matches(docs, benchmark, 4).withColumn("hit", words_covered("matches")).collect()
    got = [(r.doc_id, r.n_words, r.hit, sorted({str(m.item_id) for m in r.matches})) for r in found]
    want = [(i, *by_hand(t, items, 4)) for i, t in texts]
    assert sorted(got, key=str) == sorted(want, key=str)
    for r, text in ((r, t) for r in found for i, t in texts if r.doc_id == i and i is not None and i < 30):
        for item_id, item in items[:8]:
            places = sorted((m.item_word, m.word, m.length) for m in r.matches if m.item_id == str(item_id))
            assert places == longest(words_of(text), words_of(item), 4)
    clean = [(i, t, "x") for i, t in texts if not by_hand(t, items, 4)[1]]
    assert sorted(map(tuple, remove_contaminated(docs, benchmark, 4).collect()), key=str) == sorted(clean, key=str)
    assert benchmark_matches(docs.limit(0), benchmark).count() == 0
    assert remove_contaminated(docs, benchmark.limit(0)).count() == len(texts)
