"""Removed passages against a plain index of all windows."""

import hashlib
import random
import re

from orderflow.llm.word_repeats import documents_without_repeated_passages, remove_repeated_passages
from orderflow.sources.tables import read_table


def by_hand(texts, length):
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts]
    first = {}
    for i, words in split:
        for k in range(len(words) - length + 1):
            window = tuple(words[k : k + length])
            if i is not None:
                first[window] = min(i, first.get(window, i))
    out = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - length + 1):
            if i is not None and first[tuple(words[k : k + length])] < i:
                gone.update(range(k, k + length))
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


def test_documents(spark, data_root):
    tables = f"{data_root}/sf0.01"
    texts = [(r.doc_id, r.text) for r in read_table(spark, tables, "documents").collect()]
    want = [(i, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, n, gone, kept in by_hand(texts, 50)]
    assert sorted(map(tuple, documents_without_repeated_passages(spark, tables).collect())) == sorted(want)
    assert any(gone for _, _, gone, _ in want)


def test_passages_in_changing_surroundings(spark):
    rng = random.Random(4)
    pool = [f"w{i}" for i in range(300)]
    passages = [[rng.choice(pool) for _ in range(n)] for n in (9, 10, 11, 14, 30)]
    texts = []
    for i in range(80):
        words = []
        for _ in range(4):
            words += [rng.choice(pool) for _ in range(rng.randrange(8))] + rng.choice(passages)
        texts.append((i, "  ".join(words) + "\n"))
    texts += [(200, None), (201, ""), (None, texts[0][1]), (3, texts[9][1]), (3, texts[9][1]), (202, "x " * 60_000), (203, "x " * 40), (-5, "\x0b" + texts[7][1])]
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, n_words int")
    got = sorted(map(tuple, remove_repeated_passages(docs, 10).collect()), key=str)
    assert got == sorted(by_hand(texts, 10), key=str)
    assert remove_repeated_passages(docs.limit(0), 10).count() == 0
