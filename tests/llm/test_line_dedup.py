"""Removed lines against a comparison of every line with all earlier ones."""

import random
import re

from orderflow.llm.line_dedup import documents_with_repeated_lines, remove_repeated_lines, repeated_lines, similar_lines, word_count_table
from orderflow.sources.tables import read_table


def by_hand(texts):
    order = lambda i: (i is not None, i or 0)
    lines = []
    for i, t in sorted(set(texts), key=lambda x: order(x[0])):
        for k, line in enumerate((t or "").split("\n")):
            words = set(re.findall(r"[^\x20\x09-\x0D]+", line))
            if words:
                lines.append(((order(i), k), words))
    gone = {}
    for at, words in lines:
        for other, seen in lines:
            if other >= at:
                break
            if 5 * len(words & seen) >= 4 * len(words | seen):
                gone.setdefault(at[0][1] if at[0][0] else None, []).append(at[1])
                break
    return gone


def test_documents(spark, tables_dir):
    texts = [(r.doc_id, r.text) for r in read_table(spark, tables_dir, "documents").collect()]
    rows = documents_with_repeated_lines(spark, tables_dir).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: r.removed_lines for r in rows if r.n_removed} == by_hand(texts)


def test_near_copies_and_odd_rows(spark):
    rng = random.Random(2)
    base = [f"w{i}" for i in range(12)]
    texts = [(i, "\n".join(" ".join(rng.choice(base + [f"r{rng.randrange(40)}"]) if rng.random() < 0.12 else w for w in base[: rng.randrange(1, 13)]) for _ in range(3))) for i in range(120)]
    texts += [(500, None), (501, ""), (502, "\n \n\t"), (503, "a b\x0bc\n\nc b a"), (504, "é x y\né x y"), (None, "w1 w2 new"), (505, "w1 w2 new"), (505, "w1 w2 new"), (506, "long " * 50_000)]
    docs = spark.createDataFrame([(i, t, "n") for i, t in texts], "doc_id long, text string, removed string")
    want = by_hand(texts)
    assert {r.doc_id: r.removed for r in repeated_lines(docs).collect()} == want
    cut = remove_repeated_lines(docs)
    assert cut.columns == docs.columns
    expected = [(i, None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if k not in want.get(i, [])), "n") for i, t in texts]
    assert sorted(map(tuple, cut.collect()), key=str) == sorted(expected, key=str)
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_are_told_apart(spark):
    long = "a1 a2 a3 a4 a5 a6 a7 a8 a9"
    texts = [(None, f"one alone\nsame words here\n{long} x"), (None, f"two only\nsame words here\n{long} y"), (None, "three\nunlike all others\nthe last")]
    texts += [(7, "four\nfound in both"), (7, "five\nfound in both"), (8, "six\nthree\nseven")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    left = [line.removesuffix(" x").removesuffix(" y") for r in remove_repeated_lines(docs).collect() for line in r.text.split("\n")]
    assert sorted(left) == sorted({"one alone", "two only", "same words here", long, "three", "unlike all others", "the last", "four", "five", "found in both", "six", "seven"})


def test_common_words_dealt_into_blocks(spark):
    rng = random.Random(5)
    texts = [(i, " ".join(f"w{k}" if rng.random() < 0.85 else f"r{rng.randrange(30)}" for k in range(10))) for i in range(150)]
    docs = spark.createDataFrame([(i, t, []) for i, t in texts], "doc_id long, text string, left_out array<int>")
    assert sorted(r.later.doc_id for r in similar_lines(docs, block_lines=20).collect()) == sorted(by_hand(texts))


def test_word_counts_of_few_texts_take_little_room(spark):
    docs = spark.createDataFrame([(f"a b c{i}",) for i in range(300)], "text string")
    assert sum(len(packed) for _, packed in word_count_table(docs)) < 1 << 20
