"""Runs against a search over all periods."""

import random

import numpy as np

from orderflow.llm.periodic_runs import collapse_runs, runs_in


def by_hand(words, least=24, periods=3):
    """Every stretch that keeps a period as long as possible, by its smallest period."""
    smallest = {}
    for period in range(1, len(words) // periods + 1):
        i = 0
        while i + period < len(words):
            if words[i] != words[i + period]:
                i += 1
                continue
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            if length >= max(least, periods * period):
                smallest.setdefault((i, length), period)
            i = j
    return sorted((start, length, period) for (start, length), period in smallest.items())


def made_up_words(rng):
    """Random words over a small alphabet, some of them in repeated passages."""
    words = []
    while len(words) < rng.choice([5, 40, 150]):
        passage = [rng.choice("abc") for _ in range(rng.randrange(1, 9))]
        words += passage * rng.choice([1, 1, 2, 5, 9]) + passage[: rng.randrange(len(passage))]
    return words


def test_runs_match_a_search_over_all_periods():
    rng = random.Random(4)
    seen = 0
    for least, periods in [(24, 3), (6, 3), (9, 4)]:
        for _ in range(60):
            texts = [made_up_words(rng) for _ in range(rng.randrange(1, 7))]
            texts[0] = texts[-1]
            numbers = np.array([ord(w) for t in texts for w in t], np.int32)
            begin = np.cumsum([0, *map(len, texts)])
            want = [(i, *run) for i, t in enumerate(texts) for run in by_hand(t, least, periods)]
            assert list(map(tuple, runs_in(numbers, begin, least, periods).tolist())) == want
            seen += len(want)
    assert seen > 500


def test_documents(spark):
    rng = random.Random(5)
    texts = [(i, " ".join(made_up_words(rng))) for i in range(40)]
    texts += [(50, None), (51, ""), (52, " \n\t "), (None, "a b " * 30), (None, "a b " * 30), (3, "x\n" * 24), (53, "é ü " * 40_000 + "end")]
    docs = spark.createDataFrame([(i, t, "n") for i, t in texts], "doc_id long, text string, runs string")

    def kept(text):
        words = (text or "").split()
        gone = {i for start, length, period in by_hand(words) for i in range(start + period, start + length)}
        return " ".join(w for i, w in enumerate(words) if i not in gone)

    want = [(i, len((t or "").split()), by_hand((t or "").split()), kept(t)) for i, t in texts if i != 53]
    want.append((53, 80_001, [(0, 80_000, 2)], "é ü end"))
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.text) for r in collapse_runs(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert collapse_runs(docs.limit(0)).count() == 0
