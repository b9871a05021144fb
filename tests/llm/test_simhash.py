"""Fingerprints and components against brute force over all pairs."""

import re
from itertools import combinations

import numpy as np
import xxhash

from orderflow.llm.components import components
from orderflow.llm.simhash import close_pairs, drop_near_duplicates, fingerprint, near_duplicate_documents, near_duplicates
from orderflow.sources.tables import read_table


def print_by_hand(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_hand(rows):
    """component of each row, by repeated relabelling"""
    prints = sorted({p for _, p in rows})
    root = {p: p for p in prints}
    def find(p):
        while root[p] != p:
            p = root[p]
        return p
    for a, b in combinations(prints, 2):
        if (a ^ b).bit_count() <= 3:
            root[max(find(a), find(b))] = min(find(a), find(b))
    first = {}
    for i, p in rows:
        first[find(p)] = min([x for x in (i, first.get(find(p))) if x is not None], default=None)
    return sorted(((i, f"{p:016x}", first[find(p)]) for i, p in rows), key=str)


def test_documents(spark, tables_dir):
    texts = [(r.doc_id, r.text) for r in read_table(spark, tables_dir, "documents").collect()]
    want = groups_by_hand([(i, print_by_hand(t)) for i, t in texts])
    assert sorted(map(tuple, near_duplicate_documents(spark, tables_dir).collect()), key=str) == want


def test_odd_rows(spark):
    texts = [(5, None), (6, ""), (7, " \n"), (1, "one"), (1, "one"), (None, "ONE"), (2, "A\x0bB c İ"), (3, "w " * 100_000), (4, "é " * 9), (None, "alone here")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, print int")
    want = groups_by_hand([(i, print_by_hand(t)) for i, t in texts if (i, t) != (3, texts[7][1])] + [(3, fingerprint(texts[7][1]))])
    assert sorted(map(tuple, near_duplicates(docs).collect()), key=str) == want
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    copied, twice = "one text that has a copy", "this one came twice"
    texts = [(1, copied), (None, copied), (None, "alone without an id"), (None, twice), (None, twice), (2, copied), (2, "other words under that id"), (3, None)]
    docs = spark.createDataFrame([(i, t, "n") for i, t in texts], "doc_id long, text string, key string")
    want = [(1, copied, "n"), (None, texts[2][1], "n"), (None, twice, "n"), (2, texts[6][1], "n"), (3, None, "n")]
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect()), key=str) == sorted(want, key=str)


def test_no_pair_within_three_bits_is_missed(spark):
    rng = np.random.default_rng(5)
    prints = {int(x) for x in rng.integers(-(1 << 63), (1 << 63) - 1, 60)}
    for p in list(prints):
        for n in (1, 2, 3, 3, 3, 4):
            flip = sum(1 << int(b) for b in rng.choice(64, n, replace=False))
            prints.add(int(np.uint64((p & (1 << 64) - 1) ^ flip).astype(np.int64)))
    want = {tuple(sorted(x)) for x in combinations(prints, 2) if ((x[0] ^ x[1]) & (1 << 64) - 1).bit_count() <= 3}
    got = close_pairs(spark.createDataFrame([(p,) for p in prints], "print long")).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 130)] + [(200, 200), (7, 3), (301, 300)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{x: 100 for x in range(101, 130)}, 301: 300}
