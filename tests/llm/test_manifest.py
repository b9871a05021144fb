"""The manifest against a tree that is built plainly, level by level."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from orderflow.llm.manifest import proven_rows, verified_rows

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf_of(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes, places):
    """The root of ``nodes``, and the siblings left and right of each place."""
    proofs = {p: [] for p in places}
    at = {p: p for p in places}
    while len(nodes) > 1:
        for p in places:
            lo = at[p] - at[p] % 3
            proofs[p].append(("".join(nodes[lo : at[p]]), "".join(nodes[at[p] + 1 : lo + 3])))
            at[p] //= 3
        nodes = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def by_hand(rows):
    """Leaf, subroot, root and proof of each row, in no order."""
    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf_of(row)))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    inner = {s: climb([x[2] for x in sorted(trees[s])], range(len(trees[s]))) for s in names}
    root, outer = climb([inner[s][0] for s in names], range(len(names)))
    out = []
    for i, s in enumerate(names):
        for p, (known, number, leaf) in enumerate(sorted(trees[s])):
            out.append((number if known else None, leaf, inner[s][0], root, inner[s][1][p] + outer[i]))
    return out


def made_up(rng, n):
    sources = [None, "", "a", "é", "z"]
    rows = [(i, rng.choice(sources), rng.choice(["en", None]), i, rng.choice(["", None, f"line {i}\nnext\n"])) for i in range(n)]
    return rows + [(None, "a", None, None, "x\n"), (None, "a", None, None, "x\n"), (3, "a", "en", 3, "twice"), (-7, "alone", "en", 1, "\n" * 200_000)]


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_proofs_and_versions(spark, levels):
    rows = made_up(random.Random(levels), 120)
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    arrived = docs.withColumn("text_there", F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text")))
    found = proven_rows(arrived.withColumn("digest", F.lit(1)), {"text": "text_there"}, levels=levels).collect()
    got = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(x) for x in r.proof]) for r in found]
    assert sorted(got, key=str) == sorted(by_hand(rows), key=str)

    received = {leaf_of(r): leaf_of((*r[:4], r[4].replace("\n", "") if r[4] and r[0] is not None and r[0] % 2 == 0 else r[4])) for r in rows}
    changed = 0
    for r in found:
        node, nodes = received[r.leaf], []
        for left, right in r.proof:
            node = digest(left + node + right)
            nodes.append(node)
        assert r.folded_root == node
        assert r.copies == (nodes if received[r.leaf] != r.leaf else [])
        assert (r.folded_root == r.root) == (received[r.leaf] == r.leaf)
        changed += received[r.leaf] != r.leaf
    assert 10 < changed < 60


def test_few_rows(spark):
    one = spark.createDataFrame([(1, None, "en", 2, "hi")], "doc_id long, source string, lang string, n_chars long, text string")
    (row,) = verified_rows(one).collect()
    leaf = leaf_of((1, None, "en", 2, "hi"))
    assert tuple(row) == (1, leaf, leaf, leaf, digest(""), leaf, True)
    assert verified_rows(one.limit(0)).count() == 0
