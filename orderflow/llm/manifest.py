"""A Merkle tree over a corpus, and proofs that rows arrived unchanged.

Every row is a leaf: the digest of its columns. Rows of one source form a tree in
order of id, with three children to a node, and the trees' roots form one more tree
on top. Publishing its root, the manifest of the whole corpus, fixes every row.

The tree is persistent. A row that arrived changed doesn't alter it but makes a
version of its own, which copies only the nodes above its leaf and shares all
others. Trees are cut into aligned blocks of many leaves, so a version's nodes are
copied within one block, and continue with what is above it. The tops of all
blocks are the leaves of the next, much smaller band of the tree, and so on; each
band is one distributed step, however large a source is.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from orderflow.llm.storage import broadcast_if_small, stored

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 3
# Levels of the tree in one block; a block has FAN_OUT to this power leaves.
BLOCK_LEVELS = 7

PROOF = "array<struct<left:string,right:string>>"


def leaf_digest(columns: dict[str, str]) -> Column:
    """SHA-256 of a row's values, each with its length in bytes; null is ``-``."""
    text = lambda c: F.col(c).cast("string")
    field = lambda c: F.coalesce(F.concat(F.octet_length(text(c)), F.lit(":"), text(c)), F.lit("-"))
    return F.sha2(F.concat(*[field(c) for c in columns.values()]), 256)


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with each one's place in its tree, and the tree's size.

    Sorted in ranges, so that a large tree lies in many partitions.
    """
    ranges = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(ranges.withColumn("row", F.monotonically_increasing_id()), "manifest")
    # The upper bits of a row's number name its partition.
    part = F.shiftright("row", 33)
    parts = rows.groupBy(F.col("tree").alias("of"), part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("of")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("of", "part", (F.col("first") - before).alias("shift"), F.sum("n").over(tree).alias("size"))
    parts = broadcast_if_small(stored(parts, "manifest"), F.octet_length(F.coalesce("of", F.lit(""))) + 64)
    joined = rows.join(parts, F.col("tree").eqNullSafe(F.col("of")) & (part == F.col("part")))
    return joined.select(*nodes.columns, (F.col("row") - F.col("shift")).alias("place"), "size")


def _digest(*parts: bytes) -> bytes:
    return sha256(b"".join(parts)).hexdigest().encode()


class Block:
    """An aligned part of a tree: its levels, and the siblings of every node."""

    def __init__(self, nodes: pa.Table, levels: int, fan_out: int):
        self.order = np.argsort(nodes["place"].to_numpy())
        self.whole = nodes["size"][0].as_py() <= fan_out**levels
        digests = [x.encode() for x in nodes["digest"].take(pa.array(self.order)).to_pylist()]
        self.left: list[bytes] = []
        self.right: list[bytes] = []
        self.begins: list[int] = []
        # A tree that fits the block ends at its root.
        while len(digests) > 1 if self.whole else len(self.begins) < levels:
            self.begins.append(len(self.left))
            above = []
            for i in range(0, len(digests), fan_out):
                run = digests[i : i + fan_out]
                above.append(_digest(*run))
                self.left += [b"".join(run[:k]) for k in range(len(run))]
                self.right += [b"".join(run[k + 1 :]) for k in range(len(run))]
            digests = above
        self.top = digests[0].decode()


def _top(levels: int, fan_out: int):
    def run(key: tuple, nodes: pa.Table) -> pa.Table:
        tree, block = key
        size = -(-nodes["size"][0].as_py() // fan_out**levels)
        row = {"tree": tree.as_py(), "place": block.as_py(), "size": size, "digest": Block(nodes, levels, fan_out).top}
        return pa.Table.from_pylist([row], pa.schema([("tree", pa.string()), ("place", pa.int64()), ("size", pa.int64()), ("digest", pa.string())]))

    return run


def _descend(levels: int, fan_out: int):
    """Siblings on the way to the root for every node of a block, and the version
    that each changed node makes."""

    def run(nodes: pa.Table, above: pa.Table) -> pa.Table:
        block = Block(nodes, levels, fan_out)
        nodes = nodes.take(pa.array(block.order))
        n, depth = len(nodes), len(block.begins)
        upper = above["proof"][0].as_py()
        left = block.left + [x["left"].encode() for x in upper]
        right = block.right + [x["right"].encode() for x in upper]
        steps = np.empty((n, depth + len(upper)), np.int64)
        for level, begin in enumerate(block.begins):
            steps[:, level] = begin + np.arange(n) // fan_out**level
        steps[:, depth:] = len(block.left) + np.arange(len(upper))
        siblings = [pa.array(x, pa.binary()).cast(pa.string()).take(pa.array(steps.ravel())) for x in (left, right)]
        bounds = pa.array(np.arange(n + 1) * steps.shape[1], pa.int32())
        proof = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(siblings, ["left", "right"]))

        roots, copies = [], []
        for digest, received, path in zip(nodes["digest"].to_pylist(), nodes["received"].to_pylist(), steps.tolist()):
            if received is None:
                roots.append(None)
                copies.append(None)
                continue
            node, copied = received.encode(), []
            for k in path:
                node = _digest(left[k], node, right[k])
                copied.append(node)
            roots.append(node)
            # An unchanged row shares all nodes with the manifest.
            copies.append(copied if received != digest else [])
        text = lambda values, kind: pa.array(values, kind)
        same = lambda name: pa.chunked_array([above[name].combine_chunks().take(pa.array(np.zeros(n, np.int64)))])
        columns = {c: nodes[c] for c in nodes.column_names if c not in ("block", "size")}
        columns |= {"proof": proof, "subroot": same("subroot"), "root": same("root")}
        columns |= {"folded_root": text(roots, pa.binary()).cast(pa.string()), "copies": text(copies, pa.list_(pa.binary())).cast(pa.list_(pa.string()))}
        return pa.table(columns)

    return run


def _with_proofs(nodes: DataFrame, crown, levels: int, fan_out: int) -> DataFrame:
    """``nodes`` with their proofs, the roots above them and their versions.

    ``crown`` gives the same for the roots of all trees.
    """
    block = F.floor(F.col("place") / fan_out**levels).alias("block")
    grouped = lambda df, place: df.groupBy("tree", place)
    tops = stored(grouped(nodes, block).applyInArrow(_top(levels, fan_out), "tree string, place long, size long, digest string"), "manifest")
    if tops.where("size > 1").isEmpty():
        above = crown(tops)
    else:
        above = _with_proofs(tops.withColumns({"row_id": F.lit(0), "received": F.lit(None).cast("string")}), crown, levels, fan_out)
    above = stored(above.select("tree", "place", "proof", "subroot", "root"), "manifest")
    id_type = nodes.schema["row_id"].dataType.simpleString()
    names = ", ".join(f"{c} {id_type if c == 'row_id' else 'long' if c == 'place' else 'string'}" for c in nodes.columns if c != "size")
    schema = f"{names}, proof {PROOF}, subroot string, root string, folded_root string, copies array<string>"
    both = grouped(nodes, block).cogroup(grouped(above, F.col("place").alias("block")))
    return both.applyInArrow(_descend(levels, fan_out), schema)


def proven_rows(
    docs: DataFrame,
    received: dict[str, str] | None = None,
    columns: tuple[str, ...] = COLUMNS,
    levels: int = BLOCK_LEVELS,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Build the manifest of ``docs`` and check what arrived against it.

    Reads ``doc_id``, ``source`` and the ``columns`` to protect. ``received`` maps
    some of these to columns that hold the values as they arrived; without it, rows
    are checked against themselves. Other columns are ignored. One row per input row:

    * ``doc_id`` and ``leaf``, the digest of its columns;
    * ``subroot``, the root of its source's tree, and ``root``, that of all;
    * ``proof``: for each node on the way up, the digests to its left and right;
    * ``folded_root``: the root that the received row leads to; it equals ``root``
      only if the row is unchanged;
    * ``copies``: the nodes of the version that a changed row makes, from the one
      above its leaf up to its root. Empty if all nodes are shared.

    A null source is a tree of its own and comes first, as do null ids within a
    source. Rows with equal ids follow one another by digest, so that repeated rows
    are leaves side by side. Null and empty texts give different digests. An empty
    table has no root and gives an empty table. Texts are digested where they are
    read, whatever their length.
    """
    arrived = {c: (received or {}).get(c, c) for c in columns}
    leaves = docs.select(
        F.col("source").cast("string").alias("tree"),
        F.col("doc_id").alias("row_id"),
        leaf_digest({c: c for c in columns}).alias("digest"),
        leaf_digest(arrived).alias("received"),
    )

    def whole(roots: DataFrame) -> DataFrame:
        empty = F.array().cast(PROOF)
        return roots.select("tree", "place", empty.alias("proof"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))

    def forest(subroots: DataFrame) -> DataFrame:
        named = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("row_id"), "digest", F.lit(None).cast("string").alias("received"))
        top = _with_proofs(_placed(named, "row_id"), whole, levels, fan_out)
        return top.select(F.col("row_id").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot"), "root")

    nodes = _placed(stored(leaves, "manifest"), "row_id", "digest")
    found = _with_proofs(nodes, forest, levels, fan_out)
    return found.select(F.col("row_id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", "proof", "folded_root", "copies")


def verified_rows(docs: DataFrame, received: dict[str, str] | None = None) -> DataFrame:
    """Whether each row arrived unchanged, with the digest of its proof."""
    siblings = F.array_join(F.transform("proof", lambda x: F.concat(x["left"], x["right"])), "")
    return proven_rows(docs, received).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
