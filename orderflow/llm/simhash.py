"""Near-duplicates by SimHash fingerprints, matched with Golay-code keys.

A fingerprint's 64 bits are cut into three segments. The binary Golay code is
perfect: every 23-bit word lies within three bits of exactly one codeword. A
segment's keys are the indices of the codewords that it and the words one bit
away decode to, six at most, so two segments that differ in one bit or none
always share a key.

Three differing bits over three segments leave either the first two with at most
one each, or two segments with at most one in all. Fingerprints are therefore
joined on pairs of keys; the true distance is verified after the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from orderflow.llm.components import components
from orderflow.llm.storage import broadcast_if_small, stored
from orderflow.llm.words import text_or_empty
from orderflow.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

# Generator polynomial of the (23, 12) Golay code.
GOLAY = 0b110001110101
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """Majority vote of the bits of all shingle hashes, repeats included."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends)], "<u8")
    votes = np.zeros(64, np.int64)
    for lo in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[lo : lo + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64)
        votes += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return run


def syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words divided by the generator."""
    left = words.astype(np.int32)
    for bit in range(22, 10, -1):
        left ^= ((left >> bit) & 1) * (GOLAY << (bit - 11))
    return left


@cache
def errors_by_syndrome() -> np.ndarray:
    """The one error of three bits or fewer that each remainder stands for."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    table = np.zeros(1 << 11, np.int32)
    table[syndromes(patterns)] = patterns
    return table


def codeword_index(words: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the codeword nearest to each word."""
    return (words ^ errors_by_syndrome()[syndromes(words)]) >> 11


def segment_keys(words: np.ndarray, width: int) -> np.ndarray:
    """Per word: the index it decodes to, then those one flipped bit away.

    Repeated indices are replaced by -1.
    """
    flips = np.concatenate([[0], 1 << np.arange(width)]).astype(np.int32)
    keys = codeword_index(words.astype(np.int32)[:, None] ^ flips)
    own, rest = keys[:, :1], np.sort(keys[:, 1:], axis=1)
    again = (rest == own) | (np.diff(rest, axis=1, prepend=-1) == 0)
    # Six distinct indices at most: move them to the front.
    rest = -np.sort(-np.where(again, -1, rest), axis=1)[:, :5]
    return np.concatenate([own, rest], axis=1)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every fingerprint its keys; ``own`` marks the three that it is looked up by."""
    for batch in batches:
        for lo in range(0, len(batch), 20_000):
            prints = batch.column(0).slice(lo, 20_000).to_numpy()
            a, b, c = (segment_keys((prints.view(np.uint64) >> np.uint64(s)) & np.uint64((1 << w) - 1), w) for s, w in SEGMENTS)
            rows, keys, own = [], [], []
            for pair, x, y, both in ((0, a, b, True), (1, b, c, False), (2, a, c, False)):
                for i in range(6):
                    for j in range(6 if both or i == 0 else 1):
                        there = np.flatnonzero((x[:, i] >= 0) & (y[:, j] >= 0))
                        rows.append(prints[there])
                        keys.append((pair << 24) | (x[there, i].astype(np.int64) << 12) | y[there, j])
                        own.append(np.full(len(there), i == j == 0))
            arrays = [pa.array(np.concatenate(x)) for x in (rows, keys, own)]
            yield pa.RecordBatch.from_arrays(arrays, ["print", "key", "own"])


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs of distinct fingerprints that differ in ``max_bits`` or fewer.

    ``prints`` has one column ``print`` without repeats. The keys guarantee
    every pair up to three bits apart.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the keys find pairs up to three bits apart")
    keys = stored(prints.mapInArrow(_keys, "print long, key long, own boolean"), "simhash")
    sought = keys.where("own").select("key", F.col("print").alias("b"))
    pairs = keys.select("key", F.col("print").alias("a")).join(sought, "key")
    return pairs.where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by small distances.

    Reads ``doc_id`` and ``text``; other columns are ignored. One row per input
    row with ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    ``doc_id`` reachable over links. Texts without words have fingerprint zero
    and are linked like any other. Equal fingerprints are one node of the graph,
    so copies add no links. Null ids take part but never name a component unless
    it has no other id.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", text_or_empty(F.col("text")).alias("text"))
    printed = stored(texts.mapInArrow(_fingerprints(shingle), f"doc_id {id_type}, print long"), "simhash")
    nodes = stored(printed.groupBy("print").agg(F.min("doc_id").alias("first_id")), "simhash")
    roots = components(close_pairs(nodes.select("print"), max_bits))
    rooted = nodes.join(roots, nodes["print"] == roots["node"], "left").select("print", "first_id", F.coalesce("root", "print").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = rooted.join(named, "root").select("print", "component_id")
    return printed.join(labels, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, all columns kept.

    A document with the smallest ``doc_id`` stays; null ids come last. Rows are
    told apart by id and text, so different texts may share an id or have none.
    Of rows that repeat both, one stays.
    """
    key = lambda doc_id, text: F.xxhash64(doc_id, text_or_empty(F.col(text)))
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key("doc_id", "text").alias("key"))
    grouped = stored(near_duplicates(docs.select(name.alias("doc_id"), "text"), shingle, max_bits), "simhash")
    first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    names = [F.col("doc_id.doc_id").alias("of"), F.col("doc_id.key").alias("of_key")]
    others = stored(grouped.where(~first).select(*names).distinct(), "simhash")
    again = stored(grouped.where(first).groupBy(*names).count().where("count > 1").drop("count"), "simhash")

    whole = docs.select(F.struct("*").alias("row")).withColumn("key", key("row.doc_id", "row.text"))
    same = F.col("row.doc_id").eqNullSafe(F.col("of")) & (F.col("key") == F.col("of_key"))
    kept = whole.join(broadcast_if_small(others, 24), same, "left_anti")
    if not again.isEmpty():
        again = broadcast_if_small(again, 24)
        repeated = kept.join(again, same, "left_semi").withColumn("id", F.col("row.doc_id")).dropDuplicates(["id", "key"]).drop("id")
        kept = kept.join(again, same, "left_anti").unionAll(repeated)
    return kept.select("row.*")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
