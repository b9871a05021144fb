"""Exact de-duplication by exchanging compressed fingerprints.

Each partition sorts the short fingerprints of its documents and sends them,
Golomb-coded, to the owners of their value ranges. An owner finds fingerprints
that several blocks hold and answers each block with a bitmap. Only documents
with a flagged fingerprint are suspects; only their texts are shuffled, and
grouped by their actual bytes.

Short fingerprints may collide: that makes a suspect, never a false duplicate.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from orderflow.llm.bitmaps import with_possible_partner
from orderflow.llm.storage import stored
from orderflow.llm.words import text_or_empty
from orderflow.sources.tables import read_table

# Bits beyond the logarithm of the row count: one in 2^8 documents without a
# copy becomes a suspect by chance.
SPARE_BITS = 8
# Fingerprints an owner and a block hold in memory at once.
OWNER_ROWS = 1 << 21
BLOCK_ROWS = 1 << 20
MIN_OWNER_BITS = 6


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Code ascending distinct values as gaps: quotients in unary, remainders
    in ``shift`` bits. Returns the shift and both bit strings."""
    gaps = np.diff(values, prepend=np.uint64(0))
    shift = max(0, int(log2(max(1.0, float(gaps.mean())))))
    ends = np.cumsum((gaps >> np.uint64(shift)) + np.uint64(1)).astype(np.int64)
    unary = np.zeros(ends[-1], np.uint8)
    unary[ends - 1] = 1
    rest = (gaps[:, None] >> np.arange(shift, dtype=np.uint64)) & np.uint64(1)
    return shift, np.packbits(unary).tobytes(), np.packbits(rest.astype(np.uint8)).tobytes()


def golomb_decode(n: int, shift: int, unary: bytes, rest: bytes) -> np.ndarray:
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))[:n]
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(shift)
    bits = np.unpackbits(np.frombuffer(rest, np.uint8), count=n * shift).reshape(n, shift).astype(np.uint64)
    return np.cumsum(gaps + (bits << np.arange(shift, dtype=np.uint64)).sum(axis=1, dtype=np.uint64), dtype=np.uint64)


SENT = "owner long, block string, n int, shift int, unary binary, rest binary, local binary"


def _send(owner_shift: int):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch.column(0).to_numpy(zero_copy_only=False).astype(np.uint64))
            rows += len(held[-1])
            if rows >= BLOCK_ROWS:
                yield np.concatenate(held)
                held, rows = [], 0
        if rows:
            yield np.concatenate(held)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        for seq, block in enumerate(blocks(batches)):
            values, counts = np.unique(block, return_counts=True)
            owners = values >> np.uint64(owner_shift)
            starts = np.flatnonzero(np.diff(owners, prepend=owners[0] + np.uint64(1)))
            out = []
            for lo, hi in zip(starts, [*starts[1:], len(values)]):
                base = owners[lo] << np.uint64(owner_shift)
                coded = golomb_encode(values[lo:hi] - base)
                local = np.packbits(counts[lo:hi] > 1).tobytes()
                out.append((int(owners[lo]), f"{part}-{seq}", int(hi - lo), *coded, local))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.string(), pa.int32(), pa.int32(), *[pa.binary()] * 3))]
            yield pa.RecordBatch.from_arrays(columns, ["owner", "block", "n", "shift", "unary", "rest", "local"])

    return send


def _answer(sent: pd.DataFrame) -> pd.DataFrame:
    """An owner's bitmap for each block: which of its values others hold too."""
    lists = [golomb_decode(r.n, r.shift, r.unary, r.rest) for r in sent.itertuples()]
    values, counts = np.unique(np.concatenate(lists), return_counts=True)
    shared = values[counts > 1]
    sent["flags"] = [np.packbits(np.isin(x, shared)).tobytes() for x in lists]
    return sent[["owner", "block", "flags"]]


def _suspects(owner_shift: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                bits = np.frombuffer(r["local"], np.uint8) | np.frombuffer(r["flags"], np.uint8)
                if bits.any():
                    values = golomb_decode(r["n"], r["shift"], r["unary"], r["rest"])
                    found = values[np.unpackbits(bits, count=r["n"]).astype(bool)] + np.uint64(r["owner"] << owner_shift)
                    yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64))], ["short"])

    return read


def suspect_fingerprints(shorts: DataFrame, bits: int, rows: int) -> DataFrame:
    """The values of the one column ``short`` that occur more than once."""
    owner_bits = min(bits - 1, max(MIN_OWNER_BITS, ceil(log2(max(1, rows / OWNER_ROWS)))))
    owner_shift = bits - owner_bits
    sent = stored(shorts.mapInArrow(_send(owner_shift), SENT), "exact_dedup")
    answers = sent.drop("local").groupBy("owner").applyInPandas(_answer, "owner long, block string, flags binary")
    return sent.join(answers, ["owner", "block"]).mapInArrow(_suspects(owner_shift), "short long").distinct()


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal byte for byte.

    Reads ``doc_id`` and ``text``; other columns are ignored. One row per input
    row: ``doc_id``, ``keep_id`` (the largest id with the text), ``group_size``,
    ``kept`` and ``text_sha256``. A null text equals an empty one. Exactly one
    row of equal texts is kept: if several have the largest id, any one of them.
    A null id is smaller than all others, so it stays only where no row with an
    id has its text. Texts of any length are compared whole. An empty table gives
    an empty result.
    """
    text = text_or_empty(F.col("text"))
    light = docs.select("doc_id", F.sha2(text, 256).alias("text_sha256"), F.xxhash64(text).alias("print"))
    light = light.withColumn("row", F.monotonically_increasing_id())
    light = stored(light, "exact_dedup")
    rows = light.count()
    bits = min(62, ceil(log2(max(2, rows))) + SPARE_BITS)
    short = lambda print_: F.shiftrightunsigned(print_, 64 - bits)
    suspects = stored(suspect_fingerprints(light.select(short(F.col("print")).alias("short")), bits, rows), "exact_dedup")

    # Equal bytes are grouped where they are read before anything is shuffled,
    # so a text that many documents share travels once per partition.
    texts = docs.select(text.alias("text")).withColumn("short", short(F.xxhash64("text")))
    verified = (
        with_possible_partner(texts, suspects, "short").where("possible")
        .groupBy("short", "text").agg(F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("text", 256).alias("text_sha256"), "group_size")
    )
    verified = stored(verified, "exact_dedup")
    stays = (
        with_possible_partner(light, verified.select("text_sha256"), "text_sha256").where("possible")
        .groupBy("text_sha256").agg(F.max(F.struct("doc_id", "row")).alias("stays"))
    )
    found = light.join(verified.join(stays, "text_sha256"), "text_sha256", "left")
    alone = F.col("group_size").isNull()
    return found.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("stays.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("stays.row"))).alias("kept"),
        "text_sha256",
    )


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of equal texts."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
