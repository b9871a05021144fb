"""Removing byte strings that occur more than once in the corpus.

Runs of windows that are equal as a whole are settled by hash. The remaining
edges of repeated passages are cut out, brought together by the gram they share,
and compared with a Burrows-Wheeler transform of each such bundle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from orderflow.llm.repeats import covered, keyed, repeated_runs, windows_in, with_ranges
from orderflow.llm.storage import stored
from orderflow.llm.suffixes import repeated_starts
from orderflow.sources.tables import read_table

WINDOW_BYTES = 200

# Bytes of passages that one transform covers.
BUNDLE_BYTES = 1 << 20
# A gram with more different surroundings than this does not fit one bundle; its
# windows are compared by hash across all tasks instead, with the same result.
MOST_KINDS = 2000

# A random number for each byte value.
_UNITS = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64)


def byte_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Units of all bytes of all texts in a row, and each text's start."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    held = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.array([], np.uint8)
    return _UNITS[held], (offsets - offsets[0]).astype(np.int64)


def _cut_out(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, fields, passages = [], [], []
            for i, (text, ranges) in enumerate(zip(batch.column(2), batch.column(3).to_pylist())):
                raw = text.as_py().encode()
                for r in ranges:
                    rows.append(i)
                    fields.append((r["at"], r["gram"], r["alone"]))
                    passages.append(raw[r["at"] : r["at"] + r["n"] + length - 1])
            at, gram, alone = zip(*fields)
            out = [c.take(pa.array(rows)) for c in batch.columns[:2]]
            out += [pa.array(at, pa.int32()), pa.array(gram, pa.int64()), pa.array(alone), pa.array(passages, pa.binary())]
            yield pa.RecordBatch.from_arrays(out, ["doc_id", "key", "at", "gram", "alone", "passage"])

    return run


def _compare(length: int):
    def run(bundle: pd.DataFrame) -> pd.DataFrame:
        found = repeated_starts(bundle["passage"].tolist(), length)
        counts = np.array([len(x) for x in found]) * bundle["alone"].to_numpy()
        hits = bundle.loc[bundle.index.repeat(counts), ["doc_id", "key", "at"]]
        hits["at"] += np.concatenate([[0], *(x for x, n in zip(found, counts) if n)])[1:].astype(np.int32)
        return hits

    return run


def repeated_bytes(texts: DataFrame, length: int) -> DataFrame:
    """Ranges of windows that also start anywhere else."""
    runs = repeated_runs(texts, byte_units, length, length // 4)
    one = F.min(F.struct("doc_id", "key", "at", "n")).alias("one")
    groups = stored(runs.groupBy("gram", "run").agg(one, F.count("*").alias("times")), "repeats")
    many = groups.where("times > 1").select("gram", "run")
    span = F.struct("at", "n").alias("range")
    settled = runs.join(many, ["gram", "run"], "left_semi").select("doc_id", "key", span)

    # One of each kind of run is compared with the other kinds that share its gram.
    kinds = groups.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1")
    open_ = groups.join(kinds, "gram").select("one.*", "gram", "kinds", (F.col("times") == 1).alias("alone"))
    open_ = stored(open_, "repeats")
    few = open_.where(F.col("kinds") <= MOST_KINDS)
    size = few.agg(F.sum(F.col("n") + length)).first()[0] or 0
    bundle = F.pmod(F.xxhash64("gram"), F.lit(size // BUNDLE_BYTES + 1))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    place = f"doc_id {id_type}, key long, at int"
    passages = with_ranges(texts, few.select("doc_id", "key", F.struct("at", "n", "gram", "alone").alias("range"))).mapInArrow(
        _cut_out(length), f"{place}, gram long, alone boolean, passage binary"
    )
    compared = passages.groupBy(bundle).applyInPandas(_compare(length), place)

    rest = open_.where(F.col("kinds") > MOST_KINDS)
    windows = stored(windows_in(texts, rest.select("doc_id", "key", span), byte_units, length), "repeats")
    again = windows.groupBy("h1", "h2").agg(F.count("*").alias("times")).where("times > 1")
    hashed = windows.join(again, ["h1", "h2"], "left_semi").select("doc_id", "key", "at")
    single = compared.unionAll(hashed).select("doc_id", "key", F.struct("at", F.lit(1).alias("n")).alias("range"))
    return settled.unionAll(single)


def _remove(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column(2), batch.column(3)):
                raw = text.as_py().encode()
                if not ranges.is_valid:
                    rows.append((len(raw), 0, 0, raw))
                    continue
                gone = covered(len(raw), ranges.values, length)
                spans = np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)
                rows.append((len(raw), int(gone.sum()), spans, np.frombuffer(raw, np.uint8)[~gone].tobytes()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def remove_repeated_bytes(docs: DataFrame, length: int = WINDOW_BYTES) -> DataFrame:
    """Remove every byte covered by a string that also starts elsewhere.

    Reads ``doc_id`` and ``text``; other columns are ignored. Texts are UTF-8
    bytes, and matches stay within one document. One row per input row:
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken stretches
    removed) and ``kept``, the remaining bytes, which need not be valid UTF-8.
    Strings are judged on the input. A null text is empty; a repeated row is
    another place where its strings start; null ids are treated like others.
    """
    texts = keyed(docs)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    found = with_ranges(texts, repeated_bytes(texts, length), "left")
    return found.mapInArrow(_remove(length), f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's byte counts and the digest of what is kept."""
    kept = remove_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
