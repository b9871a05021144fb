"""Finding where windows of a fixed length repeat across a corpus.

A window is ``length`` consecutive units (words or bytes) of one document. Each
window is filed under its least short gram, chosen by hash, so equal windows are
always filed alike. Consecutive windows with the same gram form a run, described
by one row. Only grams that occur more than once can hold repeated windows; all
later steps touch those alone.

Runs that are equal as a whole are settled by their hash. What is left, the edges
of repeated passages, is for the caller to compare window by window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from orderflow.llm.bitmaps import with_possible_partner
from orderflow.llm.grams import extended, least_positions, paired, window_hashes
from orderflow.llm.bpe import slices
from orderflow.llm.storage import broadcast_if_small, stored
from orderflow.llm.words import text_or_empty

# Units of all texts in an Arrow array, one after another, and each text's start.
Units = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

SLICE_BYTES = 4 << 20
BLOCK_UNITS = 1 << 17


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``key`` and ``text``. Rows that repeat an id with another text
    differ in ``key``."""
    texts = docs.select("doc_id", text_or_empty(F.col("text")).alias("text"))
    return texts.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")


def _runs_of(units: np.ndarray, begin: np.ndarray, length: int, gram: int) -> Iterator[list[np.ndarray]]:
    """Runs in a slice: document, first window, number, gram hash and run hash."""
    for lo in range(0, max(0, len(units) - length + 1), BLOCK_UNITS):
        part = units[lo : lo + BLOCK_UNITS + length - 1]
        short = window_hashes(part, gram)
        full = extended(short, gram, length)
        least = least_positions(short, length - gram + 1)
        at = np.arange(lo, lo + len(full))
        doc = np.searchsorted(begin, at, "right") - 1
        inside = np.flatnonzero(at + length <= begin[doc + 1])
        if not len(inside):
            continue
        new = np.ones(len(inside), bool)
        new[1:] = (np.diff(least[inside]) != 0) | (np.diff(inside) != 1)
        heads = np.flatnonzero(new)
        n = np.diff(heads, append=len(inside))
        first, last = inside[heads], inside[heads + n - 1]
        run = paired(full[first] ^ n.astype(np.uint64), full[last])
        yield [doc[first], at[first] - begin[doc[first]], n, short[least[first]].view(np.int64), run.view(np.int64)]


def _runs(units_of: Units, length: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column(2), SLICE_BYTES):
                part = batch.slice(lo, hi - lo)
                found = list(_runs_of(*units_of(part.column(2)), length, gram))
                if found:
                    doc, at, n, grams, runs = (np.concatenate(x) for x in zip(*found))
                    rows = [c.take(pa.array(doc)) for c in part.columns[:2]]
                    rows += [pa.array(at, pa.int32()), pa.array(n, pa.int32()), pa.array(grams), pa.array(runs)]
                    yield pa.RecordBatch.from_arrays(rows, ["doc_id", "key", "at", "n", "gram", "run"])

    return run


def repeated_runs(texts: DataFrame, units_of: Units, length: int, gram: int) -> DataFrame:
    """Runs whose gram occurs more than once, stored."""
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, key long, at int, n int, gram long, run long"
    runs = stored(texts.mapInArrow(_runs(units_of, length, gram), schema), "repeats")
    often = stored(runs.groupBy("gram").agg(F.count("*").alias("times")).where("times > 1").select("gram"), "repeats")
    return stored(runs.join(broadcast_if_small(often, 16), "gram"), "repeats")


def with_ranges(texts: DataFrame, ranges: DataFrame, how: str = "inner") -> DataFrame:
    """``texts`` with the array ``ranges`` of each document's range structs.

    ``ranges`` has ``doc_id``, ``key`` and the struct ``range``. Texts without any
    range are not shuffled; ``how`` says whether they stay ("left").
    """
    lists = stored(
        ranges.groupBy("doc_id", "key").agg(F.collect_list("range").alias("ranges")).withColumnsRenamed({"doc_id": "of", "key": "of_key"}),
        "repeats",
    )
    marked = with_possible_partner(texts, lists.select(F.col("of_key").alias("key")), "key")
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("key") == F.col("of_key"))
    found = marked.where("possible").join(lists, same, how).select("doc_id", "key", "text", "ranges")
    if how == "inner":
        return found
    return found.unionByName(marked.where("not possible").select("doc_id", "key", "text"), allowMissingColumns=True)


def _windows(units_of: Units, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                units, _ = units_of(batch.column(2).slice(i, 1))
                ranges = batch.column(3)[i].values
                n = ranges.field("n").to_numpy()
                at = np.repeat(ranges.field("at").to_numpy() - np.cumsum(n) + n, n) + np.arange(n.sum())
                one = window_hashes(units, length)[at]
                two = window_hashes(units ^ np.uint64(0x5555555555555555), length)[at] >> np.uint64(33)
                rows = [c.take(pa.array(np.full(len(at), i))) for c in batch.columns[:2]]
                rows += [pa.array(at, pa.int32()), pa.array(one.view(np.int64)), pa.array(two.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(rows, ["doc_id", "key", "at", "h1", "h2"])

    return run


def windows_in(texts: DataFrame, ranges: DataFrame, units_of: Units, length: int) -> DataFrame:
    """Every window that starts in the ranges, by a hash of 95 bits."""
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, key long, at int, h1 long, h2 int"
    return with_ranges(texts, ranges).mapInArrow(_windows(units_of, length), schema)


def covered(size: int, ranges, length: int) -> np.ndarray:
    """Which of ``size`` units lie in a window that starts in the ranges."""
    steps = np.zeros(size + 1, np.int64)
    if ranges is not None:
        at, n = (ranges.field(f).to_numpy() for f in ("at", "n"))
        np.add.at(steps, at, 1)
        np.add.at(steps, at + n - 1 + length, -1)
    return np.cumsum(steps[:-1]) > 0
