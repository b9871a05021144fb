"""Removing passages of words that an earlier document has already.

Works level by level: windows of half the length come first. Only where one of
these repeats is it extended to the full length and compared again; everything
else is never looked at twice. No longer level is needed, since a longer repeated
passage consists of repeated windows of the asked length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from orderflow.llm.line_dedup import word_hashes
from orderflow.llm.repeats import covered, keyed, repeated_runs, windows_in, with_ranges
from orderflow.llm.storage import stored
from orderflow.sources.tables import read_table

WINDOW_WORDS = 50


def repeated_words(texts: DataFrame, length: int) -> DataFrame:
    """Ranges of windows that also start in a document with a smaller id."""
    runs = repeated_runs(texts, word_hashes, length, length // 2)
    groups = runs.groupBy("gram", "run").agg(F.min("doc_id").alias("first"))
    mixed = groups.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1").select("gram")
    judged = stored(runs.join(groups, ["gram", "run"]), "repeats")
    span = F.struct("at", "n").alias("range")
    settled = judged.where("doc_id > first").select("doc_id", "key", span)
    # The first document with a run speaks for all others that have it.
    open_ = judged.where("doc_id = first").join(mixed, "gram", "left_semi").select("doc_id", "key", span)
    windows = stored(windows_in(texts, open_, word_hashes, length), "repeats")
    owners = windows.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    later = windows.join(owners, ["h1", "h2"]).where("doc_id > first")
    return settled.unionAll(later.select("doc_id", "key", F.struct("at", F.lit(1).alias("n")).alias("range")))


def _remove(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, ranges in zip(batch.column(2), batch.column(3)):
                words = text.as_py().encode().split()
                gone = covered(len(words), ranges.values, length) if ranges.is_valid else np.zeros(len(words), bool)
                sizes.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if removed[-1] else words))
            rows = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(rows, ["doc_id", "n_words", "n_removed", "text"])

    return run


def remove_repeated_passages(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Remove words covered by a window that an earlier document also has.

    Reads ``doc_id`` and ``text``; other columns are ignored. One row per input
    row: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words
    joined by one space. Windows are judged on the input, not on what is left.
    Null texts have no words. Rows with equal ids are not earlier than one
    another; a null id is neither earlier nor later than any other.
    """
    texts = keyed(docs)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    found = with_ranges(texts, repeated_words(texts, length), "left")
    return found.mapInArrow(_remove(length), f"doc_id {id_type}, n_words long, n_removed long, text string")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's word counts and the digest of what is kept."""
    kept = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
