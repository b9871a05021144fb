"""Finding stretches of text that repeat one passage over and over.

A run is a stretch of words in which each word equals the one ``period`` words
before. Its start and the place one period later begin a maximal pair: what
follows both is equal as far as the run goes, and the words to their left and at
their ends differ. The reverse holds, too: a maximal pair of strings that are at
least twice as long as their distance is a whole run. So runs are read off the
maximal pairs, and nothing has to be extended.

Maximal pairs come from a suffix array with common prefixes. Its intervals are
merged bottom-up, the longest common prefix first. Each interval keeps where its
string starts, in order, classed by the word to the left. When two intervals
meet, only neighbours of different classes can be a run's smallest period apart.

A run of ``least`` words, three periods or more, has a common prefix of at least
two thirds of that. Only suffixes whose first words come again in their document
are sorted.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from orderflow.llm.bpe import slices
from orderflow.llm.grams import window_hashes
from orderflow.llm.word_arrays import numbered_words
from orderflow.llm.words import text_or_empty

LEAST_WORDS = 24
LEAST_PERIODS = 3

# Text searched at once by a worker, in bytes.
SLICE_BYTES = 4 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _repeated_parts(words: np.ndarray, text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all strings of ``depth`` words that their text has again, each with
    one word more, and which of these places end a stretch."""
    hashes = window_hashes(words.astype(np.uint64) + text.astype(np.uint64) * _MIX, depth)
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    steps = np.zeros(len(words) + 1, np.int64)
    again = np.zeros(len(hashes), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    begins = np.flatnonzero(again)
    steps[begins] += 1
    np.add.at(steps, np.minimum(begins + depth + 1, len(words)), -1)
    places = np.flatnonzero(np.cumsum(steps[:-1]) > 0)
    return places, np.diff(places, append=-1) != 1


def _ranks(words: np.ndarray) -> list[np.ndarray]:
    """Ranks of the strings of 1, 2, 4... words at each place, until all differ."""
    _, rank = np.unique(words, return_inverse=True)
    ranks, width = [rank], 1
    while rank.max() + 1 < len(rank):
        keys = rank.astype(np.uint64) << np.uint64(32)
        keys[:-width] |= rank[width:].astype(np.uint64)
        _, rank = np.unique(keys, return_inverse=True)
        ranks.append(rank)
        width *= 2
    return ranks


def _common_prefixes(ranks: list[np.ndarray], order: np.ndarray) -> np.ndarray:
    """Words that each suffix in order shares with the one before."""
    one, two = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(len(order), np.int64)
    for level in range(len(ranks) - 2, -1, -1):
        step = (ranks[level][one] == ranks[level][two]) * (1 << level)
        one += step
        two += step
        shared[1:] += step
    return shared


def _maximal_pairs(starts: list[int], shared: list[int], left: dict[int, int], depth: int, least: int, periods: int) -> list[tuple[int, int, int]]:
    """Pairs that make a run: its start, its length and its period.

    Takes the suffixes in order, by where they start, and what each shares with the
    one before.
    """
    found = []

    def merged(one: list[int], two: list[int], size: int) -> list[int]:
        if len(one) < len(two):
            one, two = two, one
        furthest = size // (periods - 1)
        places = [bisect(one, x) for x in two]
        for x, k in zip(two, places):
            if k and x - one[k - 1] <= furthest and left[one[k - 1]] != left[x]:
                found.append((one[k - 1], size + x - one[k - 1], x - one[k - 1]))
            if k < len(one) and one[k] - x <= furthest and left[one[k]] != left[x]:
                found.append((x, size + one[k] - x, one[k] - x))
        for moved, (x, k) in enumerate(zip(two, places)):
            one.insert(k + moved, x)
        return one

    intervals: list[list[int]] = []
    joins: list[int] = []
    for start, size in zip(starts, shared):
        while joins and joins[-1] > size:
            last = intervals.pop()
            intervals[-1] = merged(intervals[-1], last, joins.pop())
        if size < depth:
            intervals, joins = [[start]], []
        else:
            intervals.append([start])
            joins.append(size)
    while joins:
        last = intervals.pop()
        intervals[-1] = merged(intervals[-1], last, joins.pop())
    return [run for run in found if run[1] >= least]


def runs_in(words: np.ndarray, begin: np.ndarray, least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> np.ndarray:
    """Rows of text, start, length and period of every run, in this order.

    ``words`` holds the numbers of all texts' words in a row, and ``begin`` where
    each text starts, with the end as its last.
    """
    depth = least - least // periods
    text = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    none = np.zeros((0, 4), np.int64)
    if len(words) < least:
        return none
    places, ends = _repeated_parts(words, text, depth)
    if not len(places):
        return none
    # A word of its own follows every stretch, and words of two texts always differ.
    at = np.arange(len(places)) + np.cumsum(ends) - ends
    breaks = np.flatnonzero(ends)
    line = np.empty(len(places) + len(breaks), np.int64)
    line[at] = text[places] * (int(words.max()) + 1) + words[places]
    line[at[breaks] + 1] = -1 - np.arange(len(breaks))
    origin = np.full(len(line), -1)
    origin[at] = places
    ranks = _ranks(line)
    order = np.empty(len(line), np.int64)
    order[ranks[-1]] = np.arange(len(line))
    shared = _common_prefixes(ranks, order)

    # Suffixes that share too little with both neighbours are in no interval.
    deep = shared >= depth
    inside = np.flatnonzero(deep | np.append(deep[1:], False))
    first = np.zeros(len(words) + 1, bool)
    first[begin[:-1]] = True
    before = np.concatenate([[0], words[:-1].astype(np.int64)])
    before[first[:-1]] = -1
    starts = origin[order[inside]]
    left = dict(zip(starts.tolist(), before[starts].tolist()))
    found = _maximal_pairs(starts.tolist(), shared[inside].tolist(), left, depth, least, periods)
    if not found:
        return none
    start, length, period = np.array(sorted(set(found))).T
    smallest = np.concatenate([[True], (np.diff(start) != 0) | (np.diff(length) != 0)])
    start, length, period = start[smallest], length[smallest], period[smallest]
    runs = np.stack([text[start], start - begin[text[start]], length, period], axis=1)
    return runs[np.lexsort([runs[:, 3], runs[:, 1], runs[:, 0]])]


def _collapsed(text: str, runs: np.ndarray) -> bytes:
    words = text.encode().split()
    if len(runs):
        gone = np.zeros(len(words) + 1, np.int64)
        np.add.at(gone, runs[:, 1] + runs[:, 3], 1)
        np.add.at(gone, runs[:, 1] + runs[:, 2], -1)
        words = [w for w, g in zip(words, np.cumsum(gone).tolist()) if not g]
    return b" ".join(words)


def _find(least: int, periods: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column(1), SLICE_BYTES):
                part = batch.slice(lo, hi - lo)
                _, words, begin = numbered_words(part.column(1))
                runs = runs_in(words, begin, least, periods)
                bounds = np.searchsorted(runs[:, 0], np.arange(len(part) + 1))
                texts = [_collapsed(t.as_py(), runs[a:b]) for t, a, b in zip(part.column(1), bounds, bounds[1:])]
                rows = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], ["start", "length", "period"])
                found = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), rows)
                columns = [part.column(0), pa.array(np.diff(begin), pa.int64()), found, pa.array(texts, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "text"])

    return run


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> DataFrame:
    """Find the runs of each document and keep only the first period of each.

    Reads ``doc_id`` and ``text``; other columns are ignored. One row per input
    row: ``doc_id``, ``n_words``, ``runs`` and ``text``, the kept words joined by
    one space. ``runs`` is an array of ``start`` (word number from 0), ``length``
    and smallest ``period``, in words, ordered by start, then period. A run has
    ``least`` words or more and at least ``periods`` (three or more) periods. Runs may
    overlap.

    Null and empty texts have no words and no runs; repeated rows and null ids are
    treated like any others, and an empty table gives an empty one. Documents never
    affect one another. A worker holds one text whole, however long, with about 200
    bytes for each of its words that lies in a repeated part.
    """
    texts = docs.select("doc_id", text_or_empty(F.col("text")).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words long, runs array<struct<start:long,length:long,period:long>>, text string"
    return texts.mapInArrow(_find(least, periods), schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its most repeated one, and digests of all runs
    and of the collapsed text.

    The most repeated run has the greatest ratio of length to period; of equal ones,
    the first counts.
    """
    found = collapse_runs(docs)
    more = lambda x, y: x["length"] * y["period"] > y["length"] * x["period"]
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda top, x: F.when(more(x, top), x).otherwise(top))
    line = lambda x: F.concat_ws(",", x["start"], x["length"], x["period"])
    lines = F.array_join(F.transform("runs", lambda x: F.concat(line(x), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
