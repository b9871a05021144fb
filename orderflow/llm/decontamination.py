"""Finding benchmark items in training documents with suffix arrays.

Each task sorts the suffixes of its documents, by words: one shard of a suffix
array over the corpus. Every suffix of every benchmark item is then looked up in
each shard by binary search. Neighbouring finds are joined into the longest
verbatim matches, with their places in the item and in the document.

The benchmark is the query set and goes to the documents in blocks of bounded
size, one pass for each, so documents are never shuffled. Most benchmarks fit
one block. Words that no item has end a suffix, and suffixes too short for any
match are left out of the array.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from orderflow.llm.bpe import slices
from orderflow.llm.storage import stored
from orderflow.llm.word_arrays import numbered_words, translated
from orderflow.llm.words import text_or_empty
from orderflow.sources.tables import read_table

WINDOW_WORDS = 10

# Bytes of benchmark text that one pass over the documents looks for.
BLOCK_BYTES = 4 << 20
# Document text in one shard, in bytes.
SHARD_BYTES = 8 << 20
# Finds that a worker holds at once; shards with more are halved.
MOST_FINDS = 4 << 20

MATCH = "struct<item_id:string,item_word:int,word:int,length:int>"

# Upper-case letters become lower-case ones; other ASCII characters than letters
# and digits separate words.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 32


@dataclass
class ItemSuffixes:
    """Suffixes of benchmark items, each cut to one window."""

    vocabulary: pa.Array  # all words of the items
    low: np.ndarray  # least and greatest suffix that starts with the window
    high: np.ndarray
    size: np.ndarray  # words in the window
    place: np.ndarray  # running number; leaves a gap between items
    item: np.ndarray
    at: np.ndarray  # first word in the item
    item_ids: pa.Array
    width: int


def _as_text(numbers: np.ndarray) -> np.ndarray:
    """Rows of numbers as byte strings that sort alike."""
    rows = np.ascontiguousarray(numbers, dtype=">u4")
    return rows.view(f"S{4 * rows.shape[1]}").ravel()


def item_suffixes(item_ids: pa.Array, texts: pa.Array, width: int) -> ItemSuffixes:
    """All windows of the items; an item with fewer words is one window."""
    vocabulary, numbers, begin = numbered_words(translated(texts, _PLAIN))
    length = np.diff(begin)
    windows = np.where(length > 0, np.maximum(1, length - width + 1), 0)
    item = np.repeat(np.arange(len(windows)), windows)
    at = np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
    size = np.minimum(length, width)[item]
    inside = np.arange(width) < size[:, None]
    padded = np.concatenate([numbers + 1, np.zeros(width, int)])
    words = padded[(begin[item] + at)[:, None] + np.arange(width)] if len(item) else np.zeros((0, width), int)
    return ItemSuffixes(
        vocabulary=vocabulary,
        low=_as_text(np.where(inside, words, 0)),
        high=_as_text(np.where(inside, words, 0xFFFFFFFF)),
        size=size,
        place=begin[item] + at + item,
        item=item,
        at=at,
        item_ids=item_ids,
        width=width,
    )


def longest_matches(texts: pa.Array, tests: ItemSuffixes) -> tuple[np.ndarray, list[np.ndarray]]:
    """The number of words of each text, and the matches in order of text and word:
    text, item, first word in the item, first word in the text, and length."""
    words, numbers, begin = numbered_words(translated(texts, _PLAIN))
    sizes = np.diff(begin)
    known = pc.fill_null(pc.index_in(words, tests.vocabulary), -1).to_numpy() + 1
    # A zero follows each text, as after a word that no item has.
    line = np.zeros(len(numbers) + len(texts) + tests.width, np.uint32)
    line[np.arange(len(numbers)) + np.repeat(np.arange(len(texts)), sizes)] = known[numbers] if len(known) else 0
    ends = np.flatnonzero(line == 0)
    gaps = np.diff(ends, prepend=-1) - 1
    least = int(tests.size.min()) if len(tests.size) else tests.width
    usable = np.maximum(0, gaps - least + 1)
    starts = np.repeat(ends - gaps, usable) + np.arange(usable.sum()) - np.repeat(np.cumsum(usable) - usable, usable)
    suffixes = _as_text(line[starts[:, None] + np.arange(tests.width)])
    order = np.argsort(suffixes)
    ordered = suffixes[order]
    first = np.searchsorted(ordered, tests.low, "left")
    found = np.searchsorted(ordered, tests.high, "right") - first
    if found.sum() > MOST_FINDS and len(texts) > 1:
        half = len(texts) // 2
        _, one = longest_matches(texts.slice(0, half), tests)
        _, two = longest_matches(texts.slice(half), tests)
        two[0] += half
        return sizes, [np.concatenate(x) for x in zip(one, two)]

    test = np.repeat(np.arange(len(found)), found)
    at = starts[order[np.arange(len(test)) - np.repeat(np.cumsum(found) - found - first, found)]]
    # Finds that go on, word by word, in both the item and the text are one match.
    shift = at - tests.place[test]
    by_shift = np.lexsort([at, shift])
    test, at, shift = test[by_shift], at[by_shift], shift[by_shift]
    heads = np.flatnonzero((np.diff(shift, prepend=-1 << 62) != 0) | (np.diff(at, prepend=-1) != 1))
    length = np.diff(heads, append=len(at)) - 1 + tests.size[test[heads]]
    test, at = test[heads], at[heads]
    text = np.searchsorted(begin[:-1] + np.arange(len(texts)), at, "right") - 1
    match = [text, tests.item[test], tests.at[test], at - begin[text] - text, length]
    in_order = np.lexsort(match[::-1])
    return sizes, [x[in_order] for x in match]


def _search(tests: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column(2), SHARD_BYTES):
                part = batch.slice(lo, hi - lo)
                sizes, (text, item, *places) = longest_matches(part.column(2), tests.value)
                names = ["item_id", "item_word", "word", "length"]
                matches = pa.StructArray.from_arrays(
                    [tests.value.item_ids.take(pa.array(item)), *(pa.array(x, pa.int32()) for x in places)], names
                )
                bounds = np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32)
                found = pa.ListArray.from_arrays(pa.array(bounds), matches)
                columns = [part.column(0), part.column(1), pa.array(sizes, pa.int64()), found]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "n_words", "matches"])

    return run


def _clean(tests: Broadcast, column: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(column), "")
            for lo, hi in slices(texts, SHARD_BYTES):
                _, (text, *_) = longest_matches(texts.slice(lo, hi - lo), tests.value)
                clean = np.ones(hi - lo, bool)
                clean[text] = False
                yield batch.slice(lo, hi - lo).filter(pa.array(clean))

    return run


def _blocks(benchmark: DataFrame, width: int) -> Iterator[Broadcast]:
    """The benchmark's suffixes, a block at a time, for all tasks."""
    items = stored(
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), text_or_empty(F.col("text")).alias("text")), "decontamination"
    )
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for number in range(blocks):
        table = items.where(block == number).toArrow().combine_chunks()
        ids, texts = (pa.concat_arrays([pa.array([], pa.string()), *table[c].chunks]) for c in ("item_id", "text"))
        yield benchmark.sparkSession.sparkContext.broadcast(item_suffixes(ids, texts, width))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """The longest verbatim matches of each document with any benchmark item.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``item_id`` and ``text`` of
    ``benchmark``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``n_words`` and ``matches``, an array of ``item_id``, the match's
    first word in the item and in the document (from 0), and its length. Matches
    have ``width`` words or more, or are a whole item of fewer words.

    A word is a run of letters, digits and non-ASCII characters; case doesn't
    matter for A to Z. Null and empty texts have no words and match nothing, and
    so does everything if either table is empty. Repeated documents and items
    each count. Texts may be of any length, but a worker holds one text and one
    item whole.
    """
    texts = docs.select("doc_id", text_or_empty(F.col("text")).alias("text")).select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, key long, n_words long, matches array<{MATCH}>"
    found = None
    for tests in _blocks(benchmark, width):
        again = texts.mapInArrow(_search(tests), schema)
        if found is None:
            found = again
            continue
        more = stored(
            again.where(F.size("matches") > 0)
            .dropDuplicates(["doc_id", "key"])
            .select(F.col("doc_id").alias("of"), F.col("key").alias("of_key"), F.col("matches").alias("more")),
            "decontamination",
        )
        same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("key") == F.col("of_key"))
        both = F.concat("matches", F.coalesce("more", F.array().cast(more.schema["more"].dataType)))
        found = found.join(more, same, "left").select("doc_id", "key", "n_words", both.alias("matches"))
    return found.drop("key")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` that have no match with the benchmark, unchanged.

    Matches and odd rows are as in ``benchmark_matches``; documents without words
    stay.
    """
    for tests in _blocks(benchmark, width):
        docs = docs.mapInArrow(_clean(tests, docs.columns.index("text")), docs.schema)
    return docs


def words_covered(matches: Column) -> Column:
    """How many words of the document lie in any of the matches."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["word"].alias("first"), (m["word"] + m["length"]).alias("end"))))
    start = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("upto"))
    return F.aggregate(
        spans,
        start,
        lambda seen, x: F.struct(
            (seen["covered"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["first"], seen["upto"]))).alias("covered"),
            F.greatest(seen["upto"], x["end"]).alias("upto"),
        ),
        lambda seen: seen["covered"].cast("long"),
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its words inside benchmark items, and those items' digest."""
    found = benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return found.select(
        "doc_id",
        "n_words",
        words_covered(F.col("matches")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
    )
