"""Removing lines that repeat earlier ones, by an exact set-similarity join.

Two lines match when the Jaccard similarity of their word sets is 0.8 or more.
If a line's words are put in one fixed order for the whole corpus, lines that
match must share a word among the first few: their prefixes. Putting rare words
first makes few lines share one. Length and position limits, and a 64-bit
summary of each set, discard most remaining candidates before the actual words
are compared.

Any fixed order gives the same result. Word counts are therefore kept in a table
of fixed size in which rare words may share a slot, however large the vocabulary.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from orderflow.llm.bpe import slices
from orderflow.llm.grams import paired
from orderflow.llm.repeats import keyed
from orderflow.llm.storage import broadcast_if_small, stored
from orderflow.llm.words import SPACE_CLASS, text_or_empty, words
from orderflow.sources.tables import read_table

SIMILARITY = 0.8

# Slots of the word count table: 32 MB, one byte each.
SLOT_BITS = 25
BLOCK_BITS = 15

# Slots of the table that tells which words are still looked for, one byte each.
WANTED_BITS = 22
WANTED_MASK = np.uint64((1 << WANTED_BITS) - 1)

# Text scanned at once by a worker, in bytes.
SLICE_BYTES = 1 << 20

# Words that a worker holds before it hands on their counts.
COUNTED_WORDS = 1 << 22

# Postings that a worker compares at once, and more only if one word has more.
HELD_POSTINGS = 1 << 17

# Lines of one word that are compared in one place. Lines of a more common word
# are dealt into blocks, and every two blocks meet in a group of their own.
BLOCK_LINES = 10_000

def _key(row: str = "") -> Column:
    """The key that ``keyed`` gives a document."""
    return F.xxhash64(f"{row}doc_id", text_or_empty(F.col(f"{row}text")))


def _same_document(row: str = "") -> Column:
    return F.col(f"{row}doc_id").eqNullSafe(F.col("of")) & (F.col("key") == F.col("of_key"))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in a row, and each text's start."""
    split = pc.ascii_split_whitespace(texts)
    coded = split.flatten().dictionary_encode()
    filled = pc.binary_length(split.flatten()).to_numpy() > 0
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    upto = np.concatenate([[0], np.cumsum(filled)])
    return hashes[coded.indices.to_numpy()[filled]], upto[split.offsets.to_numpy() - split.offsets[0].as_py()]


def _hashed(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings of the given starts and sizes, 8 bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.lib.stride_tricks.as_strided(padded.view(np.uint8)[:8].view("<u8"), (len(data) + 1,), (1,))
    hashes = size.astype(np.uint64)
    left, which = size, slice(None)
    while len(start):
        # What lies behind a string's end is shifted out.
        unused = (8 - np.minimum(left, 8)).astype(np.uint64) << np.uint64(3)
        hashes[which] = paired(hashes[which], eights[start] << unused)
        longer = np.flatnonzero(left > 8)
        which = longer if isinstance(which, slice) else which[longer]
        start, left = start[longer] + 8, left[longer] - 8
    return paired(hashes, hashes)


def _counted_up(at: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """How many of the ``marks`` stand before each place; both in order."""
    return np.repeat(np.arange(len(marks) + 1), np.diff(np.searchsorted(at, marks), prepend=0, append=len(at)))


class ScannedWords:
    """Hashes and places of all words in a slice of texts, found on whole arrays."""

    def __init__(self, texts: pa.Array):
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        self.data = data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.array([], np.uint8)
        self.begin = (offsets - offsets[0]).astype(np.int64)
        filled = np.zeros(len(data) + 2, bool)
        # Bytes 9 to 13 and 32 are white space; below 9 the difference wraps around.
        filled[1:-1] = (data > 32) | ((data - np.uint8(9) > 4) & (data != 32))
        changes = np.flatnonzero(filled[1:] != filled[:-1])
        self.at, ends = changes[::2].copy(), changes[1::2].copy()
        # A word also ends where its text does.
        edges = np.unique(self.begin[(self.begin > 0) & (self.begin < len(data))])
        if len(edges := edges[filled[edges] & filled[edges + 1]]):
            self.at = np.insert(self.at, np.searchsorted(self.at, edges), edges)
            ends = np.insert(ends, np.searchsorted(ends, edges), edges)
        self.hashes = _hashed(data, self.at, ends - self.at)
        self.slots = (self.hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def find_lines(self) -> None:
        """Also find each word's text, and its line within it."""
        newlines = np.flatnonzero(self.data == 10)
        self.doc = _counted_up(self.at, self.begin[1:-1])
        before = _counted_up(self.at, newlines)
        self.line_no = before - np.searchsorted(newlines, self.begin)[self.doc]
        self.line = before + self.doc  # differs between any two lines with words


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        slots, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(slots, pa.int32()), pa.array(counts, pa.int64())], ["slot", "n"])

    held = []
    for batch in batches:
        for lo, hi in slices(batch.column(0), SLICE_BYTES):
            held.append(ScannedWords(batch.column(0).slice(lo, hi - lo)).slots.astype(np.int32))
            if sum(map(len, held)) >= COUNTED_WORDS:
                yield counted(held)
                held = []
    if held:
        yield counted(held)


def _pack_counts(rows):
    import pandas as pd

    table = np.zeros(1 << BLOCK_BITS, np.uint8)
    # Exact up to 2, then growing with the logarithm.
    table[rows["slot"].to_numpy() & ((1 << BLOCK_BITS) - 1)] = np.minimum(255, 1 + 6 * np.log2(rows["n"])).astype(np.uint8)
    return pd.DataFrame({"block": [int(rows["slot"].iloc[0]) >> BLOCK_BITS], "packed": [zlib.compress(table.tobytes(), 1)]})


def word_count_table(texts: DataFrame) -> list[tuple[int, bytes]]:
    """How common the words of each slot are, as numbered and compressed blocks.

    Most slots are empty unless the corpus is large. ``_unpacked`` makes the table.
    """
    counts = texts.select("text").mapInArrow(_count_words, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    blocks = counts.groupBy(F.shiftright("slot", BLOCK_BITS)).applyInPandas(_pack_counts, "block int, packed binary")
    return [(row.block, bytes(row.packed)) for row in blocks.toLocalIterator()]


def _unpacked(blocks: list[tuple[int, bytes]]) -> np.ndarray:
    """The whole word count table; 0 or 1 where at most one word occurs."""
    table = np.zeros(1 << SLOT_BITS, np.uint8)
    for block, packed in blocks:
        table[block << BLOCK_BITS : (block + 1) << BLOCK_BITS] = np.frombuffer(zlib.decompress(packed), np.uint8)
    return table


# What names a line: its document's id and key, and its number.
AT = ["doc_id", "key", "line_no"]
_GONE = {"doc_id": "of", "key": "of_key", "removed": "gone"}

# The summary of a word set: 64 bits in each of these columns.
SUMMARY = ["bits1", "bits2", "bits3", "bits4"]
POSTING = ["doc_id", "key", "word", "line_no", "size", "place", *SUMMARY]


def _prefixes(table, block_lines: int, sought=None):
    """Postings: each word in a line's prefix that other lines may have too, with
    the size of the line's word set and a summary of it.

    Reads the id, the key, the text and the numbers of lines to leave out. With
    ``sought``, which tells the words looked for by their last bits, most others are left out.
    """

    def postings(texts: pa.Array, left_out: pa.Array, counts: np.ndarray) -> list:
        found = ScannedWords(texts)
        found.find_lines()
        row = np.repeat(np.arange(len(texts)), pc.fill_null(pc.list_value_length(left_out), 0).to_numpy())
        skipped = (row << 32) | left_out.flatten().to_numpy()
        first = np.flatnonzero(np.diff(found.line, prepend=-1))
        wanted = ~np.isin((found.doc[first] << 32) | found.line_no[first], skipped)
        if sought is not None and len(first):
            # A line without any of the words gives no posting.
            wanted &= np.logical_or.reduceat(sought.value[((found.hashes >> np.uint64(8)) & WANTED_MASK).astype(np.int64)], first)
        kept = np.flatnonzero(np.repeat(wanted, np.diff(first, append=len(found.line))))
        if not len(kept):
            return []
        # Line, then rarity, then hash: one sort puts every line's words in order.
        hashes, slots = found.hashes[kept], found.slots[kept]
        number = np.cumsum(np.diff(found.line[kept], prepend=found.line[kept[0]]) != 0)
        line_bits = np.uint64(int(number[-1]).bit_length())
        common = counts[slots]
        word = (common.astype(np.uint64) << np.uint64(56)) | (hashes >> np.uint64(8))
        keys = word >> line_bits
        if line_bits:
            keys |= number.astype(np.uint64) << (np.uint64(64) - line_bits)
        order = np.argsort(keys)
        order = order[np.diff(keys[order], prepend=~keys[order[0]]) != 0]
        line, word = number[order], word[order]
        heads = np.flatnonzero(np.diff(line, prepend=-1))
        size = np.diff(heads, append=len(line))
        # Each word flips one bit, so sets differ in as many words at least as their summaries in bits.
        flips = np.uint64(1) << (hashes[order] & np.uint64(63))
        part = (hashes[order] >> np.uint64(6)) % np.uint64(len(SUMMARY))
        bits = [np.bitwise_xor.reduceat(np.where(part == i, flips, np.uint64(0)), heads) for i in range(len(SUMMARY))]
        place = np.arange(len(line)) - np.repeat(heads, size)
        prefix = size - np.ceil(size * SIMILARITY - 1e-9).astype(int) + 1
        sent = np.flatnonzero((place < np.repeat(prefix, size)) & (common[order] > 1))
        # A very common word is sent once for every block that its line's block meets.
        blocks = np.ceil(2 ** ((common[order[sent]] - 1.0) / 6) / block_lines).astype(int)
        sent, blocks = np.repeat(sent, blocks), np.repeat(blocks, blocks)
        of = np.searchsorted(heads, sent, "right") - 1
        word = word[sent]
        if (split := np.flatnonzero(blocks > 1)).size:
            other = (np.arange(len(blocks)) - np.searchsorted(sent, sent))[split]
            own = (paired(bits[0], bits[1])[of[split]] % blocks[split].astype(np.uint64)).astype(int)
            meeting = np.minimum(own, other) * blocks[split] + np.maximum(own, other)
            # The last bits stay, as they tell whether the word is looked for.
            word[split] = (paired(word[split], meeting.astype(np.uint64)) & ~WANTED_MASK) | (word[split] & WANTED_MASK)
        if sought is not None:
            chosen = sought.value[(word & WANTED_MASK).astype(np.int64)]
            sent, of, word = sent[chosen], of[chosen], word[chosen]
        source = kept[order[sent]]
        values = [x.astype(np.int32) for x in (found.line_no[source], size[of], place[sent])] + [x[of].view(np.int64) for x in bits]
        return [found.doc[source], pa.array(word.view(np.int64)), *map(pa.array, values)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _unpacked(table.value)
        for batch in batches:
            for lo, hi in slices(batch.column(2), SLICE_BYTES):
                ids, keys, texts, left_out = (c.slice(lo, hi - lo) for c in batch.columns)
                found = postings(texts, left_out, counts)
                if found:
                    yield pa.RecordBatch.from_arrays([*(c.take(pa.array(found[0])) for c in (ids, keys)), *found[1:]], POSTING)

    return run


def _by_place(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The order of postings by word, document and line, and numbers that order their ids."""
    ids = rows["doc_id"].combine_chunks()
    if pa.types.is_integer(ids.type) and not ids.null_count:
        doc = ids.to_numpy()
    else:
        doc = pc.rank(ids, "ascending", null_placement="at_start", tiebreaker="dense").to_numpy()
    word = rows["word"].to_numpy()
    order = np.lexsort((doc, word))
    # Few lines with a common word are of one document; only these are sorted further.
    same = (np.diff(word[order]) == 0) & (np.diff(doc[order]) == 0)
    tied = np.flatnonzero(np.append(same, False) | np.insert(same, 0, False))
    among = order[tied]
    order[tied] = among[np.lexsort([x[among] for x in (rows["line_no"].to_numpy(), rows["key"].to_numpy(), doc, word)])]
    return order, doc


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each posting, the nearest earlier one of its word that may match.

    Takes postings in order of word, and applies the limits of ``_may_match``. Not
    much more than the lines of one word is held at once (see ``HELD_POSTINGS``).
    """

    def nearest(rows: pa.Table) -> pa.RecordBatch:
        order, doc = _by_place(rows)
        doc = doc[order]
        key, word, line_no, size, place, *summary = (rows[c].to_numpy()[order] for c in POSTING[1:])
        summary = [bits.view(np.uint64) for bits in summary]
        index = np.arange(len(word))
        start = np.maximum.accumulate(np.where(np.diff(word, prepend=~word[:1]) != 0, index, 0))
        later, earlier, back = [], [], 1
        seeking = index[index > start]
        while len(seeking):
            a, b = seeking, seeking - back
            size_a, size_b = size[a], size[b]
            need = np.ceil((size_a + size_b) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6)
            reach = np.minimum(size_a - place[a], size_b - place[b])
            differ = sum(np.bitwise_count(bits[a] ^ bits[b]).astype(int) for bits in summary)
            fits = (reach >= need) & (differ <= size_a + size_b - 2 * need) & ((doc[a] != doc[b]) | (key[a] != key[b]) | (line_no[a] != line_no[b]))
            later.append(a[fits])
            earlier.append(b[fits])
            back += 1
            seeking = a[~fits & (a - back >= start[a])]
        later, earlier = (pa.array(order[np.concatenate([index[:0], *x])]) for x in (later, earlier))
        other = rows.select(["doc_id", "key", "line_no"]).take(earlier).combine_chunks()
        rows = rows.take(later).combine_chunks()
        columns = [x.combine_chunks() if isinstance(x, pa.ChunkedArray) else x for x in (*rows.columns, *other.columns)]
        return pa.RecordBatch.from_arrays(columns, [*POSTING, "other_id", "other_key", "other_line"])

    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n < HELD_POSTINGS:
            continue
        rows = pa.Table.from_batches(held)
        word = rows["word"].to_numpy()
        cut = int(np.searchsorted(word, word[-1]))
        if cut:
            yield nearest(rows.slice(0, cut))
        held, n = rows.slice(cut).to_batches(), n - cut
    if n:
        yield nearest(pa.Table.from_batches(held))


def _may_match() -> Column:
    """Length, position and summary limits for the postings ``x`` and ``y``.

    As lines that match meet at the first word that they share, too, a word need
    only count here if all that they share can stand from it on.
    """
    size_a, size_b, place_a, place_b = (F.col(f"{x}.{y}") for y in ("size", "place") for x in "xy")
    need = F.ceil((size_a + size_b) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6)
    reach = F.least(size_a - place_a, size_b - place_b)
    differ = sum(F.bit_count(F.col(f"x.{bits}").bitwiseXOR(F.col(f"y.{bits}"))) for bits in SUMMARY)
    return (reach >= need) & (differ <= size_a + size_b - 2 * need)


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Later lines of the pairs whose whole word sets are similar enough.

    Words are compared by their 64-bit hashes, which take less room in a shuffle.
    """
    pairs = stored(pairs.distinct(), "line_dedup")
    ends = pairs.select(F.col("later").alias("at")).unionAll(pairs.select("earlier")).distinct()
    wanted = ends.groupBy(F.col("at.doc_id").alias("of"), F.col("at.key").alias("of_key")).agg(F.collect_list("at.line_no").alias("numbers"))
    wanted = broadcast_if_small(stored(wanted, "line_dedup"), F.size("numbers") * 4 + 72)
    chosen = docs.join(wanted, _same_document()).select(
        "doc_id", "key", F.split("text", "\n").alias("lines"), F.explode("numbers").alias("line_no")
    )
    lines = chosen.select(F.struct(*AT).alias("at"), F.array_distinct(F.transform(words(F.get("lines", "line_no")), lambda w: F.xxhash64(w))).alias("words"))
    lines = stored(lines, "line_dedup")
    side = lambda name: lines.select(F.col("at").alias(name), F.col("words").alias(f"{name}_words"))
    both = pairs.join(side("later"), "later").join(side("earlier"), "earlier")
    shared = F.size(F.array_intersect("later_words", "earlier_words"))
    union = F.size("later_words") + F.size("earlier_words") - shared
    return stored(both.where(shared >= SIMILARITY * union - 1e-9).select("later").distinct(), "line_dedup")


def similar_lines(docs: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Lines that match an earlier line, as ``later``.

    Reads ``doc_id``, ``text`` and ``left_out``, the numbers of lines to ignore.
    Each line is first compared with the nearest earlier candidate of each shared
    word. That settles groups of near copies; only lines left over are compared
    with all other candidates of the words that gave one.
    """
    table = docs.sparkSession.sparkContext.broadcast(word_count_table(docs))
    docs = docs.withColumn("key", _key())
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, key long, word long, line_no int, size int, place int, {', '.join(f'{bits} long' for bits in SUMMARY)}"
    texts = docs.select("doc_id", "key", "text", "left_out")
    postings = texts.mapInArrow(_prefixes(table, block_lines), schema)
    in_order = postings.repartition("word").sortWithinPartitions("word")
    found = stored(in_order.mapInArrow(_candidates, f"{schema}, other_id {id_type}, other_key long, other_line int"), "line_dedup")
    at = F.struct(*AT)
    other = F.struct(*[F.col(o).alias(c) for o, c in zip(("other_id", "other_key", "other_line"), AT)])
    settled = _verified(found.select(at.alias("later"), other.alias("earlier")), docs)

    left = found.withColumn("at", at).join(settled, F.col("at") == F.col("later"), "left_anti").select("at", *POSTING[2:])
    left = stored(left, "line_dedup")
    sought = np.zeros(1 << WANTED_BITS, bool)
    slot = F.col("word").bitwiseAND(F.lit(int(WANTED_MASK))).cast("int").alias("slot")
    sought[left.select(slot).distinct().toArrow()["slot"].to_numpy()] = True
    sought = docs.sparkSession.sparkContext.broadcast(sought)
    again = texts.mapInArrow(_prefixes(table, block_lines, sought), schema)
    rest = broadcast_if_small(left, 100).alias("x").join(
        again.withColumn("at", at).alias("y"), (F.col("x.word") == F.col("y.word")) & (F.col("x.at") > F.col("y.at")) & _may_match()
    )
    rest = _verified(rest.select(F.col("x.at").alias("later"), F.col("y.at").alias("earlier")), docs)
    # Everything is stored by now.
    table.unpersist()
    sought.unpersist()
    return settled.unionAll(rest).distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Which lines of each document repeat an earlier line of the corpus.

    Reads ``doc_id`` and ``text``; other columns are ignored. Lines end at line
    feeds. A line is earlier if its document's id is smaller, or in the same
    document if it stands before; it counts whether or not it is removed itself.
    Lines without words never match. One row per document that loses lines, with
    its ``doc_id``, its ``key`` and their numbers (from 0) in ``removed``.

    Rows that repeat an id and its text are one document delivered several times,
    and lines at the same place in them are not earlier than one another. Different
    texts with one id, or with none, are documents of their own, in the order of
    their keys, which are hashes of id and text. Null ids come first.
    """
    texts = keyed(docs)
    lines = texts.select("doc_id", "key", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where(
        F.col("line").rlike("[^" + SPACE_CLASS[1:])
    )
    # Two hashes with different starts name a line's text.
    name = [F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2")]
    light = stored(lines.select(F.struct(*AT).alias("at"), *name), "line_dedup")
    firsts = light.groupBy("h1", "h2").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = stored(light.join(firsts, ["h1", "h2"]).where("at > first").select("at").distinct(), "line_dedup")
    # Copies need no comparison, neither with earlier lines nor as earlier ones.
    left_out = copies.groupBy(F.col("at.doc_id").alias("of"), F.col("at.key").alias("of_key")).agg(F.collect_list("at.line_no").alias("left_out"))
    left_out = broadcast_if_small(stored(left_out, "line_dedup"), F.size("left_out") * 4 + 72)
    unique = texts.join(left_out, _same_document(), "left").drop("of", "of_key")
    removed = copies.unionAll(similar_lines(unique).select(F.col("later").alias("at"))).distinct()
    return removed.groupBy("at.doc_id", "at.key").agg(F.array_sort(F.collect_list("at.line_no")).alias("removed"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; all columns and rows stay.

    A null text stays null; a document that loses all its lines keeps an empty
    text.
    """
    removed = stored(repeated_lines(docs).withColumnsRenamed(_GONE), "line_dedup")
    removed = broadcast_if_small(removed, F.size("gone") * 4 + 72)
    whole = docs.select(F.struct("*").alias("row")).withColumn("key", _key("row."))
    joined = whole.join(removed, _same_document("row."), "left")
    numbered = F.transform(F.split("row.text", "\n"), lambda line, i: F.when(~F.array_contains("gone", i), line))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(F.array_compact(numbered), "\n"))
    return joined.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def documents_with_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its number of lines and those that repeat earlier ones."""
    docs = read_table(spark, tables_dir, "documents")
    removed = repeated_lines(docs).withColumnsRenamed(_GONE)
    sizes = docs.select("doc_id", _key().alias("key"), F.size(F.split(text_or_empty(F.col("text")), "\n")).cast("long").alias("n_lines"))
    gone = F.coalesce("gone", F.array().cast("array<int>"))
    return sizes.join(removed, _same_document(), "left").select(
        "doc_id", "n_lines", F.size(gone).cast("long").alias("n_removed"), gone.alias("removed_lines")
    )
