"""Byte-pair encoding by forced boundaries.

A merge never spans two bytes that are neighbours in no token of the vocabulary.
Such pairs therefore mark certain cuts: texts are cut there, each distinct
fragment of a batch is encoded once, and the ids are put together again. The
result equals encoding the whole text.

Texts are first cut at ASCII white space and between an ASCII letter and a
following sign or digit. Words of letters are then cut inside too, between
letters that are neighbours in no token. Only a word's last fragment carries the
mark that ends a word; a copy of the model without that mark encodes the others.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from orderflow.llm.words import text_or_empty
from orderflow.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
# Text encoded at once by a worker, in bytes.
SLICE_BYTES = 4 << 20
# Words whose ids a worker remembers between slices.
KNOWN_WORDS = 200_000


def byte_of_char() -> dict[str, int]:
    """The bytes that byte-level vocabularies write as single characters."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    table = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    assert set(table) == set(ByteLevel.alphabet())
    return table


def neighbours(vocabulary: dict[str, int]) -> np.ndarray:
    """Which bytes follow which inside some token."""
    table = byte_of_char()
    inside = np.zeros((256, 256), bool)
    for token in vocabulary:
        codes = [table[c] for c in token.removesuffix(WORD_END) if c in table]
        inside[codes[:-1], codes[1:]] = True
    return inside


def forced_cuts(inside: np.ndarray) -> str:
    """Signs and digits that follow a letter inside no token."""
    letters = [*range(97, 123)]
    return "".join(chr(b) for b in range(33, 127) if not chr(b).isalpha() and not inside[letters, b].any())


def cuts_in_words(inside: np.ndarray) -> re.Pattern:
    """Matches between two lower-case letters that are neighbours in no token."""
    pairs = [f"(?<={chr(a)})(?={chr(b)})" for a in range(97, 123) for b in range(97, 123) if not inside[a, b]]
    return re.compile("|".join(pairs) or "(?!)")


def without_word_ends(model: dict) -> BPE:
    """The model for fragments that more of the same word follows."""
    vocabulary = {token: i for token, i in model["vocab"].items() if not token.endswith(WORD_END)}
    merges = [(a, b) for a, b in model["merges"] if not b.endswith(WORD_END)]
    return BPE(vocab=vocabulary, merges=merges)


class FragmentEncoder:
    """Encodes and decodes Arrow arrays of texts with a word-level BPE model."""

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.known: dict[str, list[int]] = {}
        parsed = json.loads(model)
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")")
        self.special_ids = special
        # Separates fragments; encoded as itself, whatever stands around it.
        self.mark, self.mark_id = next(reversed(special.items()))
        inside = neighbours(parsed["model"]["vocab"])
        self.cuts = f"([A-Za-z])([{re.escape(forced_cuts(inside))}])"
        self.word_cuts = cuts_in_words(inside)
        self.inner_model = without_word_ends(parsed["model"])
        by_id = self.tokenizer.get_vocab(with_added_tokens=True)
        names: list[str | None] = [None] * (max(by_id.values()) + 1)
        for token, i in by_id.items():
            names[i] = token
        self.tokens = pa.array(names, pa.string())

    def word_ids(self, word: str) -> list[int]:
        """Ids of a word of lower-case ASCII letters, fragment by fragment."""
        *inner, last = self.word_cuts.split(word)
        tokens = [token for fragment in inner for token in self.inner_model.tokenize(fragment)]
        return [token.id for token in (*tokens, *self.model.tokenize(last))]

    def _fragment_ids(self, fragments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all fragments in a row, and where each one's begin."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        found: list[list[int]] = [[]] * len(fragments)
        others = []
        for i, fragment in enumerate(fragments):
            if fragment.isascii() and fragment.isalpha():
                # ASCII letters are one word of the model as they stand.
                word = fragment.lower()
                ids = self.known.get(word)
                if ids is None:
                    ids = self.known[word] = self.word_ids(word)
                found[i] = ids
            elif fragment:
                others.append(i)
        for lo in range(0, len(others), 10_000):
            part = others[lo : lo + 10_000]
            text = self.mark.join([fragments[i] for i in part])
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            start = 0
            for i in part:
                end = start
                while end < len(ids) and ids[end] != self.mark_id:
                    end += 1
                found[i], start = ids[start:end], end + 1
        begin = np.concatenate([[0], np.cumsum([len(ids) for ids in found], dtype=np.int64)])
        return np.fromiter(chain.from_iterable(found), np.int32, begin[-1]), begin

    def _encode_plain(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts without special tokens, and where each text's begin."""
        cut = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, self.cuts, r"\1 \2"))
        coded = cut.flatten().dictionary_encode()
        ids, begin = self._fragment_ids(coded.dictionary.to_pylist())
        codes = coded.indices.to_numpy()
        sizes = np.diff(begin)[codes]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        where = np.repeat(begin[codes] - upto[:-1], sizes) + np.arange(upto[-1])
        offsets = cut.offsets.to_numpy() - cut.offsets[0].as_py()
        return ids[where], upto[offsets]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of every text. Special tokens written in a text keep their id."""
        marked = {i: self.special.split(texts[i].as_py()) for i in self._rows_with_special(texts)}
        if not marked:
            ids, offsets = self._encode_plain(texts)
            return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
        pieces, owner = [], []
        for i in range(len(texts)):
            for piece in marked.get(i) or [texts[i].as_py()]:
                pieces.append(piece)
                owner.append(i)
        plain = pa.array(["" if p in self.special_ids else p for p in pieces], pa.string())
        ids, offsets = self._encode_plain(plain)
        parts = [
            np.array([self.special_ids[p]], np.int32) if p in self.special_ids else ids[a:b]
            for p, a, b in zip(pieces, offsets, offsets[1:])
        ]
        sizes = np.bincount(owner, [len(p) for p in parts], len(texts)).astype(np.int32)
        return pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(np.concatenate(parts), pa.int32())
        )

    def _rows_with_special(self, texts: pa.Array) -> list[int]:
        hits = [pc.match_substring(texts, token).to_numpy(zero_copy_only=False) for token in self.special_ids]
        return np.flatnonzero(np.logical_or.reduce(hits)).tolist()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Token texts joined by spaces, as the model's own decoding writes them."""
        names = self.tokens.take(ids.flatten())
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(pa.ListArray.from_arrays(offsets, names), " ")


def slices(column: pa.Array, width: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a column that hold about ``width`` bytes each."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy()
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > width:
            yield start, i
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes)


def _mapped(model, step: str, name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = FragmentEncoder(model.value)
        for batch in batches:
            column = batch.column(1)
            ranges = slices(column) if step == "encode" else ((i, min(i + 500, len(batch))) for i in range(0, len(batch), 500))
            for lo, hi in ranges:
                out = getattr(coder, step)(column.slice(lo, hi - lo))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), out, *[c.slice(lo, hi - lo) for c in batch.columns[2:]]], [batch.schema.names[0], name, *batch.schema.names[2:]])

    return run


def _there_and_back(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = FragmentEncoder(model.value)
        for batch in batches:
            for lo, hi in slices(batch.column(1), SLICE_BYTES // 4):
                ids = coder.encode(batch.column(1).slice(lo, hi - lo))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), coder.decode(ids), ids], ["doc_id", "text", "ids"])

    return run


def load_model(spark: SparkSession, path: str):
    """A tokenizer file (a few MB) as a broadcast for the executors."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, model) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every document's whole text.

    Other columns are ignored. One row per input row; a null or empty text has
    no ids.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", text_or_empty(F.col("text")).alias("text"))
    return texts.mapInArrow(_mapped(model, "encode", "ids"), f"doc_id {id_type}, ids array<int>")


def decode(encoded: DataFrame, model) -> DataFrame:
    """``doc_id``, the decoded ``text`` and the ``ids`` it came from."""
    id_type = encoded.schema["doc_id"].dataType.simpleString()
    both = encoded.select("doc_id", "ids", F.col("ids").alias("kept_ids"))
    return both.mapInArrow(_mapped(model, "decode", "text"), f"doc_id {id_type}, text string, kept_ids array<int>").withColumnRenamed("kept_ids", "ids")


def round_trip(docs: DataFrame, model) -> DataFrame:
    """``decode(encode(docs))`` in one pass, so that a task has one worker, not two."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", text_or_empty(F.col("text")).alias("text"))
    return texts.mapInArrow(_there_and_back(model), f"doc_id {id_type}, text string, ids array<int>")


def token_digests(docs: DataFrame, model) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and decoded text."""
    return round_trip(docs, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, tables_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Encode and decode all documents.

    The vocabulary's folder defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return token_digests(read_table(spark, tables_dir, "documents"), load_model(spark, path))
