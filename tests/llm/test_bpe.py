"""Fragment encoding against the tokenizer library on whole texts."""

import hashlib
import os
import random

from tokenizers import Tokenizer

from orderflow.llm.bpe import VOCABULARY, FragmentEncoder, decode, encode, encoded_documents, load_model, round_trip
from orderflow.sources.tables import read_table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

# Made-up texts: contractions, signs, marks, joined accents, special tokens.
ODD = [None, "", " \n ", "It's we'll I'd've ''s 't't \"'Re\"", "A,b.c!d?e e3f4 g_h-i", "cafe\u0301 Ünï \u0301x a\u0301,b \u212a\u03a3 ΑΣ İ",
       "x\u00a0y\u2003z\x1cw\x85v", "<|endoftext|>", "a<|startoftext|>b c<|endoftext|>, <|endoftext| >", "日本語のテキスト。🙂👩‍👩‍👧 x", "12 345,6", "z" * 5000, "the " * 9000, "a\x00b\x07'll"]


def test_encoding_equals_the_library(spark):
    library = Tokenizer.from_file(PATH)
    library.no_truncation(), library.no_padding()
    model = load_model(spark, PATH)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD)] + [(3, ODD[3], 2)], "doc_id long, text string, ids int")
    rows = decode(encode(docs, model), model).collect()
    assert len(rows) == len(ODD) + 1
    for r in rows:
        ids = library.encode(ODD[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids, ODD[r.doc_id]
        assert r.text == library.decode(ids, skip_special_tokens=False)
    plain = lambda found: sorted((r.doc_id, r.text, r.ids) for r in found)
    assert plain(round_trip(docs, model).collect()) == plain(rows)
    assert encode(docs.limit(0), model).count() == 0


def test_words_are_cut_between_letters_that_no_token_joins():
    with open(PATH, encoding="utf-8") as file:
        coder = FragmentEncoder(file.read())
    assert coder.word_cuts.split("jazzqwerty") == ["jazz", "q", "werty"]
    rng = random.Random(3)
    words = ["".join(rng.choices("qzxjkvaeinst", k=rng.randrange(1, 14))) for _ in range(20_000)]
    assert sum(len(coder.word_cuts.split(w)) > 2 for w in words) > 1000
    assert all(coder.word_ids(w) == [t.id for t in coder.model.tokenize(w)] for w in words)


def test_document_digests(spark, tables_dir):
    library = Tokenizer.from_file(PATH)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    texts = {r.doc_id: r.text for r in read_table(spark, tables_dir, "documents").collect()}
    rows = encoded_documents(spark, tables_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert tuple(r)[1:] == (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))
