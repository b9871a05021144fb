"""Quality measurements against plain Python, and the ledger's bit arithmetic."""

import re

from orderflow.llm.quality_rules import ablation, judged_documents, keep_good_documents, quality_ledger
from orderflow.sources.tables import read_table


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)), len(covered),
    )


# Made-up texts: empty, odd white space, repeats, symbols.
ODD = [None, "", " \n\t ", "one", "a b c d e " * 3, "x " * 40, "a\x0bb\x0cc\rd e \U0001f600 f", "l one\n\nl one\nl one ",
       "p q r s t u p q r s t v q r s t u", "## $$ %% && || << >> ** a b c", "word " * 3 + "İ x\x1cy"]


def test_measurements_match_plain_python(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD + ODD[3:5])], "doc_id long, text string, n_words string")
    got = {r.doc_id: r for r in quality_ledger(docs).collect()}
    for i, text in enumerate(ODD + ODD[3:5]):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == by_hand(text), text


def test_documents_match_plain_python_and_rules(spark, tables_dir):
    texts = {r.doc_id: r.text for r in read_table(spark, tables_dir, "documents").collect()}
    rows = judged_documents(spark, tables_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == by_hand(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_ablation_counts_documents_failing_one_rule_alone(spark):
    good = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame([(1, "a b"), (2, good), (3, good.replace(" ", " %%% ")), (4, "## $$")], "doc_id long, text string")
    got = {r.rule: (r.failed, r.failed_alone) for r in ablation(quality_ledger(docs)).collect()}
    assert got["few_words"] == (2, 0) and got["symbols"] == (2, 1) and got["repeated_windows"] == (0, 0)


def test_kept_rows_carry_all_columns_and_repeats(spark):
    good = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame([(1, good, 7), (1, good, 7), (None, good, None), (2, None, 1)], "doc_id long, text string, failures int")
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns and kept.count() == 3
    assert keep_good_documents(docs.limit(0)).count() == 0
