"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores what was measured
and one bit per failed rule, so that a policy (a named set of rules) is only a
bit mask: changing a policy, comparing two of them or asking what one rule
costs needs the ledger alone, never the texts again.

Only Spark SQL functions are used; each document is judged where it is read,
without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from orderflow.llm.words import ASCII_SPACE, text_or_empty, without_space, words
from orderflow.sources.tables import read_table

WINDOW = 5
SYMBOLS = "#*$%&|<>"

# Rule name -> condition under which a document fails it, over the measured
# columns. A rule's position is its bit; append new rules at the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "4 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars > 15 * n_words OR word_chars < 2 * n_words",
}

BASE_RULES = ("few_words", "repeated_windows")

# Policies by version. Documents are judged by the newest unless told otherwise.
POLICIES: dict[str, Sequence[str]] = {
    "v1": BASE_RULES,
    "v2": (*BASE_RULES, "symbols", "repeated_lines", "word_length"),
}
POLICY = "v2"


def measure(text: Column) -> dict[str, Column]:
    """Measurements that need no intermediate arrays of windows."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(ASCII_SPACE)) != "")
    return {
        "tokens": words(text),
        "lines": lines,
        "word_chars": F.length(without_space(text)).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
    }


def repeated_window_words(windows: Column, width: int = WINDOW) -> Column:
    """How many words lie in windows that occur twice or more.

    ``windows`` holds the hash of the window starting at each word. Equal
    windows are brought together by sorting (hash, position); the positions of
    repeated ones are then merged into covered words.
    """
    pairs = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = lambda p: F.array_sort(
        F.array_compact(
            F.transform(
                p,
                lambda x, i: F.when(
                    (x["h"] == F.get(p, i - 1)["h"]) | (x["h"] == F.get(p, i + 1)["h"]), x["i"]
                ),
            )
        )
    )
    covered = lambda at: F.aggregate(
        F.transform(at, lambda p, i: F.least(F.lit(width), F.coalesce(F.get(at, i + 1) - p, F.lit(width)))),
        F.lit(0).cast("long"),
        lambda total, step: total + step,
    )
    # transform over a one-element array binds the sorted arrays to a name, so
    # that they are computed once.
    bound = F.transform(F.transform(F.array(pairs), repeated), covered)
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.element_at(bound, 1)).otherwise(
        F.lit(0).cast("long")
    )


def failure_bits(rules: Mapping[str, str] = RULES) -> Column:
    """One bit per failed rule, in the order of ``rules``."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(rules.values())]
    return reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long")


def mask(names: Sequence[str], rules: Mapping[str, str] = RULES) -> int:
    """The bits of the named rules; an unknown name is an error."""
    order = list(rules)
    return sum(1 << order.index(name) for name in names)


def quality_ledger(docs: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """Measure every document and record which rules it fails.

    Reads ``doc_id`` and ``text``; other columns are ignored. One row per input
    row: repeated rows are judged alike, a null or empty text has no words and
    fails ``few_words``, a null ``doc_id`` is passed through, and an empty table
    gives an empty ledger.
    """
    measured = docs.select("doc_id", text_or_empty(F.col("text")).alias("text"))
    measured = measured.select("doc_id", *[c.alias(name) for name, c in measure(F.col("text")).items()])
    n_windows = F.size("tokens") - (WINDOW - 1)
    window = lambda i: F.xxhash64(*[F.get(F.col("tokens"), i + k) for k in range(WINDOW)])
    windows = F.when(n_windows > 0, F.transform(F.sequence(F.lit(0), n_windows - 1), window)).otherwise(
        F.array().cast("array<bigint>")
    )
    return measured.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
    ).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
        repeated_window_words(F.col("windows")).alias("n_repeat_words"),
    ).withColumn("failures", failure_bits(rules))


def passes(failures: Column, policy: str = POLICY) -> Column:
    """Whether a document with these failure bits satisfies the policy."""
    return failures.bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str = POLICY) -> DataFrame:
    """Per rule of a policy: documents failing it, and failing nothing else.

    The second count is what dropping the rule would let back in. Documents
    are first counted per distinct bit pattern, of which there are at most two
    to the power of the number of rules.
    """
    patterns = ledger.groupBy(
        F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))).alias("bits")
    ).agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(mask([n])).alias("bit")) for n in POLICIES[policy]])
    return (
        patterns.select("bits", "n", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("failed_alone"),
        )
    )


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger of all documents, with the verdict of the current policy."""
    ledger = quality_ledger(read_table(spark, tables_dir, "documents"))
    return ledger.withColumns(
        {"base_failed": ~passes(F.col("failures"), "v1"), "kept": passes(F.col("failures"))}
    )


def keep_good_documents(docs: DataFrame, policy: str = POLICY) -> DataFrame:
    """The rows of ``docs`` that satisfy the policy, with all their columns.

    The verdict is computed in the row itself, so no join brings it back and
    repeated rows stay repeated.
    """
    whole = docs.select(F.struct("*").alias("doc_id"), "text")
    # Testing a row number too keeps Spark from merging the test into the
    # measurements, which would then be repeated for every word.
    judged = quality_ledger(whole).withColumn("at", F.monotonically_increasing_id())
    return judged.where(passes(F.col("failures"), policy) & (F.col("at") >= 0)).select("doc_id.*")
