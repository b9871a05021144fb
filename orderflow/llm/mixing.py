"""Mixing documents to target weights by iterative proportional fitting.

A corpus is counted once into cells, one per combination of source, language
and topic. Raking scales the cells' token weights until the weighted tokens
meet the target share of every source, every language and every topic. The mix
has a size in tokens; cells too small for their part of it are kept whole. Each
document is then drawn with its cell's probability.

Only the cells are raked, so the work after the first pass depends on the
number of combinations, not on the corpus. Only Spark SQL functions are used.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from orderflow.llm.storage import broadcast_if_small, stored
from orderflow.llm.words import SPACE_CLASS, text_or_empty
from orderflow.sources.tables import read_table

log = logging.getLogger(__name__)

DIMENSIONS = ("source", "lang", "topic")

# A topic is the first whose pattern the text contains.
TOPICS = {
    "legal": "[Ll]icen[cs]e|[Cc]opyright|[Ww]arranty",
    "contact": "[A-Za-z0-9]@[A-Za-z0-9]",
    "figures": "[0-9]{3}",
}
OTHER_TOPIC = "general"

# Target shares are the corpus's own shares raised to this power and scaled to
# one: below 1, large sources, languages and topics give way to small ones.
TEMPERATURE = 0.9

# Share of the corpus's tokens that a mix gets at least, however rare some
# sources, languages or topics are.
MIX_SHARE = 0.6

TOLERANCE = 1e-3
SWEEPS_PER_JOB = 4
MAX_SWEEPS = 40

SEED = 17


def topic_of(text: Column, topics: Mapping[str, str] = TOPICS) -> Column:
    """The topic of a text by its patterns."""
    whens = [F.when(text_or_empty(text).rlike(pattern), F.lit(name)) for name, pattern in topics.items()]
    return F.coalesce(*whens, F.lit(OTHER_TOPIC))


def token_count(text: Column) -> Column:
    """Words of a text, and one more, so that empty documents keep a weight."""
    return (F.regexp_count(text_or_empty(text), F.lit("[^" + SPACE_CLASS[1:] + "+")) + 1).cast("long")


def tempered_targets(cells: DataFrame, dimension: str, temperature: float = TEMPERATURE) -> DataFrame:
    """Target share of each value of a dimension: its own share, flattened."""
    shares = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(temperature)).alias("power"))
    total = shares.agg(F.sum("power").alias("all_power"))
    return shares.join(F.broadcast(total)).select(dimension, (F.col("power") / F.col("all_power")).alias("target"))


def given_targets(cells: DataFrame, dimension: str, weights: Mapping[str | None, float]) -> DataFrame:
    """Target share of each value of a dimension by ``weights``.

    They needn't sum to one. Values that the corpus lacks leave their part to the
    others; values without a weight get none of the mix.
    """
    known = [F.when(F.col(dimension).eqNullSafe(F.lit(value)), F.lit(float(w))) for value, w in weights.items()]
    values = cells.groupBy(dimension).agg(F.sum("tokens").alias("tokens"))
    weighted = values.select(dimension, F.coalesce(*known, F.lit(0.0)).alias("weight"))
    total = weighted.agg(F.sum("weight").alias("all_weights"))
    return weighted.join(F.broadcast(total)).select(dimension, F.try_divide("weight", "all_weights").alias("target"))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame]) -> DataFrame:
    """Scale the weights of cells until every marginal meets its target.

    ``cells`` holds one row per combination of the dimensions with its
    ``tokens``; ``targets`` a table (value, ``target``) for each dimension.
    Values without a target get none of the mix. Returns the cells with
    ``weight``, the factor on their tokens, scaled so that the weighted tokens
    sum to one. Targets that no weights can meet together (a source that has
    only one language, say) leave the closest mix after ``MAX_SWEEPS``, and a warning
    in the log says how far it is off.
    """
    dims = list(targets)
    fitted = cells
    for dim, target in targets.items():
        goal = target.select(F.col(dim).alias("value"), F.col("target").alias(f"{dim}_target"))
        fitted = fitted.join(goal, F.col(dim).eqNullSafe(F.col("value")), "left").drop("value")
        fitted = fitted.fillna(0.0, [f"{dim}_target"])
    fitted = stored(fitted.withColumn("mass", F.col("tokens").cast("double")), "mixing")
    for _ in range(MAX_SWEEPS // SWEEPS_PER_JOB):
        for _ in range(SWEEPS_PER_JOB):
            for dim in dims:
                has = F.sum("mass").over(Window.partitionBy(dim))
                fitted = fitted.withColumn(
                    "mass", F.when(has > 0, F.col("mass") * F.col(f"{dim}_target") / has).otherwise(0.0)
                )
        fitted = stored(fitted, "mixing")
        gaps = [
            fitted.groupBy(dim).agg(F.abs(F.sum("mass") - F.first(f"{dim}_target")).alias("gap")).agg(F.max("gap").alias("gap"))
            for dim in dims
        ]
        worst = reduce(DataFrame.unionAll, gaps).agg(F.max("gap")).first()[0]
        if worst is None or worst <= TOLERANCE:
            break
    else:
        log.warning("The closest mix misses a target share by %.4f", worst)
    return fitted.select(*dims, "tokens", (F.col("mass") / F.col("tokens")).alias("weight"))


def _scaled(cells: DataFrame, goal: Column, by: Sequence[str]) -> DataFrame:
    """Scale ``mass`` in each group so that it sums to ``goal`` with no row above its ``tokens``.

    If the rows up to one, in order of mass per token, are scaled and all others
    are whole, the factor follows from their sums. The largest such factor is
    the one that meets the goal.
    """
    group = Window.partitionBy(*by)
    upto = group.orderBy(F.col("mass") / F.col("tokens")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = F.sum("tokens").over(group) - F.sum("tokens").over(upto)
    scaled = F.sum("mass").over(upto)
    factors = cells.withColumn("factor", F.when(scaled > 0, (goal - whole) / scaled))
    return factors.withColumn("mass", F.coalesce(F.col("mass") * F.max("factor").over(group), F.lit(0.0))).drop("factor")


def fill(raked: DataFrame, size: float) -> DataFrame:
    """Add the ``probability`` at which raked cells give a mix of ``size`` tokens.

    Cells that would need more tokens than they have are kept whole, and the
    others are raked around them. So are sources, languages and topics as a
    whole: what one lacks is shared among the others by their weights.
    """
    fitted = raked.withColumn("mass", F.col("tokens") * F.col("weight") * size)
    held = F.least("mass", "tokens")
    for dim in DIMENSIONS:
        values = fitted.groupBy(dim).agg(F.sum("tokens").alias("tokens"), F.sum(F.col("tokens") * F.col("weight") * size).alias("mass"))
        goals = _scaled(values, F.lit(size), []).select(F.col(dim).alias("value"), held.alias(f"{dim}_goal"))
        fitted = fitted.join(goals, F.col(dim).eqNullSafe(F.col("value"))).drop("value")
    fitted = stored(fitted, "mixing")
    for _ in range(MAX_SWEEPS // SWEEPS_PER_JOB):
        for _ in range(SWEEPS_PER_JOB):
            for dim in DIMENSIONS:
                fitted = _scaled(fitted, F.col(f"{dim}_goal"), [dim])
        fitted = stored(fitted, "mixing")
        gaps = [fitted.groupBy(dim).agg(F.abs(F.sum(held) - F.first(f"{dim}_goal")).alias("gap")).select("gap") for dim in DIMENSIONS]
        worst = reduce(DataFrame.unionAll, gaps).agg(F.max("gap")).first()[0] / size
        if worst <= TOLERANCE:
            break
    else:
        log.warning("A mix of %d tokens misses a share by %.4f", size, worst)
    return fitted.select(*raked.columns, (held / F.col("tokens")).alias("probability"))


def sampling_plan(
    docs: DataFrame,
    temperature: float = TEMPERATURE,
    size: int | None = None,
    targets: Mapping[str, Mapping[str | None, float]] | None = None,
) -> DataFrame:
    """Per cell: tokens, calibrated weight and the probability of a document.

    ``docs`` must have the dimensions and ``tokens``. The mix gets ``size``
    tokens, or all there are. By default it gets ``MIX_SHARE`` of them, and more
    if the weights can be met exactly by a larger mix that repeats no document.

    ``targets`` may give the weight of each value of a dimension, such as
    ``{"lang": {"en": 3, "de": 1}}``. Dimensions that it lacks follow the corpus,
    flattened by ``temperature``.
    """
    targets = targets or {}
    if unknown := set(targets) - set(DIMENSIONS):
        raise ValueError(f"no such dimensions: {sorted(unknown)}")
    if any(w < 0 for weights in targets.values() for w in weights.values()):
        raise ValueError("target weights must not be negative")
    cells = stored(docs.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), "mixing")
    goals = {
        dim: given_targets(cells, dim, targets[dim]) if dim in targets else tempered_targets(cells, dim, temperature)
        for dim in DIMENSIONS
    }
    raked = stored(rake(cells, goals), "mixing")
    tokens, top = raked.where("weight > 0").agg(F.sum("tokens"), F.max("weight")).first()
    if not tokens:
        return raked.withColumn("probability", F.lit(0.0))
    size = float(max(MIX_SHARE * tokens, 1 / top) if size is None else min(size, tokens))
    if size * top <= 1 + 1e-12:
        return raked.withColumn("probability", F.least(F.lit(1.0), F.col("weight") * size))
    return fill(raked, size)


def described(docs: DataFrame, topic: Column | None = None) -> DataFrame:
    """``doc_id``, the dimensions and ``tokens`` of every document."""
    topic = topic_of(F.col("text")) if topic is None else topic
    return docs.select("doc_id", "source", "lang", topic.alias("topic"), token_count(F.col("text")).alias("tokens"))


def mix(
    docs: DataFrame,
    temperature: float = TEMPERATURE,
    seed: int = SEED,
    size: int | None = None,
    targets: Mapping[str, Mapping[str | None, float]] | None = None,
    topic: Column | None = None,
) -> DataFrame:
    """Draw documents so that the mix meets its target weights.

    ``size`` is the mix's size in tokens, ``targets`` the weights to meet; see
    ``sampling_plan`` for both and their defaults. ``topic`` names each
    document's topic, such as a classifier's column; by default patterns do.

    Reads ``doc_id``, ``text``, ``source`` and ``lang``; returns the drawn rows
    with all their columns, and ``topic``, ``tokens`` and ``probability`` packed
    in the struct column ``mix`` (which replaces an input column of that name).

    The draw hashes ``doc_id`` and ``seed``, so a repeated or recovered run
    draws the same documents, and repeated rows are drawn together. A null
    source or language is a value of its own; null ids share one draw; a null
    text counts as one token; an empty table gives an empty mix.
    """
    topic = topic_of(F.col("text")) if topic is None else topic
    light = described(docs, topic)
    plan = sampling_plan(light, temperature, size, targets).select(
        *[F.col(d).alias(f"plan_{d}") for d in DIMENSIONS], "probability"
    )
    plan = broadcast_if_small(stored(plan, "mixing"), 256)
    whole = docs.select(F.struct(*[c for c in docs.columns if c != "mix"]).alias("row"), topic.alias("topic"),
                        token_count(F.col("text")).alias("tokens"))
    draw = F.pmod(F.xxhash64("row.doc_id", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    same = [F.col(f"row.{d}" if d != "topic" else d).eqNullSafe(F.col(f"plan_{d}")) for d in DIMENSIONS]
    return (
        whole.join(plan, reduce(lambda a, b: a & b, same))
        .where(draw < F.col("probability"))
        .select("row.*", F.struct("topic", "tokens", "probability").alias("mix"))
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents drawn for the mix, with cell, tokens and probability."""
    docs = read_table(spark, tables_dir, "documents")
    return mix(docs.select("doc_id", "text", "source", "lang")).select(
        "doc_id", "source", "lang", "mix.topic", "mix.tokens", "mix.probability"
    )
