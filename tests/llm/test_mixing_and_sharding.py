"""Raked marginals against their targets, and the laws that shards obey."""

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from orderflow.llm.mixing import DIMENSIONS, described, mix, mixed_documents, sampling_plan, tempered_targets
from orderflow.llm.sharding import shard, sharded_documents
from orderflow.sources.tables import read_table


def test_raked_weights_meet_every_marginal(spark, data_root):
    docs = described(read_table(spark, f"{data_root}/sf0.01", "documents"))
    plan = sampling_plan(docs).cache()
    for dim in DIMENSIONS:
        cells = plan.select(*DIMENSIONS, "tokens")
        want = {r[0]: r.target for r in tempered_targets(cells, dim).collect()}
        got = {r[0]: r.share for r in plan.groupBy(dim).agg(F.sum(F.col("tokens") * F.col("weight")).alias("share")).collect()}
        assert all(abs(want[k] - got[k]) < 2e-3 for k in want)
    assert abs(plan.agg(F.max("probability")).first()[0] - 1) < 1e-9


def test_mix_keeps_columns_and_is_repeatable(spark):
    rows = [(i % 97, f"word {i}" * (i % 5), "big" if i % 3 else "small", "en" if i % 2 else None, i) for i in range(600)]
    docs = spark.createDataFrame(rows + [(None, None, None, None, None)], "doc_id long, text string, source string, lang string, topic int")
    first, second = (sorted(map(str, mix(docs).collect())) for _ in range(2))
    assert first == second and 0 < len(first) <= 601
    assert mix(docs).columns == [*docs.columns, "mix"]
    assert mix(docs.limit(0)).count() == 0


def test_drawn_tokens_follow_probabilities(spark, data_root):
    tables = f"{data_root}/sf0.1"
    plan = sampling_plan(described(read_table(spark, tables, "documents")))
    expected = plan.agg(F.sum(F.col("tokens") * F.col("probability"))).first()[0]
    drawn = mixed_documents(spark, tables).agg(F.sum("tokens")).first()[0]
    assert abs(drawn / expected - 1) < 0.05


def test_rare_cells_do_not_shrink_the_mix(spark):
    cells = [(s, l, t, 100 * n * m * k) for s, n in (("a", 900), ("b", 300), ("c", 50)) for l, m in (("en", 50), ("de", 9)) for t, k in (("x", 7), ("y", 2))]
    rows = [*cells, ("tiny", "en", "x", 20), ("other", None, "y", 20)]
    docs = spark.createDataFrame(rows, "source string, lang string, topic string, tokens long")
    total = sum(r[3] for r in rows)
    plan = sampling_plan(docs).collect()
    assert sum(r.tokens * r.probability for r in plan) / total > 0.599
    assert len(plan) == len(rows) and all(r.probability > (0.999 if r.tokens == 20 else 0) for r in plan)
    larger = sampling_plan(docs, size=total * 9 // 10).collect()
    assert abs(sum(r.tokens * r.probability for r in larger) / total - 0.9) < 1e-3


def fitted_by_hand(cells, targets):
    """tokens of each cell after raking, as shares of the mix"""
    mass = dict(cells)
    for _ in range(500):
        for place, dim in enumerate(DIMENSIONS):
            has = Counter()
            for cell, m in mass.items():
                has[cell[place]] += m
            goal = {v: targets[dim].get(v, 0) for v in has}
            mass = {c: m * goal[c[place]] / sum(goal.values()) / has[c[place]] if has[c[place]] else 0 for c, m in mass.items()}
    return mass


def test_given_weights_equal_a_plain_fit(spark):
    targets = {"source": {"web": 2, "books": 1, "absent": 5}, "lang": {"en": 0.5, None: 0.5}, "topic": {"x": 1, "y": 4}}
    sizes = iter((900, 40, 310, 77, 120, 560, 35, 410, 66, 15, 230, 91))
    cells = {(s, l, t): next(sizes) for s in ("web", "books", "mail") for l in ("en", None) for t in ("x", "y")}
    docs = spark.createDataFrame([(*c, n) for c, n in cells.items()], "source string, lang string, topic string, tokens long")
    want = fitted_by_hand(cells, targets)
    plan = sampling_plan(docs, targets=targets).collect()
    assert len(plan) == len(cells)
    for r in plan:
        assert abs(r.tokens * r.weight - want[tuple(r)[:3]]) < 2e-3
        assert (r.probability == 0) == (r.source == "mail")


def test_callers_set_topics_and_weights(spark):
    rows = [(i, f"text {i}", "s", "en", ("news", "code", None)[i % 3]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, label string")
    drawn = Counter(r.label for r in mix(docs, targets={"topic": {"news": 3, "code": 1}}, topic=F.col("label")).collect())
    assert set(drawn) == {"news", "code"} and abs(drawn["news"] / drawn["code"] - 3) < 0.6
    assert mix(docs, targets={"topic": {"absent": 1}}).count() == 0


def check_shards(rows, texts, shards=16):
    slots, sizes = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts
    )
    largest, mean = max(r.size for r in rows), sum(sizes.values()) / shards
    assert all(abs(sizes[s] - mean) <= largest for s in range(shards))


def test_shards_of_documents_are_near_equal(spark, data_root):
    tables = f"{data_root}/sf0.01"
    texts = [(r.doc_id, r.text) for r in read_table(spark, tables, "documents").collect()]
    check_shards(sharded_documents(spark, tables).collect(), texts)


def test_one_text_in_most_rows_is_split(spark):
    texts = [(i, "same text" if i % 3 else f"text {i}") for i in range(3000)] + [(None, None), (5, "é"), (5, "é")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, shard int")
    check_shards(shard(docs).collect(), texts)
    assert shard(docs.limit(0)).count() == 0
