"""Top-k search against sorting all scores; budgets against their rules."""

import math

import numpy as np
from pyspark.sql import functions as F

from metrosense.llm import mixing, topk_search


def test_top_k_equals_sorting_all_scores(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "ROW_BLOCK", 60)
    monkeypatch.setattr(topk_search, "QUERY_BLOCK", 7)
    rnd = np.random.default_rng(5)
    vectors = [[float(x) for x in v] for v in rnd.integers(-3, 4, (200, 4)) / 8]  # many ties
    rows = [*enumerate(vectors), (500, None), (501, [None, 1.0, 1.0, 1.0]), (502, [math.nan] * 4), (503, [1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    whole = np.floor(256 * np.array(vectors)).astype(int)
    want = []
    for q in range(0, 200, 10):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(200), -score)) if i != q][:5]
        want += [(q, r, i, score[i]) for r, i in enumerate(best, 1)]
    got = topk_search.top_k(table, table.where("vec_id % 10 = 0")).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert topk_search.top_k(table.limit(0), table).count() == 0


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "en", "1", 10), ("a", "en", "2", 1000), ("a", "fr", "1", 1000), ("b", "en", "1", 20)],
                                   "domain string, lang string, source string, tokens bigint")
    got = {tuple(r)[:3]: r.budget for r in mixing.leaf_budgets(leaves, {}, epochs=1, budget_share=400 / 2030).collect()}
    # b holds 20 of its 200; a gets the rest, half for each language; source 1 fills up and source 2 takes what it leaves
    assert {k: round(v, 6) for k, v in got.items()} == {
        ("a", "en", "1"): 10, ("a", "en", "2"): 180, ("a", "fr", "1"): 190, ("b", "en", "1"): 20}


def test_children_without_weight_hold_nothing_for_their_parent(spark):
    leaves = spark.createDataFrame([("a", "en", "1", 100), ("a", "fr", "1", 1000), ("a", "de", "1", 1000), ("b", "en", "1", 1000), ("c", "fr", "1", 500)],
                                   "domain string, lang string, source string, tokens bigint")
    weights = {"lang": F.when(F.col("lang") == "en", 1.0).when(F.col("lang") == "fr", 0.0)}
    got = {tuple(r)[:3]: r.budget for r in mixing.leaf_budgets(leaves, weights, epochs=1, budget_share=900 / 3600).collect()}
    # a can use only the 100 tokens of its English texts and c none, so b gets the rest
    assert {k: round(v, 6) for k, v in got.items()} == {
        ("a", "en", "1"): 100, ("a", "fr", "1"): 0, ("a", "de", "1"): 0, ("b", "en", "1"): 800, ("c", "fr", "1"): 0}


def test_leaves_give_the_tokens_of_their_budget(spark):
    rows = [(i, "w " * (1 + i % 7), "en" if i % 4 else "fr", f"s{i % 3}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    mixed = mixing.mix_sources(docs, F.lit("all"), {"lang": F.lit(1.0)}, budget_share=0.9, epochs=4)
    total = sum(1 + i % 7 for i in range(600))
    by_lang = {r.lang: r.n for r in mixed.groupBy("lang").agg(F.sum("mix_tokens").alias("n")).collect()}
    assert abs(sum(by_lang.values()) - 0.9 * total) <= 6 and abs(by_lang["en"] - by_lang["fr"]) <= 6
    assert mixed.where("mix_epoch > 0").count() > 0
    assert mixed.groupBy("doc_id", "mix_epoch").count().where("count > 1").count() == 0


def test_mixing_odd_and_empty_tables(spark, odd_docs):
    got = mixing.mix_sources(odd_docs, F.lit(None), {}, budget_share=1.0, epochs=1)
    assert sorted(r.doc_id for r in got.collect()) == [3, 4, 5, 6, 7]
    assert mixing.mix_sources(odd_docs.limit(0), F.lit("a"), {}, 0.5).count() == 0


def test_scores_near_the_end_of_a_long_stay_apart(spark):
    size = [1.0, 1.25, 1.5, -1.5, -1.25, 1.75, 0.0]
    vectors = spark.createDataFrame([(i, [2.0 ** 23 * s]) for i, s in enumerate(size)], "vec_id bigint, embedding array<double>")
    got = [(r["vec_id"], r["score"]) for r in topk_search.top_k(vectors, vectors.where("vec_id = 0"), k=6).orderBy("rank").collect()]
    assert got == [(i, int(size[i] * 2 ** 62)) for i in (5, 2, 1, 6, 4, 3)]
