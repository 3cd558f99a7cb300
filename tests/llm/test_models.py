"""Classifiers, language identification and the context tree."""

import glob
import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from metrosense.llm import context_tree, language_id, quality, toxicity
from metrosense.session import shared_dir


def test_trees_learn_a_rule_of_two_features():
    x = np.random.default_rng(1).random((3000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    model = quality.fit_trees(x[:2000], y[:2000])
    assert ((model.probability(x[2000:]) >= 0.5) == y[2000:]).mean() > 0.97


def test_machine_learns_that_two_terms_together_matter():
    rnd = np.random.default_rng(2)
    terms = [np.flatnonzero(rnd.random(12) < 0.4) for _ in range(1500)]
    y = np.array([float(0 in t and 1 in t) for t in terms])
    model = toxicity.fit_machine(terms, y)
    rows = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    margin = model.margin(np.searchsorted(model.buckets, np.concatenate(terms)), rows, len(terms))
    assert ((margin >= 0) == (y > 0)).mean() > 0.98


def test_every_frequent_term_is_known_and_pairs_equal_an_explicit_sum():
    """Made-up documents; the score is compared with a plain sum over terms and pairs of terms."""
    rnd = np.random.default_rng(6)
    terms = [np.unique(rnd.integers(0, 900, 40)) for _ in range(400)]
    y = np.array([float(7 in t or 8 in t and 9 in t) for t in terms])
    model = toxicity.fit_machine(terms, y)
    assert len(model.buckets) == sum(n >= 5 for n in np.bincount(np.concatenate(terms)))
    place = {b: i for i, b in enumerate(model.buckets)}
    for t in terms[:20]:
        own = [place[b] for b in t if b in place]
        want = model.base + sum(model.weight[i] for i in own)
        want += sum(model.factors[i] @ model.factors[j] for n, i in enumerate(own) for j in own[:n])
        assert abs(model.margin(np.array(own), np.zeros(len(own), int), 1)[0] - want) < 1e-9


@pytest.mark.parametrize("fit, score, label", [(quality.fit_quality, quality.score_quality, "quality"),
                                               (toxicity.fit_toxicity, toxicity.score_toxicity, "toxic")])
def test_classifiers_on_odd_and_empty_tables(spark, odd_docs, fit, score, label):
    labels = spark.createDataFrame([(1, 0), (3, 1), (4, 1), (None, 1), (6, None)], f"doc_id bigint, {label} int")
    for known in (labels, labels.limit(0)):
        scored = score(odd_docs, fit(odd_docs, known))
        assert scored.columns == odd_docs.columns
        assert scored.where("score between 0 and 1").count() == 8
        assert score(odd_docs.limit(0), fit(odd_docs, known)).count() == 0


def test_word_probability_sums_all_segmentations():
    pieces = [f"<0x{b:02X}>" for b in range(256)] + ["▁", "▁a", "a", "ab", "b", "▁ab"]
    p = np.random.default_rng(4).random((len(pieces), 2))
    found = np.exp(language_id.Segmenter(pieces).log_probability(["abab", "é"], p))
    text = "▁abab"
    want = np.zeros(2)
    for cuts in itertools.product((0, 1), repeat=len(text) - 1):
        at = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(text)]
        parts = [text[a:b] for a, b in zip(at, at[1:])]
        if all(x in pieces for x in parts):
            want += np.prod([p[pieces.index(x)] for x in parts], axis=0)
    assert np.allclose(found[0], want)
    assert np.allclose(found[1], p[256] * p[0xC3] * p[0xA9])  # a letter without a piece is spelled in bytes


def test_languages(spark, odd_docs):
    known = spark.createDataFrame([("the cat and the dog", "en"), ("le chat et le chien", "fr"), (None, "fr"), ("x", None)] * 5,
                                  "text string, lang string")
    model = language_id.fit_languages(known)
    asked = spark.createDataFrame([(1, "the dog"), (2, "le chien"), (3, None), (4, "123 !")], "doc_id int, text string")
    assert [r.lang_pred for r in language_id.identify_language(asked, model).orderBy("doc_id").collect()] == ["en", "fr", "und", "und"]
    assert language_id.identify_language(odd_docs, model).where("score between 0 and 1").count() == 8
    nothing = language_id.fit_languages(known.limit(0))
    assert {r.lang_pred for r in language_id.identify_language(odd_docs, nothing).collect()} == {"und"}


def test_context_tree_is_a_probability_and_learns(spark, odd_docs):
    context, last = context_tree.text_grams([b"abracadabra", b"", b"abra"])
    assert len(context) == len(last) == 12 + 1 + 5
    order, starts = context_tree.distinct(context, last)
    context, last, counts = context[order[starts]], last[order[starts]], np.diff(starts, append=len(order))
    nodes = pd.concat(context_tree.top_nodes([pd.DataFrame({
        "items": [context_tree.pack_grams(context, last)], "counts": [context_tree.pack(counts)]})]))
    top = context_tree.Top(*(nodes[c].to_numpy() for c in ("key", "zeros", "ones", "below")))
    other = np.setdiff1d(np.arange(256), last[context == context[3]]).astype(np.uint8)
    every = np.append(context, np.full(len(other), context[3])), np.append(last, other), np.append(counts, 0 * other.astype(int))
    p = 10 ** context_tree.gram_log10(*every, top)
    assert math.isclose(p[every[0] == context[3]].sum(), 1, rel_tol=1e-9)
    docs = spark.createDataFrame([(i, "abracadabra " * 20) for i in range(20)] + [(50, "zqxjkvbw " * 20)], "doc_id bigint, text string")
    found = {r.doc_id: r for r in context_tree.score_texts(docs, F.col("doc_id") < 10).collect()}
    assert found[15].score > found[50].score / 5 and found[15].n_known == 21 and found[50].n_known == 1
    assert found[15].train_tokens == 210


def test_context_tree_learns_from_eight_bytes_back(spark):
    same, other = ["a.......a", "b.......b"], ["a.......b", "b.......a"]  # only the first byte tells the last
    docs = spark.createDataFrame(list(enumerate(same * 50 + same + other)), "doc_id bigint, text string")
    score = {r.doc_id: r.score for r in context_tree.score_texts(docs, F.col("doc_id") < 100).collect()}
    assert min(score[100], score[101]) > max(score[102], score[103]) + 1


def test_context_tree_over_blocks_equals_one_tree_and_stores_nothing(spark):
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(list("abé \n"), rng.integers(0, 80))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    stored = set(glob.glob(f"{shared_dir(spark)}/*"))
    found = {r.doc_id: r for r in context_tree.score_texts(docs, F.col("doc_id") % 3 > 0).collect()}
    assert set(glob.glob(f"{shared_dir(spark)}/*")) == stored

    size = [len(t.encode()) + 1 for t in texts]
    context, last = context_tree.text_grams([t.encode() for t in texts])
    order, starts = context_tree.distinct(context, last)
    counts = context_tree.sums(np.repeat(np.arange(60) % 3 > 0, size)[order].astype(int), starts)
    grams = context[order[starts]], last[order[starts]], counts
    nodes = pd.concat(context_tree.nodes_above(*(column[counts > 0] for column in grams)))
    top = context_tree.Top(*(nodes[c].to_numpy() for c in ("key", "zeros", "ones", "below")))
    each = np.empty(len(order))
    each[order] = context_tree.spread(context_tree.gram_log10(*grams, top), starts, len(order))
    assert np.allclose([found[i].score for i in range(60)], np.add.reduceat(each, np.cumsum(size) - size), rtol=1e-6)


def test_context_tree_on_odd_and_empty_tables(spark, odd_docs):
    for train in (F.lit(True), F.lit(False), F.lit(None).cast("boolean")):
        assert context_tree.score_texts(odd_docs, train).where("score < 0 and base_score <= 0").count() == 8
    assert context_tree.score_texts(odd_docs.limit(0), F.lit(True)).count() == 0
