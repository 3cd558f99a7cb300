import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from metrosense.llm.collocations import Words, cut_score, frequent_prefixes, mine_phrases


def plain_phrases(docs, max_words=5, min_count=100, top=2000):
    """The same phrases by counting every n-gram in dictionaries."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for i in range(len(words)):
                for k in range(1, min(max_words, len(words) - i) + 1):
                    counts[lang or "und"][tuple(words[i:i + k])] += 1
    rows = []
    for lang, f in counts.items():
        frequent = [p for p, a in f.items() if len(p) > 1 and a >= min_count]
        absorbed = {p[i:j] for p in frequent for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                    if j - i < len(p) and f[p] >= f[p[i:j]]}
        scored = []
        for p in frequent:
            if p not in absorbed:
                score, k = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        rows += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return rows


def test_equal_partitions_are_counts():
    rng = np.random.default_rng(3)
    words = rng.integers(0, 4, (400, 3))
    words[words[:, 0] == 0, 1] = 0
    words[words[:, 1] == 0, 2] = 0
    weight = rng.integers(1, 5, 400)
    want = Counter()
    for row, n in zip(words.tolist(), weight.tolist()):
        for depth in range(1, 4):
            if row[depth - 1]:
                want[tuple(row[:depth])] += n
    got = {tuple(words[row, :depth].tolist()): n for row, depth, n in frequent_prefixes(words, weight, 20)}
    assert got == {p: n for p, n in want.items() if n >= 20}


def test_phrases_equal_a_count_of_every_ngram(spark):
    rng = np.random.default_rng(4)
    words = np.array(["the", "The", "of", "New", "york", "new", "é", "漢字", "a.b", "end.", "\n", "x,", "\t", "city", "\u0085"])
    rows = []
    for i in range(300):
        text = " ".join(rng.choice(words, rng.integers(0, 60), p=rng.dirichlet(np.ones(len(words)))))
        rows.append((["en", "fr", None][i % 3], text + " once upon a time there was" * (i % 4 == 0)))
    rows += [("en", None), (None, ""), ("de", "too short")]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumns({"n": F.lit(1), "phrase": F.lit("x"), "a": F.lit(2)})
    for setting in ({"min_count": 20}, {"min_count": 5, "top": 10}, {"min_count": 8, "max_words": 3}):
        got = [tuple(r) for r in mine_phrases(docs.repartition(3), **setting).collect()]
        assert sorted(got) == sorted(plain_phrases(rows, **setting)) and got


def test_odd_tables(spark, odd_docs):
    assert mine_phrases(odd_docs.where("false")).count() == 0
    assert [tuple(r) for r in mine_phrases(odd_docs.where("length(text) > 1000")).collect()] == [
        (r[0], *r[1:]) for r in plain_phrases([tuple(r) for r in odd_docs.where("length(text) > 1000").select("lang", "text").collect()])]


def test_scores_stay_exact_beyond_64_bits(spark):
    big = spark.sql("select 3000000000000000l as a, 8000000000000000l as n, 5000000000000000l as l, 7000000000000000l as r")
    assert big.select(cut_score()).first()[0] == 1000 * 3 * 8 // (5 * 7)


def test_only_different_words_stay_in_memory():
    texts = ["Several repeated words, of some length each, without end. " * 100] * 200
    tracemalloc.start()
    words = Words(texts, pd.Series(["en"] * len(texts)))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(words.spelled) == 9 and len(words.code) == 200 * (12 * 100 + 1)
    assert most < 60 * len(words.code)  # a string for every place alone takes over 40 bytes and 8 for its reference
