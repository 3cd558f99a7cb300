import numpy as np

from metrosense.llm.periodic_runs import find_runs, lyndon_lengths, periodic_runs, run_digest


def plain_runs(words, min_words):
    """(start, end, period) of every run, by trying each period from the smallest."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start and i + q - start >= max(min_words, 2 * q):
                found.setdefault((start, i + q), q)
            i += i == start
    return sorted(([s, e, q] for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def test_lyndon_lengths_reach_to_the_next_smaller_suffix():
    rng = np.random.default_rng(5)
    for _ in range(500):
        codes = np.r_[0, rng.integers(1, rng.integers(2, 6), rng.integers(1, 25)), 0, rng.integers(1, 3, 6), 0].tolist()
        ends = [next((j for j in range(i + 1, len(codes)) if codes[j] == 0 or codes[j:] < codes[i:]), i) for i in range(len(codes))]
        assert lyndon_lengths(np.array(codes)).tolist() == [e - i if c else 0 for i, (c, e) in enumerate(zip(codes, ends))]


def test_runs_equal_a_search_of_every_period():
    rng = np.random.default_rng(6)
    for _ in range(500):
        texts = [rng.integers(0, rng.integers(1, 4), rng.integers(0, 40)).tolist() for _ in range(3)]
        min_words = int(rng.integers(1, 13))
        text = np.repeat(np.arange(3), [len(t) for t in texts])
        want, base = [], 0
        for words in texts:
            want += [[s + base, e + base, q] for s, e, q in plain_runs(words, min_words)]
            base += len(words)
        assert find_runs(np.array(sum(texts, []), np.int64), text, min_words).tolist() == want


def test_repetitions_collapse_and_odd_texts_stay(spark, odd_docs):
    extra = spark.createDataFrame([(100, "say\tit  again " * 5 + "stop"), (100, "say\tit  again " * 5 + "stop"), (None, "a b")],
                                  "doc_id bigint, text string")
    rows = periodic_runs(odd_docs.select("doc_id", "text", "id").unionByName(extra, allowMissingColumns=True)).collect()
    by_id = {r["doc_id"]: r for r in rows}
    assert len(rows) == odd_docs.count() + 3
    assert [by_id[i]["collapsed"] for i in range(4)] == ["", "", "", "word"]
    assert by_id[7]["collapsed"] == "long" and [tuple(r) for r in by_id[7]["runs"]] == [(0, 30_000, 1)]
    assert by_id[100]["collapsed"] == "say it again stop" and [tuple(r) for r in by_id[100]["runs"]] == [(0, 15, 3)]
    assert by_id[None]["collapsed"] == "a b"


def test_the_digest_names_the_longest_run(spark):
    words = "a b " * 8 + "x " * 16 + "y"
    found = periodic_runs(spark.createDataFrame([(1, words), (2, None)], "doc_id int, text string"))
    first, second = run_digest(found).orderBy("doc_id").collect()
    assert tuple(first)[:6] == (1, 2, 0, 16, 2, 8000)
    assert tuple(second)[:6] == (2, 0, None, None, None, None) and second["runs_sha256"] == second["collapsed_sha256"]
    assert periodic_runs(found.selectExpr("doc_id", "collapsed as text").where("doc_id = 9")).count() == 0
