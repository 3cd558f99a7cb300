"""Near-duplicate groups and repeated passages against brute force."""

import random

from metrosense.llm import near_dedup, repeats


def corpus(seed):
    """Made-up texts: originals, copies with some words changed, exact copies and shared passages."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choices("abcdefgh", k=4))
    texts, passage = [], " ".join(word() for _ in range(40))
    for _ in range(6):
        words = [word() for _ in range(60)]
        texts.append(" ".join(words))
        for _ in range(6):
            changed = [word() if rnd.random() < rnd.choice((0, 0.03, 0.06, 0.1)) else w for w in words]
            texts.append(" ".join(changed))
        texts.append(" ".join(words[:10]) + " " + passage + " " + " ".join(words[10:15]))
    return [*texts, None, "", "one", "one", "a" * 400, "ab" * 150 + "x" + "ab" * 120]


def groups(texts, size):
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = root[i], root[j]
                root = [min(x, y) if r in (x, y) else r for r in root]
    return root


def test_groups_equal_those_of_all_pairs(spark):
    texts = corpus(1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for size in (2, 5):
        found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, size=size).collect()}
        assert [found[i] for i in range(len(texts))] == groups(texts, size)


def test_copies_just_below_the_threshold_are_told_apart(spark):
    """Made-up copies of one text, most of which differ from each other by a little too much."""
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choices("abcdefgh", k=5))
    words = [word() for _ in range(150)]
    texts = []
    for i in range(150):
        changed = list(words)
        for at in rnd.sample(range(150), rnd.choice((7, 8, 9, 12))):
            changed[at] = word()
        texts.append(" ".join(changed))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, size=2).collect()}
    assert [found[i] for i in range(len(texts))] == groups(texts, 2)
    assert len(set(found.values())) > 1


def test_parity_bits_never_overstate_a_difference():
    import numpy as np

    rnd = np.random.default_rng(4)
    for size in (1, 50, 5_000):
        a, b = (np.unique(rnd.integers(0, 10_000, size).astype(np.uint64)) for _ in range(2))
        bits = sum(int(x).bit_count() for x in (near_dedup.parity_bits(a) ^ near_dedup.parity_bits(b)).view(np.uint64))
        assert bits <= len(np.setxor1d(a, b))


def test_signatures_within_the_distance_share_a_key():
    import numpy as np

    rnd = np.random.default_rng(3)
    same = [np.unique(rnd.integers(0, 2 ** 63, 100, dtype=np.int64).astype(np.uint64)) for _ in range(20)]
    keys = near_dedup.signature_keys([*same, *(s[5:] for s in same)])
    assert all(set(keys[i]) & set(keys[i + 20]) for i in range(20))
    assert not set(keys[0]) & set(keys[1])


def check_removed_bytes(spark, texts):
    """Compare with a plain search of every string."""
    seen, want = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - repeats.LENGTH + 1):
            part = data[i:i + repeats.LENGTH]
            if part in seen:
                gone[i:i + repeats.LENGTH] = b"\1" * repeats.LENGTH
            seen.add(part)
        want.append(bytes(b for b, g in zip(data, gone) if not g))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert [bytes(found[i].kept) for i in range(len(texts))] == want
    assert all(found[i].n_bytes - sum(s.end - s.start for s in found[i].spans) == len(w) for i, w in enumerate(want))


def test_removed_bytes_equal_those_of_a_plain_search(spark):
    check_removed_bytes(spark, corpus(2))


def test_a_passage_with_very_many_surroundings_is_removed_whole(spark):
    """Made-up texts that share one passage, cut at different places, so that
    one group holds more kinds than a batch sends."""
    rnd = random.Random(8)
    other = lambda n: "".join(rnd.choices("abcdefgh ", k=n))
    passage = other(300)
    cuts = [(rnd.randrange(100), rnd.randrange(200, 301)) for _ in range(12 * repeats.KINDS)]
    check_removed_bytes(spark, [other(rnd.randrange(150)) + passage[a:b] + other(rnd.randrange(150)) for a, b in cuts])


def test_odd_and_empty_tables(spark, odd_docs):
    assert near_dedup.near_duplicates(odd_docs).where("not kept").select("doc_id").collect() == [(5,)]
    assert near_dedup.near_duplicates(odd_docs.limit(0)).count() == 0
    assert repeats.remove_repeats(odd_docs).count() == 8
    assert repeats.remove_repeats(odd_docs.limit(0)).count() == 0
