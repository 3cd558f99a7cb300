"""Mine collocations: phrases whose words occur together far more often than
their parts would by chance.

Every place of a text begins a suffix of up to ``max_words`` words. Suffixes are
routed by language and leading words, so that one task holds all that begin alike,
and sorted there by a three-way quicksort over words: each step splits the suffixes
by one word into lower, equal and higher ones. Those equal so far share a phrase, and
their number is its count. Parts with too few suffixes are abandoned unsorted.

Two things keep the routed suffixes few. A first scan counts words and pairs by
hash; a suffix ends before a pair that is too rare, since no frequent phrase holds one.
What is known of them is a bit map of fixed size, where a chance hit costs work but
changes no result. And equal suffixes are added up before they are routed."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from metrosense.session import materialize

MAX_WORDS, MIN_COUNT, TOP = 5, 100, 2000
#: Characters scanned at a time, and suffixes sorted together, on average.
SCAN_CHARS, GROUP_SUFFIXES = 6_000_000, 500_000
#: Size of the map of frequent words and pairs: 2**27 bits are 16 MB.
MAP_BITS = 27
BREAK = b"\xff"  # no UTF-8 text holds this byte
BREAKS = bytes.maketrans(b".,;:!?\n\v\f\r", BREAK * 10)
MIX = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words of some texts, in lower case, with breaks at punctuation and
    between texts: each word's ``code`` (-1: a break), its place in ``spelled``, the texts' ``group`` of
    each place, and 64-bit hashes of the word and of the pair that it begins, with their group.

    Words become numbers text by text, so that only different ones stay in memory as strings."""

    def __init__(self, texts: list, groups: pd.Series):
        known: defaultdict[bytes, int] = defaultdict()
        known.default_factory = known.__len__  # a new word gets the next number
        known[BREAK]
        parts = []
        for t in texts:
            part = t.encode("utf-8", "surrogatepass").lower().translate(BREAKS).replace(BREAK, b" \xff ").split() if t else []
            part.append(BREAK)
            parts.append(np.fromiter(map(known.__getitem__, part), np.int32, len(part)))
        code, every = np.concatenate(parts), list(known)
        self.code, self.spelled = code - 1, every[1:]
        names, self.groups = pd.factorize(groups)
        self.group = np.repeat(names, [len(part) for part in parts])
        salted = pd.util.hash_array(np.array(every, object))[code] ^ pd.util.hash_array(np.asarray(self.groups, object))[self.group]
        self.word_hash = salted * MIX
        self.pair_hash = (self.word_hash ^ (self.word_hash >> np.uint64(31))) * MIX + np.roll(self.word_hash, -1)
        self.is_word = self.code >= 0
        self.is_pair = self.is_word & np.roll(self.is_word, -1)  # the last place is a break


def scanned(docs: DataFrame, scan, schema: str) -> DataFrame:
    """The rows of ``scan`` for all words, of about SCAN_CHARS bytes of text at a time;
    only their texts become Python strings."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            bounds = [0, *(np.flatnonzero(np.diff(ends // SCAN_CHARS)) + 1).tolist(), len(ends)]
            for start, end in zip(bounds, bounds[1:]):
                if end > start:
                    rows = batch.slice(start, end - start)
                    found = scan(Words(rows["text"].to_pylist(), rows["lang"].to_pandas()))
                    yield pa.RecordBatch.from_pandas(found, kinds, preserve_index=False)

    kinds = pa.schema([(name, {"string": pa.string(), "bigint": pa.int64()}[kind]) for name, kind in map(str.split, schema.split(", "))])
    return docs.mapInArrow(run, schema)


def frequent_map(docs: DataFrame, min_count: int) -> np.ndarray:
    """Bits of the hashes of all words and pairs that occur ``min_count`` times or more."""
    def count(words: Words) -> pd.DataFrame:
        found, times = np.unique(np.r_[words.word_hash[words.is_word], words.pair_hash[words.is_pair]], return_counts=True)
        return pd.DataFrame({"hash": found.view(np.int64), "n": times})

    bit = F.shiftrightunsigned("hash", 64 - MAP_BITS)
    bits = (scanned(docs, count, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
            .groupBy(F.shiftright(bit, 5).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast({(1 << 5) - 1} & "
                     f"shiftrightunsigned(hash, {64 - MAP_BITS}) as int))")).alias("bits")).toPandas())
    found = np.zeros(1 << MAP_BITS - 5, np.uint32)
    found[bits["word"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64).astype(np.uint32)
    return found


def frequent_suffixes(docs: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """lang, phrase and its number ``n``: from every place the longest phrase
    without a rare word or pair. The empty phrase stands for all words."""
    known = docs.sparkSession.sparkContext.broadcast(frequent_map(docs, min_count))

    def cut(words: Words) -> pd.DataFrame:
        def frequent(hashes: np.ndarray) -> np.ndarray:
            bit = hashes >> np.uint64(64 - MAP_BITS)
            return (known.value[bit >> np.uint64(5)] >> (bit & np.uint64(31)).astype(np.uint32) & 1).astype(bool)

        linked = words.is_pair & frequent(words.pair_hash)
        size = (words.is_word & frequent(words.word_hash)).astype(np.int64)
        for k in range(1, max_words):
            size += (size == k) & np.roll(linked, 1 - k)
        starts = np.flatnonzero(size)
        size = size[starts]
        key = words.group[starts]
        for k in range(max_words):  # number the different suffixes, word by word
            longer = np.flatnonzero(size > k)
            step = np.zeros(len(starts), np.int64)
            step[longer] = words.code[starts[longer] + k] + 1
            key = pd.factorize(key * (len(words.code) + 1) + step)[0]
        first = np.unique(key, return_index=True)[1]
        texts = [b" ".join([words.spelled[c] for c in words.code[s:s + n].tolist()]).decode("utf-8", "surrogatepass")
                 for s, n in zip(starts[first].tolist(), size[first].tolist())]
        total = np.bincount(words.group[words.is_word], minlength=len(words.groups))
        return pd.DataFrame({"lang": np.r_[np.asarray(words.groups, object)[words.group[starts[first]]], np.asarray(words.groups, object)],
                             "phrase": texts + [""] * len(total), "n": np.r_[np.bincount(key), total]})

    return scanned(docs, cut, "lang string, phrase string, n bigint").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_prefixes(words: np.ndarray, weight: np.ndarray, min_count: int) -> list[tuple[int, int, int]]:
    """(row, depth, count) for every prefix of ``depth`` columns that rows of
    ``min_count`` weight or more share; row is one of them. words: a row of codes per suffix, 0 after its end."""
    found, parts = [], [(np.arange(len(words)), 0)]
    while parts:
        rows, depth = parts.pop()
        if weight[rows].sum() < min_count:
            continue  # abandoned: none of its phrases is frequent
        column = words[rows, depth]
        pivot = np.partition(column, len(column) // 2)[len(column) // 2]
        parts += [(rows[column < pivot], depth), (rows[column > pivot], depth)]
        rows = rows[column == pivot]
        count = int(weight[rows].sum())
        if pivot and count >= min_count:
            found.append((int(rows[0]), depth + 1, count))
            if depth + 1 < words.shape[1]:
                parts.append((rows, depth + 1))
    return found


def phrase_counts(suffixes: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """lang, phrase, its ``size`` in words and count ``f``, of all phrases that
    occur ``min_count`` times or more; ``suffixes`` as from :func:`frequent_suffixes`.

    Single words are counted by aggregation, as one of them may begin a large share of all suffixes."""
    def sort(pdf: pd.DataFrame) -> pd.DataFrame:
        split = [[lang, *phrase.split(" ")] for lang, phrase in zip(pdf["lang"], pdf["phrase"])]
        size = np.array([len(words) for words in split])
        codes = np.zeros((len(split), max_words + 1), np.int64)
        codes[np.arange(max_words + 1) < size[:, None]] = pd.factorize(np.array([w for words in split for w in words], object))[0] + 1
        found = [(split[row][0], " ".join(split[row][1:depth]), depth - 1, count)
                 for row, depth, count in frequent_prefixes(codes, pdf["n"].to_numpy(), min_count) if depth > 2]
        return pd.DataFrame(found, columns=["lang", "phrase", "size", "f"])

    schema = "lang string, phrase string, size int, f bigint"
    leading = lambda k: F.substring_index("phrase", " ", k)
    groups = -(-max(1, suffixes.count()) // GROUP_SUFFIXES)
    longer = suffixes.where(F.contains("phrase", F.lit(" "))).groupBy(
        F.pmod(F.xxhash64("lang", leading(2)), F.lit(groups)).alias("route")).applyInPandas(sort, schema)
    single = (suffixes.where("phrase <> ''").groupBy("lang", leading(1).alias("phrase")).agg(F.sum("n").alias("f"))
              .where(F.col("f") >= min_count).select("lang", "phrase", F.lit(1).alias("size"), "f"))
    return longer.unionByName(single)


def cut_score() -> Column:
    """How many thousandths of the count expected by chance a phrase reaches, exact beyond 64 bits."""
    a, n, l, r = (F.col(name).cast("decimal(19,0)") for name in ("a", "n", "l", "r"))
    return F.call_function("div", 1000 * a * n, l * r)


def mine_phrases(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, top: int = TOP,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: lang, rank (from 1), phrase, its
    count ``a``, the counts ``l`` and ``r`` of its two parts, the language's words ``n`` and
    ``score``, 1000 * a * n / (l * r) rounded down, at the cut where that is lowest (the first of several).

    Phrases have 2 to ``max_words`` words in lower case (A-Z only), occur at least ``min_count``
    times and don't cross punctuation or line ends. One that always occurs within the same
    longer phrase is left out. A null language counts as ``und``; null and empty texts have
    no words, and repeated rows count each time."""
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    suffixes = materialize(frequent_suffixes(texts, max_words, min_count))
    counts = materialize(phrase_counts(suffixes, max_words, min_count))
    phrases = counts.where("size > 1").withColumnRenamed("f", "a")

    inner = F.expr("explode(array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size)))")
    absorbed = phrases.where("size > 2").select("lang", inner.alias("phrase"), "a").distinct()
    free = phrases.join(absorbed, ["lang", "phrase", "a"], "left_anti")

    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    cuts = (free.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("rest", F.expr("substring_index(phrase, ' ', k - size)"))
            .join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
            .join(suffixes.where("phrase = ''").select("lang", "n"), "lang"))
    best = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(cut_score().alias("score"), "k", "a", "l", "r", "n")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.select("lang", "phrase", "cut.*").withColumn("rank", F.row_number().over(order).cast("bigint"))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
