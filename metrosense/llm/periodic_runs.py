"""Find the periodic runs of every text and drop the repetitions.

A run is a stretch of words with period q (words q apart are equal) that is at
least two periods long and that no neighbouring word extends. Stuttering
pages, generated loops and repeated menus show up as runs.

By the runs theorem each run holds a Lyndon word of length q, its root, that is the
longest Lyndon word from its place, in an order of the words or in the reverse of it.
The grouping phase of Baier's suffix sorter yields the longest Lyndon words under an
order directly, and common extensions to both sides turn each into its run.

Both halves of a run repeat words at a distance, so only stretches whose n-grams
occur twice in their text are sorted. They are found by hashes; a chance match
makes a stretch longer than need be, no more."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from metrosense.llm.texts import chunks

MIN_WORDS = 12
MIX = np.uint64(0x9E3779B97F4A7C15)


def lyndon_lengths(codes: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word from each place of ``codes``, whose
    order is that of the numbers. 0 separates texts, begins the array and has length 0.

    Places are grouped by their first word. From the highest group down, each
    chain of its members joins the place before it, which moves to a new group just
    above its old one, the higher the longer the chain. What a place has joined
    when its group's turn comes is its longest Lyndon word."""
    values, group = np.unique(codes, return_inverse=True)
    order = np.argsort(group, kind="stable")
    members = [part.tolist() for part in np.split(order, np.cumsum(np.bincount(group))[:-1])]
    members.append([])  # a bound above the highest group
    group = group.tolist()
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    before, after = list(range(-1, len(group))), list(range(1, len(group) + 1))
    lengths = [0] * len(group)

    top = len(values) - 1
    while top > 0:
        chains: dict[int, list[int]] = {}
        place, count = -1, 0
        for i in members[top]:
            if group[i] != top:
                continue  # it has moved up since
            if before[i] == place:  # the one before it in its chain has just joined the place
                count += 1
            else:
                if count:
                    chains.setdefault(count, []).append(place)
                place, count = before[i], 1
            end = after[i]
            lengths[i] = end - i
            after[place], before[end] = end, place
        if count:
            chains.setdefault(count, []).append(place)
        members[top] = []
        for count in sorted(chains, reverse=True):
            moved: dict[int, int] = {}
            for place in chains[count]:
                old = group[place]
                if not old:
                    continue
                new = moved.get(old)
                if new is None:
                    new = moved[old] = len(members)
                    members.append([])
                    below.append(old)
                    above.append(above[old])
                    below[above[old]] = new
                    above[old] = new
                members[new].append(place)
                group[place] = new
        top = below[top]
    return np.array(lengths, np.int64)


class CommonExtensions:
    """How far two places of an array agree to the right and to the left, from
    ranks of all blocks of 1, 2, 4, ... numbers."""

    def __init__(self, codes: np.ndarray):
        self.ranks = [np.unique(codes, return_inverse=True)[1].astype(np.int64)]
        size = 1
        while len(codes) > 2 * size and self.ranks[-1].max() + 1 < len(self.ranks[-1]):
            rank = self.ranks[-1]
            self.ranks.append(np.unique(rank[:-size] * len(codes) + rank[size:], return_inverse=True)[1])
            size *= 2

    def right(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = a.copy(), b.copy()
        start = a.copy()
        for level in range(len(self.ranks) - 1, -1, -1):
            rank = self.ranks[level]
            fits = np.flatnonzero((a < len(rank)) & (b < len(rank)))
            fits = fits[rank[a[fits]] == rank[b[fits]]]
            a[fits] += 1 << level
            b[fits] += 1 << level
        return a - start

    def left(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Agreement of the numbers before both places."""
        a, b = a.copy(), b.copy()
        start = a.copy()
        for level in range(len(self.ranks) - 1, -1, -1):
            rank, size = self.ranks[level], 1 << level
            fits = np.flatnonzero((a >= size) & (b >= size))
            fits = fits[rank[a[fits] - size] == rank[b[fits] - size]]
            a[fits] -= size
            b[fits] -= size
        return start - a


def repeating_places(codes: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """True for words inside an n-gram of ``size`` words that its text holds twice."""
    covered = np.zeros(len(codes) + 1, np.int64)
    windows = len(codes) - size + 1
    if windows > 1:
        mixed = text[:windows].astype(np.uint64)
        for k in range(size):
            mixed = (mixed ^ codes[k:k + windows].astype(np.uint64)) * MIX
            mixed ^= mixed >> np.uint64(29)
        whole = np.flatnonzero(text[:windows] == text[size - 1:])
        order = whole[np.argsort(mixed[whole], kind="stable")]
        same = np.flatnonzero(mixed[order[1:]] == mixed[order[:-1]])
        twice = order[np.union1d(same, same + 1)]
        covered[twice] += 1
        np.subtract.at(covered, twice + size, 1)
    return np.cumsum(covered[:-1]) > 0


def find_runs(codes: np.ndarray, text: np.ndarray, min_words: int) -> np.ndarray:
    """Rows (start, end, period) of the runs of ``min_words`` words or more, in
    order of start and period. codes: all texts' words as numbers from 0; text: whose word each is."""
    places = np.flatnonzero(repeating_places(codes, text, (max(min_words, 2) + 1) // 2))
    if not len(places):
        return np.empty((0, 3), np.int64)
    # the stretches one after another, each between separators
    breaks = np.flatnonzero((np.diff(places) > 1) | (np.diff(text[places]) != 0)) + 1
    at = np.arange(len(places)) + 1 + np.searchsorted(breaks, np.arange(len(places)), "right")
    apart = np.zeros(at[-1] + 2, np.int64)
    apart[at] = codes[places] + 1
    origin = np.zeros(len(apart), np.int64)
    origin[at] = places
    gaps = np.flatnonzero(apart == 0)
    distinct = apart.copy()
    distinct[gaps] = -1 - np.arange(len(gaps))
    extensions = CommonExtensions(distinct)

    runs = []
    for ordered in (apart, np.where(apart > 0, apart.max() + 1 - apart, 0)):
        period = lyndon_lengths(ordered)
        start = np.flatnonzero(period)
        period = period[start]
        end = start + period + extensions.right(start, start + period)
        start = start - extensions.left(start, start + period)
        long = end - start >= np.maximum(min_words, 2 * period)
        runs.append(np.stack([origin[start[long]], origin[start[long]] + (end - start)[long], period[long]], axis=1))
    runs = np.unique(np.concatenate(runs), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``runs`` (start, length and
    period in words, by start, then period) and ``collapsed``, the text with only the
    first period of each run, its words joined by one space.

    Words are separated by ASCII white space and compared as they are. A null,
    empty or blank text has no words, no runs and an empty collapsed text. Rows
    that share an id are documents of their own; other columns are not carried."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for rows, texts in chunks(pdf):
                split = [t.encode("utf-8", "surrogatepass").split() if t else [] for t in texts]
                ends = np.cumsum([len(words) for words in split])
                every = np.empty(ends[-1], object)
                every[:] = [word for words in split for word in words]
                text = np.repeat(np.arange(len(split)), np.diff(ends, prepend=0))
                runs = find_runs(pd.factorize(every)[0].astype(np.int64), text, min_words)

                dropped = np.zeros(len(every) + 1, np.int64)
                np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
                np.subtract.at(dropped, runs[:, 1], 1)
                kept = np.cumsum(dropped[:-1]) == 0
                first = np.searchsorted(runs[:, 0], ends - [len(words) for words in split])
                found, collapsed = [], []
                for i, words in enumerate(split):
                    base = ends[i] - len(words)
                    mine = runs[first[i]:first[i + 1] if i + 1 < len(split) else len(runs)].tolist()
                    found.append([{"start": s - base, "length": e - s, "period": q} for s, e, q in mine])
                    left = every[base:ends[i]][kept[base:ends[i]]] if mine else words
                    collapsed.append(b" ".join(left).decode("utf-8", "surrogatepass"))
                yield pd.DataFrame({"id": rows["id"], "n_words": [len(words) for words in split], "runs": found,
                                    "collapsed": collapsed})

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        scan, f"id {kind}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    return found.withColumnRenamed("id", id_col)


def run_digest(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """From the output of :func:`periodic_runs`: the number of runs, the longest
    one (the first of several; nulls if there is none) and hashes of all runs and of
    the collapsed text."""
    longest = F.get(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period")))), F.lit(0))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("longest", longest).select(
        id_col, F.size("runs").cast("bigint").alias("n_runs"), F.col("longest.start").alias("start"),
        (-F.col("longest.shorter")).alias("length"), F.col("longest.period").alias("period"),
        F.expr("-1000 * longest.shorter div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))
