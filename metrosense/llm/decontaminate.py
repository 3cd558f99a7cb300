"""Benchmark decontamination: one Aho-Corasick automaton over the word windows
of all benchmark items, run once over each document's words, with hits mapped
back to places in the original text.

Words are runs of digits, letters a-z and characters beyond ASCII after
lower-casing A-Z. An item's windows are its runs of 13 words; a shorter item is
one window. The automaton reads words, not characters: its alphabet is the
benchmark's own vocabulary, so its size follows the benchmark alone."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from metrosense.llm.texts import ascii_lower

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WINDOW = 13
#: An automaton holds items of at most this many characters together (about
#: 300 MB in a task); a larger benchmark is searched by several, one after the other.
SHARD_CHARS = 4_000_000

FOUND = ("text string, n_words bigint, n_hit bigint, items array<string>, "
         "hits array<struct<first: bigint, last: bigint>>")


def item_shards(benchmark: DataFrame, id_col: str, text_col: str, limit: int) -> Iterator[list[tuple[str, str]]]:
    """The items in lists of at most ``limit`` characters, one list at a time."""
    shard, size = [], 0
    rows = benchmark.select(F.col(id_col).cast("string"), F.col(text_col)).where(F.col(text_col).isNotNull()).distinct()
    for item, text in rows.toLocalIterator():
        if shard and size + len(text) > limit:
            yield shard
            shard, size = [], 0
        shard.append((item, text))
        size += len(text)
    yield shard


def window_automaton(items: list[tuple[str, str]], window: int):
    """The vocabulary (word to number from 1) and the automaton over windows,
    each with its length and the items that hold it."""
    vocabulary: dict[str, int] = {}
    owners: dict[tuple, set] = {}
    for item, text in items:
        words = tuple(vocabulary.setdefault(w, len(vocabulary) + 1) for w in WORD.findall(ascii_lower(text)))
        for i in range(max(1, len(words) - window + 1) if words else 0):
            owners.setdefault(words[i:i + window], set()).add(item)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for key, names in owners.items():
        automaton.add_word(key, (len(key), tuple(names)))
    if owners:
        automaton.make_automaton()
    return vocabulary, automaton if owners else None


def merge_runs(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted, disjoint runs (last inclusive) that cover the same words."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                       shard_chars: int = SHARD_CHARS) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_hit`` (words inside an
    occurring window), ``items`` (items with an occurring window, sorted as
    text) and ``spans`` (start and end of each hit run in the original text).
    Null or empty texts have no words and no hits; items without words match
    nothing; items with a null id count as hits but aren't listed."""
    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shards = list(item_shards(benchmark, item_col, item_text_col, shard_chars))
    for number, items in enumerate(shards):
        def scan(batches: Iterator[pd.DataFrame], items=items, first_pass=number == 0,
                 last_pass=number == len(shards) - 1) -> Iterator[pd.DataFrame]:
            vocabulary, automaton = window_automaton(items, window)
            known = vocabulary.get
            for pdf in batches:
                out = []
                for i, text in enumerate(pdf["text"]):
                    words = WORD.findall(ascii_lower(text)) if isinstance(text, str) else []
                    names = set() if first_pass else set(pdf["items"].iat[i])
                    runs = [] if first_pass else [(r["first"], r["last"]) for r in pdf["hits"].iat[i]]
                    if words and automaton:
                        for end, (size, owners) in automaton.iter(tuple([known(w, 0) for w in words])):
                            runs.append((end - size + 1, end))
                            names.update(o for o in owners if o is not None)
                    runs = merge_runs(runs)
                    n_hit = sum(b - a + 1 for a, b in runs)
                    if last_pass and runs:
                        places = [m.span() for m in WORD.finditer(ascii_lower(text))]
                        runs = [(places[a][0], places[b][1]) for a, b in runs]
                    out.append((len(words), n_hit, sorted(names), [{"first": a, "last": b} for a, b in runs]))
                n_words, n_hit, names, runs = map(list, zip(*out)) if out else ([], [], [], [])
                yield pd.DataFrame({"id": pdf["id"], "text": None if last_pass else pdf["text"], "n_words": n_words,
                                    "n_hit": n_hit, "items": names, "hits": runs})

        found = found.mapInPandas(scan, f"id {kind}, {FOUND}")
    return found.select(F.col("id").alias(id_col), "n_words", "n_hit", "items", F.transform(
        "hits", lambda h: F.struct(h["first"].alias("start"), h["last"].alias("end"))).alias("spans"))


def contaminated():
    """The decision: some words are hit, and they are at least a twentieth of all."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
