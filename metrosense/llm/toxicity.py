"""Toxicity: a factorization machine over hashed terms. Beside a weight per
term it learns a short vector per term, whose inner products score pairs of
terms, so that an insult counts for more next to the mention of a group than
either does alone.

The machine is fitted on a sample of at most ``sample_rows`` labelled
documents, chosen by a hash of their id; scoring covers every document."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from metrosense.llm.quality import labelled_sample

SAMPLE_ROWS = 20_000
BUCKETS = 2 ** 20
TERM = re.compile(r"\w+")
#: Words seen so far keep their bucket in a task's memory; beyond this many the memory starts anew.
REMEMBERED = 500_000
#: Standard errors at which a term's difference between the classes counts in full.
CERTAIN = 5


def term_bucket(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "surrogatepass")) % BUCKETS


class Terms(dict):
    """Word to bucket, computed once per word."""
    def __missing__(self, word: str) -> int:
        self[word] = bucket = term_bucket(word)
        return bucket


def hashed_terms(text: str | None, buckets: Terms) -> list[int]:
    """The distinct buckets of a text's words, in order."""
    if len(buckets) > REMEMBERED:
        buckets.clear()
    return sorted({buckets[w] for w in set(TERM.findall(text.lower()))}) if text else []


@dataclass
class Machine:
    base: float
    buckets: np.ndarray  # sorted buckets that the model knows; any other has no effect
    weight: np.ndarray   # one per bucket
    factors: np.ndarray  # buckets x rank

    def margin(self, places: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
        """places: of known buckets; rows: the document of each; n: documents."""
        linear = np.bincount(rows, self.weight[places], n)
        pairs = np.zeros(n)
        for v in self.factors.T:
            pairs += np.bincount(rows, v[places], n) ** 2 - np.bincount(rows, v[places] ** 2, n)
        return self.base + linear + pairs / 2


def summed(values: np.ndarray, at: np.ndarray, groups: np.ndarray, n: int) -> np.ndarray:
    """For each of n groups the sum of the rows of ``values`` that it holds;
    ``groups`` is in order. One column at a time, so that memory stays small."""
    total, starts = np.zeros((n, values.shape[1])), np.flatnonzero(np.diff(groups, prepend=-1))
    if len(groups):
        for i, column in enumerate(np.ascontiguousarray(values.T)):
            total[groups[starts], i] = np.add.reduceat(column[at], starts)
    return total


class Sparse:
    """Documents' known terms, in order of documents and in order of terms."""

    def __init__(self, places: np.ndarray, rows: np.ndarray, n: int):
        order = np.argsort(places, kind="stable")
        self.n, self.by_row, self.by_term = n, (places, rows), (rows[order], places[order])

    def per_row(self, values: np.ndarray) -> np.ndarray:
        """The sums of each document's terms' values."""
        return summed(values, *self.by_row, self.n)

    def per_term(self, values: np.ndarray, size: int) -> np.ndarray:
        """The sums of each term's documents' values."""
        return summed(values, *self.by_term, size)


def evidence(terms: Sparse, y: np.ndarray, size: int) -> np.ndarray:
    """How far each term may be moved, 0 to 1: the square of the difference of its
    share of positive documents from that of all, at ``CERTAIN`` standard errors 1."""
    (count, positive), mean = terms.per_term(np.column_stack([np.ones(terms.n), y]), size).T, y.mean()
    spread = np.sqrt(np.maximum(count * mean * (1 - mean) * (1 - count / (terms.n + 1)), 1e-9))
    return np.minimum(1, (np.abs(positive - count * mean) / spread / CERTAIN) ** 2)


def fit_machine(terms: list[np.ndarray], y: np.ndarray, rank: int = 4, steps: int = 100, rate: float = 0.1,
                penalty: float = 1e-4, least_docs: int = 5, patience: int = 20, seed: int = 7) -> Machine:
    """Fit on distinct buckets per document with Adam on the logistic loss,
    each class weighing the same. The machine knows every bucket that is in
    ``least_docs`` documents or more. Most of these differ between the classes by
    chance, so each is scaled by its ``evidence``. Every fifth document of a class
    is not fitted but tells when to stop: ``patience`` steps after its loss was
    least. With one class or none the result is a constant."""
    y = np.asarray(y, float)
    positive = (y.sum() + 0.5) / (len(y) + 1)
    every = np.concatenate(terms) if terms else np.zeros(0, np.int32)
    rows = np.repeat(np.arange(len(terms), dtype=np.int32), [len(t) for t in terms])
    known = np.flatnonzero(np.bincount(every, minlength=BUCKETS) >= least_docs)
    if min(y.sum(), len(y) - y.sum()) < 1 or not len(known):
        return Machine(float(np.log(positive / (1 - positive))), known[:0], np.zeros(0), np.zeros((0, rank)))
    places = np.minimum(np.searchsorted(known, every), len(known) - 1).astype(np.int32)
    kept = known[places] == every
    rows, places, size = rows[kept], places[kept], len(known)
    rank_in_class = np.where(y > 0, np.cumsum(y > 0), np.cumsum(y == 0))
    checked = rank_in_class % 5 == 0
    if not (checked & (y > 0)).any() or not (checked & (y == 0)).any():
        checked[:] = False  # too few to set any aside

    def part(own: np.ndarray) -> tuple[Sparse, np.ndarray, np.ndarray]:
        label, inside = y[own], own[rows]
        share = np.where(label > 0, 0.5 / max(label.sum(), 1), 0.5 / max((label == 0).sum(), 1))
        return Sparse(places[inside], (np.cumsum(own, dtype=np.int32) - 1)[rows[inside]], int(own.sum())), label, share

    fitted, label, share = part(~checked)
    aside, aside_label, aside_share = part(checked) if checked.any() else (fitted, label, share)
    scale = evidence(fitted, label, size)[:, None]
    table = np.random.default_rng(seed).normal(0, 0.02, (size, 1 + rank))  # weight, then factors
    table[:, 0] = 0
    values = np.concatenate([[0.0], table.ravel()])
    first, second = np.zeros_like(values), np.zeros_like(values)
    best, least, since = values, np.inf, 0

    def margin(documents: Sparse, base: float, scaled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        total = documents.per_row(np.column_stack([scaled, (scaled[:, 1:] ** 2).sum(1)]))
        return np.clip(base + total[:, 0] + ((total[:, 1:-1] ** 2).sum(1) - total[:, -1]) / 2, -30, 30), total[:, 1:-1]

    for step in range(1, steps + 1):
        table = values[1:].reshape(size, 1 + rank)
        scaled = table * scale
        score, total = margin(fitted, values[0], scaled)
        error = share * (1 / (1 + np.exp(-score)) - label)
        slope = fitted.per_term(np.column_stack([error, error[:, None] * total]), size)
        slope[:, 1:] -= scaled[:, 1:] * slope[:, :1]
        slope = np.concatenate([[error.sum()], (slope * scale + penalty * table).ravel()])
        first += 0.1 * (slope - first)
        second += 0.01 * (slope ** 2 - second)
        values = values - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        score, _ = margin(aside, values[0], values[1:].reshape(size, 1 + rank) * scale)
        loss = (aside_share * np.logaddexp(0, np.where(aside_label > 0, -score, score))).sum()
        best, least, since = (values, loss, 0) if loss < least else (best, least, since + 1)
        if since == patience:
            break
    table = best[1:].reshape(size, 1 + rank) * scale
    return Machine(float(best[0]), known, table[:, 0], table[:, 1:])


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample_rows: int = SAMPLE_ROWS,
                 id_col: str = "doc_id", text_col: str = "text") -> Machine:
    """Fit on documents whose id has a 0/1 label (repeated labels: the larger).
    Terms are hashed in Spark tasks; only bucket numbers reach the driver."""
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets = Terms()
        for pdf in batches:
            yield pd.DataFrame({"x": [hashed_terms(t, buckets) for t in pdf["text"]], "y": pdf["y"]})

    sample = labelled_sample(docs, labels, label, sample_rows, id_col, text_col)
    got = sample.mapInPandas(describe, "x array<int>, y int").toPandas()
    order = sorted(range(len(got)), key=lambda i: (got["y"].iat[i], bytes(np.asarray(got["x"].iat[i], np.int32))))
    return fit_machine([np.asarray(got["x"].iat[i], np.int32) for i in order], got["y"].to_numpy(float)[order])


def score_toxicity(docs: DataFrame, model: Machine, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """The same rows and columns plus ``score_col``: the probability, 0 to 1,
    that a document is toxic. A text without known terms, null and empty ones
    included, gets the model's base score; a column of that name is replaced."""
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        buckets = Terms()
        place = np.full(BUCKETS, -1, np.int32)
        place[model.buckets] = np.arange(len(model.buckets))
        for texts in batches:
            found = [np.asarray(hashed_terms(t if isinstance(t, str) else None, buckets), np.int64) for t in texts]
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            places = place[np.concatenate(found)] if found else np.zeros(0, np.int32)
            kept = places >= 0
            margin = model.margin(places[kept], rows[kept], len(found))
            yield pd.Series(1 / (1 + np.exp(-np.clip(margin, -500, 500))))

    return docs.withColumn(score_col, F.pandas_udf(score, "double")(F.col(text_col)))
