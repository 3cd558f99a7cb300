"""Quality classifier: histogram gradient-boosted trees over statistics of each
document's text, flattened into arrays that numpy walks for many rows at once.

The statistics describe form, not content: sizes, shares of kinds of
characters, word shape, repeated words and lines. Trees are fitted on a sample
of at most ``sample_rows`` labelled documents, chosen by a hash of their id;
scoring covers every document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from metrosense.llm.texts import chunks, utf8_bytes

SAMPLE_ROWS = 40_000

#: Kinds of bytes whose share of the text is a statistic.
BYTE_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789",
    "space": b" \t\r", "line": b"\n", "stop": b".,;:?'\"()-", "mark": b"!", "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "other": bytes(range(128, 256)),
}
FEATURES = ("log_bytes", "log_words", *BYTE_KINDS, "word_length", "repeated_byte", "distinct_words", "distinct_lines",
            "line_length")


def text_statistics(texts: list) -> np.ndarray:
    """One row of FEATURES per text; a null or empty text has zeros."""
    data, ends = utf8_bytes(texts)
    size = np.diff(ends)

    def count(hit: np.ndarray) -> np.ndarray:
        total = np.zeros(len(data) + 1, np.int64)
        np.cumsum(hit, out=total[1:])
        return total[ends[1:]] - total[ends[:-1]]

    table = np.zeros(256, np.uint8)
    for number, members in enumerate(BYTE_KINDS.values(), 1):
        table[np.frombuffer(members, np.uint8)] = number
    kinds = table[data]
    share = lambda n: n / np.maximum(size, 1)
    again = np.zeros(len(data), bool)
    again[1:] = (data[1:] == data[:-1]) & (kinds[1:] > 2)
    words = np.zeros((len(texts), 3))
    lines = np.ones((len(texts), 2))
    for i, text in enumerate(texts):
        if text and (parts := text.split()):
            words[i] = len(parts), len(set(parts)), sum(map(len, parts))
            rows = [r for r in text.split("\n") if r]
            lines[i] = len(rows), len(set(rows))
    n_words = np.maximum(words[:, 0], 1)
    return np.column_stack([
        np.log1p(size), np.log1p(words[:, 0]), *(share(count(kinds == k)) for k in range(1, len(BYTE_KINDS) + 1)),
        words[:, 2] / n_words, share(count(again)), words[:, 1] / n_words, lines[:, 1] / lines[:, 0],
        np.log1p(size / lines[:, 0])])


@dataclass
class Trees:
    """Complete binary trees in arrays: the children of node i are 2i + 1 and
    2i + 2, and a row goes right where its feature exceeds the threshold."""
    base: float
    feature: np.ndarray    # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes
    value: np.ndarray      # trees x leaves

    def probability(self, x: np.ndarray) -> np.ndarray:
        margin = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while inner and len(x) and node[0] < inner:  # all rows stand at the same depth
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            margin += value[node - inner]
        return 1 / (1 + np.exp(-margin))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.25, bins: int = 64,
              penalty: float = 5.0) -> Trees:
    """Boost trees on the logistic loss. Splits are sought in histograms of
    gradients over at most ``bins`` quantile bins per feature. With no rows or
    a single class the result is a constant."""
    positive = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(positive / (1 - positive)))
    inner, n_features = 2 ** depth - 1, x.shape[1]
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    if len(np.unique(y)) < 2:
        return Trees(base, feature[:0], threshold[:0], value[:0])
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins)[1:-1])) for f in range(n_features)]
    binned = np.column_stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)])
    margin = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-6)
            place = node - first
            for f in range(n_features):
                cell = place * bins + binned[:, f]
                g = np.bincount(cell, gradient, width * bins).reshape(width, bins).cumsum(1)
                h = np.bincount(cell, curve, width * bins).reshape(width, bins).cumsum(1)
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gain = g ** 2 / (h + penalty) + rest_g ** 2 / (rest_h + penalty) - g[:, -1:] ** 2 / (h[:, -1:] + penalty)
                gain = gain[:, :len(edges[f])]
                if not gain.shape[1]:
                    continue
                at = gain.argmax(1)
                won = np.flatnonzero(gain[np.arange(width), at] > best)
                best[won] = gain[won, at[won]]
                feature[t, first + won], threshold[t, first + won] = f, edges[f][at[won]]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > threshold[t, node])
        leaf = node - inner
        value[t] = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, curve, inner + 1) + penalty)
        margin += value[t, leaf]
    return Trees(base, feature, threshold, value)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, id_col: str, text_col: str) -> DataFrame:
    """At most ``rows`` documents (text and y) that carry label 0 or 1, the
    first by a hash of their id. Only ids are ranked; texts are joined after."""
    known = labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.max(label).alias("y"))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(rows)
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id").select("text", "y")


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS,
                id_col: str = "doc_id", text_col: str = "text") -> Trees:
    """Fit on documents whose id has a 0/1 label (repeated labels: the larger).
    Statistics are computed in Spark tasks; only they reach the driver."""
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for rows, texts in chunks(pdf):
                yield pd.DataFrame({"x": list(text_statistics(texts)), "y": rows["y"].to_numpy()})

    sample = labelled_sample(docs, labels, label, sample_rows, id_col, text_col)
    got = sample.mapInPandas(describe, "x array<double>, y int").toPandas()
    x = np.stack(got["x"]) if len(got) else np.zeros((0, len(FEATURES)))
    order = np.lexsort((*x.T, got["y"]))  # the fit doesn't depend on the order in which tasks finish
    return fit_trees(x[order], got["y"].to_numpy(float)[order])


def score_quality(docs: DataFrame, model: Trees, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """The same rows and columns plus ``score_col``: the probability, 0 to 1,
    that a document is of good quality. Null and empty texts are scored too,
    by their (zero) statistics; a column of that name is replaced."""
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [model.probability(text_statistics(t)) for _, t in chunks(texts.to_frame("text"))]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn(score_col, F.pandas_udf(score, "double")(F.col(text_col)))
