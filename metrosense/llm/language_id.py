"""Language identification by segmentation-marginalised unigrams.

Every language gives each piece of a fixed public vocabulary a probability. The
probability of a word is the sum, over all ways to cut it into pieces, of the
product of their probabilities, which a forward pass computes; a text's is the
product over its words. Probabilities come from one expectation step over the
training texts: each piece counts by its share in all segmentations of a word
when every piece is equally likely.

Words are runs of letters in lower case. The vocabulary marks the start of a
word; a letter that it lacks is spelled in its byte pieces. Words of more than
``LONGEST`` letters are cut there, so that long runs stay within the range of
floating point."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from metrosense.llm.texts import chunks

WORD = re.compile(r"[^\W\d_]+")
START = "▁"  # marks the start of a word in the vocabulary
LONGEST = 48
EVEN = 1e-3  # every piece's probability in the expectation step
#: Words whose probabilities a task remembers, and words counted before a task hands on its sums.
REMEMBERED = 300_000
VOCABULARY = "piece_bpe_32k.model"
UNKNOWN = "und"


def read_pieces(path: str | None = None) -> list[str]:
    """The pieces of a sentencepiece model file; by default the 32k one in the
    folder that TOKENIZER_DIR names. Only lower-case letter pieces and byte
    pieces are kept, as no other can occur in a word."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    letters = {p for p in pieces if WORD.fullmatch(p.removeprefix(START) or "a") and p == p.lower()}
    return [f"<0x{b:02X}>" for b in range(256)] + sorted(letters)


def sweep(total: np.ndarray, source: np.ndarray, target: np.ndarray, chance: np.ndarray, level: np.ndarray) -> None:
    """total[target] = sum of total[source] * chance, level after level. All
    edges into one place have the same level, above that of their sources."""
    if not len(target):
        return
    order = np.argsort(level * len(total) + target)
    source, target, chance, level = source[order], target[order], chance[order], level[order]
    first = np.flatnonzero(np.r_[True, target[1:] != target[:-1]])
    steps = np.flatnonzero(np.r_[True, level[first][1:] != level[first][:-1], True])
    for a, b in zip(steps[:-1], steps[1:]):
        low, high = first[a], first[b] if b < len(first) else len(target)
        total[target[first[a:b]]] = np.add.reduceat(total[source[low:high]] * chance[low:high], first[a:b] - low)


class Segmenter:
    """All ways to cut words into pieces, for many words at once. The words
    stand one after the other in a text; each piece found in it is an edge."""

    def __init__(self, pieces: list[str]):
        self.size = len(pieces)
        self.known = set(pieces)
        self.length = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.automaton = ahocorasick.Automaton()
        for number, piece in enumerate(pieces[256:], 256):
            self.automaton.add_word(piece, number)
        self.automaton.make_automaton()

    def edges(self, words: list[str]):
        joined = "".join([START + w + "\n" for w in words])
        last, piece = np.fromiter(chain.from_iterable(self.automaton.iter(joined)), np.int64).reshape(-1, 2).T
        size = np.fromiter(map(len, words), np.int64, len(words)) + 1
        start = np.cumsum(size + 1) - size - 1
        missing = set(joined) - self.known - {"\n"}
        spelled = [(i, list(c.encode("utf-8", "surrogatepass"))) for i, c in enumerate(joined) if c in missing] if missing else []
        left = np.r_[last + 1 - self.length[piece], np.array([i for i, _ in spelled], np.int64)]
        right = np.r_[last + 1, np.array([i + 1 for i, _ in spelled], np.int64)]
        return piece, left, right, [b for _, b in spelled], start, start + size, len(joined)

    def log_probability(self, words: list[str], p: np.ndarray) -> np.ndarray:
        """words x languages, from piece probabilities (pieces x languages)."""
        piece, left, right, spelled, start, end, size = self.edges(words)
        chance = np.vstack([p[piece], *(p[b].prod(0, keepdims=True) for b in spelled)])
        total = np.zeros((size, p.shape[1]))
        total[start] = 1
        sweep(total, left, right, chance, right - start[np.searchsorted(start, left, side="right") - 1])
        return np.log(np.maximum(total[end], 1e-300))

    def expected_counts(self, words: list[str], weight: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, each counted
        ``weight`` times, when every piece is equally likely."""
        piece, left, right, spelled, start, end, size = self.edges(words)
        chance = np.r_[np.full(len(piece), EVEN), [EVEN ** len(b) for b in spelled]][:, None]
        word = np.searchsorted(start, left, side="right") - 1
        before, after = np.zeros((size, 1)), np.zeros((size, 1))
        before[start] = after[end] = 1
        sweep(before, left, right, chance, right - start[word])
        sweep(after, right, left, chance, end[word] - left)
        share = (before[left] * chance * after[right])[:, 0] / np.maximum(before[end[word], 0], 1e-300) * weight[word]
        counts = np.bincount(piece, share[:len(piece)], self.size)
        for part, letters in zip(share[len(piece):], spelled):
            np.add.at(counts, letters, part)
        return counts


def words_of(text: str | None) -> list[str]:
    """The text's words, long ones cut; none if no character is a letter."""
    words = WORD.findall(text.lower()) if text else []
    if not any(map(str.isalpha, words)):
        return []
    if max(map(len, words)) > LONGEST:
        words = [w[i:i + LONGEST] for w in words for i in range(0, len(w), LONGEST)]
    return words


@dataclass
class LanguageModel:
    pieces: list[str]
    languages: list[str]
    probability: np.ndarray  # pieces x languages
    prior: np.ndarray        # log share of training documents per language


def fit_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", pieces: list[str] | None = None,
                  smoothing: float = 0.5) -> LanguageModel:
    """Learn from every document with a language and a word. Piece counts are
    summed in the tasks and by Spark; one number per piece and language reaches
    the driver. Without any such document the model knows no language."""
    pieces = pieces or read_pieces()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        segmenter = Segmenter(pieces)
        seen: dict[str, Counter] = {}
        documents: Counter = Counter()

        def sums() -> Iterator[pd.DataFrame]:
            for lang, words in seen.items():
                counts, listed = np.zeros(len(pieces)), list(words)
                weight = np.fromiter(words.values(), float, len(words))
                for i in range(0, len(listed), 50_000):
                    counts += segmenter.expected_counts(listed[i:i + 50_000], weight[i:i + 50_000])
                some = np.flatnonzero(counts)
                yield pd.DataFrame({"lang": lang, "piece": some, "n": counts[some]})
            yield pd.DataFrame({"lang": list(documents), "piece": -1, "n": list(map(float, documents.values()))})
            seen.clear()
            documents.clear()

        for pdf in batches:
            for rows, texts in chunks(pdf):
                for lang, text in zip(rows["lang"], texts):
                    if words := words_of(text):
                        seen.setdefault(lang, Counter()).update(words)
                        documents[lang] += 1
                if sum(map(len, seen.values())) > REMEMBERED:
                    yield from sums()
        yield from sums()

    learnt = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    got = (learnt.mapInPandas(count, "lang string, piece int, n double")
           .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(got["lang"].unique())
    table = np.zeros((len(pieces) + 1, len(languages)))
    table[got["piece"].to_numpy(int), np.searchsorted(languages, got["lang"]).astype(int)] = got["n"]
    counts = table[:-1] + smoothing
    return LanguageModel(pieces, languages, counts / counts.sum(0), np.log(table[-1] / max(table[-1].sum(), 1)))


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``lang_pred`` and ``score``, the
    probability of that language given the text, 0 to 1. A null text or one
    without a letter is ``und`` with score 0, and so is every text if the model
    knows no language. Ties go to the first language in alphabetical order."""
    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        segmenter = Segmenter(model.pieces)
        place: dict[str, int] = {}
        table = np.zeros((0, len(model.languages)))
        for pdf in batches:
            for rows, texts in chunks(pdf):
                words = [words_of(t) for t in texts] if model.languages else [[] for _ in texts]
                if len(place) > REMEMBERED:
                    place, table = {}, table[:0]
                new = [w for w in set().union(*words) if w not in place]
                place.update(zip(new, range(len(place), len(place) + len(new))))
                table = np.vstack([table, *(segmenter.log_probability(new[i:i + 50_000], model.probability)
                                            for i in range(0, len(new), 50_000))])
                ends = np.cumsum([0, *map(len, words)])
                found = np.fromiter(map(place.__getitem__, chain.from_iterable(words)), np.int64, ends[-1])
                total = np.vstack([np.zeros(len(model.languages)), table[found].cumsum(0)])
                margin = total[ends[1:]] - total[ends[:-1]] + model.prior
                some = np.diff(ends) > 0
                names, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
                if some.any():
                    best = margin[some].argmax(1)
                    names[some] = np.array(model.languages, object)[best]
                    score[some] = 1 / np.exp(margin[some] - margin[some].max(1, keepdims=True)).sum(1)
                yield pd.DataFrame({"id": rows["id"], "lang_pred": names, "score": score})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        identify, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
