"""Exact removal of repeated passages: bytes covered by a string of ``LENGTH``
bytes that also starts earlier in the corpus.

Sorting every suffix would move each byte of the corpus many times over, so
strings are compared in groups of neighbours, in three passes that leave ever
fewer of them open. Of each window of ``LENGTH - GRAM + 1`` consecutive grams
(``GRAM`` bytes) the one with the smallest hash is its anchor: every string of
``LENGTH`` bytes has one, equal strings have the same at the same place, and
neighbouring strings mostly share theirs.

1. All strings with one anchor form a segment, grouped by the anchor's gram.
2. Where segments of a gram differ, each is cut into pieces of up to ``PIECE``
   strings at fixed distances from the anchor, grouped by the bytes that all
   strings at these distances share.
3. Where pieces differ, single strings are compared.

In each pass, what equals an earlier one repeats throughout, and what has no
other in its group holds no repeat. A match takes two hashes of 64 bits: the
group's and that of the whole. Equal ones in one batch are settled before the
shuffle, so that a passage in very many documents doesn't fill one task.

Order is that of document ids, then of places in a document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

LENGTH, GRAM = 100, 32
WINDOW = LENGTH - GRAM + 1
PIECE = 8
#: Rows of a batch that are looked through together for equal ones.
SIFTED = 1_000_000
#: Different segments or pieces of one group that a batch sends to be compared; the
#: rest go straight to the next pass. Two are enough to show that a group differs.
KINDS = 16
#: Bytes hashed at once: the arrays stay in the processor's cache.
RUN_BYTES = 100_000
#: Odd multipliers of the hash, one for each doubling of its length.
FACTORS = np.random.RandomState(5).randint(1, 2 ** 62, 8, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def doubled(data: np.ndarray) -> dict[int, np.ndarray]:
    """Hashes of the 32 and 64 bytes from each place (along the last axis)."""
    h = (data.astype(np.uint64) + np.uint64(1)) * FACTORS[7]
    size, at = 1, {}
    for factor in FACTORS[:6]:
        h = h[..., :-size] * factor + h[..., size:]
        h ^= h >> np.uint64(31)
        size *= 2
        at[size] = h
    return at


def string_hashes(h64: np.ndarray) -> np.ndarray:
    """Hashes of LENGTH bytes, from those of 64 bytes at both ends."""
    h = h64[..., :64 - LENGTH] * FACTORS[6] + h64[..., LENGTH - 64:]
    return h ^ (h >> np.uint64(32))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if size < width else values


def segments(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The segments of all texts: number of the text, first string, number of
    strings, the anchor's gram, a hash of the whole, and whether the gram occurs
    twice in it, so that strings may repeat inside."""
    ends = np.cumsum([0, *map(len, texts)])
    data = np.frombuffer(b"".join([*texts, bytes(2 * LENGTH)]), np.uint8)
    at = doubled(data)
    gram, full = at[32], string_hashes(at[64])
    low = sliding_min(gram, WINDOW)[:ends[-1]]
    new = np.ones(len(low), bool)
    new[1:] = low[1:] != low[:-1]
    valid = np.ones(len(low), bool)
    for start, end in zip(ends[:-1], ends[1:]):
        new[start:start + 1] = True
        valid[max(start, end - LENGTH + 1):end] = False
        new[max(start, end - LENGTH + 1):end][:1] = True
    first = np.flatnonzero(new)
    count = np.diff(np.r_[first, len(low)])
    first, count = first[valid[first]], count[valid[first]]
    if len(count) and count.max() > WINDOW:  # text of a short period: cut it evenly
        parts = -(-count // WINDOW)
        inside = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first, count = np.repeat(first, parts) + inside * WINDOW, np.minimum(np.repeat(count, parts) - inside * WINDOW, WINDOW)
    last = first + count - 1
    windows = np.lib.stride_tricks.sliding_window_view(gram, WINDOW)
    anchor = first + (windows[first] == low[first, None]).argmax(1)
    final = last + WINDOW - 1 - (windows[last] == low[first, None])[:, ::-1].argmax(1)
    text = np.searchsorted(ends, first, side="right") - 1
    whole = (full[first] * FACTORS[0] + full[last]) * FACTORS[1] + count.astype(np.uint64)
    return {"text": text, "first": first - ends[text], "count": count, "gram": low[first].view(np.int64),
            "whole": (whole ^ (whole >> np.uint64(32))).view(np.int64), "twice": anchor != final}


def runs(texts: list) -> Iterator[tuple[int, list[bytes]]]:
    """(number of the first text, texts as bytes) for runs of about RUN_BYTES."""
    start, size, run = 0, 0, []
    for i, text in enumerate(texts):
        run.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(run[-1])
        if size >= RUN_BYTES or i == len(texts) - 1:
            yield start, run
            start, size, run = i + 1, 0, []


def sift(found: pd.DataFrame, last_pass: bool = False) -> Iterator[pd.DataFrame]:
    """Rows to compare with those of other batches. Equal ones after the first
    become spans of their documents at once; rows without ``whole`` are for the
    next pass. Neither needs its group, so they are dealt by document."""
    if found["id"].ne(found["id"].shift()).sum() > found["id"].nunique():  # rows that share an id
        found = found.drop_duplicates().sort_values(["id", "place"])
    again = found.duplicated(["gram", "whole"]).to_numpy()
    repeats, found = found[again], found[~again]
    if len(repeats):
        ids, places = repeats["id"].to_numpy(), repeats["place"].to_numpy()
        start = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
        yield known_spans(ids[start], [covered(part) for part in np.split(places, start[1:])])
    if not last_pass:
        more = found.groupby("gram").cumcount().to_numpy() >= KINDS
        if more.any():
            rest, found = found[more], found[~more]
            yield rest.assign(gram=dealt(rest["id"].to_numpy()), whole=None, spans=None)
    yield found.assign(spans=None)


def dealt(ids: np.ndarray) -> np.ndarray:
    return pd.util.hash_array(ids).view(np.int64)


def known_spans(ids: np.ndarray, spans: list) -> pd.DataFrame:
    return pd.DataFrame({"gram": dealt(ids), "whole": None, "id": ids, "place": None, "spans": spans})


def sifted(found: Iterator[pd.DataFrame], last_pass: bool = False) -> Iterator[pd.DataFrame]:
    rows, size = [], 0
    for frame in found:
        rows.append(frame)
        size += len(frame)
        if size >= SIFTED:
            yield from sift(pd.concat(rows, ignore_index=True), last_pass)
            rows, size = [], 0
    if size:
        yield from sift(pd.concat(rows, ignore_index=True), last_pass)


def find_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def found(pdf: pd.DataFrame) -> Iterator[pd.DataFrame]:
        ids = pdf["id"].to_numpy()
        for start, texts in runs(list(pdf["text"])):
            s = segments(texts)
            yield pd.DataFrame({"gram": s["gram"], "whole": s["whole"], "id": ids[start + s["text"]],
                                "place": (s["first"] * 128 + s["count"] - 1) * 2 + s["twice"]})

    for pdf in batches:
        yield from sifted(found(pdf.sort_values("id", kind="stable")))


def pieces(data: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """The pieces of segments, one in each row of ``data`` with its number of
    strings: row, first string, number of strings, group and whole."""
    at = doubled(data)
    gram, h64, full = at[32], at[64], string_hashes(at[64])
    low = gram[:, :WINDOW].min(1)
    place = np.where(gram == low[:, None], np.arange(gram.shape[1], dtype=np.int16), np.int16(255))
    anchor = np.minimum.accumulate(place[:, ::-1], axis=1)[:, ::-1][:, :WINDOW]
    strings = np.arange(WINDOW, dtype=np.int16)
    distance = anchor - strings
    new = np.ones(anchor.shape, bool)
    new[:, 1:] = (anchor[:, 1:] != anchor[:, :-1]) | (distance[:, 1:] // PIECE != distance[:, :-1] // PIECE)
    row, first = np.nonzero(new & (strings < count[:, None]))
    flat = row * WINDOW + first
    size = np.minimum(row * WINDOW + count[row], np.append(flat[1:], len(data) * WINDOW)) - flat
    shared = first + np.minimum(distance[row, first], WINDOW - 1) % PIECE  # where the strings' common bytes begin
    group = h64[row, shared] * FACTORS[2] + h64[row, shared + LENGTH - PIECE + 1 - 64]
    whole = (full[row, first] * FACTORS[0] + full[row, first + size - 1]) * FACTORS[1] + size.astype(np.uint64)
    return row, first, size, group ^ (group >> np.uint64(32)), whole ^ (whole >> np.uint64(32))


def single_strings(data: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same for every string by itself; its two hashes cover it together."""
    h64 = doubled(data)[64]
    row, first = np.nonzero(np.arange(PIECE) < count[:, None])
    return row, first, np.ones(len(row), np.int64), h64[row, first], h64[row, first + LENGTH - 64]


def compare_inside(split, widest: int, last_pass: bool):
    """The next pass over what is still open: ``split`` cuts rows of up to
    ``widest`` strings. Spans found so far are handed on."""
    reach = widest + LENGTH - 1

    def found(pdf: pd.DataFrame) -> Iterator[pd.DataFrame]:
        ids, data, own, places, size = pdf["id"].to_numpy(), [], [], [], 0
        for i, (text, still_open) in enumerate(zip(pdf["text"], pdf["open"])):
            if text is not None and still_open is not None and len(still_open):
                still_open = np.unique(still_open)
                text = np.frombuffer(text.encode("utf-8", "surrogatepass") + bytes(reach), np.uint8)
                still_open = still_open[still_open // 256 + still_open // 2 % 128 + LENGTH + reach <= len(text)]
                views = np.lib.stride_tricks.sliding_window_view(text, reach)
                for at in range(0, len(still_open), 1_000):
                    places.append(still_open[at:at + 1_000])
                    data.append(views[places[-1] // 256])
                    own.append(np.full(len(places[-1]), i))
                    size += len(places[-1])
                    if size >= 1_000:
                        yield hashed(ids, data, own, places)
                        data, own, places, size = [], [], [], 0
        if size:
            yield hashed(ids, data, own, places)

    def hashed(ids: np.ndarray, data: list, own: list, places: list) -> pd.DataFrame:
        place = np.concatenate(places)
        row, first, size, group, whole = split(np.concatenate(data), place // 2 % 128 + 1)
        return pd.DataFrame({"gram": group.view(np.int64), "whole": whole.view(np.int64), "id": ids[np.concatenate(own)[row]],
                             "place": ((place[row] // 256 + first) * 128 + size - 1) * 2})

    def every(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf = pdf.sort_values("id", kind="stable")
            spans = [None if p is None else covered(p, s) for p, s in zip(pdf["places"], pdf["spans"])]
            known = np.array([s is not None and len(s) > 0 for s in spans], bool)
            if known.any():
                yield known_spans(pdf["id"].to_numpy()[known], [s for s in spans if s is not None and len(s)])
            yield from sifted(found(pdf), last_pass)

    return every


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Disjoint spans that cover the same bytes, in order."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.r_[True, starts[1:] > reach[:-1]]
    return starts[new], reach[np.r_[np.flatnonzero(new)[1:] - 1, len(reach) - 1]]


def covered(places: np.ndarray, spans: np.ndarray = np.zeros(0, np.int64)) -> np.ndarray:
    """Start and end of each maximal run of bytes in the strings at ``places``
    or in ``spans``, in turn."""
    if not len(places) + len(spans):
        return np.zeros(0, np.int64)
    first = places // 256
    starts, ends = merged(np.r_[first, spans[::2]], np.r_[first + places // 2 % 128 + LENGTH, spans[1::2]])
    return np.stack([starts, ends], 1).ravel()


def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for text, places, found in zip(pdf["text"], pdf["places"], pdf["spans"]):
            data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
            spans, kept = [], data
            if places is not None and len(data) >= LENGTH:
                bounds = np.minimum(covered(places, found), len(data)).tolist()
                spans = [{"start": a, "end": b} for a, b in zip(bounds[::2], bounds[1::2])]
                kept = b"".join(data[a:b] for a, b in zip([0, *bounds[1::2]], [*bounds[::2], len(data)]))
            out.append((len(data), spans, kept))
        size, spans, kept = map(list, zip(*out)) if out else ([], [], [])
        yield pd.DataFrame({"id": pdf["id"], "n_bytes": size, "spans": spans, "kept": kept})


def settle(found: DataFrame, last_pass: bool = False) -> DataFrame:
    """By document: ``places`` that repeat earlier ones, those still ``open``
    (after the last pass none), and the ``spans`` known before."""
    found = found.repartition("gram")
    group, equal = Window.partitionBy("gram"), Window.partitionBy("gram", "whole").orderBy("id", "place")
    unsettled = F.col("whole").isNull() & F.col("place").isNotNull()
    differs = F.lit(False)
    if not last_pass:
        found = found.withColumns({"a": F.min("whole").over(group), "b": F.max("whole").over(group)})
        differs = unsettled | (F.col("a") != F.col("b")) | (F.col("place") % 2 == 1)
    found = (found.withColumn("again", F.col("whole").isNotNull() & (F.rank().over(equal) > 1))
             .where(F.col("again") | F.col("spans").isNotNull() | differs))
    places = lambda again: F.collect_list(F.when(F.col("again") == again, F.col("place")))
    return found.groupBy("id").agg(places(True).alias("places"), places(False).alias("open"),
                                   F.flatten(F.collect_list("spans")).alias("spans"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``spans`` (start and end of the
    maximal removed runs) and ``kept`` (the bytes left, as binary; they may
    begin or end inside a character). A null text is empty. Rows that share an
    id are the same document, not earlier ones of each other; a row with a null
    id loses nothing and removes nothing."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    found = f"gram bigint, whole bigint, id {kind}, place bigint, spans array<bigint>"
    named = docs.where("id is not null")
    # the joins read the documents by the same exchange, so that texts are shuffled once
    marks = settle(named.mapInPandas(find_segments, found))
    for split, widest in ((pieces, WINDOW), (single_strings, PIECE)):
        last_pass = split is single_strings
        marks = settle(named.join(marks, "id", "left").mapInPandas(compare_inside(split, widest, last_pass), found), last_pass)
    nothing = F.array().cast("array<bigint>")
    unnamed = docs.where("id is null").withColumns({"places": nothing, "spans": nothing})
    result = f"id {kind}, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    kept = named.join(marks.drop("open"), "id", "left").mapInPandas(cut, result)
    return kept.unionByName(unnamed.mapInPandas(cut, result)).withColumnRenamed("id", id_col)
