"""Language-model scoring by context-tree weighting.

The model predicts each byte of a text, bit by bit from the highest, from the
``DEPTH`` bytes before it. For every context (the last 0 to DEPTH bytes) and
every position in the binary decomposition of a byte there is a
Krichevsky-Trofimov estimate from the training texts. Going up from the longest
context, each estimate is mixed with that of the longer contexts, weighted by
how well either has coded the training texts. The code length of a text is the
sum over its bytes and an end mark; A-Z count as lower case.

A byte's probability depends on it and the DEPTH bytes before it, its gram. So
documents are taken in blocks: each block sends its distinct grams and the
documents in which they stand, in parts that hold whole subtrees of contexts. A
part sums up the log-probabilities for each document, so that neither texts nor
single answers travel. Words, for comparison with a model of single words,
travel likewise."""

from __future__ import annotations

import itertools
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, functions as F

DEPTH = 8  # a context fills one 64-bit number
#: Parts of grams (one for each sum of two bytes), and after them those of words and those of ids.
PARTS, WORD_PARTS, ID_PARTS = 256, 16, 1024
#: Bytes of a block, each document with DOC_BYTES more, so that 16 bits number its documents.
BLOCK_BYTES, DOC_BYTES = 12_000_000, 192
#: Documents whose sums a task gathers before it hands them on.
HELD_DOCS = 1_000_000
#: Bytes of text whose features one task works on, on average.
TASK_BYTES = 32_000_000
END_BYTE, END_WORD = 0xFF, b"\xff"  # neither occurs in a text
SEEN = "part int, block bigint, docs int, train_docs int, items binary, sizes binary, first binary, later binary"


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts with DEPTH zeros before and an end mark after each; for every place
    the DEPTH bytes from there on as one number, the last highest (a view, not a
    copy); and whether the byte after those belongs to a text."""
    data = np.frombuffer(b"".join([bytes(DEPTH) + t + bytes([END_BYTE]) for t in texts]), np.uint8)
    context = np.ndarray(max(len(data) - DEPTH, 0), "<u8", data, strides=(1,))
    keep = np.ones(len(context), bool)
    if len(texts) > 1:  # places that belong to the zeros before the next text
        ends = np.cumsum([len(t) + 1 + DEPTH for t in texts])[:-1]
        keep[(ends[:, None] - DEPTH + np.arange(DEPTH)).ravel()] = False
    return data, context, keep


def text_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte and end mark the DEPTH bytes before it as one number, the
    nearest highest and zeros before a text's start, and the byte itself."""
    data, context, keep = joined(texts)
    return context[keep], data[DEPTH:][keep]


def distinct(context: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal grams together, and where in it each distinct one starts."""
    key = context << np.uint64(8) | last  # without the nearest byte
    order = np.argsort(key)
    near = (context >> np.uint64(56)).astype(np.uint8)
    order = order[np.argsort(near[order], kind="stable")]
    key, near = key[order], near[order]
    new = np.ones(len(order), bool)
    new[1:] = (key[1:] != key[:-1]) | (near[1:] != near[:-1])
    return order, np.flatnonzero(new)


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts) if len(starts) else values[:0]


def spread(values: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """Each value for all of the n places from its start to the next."""
    return np.repeat(values, np.diff(starts, append=n))


def pack(values: np.ndarray) -> bytes:
    """Numbers byte by byte, all first bytes first, which compresses neighbours well."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes() if len(values) else b""
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, -1).T).view(kind).ravel()


def pack_grams(context: np.ndarray, last: np.ndarray) -> bytes:
    """Of each gram, nearest byte first, how many bytes equal those of the gram before, and the others."""
    rows = np.empty((DEPTH + 1, len(last)), np.uint8)
    rows[:DEPTH], rows[DEPTH] = context.astype(">u8").view(np.uint8).reshape(-1, DEPTH).T, last
    new = np.ones(rows.shape, bool)
    np.logical_or.accumulate(rows[:, 1:] != rows[:, :-1], axis=0, out=new[:, 1:])
    head = pack((DEPTH + 1 - new.sum(0)).astype(np.uint8))
    return len(head).to_bytes(8, "little") + head + pack(rows[new])


def unpack_grams(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    end = 8 + int.from_bytes(packed[:8], "little")
    new = unpack(packed[8:end], np.uint8) <= np.arange(DEPTH + 1, dtype=np.uint8)[:, None]
    rows = unpack(packed[end:], np.uint8)[np.cumsum(new.ravel()) - 1].reshape(new.shape)  # the first gram is all new
    return np.ascontiguousarray(rows[:DEPTH].T).view(">u8").ravel().astype(np.uint64), rows[DEPTH]


def pack_places(docs: np.ndarray, starts: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """How often each feature occurs, the first document of each, and the steps from
    there to later ones. ``docs``: ascending from each feature's start to the next."""
    docs, later = docs.astype(np.uint16), np.ones(len(docs), bool)
    later[starts] = False
    return pack(np.diff(starts, append=len(docs)).astype(np.uint32)), pack(docs[starts]), pack(np.diff(docs, prepend=docs[:1])[later])


def unpack_places(row: Row) -> tuple[np.ndarray, np.ndarray]:
    """The documents of all occurrences, and each feature's start in them."""
    size, first = unpack(row.sizes, np.uint32).astype(np.int64), unpack(row.first, np.uint16)
    starts, later = np.cumsum(size) - size, np.ones(size.sum(), bool)
    later[starts] = False
    steps = np.zeros(len(later), np.uint16)
    steps[later] = unpack(row.later, np.uint16)
    docs = np.cumsum(steps, dtype=np.uint16)
    return docs + np.repeat(first - docs[starts], size), starts


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in runs of about BLOCK_BYTES."""
    held, size = [], 0
    for batch in batches:
        ends = size + np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False) + DOC_BYTES, dtype=np.int64)
        start = 0
        for end in (np.flatnonzero(np.diff(ends // BLOCK_BYTES, prepend=0))).tolist():
            held.append(batch.slice(start, end - start))
            yield pa.Table.from_batches(held)
            held, start = [], end
        held.append(batch.slice(start))
        size = int(ends[-1]) % BLOCK_BYTES if len(ends) else size
    if held:
        yield pa.Table.from_batches(held)


def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block and part the distinct features and the documents in which they
    stand. Documents are numbered within their block, training texts first."""
    kinds = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("docs", pa.int32()), ("train_docs", pa.int32()),
                       *((name, pa.binary()) for name in ("items", "sizes", "first", "later"))])
    first = TaskContext.get().partitionId() << 32
    for block, rows in enumerate((rows for rows in blocks(batches) if len(rows)), first):
        train = rows["train"].to_numpy()
        rows = rows.take(np.argsort(~train, kind="stable"))
        texts = [(t or b"").lower() for t in rows["text"].cast(pa.binary()).to_pylist()]
        found, n_tokens = word_places(texts)
        ids = pa.table({"id": rows["id"], "n_tokens": n_tokens})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, ids.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(ids)
        found.append((PARTS + WORD_PARTS + zlib.crc32(b"%d" % block) % ID_PARTS, sink.getvalue().to_pybytes(), b"", b"", b""))
        for part, items, sizes, once, later in itertools.chain(found, gram_places(texts)):
            yield pa.RecordBatch.from_pylist([{"part": part, "block": block, "docs": len(texts), "train_docs": int(train.sum()),
                                               "items": items, "sizes": sizes, "first": once, "later": later}], kinds)


def word_places(texts: list[bytes]) -> tuple[list[tuple], np.ndarray]:
    """(part, words, and their packed places) for each part of the words, and the number of words and ends of each text."""
    known: defaultdict[bytes, int] = defaultdict()
    known.default_factory = known.__len__  # a new word gets the next number
    codes = []
    for text in texts:
        words = text.split()
        words.append(END_WORD)
        codes.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
    size = np.array([len(c) for c in codes])
    spelled = sorted((zlib.crc32(word) % WORD_PARTS, word) for word in known)
    rank = np.empty(len(spelled), np.int32)
    rank[[known[word] for _, word in spelled]] = np.arange(len(spelled))
    code = rank[np.concatenate(codes)]
    order = np.argsort(code, kind="stable")
    docs, starts = np.repeat(np.arange(len(texts)), size)[order], np.searchsorted(code[order], np.arange(len(spelled) + 1))
    found, at = [], 0
    for part, words in itertools.groupby(spelled, lambda word: word[0]):
        items = [word for _, word in words]
        own = starts[at:at + len(items) + 1]
        found.append((PARTS + part, pack(np.frombuffer(b"\n".join(items), np.uint8)),
                      *pack_places(docs[own[0]:own[-1]], own[:-1] - own[0])))
        at += len(items)
    return found, size


def unpack_words(packed: bytes) -> list[bytes]:
    return unpack(packed, np.uint8).tobytes().split(b"\n")


def gram_places(texts: list[bytes]) -> Iterator[tuple]:
    """(part, grams, and their packed places) for each part of the grams."""
    data, context, keep = joined(texts)
    doc = np.repeat(np.arange(len(texts), dtype=np.uint16), [len(t) + 1 + DEPTH for t in texts])[DEPTH:]
    part = data[DEPTH - 1:-1] + data[DEPTH - 2:-2] * np.uint8(167)
    order, bounds = np.argsort(part, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(part, minlength=PARTS))])
    for part in np.flatnonzero(np.diff(bounds)).tolist():
        own = order[bounds[part]:bounds[part + 1]]
        own = own[keep[own]]
        if not len(own):
            continue
        near, byte = context[own], data[own + DEPTH]
        by_gram, starts = distinct(near, byte)
        one = by_gram[starts]
        number = spread(np.arange(len(starts), dtype=np.uint64), starts, len(own))
        docs = np.sort(number << np.uint64(16) | doc[own[by_gram]]).astype(np.uint16)  # ascending for each gram
        yield part, pack_grams(near[one], byte[one]), *pack_places(docs, starts)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """For x > 0, by Stirling's series after a shift by 7."""
    shift = np.log(np.prod([x + i for i in range(7)], axis=0)) if len(x) else x
    y = x + 7
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) - shift


#: log_gamma of n + 1/2 and n + 1 for small n, which most counts are.
HALVES, WHOLES = log_gamma(np.arange(4096) + 0.5), log_gamma(np.arange(4096) + 1.0)


def log_factor(n: np.ndarray, table: np.ndarray, more: float) -> np.ndarray:
    value, large = table[np.minimum(n, len(table) - 1)], n >= len(table)
    value[large] = log_gamma(n[large] + more)
    return value


class Level:
    """The nodes of one context length: counts of zeros and ones, the
    log-probability that the tree from there on gives to them (``below``: that of
    the longer contexts alone), the node's own probability of a one, and the
    share of that in the mixture."""

    def __init__(self, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None = None):
        self.zeros, self.ones, self.seen = zeros, ones, zeros + ones > 0
        self.own = (ones + 0.5) / (zeros + ones + 1)
        self.weighted = (log_factor(zeros, HALVES, 0.5) + log_factor(ones, HALVES, 0.5)
                         - log_factor(zeros + ones, WHOLES, 1.0) - np.log(np.pi))
        self.share = np.ones(len(zeros))
        if below is not None:
            both = np.logaddexp(self.weighted, below)
            self.share, self.weighted = np.exp(self.weighted - both), both - np.log(2)


class Top:
    """The tree's contexts of one and no byte. ``base``, ``rest``: the mixture of
    all shorter contexts is base + rest * (probability at this node)."""

    def __init__(self, key: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray):
        full = lambda values, kind: np.bincount(key, values, 2 ** 16).astype(kind)
        one = self.level = Level(full(zeros, np.int64), full(ones, np.int64), full(below, float))
        add = lambda values: values.reshape(256, 256).sum(0)
        none = Level(add(one.zeros), add(one.ones), add(one.weighted))
        node = np.tile(np.arange(256), 256)
        self.base, self.rest = hand_down(np.zeros(2 ** 16), np.ones(2 ** 16), none.own[node], none.share[node], one.seen)


def hand_down(base: np.ndarray, rest: np.ndarray, own: np.ndarray, share: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``base`` and ``rest`` of longer contexts from those of the next shorter
    ones. Contexts never ``seen`` in training have no say."""
    return base + rest * np.where(seen, share, 1) * own, rest * np.where(seen, 1 - share, 0)


def subtrees(context: np.ndarray, last: np.ndarray, counts: np.ndarray) -> Iterator[tuple]:
    """For each bit of the last byte, from the highest: an order of the grams, the
    levels of contexts from DEPTH down to 2 bytes, where each node starts among
    those of the level before (first: among the grams), and the keys of the
    nodes of the last level: the nearest byte, then the bits so far behind a
    leading one."""
    sorted_ = np.argsort(context)
    for bit in range(7, -1, -1):
        node = (1 << (7 - bit) | last.astype(np.int64) >> (bit + 1)).astype(np.uint8)
        order = sorted_[np.argsort(node[sorted_], kind="stable")]
        near, node, ones = context[order], node[order], (last[order] >> bit & 1) * counts[order]
        differs = np.full(len(order), 2 ** 64 - 1, np.uint64)  # from the gram before
        differs[1:] = np.where(node[1:] == node[:-1], near[1:] ^ near[:-1], differs[1:])
        zeros, below, levels, starts = counts[order] - ones, None, [], []
        for length in range(DEPTH, 1, -1):
            start = np.flatnonzero(differs >> np.uint64(64 - 8 * length))
            differs, near, node = differs[start], near[start], node[start]
            zeros, ones = sums(zeros, start), sums(ones, start)
            levels.append(Level(zeros, ones, None if below is None else sums(below, start)))
            starts.append(start)
            below = levels[-1].weighted
        yield bit, order, levels, starts, (near >> np.uint64(56)).astype(np.int64) << 8 | node


def top_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What the nodes of two-byte contexts add to those of one byte, from which
    the driver builds the top of the tree."""
    for pdf in batches:
        for items, counts in zip(pdf["items"], pdf["counts"]):
            yield from nodes_above(*unpack_grams(items), unpack(counts, np.int64))


def nodes_above(context: np.ndarray, last: np.ndarray, counts: np.ndarray) -> Iterator[pd.DataFrame]:
    for _, _, levels, _, key in subtrees(context, last, counts):
        short, at = np.unique(key, return_inverse=True)
        yield pd.DataFrame({"key": short} | {name: np.bincount(at, values, len(short)) for name, values in (
            ("zeros", levels[-1].zeros), ("ones", levels[-1].ones), ("below", levels[-1].weighted))})


def gram_log10(context: np.ndarray, last: np.ndarray, counts: np.ndarray, top: Top) -> np.ndarray:
    """log10 of the probability of each gram's last byte after its context.
    The grams are distinct and hold all that training saw of their two nearest
    bytes; those that it never saw have a count of zero."""
    total = np.zeros(len(last))
    for bit, order, levels, starts, key in subtrees(context, last, counts):
        base, rest = hand_down(top.base[key], top.rest[key], top.level.own[key], top.level.share[key], levels[-1].seen)
        for i in range(len(levels) - 1, 0, -1):
            above, longer = levels[i], levels[i - 1]
            down = lambda values: spread(values, starts[i], len(longer.own))
            base, rest = hand_down(down(base), down(rest), down(above.own), down(above.share), longer.seen)
        one = spread(base + rest * levels[0].own, starts[0], len(order))
        total[order] += np.log10(np.where(last[order] >> bit & 1, one, 1 - one))
    return total


def by_part(rows: Iterator[Row]) -> Iterator[tuple[int, list[Row]]]:
    for part, own in itertools.groupby(rows, lambda row: row.part):
        yield part, list(own)


def train_counts(row: Row, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How often each of a row's features occurs in training texts."""
    return sums((docs < row.train_docs).astype(np.int64), starts)


def word_counts(rows: list[Row]) -> dict[bytes, int]:
    total: dict[bytes, int] = {}
    for row in rows:
        for word, n in zip(unpack_words(row["items"]), train_counts(row, *unpack_places(row)).tolist()):
            if n:
                total[word] = total.get(word, 0) + n
    return total


def learn(rows: Iterator[Row]) -> Iterator[np.ndarray]:
    """Sums of a task's parts: zeros, ones and log-probability below for the nodes of
    one-byte contexts, then the number of words in training texts and of different ones."""
    total = np.zeros(3 * 2 ** 16 + 2)
    nodes = total[:-2].reshape(3, -1)
    for part, own in by_part(rows):
        if part < PARTS:
            grams = []
            for row in own:
                context, last, n = *unpack_grams(row["items"]), train_counts(row, *unpack_places(row))
                grams.append((context[n > 0], last[n > 0], n[n > 0]))
            context, last, n = (np.concatenate(column) for column in zip(*grams))
            del grams
            order, starts = distinct(context, last)
            for found in nodes_above(context[order[starts]], last[order[starts]], sums(n[order], starts)):
                nodes[:, found["key"]] += found[["zeros", "ones", "below"]].to_numpy().T
        elif part < PARTS + WORD_PARTS:
            count = word_counts(own)
            total[-2:] += sum(count.values()), len(count)
    yield total


def part_scores(rows: list[Row], top: Top) -> Iterator[tuple[Row, np.ndarray]]:
    """For each block the sums over its documents of the log-probabilities of one part's grams."""
    grams, places = [unpack_grams(row["items"]) for row in rows], [unpack_places(row) for row in rows]
    counts = np.concatenate([train_counts(row, *own) for row, own in zip(rows, places)])
    ends = np.cumsum([len(last) for _, last in grams])
    context, last = (np.concatenate(column) for column in zip(*grams))
    del grams
    order, starts = distinct(context, last)
    context, last, counts = context[order[starts]], last[order[starts]], sums(counts[order], starts)
    each = np.empty(len(order), np.float32)
    each[order] = spread(gram_log10(context, last, counts, top).astype(np.float32), starts, len(order))
    for row, (docs, starts), values in zip(rows, places, np.split(each, ends[:-1])):
        yield row, np.bincount(docs, spread(values, starts, len(docs)), row.docs)


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_tokens`` (words and an end), ``n_known``
    (those seen in training), ``train_tokens``, ``base_score`` (log10 of the
    text's probability as single words, each half a count more than seen) and
    ``score`` (log10 of its probability under the context tree).

    The model learns from the rows for which ``train`` is true. A null text is
    empty: only its end is scored. Without training rows every bit has
    probability one half."""
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, size // TASK_BYTES)
    # One RDD for both passes, so that the second finds what was shuffled for the first.
    seen = docs.mapInArrow(observe, SEEN).repartition(tasks, "part").sortWithinPartitions("part").rdd

    total = seen.mapPartitions(learn).treeAggregate(np.zeros(3 * 2 ** 16 + 2), np.add, np.add)
    top = spark.sparkContext.broadcast(Top(np.arange(2 ** 16), *total[:-2].reshape(3, -1)))
    n_words, n_distinct = map(int, total[-2:])

    def score(rows: Iterator[Row]) -> Iterator[tuple]:
        """Each block's ids, and sums for its documents: of gram scores, word scores and known words."""
        held: dict[int, list] = {}
        size = 0
        for part, own in by_part(rows):
            if part >= PARTS + WORD_PARTS:
                yield from ((row.block, row["items"], None, None, None) for row in own)
                continue
            if part < PARTS:
                found = ((row, [values, None, None]) for row, values in part_scores(own, top.value))
            else:
                found = part_words(own)
            for row, values in found:
                size += row.docs if row.block not in held else 0
                old = held.get(row.block, [None] * 3)
                held[row.block] = [b if a is None else a if b is None else a + b for a, b in zip(old, values)]
            if size > HELD_DOCS:
                yield from packed(held)
                held, size = {}, 0
        yield from packed(held)

    def part_words(rows: list[Row]) -> Iterator[tuple[Row, list]]:
        count = word_counts(rows)
        for row in rows:
            places, starts = unpack_places(row)
            c = np.array([count.get(word, 0) for word in unpack_words(row["items"])])
            value = np.log10((c + 0.5) / (n_words + 0.5 * (n_distinct + 1)))
            yield row, [None, *(np.bincount(places, spread(v, starts, len(places)), row.docs) for v in (value, c > 0))]

    def packed(held: dict[int, list]) -> Iterator[tuple]:
        for block, values in held.items():
            yield block, None, *(None if v is None else pack(v.astype(t)) for v, t in zip(values, (np.float64, np.float64, np.int64)))

    def finish(found: pa.Table) -> pa.Table:
        ids = next(pa.ipc.open_stream(x).read_all() for x in found["ids"].to_pylist() if x is not None)
        add = lambda name, t: np.sum([unpack(x, t) for x in found[name].to_pylist() if x is not None], axis=0)
        return pa.table({"id": ids["id"], "n_tokens": ids["n_tokens"], "n_known": add("known", np.int64),
                         "train_tokens": np.full(len(ids), n_words), "base_score": add("base", np.float64), "score": add("score", np.float64)})

    sums_ = spark.createDataFrame(seen.mapPartitions(score), "block bigint, ids binary, score binary, base binary, known binary", verifySchema=False)
    return sums_.groupBy("block").applyInArrow(
        finish, f"id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    ).withColumnRenamed("id", id_col)
