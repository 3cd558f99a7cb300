"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document is the set of its word shingles. Its signature holds the lowest
``BITS`` bits of ``CHUNKS * SLOTS`` minimum hashes; two sets of Jaccard
similarity s agree in a slot with probability s. Signatures are cut into chunks
of ``SLOTS`` slots, and every chunk is indexed once for each slot that may
differ. By the pigeonhole principle two signatures that differ in fewer than
2 * CHUNKS slots (19 of 50) share a key; of pairs that differ in more, so do all
but about two in a million at similarity 0.8.

Documents that share a key are candidates, and links between them are confirmed
on their full shingle sets. Groups of copies never become all pairs: equal sets
are one class, documents are first compared with the one that most others
resemble, and only pairs that are not connected by then are compared further.
Most of these are ruled out inside the join, before a row is made of them: by
the triangle inequality of the Jaccard distance, and by how many parity bits of
the two sets differ, which is never more than the shingles that only one has."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from metrosense.llm.texts import chunks
from metrosense.session import materialize

CHUNKS, SLOTS, BITS = 10, 5, 14
SIMILARITY = 80  # per cent
REMEMBERED = 400_000
PARITY_BITS = 1024

_random = np.random.RandomState(97)
MULTIPLY = (_random.randint(0, 2 ** 31, CHUNKS * SLOTS, dtype=np.int64) * 2 + 1).astype(np.uint32)
ADD = _random.randint(0, 2 ** 32, CHUNKS * SLOTS, dtype=np.int64).astype(np.uint32)
BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that all bits depend on all."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(29))


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_sets(texts: list, size: int, hashes: WordHashes) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text. Words are runs of
    characters other than ASCII white space, with A-Z in lower case; a text of
    fewer than ``size`` words is one shingle, one without words has none."""
    if len(hashes) > REMEMBERED:
        hashes.clear()
    sets = []
    for text in texts:
        words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
        h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
        n = max(len(h) - size + 1, 1) if len(h) else 0
        total = np.zeros(n, np.uint64)
        for i in range(min(size, len(h))):
            total = mix(total * BASE + h[i:i + n] + np.uint64(1))
        sets.append(np.unique(total))
    return sets


def signature_keys(sets: list[np.ndarray]) -> np.ndarray:
    """documents x (CHUNKS * SLOTS) keys of non-empty sets: each chunk without
    one of its slots, marked with the chunk and the slot left out."""
    start = np.cumsum([0, *map(len, sets[:-1])])
    low = mix(np.concatenate(sets)).astype(np.uint32)
    slots = np.empty((len(sets), CHUNKS * SLOTS), np.uint64)
    for i, (a, b) in enumerate(zip(MULTIPLY, ADD)):
        slots[:, i] = np.minimum.reduceat(low * a + b, start)
    slots = (mix(slots + np.uint64(1)) >> np.uint64(40)) & np.uint64(2 ** BITS - 1)
    keys = np.empty((len(sets), CHUNKS * SLOTS), np.uint64)
    for chunk in range(CHUNKS):
        for out in range(SLOTS):
            key = np.full(len(sets), chunk * SLOTS + out, np.uint64)
            for slot in range(SLOTS):
                if slot != out:
                    key = (key << np.uint64(BITS)) | slots[:, chunk * SLOTS + slot]
            keys[:, chunk * SLOTS + out] = key
    return keys.view(np.int64)


def sign_documents(docs: DataFrame, size: int) -> DataFrame:
    """id, number of shingles n, a 128-bit fingerprint of the set and its keys,
    from (id, text)."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for pdf in batches:
            for rows, texts in chunks(pdf):
                sets = shingle_sets(texts, size, hashes)
                n = np.array([len(s) for s in sets])
                full = np.flatnonzero(n)
                keys = np.full(len(sets), None, object)
                if len(full):
                    keys[full] = list(signature_keys([sets[i] for i in full]))
                yield pd.DataFrame({"id": rows["id"], "n": n, "keys": keys,
                                    "mark": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]})

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInPandas(sign, f"id {kind}, n bigint, mark binary, keys array<bigint>")


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls into each of PARITY_BITS buckets, as 64-bit words."""
    counts = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def full_sets(docs: DataFrame, size: int) -> DataFrame:
    """id, the set s and its parity bits, from (id, text)."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for pdf in batches:
            for rows, texts in chunks(pdf):
                sets = shingle_sets(texts, size, hashes)
                yield pd.DataFrame({"id": rows["id"], "s": [s.view(np.int64) for s in sets], "parity": [parity_bits(s) for s in sets]})

    return docs.mapInPandas(build, f"id {docs.schema['id'].dataType.simpleString()}, s array<bigint>, parity array<bigint>")


def components(links: DataFrame) -> DataFrame:
    """id and ``component``, the smallest id reachable, for every end of a link
    (a, b). Labels spread along links and jump to their label's label until
    none changes."""
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component"))
    while True:
        labels = materialize(labels)
        near = both.join(labels, both["b"] == labels["id"]).groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("to"))
        jump = labels.select(F.col("id").alias("to"), F.col("component").alias("further"))
        after = materialize(lower.join(jump, "to").select("id", "old", F.least("to", "further").alias("component")))
        labels = after.select("id", "component")
        if after.where("old <> component").isEmpty():
            return labels


def find_links(keyed: DataFrame, docs: DataFrame, size: int, similarity: int) -> DataFrame:
    """Confirmed links (a, b) that connect whatever links exist among documents
    with a common key. keyed: id and keys; docs: id and text."""
    rows = keyed.select("id", F.explode("keys").alias("key"))
    shared = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    rows = materialize(rows.join(shared, "key"))
    # the document that shares most with others, often what they were copied from, is the best to compare them with
    weight = rows.groupBy("id").agg(F.sum("n").alias("weight"))
    rows = rows.join(weight, "id").select("key", "id", F.struct(-F.col("weight"), "id").alias("place"))
    hubs = rows.groupBy("key").agg(F.min("place").alias("hub"))
    rows = materialize(rows.join(hubs, "key").select("key", "id", "hub"))
    sets = materialize(full_sets(docs.join(rows.select("id").distinct(), "id", "left_semi"), size).dropDuplicates(["id"]))
    far = 1 - similarity / 100

    def compare(pairs: DataFrame) -> DataFrame:
        """a, b, their Jaccard distance and whether they are linked."""
        left, right = (sets.select(F.col("id").alias(i), F.col("s").alias(s)) for i, s in (("a", "left"), ("b", "right")))
        common = F.size(F.array_intersect("left", "right"))
        every = F.size("left") + F.size("right") - F.col("common")
        return materialize(pairs.join(left, "a").join(right, "b").select(
            "a", "b", common.alias("common"), F.size("left").alias("nl"), F.size("right").alias("nr"))
            .withColumn("union", F.col("nl") + F.col("nr") - F.col("common"))
            .select("a", "b", (1 - F.col("common") / F.col("union")).alias("d"),
                    (100 * F.col("common") >= similarity * F.col("union")).alias("linked")))

    # First each document with the best it shares a key with. A label names a group that is known to be connected.
    first = rows.groupBy(F.col("id").alias("b")).agg(F.min("hub").alias("hub"))
    tested = compare(first.select("b", F.col("hub.id").alias("a")).where("a <> b"))
    links, new = [tested.where("linked").select("a", "b")], True
    star = tested.select(F.col("b").alias("id"), F.when(F.col("linked"), F.col("a")).alias("to"), F.col("a").alias("centre"), "d")
    rows = rows.select("key", "id").join(star, "id", "left").select(
        "key", "id", F.coalesce("to", "id").alias("label"), F.coalesce("centre", "id").alias("centre"), F.coalesce("d", F.lit(0.0)).alias("d"))
    turn = 0
    while True:
        # keys whose members are all connected are done
        turn += 1
        groups = rows.groupBy("key", "label").agg(F.count("*").alias("n"), F.min(F.struct(F.xxhash64("id", F.lit(turn)), "id")).alias("one"))
        keys = groups.groupBy("key").agg(F.max(F.struct("n", "label", "one")).alias("main"), F.count("*").alias("groups"), (
            F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))).alias("pairs")).where("groups > 1")
        rows = materialize(rows.join(keys.select("key", "pairs", F.col("main.label").alias("main"), F.col("main.one.id").alias("other")), "key"))
        left = rows.agg(F.count("*").alias("rows"), F.sum(F.col("pairs") * (F.col("label") == F.col("main")).cast("int")).alias("pairs")).first()
        if not left["rows"]:
            break
        if not new or left["pairs"] <= 4 * left["rows"]:
            # every pair that is not known to be connected and, by its distances from a common centre and its parity bits, may be linked
            rows = rows.join(sets.select("id", F.size("s").alias("n"), "parity"), "id").select("key", "id", "label", "centre", "d", "n", "parity")
            mine = rows.toDF("key", "a", "la", "ca", "da", "na", "pa")
            near = (F.col("ca") != F.col("centre")) | (F.abs(F.col("da") - F.col("d")) <= far + 1e-9)
            differ = sum(F.bit_count(F.col("pa")[i].bitwiseXOR(F.col("parity")[i])) for i in range(PARITY_BITS // 64))
            alike = (100 + similarity) * differ <= (100 - similarity) * (F.col("na") + F.col("n"))
            pairs = mine.join(rows.withColumnRenamed("id", "b"), "key").where(
                (F.col("a") < F.col("b")) & (F.col("la") != F.col("label")) & near & alike)
            links.append(compare(pairs.select("a", "b").distinct()).where("linked").select("a", "b"))
            break
        # members outside a key's largest group try one member of it, another in each key and turn
        asked = rows.where("label <> main").select("label", "main", F.col("other").alias("a"), F.col("id").alias("b"))
        tested = compare(asked.select("a", "b").distinct())
        found = tested.where("linked").select("a", "b")
        links.append(found)
        joined = materialize(asked.join(found, ["a", "b"]).groupBy(F.greatest("label", "main").alias("label")).agg(
            F.min(F.least("label", "main")).alias("to")))
        new = 10 * found.count() >= tested.count()  # another turn pays while many find their group
        rows = rows.join(joined, "label", "left").select("key", "id", F.coalesce("to", "label").alias("label"), "centre", "d")
    every = links[0]
    for more in links[1:]:
        every = every.union(more)
    return every


def near_duplicates(docs: DataFrame, size: int = 5, similarity: int = SIMILARITY, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links, its own included) and ``kept`` (it is that
    document). Documents are linked when their shingle sets have a Jaccard
    similarity of ``similarity`` per cent or more. Null and blank texts have no
    shingles and no links; rows with a null id are kept; rows that share an id
    stand for one document."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = materialize(sign_documents(docs, size))
    usable = signed.where("id is not null and n > 0")
    classes = materialize(usable.groupBy("mark").agg(F.min("id").alias("first")))
    keyed = usable.join(classes.select(F.col("first").alias("id"), "mark"), ["id", "mark"], "left_semi").select("id", "keys")
    found = components(find_links(keyed, docs, size, similarity))
    groups = classes.join(found, classes["first"] == found["id"], "left").select("mark", F.coalesce("component", "first").alias("component"))
    return (signed.select("id", "n", F.when(F.col("id").isNotNull(), F.col("mark")).alias("mark")).join(groups, "mark", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
