"""Pack tokenised documents into training sequences of a fixed capacity by the
sum-of-squares rule.

A document is its byte-pair tokens and one end token. One that is longer than a
sequence is cut into whole sequences and a shorter first piece; no other is cut.
Each piece then goes to the open sequence that leaves the sum of squares of
``open[gap]``, the numbers of open sequences by free room, smallest; a new one
is opened only where none has room. That keeps sequences of every gap at hand, so
that later pieces find one they fill exactly. Pieces come longest first.

Pieces are dealt at random into groups of bounded size, which tasks pack side by
side. Each group leaves a few sequences unfilled, about one in ten thousand."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from metrosense.llm.texts import unused_name
from metrosense.session import new_run_dir

VOCABULARY = "byte_bpe_50k"
END_TOKEN = 0
CAPACITY = 2048
#: Pieces packed together in one task, on average.
GROUP_PIECES = 200_000
#: The vocabulary's own rule for cutting text before pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of tokens that a task gathers before it hands them on.
BATCH_BYTES = 8_000_000


def byte_pair_encoder(folder: str | None = None, name: str = VOCABULARY) -> Callable[[], Callable[[str], np.ndarray]]:
    """Read a vocabulary, ``name``.tiktoken and ``name``.json, from a folder (by
    default the one that TOKENIZER_DIR names). The result travels to the tasks;
    called there, it gives the function from a text to its token ids.

    tiktoken encodes the texts, several times faster than tokenizers with the
    same ids. It refuses very long runs of white space; those texts go to tokenizers."""
    from tokenizers import Tokenizer

    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    with open(path + ".tiktoken", "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(path + ".json", encoding="utf-8") as text:
        settings = text.read()
    special = {t.content: i for i, t in Tokenizer.from_str(settings).get_added_tokens_decoder().items()}

    def build() -> Callable[[str], np.ndarray]:
        import tiktoken
        fast = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

        def encode(text: str) -> np.ndarray:
            try:
                return fast.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                return np.array(Tokenizer.from_str(settings).encode(text, add_special_tokens=False).ids, np.uint32)
        return encode
    return build


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Each document's tokens, in pieces of at most ``capacity``: its id,
    ``piece`` (from 0), ``start`` (tokens of the document before it), ``length``
    and ``tokens`` (ids as little-endian unsigned 32-bit numbers).

    A null or empty text is the end token alone. Rows that share an id, and
    rows without one, are documents of their own. Other columns are not carried."""
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    encoder = byte_pair_encoder(vocabulary)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, rows, size = encoder(), [], 0
        frame = lambda: pd.DataFrame(rows, columns=["id", "piece", "start", "length", "tokens"]).astype({"id": object})
        for pdf in batches:
            for key, text in zip(pdf["id"].astype(object), pdf["text"]):
                key = None if pd.isna(key) else key
                ids = np.append(encode(text) if isinstance(text, str) else [], END_TOKEN).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, end - capacity) if piece else 0
                    rows.append((key, piece, start, end - start, ids[start:end].tobytes()))
                    size += 4 * (end - start)
                    if size > BATCH_BYTES:
                        yield frame()
                        rows, size = [], 0
        if rows:
            yield frame()

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        cut, f"id {kind}, piece int, start bigint, length bigint, tokens binary")
    return found.withColumnRenamed("id", id_col)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (numbered from 0) and the offset in it of each piece, in the given order.

    Putting a piece of length s where the gap is g changes the sum of squares by
    2 * (open[g - s] - open[g] + 1), or, where it fills the sequence, by 1 - 2 * open[g]."""
    open_by_gap = np.zeros(capacity + 1, np.int64)
    members = [[] for _ in range(capacity + 1)]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = 0
    for i, length in enumerate(lengths.tolist()):
        room = open_by_gap[length:]
        change = 2 * (open_by_gap[:len(room)] - room + 1)
        change[0] = 1 - 2 * room[0]
        change[room == 0] = np.iinfo(np.int64).max
        left = int(change.argmin())
        gap = length + left
        if open_by_gap[gap]:
            chosen = members[gap].pop()
            open_by_gap[gap] -= 1
        else:
            chosen, gap, left = opened, capacity, capacity - length
            opened += 1
        sequence[i], offset[i] = chosen, capacity - gap
        if left:
            members[left].append(chosen)
            open_by_gap[left] += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES,
                length_col: str = "length") -> DataFrame:
    """The same rows with ``sequence_id`` and ``offset``, the piece's place in
    its sequence; columns of those names are replaced. Sequences have no gaps
    between pieces and hold at most ``capacity`` tokens.

    The pieces are first written to the shared folder, so that every attempt at
    a task sees the same rows. Only their lengths are then dealt out to be packed.
    Lengths must lie between 1 and ``capacity``."""
    spark, path = pieces.sparkSession, new_run_dir(pieces.sparkSession, "pieces")
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    row = unused_name("row", pieces.columns)
    pieces.select(*kept, F.monotonically_increasing_id().alias(row)).write.parquet(path)
    stored = spark.read.parquet(path)
    groups = -(-max(1, stored.count()) // group_pieces)

    def pack(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["length", "row"], ascending=[False, True])
        if len(pdf) and not 1 <= pdf["length"].iloc[-1] <= pdf["length"].iloc[0] <= capacity:
            raise ValueError(f"piece lengths must lie between 1 and {capacity}")
        sequence, offset = sum_of_squares(pdf["length"].to_numpy(), capacity)
        return pd.DataFrame({row: pdf["row"], "sequence_id": (key[0] << 32) + sequence, "offset": offset})

    places = (stored.select(F.col(row).alias("row"), F.col(length_col).cast("bigint").alias("length"),
                            F.pmod(F.xxhash64(row), F.lit(groups)).cast("bigint").alias("group"))
              .groupBy("group").applyInPandas(pack, f"`{row}` bigint, sequence_id bigint, offset bigint"))
    return stored.join(places, row).select(*kept, "sequence_id", "offset")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """Training sequences from packed pieces with their tokens: ``sequence_id``,
    ``length`` and ``tokens``, the pieces' tokens one after another."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), F.aggregate(
        parts, F.lit(b""), lambda all_of, part: F.concat(all_of, part["tokens"])).alias("tokens"))
