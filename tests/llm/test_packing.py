import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from metrosense.llm.packing import byte_pair_encoder, pack_pieces, packed_sequences, sum_of_squares, token_pieces


def plain_packing(lengths, capacity):
    """Try every gap for every piece and compare whole sums of squares."""
    gaps, filled = [], []
    for length in lengths:
        count = Counter(g for g in gaps if g)

        def squares(gap):
            after = Counter(count)
            after[gap] -= 1
            after[gap - length] += 1
            return sum(n * n for g, n in after.items() if g)

        open_gaps = sorted(g for g in count if g >= length)
        if open_gaps:
            gap = min(open_gaps, key=squares)
            gaps[gaps.index(gap)] = gap - length
        else:
            gap = capacity
            gaps.append(capacity - length)
        filled.append(gap)
    return len(gaps), filled


@pytest.mark.parametrize("capacity", [1, 7, 40])
def test_each_piece_goes_where_the_sum_of_squares_is_least(capacity):
    rng = np.random.default_rng(capacity)
    lengths = np.sort(rng.integers(1, capacity + 1, 300))[::-1]
    sequence, offset = sum_of_squares(lengths, capacity)
    n, gaps = plain_packing(lengths.tolist(), capacity)
    assert sequence.max() + 1 == n
    assert (capacity - offset).tolist() == gaps


def test_tokens_equal_those_of_the_tokenizers_library():
    encode = byte_pair_encoder()()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["", "plain words, don't they?", "a  b\n\n\tc   \u0085x", "ünï 漢字 🙂 ½ ²", "end<|endoftext|> of text", " " * 300_000, "x" * 3000]
    for text in texts:
        assert encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_documents_come_back_whole_from_the_sequences(spark, odd_docs):
    pieces = token_pieces(odd_docs.withColumnRenamed("id", "Row"), capacity=64)
    packed = pack_pieces(pieces, capacity=64).cache()
    assert packed.count() == pieces.count()
    joined = packed.join(packed_sequences(packed).withColumnsRenamed({"length": "size", "tokens": "all"}), "sequence_id")
    rows = joined.withColumn("there", F.expr("substring(all, 4 * offset + 1, 4 * length)")).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    for doc, text in texts.items():
        mine = sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["piece"])
        assert [r["piece"] for r in mine] == list(range(len(mine)))
        assert all(r["length"] == 64 for r in mine[1:]) and all(r["size"] <= 64 for r in mine)
        assert [r["start"] for r in mine] == [sum(m["length"] for m in mine[:i]) for i in range(len(mine))]
        ids = np.frombuffer(b"".join(r["there"] for r in mine), "<u4")
        assert ids.tolist() == [*plain.encode(text, add_special_tokens=False).ids, 0]


def test_any_number_of_groups_fills_sequences_without_gaps(spark):
    pieces = spark.range(3000).selectExpr("id", "1 + pmod(xxhash64(id), 60) as length", "'kept' as row", "0 as offset")
    for size in (100, 10_000):
        packed = pack_pieces(pieces, capacity=100, group_pieces=size).toPandas().sort_values(["sequence_id", "offset"])
        assert sorted(packed["id"]) == list(range(3000)) and set(packed["row"]) == {"kept"}
        ends = packed.groupby("sequence_id")["length"].cumsum()
        assert (packed["offset"] == ends - packed["length"]).all() and ends.max() <= 100
    assert packed["sequence_id"].nunique() <= -(-packed["length"].sum() // 100) + 3


def test_empty_tables_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id int, text string")
    assert pack_pieces(token_pieces(docs.where("doc_id = 7"))).count() == 0
    packed = pack_pieces(token_pieces(docs)).collect()
    assert sorted((r["doc_id"] or 0, r["length"]) for r in packed) == [(0, 1), (1, 2), (1, 2)]
    with pytest.raises(Exception, match="between 1 and 4"):
        pack_pieces(spark.range(1).selectExpr("5 as length"), capacity=4).collect()
