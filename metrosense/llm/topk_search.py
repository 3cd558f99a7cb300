"""Exact top-k search by distributed histogram selection.

Every query is scored against every row. Which score is a query's k-th highest
is found without moving scores: tasks send counts of scores per bin, bins that
can't hold the k-th score aside, and each pass divides the bin that does until
it is one score wide. A last pass keeps the rows at or above that score, and
ties go to the smaller id.

Vectors are compared in blocks: a task holds one block of queries and one of
rows, so memory is bounded however many there are."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from metrosense.session import materialize

SCALE = 256
QUERY_BLOCK, ROW_BLOCK = 2_048, 16_384
BINS = 512
EXACT = 2.0 ** 53
LONG = 2 ** 63 - 2 ** 56  # scores beyond, which hardly fit a long, are held here


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """id, v (array<double>) and its length d. Rows with a null id, a null
    vector or a null or non-finite component are left out; of several vectors
    with one id the smallest stays."""
    v = F.col(vector_col).cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (vectors.where(F.col(id_col).isNotNull() & v.isNotNull() & F.forall(v, finite))
            .groupBy(F.col(id_col).alias("id")).agg(F.min(v).alias("v")).withColumn("d", F.size("v")))


def inner_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer inner products of whole-numbered vectors, within +-LONG."""
    if not queries.shape[1]:
        return np.zeros((len(queries), len(rows)), np.int64)
    most = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * queries.shape[1]
    if most < EXACT:
        return (queries @ rows.T).astype(np.int64)
    exact = np.array([[int(x) for x in q] for q in queries], object) @ np.array([[int(x) for x in r] for r in rows], object).T
    return np.clip(exact, -LONG, LONG).astype(np.int64)


def whole(vectors: pd.Series) -> np.ndarray:
    return np.floor(SCALE * np.stack(vectors.to_numpy()).astype(float))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """For each query the k rows of highest score, all if there are fewer:
    query_id, rank (from 1), id and score. Both tables hold ids and vectors; a
    row with the query's own id is no candidate, nor is one of another length.
    Components x count as floor(256 * x)."""
    rows = materialize(usable_vectors(vectors, id_col, vector_col))
    asked = materialize(usable_vectors(queries, id_col, vector_col))
    kind = rows.schema["id"].dataType.simpleString()
    row_blocks, query_blocks = (max(1, -(-t.count() // size)) for t, size in ((rows, ROW_BLOCK), (asked, QUERY_BLOCK)))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.withColumn("rb", block(row_blocks)).withColumn("qb", every(query_blocks))
    asked = asked.withColumn("qb", block(query_blocks)).withColumn("rb", every(row_blocks))
    norm = F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)))
    longest, widest, ask = rows.agg(norm).first()[0], asked.agg(F.max("d")).first()[0] or 0, asked.agg(norm).first()[0]
    reach = 1
    if longest is not None and ask is not None:  # rounding down moves a vector by the root of its length at most
        reach = int(min(LONG, (SCALE * longest + widest ** 0.5) * (SCALE * ask + widest ** 0.5) + 1))

    def paired(table: DataFrame, work, schema: str) -> DataFrame:
        """work(query ids, their low and width, row ids, scores) on each pair of blocks."""
        def on(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
            parts = []
            if len(left) and len(right):
                ids, matrix = right["id"].to_numpy(), whole(right["v"])
                for i in range(0, len(left), 128):
                    some = left.iloc[i:i + 128]
                    parts.append(work(some, ids, inner_products(whole(some["v"]), matrix)))
            return pd.concat(parts) if parts else pd.DataFrame({c.split()[0]: [] for c in schema.split(", ")})

        return table.groupBy("qb", "rb", "d").cogroup(rows.groupBy("qb", "rb", "d")).applyInPandas(on, schema)

    def histogram(some: pd.DataFrame, ids: np.ndarray, scores: np.ndarray) -> pd.DataFrame:
        """Counts of the highest bins of each query, down to the block's own k-th score."""
        low, width = (some[c].to_numpy()[:, None] for c in ("low", "width"))
        inside = (scores >= low) & (ids[None, :] != some["id"].to_numpy()[:, None])
        distance = (scores - low).view(np.uint64)  # it may pass the range of a signed number
        bins = np.where(inside, np.minimum(distance // width.astype(np.uint64), BINS).astype(np.int64), -1) + 1  # bin BINS: above the range
        counts = np.bincount((np.arange(len(some))[:, None] * (BINS + 2) + bins).ravel(), minlength=len(some) * (BINS + 2))
        counts = counts.reshape(len(some), -1)[:, 1:]
        above = counts[:, ::-1].cumsum(1)[:, ::-1] - counts
        q, b = np.nonzero((counts > 0) & (above < k))
        return pd.DataFrame({"id": some["id"].to_numpy()[q], "bin": b, "n": counts[q, b]})

    # start from the whole range of possible scores
    width = -(-(2 * reach + 1) // BINS)
    edges = asked.select("id").distinct().withColumns({"low": F.lit(-reach).cast("bigint"), "width": F.lit(width).cast("bigint")})
    while True:
        table = asked.join(edges, "id")
        if width == 0:
            break
        counts = paired(table, histogram, f"id {kind}, bin int, n bigint").groupBy("id", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("id").orderBy(F.desc("bin"))
        reached = counts.withColumn("total", F.sum("n").over(down)).groupBy("id").agg(
            F.coalesce(F.max(F.when(F.col("total") >= k, F.col("bin"))), F.min("bin")).alias("bin"))
        narrower = -(-width // BINS) if width > 1 else 0
        edges = materialize(edges.join(reached, "id").select(
            "id", (F.col("low") + F.col("bin") * F.col("width")).alias("low"), F.lit(max(narrower, 1)).cast("bigint").alias("width")))
        width = narrower

    def keep(some: pd.DataFrame, ids: np.ndarray, scores: np.ndarray) -> pd.DataFrame:
        """Scores at or above the k-th; of a block's ties only the k smallest ids can count."""
        parts = []
        for query, low, line in zip(some["id"], some["low"], scores):
            at = np.flatnonzero((line >= low) & (ids != query))
            at = at[np.lexsort((ids[at], -line[at]))[:k]]
            parts.append(pd.DataFrame({"query_id": query, "id": ids[at], "score": line[at]}))
        return pd.concat(parts)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = paired(table, keep, f"query_id {kind}, id {kind}, score bigint")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
