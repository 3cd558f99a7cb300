"""Mixing sources to target weights by hierarchical budgeting.

A tree of domains, languages and sources shares out a budget of tokens. Each
node gets its weight's share of its parent's budget. A node that can't fill its
share leaves the rest to its siblings, by their weights; only what a whole
family can't use goes to the siblings of its parent, and so on upwards. Each
leaf then reads its documents in a seeded order, epoch after epoch, each epoch
in an order of its own, and takes the prefix that its budget pays for.

All of it is DataFrame work. Texts are not shuffled: a leaf's prefix becomes a
cut on a hash of the document's id, and documents are compared with it where
they are read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from metrosense.session import materialize

LEVELS = ("domain", "lang", "source")
#: Documents in one slice of a leaf's order: prefixes are counted by slice, then inside one slice.
SLICE_DOCS = 5_000
#: Leaf tables of at most this many rows are broadcast; larger ones are joined by shuffle.
BROADCAST_LEAVES = 50_000


def share_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Replace each child's ``budget`` (its parent's) by its own: ``weight``
    times a level that is the same for all children, but at most ``capacity``.
    Counting the children that fill up first (least capacity per weight), the
    level is the highest at which the rest could share what is left."""
    family = Window.partitionBy(*parent or [F.lit(0)])
    order = family.orderBy("full_at", *LEVELS[:len(parent) + 1])
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
    return (nodes.withColumn("full_at", F.coalesce(F.try_divide("capacity", "weight"), F.lit(float("inf"))))
            .withColumn("level", F.try_divide(left, F.sum("weight").over(rest)))
            .withColumn("level", F.coalesce(F.max("level").over(family), F.lit(0.0)))
            .withColumn("budget", F.least(F.col("capacity"), F.col("weight") * F.col("level")))
            .drop("full_at", "level"))


def leaf_budgets(leaves: DataFrame, weights: dict[str, Column], epochs: int, budget_share: float) -> DataFrame:
    """Add each leaf's ``budget`` in tokens. leaves: LEVELS and ``tokens``;
    weights: per level, a node's weight among its siblings (absent: all alike;
    null or negative: none)."""
    below = leaves.withColumns({"tokens": F.col("tokens").cast("double"), "capacity": F.col("tokens").cast("double") * epochs})
    tree = []
    for depth in range(len(LEVELS), 0, -1):  # what a node can take: nothing without a weight, else what its children can
        weight = weights.get(LEVELS[depth - 1], F.lit(1.0)).cast("double")
        below = (below.groupBy(*LEVELS[:depth]).agg(F.sum("tokens").alias("tokens"), F.sum("capacity").alias("capacity"))
                 .withColumn("weight", F.greatest(F.coalesce(weight, F.lit(0.0)), F.lit(0.0)))
                 .withColumn("capacity", F.when(F.col("weight") > 0, F.col("capacity")).otherwise(0.0)))
        tree.insert(0, below)
    above = None
    for depth, nodes in enumerate(tree, 1):
        parent = list(LEVELS[:depth - 1])
        if parent:
            nodes = nodes.join(above.select(*parent, "budget"), parent)
        else:
            every = Window.partitionBy(F.lit(0))
            nodes = nodes.withColumn("budget", F.least(F.sum("capacity").over(every), budget_share * F.sum("tokens").over(every)))
        above = share_out(nodes, parent)
    return leaves.join(above.select(*LEVELS, "budget"), list(LEVELS))


def mix_sources(docs: DataFrame, domain: Column, weights: dict[str, Column], budget_share: float, epochs: int = 4,
                seed: int = 11, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                source_col: str = "source") -> DataFrame:
    """Documents of the mixture: the columns of ``docs`` plus ``mix_domain``,
    ``mix_epoch`` (from 0; a document may recur in later epochs) and
    ``mix_tokens`` (the leading tokens of it that count, all but for the
    last document of a leaf).

    The budget is ``budget_share`` times all tokens, runs of characters other
    than white space. No leaf gives more than ``epochs`` times its tokens. Null
    domains, languages and sources count as empty text. Documents without
    tokens (null or blank texts) are not taken; rows that share an id are taken
    together. Columns of the added names are replaced."""
    text = F.col(text_col)
    leaf = {"domain": domain, "lang": F.col(lang_col), "source": F.col(source_col)}
    leaf = {name: F.coalesce(c.cast("string"), F.lit("")) for name, c in leaf.items()}
    sizes = materialize(docs.select(F.col(id_col).alias("id"), *(c.alias(n) for n, c in leaf.items()), F.coalesce(
        F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint").alias("tokens")).where("tokens > 0"))

    leaves = sizes.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("docs"))
    plan = materialize(leaf_budgets(leaves, weights, epochs, budget_share).select(
        *LEVELS, F.floor(F.col("budget") / F.col("tokens")).cast("int").alias("full"),
        F.ceil(F.col("budget") - F.floor(F.col("budget") / F.col("tokens")) * F.col("tokens")).alias("rest"),
        F.ceil(F.col("docs") / SLICE_DOCS).alias("slices")))
    few = F.broadcast if plan.count() <= BROADCAST_LEAVES else lambda table: table

    # the last, partial epoch: find the slice and then the document at which its tokens are spent
    place = lambda key: F.xxhash64(F.lit(seed), "full", key)
    part = F.floor((F.col("place") / 2.0 ** 64 + 0.5) * F.col("slices"))
    placed = sizes.join(few(plan.where("rest > 0")), list(LEVELS)).withColumn("place", place("id")).withColumn("slice", part)
    slices = placed.groupBy(*LEVELS, "slice").agg(F.sum("tokens").alias("n"), F.first("rest").alias("rest"))
    running = Window.partitionBy(*LEVELS).orderBy("slice")
    crossed = (slices.withColumn("before", F.sum("n").over(running) - F.col("n"))
               .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("n") >= F.col("rest")))
               .select(*LEVELS, "slice", "before"))
    ordered = Window.partitionBy(*LEVELS).orderBy("place", "id")
    cuts = (placed.join(few(crossed), [*LEVELS, "slice"])
            .withColumn("total", F.col("before") + F.sum("tokens").over(ordered)).where("total >= rest")
            .groupBy(*LEVELS).agg(F.min(F.struct("place", "id", F.greatest(
                F.lit(0), F.col("tokens") - F.col("total") + F.col("rest")).alias("take"))).alias("cut")))
    plan = materialize(plan.join(cuts, list(LEVELS), "left"))

    added = ("mix_domain", "mix_epoch", "mix_tokens")
    at = F.struct(place("id").alias("place"), "id")
    last = F.struct(F.col("cut.place").alias("place"), F.col("cut.id").alias("id"))
    taken = F.col("full") + F.coalesce((at <= last).cast("int"), F.lit(0))
    # the document travels as one column, so that none of its names can clash with those used here
    wanted = docs.where(text.rlike(r"\S")).select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.col(id_col).alias("id"), *(c.alias(n) for n, c in leaf.items()))
    return (wanted.join(few(plan.select(*LEVELS, "full", "cut")), list(LEVELS))
            .withColumn("mix_epoch", F.explode(F.when(taken > 0, F.sequence(F.lit(0), taken - 1)).otherwise(F.array().cast("array<int>"))))
            .withColumn("mix_tokens", F.when((F.col("mix_epoch") == F.col("full")) & (at == last), F.col("cut.take"))
                        .otherwise(F.regexp_count(F.col("doc")[text_col], F.lit(r"\S+")).cast("bigint")))
            .select(*(F.col("doc")[c].alias(c) for c in docs.columns if c not in added),
                    F.col("domain").alias("mix_domain"), "mix_epoch", "mix_tokens"))
