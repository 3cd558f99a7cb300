"""Lasting tables with one row per key, in which newer rows replace or extend older ones."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metrosense.operators.loads import LoadLog, Staging, delete_folder

PART, LOAD = "table_part", "table_load"


class KeyedTable:
    """A table under ``path`` whose rows lie in parts, such as days or hash
    buckets; ``part_of`` gives a row's part from its key.

    A run merges changes into the parts that they touch and writes those anew; all
    others stay as they are. Readers see a run's parts, all at once, when the log says that it is
    done; a stopped run can be repeated, and one that is done is not repeated. The files that a
    run replaced are deleted with the next run, if this object wrote them."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str, part_of: Column):
        self.spark, self.path, self.part_of = spark, path.rstrip("/"), part_of
        self.schema = spark.createDataFrame([], schema).schema
        self.log = LoadLog(spark, f"{self.path}/_loads")
        self.written, self.replaced = set(), []

    def parts(self) -> dict[str, str]:
        """The load that holds each part."""
        return {part: done["mark"] for done in self.log.done().values() for part in done["parts"]}

    def current(self, only: list[str] | None = None) -> DataFrame:
        """The table as the last finished run left it, or those parts of it."""
        return self._read(only).drop(LOAD)

    def _read(self, only: list[str] | None = None) -> DataFrame:
        holders = {part: mark for part, mark in self.parts().items() if only is None or part in only}
        schema = T.StructType([*self.schema.fields, T.StructField(LOAD, T.StringType()), T.StructField(PART, T.StringType())])
        if not holders:
            return self.spark.createDataFrame([], schema).drop(PART)
        paths = [f"{self.path}/{LOAD}={mark}/{PART}={part}" for part, mark in holders.items()]
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths).drop(PART)

    def merge(self, run: str, changes: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame],
              base: DataFrame | None = None) -> None:
        """Replace the parts that ``changes`` touches by ``combine(stored rows, changes)``,
        which must keep every key. A table without rows starts from ``base``."""
        if run in self.log.done():
            return
        held = self.parts()
        part = F.coalesce(self.part_of, F.lit("none"))
        with Staging(self.spark) as stage:
            changes = stage(changes)
            keys = changes if held or base is None else changes.unionByName(base, allowMissingColumns=True)
            touched = sorted(r[0] for r in keys.select(part.alias(PART)).distinct().collect())
            stored = self.current(touched) if held or base is None else base
            mark = self.log.begin(run)
            (combine(stored, changes).select(*self.schema.names, part.alias(PART)).hint("rebalance", PART)
             .write.partitionBy(PART).parquet(f"{self.path}/{LOAD}={mark}"))
            self.log.finish(run, mark, parts=touched)
        for folder in self.replaced:
            delete_folder(self.spark, folder)
        folders = {p: f"{self.path}/{LOAD}={m}/{PART}={p}" for p, m in held.items() if p in touched}
        self.replaced = [f for f in folders.values() if f in self.written]
        self.written |= {f"{self.path}/{LOAD}={mark}/{PART}={p}" for p in touched}

    def in_last_run(self) -> DataFrame:
        """The current rows with ``rewritten``: whether the last run wrote their part."""
        last = list(self.log.done().values())
        is_last = F.col(LOAD) == last[-1]["mark"] if last else F.lit(False)
        return self._read().withColumn("rewritten", is_last).drop(LOAD)


def latest(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key, the last by ``order``, whole: its nulls don't give way to
    older values. ``max_by`` aggregates partially before the shuffle."""
    values = [c for c in rows.columns if c not in key]
    best = rows.groupBy(*key).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("last"))
    return best.select(*key, *(F.col("last")[v].alias(v) for v in values)).select(*rows.columns)
