"""Idempotent loading into append-only observation stores.

A store is a base table (what is already stored) plus a folder of appended
rows partitioned by date. Loading a batch keeps, per observation id, its
first arrival, drops ids the store already holds, and appends the rest: a
replayed or partly re-run batch therefore appends nothing twice."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metrosense.operators.loads import LoadLog, Staging, folder_exists

# A load plan takes payloads, the store's keys (a frame, or a function of the
# candidates and their partition date, see ObservationStore.keys_for) and a
# function that stages a frame; it returns the rows to append and the rejects.
LoadPlan = Callable[[DataFrame, object, Callable[[DataFrame], DataFrame]], tuple[DataFrame, DataFrame]]

MARK = "load_mark"
BASE_KEYS = "keys of the base table"


def first_arrivals(candidates: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """One row per ``key``: the candidate that is first by ``order``.

    ``min_by`` aggregates partially on the map side, so a key repeated in a
    large share of the batch is reduced before the shuffle."""
    g = candidates.groupBy(key).agg(
        F.min_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order])).alias("_first"))
    return g.select(key, *[F.col("_first")[v].alias(v) for v in values])


def absent_from(rows: DataFrame, existing_keys: DataFrame, key: str) -> DataFrame:
    """Rows whose key the store does not hold.

    The store's key column is the large side. It is first semi-joined with the
    batch's keys, the small side, which AQE can broadcast once its size is
    known, so the stored keys are streamed past it rather than shuffled; only
    the matches meet the batch in the anti join. Only the key column of the
    store is ever read."""
    stored = existing_keys.select(key).where(F.col(key).isNotNull())
    seen = stored.join(rows.select(key), key, "left_semi")
    return rows.join(seen, key, "left_anti")


class ObservationStore:
    """An append-only store that lasts across sessions: an optional base table
    plus appended Parquet rows under ``path``, partitioned by ``date_column``.

    Every load is a run with a name. Its rows carry the load's mark and count once
    the log beside them says that it is done, so a run that was stopped can be repeated
    without loss or repeats, and one that is done is not repeated."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str = "obs_id",
                 date_column: str = "obs_date", base: DataFrame | None = None):
        self.spark, self.path, self.key, self.date_column = spark, path.rstrip("/"), key, date_column
        self.schema = T.StructType(list(schema.fields) + [T.StructField(MARK, T.StringType()),
                                                          T.StructField(date_column, T.DateType())])
        self.base, self.base_keys = base, f"{self.path}/_base_keys"
        self._ensure()
        self.log = LoadLog(spark, f"{self.path}/_loads")

    def _ensure(self) -> None:
        """Create the folder (with no rows) so readers find a valid table."""
        empty = self.spark.createDataFrame([], self.schema)
        empty.write.mode("append").partitionBy(self.date_column).parquet(self.path)

    def appended(self, run: str | None = None) -> DataFrame:
        """The rows of all finished loads, or of the one named ``run``."""
        rows = self.spark.read.schema(self.schema).parquet(self.path)
        if run is not None:
            rows = rows.where(F.col(MARK) == self.log.done()[run]["mark"])
        elif stopped := self.log.stopped():
            rows = rows.where(~F.coalesce(F.col(MARK), F.lit("")).isin(stopped))
        return rows.drop(MARK)

    def index_base(self, date_of_key: Callable[[Column], Column]) -> None:
        """Write the base table's keys by month, once in the life of the store, so
        that each load reads those of its own months instead of all."""
        if self.base is None or BASE_KEYS in self.log.done():
            return
        mark = self.log.begin(BASE_KEYS)
        month = F.date_format(date_of_key(F.col(self.key)), "yyyy-MM")
        (self.base.select(self.key, month.alias("month")).hint("rebalance", "month")
         .write.partitionBy("month").parquet(f"{self.base_keys}/{mark}"))
        self.log.finish(BASE_KEYS, mark)

    def _keys_of_base(self, dates: list | None) -> DataFrame:
        indexed = self.log.done().get(BASE_KEYS)
        if indexed is None or dates is None:
            return self.base.select(self.key)
        keys = self.spark.read.schema(f"{self.key} string, month string").parquet(f"{self.base_keys}/{indexed['mark']}")
        return keys.where(F.col("month").isin(sorted({f"{d:%Y-%m}" for d in dates}))).select(self.key)

    def keys(self, dates: list | None = None) -> DataFrame:
        """Stored keys; with ``dates``, only those date partitions of the
        appended rows are read (partition pruning)."""
        appended = self.appended()
        if dates is not None:
            appended = appended.where(F.col(self.date_column).isin(dates))
        appended = appended.select(self.key)
        if self.base is None:
            return appended
        return self._keys_of_base(dates).unionByName(appended)

    def keys_for(self, candidates: DataFrame, date: Column) -> DataFrame:
        """Stored keys that could collide with ``candidates``.

        The partition date is a function of the key, so a stored row with the
        same key lies in a partition of one of the candidates' dates; only
        those partitions are read. The dates of one batch are few, so the list
        is collected."""
        dates = [r[0] for r in candidates.select(date.alias("_d")).distinct().collect()]
        return self.keys([d for d in dates if d is not None])

    def append(self, rows: DataFrame, date: Column, run: str | None = None, payloads: int | None = None) -> int:
        """Append rows partitioned by date as the run of that name; returns their number.
        The rebalance hint lets AQE gather each date into few output tasks (few files per
        date folder) while still splitting a date that holds a large share of the batch."""
        run = run or uuid.uuid4().hex
        mark, counted = self.log.begin(run), Observation()
        cols = [f.name for f in self.schema.fields if f.name not in (self.date_column, MARK)]
        out = rows.select(*cols, F.lit(mark).alias(MARK), date.alias(self.date_column)).hint("rebalance", self.date_column)
        out.observe(counted, F.count(F.lit(1)).alias("n")).write.mode("append").partitionBy(self.date_column).parquet(self.path)
        appended = counted.get["n"]
        self.log.finish(run, mark, payloads, appended)
        return appended


def load_run(payloads: DataFrame, plan: LoadPlan, store: ObservationStore, date_of: Callable[[DataFrame], Column],
             rejects_path: str, run: str | None = None) -> int:
    """Load payloads into the store as the run of that name, keep their rejects,
    and return the number of rows appended. A run that is done already is left as it is."""
    if done := store.log.done().get(run):
        return done["appended"]
    with Staging(payloads.sparkSession) as stage:
        new, rejects = plan(payloads, store.keys_for, stage)
        append_rejects(rejects, rejects_path)
        return store.append(new, date_of(new), run, payloads.count())


def append_rejects(rejects: DataFrame, path: str) -> None:
    """Keep rejects that ``path`` does not hold yet: a payload that is taken
    again, or a load that is repeated, adds no second one."""
    spark = rejects.sparkSession
    if folder_exists(spark, path):
        known = spark.read.schema(rejects.schema).parquet(path).select(*(F.col(c).alias(f"known_{c}") for c in rejects.columns))
        same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in rejects.columns))
        rejects = rejects.join(known, same, "left_anti")
    rejects.write.mode("append").parquet(path)
