"""What lasting tables need to be loaded again and again: a log of the loads
they took, and staged copies that are deleted after use."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from metrosense.session import new_run_dir

LOG_COLUMNS = {"number": "bigint", "run": "string", "mark": "string", "done": "boolean", "payloads": "bigint",
               "appended": "bigint", "parts": "array<string>"}
LOG_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in LOG_COLUMNS.items())


class LoadLog:
    """The loads of one table, kept beside it in the folder ``path``.

    A load begins with a mark of its own, under which it writes, and counts from
    the moment it is logged as done. What a stopped load wrote is never read, so the
    run can be repeated under a new mark. One writer at a time is assumed."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _write(self, *values) -> None:
        number = len(self._rows())
        cells = (F.lit(v).cast(kind).alias(name) for v, (name, kind) in zip((number, *values), LOG_COLUMNS.items()))
        self.spark.range(1, numPartitions=1).select(*cells).write.mode("append").parquet(self.path)

    def _rows(self) -> list[Row]:
        if not folder_exists(self.spark, self.path):
            return []
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.path).collect()

    def begin(self, run: str) -> str:
        mark = uuid.uuid4().hex
        self._write(run, mark, False, None, None, None)
        return mark

    def finish(self, run: str, mark: str, payloads: int | None = None, appended: int | None = None,
               parts: list[str] | None = None) -> None:
        self._write(run, mark, True, payloads, appended, parts)

    def done(self) -> dict[str, Row]:
        """The finished load of each run, in the order in which they finished."""
        return {r["run"]: r for r in sorted(self._rows(), key=lambda r: r["number"]) if r["done"]}

    def stopped(self) -> list[str]:
        """Marks of loads that began and did not finish; rows under them don't count."""
        rows = self._rows()
        return sorted({r["mark"] for r in rows} - {r["mark"] for r in rows if r["done"]})


def _located(spark: SparkSession, path: str) -> tuple:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def folder_exists(spark: SparkSession, path: str) -> bool:
    files, target = _located(spark, path)
    return files.exists(target)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run."""
    files, target = _located(spark, path)
    files.delete(target, True)


class Staging:
    """Staged copies in the shared folder, deleted when the block ends:

        with Staging(spark) as stage:
            parsed = stage(parse(payloads))   # written once, read as often as needed
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.folders = spark, []

    def __enter__(self) -> Staging:
        return self

    def __call__(self, df: DataFrame) -> DataFrame:
        self.folders.append(new_run_dir(self.spark, "staged"))
        df.write.parquet(self.folders[-1])
        return self.spark.read.schema(df.schema).parquet(self.folders[-1])

    def __exit__(self, *_) -> None:
        for folder in self.folders:
            delete_folder(self.spark, folder)
