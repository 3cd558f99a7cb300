"""Access to the stored tables by name.

Every table is a Parquet dataset ``<base_dir>/<name>.parquet``. Reading through
here keeps Catalyst's column pruning and predicate pushdown intact: callers
select and filter afterwards and the scan only reads what they use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))
