"""Vehicle census records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrosense.schemas import CENSUS_BODY_SCHEMA


def vehicle_census(records: DataFrame) -> DataFrame:
    """One row per statistical-area code; a repeated code keeps its record
    with the largest ``record_id`` (nulls included). Source keys carry a
    leading space; codes are trimmed."""
    doc = F.from_json("body", CENSUS_BODY_SCHEMA)
    rows = records.select("record_id", doc.alias("d")).select(
        "record_id",
        F.regexp_replace(F.col("d").getField(" sa2_code_2021"), r"^\s+|\s+$", "").alias("sa2_code"),
        F.col("d").getField(" total_dwellings").try_cast("int").alias("total_dwellings"),
        F.col("d").getField("num_mot_veh_per_dwg_tot_dwgs").try_cast("int").alias("num_mot_veh_per_dwg_tot_dwgs"),
    ).where(F.col("sa2_code").isNotNull() & (F.col("sa2_code") != ""))
    best = rows.groupBy("sa2_code").agg(
        F.max_by(F.struct("total_dwellings", "num_mot_veh_per_dwg_tot_dwgs"), F.col("record_id")).alias("b"))
    return best.select("sa2_code", "b.total_dwellings", "b.num_mot_veh_per_dwg_tot_dwgs")
