"""Station dimensions derived from the observation stores."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weather_stations(docs: DataFrame, require_precise: bool = False) -> DataFrame:
    """Distinct (wmo, name, latitude, longitude); register coordinates are
    used when both are present, else the feed's coarse ones.
    ``require_precise`` keeps only stations found in the register."""
    precise = F.col("precise_lat").isNotNull() & F.col("precise_lon").isNotNull()
    if require_precise:
        docs = docs.where(precise)
    rows = docs.select("wmo", "name",
                       F.when(precise, F.col("precise_lat")).otherwise(F.col("lat")).alias("latitude"),
                       F.when(precise, F.col("precise_lon")).otherwise(F.col("lon")).alias("longitude"))
    return rows.na.drop().distinct()


def unique_weather_stations(stations: DataFrame) -> DataFrame:
    """One row per WMO: its smallest name (then latitude, longitude), and the
    number of distinct names."""
    g = stations.groupBy("wmo").agg(
        F.min(F.struct("name", "latitude", "longitude")).alias("b"),
        F.count_distinct("name").cast("int").alias("name_count"))
    return g.select("wmo", "b.name", "b.latitude", "b.longitude", "name_count")


def air_stations(air: DataFrame) -> DataFrame:
    cols = ["site_id", "site_name", "latitude", "longitude"]
    return air.select(*cols).na.drop().distinct()


@dataclass(frozen=True)
class Box:
    lat_min: float = -38.1
    lat_max: float = -37.5
    lon_min: float = 144.5
    lon_max: float = 145.5


MELBOURNE_BOX = Box()


def in_box(lat, lon, box: Box = MELBOURNE_BOX):
    return lat.between(box.lat_min, box.lat_max) & lon.between(box.lon_min, box.lon_max)


def station_bbox_filter(air_st: DataFrame, weather_st: DataFrame, box: Box = MELBOURNE_BOX) -> DataFrame:
    air = air_st.select(F.lit("air").alias("kind"), F.col("site_id").alias("station_id"),
                        F.col("site_name").alias("name"), "latitude", "longitude")
    wx = weather_st.select(F.lit("weather").alias("kind"), F.col("wmo").cast("string").alias("station_id"),
                           "name", "latitude", "longitude")
    both = air.unionByName(wx)
    return both.where(in_box(F.col("latitude"), F.col("longitude"), box))


def map_centre(markers: DataFrame) -> DataFrame:
    return markers.groupBy("kind").agg(F.avg("latitude").alias("centre_lat"),
                                       F.avg("longitude").alias("centre_lon"),
                                       F.count(F.lit(1)).alias("n_stations"))


def station_name_counts(stations: DataFrame) -> DataFrame:
    return (stations.groupBy("name").agg(F.count(F.lit(1)).alias("station_count"))
            .orderBy(F.desc("station_count"), F.asc("name")))


def weather_name_history(docs: DataFrame) -> DataFrame:
    """Per WMO and reported name: first and last local observation time and
    the number of rows, with how many names the WMO has used."""
    from pyspark.sql.window import Window
    from metrosense.functions.timeparse import compact_local
    ts = compact_local(F.col("local_date_time_full"))
    g = (docs.where(F.col("wmo").isNotNull() & F.col("name").isNotNull())
         .groupBy("wmo", "name").agg(F.min(ts).alias("first_seen"), F.max(ts).alias("last_seen"),
                                     F.count(F.lit(1)).alias("n_obs")))
    # One row per (station, name): the window runs over a station's names only.
    names = F.count(F.lit(1)).over(Window.partitionBy("wmo"))
    return g.select("wmo", "name", "first_seen", "last_seen", "n_obs", names.cast("int").alias("names_used"))
