"""Region-level joins: nearest stations to each region's centroid, the
stations' yearly statistics, census counts and hand-picked overrides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrosense.functions.periods import Period
from metrosense.functions.timeparse import iso_local
from metrosense.operators import spatial, stations, summaries
from metrosense.functions.geo import pairs_to_line
from metrosense.operators.filters import with_stored_pairs

DEFAULT_OVERRIDES = {"Ashby_Bypass": "200001444", "Tarrin_Hwy": "200001037"}
STATS_YEAR = Period(2024)


def segment_lines(traffic: DataFrame) -> DataFrame:
    """One line per road segment: the LineString of its latest row (then
    largest obs_id). The segment id is the obs_id text before '---'."""
    seg = F.split_part(F.col("obs_id"), F.lit("---"), F.lit(1))
    rows = with_stored_pairs(traffic.where(seg != "None"), "obs_id", "publishedTime")
    rows = rows.select(seg.alias("segment_id"), "obs_id", iso_local(F.col("publishedTime")).alias("ts"), "pairs")
    best = rows.groupBy("segment_id").agg(F.max(F.struct("ts", "obs_id", "pairs")).alias("b"))
    return best.select("segment_id", pairs_to_line(F.col("b.pairs")).alias("line"))


def nearest_region(lines: DataFrame, key: str, boundaries: DataFrame, centroids: DataFrame) -> DataFrame:
    near = spatial.nearest_region(lines, key, boundaries)
    names = boundaries.select("sa2_code21", "sa2_name21")
    return (near.join(names, "sa2_code21", "left").join(centroids.select("sa2_code21", "centroid_lat", "centroid_lon"),
                                                       "sa2_code21", "left")
            .select(key, "sa2_code21", "sa2_name21", "distance_deg", "centroid_lat", "centroid_lon"))


def region_overrides(spark: SparkSession, boundaries: DataFrame, centroids: DataFrame,
                     overrides: dict[str, str] = DEFAULT_OVERRIDES) -> DataFrame:
    """Hand-picked region per freeway key, with name and centroid (null when
    the code names no region)."""
    table = spark.createDataFrame(sorted(overrides.items()), "freeway_key string, sa2_code21 string")
    return (table.join(boundaries.select("sa2_code21", "sa2_name21"), "sa2_code21", "left")
            .join(centroids.select("sa2_code21", "centroid_lat", "centroid_lon"), "sa2_code21", "left")
            .select("freeway_key", "sa2_code21", "sa2_name21", "centroid_lat", "centroid_lon"))


def nearest_air_station(centroids: DataFrame, air: DataFrame, keys=("sa2_code21",),
                        lat="centroid_lat", lon="centroid_lon") -> DataFrame:
    cands = stations.air_stations(air)
    return spatial.nearest_station(centroids, list(keys), lat, lon, cands, "latitude", "longitude",
                                   ["site_id", "site_name"])


def nearest_weather_station(centroids: DataFrame, docs: DataFrame, keys=("sa2_code21",),
                            lat="centroid_lat", lon="centroid_lon") -> DataFrame:
    cands = stations.weather_stations(docs)
    return spatial.nearest_station(centroids, list(keys), lat, lon, cands, "latitude", "longitude",
                                   ["wmo", "name"])


def weather_stats_by_wmo(docs: DataFrame, period: Period = STATS_YEAR) -> DataFrame:
    return summaries.weather_summary(docs, period).drop("period_start", "period_end")


def pm25_stats_by_site(air: DataFrame, period: Period = STATS_YEAR) -> DataFrame:
    return summaries.pm25_summary(air, period).drop("period_start", "period_end")


def attach_station_stats(boundaries: DataFrame, centroids: DataFrame, docs: DataFrame, air: DataFrame,
                         period: Period = STATS_YEAR) -> DataFrame:
    wx = nearest_weather_station(centroids, docs).select("sa2_code21", "wmo")
    aq = nearest_air_station(centroids, air).select("sa2_code21", "site_id")
    base = (boundaries.select("sa2_code21").join(wx, "sa2_code21", "left").join(aq, "sa2_code21", "left"))
    out = (base.join(weather_stats_by_wmo(docs, period), "wmo", "left")
           .join(pm25_stats_by_site(air, period), "site_id", "left"))
    return out.select("sa2_code21", "wmo", "site_id", "avg_temperature", "max_temperature", "min_temperature",
                      "avg_wind_speed_kmh", "max_wind_speed_kmh", "min_wind_speed_kmh",
                      "avg_pm25", "max_pm25", "min_pm25")


def attach_vehicle_census(boundaries: DataFrame, census: DataFrame) -> DataFrame:
    """Census counts per region by exact code text. The census is a bounded
    reference table (one row per statistical area), so it is broadcast."""
    c = census.select(F.col("sa2_code").alias("sa2_code21"),
                      F.col("total_dwellings").alias("Total_Dwellings"),
                      F.col("num_mot_veh_per_dwg_tot_dwgs").cast("double").alias("num_mot_veh_per_dwg_tot_dwgs"))
    return boundaries.select("sa2_code21", "sa2_name21").join(F.broadcast(c), "sa2_code21", "left")
