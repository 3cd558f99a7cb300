"""The freeway profile: per freeway, its peak segment, nearest statistical
area (or a hand-picked one), nearest air and weather stations to that area's
centroid, those stations' yearly statistics and the area's census counts.

It is one lazy plan; the fact tables are scanned for the peaks (traffic) and
for the yearly statistics (weather, air), everything else joins dimension-sized
frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrosense.functions.geo import linestring_wkt
from metrosense.functions.periods import Period
from metrosense.functions.text import key_of_name
from metrosense.operators import freeways, spatial
from metrosense.plans import regions as rj
from metrosense.session import materialize
from metrosense.sources.census import vehicle_census
from metrosense.sources.regions import region_boundaries

PROFILE_COLUMNS = [
    "Segment", "geometry", "freewayName", "segment_name", "max_congestion_index", "actual_travel_time",
    "Closest_SA2_Code", "Closest_SA2_Name", "Closest_SA2_Lat", "Closest_SA2_Lon",
    "Closest_Air_Quality_ID", "Closest_Air_Quality_Name", "Closest_Weather_Name", "Closest_Weather_ID",
    "Closest_Air_Quality_Distance_km", "Closest_Weather_Distance_km",
    "max_temperature", "avg_wind_speed_kmh", "max_wind_speed_kmh", "min_wind_speed_kmh",
    "avg_temperature", "min_temperature", "max_pm25", "avg_pm25", "min_pm25",
    "Total_Dwellings", "num_mot_veh_per_dwg_tot_dwgs",
]

PROFILE_SCHEMA = (
    "Segment string, geometry string, freewayName string, segment_name string, max_congestion_index double, "
    "actual_travel_time int, Closest_SA2_Code string, Closest_SA2_Name string, Closest_SA2_Lat double, "
    "Closest_SA2_Lon double, Closest_Air_Quality_ID string, Closest_Air_Quality_Name string, "
    "Closest_Weather_Name string, Closest_Weather_ID int, Closest_Air_Quality_Distance_km double, "
    "Closest_Weather_Distance_km double, max_temperature double, avg_wind_speed_kmh double, "
    "max_wind_speed_kmh double, min_wind_speed_kmh double, avg_temperature double, min_temperature double, "
    "max_pm25 double, avg_pm25 double, min_pm25 double, Total_Dwellings int, num_mot_veh_per_dwg_tot_dwgs double")


def build_profile(spark: SparkSession, peaks: DataFrame, sa2: DataFrame, air: DataFrame, docs: DataFrame,
                  census_records: DataFrame, overrides: dict[str, str] = rj.DEFAULT_OVERRIDES,
                  stats_period: Period = rj.STATS_YEAR) -> DataFrame:
    """Profile rows for ``peaks`` (``Segment``, ``freewayName`` and the peak
    columns of :func:`metrosense.operators.freeways.peaks_by`)."""
    # Regions and their centroids are reference-sized; parse them once.
    bounds = materialize(region_boundaries(sa2))
    cents = materialize(spatial.region_centroids(bounds))
    # One row per freeway: computed once from the traffic store, reused below.
    base = materialize(peaks.select("Segment", "freewayName", "segment_name", "max_congestion_index",
                                    "actual_travel_time", "line", linestring_wkt(F.col("line")).alias("geometry")))
    computed = rj.nearest_region(base.select("Segment", "line"), "Segment", bounds, cents)
    chosen = rj.region_overrides(spark, bounds, cents, overrides).select(
        F.col("freeway_key").alias("Segment"), "sa2_code21", "sa2_name21", "centroid_lat", "centroid_lon")
    # An override replaces the computed region of its freeway.
    computed = computed.join(chosen.select("Segment"), "Segment", "left_anti").select(
        "Segment", "sa2_code21", "sa2_name21", "centroid_lat", "centroid_lon")
    region = computed.unionByName(chosen.join(base.select("Segment"), "Segment", "left_semi"))
    prof = materialize(base.join(region, "Segment", "left"))
    aq = rj.nearest_air_station(prof.select("Segment", "centroid_lat", "centroid_lon"), air, keys=("Segment",))
    wx = rj.nearest_weather_station(prof.select("Segment", "centroid_lat", "centroid_lon"), docs, keys=("Segment",))
    prof = (prof.join(aq.withColumnRenamed("distance_km", "aq_km"), "Segment", "left")
            .join(wx.withColumnRenamed("distance_km", "wx_km"), "Segment", "left"))
    prof = (prof.join(rj.weather_stats_by_wmo(docs, stats_period), "wmo", "left")
            .join(rj.pm25_stats_by_site(air, stats_period), "site_id", "left"))
    counts = rj.attach_vehicle_census(bounds, vehicle_census(census_records)).select(
        "sa2_code21", "Total_Dwellings", "num_mot_veh_per_dwg_tot_dwgs")
    prof = prof.join(counts, "sa2_code21", "left")
    return prof.select(
        "Segment", "geometry", "freewayName", "segment_name", "max_congestion_index", "actual_travel_time",
        F.col("sa2_code21").alias("Closest_SA2_Code"), F.col("sa2_name21").alias("Closest_SA2_Name"),
        F.col("centroid_lat").alias("Closest_SA2_Lat"), F.col("centroid_lon").alias("Closest_SA2_Lon"),
        F.col("site_id").alias("Closest_Air_Quality_ID"), F.col("site_name").alias("Closest_Air_Quality_Name"),
        F.col("name").alias("Closest_Weather_Name"), F.col("wmo").alias("Closest_Weather_ID"),
        F.col("aq_km").alias("Closest_Air_Quality_Distance_km"), F.col("wx_km").alias("Closest_Weather_Distance_km"),
        "max_temperature", "avg_wind_speed_kmh", "max_wind_speed_kmh", "min_wind_speed_kmh",
        "avg_temperature", "min_temperature", "max_pm25", "avg_pm25", "min_pm25",
        "Total_Dwellings", "num_mot_veh_per_dwg_tot_dwgs")


def top_freeway_peaks(traffic: DataFrame, period: Period = Period(2024, 5), k: int = 10) -> DataFrame:
    return freeways.freeway_peaks(traffic, period, k).withColumnRenamed("freeway_key", "Segment")


def every_freeway_peaks(traffic: DataFrame, period: Period = Period(2024, 5)) -> DataFrame:
    """Peaks for every distinct non-null freeway name, with or without rows
    in the period."""
    names = traffic.where(F.col("freewayName").isNotNull()).select("freewayName").distinct()
    peaks = freeways.peaks_by(freeways.period_rows(traffic, period).where(F.col("freewayName").isNotNull()),
                              ["freewayName"])
    out = names.join(peaks, "freewayName", "left")
    return out.select(key_of_name(F.col("freewayName")).alias("Segment"), "freewayName", *freeways.PEAK_FIELDS)


#: Keeps outer white space, line breaks, and the difference between null and empty text.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
               "nullValue": "\\N"}


def write_profile_csv(profile: DataFrame, path: str) -> None:
    """The profile as one CSV folder with a header row; geometry is WKT text."""
    profile.select(*PROFILE_COLUMNS).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_profile_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a profile CSV back with declared types; white space around header
    names is trimmed. Header names are checked against the declared columns."""
    raw_header = spark.read.option("header", True).csv(path).columns
    trimmed = [c.strip() for c in raw_header]
    if trimmed != PROFILE_COLUMNS:
        raise ValueError(f"unexpected profile header: {raw_header}")
    df = (spark.read.schema(PROFILE_SCHEMA).options(**CSV_OPTIONS, multiLine=True, enforceSchema=True).csv(path))
    return df.toDF(*trimmed)
