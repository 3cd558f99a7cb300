"""Station reports and the combined map's marker table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrosense.functions.periods import Period, ntz_literal
from metrosense.functions.text import two_decimals
from metrosense.operators import stations, summaries
from metrosense.operators.filters import line_start_points

REPORT_PERIOD = Period(2024, 5)
WEATHER_STAT_COLUMNS = ["avg_temperature", "max_temperature", "min_temperature",
                        "avg_wind_speed_kmh", "max_wind_speed_kmh", "min_wind_speed_kmh"]
PM25_STAT_COLUMNS = ["avg_pm25", "max_pm25", "min_pm25"]


def air_station_report(air: DataFrame, period: Period = REPORT_PERIOD,
                       box: stations.Box = stations.MELBOURNE_BOX) -> DataFrame:
    st = stations.air_stations(air).where(stations.in_box(F.col("latitude"), F.col("longitude"), box))
    stats = summaries.pm25_summary(air, period).select("site_id", *PM25_STAT_COLUMNS)
    start, _ = period.echo()
    return st.join(stats, "site_id", "left").select(
        "site_id", "site_name", "latitude", "longitude",
        ntz_literal(start).cast("date").alias("period_start"), *PM25_STAT_COLUMNS)


def weather_station_report(docs: DataFrame, period: Period = REPORT_PERIOD,
                           box: stations.Box = stations.MELBOURNE_BOX) -> DataFrame:
    st = stations.weather_stations(docs).where(stations.in_box(F.col("latitude"), F.col("longitude"), box))
    stats = summaries.weather_summary(docs, period)
    return st.join(stats, "wmo", "left").select(
        "wmo", "name", "latitude", "longitude", "period_start", "period_end", *WEATHER_STAT_COLUMNS)


def station_comparison(spark: SparkSession, docs: DataFrame, air: DataFrame,
                       weather_ids: list[int] | None = None, air_ids: list[str] | None = None,
                       labels: dict[tuple[str, str], str] | None = None,
                       period: Period = REPORT_PERIOD) -> DataFrame:
    """Chosen weather and air stations' summaries for one period, stacked
    into one table; each selected station has a row even without data.
    The default air selection is the two smallest site ids of the store."""
    weather_ids = [80001, 80002] if weather_ids is None else weather_ids
    start, end = period.echo()
    wsel = spark.createDataFrame([(int(w),) for w in weather_ids], "wmo int")
    wrows = wsel.join(summaries.weather_summary(docs, period).drop("period_start", "period_end"), "wmo", "left")
    wrows = wrows.select(F.lit("weather").alias("kind"), F.col("wmo").cast("string").alias("station_id"),
                         *WEATHER_STAT_COLUMNS)
    if air_ids is None:
        asel = stations.air_stations(air).select("site_id").distinct().orderBy("site_id").limit(2)
    else:
        asel = spark.createDataFrame([(a,) for a in air_ids], "site_id string")
    arows = asel.join(summaries.pm25_summary(air, period).drop("period_start", "period_end"), "site_id", "left")
    arows = arows.select(F.lit("air").alias("kind"), F.col("site_id").alias("station_id"), *PM25_STAT_COLUMNS)
    both = wrows.unionByName(arows, allowMissingColumns=True)
    label = F.concat(F.col("kind"), F.lit(":"), F.col("station_id"))
    if labels:
        mapping = spark.createDataFrame([(k, s, v) for (k, s), v in labels.items()],
                                        "kind string, station_id string, label string")
        both = both.join(F.broadcast(mapping), ["kind", "station_id"], "left")
        label = F.coalesce(F.col("label"), label)
    return both.select("kind", "station_id", label.alias("label"),
                       ntz_literal(start).alias("period_start"), ntz_literal(end).alias("period_end"),
                       *WEATHER_STAT_COLUMNS, *PM25_STAT_COLUMNS)


def marker_layer(air_report: DataFrame, weather_report: DataFrame, profile: DataFrame) -> DataFrame:
    """Air (blue), weather (green) and freeway start (red) markers."""
    air = air_report.select(
        F.lit("air").alias("kind"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
        F.col("site_name").alias("tooltip"),
        F.concat(F.col("site_name"), F.lit(" (PM2.5: "), two_decimals(F.col("avg_pm25")),
                 F.lit(" µg/m³)")).alias("popup"),
        F.lit("blue").alias("colour"))
    wx = weather_report.select(
        F.lit("weather").alias("kind"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
        F.col("name").alias("tooltip"),
        F.concat(F.col("name"), F.lit(" (WMO: "), F.col("wmo").cast("string"), F.lit(")")).alias("popup"),
        F.lit("green").alias("colour"))
    starts = line_start_points(profile)
    road = starts.select(
        F.lit("traffic").alias("kind"), "lat", "lon", F.col("road").alias("tooltip"),
        F.concat(F.col("road"), F.lit(" (Segment Name: "), F.col("segment_name"), F.lit(")")).alias("popup"),
        F.lit("red").alias("colour"))
    return air.unionByName(wx).unionByName(road)
