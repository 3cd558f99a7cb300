"""Weather jobs over the stored observations (``weather_docs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metrosense.functions.periods import Period
from metrosense.operators import filters, stations, summaries
from metrosense.sources.tables import read_table

DEFAULT_WMOS = [80001, 80002, 80005]


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "weather_docs")


def station_filter(spark: SparkSession, base_dir: str, wmo_ids: list[int] = DEFAULT_WMOS) -> DataFrame:
    """Stored weather observations of the given WMO numbers."""
    return filters.station_filter(_docs(spark, base_dir), wmo_ids)


def weather_period_filter(spark: SparkSession, base_dir: str,
                          period: Period = Period(2024, 4, 7)) -> DataFrame:
    """Stored weather observations in a local calendar period."""
    return filters.weather_period_filter(_docs(spark, base_dir), period)


def weather_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct weather stations with name and best-known coordinates."""
    return stations.weather_stations(_docs(spark, base_dir))


def unique_weather_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """One weather station per WMO, with the number of names seen."""
    return stations.unique_weather_stations(weather_stations(spark, base_dir))


def station_name_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weather stations per name, most frequent first."""
    return stations.station_name_counts(weather_stations(spark, base_dir))


def weather_summary(spark: SparkSession, base_dir: str, period: Period = Period(2024, 5)) -> DataFrame:
    """Temperature and wind statistics per WMO over a local period."""
    return summaries.weather_summary(_docs(spark, base_dir), period)


def melt_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weather summary in long form: one row per station and metric."""
    wide = weather_summary(spark, base_dir)
    return filters.melt_metrics(wide, ["wmo"], filters.WEATHER_METRICS)


def category_means(spark: SparkSession, base_dir: str, period: Period = Period(2024)) -> DataFrame:
    """Mean and count of each weather metric per station over a period."""
    return summaries.category_means(_docs(spark, base_dir), period)


def weather_period_series(spark: SparkSession, base_dir: str, grain: str = "day") -> DataFrame:
    """Weather statistics per station and local day (or hour, month)."""
    return summaries.weather_period_series(_docs(spark, base_dir), grain)


# Reference SQL (DuckDB, tables as views under their names) for the default
# parameters; tests compare the jobs above with them.

_LOCAL_TS = "try_strptime(local_date_time_full, '%Y%m%d%H%M%S')"

STATION_FILTER_SQL = f"""
SELECT obs_id, wmo, name, {_LOCAL_TS} AS local_date_time_full, air_temp, wind_spd_kmh
FROM weather_docs WHERE wmo IN (80001, 80002, 80005)
"""

WEATHER_PERIOD_FILTER_SQL = f"""
SELECT obs_id, wmo, name, {_LOCAL_TS} AS local_date_time_full, air_temp, wind_spd_kmh
FROM weather_docs
WHERE {_LOCAL_TS} >= TIMESTAMP '2024-04-07 00:00:00' AND {_LOCAL_TS} < TIMESTAMP '2024-04-08 00:00:00'
"""

WEATHER_STATIONS_SQL = """
SELECT DISTINCT wmo, name,
  CASE WHEN precise_lat IS NOT NULL AND precise_lon IS NOT NULL THEN precise_lat ELSE lat END AS latitude,
  CASE WHEN precise_lat IS NOT NULL AND precise_lon IS NOT NULL THEN precise_lon ELSE lon END AS longitude
FROM weather_docs
WHERE wmo IS NOT NULL AND name IS NOT NULL
  AND (CASE WHEN precise_lat IS NOT NULL AND precise_lon IS NOT NULL THEN precise_lat ELSE lat END) IS NOT NULL
  AND (CASE WHEN precise_lat IS NOT NULL AND precise_lon IS NOT NULL THEN precise_lon ELSE lon END) IS NOT NULL
"""

UNIQUE_WEATHER_STATIONS_SQL = f"""
WITH s AS ({WEATHER_STATIONS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY wmo ORDER BY name, latitude, longitude) AS rn,
             count(DISTINCT name) OVER (PARTITION BY wmo) AS name_count FROM s)
SELECT wmo, name, latitude, longitude, CAST(name_count AS INTEGER) AS name_count FROM r WHERE rn = 1
"""

STATION_NAME_COUNTS_SQL = f"""
SELECT name, count(*) AS station_count FROM ({WEATHER_STATIONS_SQL}) GROUP BY name
"""

WEATHER_SUMMARY_SQL = f"""
WITH r AS (SELECT wmo, air_temp, wind_spd_kmh,
  {_LOCAL_TS} >= TIMESTAMP '2024-05-01 00:00:00' AND {_LOCAL_TS} < TIMESTAMP '2024-06-01 00:00:00' AS inp
  FROM weather_docs WHERE wmo IS NOT NULL)
SELECT wmo, TIMESTAMP '2024-05-01 00:00:00' AS period_start, TIMESTAMP '2024-05-31 23:59:59' AS period_end,
  avg(CASE WHEN inp THEN air_temp END) AS avg_temperature,
  max(CASE WHEN inp THEN air_temp END) AS max_temperature,
  min(CASE WHEN inp THEN air_temp END) AS min_temperature,
  avg(CASE WHEN inp THEN wind_spd_kmh END) AS avg_wind_speed_kmh,
  CAST(max(CASE WHEN inp THEN wind_spd_kmh END) AS DOUBLE) AS max_wind_speed_kmh,
  CAST(min(CASE WHEN inp THEN wind_spd_kmh END) AS DOUBLE) AS min_wind_speed_kmh
FROM r GROUP BY wmo
"""

MELT_METRICS_SQL = f"""
UNPIVOT (SELECT * EXCLUDE (period_start, period_end) FROM ({WEATHER_SUMMARY_SQL})) ON avg_temperature, max_temperature, min_temperature,
  avg_wind_speed_kmh, max_wind_speed_kmh, min_wind_speed_kmh INTO NAME metric VALUE value
"""

CATEGORY_MEANS_SQL = f"""
WITH r AS (SELECT wmo, CAST(air_temp AS DOUBLE) AS air_temp, CAST(wind_spd_kmh AS DOUBLE) AS wind_spd_kmh
  FROM weather_docs WHERE wmo IS NOT NULL
  AND {_LOCAL_TS} >= TIMESTAMP '2024-01-01 00:00:00' AND {_LOCAL_TS} < TIMESTAMP '2025-01-01 00:00:00')
SELECT wmo, 'air_temp' AS metric, avg(air_temp) AS mean, count(air_temp) AS n FROM r GROUP BY wmo
UNION ALL
SELECT wmo, 'wind_spd_kmh' AS metric, avg(wind_spd_kmh) AS mean, count(wind_spd_kmh) AS n FROM r GROUP BY wmo
"""

WEATHER_PERIOD_SERIES_SQL = f"""
SELECT wmo, date_trunc('day', {_LOCAL_TS}) AS period_start,
  avg(air_temp) AS avg_temperature, max(air_temp) AS max_temperature, min(air_temp) AS min_temperature,
  avg(wind_spd_kmh) AS avg_wind_speed_kmh, CAST(max(wind_spd_kmh) AS DOUBLE) AS max_wind_speed_kmh,
  CAST(min(wind_spd_kmh) AS DOUBLE) AS min_wind_speed_kmh, count(*) AS n_obs
FROM weather_docs WHERE wmo IS NOT NULL AND {_LOCAL_TS} IS NOT NULL
GROUP BY wmo, date_trunc('day', {_LOCAL_TS})
"""


def weather_name_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per WMO and reported name, first and last observation time."""
    return stations.weather_name_history(_docs(spark, base_dir))


WEATHER_NAME_HISTORY_SQL = f"""
WITH g AS (SELECT wmo, name, min({_LOCAL_TS}) AS first_seen, max({_LOCAL_TS}) AS last_seen, count(*) AS n_obs
           FROM weather_docs WHERE wmo IS NOT NULL AND name IS NOT NULL GROUP BY wmo, name)
SELECT wmo, name, first_seen, last_seen, n_obs, CAST(count(*) OVER (PARTITION BY wmo) AS INTEGER) AS names_used FROM g
"""
